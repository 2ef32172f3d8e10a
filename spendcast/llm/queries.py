"""Corpus reports over a folder of tables, one function for each operator.

Each takes (spark, tables_dir), applies its operator to the whole table with
production settings and returns one row for each document, page or vector.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.decontaminate import contamination
from spendcast.llm.embeddings import near_duplicate_vectors
from spendcast.llm.html import extract_text
from spendcast.llm.language import fit_language_model, label_languages
from spendcast.llm.licenses import scan_licenses
from spendcast.llm.mixing import mix_sources
from spendcast.llm.pieces import encode_pieces
from spendcast.llm.runs import periodic_runs
from spendcast.llm.shards import assign_shards
from spendcast.llm.simhash import near_duplicate_groups
from spendcast.llm.token_counts import count_tokens
from spendcast.llm.wavelet import read_documents, write_tokens
from spendcast.operators.ordering import number_rows
from spendcast.session import new_scratch_dir
from spendcast.sources import read_table

CONTEXT_TOKENS = 1024
SHARDS = 24
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024.

    The count cache starts empty; a job that runs again would keep its folder.
    """
    docs = read_table(spark, tables_dir, "documents")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), new_scratch_dir(spark, "token-counts"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, decoded_col="decoded").select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage of ten words,
    and the benchmark items that it holds whole or reworded."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words"), "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.col("near").alias("near_contaminated"), F.col("near_ids").alias("near_item_ids"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector, at a cosine of 0.95 or more."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.95)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet shards and read them back."""
    path = new_scratch_dir(spark, "wavelets")
    docs = read_table(spark, tables_dir, "documents")
    write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), path, end_id=END_OF_DOCUMENT)
    return read_documents(spark.read.parquet(path)).withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix takes from every document. The mix has as many words as all
    documents; sources in order of name weigh 1, 2, 3, 1, 2, 3, and so on."""
    docs = read_table(spark, tables_dir, "documents")
    sources = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = sources.select("source", (1 + (F.col("position") - 1) % 3).alias("weight"))
    return mix_sources(docs, weights).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document of ``docs``: their number, the one
    that repeats most often, and digests of all runs and of the text without
    what they repeat."""
    # The most repeats first; then the earliest start, then the shortest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", best)
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), start.alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
