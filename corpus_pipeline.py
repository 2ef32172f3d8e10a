"""Clean a folder's documents for training and encode them.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept. Stages are written as Parquet and read again, so a lost executor costs
at most the work of one stage. All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.decontaminate import contamination
from spendcast.llm.language import UNKNOWN, fit_language_model, label_languages
from spendcast.llm.pieces import encode_pieces
from spendcast.llm.queries import tokenizer_file
from spendcast.llm.simhash import near_duplicate_groups
from spendcast.session import new_scratch_dir
from spendcast.sources import read_table
from spendcast.sources.sinks import write_new

#: Below this mean probability a text is in none of the languages learned.
LEAST_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is known. Texts without letters go."""
    labelled = label_languages(docs, fit_language_model(docs), lang_out="__lang", score_out="__score")
    return labelled.where((F.col("__lang") != UNKNOWN) & (F.col("__score") >= LEAST_SCORE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.
    Rows that share an id stay or go together; rows without one go."""
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    kept = groups.where("id = component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without ten words in a row from a benchmark item, and
    without a reworded item."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = found.where("n_hit > 0 OR near").select(F.col("id").alias("doc_id"))
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``pieces``."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        write_new(stage(spark, docs, tables_dir), f"{folder}-{number}")
        docs = spark.read.parquet(f"{folder}-{number}")
    return docs
