"""Token counts of texts, kept by content digest and tokenizer version.

The cache is a table (version, digest, n_tokens) that only grows. A run digests
every text, looks the digests up, encodes one text for each digest that is
missing, appends the new counts, and joins. Copies and texts counted by an
earlier run are never encoded again; a changed tokenizer file starts its own
version. Appends of two runs may overlap: equal keys have equal counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tokenizer import encoder, tokenizer_version
from spendcast.llm.words import in_portions
from spendcast.operators.joins import broadcast_if_small
from spendcast.session import checkpoint_root
from spendcast.sources.sinks import append_table, table_exists

CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def _counter(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[int] = []
            for texts in in_portions(x.as_py() for x in batch.column(1)):
                counts += encoder(tokenizer).encode(texts)[1].tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) of one version; no rows if there is no cache yet."""
    if not table_exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id, n_bytes, n_tokens), one row for each input row.

    ``tokenizer`` is a ``tokenizers`` JSON file that every executor can read,
    ``cache`` a table folder in shared storage. The normal form of a text is
    the text itself, with NULL as the empty text: anything less might change
    its tokens. No special tokens are added.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    version = tokenizer_version(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()
    # One row stands for its digest, so that the texts to encode are found by a
    # key without large groups. Only an id that repeats with its text is
    # encoded more than once.
    first = rows.groupBy("digest").agg(F.min(F.struct("id")).alias("first"))
    known = table_exists(spark, cache)
    missing = first.join(stored_counts(spark, cache, version), "digest", "left_anti").select("digest", "first.id").checkpoint()
    if missing.limit(1).count():
        # A first run encodes most texts, and moves them once. Later runs look for a few new ones.
        some = broadcast_if_small(missing.alias("m"), 100_000) if known else missing.alias("m").hint("shuffle_hash")
        is_first = (F.col("t.digest") == F.col("m.digest")) & F.col("t.id").eqNullSafe(F.col("m.id"))
        encoded = (
            texts.alias("t").join(some, is_first, "left_semi").select("digest", "text")
            .mapInArrow(_counter(tokenizer), "digest binary, n_tokens long")
        )
        append_table(encoded.select(F.lit(version).alias("version"), "digest", "n_tokens"), cache)
    return rows.join(stored_counts(spark, cache, version), "digest").select("id", "n_bytes", "n_tokens")
