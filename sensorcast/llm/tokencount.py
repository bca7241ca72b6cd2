"""Token counts of a corpus, remembered by content.

A store keeps one count for each pair of text digest and tokenizer version. Counting a corpus
joins the digests of its texts to the store, encodes only texts that the store lacks, each
once however many copies there are, and appends their counts. A second run, or a corpus that
shares texts with an earlier one, encodes only what is new.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.llm.tokens import ID_BYTES, encode_column, read_tokenizer
from sensorcast.session import materialize, scratch_path
from sensorcast.sources.tables import table_path

LONG_TEXT_TOKENS = 1024
STORE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def text_digest(text: str) -> Column:
    """SHA-256 of the text's UTF-8 bytes; null reads as empty.

    Byte-level tokenizers distinguish case, accents and white space, so nothing else is
    normalised away.
    """
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def tokenizer_version(tokenizer_json: str) -> str:
    """A digest of the vocabulary file and of the library that reads it."""
    from tokenizers import __version__

    return hashlib.sha256(f"{__version__}\0{tokenizer_json}".encode()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_json: str, store_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``store_path`` is a Parquet table of earlier counts, made when absent, to which new counts
    are appended. Null and empty texts have no bytes and no tokens; repeated rows are returned
    as often as they occur; null keys are kept.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_json)
    spark.createDataFrame([], STORE_SCHEMA).write.mode("append").parquet(store_path)
    stored = lambda: (spark.read.schema(STORE_SCHEMA).parquet(store_path)
                      .where(F.col("tokenizer") == version))
    carrier = F.coalesce(F.col(key).cast("string"), F.lit(""))
    texts = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        carrier.alias("carrier"), text_digest(text).alias("digest"))
    contents = materialize(texts.select(key, "carrier", "digest",
                                        F.octet_length("text").cast("long").alias("n_bytes")),
                           "text-digests")
    # One row stands for all copies of a text. The small side is hashed, so texts aren't sorted.
    misses = (contents.groupBy("digest").agg(F.min("carrier").alias("carrier"))
              .join(stored(), "digest", "left_anti"))
    new = texts.join(misses.hint("shuffle_hash"), ["carrier", "digest"], "left_semi")
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def measure(column: pa.Array) -> list[pa.Array]:
        return [pa.array([len(x) // ID_BYTES for x in encode_column(column, shared.value)], pa.int64())]

    counted = textscan.map_text(new, "text", ["digest"], [T.StructField("n_tokens", T.LongType())],
                                measure)
    (counted.dropDuplicates(["digest"])
     .select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(store_path))
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return contents.join(counts, "digest").select(key, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base_dir: str, store_path: str | None = None,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Byte and token counts of every document, and whether it exceeds 1024 tokens.

    Without ``store_path`` the counts are kept for this run only.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    counts = count_tokens(docs, read_tokenizer("byte_bpe_50k.json", tokenizer_dir),
                          store_path or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_TEXT_TOKENS)
