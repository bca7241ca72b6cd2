"""Shuffling a corpus into training shards, larger than memory, in two passes.

The first pass scatters the rows by a seeded hash into buckets that fit in memory; the second
shuffles each bucket as a whole (Spark's ``shuffle`` is a Fisher-Yates permutation) and writes
it. Buckets follow each other in one global order, of which every shard takes an equal run, so
row counts differ by one at most and only shards that meet inside a bucket share its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.session import scratch_path
from sensorcast.sources.tables import table_path

BUCKET_BYTES = 8 << 20
SHARDS = 16
SEED = 1234


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text column; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Shuffle the rows of ``docs`` and write them as ``shards`` shards under ``path``.

    Returns the stored table: ``shard`` (a folder each), ``slot`` (0, 1, ... within the shard)
    and ``record``, a struct of all columns of ``docs``. Which bucket a row falls into depends
    on the seed and its contents, so hot keys and sources spread evenly. Repeated rows meet in
    one bucket and are all kept; null texts count as one byte; an empty table gives no rows.
    """
    spark = docs.sparkSession
    total, rows = docs.agg(F.sum(text_bytes(text) + 1), F.count(F.lit(1))).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    tie = F.xxhash64(F.lit(seed), *[c for c, kind in docs.dtypes if not kind.startswith("map")])
    scattered = docs.select(F.pmod(tie, F.lit(buckets)).alias("bucket"),
                            F.struct(tie.alias("tie"), F.struct(*docs.columns).alias("record"))
                            .alias("entry"))
    # One row for each bucket: the rows of all buckets before it.
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n"))
                          .alias("before"))
    by_tie = lambda a, b: (F.when(a.tie < b.tie, -1).when(a.tie > b.tie, 1).otherwise(0))
    order = (scattered.repartition(buckets, "bucket").groupBy("bucket")
             .agg(F.array_sort(F.collect_list("entry"), by_tie).alias("entries"))
             .join(before, "bucket")
             .select("before", F.posexplode(F.shuffle("entries", seed))))
    at = F.col("before") + F.col("pos")
    shard = F.expr(f"(before + pos) * {shards} div {max(rows, 1)}").cast("int")
    placed = order.select(shard.alias("shard"), at.alias("at"), F.col("col.record").alias("record"))
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    (placed.select("shard", (F.col("at") - first).alias("slot"), "record")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return spark.read.schema(f"slot long, record {placed.schema['record'].dataType.simpleString()}, "
                             "shard int").parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Place of every document in 16 shuffled shards of equal row counts."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    stored = write_shards(docs, path or scratch_path(spark, "shards"))
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return stored.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
