"""Incremental hourly means of the point export with Structured Streaming.

Exports arrive as files of point-log rows. Each micro-batch is cleaned like the batch
ingestion (parsed time, numeric value, sanitized point) and its readings are added to a table
of readings, one folder per batch id. Then the hours that the batch touches are computed anew
from all their readings -- one per time stamp, the largest ``row_id`` winning even across
batches -- and added to the table of hourly means in the same way. Late rows, however late,
update their hour.

A replayed batch overwrites its own folders, so a restart from the checkpoint never counts an
hour twice; :func:`read_upserted` reads the table as of the latest update of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sensorcast.operators.resample import hourly_resample
from sensorcast.sources.ingest import latest_readings, numeric_readings

KEYS = ["site_id", "point", "hour"]

POINT_LOG_SCHEMA = StructType([
    StructField("row_id", LongType()), StructField("site_id", LongType()),
    StructField("logged_at", StringType()), StructField("object_name", StringType()),
    StructField("object_value", StringType()),
])


def stream_readings(spark: SparkSession, source_dir: str, glob: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Streaming numeric readings from point-log files arriving in ``source_dir``."""
    reader = spark.readStream.schema(POINT_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return numeric_readings(reader.parquet(source_dir))


def _upsert_batch(output_dir: str):
    readings_dir, hours_dir = os.path.join(output_dir, "readings"), os.path.join(output_dir, "hours")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch_id={batch_id}"
        latest_readings(batch).write.mode("overwrite").parquet(os.path.join(readings_dir, folder))
        readings = spark.read.parquet(os.path.join(readings_dir, folder))
        if batch_id:
            # Earlier readings outside the batch's time span are skipped by the files' statistics.
            first, last = readings.agg(F.min("hour"), F.max("hour")).first()
            earlier = spark.read.parquet(readings_dir).where(
                (F.col("batch_id") < batch_id) & F.col("hour").between(F.lit(first), F.lit(last)))
            touched = earlier.drop("batch_id").join(readings.select(*KEYS).distinct(), KEYS, "left_semi")
            readings = latest_readings(touched.unionByName(readings))
        hourly_resample(readings).write.mode("overwrite").parquet(os.path.join(hours_dir, folder))
    return upsert


def run_hourly_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                      output_dir: str, glob: str | None = None,
                      files_per_batch: int | None = None):
    """Consume every available file, then stop; rerun with the same checkpoint to resume.

    By default all files that have arrived make one batch; ``files_per_batch`` makes smaller ones.
    """
    query = (stream_readings(spark, source_dir, glob, files_per_batch)
             .writeStream.foreachBatch(_upsert_batch(output_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def read_upserted(spark: SparkSession, output_dir: str) -> DataFrame:
    """The hourly table as of the latest update of each (site_id, point, hour)."""
    updates = spark.read.parquet(os.path.join(output_dir, "hours"))
    latest = F.max_by(F.struct("mean_value", "n_readings"), "batch_id").alias("_l")
    return updates.groupBy(*KEYS).agg(latest).select(*KEYS, "_l.mean_value", "_l.n_readings")
