"""Daily forecast errors kept up to date while predictions and measurements both still arrive.

Either side may come first, by any time. So the join keeps all rows of both in the checkpointed state
store, which holds a copy of what has arrived (configure RocksDB for large volumes). Each micro-batch
adds the new pairs' counts and sums of errors to a table, in a folder named for the batch. A batch
that is repeated after a failure replaces its own folder, so nothing counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.numeric import is_finite
from sensorcast.functions.timeparse import with_parsed_time

PREDICTIONS = "model_name string, site_id long, date_time string, predicted double, target_hint string"
# The measurement that each hint names; predictions with any other hint are of hourly energy.
HINTS = {"daily": "daily_max_energy", "tomorrow": "tomorrow_max_energy"}
HOURLY = "energy_consumed_hourly_kw"
MEASUREMENTS = "site_id long, date_time string, " + ", ".join(f"{c} double" for c in (HOURLY, *HINTS.values()))
KEYS = ["model_name", "site_id", "day"]


def _arriving(spark: SparkSession, path: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def matched_errors(predictions: DataFrame, measurements: DataFrame) -> DataFrame:
    """(model_name, site_id, day, error) of each prediction and measurement of one site and hour.

    Predictions that are equal in every column count once. Pairs without two finite numbers are left out.
    """
    known = with_parsed_time(predictions.dropDuplicates(), "date_time", "ts")
    measured = with_parsed_time(measurements, "date_time", "ts").drop("date_time")
    actual = F.col(HOURLY)
    for hint, column in HINTS.items():
        actual = F.when(F.col("target_hint") == hint, F.col(column)).otherwise(actual)
    pairs = known.join(measured, ["site_id", "ts"]).withColumn("actual", actual)
    return pairs.where(is_finite(F.col("predicted")) & is_finite(F.col("actual"))).select(
        "model_name", "site_id", F.to_date("ts").alias("day"), (F.col("predicted") - F.col("actual")).alias("error"))


def run_monitor(spark: SparkSession, predictions: str, measurements: str, checkpoint_dir: str, table_dir: str,
                files_per_batch: int | None = None) -> None:
    """Take in all files that have arrived at both paths, then stop; run again to continue."""
    errors = matched_errors(_arriving(spark, predictions, PREDICTIONS, files_per_batch),
                            _arriving(spark, measurements, MEASUREMENTS, files_per_batch))

    def add(batch: DataFrame, number: int) -> None:
        error = F.col("error")
        sums = batch.groupBy(*KEYS).agg(F.count(error).alias("n"), F.sum(error).alias("total"),
                                        F.sum(F.abs(error)).alias("absolute"), F.sum(error * error).alias("squared"))
        sums.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={number}"))

    (errors.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def read_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The errors as of now: n, mae, rmse and bias of each model, site and day of the predicted hour."""
    total = spark.read.parquet(table_dir).groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "absolute", "squared")))
    return total.select(*KEYS, "n", (F.col("absolute") / F.col("n")).alias("mae"),
                        F.sqrt(F.col("squared") / F.col("n")).alias("rmse"), (F.col("total") / F.col("n")).alias("bias"))
