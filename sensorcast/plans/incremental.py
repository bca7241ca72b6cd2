"""Jobs that ingest the point export incrementally: a restartable stream of hourly means
and successive batch upserts of clean readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorcast.session import scratch_path
from sensorcast.sources.tables import read_table
from sensorcast.streaming import hourly, monitor, upsert


def streaming_hourly_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means per site and point maintained by a checkpointed stream over the export.

    The stream consumes the files of the point log, one or a folder of them, and stops then;
    its checkpoint and upserted output live under the session's shared work folder.
    """
    work = scratch_path(spark, "hourly-stream")
    # A stream takes a single file only by a pattern; this one matches a folder as well.
    hourly.run_hourly_stream(spark, os.path.join(base_dir, "point_log[.]parquet"),
                             os.path.join(work, "checkpoint"), os.path.join(work, "hourly"))
    return hourly.read_upserted(spark, os.path.join(work, "hourly")).select(
        "site_id", "point", "hour", "mean_value", "n_readings")


def merge_point_log_batches(spark: SparkSession, base_dir: str, n_batches: int = 3) -> DataFrame:
    """Reading table built by upserting the export as consecutive row_id ranges."""
    table_dir = scratch_path(spark, "readings-table")
    return upsert.merge_in_batches(spark, table_dir, read_table(spark, base_dir, "point_log"),
                                   n_batches)


def streaming_forecast_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's daily forecast errors, from predictions and measurements that both arrive as streams."""
    work = scratch_path(spark, "forecast-monitor")
    table = os.path.join(work, "errors")
    monitor.run_monitor(spark, os.path.join(base_dir, "model_forecasts[.]parquet"),
                        os.path.join(base_dir, "feature_table[.]parquet"), os.path.join(work, "checkpoint"), table)
    return monitor.read_errors(spark, table)
