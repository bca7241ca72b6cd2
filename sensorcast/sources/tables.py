"""Locating and scanning the export tables of a data folder.

A data folder holds one Parquet dataset per export (``point_log.parquet``,
``forecast_feed.parquet``, ...). Scans are lazy; projections and filters applied later are
pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000

SOURCES = ("point_log", "forecast_feed", "station_obs", "room_sensors",
           "occupancy_counts", "gas_meter")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one export table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks for a shuffle of ``rows`` rows: one a core, and more when they would get over a million each.

    Left to itself, Spark sizes tasks by compressed bytes. Rows as alike as the readings of one sensor
    take many times that in memory, so its tasks would grow with the input.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))

