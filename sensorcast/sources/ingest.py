"""Validated ingestion of the building-automation point export.

Rows whose time text does not parse are quarantined with a reason. Among the rest, rows
with a numeric value are reduced to one reading per (site_id, point, ts): the row with the
largest ``row_id``, the export's last. Non-numeric rows never replace a numeric reading.

The readings are hash-partitioned by (site_id, point, hour) once, before the reduction, so
the hourly aggregation that follows runs on the same partitioning without another shuffle.
An hour of one point is a small group, so a point with a long history or many readings is
spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.timeparse import hour_start
from sensorcast.sources.readers import point_readings
from sensorcast.sources.tables import tasks_for

QUARANTINE_REASON_TIME = "unparseable time"
READING_KEYS = ("site_id", "point", "ts")
HOUR_KEYS = ("site_id", "point", "hour")


@dataclass
class IngestResult:
    readings: DataFrame      # site_id, point, ts, value, row_id (one per key)
    quarantine: DataFrame    # raw columns plus reason


def numeric_readings(point_log: DataFrame) -> DataFrame:
    """site_id, point, hour, ts, value and row_id of every row with a time and a number."""
    rows = point_readings(point_log).where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    return rows.select("site_id", "point", hour_start(F.col("ts")).alias("hour"), "ts", "value", "row_id")


def latest_readings(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """One of the numeric readings per (site_id, point, ts), the largest row_id winning.

    ``tasks`` is the number of tasks that share the readings; Spark chooses it if it is not given.

    Hardly any two rows share a key, so combining them before the shuffle would only fill memory.
    The largest struct is found in sorted rows: a sort holds each row once and can spill, where a
    hash table of nearly all rows takes several times the memory.
    """
    latest = F.max(F.struct("row_id", "value"))
    spread = rows.repartition(tasks, *HOUR_KEYS) if tasks else rows.repartition(*HOUR_KEYS)
    return (spread.groupBy(*HOUR_KEYS, "ts").agg(latest.alias("latest"))
            .select(*HOUR_KEYS, "ts", "latest.value", "latest.row_id"))


def clean_readings(point_log: DataFrame) -> DataFrame:
    """One numeric reading per (site_id, point, ts), the largest row_id winning, and its hour.

    The export is counted first, which reads no more than the footers of Parquet files.
    """
    return latest_readings(numeric_readings(point_log), tasks_for(point_log.sparkSession, point_log.count()))


def quarantined_rows(point_log: DataFrame) -> DataFrame:
    """Raw rows whose time does not parse, with the reason."""
    parsed = point_readings(point_log).select("row_id", "ts")
    bad = parsed.where(F.col("ts").isNull()).select("row_id")
    return (point_log.join(bad, "row_id", "left_semi")
            .withColumn("reason", F.lit(QUARANTINE_REASON_TIME)))


def ingest_point_log(point_log: DataFrame) -> IngestResult:
    return IngestResult(clean_readings(point_log).drop("hour"), quarantined_rows(point_log))


def ingest_counts(point_log: DataFrame) -> DataFrame:
    """One row: rows read, rows quarantined for their time, readings kept.

    One grouping by reading key serves all three counts: a key with a parsed time and at
    least one numeric value is one kept reading.
    """
    per_key = point_readings(point_log).groupBy(*READING_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("n_numeric"))
    timed = F.col("ts").isNotNull()
    return per_key.agg(
        F.sum("n").alias("read"),
        F.coalesce(F.sum(F.when(~timed, F.col("n"))), F.lit(0)).alias("quarantined"),
        F.count_if(timed & (F.col("n_numeric") > 0)).alias("kept"))


def write_ingest(point_log: DataFrame, out_dir: str) -> dict:
    """Write clean readings (partitioned by site), the quarantine and the counts; return counts."""
    result = ingest_point_log(point_log)
    result.readings.write.mode("overwrite").partitionBy("site_id").parquet(f"{out_dir}/readings")
    result.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = ingest_counts(point_log)
    counts.write.mode("overwrite").json(f"{out_dir}/counts")
    return counts.first().asDict()
