"""People counters whose running count drifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rebased_counts(counts: DataFrame) -> DataFrame:
    """Every non-null ``occupancy`` with its ``day`` and ``corrected``, the count above the day's minimum.

    A building is empty at some time of a day, so the day's lowest running count stands for nobody.
    """
    day = Window.partitionBy("site_id", "day")
    return (counts.where("occupancy is not null").withColumn("occupancy", F.col("occupancy").cast("long"))
            .withColumn("day", F.to_date("ts"))
            .withColumn("corrected", F.col("occupancy") - F.min("occupancy").over(day)))


def drift_by_day(counts: DataFrame) -> DataFrame:
    """Per site and day, how far the running count fell below zero, and the corrected peak and mean."""
    value = F.col("occupancy").cast("long")
    days = (counts.where("occupancy is not null").groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_counts"), F.min(value).alias("lowest"),
                 F.max(value).alias("highest"), F.avg(value).alias("mean")))
    return days.select("site_id", "day", "n_counts", "lowest",
                       F.greatest(-F.col("lowest"), F.lit(0)).alias("drift"),
                       (F.col("highest") - F.col("lowest")).alias("corrected_peak"),
                       (F.col("mean") - F.col("lowest")).alias("corrected_mean"))
