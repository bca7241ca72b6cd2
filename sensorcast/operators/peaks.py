"""The common peak of several sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def peak_contributions(loads: DataFrame) -> DataFrame:
    """For each day, the hour with the highest total load and what each site adds to it.

    ``loads`` has one row per ``site_id`` and ``hour`` with its ``load``. Of several equally high
    hours the earliest counts. ``share`` is null where the total is zero.
    """
    loads = loads.withColumn("day", F.to_date("hour"))
    total = loads.groupBy("day", "hour").agg(F.sum("load").alias("plant_kw"))
    peaks = (total.groupBy("day").agg(F.min(F.struct((-F.col("plant_kw")).alias("below"), "hour")).alias("peak"))
             .select(F.col("peak.hour").alias("hour"), (-F.col("peak.below")).alias("plant_kw")))
    own = loads.groupBy("day", "site_id").agg(F.max("load").alias("site_peak_kw"))
    return (loads.join(peaks, "hour").join(own, ["day", "site_id"])
            .select("day", "site_id", F.col("hour").alias("peak_hour"), "plant_kw",
                    F.col("load").alias("site_kw"), F.try_divide("load", "plant_kw").alias("share"),
                    "site_peak_kw"))
