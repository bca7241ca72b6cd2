"""Silent stretches of measuring points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.timeparse import hour_start
from sensorcast.session import materialize

# Forward filling closes gaps of up to six hours; longer ones are outages.
FILLED_HOURS = 6


def outages(readings: DataFrame, min_hours: int = FILLED_HOURS) -> DataFrame:
    """Runs of more than ``min_hours`` hours without a reading, per ``site_id`` and ``point``.

    ``readings`` needs these two columns and ``ts``; repeated readings make no difference. A point
    is watched from its first reading to the last hour in which any point of its site has one.
    ``ended`` is the next hour with a reading, null for a point that stays silent. ``site_wide``
    tells whether no other point of the site had a reading during the outage either.

    Readings shrink to hours before they are shuffled, so the windows below hold at most one row
    for each hour of a point's life. These hours are saved once, as three steps read them; each
    would parse all readings again.
    """
    hours = materialize(readings.select("site_id", "point", hour_start(F.col("ts")).alias("hour")).distinct(),
                        "reading-hours")
    after = lambda *keys: F.lead("hour").over(Window.partitionBy(*keys).orderBy("hour"))
    site = hours.select("site_id", "hour").distinct().withColumn("site_next", after("site_id"))
    last = site.groupBy("site_id").agg(F.max("hour").alias("last"))
    gaps = hours.withColumn("ended", after("site_id", "point")).join(last, "site_id")
    one_hour = F.expr("INTERVAL 1 HOUR")
    silent = F.timestamp_diff("HOUR", F.col("hour"), F.coalesce("ended", F.col("last") + one_hour)) - 1
    return (gaps.withColumn("hours", silent).where(F.col("hours") > min_hours)
            .join(site, ["site_id", "hour"])
            .select("site_id", "point", (F.col("hour") + one_hour).alias("started"), "ended", "hours",
                    F.coalesce(F.col("site_next") == F.col("ended"), F.lit(False)).alias("site_wide")))
