"""Day-ahead forecasts of hourly energy, tested one day after another.

Each day is forecast as of its first minute. The forecast starts from the site's mean at the same
time of day over the last four weeks. Two things move it: how far yesterday's value at that time was
off its own mean, and how far the temperature forecast is off its mean. What each of them is worth is
a least-squares fit per site over all days before, from sums that grow day by day, so every day has a
model of its own without a fit of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.numeric import finite_or_null

MEAN_DAYS = 28
# Pulls the fit towards zero while there are few days, as a share of the regressors' own spread.
RIDGE = 0.05


def test_days(rows: DataFrame, share: float = 0.1) -> DataFrame:
    """(site_id, day): the latest ``share`` of each site's days, rounded up, never its first day."""
    days = rows.select("site_id", F.to_date("ts").alias("day")).distinct()
    site = Window.partitionBy("site_id")
    return (days.withColumn("place", F.row_number().over(site.orderBy("day")))
            .withColumn("days", F.count(F.lit(1)).over(site))
            .where((F.col("place") > 1) & (F.col("place") > F.col("days") - F.ceil(F.col("days") * share)))
            .select("site_id", "day"))


def day_ahead(rows: DataFrame, target: str, temperature: str) -> DataFrame:
    """``rows`` with ``predicted``, the forecast of ``target`` made at 00:00 of each row's day.

    ``rows`` has ``site_id``, ``ts``, ``target`` and ``temperature``, the forecast for 24 hours after
    ``ts``. Only rows of earlier days enter a prediction, which is always finite: without any earlier
    value at the time of day it is the site's mean so far, or 0.
    """
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    rows = rows.withColumns({"__y": finite_or_null(F.col(target)), "__t": finite_or_null(F.col(temperature)),
                             "__day": day, "__time": F.date_format("ts", "HH:mm:ss")})
    # Windows over one site's rows at one time of day, by calendar day.
    at_time = Window.partitionBy("site_id", "__time").orderBy("__day")
    yesterday = at_time.rangeBetween(-1, -1)
    recent, recent_t = at_time.rangeBetween(-MEAN_DAYS, -1), at_time.rangeBetween(-MEAN_DAYS - 1, -2)
    rows = rows.withColumns({
        "__mean": F.avg("__y").over(recent), "__last": F.avg("__y").over(yesterday),
        "__warm": F.avg("__t").over(yesterday) - F.avg("__t").over(recent_t)})
    rows = rows.withColumn("__before", F.avg("__mean").over(yesterday))
    rows = rows.withColumns({"__a": F.coalesce(F.col("__last") - F.coalesce("__before", "__mean"), F.lit(0.0)),
                             "__b": F.coalesce("__warm", F.lit(0.0)), "__c": F.col("__y") - F.col("__mean")})
    so_far = Window.partitionBy("site_id").orderBy("__day").rangeBetween(Window.unboundedPreceding, -1)
    known = F.col("__c").isNotNull()
    total = lambda x, y: F.coalesce(F.sum(F.when(known, F.col(x) * F.col(y))).over(so_far), F.lit(0.0))
    rows = rows.withColumns({"__aa": total("__a", "__a") * (1 + RIDGE), "__bb": total("__b", "__b") * (1 + RIDGE),
                             "__ab": total("__a", "__b"), "__ac": total("__a", "__c"), "__bc": total("__b", "__c"),
                             "__all": F.avg("__y").over(so_far)})
    # Two equations for two weights; where the temperature tells nothing, one.
    area = F.col("__aa") * F.col("__bb") - F.col("__ab") * F.col("__ab")
    both = F.try_divide(F.col("__ac") * F.col("__bb") - F.col("__bc") * F.col("__ab"), area)
    one = F.coalesce(F.try_divide("__ac", "__aa"), F.lit(0.0))
    a = F.when(area > 0, both).otherwise(one)
    b = F.when(area > 0, F.try_divide(F.col("__bc") * F.col("__aa") - F.col("__ac") * F.col("__ab"), area)).otherwise(0.0)
    moved = finite_or_null(F.col("__mean") + a * F.col("__a") + b * F.col("__b"))
    predicted = F.coalesce(moved, "__mean", "__last", "__all", F.lit(0.0))
    made = [c for c in rows.columns if c.startswith("__")]
    return rows.withColumn("predicted", predicted).drop(*made)
