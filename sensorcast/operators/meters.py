"""Consumption from cumulative meter registers.

A gas meter exports its register: a running total that counts up to 999999.9 and then
starts again from zero. Consumption over an interval is the step between two consecutive
valid readings. A negative step is a rollover when adding one register turn (1,000,000)
gives a step of at most half a turn; any other negative step is a meter reset or
replacement, which is flagged and contributes no consumption, since the use across it is
unknown. Unreadable readings are skipped, so a step spans from the last valid reading.

Each step is booked to the hour of its later reading. Steps are computed with one window
per site ordered by time; a site's readings span at most the export period, so the window
partition of one site stays bounded however many sites there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.timeparse import hour_start

# One full turn of the register: readings run from 0 up to just under this value.
REGISTER_TURN = 1_000_000.0


def register_steps(readings: DataFrame, keys: list[str], value: str, ts: str = "ts",
                   order_tiebreak: str | None = None, turn: float = REGISTER_TURN) -> DataFrame:
    """Consumption step of every valid reading after the first of its series.

    Output: keys, ts, step (null for a reset), rollover, reset. Readings with a null value
    are skipped; readings at the same time are ordered by ``order_tiebreak``.
    """
    valid = readings.where(F.col(value).isNotNull())
    order = [ts] + ([order_tiebreak] if order_tiebreak else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(value).over(w)
    raw = valid.select(*keys, ts, (F.col(value) - prev).alias("_raw"))
    raw = raw.where(F.col("_raw").isNotNull())
    rollover = (F.col("_raw") < 0) & (F.col("_raw") + F.lit(turn) <= F.lit(turn / 2))
    reset = (F.col("_raw") < 0) & ~rollover
    step = (F.when(rollover, F.col("_raw") + F.lit(turn))
            .when(reset, F.lit(None).cast("double"))
            .otherwise(F.col("_raw")))
    return raw.select(*keys, ts, step.alias("step"), rollover.alias("rollover"),
                      reset.alias("reset"))


def hourly_use(steps: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Consumption per hour: the sum of the steps whose later reading falls in the hour."""
    return (steps.withColumn("hour", hour_start(F.col(ts)))
            .groupBy(*keys, "hour")
            .agg(F.sum("step").alias("use"),
                 F.count("step").alias("n_steps"),
                 F.count_if("rollover").alias("n_rollovers"),
                 F.count_if("reset").alias("n_resets")))
