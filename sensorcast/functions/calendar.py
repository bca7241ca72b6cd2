"""Cyclic calendar encodings of naive timestamps.

Three families are offered because trained models depend on the exact encoding they saw:

* weekly cycle: ``hod_sin``/``hod_cos`` of 2*pi*hour/24 and ``dow_sin``/``dow_cos`` of
  2*pi*d/7 with Monday d = 0;
* calendar: ``Hour``, ``Year sin``/``Year cos`` of 2*pi*dayofyear/365.2425 and
  ``Day sin``/``Day cos`` of 2*pi*second-of-day/86400;
* epoch cycle: the same five names computed from Unix seconds (the naive time read as UTC),
  so the year phase also advances within a day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("Hour", "Year sin", "Year cos", "Day sin", "Day cos")

TWO_PI = 2 * math.pi
DAY_SECONDS = 24 * 60 * 60
YEAR_DAYS = 365.2425


def weekly_cycle_columns(ts: Column) -> dict[str, Column]:
    hour = F.hour(ts).cast("double")
    dow = F.weekday(ts).cast("double")
    return {
        "hod_sin": F.sin(hour * (TWO_PI / 24)),
        "hod_cos": F.cos(hour * (TWO_PI / 24)),
        "dow_sin": F.sin(dow * (TWO_PI / 7)),
        "dow_cos": F.cos(dow * (TWO_PI / 7)),
    }


def add_weekly_cycle(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(weekly_cycle_columns(F.col(ts)))


def calendar_columns(ts: Column) -> dict[str, Column]:
    day_of_year = F.dayofyear(ts).cast("double")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("double")
    return {
        "Hour": F.hour(ts).cast("double"),
        "Year sin": F.sin(day_of_year * (TWO_PI / YEAR_DAYS)),
        "Year cos": F.cos(day_of_year * (TWO_PI / YEAR_DAYS)),
        "Day sin": F.sin(seconds * (TWO_PI / DAY_SECONDS)),
        "Day cos": F.cos(seconds * (TWO_PI / DAY_SECONDS)),
    }


def add_calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the five calendar columns; a no-op when all exist or there is no time column."""
    if all(c in df.columns for c in CALENDAR_COLUMNS) or ts not in df.columns:
        return df
    return df.withColumns(calendar_columns(F.col(ts)))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a naive timestamp read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts).cast("double") / 1e6


def epoch_cycle_columns(ts: Column) -> dict[str, Column]:
    secs = epoch_seconds(ts)
    year = YEAR_DAYS * DAY_SECONDS
    return {
        "Hour": F.hour(ts).cast("double"),
        "Day sin": F.sin(secs * (TWO_PI / DAY_SECONDS)),
        "Day cos": F.cos(secs * (TWO_PI / DAY_SECONDS)),
        "Year sin": F.sin(secs * (TWO_PI / year)),
        "Year cos": F.cos(secs * (TWO_PI / year)),
    }


def add_epoch_cycle_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(epoch_cycle_columns(F.col(ts)))
