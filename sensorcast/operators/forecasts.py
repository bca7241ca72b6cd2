"""Weather forecasts at several leads: choosing one, and comparing all with what was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.timeparse import hour_start
from sensorcast.functions.wind import wind_components
from sensorcast.sources import readers

# The number that both sides write for a missing value.
MISSING = -9999
# Forecast variables that a weather station measures too, and the station's columns.
MEASURED = {"temperature": "out_temp", "humidity": "out_humi", "wind_speed": "avg_wind"}


def latest_forecasts(feed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the last feed row (largest ``feed_row_id``) of each site and issue time ``ts``."""
    rows = readers.with_time(feed.select("feed_row_id", "site_id", "issued_for", *columns), "issued_for")
    last = F.max_by(F.struct(*columns), "feed_row_id").alias("last")
    return rows.groupBy("site_id", "ts").agg(last).select("site_id", "ts", "last.*")


def at_lead(feed: DataFrame, lead: int) -> DataFrame:
    """The weather forecast ``lead`` hours ahead of each site and issue time, wind as a vector."""
    if lead not in readers.FORECAST_LEADS:
        raise ValueError(f"lead must be one of {readers.FORECAST_LEADS}, not {lead}")
    columns = {v: f"hr{lead}_{v}" for v in readers.FORECAST_VARIABLES}
    rows = readers.with_measurements(latest_forecasts(feed, list(columns.values())), columns)
    wind_x, wind_y = wind_components(F.col("wind_speed"), F.col("wind_direction"))
    return rows.select("site_id", "ts", "temperature", "humidity", "cloud_amount", "precipitation",
                       wind_x.alias("wind_x"), wind_y.alias("wind_y"))


def forecasts_by_hour(feed: DataFrame) -> DataFrame:
    """(site_id, hour, variable, lead, forecast): each forecast at the hour that it is valid for."""
    columns = [f"hr{lead}_{v}" for lead in readers.FORECAST_LEADS for v in MEASURED]
    rows = readers.with_measurements(latest_forecasts(feed, columns), {f"__{c}": c for c in columns})
    values = F.array(*(F.struct(F.lit(v).alias("variable"), F.lit(lead).alias("lead"),
                                F.col(f"__hr{lead}_{v}").alias("forecast"))
                       for lead in readers.FORECAST_LEADS for v in MEASURED))
    return (rows.select("site_id", "ts", F.explode(values).alias("x")).select("site_id", "ts", "x.*")
            .where(F.col("forecast") != MISSING)
            .select("site_id", hour_start(F.timestamp_add("HOUR", F.col("lead"), F.col("ts"))).alias("hour"),
                    "variable", "lead", "forecast"))


def station_hours(station: DataFrame) -> DataFrame:
    """(site_id, hour, variable, measured): hourly means of the station's readings."""
    rows = readers.with_measurements(readers.with_time(station, "logged"), {f"__{v}": c for v, c in MEASURED.items()})
    values = F.array(*(F.struct(F.lit(v).alias("variable"), F.col(f"__{v}").alias("value")) for v in MEASURED))
    return (rows.select("site_id", hour_start(F.col("ts")).alias("hour"), F.explode(values).alias("x"))
            .where(F.col("x.value") != MISSING)
            .groupBy("site_id", "hour", "x.variable").agg(F.avg("x.value").alias("measured")))


def forecast_skill(feed: DataFrame, station: DataFrame) -> DataFrame:
    """Per site, variable and lead, how far forecasts are off the station's hourly means."""
    error = F.col("forecast") - F.col("measured")
    return (forecasts_by_hour(feed).join(station_hours(station), ["site_id", "hour", "variable"])
            .groupBy("site_id", "variable", "lead")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse")))
