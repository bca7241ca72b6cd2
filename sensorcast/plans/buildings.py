"""Jobs for the people who run the buildings: silent sensors, common peaks, people counts, and
forecasts of energy and weather beside what was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.calendar import epoch_cycle_columns
from sensorcast.functions.numeric import is_finite
from sensorcast.functions.timeparse import hour_start
from sensorcast.functions.timezones import known_zones, local_to_utc
from sensorcast.operators import dayahead, forecasts, occupancy, outages, peaks
from sensorcast.plans.features import HOURLY_TARGET, feature_table
from sensorcast.session import scratch_path
from sensorcast.sources import readers
from sensorcast.sources.tables import read_table


def sensor_outages(spark: SparkSession, base_dir: str, min_hours: int = outages.FILLED_HOURS) -> DataFrame:
    """Every stretch of more than ``min_hours`` hours in which a point sent no usable reading."""
    readings = readers.point_readings(read_table(spark, base_dir, "point_log")).where(
        "ts is not null and value is not null")
    return outages.outages(readings, min_hours)


def plant_peak_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each UTC day, the hour in which all buildings together use the most energy, and each one's part."""
    zones = (read_table(spark, base_dir, "sites").select("site_id", "time_zone")
             .join(F.broadcast(known_zones(spark)), "time_zone", "left_semi"))
    rows = feature_table(spark, base_dir).where(is_finite(F.col(HOURLY_TARGET))).join(zones, "site_id")
    utc = rows.select("site_id", HOURLY_TARGET, local_to_utc(F.col("ts"), F.col("time_zone")).alias("utc"))
    loads = (utc.where("utc is not null").groupBy("site_id", hour_start(F.col("utc")).alias("hour"))
             .agg(F.avg(HOURLY_TARGET).alias("load")))
    return peaks.peak_contributions(loads)


def occupancy_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per site and day, how far the people counter drifts below zero, and the corrected occupancy.

    The corrected occupancy of every single count is written to ``out_dir``, by default a folder of
    the session's work folder.
    """
    counts = readers.read_occupancy(read_table(spark, base_dir, "occupancy_counts"))
    occupancy.rebased_counts(counts).select("count_id", "site_id", "ts", "occupancy", "corrected").write.mode(
        "errorifexists").parquet(out_dir or scratch_path(spark, "corrected-occupancy"))
    return occupancy.drift_by_day(counts)


def weather_forecast_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the weather forecast is off at each lead, judged by the building's own station."""
    return forecasts.forecast_skill(read_table(spark, base_dir, "forecast_feed"),
                                    read_table(spark, base_dir, "station_obs"))


def forecast_lead_dataset(spark: SparkSession, base_dir: str, lead: int = 24) -> DataFrame:
    """Model inputs for hourly energy with the weather forecast ``lead`` hours ahead, the target last."""
    table = feature_table(spark, base_dir).select("row_no", "site_id", "ts", HOURLY_TARGET)
    weather = forecasts.at_lead(read_table(spark, base_dir, "forecast_feed"), lead)
    cycles = epoch_cycle_columns(F.col("ts"))
    return table.join(weather, ["site_id", "ts"], "left").select(
        "row_no", "site_id", "ts", "temperature", "humidity", "cloud_amount", "precipitation", "wind_x", "wind_y",
        F.hour("ts").alias("hour"),
        *(F.round(cycles[c], 6).alias(c.lower().replace(" ", "_")) for c in ("Day sin", "Day cos", "Year sin", "Year cos")),
        HOURLY_TARGET)


def day_ahead_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly energy forecast a whole day ahead over the latest tenth of each site's days."""
    table = feature_table(spark, base_dir).select("row_no", "site_id", "ts", HOURLY_TARGET, "hr24_temperature")
    predicted = dayahead.day_ahead(table, HOURLY_TARGET, "hr24_temperature")
    return (predicted.withColumn("day", F.to_date("ts"))
            .join(dayahead.test_days(table), ["site_id", "day"], "left_semi")
            .select("row_no", "site_id", "ts", "predicted", F.col(HOURLY_TARGET).alias("actual")))
