"""Jobs over each point's hourly series: gap filling, target resolution and baseline
forecasts of the resolved target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.operators import fill
from sensorcast.operators.metrics import regression_aggs
from sensorcast.operators.ranking import resolve_point as resolve
from sensorcast.operators.resample import densify_hourly, hourly_resample
from sensorcast.plans.readings import catalog_of_points
from sensorcast.sources import ingest
from sensorcast.session import materialize
from sensorcast.sources.tables import read_table, tasks_for

SERIES_KEYS = ["site_id", "point"]
TRAILING_HOURS = 24
TRAILING_MIN_VALUES = 8


def point_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Densified hourly series of every point: site_id, point, hour, value, filled."""
    log = read_table(spark, base_dir, "point_log")
    hourly = hourly_resample(ingest.clean_readings(log))
    return densify_hourly(hourly, tasks_for(spark, log.count())).withColumnRenamed("mean_value", "value")


def forward_fill(spark: SparkSession, base_dir: str, limit: int = 6) -> DataFrame:
    """Each point's last hourly value carried into at most six following empty hours."""
    return fill.forward_fill(point_series(spark, base_dir), SERIES_KEYS, "value", limit).select(
        "site_id", "point", "hour", "value")


def backward_fill(spark: SparkSession, base_dir: str, limit: int = 2) -> DataFrame:
    """Each point's next hourly value copied into at most two preceding empty hours."""
    return fill.backward_fill(point_series(spark, base_dir), SERIES_KEYS, "value", limit).select(
        "site_id", "point", "hour", "value")


def interpolate_gaps(spark: SparkSession, base_dir: str, limit: int = 4) -> DataFrame:
    """Linear interpolation of short gaps in each point's hourly series."""
    return fill.interpolate(point_series(spark, base_dir), SERIES_KEYS, "value", limit).select(
        "site_id", "point", "hour", "value")


def resolved_points(spark: SparkSession, base_dir: str) -> DataFrame:
    sites = read_table(spark, base_dir, "sites").select("site_id", "target_request")
    candidates = catalog_of_points(read_table(spark, base_dir, "point_log"), limit=None)
    return resolve(sites, candidates.select("site_id", "point"))


def resolve_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point each site's target request names, or null."""
    return resolved_points(spark, base_dir)


def target_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Densified hourly series of each site's resolved target point: site_id, hour, value.

    The candidate points are the points with hourly means, so the request is resolved from
    the same clean readings the series is built from. The means are saved once to the
    shared work folder: the candidate list and the series read different columns of them,
    so Spark would otherwise parse the whole export twice.
    """
    readings = ingest.clean_readings(read_table(spark, base_dir, "point_log"))
    hourly = materialize(hourly_resample(readings), "point-hours")
    sites = read_table(spark, base_dir, "sites").select("site_id", "target_request")
    candidates = hourly.select("site_id", "point").distinct()
    targets = resolve(sites, candidates).where(F.col("point").isNotNull()).select(
        "site_id", "point")
    return densify_hourly(hourly.join(targets, SERIES_KEYS, "left_semi")).select(
        "site_id", "point", "hour", F.col("mean_value").alias("value"))


def impute_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short gaps of each site's target series filled by forward, backward and linear fill."""
    series = target_series(spark, base_dir)
    return fill.impute(series, ["site_id"], "value").select("site_id", "hour", "value", "imputed")


def baseline_forecasts(series: DataFrame) -> DataFrame:
    """Long (site_id, hour, baseline, p, a) of three simple forecasts of a dense hourly series."""
    w = Window.partitionBy("site_id").orderBy("hour")
    trailing = w.rowsBetween(-TRAILING_HOURS, -1)
    mean = F.when(F.count("value").over(trailing) >= TRAILING_MIN_VALUES,
                  F.avg("value").over(trailing))
    preds = series.select(
        "site_id", "hour", F.col("value").alias("a"),
        F.array(F.struct(F.lit("previous_hour").alias("baseline"),
                         F.lag("value", 1).over(w).alias("p")),
                F.struct(F.lit("same_hour_yesterday").alias("baseline"),
                         F.lag("value", 24).over(w).alias("p")),
                F.struct(F.lit("trailing_mean_24h").alias("baseline"), mean.alias("p")))
        .alias("_b"))
    return preds.select("site_id", "hour", "a", F.explode("_b").alias("_f")).select(
        "site_id", "hour", "_f.baseline", "_f.p", "a")


def baseline_forecast_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three simple forecasts of each site's target point, scored and ranked per site."""
    pairs = baseline_forecasts(target_series(spark, base_dir)).where(
        F.col("a").isNotNull() & F.col("p").isNotNull())
    scores = pairs.groupBy("site_id", "baseline").agg(*regression_aggs()[:3])
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(
        F.asc_nulls_last("rmse"), "baseline"))
    return scores.withColumn("rank", rank.cast("int")).select(
        "site_id", "baseline", "n", "rmse", "mae", "rank")
