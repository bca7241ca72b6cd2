"""Jobs that score exported model predictions against the feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.numeric import is_finite
from sensorcast.operators import metrics as M
from sensorcast.plans.features import double_columns, drift_table, feature_table
from sensorcast.sources.tables import read_table

ENRICH_COLUMNS = ("hr0_temperature", "occupancy")


def _forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_forecasts")


def prediction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every prediction with a feature row, paired with the actual its hint names."""
    return M.hinted_pairs(_forecasts(spark, base_dir), feature_table(spark, base_dir))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE, MAPE and R-squared per model and site."""
    return M.regression_metrics(prediction_pairs(spark, base_dir), ["model_name", "site_id"])


def guarded_metrics(spark: SparkSession, base_dir: str, policy: str = "strict") -> DataFrame:
    """Per model and site metrics that flag non-finite predictions instead of failing."""
    return M.guarded_metrics(prediction_pairs(spark, base_dir), ["model_name", "site_id"], policy)


def mean_squared_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out mean squared error per model over all sites."""
    pairs = prediction_pairs(spark, base_dir)
    ok = M.finite_pair()
    err = F.when(ok, F.col("p") - F.col("a"))
    return pairs.groupBy("model_name").agg(F.count_if(ok).alias("n"), F.avg(err * err).alias("mse"))


def safe_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of predictions with actuals per model and site with a pair."""
    pairs = prediction_pairs(spark, base_dir)
    return pairs.groupBy("model_name", "site_id").agg(
        F.count_if(M.finite_pair()).alias("n"), M.correlation_agg().alias("r")).where(
        F.col("n") > 0)


def tolerance_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of predictions within 15% per model under four hit rules."""
    return M.tolerance_accuracy(prediction_pairs(spark, base_dir), ["model_name"])


def rows_within_tolerance(spark: SparkSession, base_dir: str, pct: float = M.TOLERANCE_PCT
                          ) -> DataFrame:
    """The predictions that pass the raw 15% rule."""
    pairs = prediction_pairs(spark, base_dir)
    return pairs.where(M.raw_hit(F.col("p"), F.col("a"), pct)).select(
        "model_name", "site_id", "ts", F.col("p").alias("prediction"), F.col("a").alias("actual"))


def all_finite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each model's exported predictions are non-empty and wholly finite."""
    return _forecasts(spark, base_dir).groupBy("model_name").agg(
        F.coalesce(F.bool_and(is_finite(F.col("predicted"))), F.lit(False)).alias("finite"))


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction, actual, absolute and signed percent error of every prediction."""
    return M.residual_rows(prediction_pairs(spark, base_dir))


def shared_value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest finite value over predictions and actuals per model."""
    return M.shared_value_range(prediction_pairs(spark, base_dir), ["model_name"])


def accuracy_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's raw 15% accuracy and its named band."""
    acc = tolerance_accuracy(spark, base_dir).select("model_name", F.col("acc_raw").alias("acc"))
    return M.with_band(acc, "acc")


def write_predictions_by_band(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write each model's predictions partitioned by accuracy band and model."""
    bands = accuracy_band(spark, base_dir).select("model_name", "band")
    rows = M.residual_rows(prediction_pairs(spark, base_dir)).join(bands, "model_name")
    rows.write.mode("overwrite").partitionBy("band", "model_name").parquet(out_dir)


def daily_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily maximum of predicted and actual hourly energy per model and site."""
    pairs = prediction_pairs(spark, base_dir).where(F.col("target_hint") == "hourly")
    return M.daily_peaks(pairs, ["model_name", "site_id"])


def enrich_missing_columns(spark: SparkSession, base_dir: str,
                           expected: tuple = ENRICH_COLUMNS) -> DataFrame:
    """Predictions with the expected feature columns they lack, from the feature table."""
    rows = M.forecast_rows(_forecasts(spark, base_dir))
    missing = [c for c in expected if c not in rows.columns]
    donor = feature_table(spark, base_dir).select("site_id", "ts", *missing)
    return rows.join(donor, ["site_id", "ts"], "left").select(
        "model_name", "site_id", "ts", "predicted", *expected)


def match_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target each exported model predicts, with its mse."""
    return M.match_target(M.forecast_rows(_forecasts(spark, base_dir)),
                          feature_table(spark, base_dir))


def _leaderboard_parts(spark: SparkSession, base_dir: str):
    rows = M.forecast_rows(_forecasts(spark, base_dir), dedupe=True)
    features = feature_table(spark, base_dir)
    matched = M.match_target(rows, features)
    pairs = M.matched_pairs(rows, features, matched)
    board = M.leaderboard(pairs, matched.select("model_name", "matched_target"))
    return rows, features, matched, pairs, board


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported model scored against its matched target and ranked."""
    board = _leaderboard_parts(spark, base_dir)[4]
    return board.select("model_name", "matched_target", "n", "mse", "acc15pct", "rank")


def best_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best model's prediction rows beside the actuals of its matched target."""
    _, features, matched, _, board = _leaderboard_parts(spark, base_dir)
    best = M.best_model(board).select("model_name")
    rows = M.forecast_rows(_forecasts(spark, base_dir)).join(best, "model_name", "left_semi")
    pairs = M.matched_pairs(rows, features, matched, how="left")
    return pairs.select("model_name", "site_id", "ts", F.col("p").alias("prediction"),
                        F.col("a").alias("actual"))


def write_leaderboard(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the leaderboard, the best model's predictions and the unscorable models."""
    board = model_leaderboard(spark, base_dir)
    board.write.mode("overwrite").parquet(os.path.join(out_dir, "leaderboard"))
    best_model_predictions(spark, base_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "best_model_predictions"))
    unscored = board.where(F.col("n") == 0).select("model_name")
    unscored.write.mode("overwrite").json(os.path.join(out_dir, "unscored_models"))
    return {"unscored": unscored.count()}


def holdout_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated pairs whose actual is the hinted target, or the matched one."""
    rows, features, matched, _, _ = _leaderboard_parts(spark, base_dir)
    joined = M.attach_actuals(rows, features).join(matched, "model_name", "left")
    target = F.coalesce(M.target_column_of(F.col("target_hint")), F.col("matched_target"))
    return joined.select("model_name", "site_id", "ts", "matched_target", target.alias("target"),
                         F.col("predicted").cast("double").alias("p"),
                         M.actual_of(target).alias("a"))


def holdout_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full error report per model and site on the held-out hours."""
    pairs = holdout_pairs(spark, base_dir)
    ok = M.finite_pair()
    card = pairs.groupBy("model_name", "site_id").agg(
        F.when(F.count_distinct("target") == 1, F.first("target", ignorenulls=True))
        .otherwise(F.first("matched_target", ignorenulls=True)).alias("target"),
        *M.regression_aggs(), M.correlation_agg().alias("r"),
        (100.0 * F.try_divide(F.count_if(ok & M.magnitude_hit(F.col("p"), F.col("a"))),
                              F.count_if(ok))).alias("acc15pct"))
    return card.where(F.col("n") > 0).select(
        "model_name", "site_id", "target", "n", "rmse", "mae", "mape", "r2", "r", "acc15pct")


def write_holdout_report(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the scorecard, residual rows per model and the train/hold-out drift table."""
    holdout_scorecard(spark, base_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "scorecard"))
    M.residual_rows(holdout_pairs(spark, base_dir)).write.mode("overwrite").partitionBy(
        "model_name").parquet(os.path.join(out_dir, "residuals"))
    table = feature_table(spark, base_dir)
    drift_table(table, double_columns(table)).write.mode("overwrite").parquet(
        os.path.join(out_dir, "drift"))


# Reference SQL (DuckDB dialect) over the raw tables registered under their own names.
# Each states the same result as the job of the same name, for comparison in tests.

PAIRS_SQL_PREFIX = """
WITH f AS (
  SELECT site_id, try_strptime(trim(date_time), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN isnan(energy_consumed_hourly_kw) THEN NULL ELSE energy_consumed_hourly_kw END AS a_hourly,
         CASE WHEN isnan(daily_max_energy) THEN NULL ELSE daily_max_energy END AS a_daily,
         CASE WHEN isnan(tomorrow_max_energy) THEN NULL ELSE tomorrow_max_energy END AS a_tomorrow
  FROM feature_table),
m AS (
  SELECT model_name, site_id, try_strptime(trim(date_time), '%Y-%m-%d %H:%M:%S') AS ts,
         predicted AS p, coalesce(target_hint, 'hourly') AS hint
  FROM model_forecasts),
pairs AS (
  SELECT m.model_name, m.site_id, m.ts, m.p, m.hint,
         CASE m.hint WHEN 'hourly' THEN f.a_hourly WHEN 'daily' THEN f.a_daily
                     WHEN 'tomorrow' THEN f.a_tomorrow END AS a
  FROM m JOIN f ON m.site_id = f.site_id AND m.ts = f.ts)
"""

MEAN_SQUARED_ERROR_SQL = PAIRS_SQL_PREFIX + """
SELECT model_name,
       count(*) FILTER (WHERE isfinite(p) AND isfinite(a)) AS n,
       avg((p - a) * (p - a)) FILTER (WHERE isfinite(p) AND isfinite(a)) AS mse
FROM pairs GROUP BY model_name
"""

REGRESSION_METRICS_SQL = PAIRS_SQL_PREFIX + """
, ok AS (SELECT model_name, site_id, p, a, p - a AS e FROM pairs
         WHERE isfinite(p) AND isfinite(a))
SELECT model_name, site_id, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       100 * avg(abs(e) / greatest(abs(a), 1e-9)) AS mape,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN max(a) = min(a) THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(e * e) / (count(*) * var_pop(a)) END AS r2
FROM ok GROUP BY model_name, site_id
"""

SAFE_CORRELATION_SQL = PAIRS_SQL_PREFIX + """
, ok AS (SELECT model_name, site_id, p, a FROM pairs WHERE isfinite(p) AND isfinite(a))
SELECT model_name, site_id, count(*) AS n,
       CASE WHEN count(*) < 2 OR max(p) = min(p) OR max(a) = min(a) THEN NULL
            ELSE covar_pop(p, a) / (stddev_pop(p) * stddev_pop(a)) END AS r
FROM ok GROUP BY model_name, site_id
"""

TOLERANCE_ACCURACY_SQL = PAIRS_SQL_PREFIX + """
SELECT model_name, count(*) AS n,
  100.0 * count(*) FILTER (WHERE a <> 0 AND abs(p - a) / a * 100 < 15) / count(*) AS acc_raw,
  100.0 * count(*) FILTER (WHERE abs(p - a) / (CASE WHEN a = 0 THEN 1e-6 ELSE a END) * 100 < 15)
        / count(*) AS acc_epsilon,
  100.0 * count(*) FILTER (WHERE NOT isnan(p)
                           AND abs(p - a) <= 0.15 * greatest(abs(a), 1e-8)) / count(*) AS acc_magnitude,
  100.0 * count(*) FILTER (WHERE NOT isnan(p) AND abs(p - a) <=
                           CASE hint WHEN 'hourly' THEN 15 ELSE 150 END) / count(*) AS acc_absolute
FROM pairs GROUP BY model_name
"""

ALL_FINITE_SQL = """
SELECT model_name, coalesce(bool_and(coalesce(isfinite(predicted), false)), false) AS finite
FROM model_forecasts GROUP BY model_name
"""
