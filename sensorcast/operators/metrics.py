"""Forecast evaluation: pairing predictions with actuals, error metrics, tolerance rules,
target matching and model ranking.

All metrics are grouped aggregations with conditional terms, so non-finite predictions
are flagged or skipped without raising and each group is one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.bands import accuracy_band, clipped, percent_error, zero_replaced
from sensorcast.functions.numeric import is_finite
from sensorcast.functions.timeparse import with_parsed_time

# Target aliases used in exported predictions and the feature-table column each names,
# in tie-break order.
TARGET_COLUMNS = {
    "hourly": "energy_consumed_hourly_kw",
    "daily": "daily_max_energy",
    "tomorrow": "tomorrow_max_energy",
}
DEFAULT_HINT = "hourly"
# Absolute tolerance of the ``absolute`` hit rule per target alias.
ABSOLUTE_TOLERANCE = {"hourly": 15.0, "daily": 150.0, "tomorrow": 150.0}
TOLERANCE_PCT = 15.0
MAGNITUDE_FLOOR = 1e-8
MAPE_FLOOR = 1e-9


def target_column_of(alias: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, column in reversed(list(TARGET_COLUMNS.items())):
        expr = F.when(alias == name, F.lit(column)).otherwise(expr)
    return expr


def actual_of(target_col: Column) -> Column:
    """Value of the feature-table column named by ``target_col`` (a string column)."""
    expr = F.lit(None).cast("double")
    for column in reversed(list(TARGET_COLUMNS.values())):
        expr = F.when(target_col == column, F.col(column)).otherwise(expr)
    return expr


def forecast_rows(forecasts: DataFrame, dedupe: bool = False) -> DataFrame:
    """Exported predictions with parsed ``ts``; ``dedupe`` keeps one copy of repeated rows."""
    rows = forecasts.dropDuplicates() if dedupe else forecasts
    return with_parsed_time(rows, "date_time", "ts")


def attach_actuals(rows: DataFrame, features: DataFrame, how: str = "inner") -> DataFrame:
    """Join predictions to the feature table on (site_id, ts), adding the three targets."""
    donor = features.select("site_id", "ts", *TARGET_COLUMNS.values())
    return rows.join(donor, ["site_id", "ts"], how)


def hinted_pairs(forecasts: DataFrame, features: DataFrame, default_hint: str = DEFAULT_HINT,
                 dedupe: bool = False) -> DataFrame:
    """Pairs whose actual is the column named by each row's target hint.

    Columns: model_name, site_id, ts, target_hint, target, p, a (inner join: every pair
    has a feature row; p and a may still be null or non-finite).
    """
    rows = attach_actuals(forecast_rows(forecasts, dedupe), features)
    target = target_column_of(F.coalesce(F.col("target_hint"), F.lit(default_hint)))
    return rows.select("model_name", "site_id", "ts", "target_hint", target.alias("target"),
                       F.col("predicted").cast("double").alias("p"), actual_of(target).alias("a"))


def finite_pair(p: str = "p", a: str = "a") -> Column:
    return is_finite(F.col(p)) & is_finite(F.col(a))


def regression_aggs(p: str = "p", a: str = "a", keep: Column | None = None) -> list[Column]:
    """RMSE, MAE, MAPE and R-squared over the pairs where ``keep`` holds (default finite).

    R-squared is 1 - SSE/SST with population terms; null below two pairs; for a constant
    actual it is 1 when every error is 0 and 0 otherwise.
    """
    ok = keep if keep is not None else finite_pair(p, a)
    pv, av = F.when(ok, F.col(p)), F.when(ok, F.col(a))
    err = pv - av
    n = F.count_if(ok)
    sse = F.sum(err * err)
    sst = F.var_pop(av) * n
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(F.max(av) == F.min(av), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.try_divide(sse, sst)))
    return [n.alias("n"),
            F.sqrt(F.try_divide(sse, n)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            (F.avg(F.abs(err) / F.greatest(F.abs(av), F.lit(MAPE_FLOOR))) * 100).alias("mape"),
            r2.alias("r2")]


def correlation_agg(p: str = "p", a: str = "a", keep: Column | None = None) -> Column:
    """Pearson correlation with population terms; null when a side is constant or n < 2."""
    ok = keep if keep is not None else finite_pair(p, a)
    pv, av = F.when(ok, F.col(p)), F.when(ok, F.col(a))
    r = F.try_divide(F.covar_pop(pv, av), F.stddev_pop(pv) * F.stddev_pop(av))
    constant = (F.max(pv) == F.min(pv)) | (F.max(av) == F.min(av))
    return F.when((F.count_if(ok) < 2) | constant, F.lit(None).cast("double")).otherwise(r)


def regression_metrics(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Metrics of finite pairs per group; groups without a finite pair are absent."""
    return pairs.groupBy(*keys).agg(*regression_aggs()).where(F.col("n") > 0)


def guarded_metrics(pairs: DataFrame, keys: list[str], policy: str = "strict") -> DataFrame:
    """Metrics that flag non-finite pairs instead of failing.

    ``strict``: any null or non-finite pair sets ``ok`` false and the metrics null.
    ``drop``: such pairs are left out; ``ok`` is false only when none remains.
    """
    bad = ~finite_pair()
    out = pairs.groupBy(*keys).agg(F.count_if(bad).alias("n_bad"), *regression_aggs())
    metrics = ["rmse", "mae", "mape", "r2"]
    if policy == "strict":
        ok = F.col("n_bad") == 0
    elif policy == "drop":
        ok = F.col("n") > 0
    else:
        raise ValueError(f"unknown policy {policy!r}")
    out = out.withColumn("ok", ok)
    return out.select(*keys, "ok", "n_bad",
                      *[F.when(F.col("ok"), F.col(m)).alias(m) for m in metrics])


def raw_hit(p: Column, a: Column, pct: float = TOLERANCE_PCT) -> Column:
    """|p - a| / a * 100 < pct: a zero actual never hits, a negative one always does."""
    return F.coalesce(F.try_divide(F.abs(p - a), a) * 100 < pct, F.lit(False))


def epsilon_hit(p: Column, a: Column, pct: float = TOLERANCE_PCT) -> Column:
    return raw_hit(p, zero_replaced(a), pct)


def magnitude_hit(p: Column, a: Column, pct: float = TOLERANCE_PCT) -> Column:
    """|p - a| <= pct/100 * max(|a|, 1e-8)."""
    hit = F.abs(p - a) <= (pct / 100) * F.greatest(F.abs(a), F.lit(MAGNITUDE_FLOOR))
    return F.coalesce(hit & ~F.isnan(p) & ~F.isnan(a), F.lit(False))


def absolute_hit(p: Column, a: Column, tolerance: Column) -> Column:
    return F.coalesce((F.abs(p - a) <= tolerance) & ~F.isnan(p), F.lit(False))


def absolute_tolerance(target: Column) -> Column:
    expr = F.lit(None).cast("double")
    for alias, tol in ABSOLUTE_TOLERANCE.items():
        expr = F.when(target == TARGET_COLUMNS[alias], F.lit(tol)).otherwise(expr)
    return expr


def tolerance_accuracy(pairs: DataFrame, keys: list[str], pct: float = TOLERANCE_PCT) -> DataFrame:
    """Percent of all pairs (nulls included) that hit under each of the four rules."""
    p, a = F.col("p"), F.col("a")
    n = F.count(F.lit(1))

    def pct_of(hit):
        return (100.0 * F.count_if(hit) / n)
    return pairs.groupBy(*keys).agg(
        n.alias("n"),
        pct_of(raw_hit(p, a, pct)).alias("acc_raw"),
        pct_of(epsilon_hit(p, a, pct)).alias("acc_epsilon"),
        pct_of(magnitude_hit(p, a, pct)).alias("acc_magnitude"),
        pct_of(absolute_hit(p, a, absolute_tolerance(F.col("target")))).alias("acc_absolute"))


def residual_rows(pairs: DataFrame) -> DataFrame:
    """Prediction, actual, absolute difference and signed percent error (clipped to +-50)."""
    p, a = F.col("p"), F.col("a")
    pct = percent_error(p, a)
    return pairs.select("model_name", "site_id", "ts", p.alias("prediction"), a.alias("actual"),
                        F.abs(p - a).alias("difference"), pct.alias("pct_error"),
                        clipped(pct).alias("pct_clipped"))


def shared_value_range(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest and highest finite value over predictions and zero-replaced actuals together."""
    p = F.when(is_finite(F.col("p")), F.col("p"))
    a = zero_replaced(F.when(is_finite(F.col("a")), F.col("a")))
    return pairs.groupBy(*keys).agg(F.least(F.min(p), F.min(a)).alias("lo"),
                                    F.greatest(F.max(p), F.max(a)).alias("hi"))


def daily_peaks(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Daily maximum of finite predictions and of actuals; days lacking either are absent."""
    out = pairs.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        F.max(F.when(is_finite(F.col("p")), F.col("p"))).alias("max_predicted"),
        F.max("a").alias("max_actual"))
    return out.where(F.col("max_predicted").isNotNull() & F.col("max_actual").isNotNull())


def candidate_scores(rows: DataFrame) -> DataFrame:
    """Per model and candidate target: mse and correlation of the finite pairs.

    ``rows`` has model_name, predicted and the three target columns.
    """
    structs = [F.struct(F.lit(i).alias("order"), F.lit(col).alias("target"),
                        F.col(col).alias("a"))
               for i, col in enumerate(TARGET_COLUMNS.values())]
    long = rows.select("model_name", F.col("predicted").cast("double").alias("p"),
                       F.explode(F.array(*structs)).alias("_c")).select(
        "model_name", "p", "_c.order", "_c.target", "_c.a")
    ok = finite_pair()
    err = F.when(ok, F.col("p") - F.col("a"))
    return long.groupBy("model_name", "order", "target").agg(
        F.avg(err * err).alias("mse"), correlation_agg().alias("r"))


def match_target(forecasts_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Which target each model predicts: a hint shared by every row wins; otherwise the
    lowest mse, then the highest |r|, then the order hourly, daily, tomorrow.

    ``forecasts_rows`` are predictions with parsed ``ts``. Output: model_name,
    matched_target (a feature-table column name, null when nothing can be matched), mse.
    """
    hints = forecasts_rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("target_hint").alias("_hinted"),
        F.min("target_hint").alias("_hint_lo"), F.max("target_hint").alias("_hint_hi"))
    forced = F.when((F.col("_rows") == F.col("_hinted")) & (F.col("_hint_lo") == F.col("_hint_hi")),
                    target_column_of(F.col("_hint_lo")))
    hints = hints.select("model_name", forced.alias("forced"))
    scores = candidate_scores(attach_actuals(forecasts_rows, features))
    ranked = scores.join(hints, "model_name", "right")
    w = Window.partitionBy("model_name").orderBy(
        F.desc(F.coalesce(F.col("target") == F.col("forced"), F.lit(False))),
        F.asc_nulls_last("mse"), F.desc_nulls_last(F.abs(F.col("r"))), F.asc("order"))
    best = ranked.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    usable = F.col("forced").isNotNull() | F.col("mse").isNotNull()
    return best.select("model_name",
                       F.when(usable, F.coalesce(F.col("forced"), F.col("target")))
                       .alias("matched_target"),
                       F.when(usable, F.col("mse")).alias("mse"))


def matched_pairs(rows: DataFrame, features: DataFrame, matched: DataFrame,
                  how: str = "inner") -> DataFrame:
    """Predictions paired with the actual of their model's matched target."""
    joined = attach_actuals(rows, features, how).join(matched.select("model_name", "matched_target"),
                                                      "model_name", "left")
    return joined.select("model_name", "site_id", "ts", "target_hint", "matched_target",
                         F.col("predicted").cast("double").alias("p"),
                         actual_of(F.col("matched_target")).alias("a"))


def leaderboard(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: finite pairs, mse, magnitude-rule accuracy and rank.

    Rank 1 has the lowest mse; ties go to the higher accuracy, then the name. Models
    without a pair get n 0, null scores and the last ranks, by name. The ranking runs over
    one row per model, so its single ordered partition holds only the model list.
    """
    ok = finite_pair()
    err = F.when(ok, F.col("p") - F.col("a"))
    scores = pairs.groupBy("model_name").agg(
        F.count_if(ok).alias("n"), F.avg(err * err).alias("mse"),
        (100.0 * F.try_divide(F.count_if(ok & magnitude_hit(F.col("p"), F.col("a"))),
                              F.count_if(ok))).alias("acc15pct"))
    board = models.join(scores, "model_name", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    board = board.withColumns({"mse": F.when(F.col("n") > 0, F.col("mse")),
                               "acc15pct": F.when(F.col("n") > 0, F.col("acc15pct"))})
    w = Window.orderBy(F.asc_nulls_last("mse"), F.desc_nulls_last("acc15pct"), "model_name")
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def best_model(board: DataFrame, rel_tol: float = 1e-5, abs_tol: float = 1e-8) -> DataFrame:
    """The single best model: among mse within ``abs_tol + rel_tol * min`` of the minimum,
    the highest accuracy, then the smallest name. One row (or none)."""
    scored = board.where(F.col("mse").isNotNull()).withColumn(
        "_min", F.min("mse").over(Window.partitionBy()))
    near = scored.where(F.col("mse") <= F.col("_min") + abs_tol + rel_tol * F.col("_min"))
    w = Window.orderBy(F.desc_nulls_last("acc15pct"), "model_name")
    return near.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_min")


def with_band(df: DataFrame, acc: str) -> DataFrame:
    return df.withColumn("band", accuracy_band(F.col(acc)))
