"""Training jobs over the pre-joined feature table: window preparation, a forecaster fit
with early stopping, saved-model scoring, random and grid searches, repeated seeded fits,
loss curves and a later-period evaluation."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.calendar import add_calendar_features
from sensorcast.models import forecaster as fc
from sensorcast.models import linear
from sensorcast.operators import metrics as M
from sensorcast.operators import quality, scaling, windows
from sensorcast.operators.metrics import raw_hit, regression_aggs
from sensorcast.plans.features import (HOURLY_TARGET, KEYS, ORDER, PEAK_TARGET, TARGETS,
                                       double_columns, drift_table, feature_table,
                                       input_features)
from sensorcast.functions.bands import accuracy_band
from sensorcast.session import materialize, scratch_path

PEAK_ANCHOR = "daily_max_energy"
N_TRIALS = 12
SEARCH_SEED = 42
N_RUNS = 10
RUN_BUDGET = 20
TRIAL_BUDGET = 20
GRID_BUDGETS = (10, 50)
# The linear grid: three values each of ridge strength, L1 share and convergence tolerance.
LINEAR_GRID = {"reg_param": [0.001, 0.01, 0.1], "elastic_net": [0.0, 0.5, 1.0],
               "tol": [1e-6, 1e-4, 1e-2]}


@dataclass
class Prepared:
    windows: DataFrame      # keys, end_ts, label_ts, label_z, label_raw, anchor_z, split, features
    stats: DataFrame        # long scaler statistics (keys, feature, n, mean, scale)
    features: list[str]     # per-row feature names, in window order
    label: str


def _label_stats(stats: DataFrame, label: str) -> DataFrame:
    return stats.where(F.col("feature") == label).select(
        *KEYS, F.col("mean").alias("label_mean"), F.col("scale").alias("label_scale"))


def prepare_windows(table: DataFrame, length: int, horizon: int, label: str, anchor: str,
                    split: str = "chronological", seed: int = SEARCH_SEED,
                    feats: list[str] | None = None, complete_cols: list[str] | None = None,
                    vector: str = "flat") -> Prepared:
    """Complete rows -> per-site standardized windows with split, anchor and feature vector.

    Chronological splits fit the scaler on the rows up to the last training window; random
    splits fit it on all rows.
    """
    feats = feats or input_features(table)
    complete = quality.complete_cases(table, complete_cols or double_columns(table))
    raw = windows.sequence_windows(complete, KEYS, ORDER, feats, label, length, horizon)
    if split == "chronological":
        assigned = windows.chronological_split(raw, KEYS).select(*KEYS, "end_ts", "split")
        cutoff = assigned.where(F.col("split") == "train").groupBy(*KEYS).agg(
            F.max("end_ts").alias("_cutoff"))
        fit_rows = complete.join(cutoff, KEYS).where(F.col("ts") <= F.col("_cutoff"))
    else:
        assigned = windows.random_split(raw, KEYS, seed).select(*KEYS, "end_ts", "split")
        fit_rows = complete
    stats = scaling.fit_scaler(fit_rows, KEYS, feats + [label])
    z = scaling.standardize_columns(complete.withColumn("label_raw", F.col(label))
                                    .withColumn("_anchor", F.col(anchor).cast("double")),
                                    stats, KEYS, feats)
    z = z.join(_label_stats(stats, label), KEYS, "left").withColumns({
        "label_z": (F.col("label_raw") - F.col("label_mean")) / F.col("label_scale"),
        "anchor_z": (F.col("_anchor") - F.col("label_mean")) / F.col("label_scale")})
    z = z.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in feats})
    # The split joins the single rows: a window is as wide as all its rows and is not shuffled.
    splits = assigned.groupBy(*KEYS, F.col("end_ts").alias("ts")).agg(F.collect_list("split").alias("_splits"))
    wins = windows.sequence_windows(z.join(splits, [*KEYS, "ts"], "left"), KEYS, ORDER, feats, "label_z",
                                    length, horizon, end_extra=("anchor_z", "_splits"), label_extra=("label_raw",))
    wins = wins.withColumnRenamed("label", "label_z").withColumn("split", F.explode("_splits"))
    vec = fc.flat_window_vector() if vector == "flat" else fc.summary_window_vector()
    wins = fc.sized_for_training(wins.withColumn(fc.FEATURES, vec).drop("x", "_splits"))
    return Prepared(wins, stats, feats, label)


def unscale(prepared: Prepared, scored: DataFrame) -> DataFrame:
    """Add ``prediction`` in the label's units from ``prediction_z``."""
    joined = scored.join(_label_stats(prepared.stats, prepared.label), KEYS, "left")
    return joined.withColumn("prediction", F.col("prediction_z") * F.col("label_scale")
                             + F.col("label_mean"))


def horizon_prepared(spark: SparkSession, base_dir: str) -> Prepared:
    return prepare_windows(feature_table(spark, base_dir), 24, 1, HOURLY_TARGET, HOURLY_TARGET)


def _split(p: Prepared, name: str) -> DataFrame:
    return p.windows.where(F.col("split") == name)


def fit_horizon_model(p: Prepared, params: dict = fc.DEFAULT_PARAMS, seed: int = SEARCH_SEED,
                      budget: int = 50):
    val = _split(p, "validation")
    return fc.fit(_split(p, "train"), params, seed, budget, validation=val)


def fit_forecaster(spark: SparkSession, base_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Fit across all sites on 24-row windows and predict every test window (unscaled).

    The fitted model is saved with its scaler statistics and manifest in ``bundle_dir``
    (a new folder under the shared work folder by default).
    """
    p = horizon_prepared(spark, base_dir)
    model = fit_horizon_model(p)
    bundle_dir = bundle_dir or scratch_path(spark, "forecaster")
    fc.save_bundle(model, p.stats, p.features, bundle_dir,
                   {"length": 24, "horizon": 1, "label": p.label, "anchor": HOURLY_TARGET})
    scored = unscale(p, fc.predict(model, _split(p, "test")))
    return scored.select(*KEYS, "end_ts", "prediction", F.col("label_raw").alias("label"))


def predict_with_bundle(spark: SparkSession, base_dir: str, bundle_dir: str) -> DataFrame:
    """Score every 24-row window with a saved forecaster and the statistics saved beside it."""
    bundle = fc.load_bundle(spark, bundle_dir)
    table = feature_table(spark, base_dir)
    feats = input_features(table)
    if feats != bundle.manifest:
        raise ValueError(f"window columns {feats} do not match the saved manifest "
                         f"{bundle.manifest}")
    complete = quality.complete_cases(table, double_columns(table))
    z = scaling.standardize_columns(complete.withColumn("_anchor", F.col(HOURLY_TARGET)),
                                    bundle.stats, KEYS, feats)
    z = z.join(_label_stats(bundle.stats, HOURLY_TARGET), KEYS, "left").withColumn(
        "anchor_z", (F.col("_anchor") - F.col("label_mean")) / F.col("label_scale"))
    wins = windows.sequence_windows(z, KEYS, ORDER, feats, HOURLY_TARGET, 24, 1,
                                    end_extra=("anchor_z", "label_mean", "label_scale"))
    width = F.size(F.flatten("x"))
    checked = wins.withColumn("x", F.when(width == len(bundle.manifest) * 24, F.col("x"))
                              .otherwise(F.raise_error(F.lit("window width differs from the "
                                                              "saved manifest"))))
    scored = fc.predict(bundle.model, checked.withColumn(fc.FEATURES, fc.flat_window_vector()))
    return scored.select(*KEYS, "end_ts", (F.col("prediction_z") * F.col("label_scale")
                                           + F.col("label_mean")).alias("prediction"))


def predict_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save a forecaster, reload it and predict every 24-row window."""
    bundle_dir = scratch_path(spark, "forecaster")
    fit_forecaster(spark, base_dir, bundle_dir).count()
    return predict_with_bundle(spark, base_dir, bundle_dir)


def _materialized(spark: SparkSession, result: DataFrame, prepared: Prepared) -> DataFrame:
    """Save a per-run or per-site result to the shared work folder, then release the
    persisted windows it was computed from."""
    saved = materialize(result, "scores")
    prepared.windows.unpersist()
    return saved


def _rmse(df: DataFrame) -> float | None:
    row = df.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label_raw"), 2))).alias("r")).first()
    return None if row is None else row["r"]


def search(spark: SparkSession, p: Prepared, params: list[dict], log_dir: str | None = None,
           budget: int = TRIAL_BUDGET) -> list[fc.TrialResult]:
    """Fit each draw on the train split; score unscaled validation RMSE (train RMSE when
    there is no validation window). Each finished or failed trial is logged as JSON."""
    train, val = _split(p, "train"), _split(p, "validation")
    has_val = val.limit(1).count() > 0

    def run_one(trial, trial_params):
        model = fc.fit(train, trial_params, SEARCH_SEED + trial, budget)
        scored = unscale(p, fc.predict(model, val if has_val else train))
        return _rmse(scored), model

    results = fc.run_trials(params, run_one)
    if log_dir:
        for result in results:
            fc.append_trial_log(spark, log_dir, result)
    return results


def random_search(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Twelve seeded draws from the 27-point space, scored on unscaled validation RMSE."""
    p = horizon_prepared(spark, base_dir)
    log_dir = log_dir or scratch_path(spark, "trials")
    results = search(spark, p, fc.draw_trials(N_TRIALS, SEARCH_SEED), log_dir)
    p.windows.unpersist()
    trials = fc.trials_frame(spark, results)
    trials.where("best").write.mode("overwrite").json(os.path.join(log_dir, "best"))
    return trials


def _linear_scores(p: Prepared, models: dict) -> dict[int, tuple]:
    """(mse, share of hits within 10%) of each model by its trial, from one pass over the test windows."""
    scored = _split(p, "test")
    for model in models.values():
        scored = model.transform(scored)
    deltas = [F.struct(F.lit(t).alias("trial"), F.col(f"delta_{t}").alias("delta")) for t in models]
    if not deltas:
        return {}
    long = scored.select(*KEYS, "anchor_z", "label_raw", F.inline(F.array(*deltas)))
    long = unscale(p, long.withColumn("prediction_z", F.col("anchor_z") + F.col("delta")))
    found = long.groupBy("trial").agg(
        F.avg(F.pow(F.col("prediction") - F.col("label_raw"), 2)).alias("mse"),
        (100.0 * F.try_divide(F.count_if(raw_hit(F.col("prediction"), F.col("label_raw"), 10.0)),
                              F.count(F.lit(1)))).alias("acc"))
    return {r["trial"]: (r["mse"], r["acc"]) for r in found.collect()}


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configuration of a 27-point linear grid at budgets of 10 and 50 iterations,
    scored by hold-out mse and the raw 10% accuracy."""
    p = horizon_prepared(spark, base_dir)
    train, factor = linear.equivalent_rows(fc.labelled(_split(p, "train")), fc.FEATURES, fc.RESIDUAL)
    train = train.persist()
    jobs = [(cfg, budget) for cfg in fc.grid(LINEAR_GRID) for budget in GRID_BUDGETS]

    def run_one(trial, item):
        cfg, budget = item["cfg"], item["budget"]
        lr = LinearRegression(featuresCol=fc.FEATURES, labelCol=fc.RESIDUAL, predictionCol=f"delta_{trial}",
                              maxIter=budget, regParam=cfg["reg_param"] * factor,
                              elasticNetParam=cfg["elastic_net"], tol=cfg["tol"],
                              solver="l-bfgs")
        return None, lr.fit(train)

    results = fc.run_trials([{"cfg": c, "budget": b} for c, b in jobs], run_one)
    scores = _linear_scores(p, {r.trial: r.model for r in results if r.model is not None})
    train.unpersist()
    p.windows.unpersist()
    rows = []
    for r, (cfg, budget) in zip(results, jobs):
        mse, acc = scores.get(r.trial, (None, None))
        rows.append(((r.trial + 1) // 2, {k: str(v) for k, v in cfg.items()}, budget, mse, acc))
    return spark.createDataFrame(rows, "trial int, params map<string,string>, budget int, "
                                       "mse double, acc10pct double")


def peak_prepared(spark: SparkSession, base_dir: str, operating: bool = False) -> Prepared:
    """10-row windows labelled with tomorrow's peak, anchored on today's peak, random split.

    ``operating`` keeps hours from 05:00 and adds the calendar columns as features; rows then only
    need their features and the label. Otherwise they must be complete in every column.
    """
    table = feature_table(spark, base_dir)
    if operating:
        table = add_calendar_features(quality.operating_hours(table))
    feats = numeric_inputs(table)
    return prepare_windows(table, 10, 0, PEAK_TARGET, PEAK_ANCHOR, split="random", feats=feats,
                           complete_cols=feats + [PEAK_TARGET] if operating else None)


def numeric_inputs(table: DataFrame) -> list[str]:
    """Every numeric column except the targets and keys, in table order."""
    return [f.name for f in table.schema.fields
            if f.dataType.typeName() == "double" and f.name not in TARGETS]


@dataclass
class Runs:
    prepared: Prepared
    scored: DataFrame     # run_id, keys, end_ts, prediction, label_raw (test windows)
    losses: DataFrame     # run_id, iteration, loss


def repeated_fits(spark: SparkSession, p: Prepared, n_runs: int = N_RUNS,
                  budget: int = RUN_BUDGET) -> Runs:
    """Fit one configuration with ``n_runs`` seeds on the same split."""
    train, test = _split(p, "train"), _split(p, "test")
    results = fc.run_trials([dict(fc.DEFAULT_PARAMS, seed=i) for i in range(1, n_runs + 1)],
                            lambda trial, params: (None, fc.fit(train, params, params["seed"], budget)))
    scored, losses = None, []
    for r in results:
        if r.model is None:
            raise RuntimeError(f"run {r.trial} failed: {r.params}")
        s = unscale(p, fc.predict(r.model, test)).withColumn("run_id", F.lit(r.trial))
        scored = s if scored is None else scored.unionByName(s)
        curve = r.model.evaluateEachIteration(fc.labelled(train), "squared")
        losses += [(r.trial, i + 1, float(v)) for i, v in enumerate(curve)]
    loss_df = spark.createDataFrame(losses, "run_id int, iteration int, loss double")
    return Runs(p, scored.select("run_id", *KEYS, "end_ts", "prediction", "label_raw"), loss_df)


def _run_scores(scored: DataFrame, keys: list[str]) -> DataFrame:
    p, a = F.col("prediction"), F.col("label_raw")
    out = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.pow(p - a, 2)).alias("mse"),
        (100.0 * F.count_if(raw_hit(p, a)) / F.count(F.lit(1))).alias("acc15pct"))
    return out.withColumn("band", accuracy_band(F.col("acc15pct")))


def repeat_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten seeded fits of one configuration on one random split, each scored."""
    runs = repeated_fits(spark, peak_prepared(spark, base_dir))
    scores = _run_scores(runs.scored, ["run_id"]).select(
        "run_id", "n_test", "mse", "acc15pct", "band")
    return _materialized(spark, scores, runs.prepared)


def write_runs_by_band(runs: Runs, out_dir: str) -> None:
    """Write each run's predictions under its accuracy band."""
    bands = _run_scores(runs.scored, ["run_id"]).select("run_id", "band")
    runs.scored.join(bands, "run_id").write.mode("overwrite").partitionBy(
        "band", "run_id").parquet(out_dir)


def loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training loss after each boosting iteration of each of the ten runs."""
    runs = repeated_fits(spark, peak_prepared(spark, base_dir))
    return _materialized(spark, runs.losses, runs.prepared)


def train_peak_model_from_feature_table(spark: SparkSession, base_dir: str,
                                        out_dir: str | None = None) -> DataFrame:
    """Tomorrow's-peak model per site from operating hours with calendar features, fitted
    ten times on one random split; one score row per site and run. Predictions by band,
    loss curves, the manifest and the model bundle are written to ``out_dir``."""
    p = peak_prepared(spark, base_dir, operating=True)
    runs = repeated_fits(spark, p)
    out_dir = out_dir or scratch_path(spark, "peak-model")
    write_runs_by_band(runs, os.path.join(out_dir, "predictions"))
    runs.losses.write.mode("overwrite").parquet(os.path.join(out_dir, "loss_curve"))
    spark.createDataFrame([(i + 1, n, "feature") for i, n in enumerate(p.features)]
                          + [(len(p.features) + 1, PEAK_TARGET, "target")],
                          "position int, name string, role string").write.mode(
        "overwrite").parquet(os.path.join(out_dir, "manifest"))
    final = fc.fit(_split(p, "train"), fc.DEFAULT_PARAMS, 1, RUN_BUDGET)
    fc.save_bundle(final, p.stats, p.features, os.path.join(out_dir, "bundle"),
                   {"length": 10, "horizon": 0, "label": PEAK_TARGET, "first_hour": 5})
    scores = _run_scores(runs.scored, [*KEYS, "run_id"]).select(
        "site_id", "run_id", "n_test", "mse", "acc15pct", "band")
    return _materialized(spark, scores, p)


def evaluate_holdout(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     later_ratio: float = 0.1) -> DataFrame:
    """Fit on each site's earlier hours and score the last 10% with training statistics.

    The model is the horizon forecaster's kind on 10-row windows labelled with tomorrow's
    peak; windows of the later period are built from its own rows. Residuals and the drift
    table of the period are written to ``out_dir``.
    """
    table = feature_table(spark, base_dir)
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    rn = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*ORDER))
    marked = table.withColumn("_later", rn > n - F.floor(n * later_ratio))
    earlier = marked.where(~F.col("_later")).drop("_later")
    later = marked.where(F.col("_later")).drop("_later")
    p = prepare_windows(earlier, 10, 0, PEAK_TARGET, PEAK_ANCHOR)
    model = fc.fit(_split(p, "train"), fc.DEFAULT_PARAMS, SEARCH_SEED, 50,
                   validation=_split(p, "validation"))
    feats = p.features
    complete = quality.complete_cases(later, double_columns(later))
    z = scaling.standardize_columns(complete.withColumn("label_raw", F.col(PEAK_TARGET))
                                    .withColumn("_anchor", F.col(PEAK_ANCHOR)), p.stats, KEYS, feats)
    z = z.join(_label_stats(p.stats, PEAK_TARGET), KEYS, "left").withColumn(
        "anchor_z", (F.col("_anchor") - F.col("label_mean")) / F.col("label_scale"))
    z = z.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in feats})
    wins = windows.sequence_windows(z, KEYS, ORDER, feats, "label_raw", 10, 0,
                                    end_extra=("anchor_z",))
    scored = unscale(p, fc.predict(model, wins.withColumn(fc.FEATURES, fc.flat_window_vector())))
    pairs = scored.select(*KEYS, "end_ts", F.col("prediction").alias("p"), F.col("label").alias("a"))
    if out_dir:
        pairs.select(*KEYS, F.col("end_ts").alias("ts"), F.lit("holdout").alias("model_name"),
                     "p", "a").transform(M.residual_rows).write.mode("overwrite").parquet(
            os.path.join(out_dir, "residuals"))
        drift = drift_table(table, double_columns(table), later_ratio)
        drift.write.mode("overwrite").parquet(os.path.join(out_dir, "drift"))
    return pairs.groupBy(*KEYS).agg(
        *regression_aggs(), (100.0 * F.count_if(raw_hit(F.col("p"), F.col("a")))
                             / F.count(F.lit(1))).alias("acc15pct")).select(
        "site_id", "n", "rmse", "mae", "mape", "r2", "acc15pct")
