"""Window forecasters on MLlib.

A forecaster maps a window of standardized rows to a standardized label. The model is a
gradient-boosted tree regressor fitted to the label's departure from an anchor -- the
last observed value of the series (persistence) or another naive forecast -- so the trees
learn corrections to a strong baseline; boosting stops early on a validation split when
one is given. One model is fitted across all series, each standardized with its own
statistics, so the fit is a distributed MLlib job whatever the number of sites.

Searches fit their trials from one persisted training frame on a small thread pool; each
trial is an ordinary Spark job, so trials share the cluster rather than the driver.
"""

from __future__ import annotations

import json
import os
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.session import materialize

FEATURES = "features"
RESIDUAL = "residual"
VALIDATION = "is_validation"

# The searched settings: three values each of tree depth, learning rate and row sampling.
SEARCH_SPACE = {
    "max_depth": [2, 3, 4],
    "step_size": [0.05, 0.1, 0.2],
    "subsampling_rate": [0.6, 0.8, 1.0],
}
DEFAULT_PARAMS = {"max_depth": 3, "step_size": 0.1, "subsampling_rate": 0.8}


@dataclass
class TrialResult:
    trial: int
    params: dict
    status: str
    score: float | None
    model: GBTRegressionModel | None = field(default=None, repr=False)


def flat_window_vector(x: str = "x", extra: list[str] | None = None) -> Column:
    """All window values, row after row, plus optional scalar columns, as a vector."""
    parts = [F.flatten(F.col(x))]
    if extra:
        parts.append(F.array(*[F.col(c).cast("double") for c in extra]))
    return array_to_vector(F.concat(*parts))


def summary_window_vector(x: str = "x", extra: list[str] | None = None) -> Column:
    """The window's last row and its per-feature mean, plus optional scalars, as a vector.

    Keeps wide windows (hundreds of derived features x 24 rows) at a width a tree model
    fits quickly, while still seeing the whole window.
    """
    rows = F.col(x)
    last = F.element_at(rows, -1)
    zero = F.transform(last, lambda v: F.lit(0.0))
    total = F.aggregate(rows, zero, lambda acc, r: F.zip_with(acc, r, lambda a, b: a + b))
    mean = F.transform(total, lambda s: s / F.size(rows))
    parts = [last, mean]
    if extra:
        parts.append(F.array(*[F.col(c).cast("double") for c in extra]))
    return array_to_vector(F.concat(*parts))


def sized_for_training(df: DataFrame) -> DataFrame:
    """Save a training frame to the shared work folder and cache what is read back.

    Iterative learners run one job per iteration over every partition; the saved table is
    read in partitions sized by its bytes, so small frames are not spread thin over the
    shuffle default and large ones keep their width.
    """
    return materialize(df, "windows").persist(StorageLevel.MEMORY_AND_DISK)


def regressor(params: dict, seed: int, max_iter: int, validation: bool) -> GBTRegressor:
    gbt = GBTRegressor(featuresCol=FEATURES, labelCol=RESIDUAL, predictionCol="delta",
                       maxIter=max_iter, maxDepth=int(params["max_depth"]),
                       stepSize=float(params["step_size"]),
                       subsamplingRate=float(params["subsampling_rate"]), seed=seed,
                       lossType="squared")
    if validation:
        gbt = gbt.setValidationIndicatorCol(VALIDATION)
    return gbt


def with_residual(df: DataFrame, label: str = "label_z", anchor: str = "anchor_z") -> DataFrame:
    return df.withColumn(RESIDUAL, F.col(label) - F.col(anchor))


def labelled(df: DataFrame) -> DataFrame:
    """Windows whose residual is a number; a window without a label or anchor (a series
    whose statistics are undefined) cannot be learned from."""
    return with_residual(df).where(F.col(RESIDUAL).isNotNull() & ~F.isnan(RESIDUAL))


def fit(train: DataFrame, params: dict, seed: int = 42, max_iter: int = 30,
        validation: DataFrame | None = None) -> GBTRegressionModel:
    """Fit on ``train`` (features, label_z, anchor_z); stop early on ``validation`` rows
    when there are any."""
    data = labelled(train).withColumn(VALIDATION, F.lit(False))
    if validation is not None:
        validation = labelled(validation)
        if validation.limit(1).count() == 0:
            validation = None
    if validation is not None:
        data = data.unionByName(validation.withColumn(VALIDATION, F.lit(True)))
    return regressor(params, seed, max_iter, validation is not None).fit(data)


def predict(model: GBTRegressionModel, windows: DataFrame) -> DataFrame:
    """Adds ``prediction_z`` = anchor + learned correction."""
    scored = model.transform(windows)
    return scored.withColumn("prediction_z", F.col("anchor_z") + F.col("delta")).drop("delta")


def draw_trials(n_trials: int = 12, seed: int = 42, space: dict = SEARCH_SPACE) -> list[dict]:
    """``n_trials`` draws with replacement from the grid, fixed by ``seed``."""
    rng = random.Random(seed)
    keys = sorted(space)
    return [{k: rng.choice(space[k]) for k in keys} for _ in range(n_trials)]


def grid(space: dict = SEARCH_SPACE) -> list[dict]:
    keys = sorted(space)
    combos = [{}]
    for k in keys:
        combos = [dict(c, **{k: v}) for c in combos for v in space[k]]
    return combos


def run_trials(param_list: list[dict], run_one, parallelism: int = 8) -> list[TrialResult]:
    """Run ``run_one(trial, params) -> (score, model)`` for each draw; failures are recorded."""
    def guarded(item):
        trial, params = item
        try:
            score, model = run_one(trial, params)
            return TrialResult(trial, params, "finished", score, model)
        except Exception as exc:  # a failed fit is a failed trial, not a failed search
            return TrialResult(trial, {**params, "error": type(exc).__name__}, "failed", None)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(guarded, enumerate(param_list, start=1)))


def trials_frame(spark: SparkSession, results: list[TrialResult]) -> DataFrame:
    """One row per trial: trial, params, status, score, best (lowest finite, earliest)."""
    rows = [(r.trial, {k: str(v) for k, v in r.params.items()}, r.status,
             float(r.score) if r.score is not None else None) for r in results]
    df = spark.createDataFrame(rows, "trial int, params map<string,string>, status string, "
                                     "score double")
    finite = [r for r in results if r.score is not None and r.score == r.score
              and abs(r.score) != float("inf")]
    best = min(finite, key=lambda r: (r.score, r.trial)).trial if finite else None
    return df.withColumn("best", F.coalesce(F.col("trial") == F.lit(best), F.lit(False)))


def append_trial_log(spark: SparkSession, log_dir: str, result: TrialResult) -> None:
    """Append one JSON record for a finished or failed trial (one folder per trial)."""
    record = {"trial": result.trial, "params": json.dumps(result.params), "status": result.status,
              "score": result.score}
    spark.createDataFrame([record], "trial int, params string, status string, score double") \
        .write.mode("append").json(os.path.join(log_dir, f"trial={result.trial}"))


def save_bundle(model: GBTRegressionModel, stats: DataFrame, manifest: list[str],
                path: str, settings: dict) -> None:
    """Save the model, its scaler statistics, its input manifest and its settings together."""
    model.write().overwrite().save(os.path.join(path, "model"))
    stats.write.mode("overwrite").parquet(os.path.join(path, "scaler"))
    spark = stats.sparkSession
    spark.createDataFrame([(i + 1, n) for i, n in enumerate(manifest)],
                          "position int, name string").write.mode("overwrite").parquet(
        os.path.join(path, "manifest"))
    spark.createDataFrame([(json.dumps(settings),)], "settings string").write.mode(
        "overwrite").json(os.path.join(path, "settings"))


@dataclass
class Bundle:
    model: GBTRegressionModel
    stats: DataFrame
    manifest: list[str]
    settings: dict


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    model = GBTRegressionModel.load(os.path.join(path, "model"))
    stats = spark.read.parquet(os.path.join(path, "scaler"))
    manifest = [r["name"] for r in spark.read.parquet(os.path.join(path, "manifest"))
                .orderBy("position").collect()]
    settings = json.loads(spark.read.json(os.path.join(path, "settings")).first()["settings"])
    return Bundle(model, stats, manifest, settings)
