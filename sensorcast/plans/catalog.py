"""Jobs over model listings and saved models: the first available input, a de-duplicated
model catalog, and scoring every catalogued model on one prepared dataset."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.models import forecaster as fc
from sensorcast.operators.metrics import magnitude_hit
from sensorcast.plans import training
from sensorcast.session import materialize, scratch_path
from sensorcast.sources import readers
from sensorcast.sources.first_available import first_available


def read_first_available(spark: SparkSession, base_dir: str,
                         candidates: tuple = ("feature_table_holdout.parquet",
                                              "feature_table.parquet"),
                         pattern: str = "feature_table*.parquet") -> DataFrame:
    """The hold-out feature table when it exists, else the feature table, else the first
    file named like one; read with parsed time and numeric columns."""
    path = first_available(spark, [os.path.join(base_dir, c) for c in candidates], base_dir,
                           pattern)
    return readers.read_feature_table(spark.read.parquet(path)).withColumn(
        "source_path", F.lit(path))


def catalog(listings: DataFrame) -> DataFrame:
    """Union of model listings (location_rank, location, path): one row per path, the
    listing with the lowest rank winning a repeated path."""
    w = Window.partitionBy("path").orderBy("location_rank", "location")
    return listings.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def model_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog of the exported models, each site's export being one location in site order."""
    exports = spark.read.parquet(os.path.join(base_dir, "model_forecasts.parquet"))
    listings = exports.select(F.col("site_id").alias("location"),
                              F.col("model_name").alias("path")).distinct()
    ranked = listings.withColumn("location_rank", F.dense_rank().over(
        Window.orderBy("location")).cast("int"))
    return catalog(ranked).select("path", "location", "location_rank")


def score_bundles(spark: SparkSession, p: training.Prepared, bundle_paths: list[str]) -> DataFrame:
    """Score each saved bundle on the prepared test windows; bundles that fail to load or
    do not fit the windows are reported with status ``failed``."""
    test = training._split(p, "test")
    rows = []
    for path in bundle_paths:
        try:
            bundle = fc.load_bundle(spark, path)
            if bundle.manifest != p.features:
                raise ValueError("manifest differs from the prepared windows")
            scored = training.unscale(p, fc.predict(bundle.model, test))
            pred, act = F.col("prediction"), F.col("label_raw")
            r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(pred - act, 2)).alias("mse"),
                           (100.0 * F.try_divide(F.count_if(magnitude_hit(pred, act)),
                                                 F.count(F.lit(1)))).alias("acc")).first()
            rows.append((path, "scored", None, r["n"], r["mse"], r["acc"]))
        except Exception as exc:  # an unreadable model is reported and skipped
            rows.append((path, "failed", type(exc).__name__, 0, None, None))
    if not any(r[1] == "scored" for r in rows):
        raise RuntimeError("no model in the catalog could be scored")
    return spark.createDataFrame(rows, "model_path string, status string, error string, "
                                       "n long, mse double, acc15pct double")


def score_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save two forecasters, catalogue them with a path that holds no model, and
    score every catalogued model on the prepared test windows."""
    p = training.horizon_prepared(spark, base_dir)
    root = scratch_path(spark, "models")
    paths = []
    for i, params in enumerate([fc.DEFAULT_PARAMS, {**fc.DEFAULT_PARAMS, "max_depth": 2}], 1):
        model = fc.fit(training._split(p, "train"), params, i, 10)
        path = os.path.join(root, f"model-{i}")
        fc.save_bundle(model, p.stats, p.features, path, {"params": params})
        paths.append(path)
    paths.append(os.path.join(root, "model-missing"))
    out = score_bundles(spark, p, paths)
    saved = materialize(out, "model-scores")
    p.windows.unpersist()
    return saved
