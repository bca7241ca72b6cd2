"""Training from the raw exports: align the six sources, derive lags and rolling means, keep the hours
in which every input of a site has a value, and fit one forecaster per site.

Sites have different points, so their inputs are kept in long form, one row per hour and input, until
the complete hours are known. Only those of sites with enough of them become the rows of a model. A site
has at most one row per hour of the export, so each site is trained in a task of its own.
"""

from __future__ import annotations

import json
import logging
import os
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.numeric import finite_or_null
from sensorcast.models import siteridge
from sensorcast.models.forecaster import draw_trials
from sensorcast.operators import align, windows
from sensorcast.operators.ranking import resolve_point as resolve
from sensorcast.plans.sources import _tables
from sensorcast.session import discard, materialize, scratch_path
from sensorcast.sources.tables import read_table

TARGET = "target"
SEQ_LENGTH = 24
HORIZON = 1
N_TRIALS = 12
SEED = 42
SMALL_SERIES_ROWS = 200
# With little data only a few inputs have lags, and none a rolling mean. Otherwise all have lags.
FEW_LAGS, LAGS = [1, 2], [1, 2, 3, 6, 12, 24]
ROLLING = [3, 6, 12, 24]
FEW_LAGGED = [TARGET, "noaa_temp", "ws_outTemp", "gas_flow", "occupancy"]
AVERAGED = [TARGET, "noaa_temp", "noaa_hum", "noaa_wind", "ws_outTemp", "ws_outHum", "ws_wind", "ws_solarrad",
            "gas_flow"]

log = logging.getLogger(__name__)


def input_cells(long: DataFrame, shortest: int | None = None) -> DataFrame:
    """One row per hour and input of each site: ``x``, its value followed by its lags and rolling means.

    ``long`` has site_id, ts, source, feature and value on each site's whole hourly grid, the target as the
    feature ``target``. A value that is missing or not finite is null, and ``complete`` is then false. How many
    lags there are depends on the hours of the ``shortest`` site, counted here if they are not given.
    """
    if shortest is None:
        shortest = long.groupBy("site_id").agg(F.count_distinct("ts").alias("n")).agg(F.min("n")).first()[0] or 0
    small = shortest < SMALL_SERIES_ROWS
    keys, order, none = ["site_id", "source", "feature"], ["ts"], F.array().cast("array<double>")
    # A point may be named like another source's input; only the target has a recipe among the points.
    named = lambda names: ((F.col("source") != "point_log") | (F.col("feature") == TARGET)) & F.col("feature").isin(names)
    lags = F.array(*windows.lag_columns(keys, order, ["value"], FEW_LAGS if small else LAGS).values())
    means = F.array(*windows.rolling_columns(keys, order, ["value"], ROLLING).values())
    long = long.withColumn("value", finite_or_null(F.col("value")))
    x = F.concat(F.array("value"), F.when(named(FEW_LAGGED), lags).otherwise(none) if small else lags,
                 none if small else F.when(named(AVERAGED), means).otherwise(none))
    return long.withColumn("x", x).withColumn("complete", ~F.exists("x", lambda v: v.isNull())).drop("value")


def window_counts(cells: DataFrame) -> DataFrame:
    """Complete hours, windows and split sizes of each site, exactly as they are trained on."""
    hours = cells.groupBy("site_id", "ts").agg(F.bool_and("complete").alias("complete"))
    n = F.count_if("complete")
    counts = hours.groupBy("site_id").agg(n.alias("n_samples"))
    n_windows = F.greatest(F.col("n_samples") - (SEQ_LENGTH + HORIZON - 1), F.lit(0))
    counts = counts.withColumn("n_windows", n_windows)
    tenth = F.floor(F.col("n_windows") * 0.1)
    return counts.select("site_id", "n_samples", "n_windows", (F.col("n_windows") - 2 * tenth).alias("n_train"),
                         tenth.alias("n_val"), tenth.alias("n_test"))


def name_target(series: DataFrame, targets: DataFrame) -> DataFrame:
    """The rows of sites with a target, its point renamed to ``target``.

    Another point of that name gets an underscore, which no point's name ends with.
    """
    point = F.col("source") == "point_log"
    return series.join(targets, "site_id").withColumn(
        "feature", F.when(point & (F.col("feature") == F.col("point")), F.lit(TARGET))
        .when(point & (F.col("feature") == TARGET), F.lit(f"{TARGET}_")).otherwise(F.col("feature"))).drop("point")


def prepared(spark: SparkSession, base_dir: str):
    """(input cells, counts, sources used, resolved targets) of every site whose target point is known."""
    hours = align.source_hours(_tables(spark, base_dir))
    sites = read_table(spark, base_dir, "sites").select("site_id", "target_request")
    targets = materialize(resolve(sites, hours.point_spans.select("site_id", "point"))
                          .where("point is not null").select("site_id", "point"), "targets")
    shortest = (align.site_grid(hours).join(targets, "site_id", "left_semi").groupBy("site_id")
                .agg(F.sum(align.hours_between()).alias("n")).agg(F.min("n")).first()[0] or 0)
    trained = replace(hours, values=name_target(hours.values, targets), features=name_target(hours.features, targets))
    cells = materialize(input_cells(align.hourly_dataset(trained), shortest), "model-inputs")
    return cells, materialize(window_counts(cells), "window-counts"), align.sources_used(hours), targets, hours


def _write_summary(counts: DataFrame, used: DataFrame, out_dir: str) -> DataFrame:
    summary = counts.join(used, "site_id", "left").select(
        "site_id", "n_samples", "n_windows", "n_train", "n_val", "n_test", F.lit(SEQ_LENGTH).alias("seq_length"),
        F.lit(HORIZON).alias("horizon"), "sources_used")
    path = os.path.join(out_dir, "run_summary")
    summary.write.mode("errorifexists").json(path)
    return counts.sparkSession.read.schema(summary.schema).json(path)


def run_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per site with a known target: samples, windows, splits and sources used.

    Written as one JSON record per site to ``out_dir`` (by default in the work folder), and read from there.
    """
    _, counts, used, _, _ = prepared(spark, base_dir)
    return _write_summary(counts, used, out_dir or scratch_path(spark, "raw-training"))


TRAINED = ("site_id long, scores array<double>, trial int, test_rmse double, test_mae double, inputs array<string>,"
           " mean array<double>, scale array<double>, target_mean double, target_scale double, weights array<double>")


def train_sites(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """The best forecaster (``TRAINED``) of each site that has a training window."""
    draws = draw_trials(N_TRIALS, SEED, siteridge.SEARCH_SPACE)
    site_hour = Window.partitionBy("site_id", "ts")
    rows = (cells.join(counts.where("n_train > 0"), "site_id")
            .withColumn("all", F.min("complete").over(site_hour)).where("all")
            .groupBy("site_id", "ts", "n_train", "n_val", "n_test")
            .agg(F.sort_array(F.collect_list(F.struct((F.col("feature") != TARGET).alias("other"), "source", "feature",
                                                      "x"))).alias("inputs"))
            .select("site_id", "ts", "n_train", "n_val", "n_test", F.flatten("inputs.x").alias("x"),
                    F.transform("inputs", lambda i: F.concat_ws("/", i.source, i.feature)).alias("names")))

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts").combine_chunks()
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        splits = tuple(table[c][0].as_py() for c in ("n_train", "n_val", "n_test"))
        found = siteridge.search(x, x[:, 0].copy(), SEQ_LENGTH, HORIZON, splits, draws)
        found |= {"site_id": table["site_id"][0].as_py(), "inputs": table["names"][0].as_py()}
        return pa.Table.from_pylist([{c: v.tolist() if isinstance(v := found[c], np.ndarray) else v
                                      for c in schema.names}], schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "array<double>": pa.list_(pa.float64()),
             "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in TRAINED.split(",")])
    return rows.groupBy("site_id").applyInArrow(train, TRAINED)


def train_forecaster_from_raw(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per site, search 12 draws for a forecaster of its target point's next hour and report the best.

    ``out_dir`` (by default in the work folder) receives the trials, one record each with its status, the models
    with their scaler statistics and inputs, the run summary and the source coverage. Sites without a training
    window are not trained, and a site without a usable trial fails; both are missing from the report and logged.
    """
    out_dir = out_dir or scratch_path(spark, "raw-training")
    cells, counts, used, targets, hours = prepared(spark, base_dir)
    train_sites(cells, counts).write.mode("errorifexists").parquet(os.path.join(out_dir, "models"))
    models = spark.read.parquet(os.path.join(out_dir, "models"))
    draws = draw_trials(N_TRIALS, SEED, siteridge.SEARCH_SPACE)
    trials = models.select("site_id", F.posexplode("scores").alias("place", "score"))
    params = F.get(F.array(*(F.lit(json.dumps(d)) for d in draws)), F.col("place"))
    trials.select("site_id", (F.col("place") + 1).alias("trial"), params.alias("params"), "score",
                  F.when(F.col("score").isNull(), "failed").otherwise("finished").alias("status")).write.mode(
        "append").json(os.path.join(out_dir, "trials"))
    _write_summary(counts, used, out_dir)
    align.source_coverage(read_table(spark, base_dir, "sites"), hours).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "coverage"))
    report = (counts.join(targets.withColumnRenamed("point", "target_point"), "site_id")
              .join(models.where("trial is not null"), "site_id")
              .select("site_id", "target_point", "n_samples", "n_windows", "n_train", "n_val", "n_test",
                      F.col("trial").alias("best_trial"), "test_rmse", "test_mae"))
    missing = counts.count() - report.count()
    if missing:
        log.warning("%d sites have too few complete hours or no usable trial and were not trained", missing)
    discard(cells)
    return report
