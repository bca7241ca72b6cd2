"""Jobs checked against DuckDB SQL over the same tables, plus invariants of their results."""

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from sensorcast.plans import evaluation, features, incremental, series

ORACLES = {
    "mean_squared_error": (evaluation.mean_squared_error, evaluation.MEAN_SQUARED_ERROR_SQL),
    "regression_metrics": (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    "safe_correlation": (evaluation.safe_correlation, evaluation.SAFE_CORRELATION_SQL),
    "tolerance_accuracy": (evaluation.tolerance_accuracy, evaluation.TOLERANCE_ACCURACY_SQL),
    "all_finite": (evaluation.all_finite, evaluation.ALL_FINITE_SQL),
    "operating_hours": (features.operating_hours, features.OPERATING_HOURS_SQL),
    "site_energy_profile": (features.site_energy_profile, features.SITE_ENERGY_PROFILE_SQL),
    "complete_cases": (features.complete_cases, features.COMPLETE_CASES_SQL),
    "lag_features": (features.lag_features, features.LAG_FEATURES_SQL),
    "rolling_means": (features.rolling_means, features.ROLLING_MEANS_SQL),
    "fit_scaler": (features.fit_scaler, features.FIT_SCALER_SQL),
}


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    job, sql = ORACLES[name]
    con = duckdb.connect()
    for table in ("feature_table", "model_forecasts"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    want_df = con.execute(sql).fetchdf()
    cols = list(want_df.columns)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, base).collect()), key=str)
    want = sorted((tuple(_norm(v) for v in rec) for rec in want_df.itertuples(index=False)), key=str)
    assert got == want


def test_baseline_leaderboard_ranks(spark, sf001):
    board = series.baseline_forecast_leaderboard(spark, sf001).collect()
    for site in {r.site_id for r in board}:
        ranked = sorted((r for r in board if r.site_id == site), key=lambda r: r.rank)
        assert [r.rmse for r in ranked] == sorted(r.rmse for r in ranked)


def test_incremental_job_runs(spark, sf0001):
    assert incremental.merge_point_log_batches(spark, sf0001).count() > 0


def test_work_folder_stays_the_same(spark):
    from sensorcast.session import checkpoint_root

    assert checkpoint_root(spark) == checkpoint_root(spark)
