from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorcast.operators import fill, metrics, quality, windows
from sensorcast.operators.ranking import resolve_point
from sensorcast.sources.ingest import clean_readings

T0 = datetime(2024, 1, 1)


def _series(spark, values, site=1):
    rows = [(site, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "site_id long, hour long, value double")


def test_rolling_mean_minimum_count(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([1.0, None, 3.0, 5.0])],
                               "site_id long, ts long, e double")
    out = windows.add_rolling_means(df, ["site_id"], ["ts"], ["e"], [6]).orderBy("ts").collect()
    assert [r.e_roll6m for r in out] == [None, None, 2.0, 3.0]


def test_impute_golden(spark):
    df = _series(spark, [0.0] + [None] * 20 + [130.0])
    out = fill.impute(df, ["site_id"], "value").orderBy("hour").collect()
    want = [0.0] * 7 + [10.0, 20.0, 30.0, 40.0] + [None] * 4 + [90.0, 100.0, 110.0, 120.0] + [130.0] * 3
    assert [r.value for r in out] == want
    assert [r.imputed for r in out][:2] == [False, True]


def test_fill_limits_and_edges(spark):
    df = _series(spark, [None, None, 5.0] + [None] * 8 + [7.0, None])
    ff = [r.value for r in fill.forward_fill(df, ["site_id"], "value", 6).orderBy("hour").collect()]
    assert ff == [None, None, 5.0] + [5.0] * 6 + [None, None, 7.0, 7.0]
    bf = [r.value for r in fill.backward_fill(df, ["site_id"], "value", 2).orderBy("hour").collect()]
    assert bf == [5.0, 5.0, 5.0] + [None] * 6 + [7.0, 7.0, 7.0, None]
    ip = [r.value for r in fill.interpolate(df, ["site_id"], "value", 4).orderBy("hour").collect()]
    assert ip[:3] == [5.0, 5.0, 5.0] and ip[-1] == 7.0
    assert ip[3] == pytest.approx(5 + 2 / 9) and ip[7] == pytest.approx(5 + 2 * 5 / 9)


def _rows(spark, n, site=1):
    return spark.createDataFrame([(site, T0 + timedelta(hours=i), i, float(i)) for i in range(n)],
                                 "site_id long, ts timestamp_ntz, row_no long, f double")


@pytest.mark.parametrize("horizon,labels", [(0, [2, 3, 4]), (1, [3, 4]), (2, [4])])
def test_sequence_windows(spark, horizon, labels):
    wins = windows.sequence_windows(_rows(spark, 5), ["site_id"], ["ts", "row_no"], ["f"], "f", 3,
                                    horizon).orderBy("end_ts").collect()
    assert [r.label for r in wins] == labels
    assert wins[0].x == [[0.0], [1.0], [2.0]]


def test_history_windows(spark):
    wins = windows.history_windows(_rows(spark, 5), ["site_id"], ["ts", "row_no"], ["f"], "f", 3) \
        .orderBy("label_ts").collect()
    assert [r.label for r in wins] == [3.0, 4.0] and wins[0].x == [[0.0], [1.0], [2.0]]


@pytest.mark.parametrize("n,counts", [(25, (21, 2, 2)), (9, (9, 0, 0))])
def test_chronological_split(spark, n, counts):
    wins = _rows(spark, n).withColumnRenamed("ts", "end_ts")
    out = windows.chronological_split(wins, ["site_id"]).groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in out}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == counts


def test_random_split_exact_and_stable(spark):
    wins = _rows(spark, 25).withColumnRenamed("ts", "end_ts")
    a = windows.random_split(wins, ["site_id"], seed=7).where("split = 'test'")
    b = windows.random_split(wins.repartition(5), ["site_id"], seed=7).where("split = 'test'")
    assert a.count() == 3
    assert sorted(r.end_ts for r in a.collect()) == sorted(r.end_ts for r in b.collect())


def test_null_profile_masked_empty_view(spark):
    df = spark.createDataFrame([(1, None, 1.0), (1, 2.0, 1.0), (2, 3.0, None)],
                               "site_id long, a double, m double")
    prof = quality.null_profile(df, ["site_id"], ["a"], F.col("m").isNotNull()).collect()
    got = {r.site_id: (r.rows, r.nulls, r.null_ratio) for r in prof}
    assert got == {1: (2, 1, 0.5), 2: (0, 0, None)}
    sparse = quality.sparse_columns(quality.null_profile(df, ["site_id"], ["a"]), 0.5).collect()
    assert all(not r.dropped for r in sparse)


def _pairs(spark, p, a):
    return spark.createDataFrame([("m", 1, x, y, "energy_consumed_hourly_kw") for x, y in zip(p, a)],
                                 "model_name string, site_id long, p double, a double, target string")


def test_regression_metrics_golden(spark):
    pairs = _pairs(spark, [110.0, 180.0, 330.0, 400.0, float("inf")], [100.0, 200.0, 300.0, 400.0, 1.0])
    r = metrics.regression_metrics(pairs, ["model_name"]).first()
    assert (r.n, r.mae, r.mape) == (4, 15.0, pytest.approx(7.5))
    assert r.rmse == pytest.approx(18.708287, 1e-6) and r.r2 == pytest.approx(0.972)
    corr = pairs.groupBy("model_name").agg(metrics.correlation_agg().alias("r")).first()
    assert corr.r == pytest.approx(0.987920, 1e-6)
    guarded = metrics.guarded_metrics(pairs, ["model_name"]).first()
    assert (guarded.ok, guarded.n_bad, guarded.rmse) == (False, 1, None)


def test_r2_constant_actual(spark):
    r = metrics.regression_metrics(_pairs(spark, [5.0, 5.0], [5.0, 5.0]), ["model_name"]).first()
    assert r.r2 == 1.0
    r = metrics.regression_metrics(_pairs(spark, [5.0, 6.0], [5.0, 5.0]), ["model_name"]).first()
    assert r.r2 == 0.0


def test_tolerance_rules(spark):
    rows = [(110.0, 100.0), (115.0, 100.0), (0.0, 0.0), (0.000001, 0.0), (50.0, -100.0),
            (100.0, 200.0)]
    pairs = _pairs(spark, [p for p, _ in rows], [a for _, a in rows])
    hits = pairs.select(metrics.raw_hit(F.col("p"), F.col("a")).alias("raw"),
                        metrics.epsilon_hit(F.col("p"), F.col("a")).alias("eps"),
                        metrics.magnitude_hit(F.col("p"), F.col("a")).alias("mag")).collect()
    assert [r.raw for r in hits] == [True, False, False, False, True, False]
    assert [r.eps for r in hits] == [True, False, False, True, True, False]
    assert [r.mag for r in hits] == [True, True, True, False, False, False]


def test_resolve_point(spark):
    requests = spark.createDataFrame([(1, "SteamFlow_Main"), (2, "([" ), (3, "Steam_Flow")],
                                     "site_id long, target_request string")
    names = ["Steam_Flow", "HX1_FLOW_Present_Value", "CHPWTR_MTR_Present_Value"]
    candidates = spark.createDataFrame([(s, n) for s in (1, 2, 3) for n in names],
                                       "site_id long, point string")
    got = {r.site_id: r.point for r in resolve_point(requests, candidates).collect()}
    assert got == {1: "HX1_FLOW_Present_Value", 2: None, 3: "Steam_Flow"}


def test_labelled_windows_skip_missing_labels_and_anchors(spark):
    from sensorcast.models import forecaster as fc
    rows = [(1, 0.5, 0.1), (2, None, 0.1), (3, float("nan"), 0.2), (4, 1.0, None), (5, -1.0, 0.0)]
    df = spark.createDataFrame(rows, "id int, label_z double, anchor_z double")
    kept = sorted((r.id, r.residual) for r in fc.labelled(df).collect())
    assert kept == [(1, 0.4), (5, -1.0)]


def _brute_steps(rows, turn=1_000_000.0):
    """Register steps by a plain loop over (id, ts, value) rows of one series."""
    out, prev = [], None
    for _, ts, v in sorted(rows, key=lambda r: (r[1], r[0])):
        if v is None:
            continue
        if prev is not None:
            raw = v - prev
            if raw < 0 and raw + turn <= turn / 2:
                out.append((ts, raw + turn, True, False))
            elif raw < 0:
                out.append((ts, None, False, True))
            else:
                out.append((ts, raw, False, False))
        prev = v
    return out


def test_register_steps_match_a_plain_loop(spark):
    from sensorcast.operators.meters import hourly_use, register_steps
    # Made-up register readings: a rollover, a reset, an unreadable value, a repeated time.
    rows = [(1, T0, 999990.0), (2, T0 + timedelta(minutes=30), 999998.5),
            (3, T0 + timedelta(hours=1), 3.5), (4, T0 + timedelta(hours=1, minutes=30), None),
            (5, T0 + timedelta(hours=2), 10.0), (6, T0 + timedelta(hours=2), 12.0),
            (7, T0 + timedelta(hours=3), 5.0), (8, T0 + timedelta(hours=3, minutes=30), 7.25)]
    df = spark.createDataFrame([(1, i, ts, v) for i, ts, v in rows],
                               "site_id long, rid long, ts timestamp_ntz, v double")
    steps = register_steps(df, ["site_id"], "v", order_tiebreak="rid")
    got = sorted((r.ts, r.step, r.rollover, r.reset) for r in steps.collect())
    assert got == sorted(_brute_steps(rows))
    hours = {r.hour: r for r in hourly_use(steps, ["site_id"]).collect()}
    assert hours[T0 + timedelta(hours=1)].use == pytest.approx(5.0)
    assert hours[T0 + timedelta(hours=1)].n_rollovers == 1
    assert hours[T0 + timedelta(hours=2)].use == pytest.approx(8.5)
    assert hours[T0 + timedelta(hours=3)].use == pytest.approx(2.25)
    assert hours[T0 + timedelta(hours=3)].n_resets == 1


def test_ingest_counts(spark):
    from sensorcast.sources.ingest import ingest_counts
    # Made-up export rows: a repeated time, junk values, an unparseable time.
    log = spark.createDataFrame([
        (1, 1, "2024-01-01 00:15:00", "P1", "10"),
        (2, 1, "2024-01-01 00:15:00", "P1 ", "20"),
        (3, 1, "2024-01-01 00:45:00", "P1", "offline"),
        (4, 1, "not a time", "P1", "60"),
        (5, 2, "1/1/2024 01:00", "P2", "5"),
    ], "row_id long, site_id long, logged_at string, object_name string, object_value string")
    row = ingest_counts(log).first()
    assert (row.read, row.quarantined, row.kept) == (5, 1, 2)
