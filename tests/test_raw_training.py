"""Counts and models of raw training on a made-up table, against a plain calculation."""

import datetime as dt
import math

import numpy as np

from sensorcast.plans import raw_training as raw


def test_counts_cover_every_input_and_models_beat_the_daily_mean(spark):
    start, rng, cells, want = dt.datetime(2024, 1, 1), np.random.default_rng(1), [], {}
    for site, hours, gaps in ((1, 600, {5, 300}), (2, 230, {40})):
        series = {("point_log", "target"): [], ("point_log", "pump"): [], ("gas_meter", "gas_flow"): []}
        for h in range(hours):
            series["point_log", "target"].append(100 + 30 * math.sin(h / 24 * 2 * math.pi) + rng.normal())
            series["point_log", "pump"].append(None if h in gaps else float(h % 7))
            series["gas_meter", "gas_flow"].append(float("nan") if h == 200 else 2.0)
        for (source, feature), values in series.items():
            cells += [(site, start + dt.timedelta(hours=h), source, feature, v) for h, v in enumerate(values)]
        # Every input needs its own value and those 1 to 24 rows earlier.
        lags = [0, 1, 2, 3, 6, 12, 24]
        n = sum(h >= 24 and not {h - lag for lag in lags} & {*gaps, 200} for h in range(hours))
        windows = max(0, n - 24)
        want[site] = (n, windows, windows - 2 * (windows // 10), windows // 10, windows // 10)
    long = spark.createDataFrame(cells, "site_id long, ts timestamp_ntz, source string, feature string, value double")
    inputs = raw.input_cells(long)
    counts = raw.window_counts(inputs)
    assert {r.site_id: tuple(r)[1:] for r in counts.collect()} == want
    found = {r.site_id: r for r in raw.train_sites(inputs, counts).collect()}
    assert set(found) == {1, 2} and len(found[1].scores) == 12
    assert found[1].trial == 1 + found[1].scores.index(min(found[1].scores))
    assert found[1].inputs == ["point_log/target", "gas_meter/gas_flow", "point_log/pump"]
    # The mean of the last 24 hours misses by the swing of the day, about 21.
    assert found[1].test_rmse < 5
    few = raw.window_counts(raw.input_cells(long.where("site_id = 1").where(long.ts < start + dt.timedelta(hours=20))))
    assert tuple(few.first()) == (1, 17, 0, 0, 0, 0)
