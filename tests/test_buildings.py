"""Outages, peaks, people counts, forecasts, CSV exports, manifests and the error monitor, with small
made-up tables and results worked out by hand."""

import datetime as dt
import math
import os

import pytest

from sensorcast.operators import dayahead, forecasts, occupancy, outages, peaks
from sensorcast.operators.conform import MissingFeatures, conform_to_manifest
from sensorcast.sources import exports
from sensorcast.streaming import monitor


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_outages(spark):
    seen = [(1, "a", 0), (1, "a", 0), (1, "a", 3), (1, "a", 12), (1, "b", 0), (1, "b", 3), (1, "b", 12), (1, "b", 20),
            (2, "c", 5)]
    frame = spark.createDataFrame([(s, p, at("2024-01-01 00:30:00") + dt.timedelta(hours=h)) for s, p, h in seen],
                                  "site_id long, point string, ts timestamp_ntz")
    four, one, nine = at("2024-01-01 04:00:00"), at("2024-01-01 13:00:00"), at("2024-01-01 12:00:00")
    assert rows(outages.outages(frame)) == sorted([
        (1, "a", four, nine, 8, True), (1, "b", four, nine, 8, True), (1, "a", one, None, 8, False),
        (1, "b", one, at("2024-01-01 20:00:00"), 7, True)], key=str)
    assert outages.outages(frame, 7).count() == 3


def test_peak_contributions(spark):
    loads = spark.createDataFrame([
        (1, at("2024-01-01 05:00:00"), 10.0), (2, at("2024-01-01 05:00:00"), 5.0), (1, at("2024-01-01 06:00:00"), 3.0),
        (2, at("2024-01-01 06:00:00"), 12.0), (2, at("2024-01-02 00:00:00"), 0.0)],
        "site_id long, hour timestamp_ntz, load double")
    found = rows(peaks.peak_contributions(loads))
    first = at("2024-01-01 05:00:00")  # as high as the next hour, and earlier
    assert found == [(dt.date(2024, 1, 1), 1, first, 15.0, 10.0, 10 / 15, 10.0),
                     (dt.date(2024, 1, 1), 2, first, 15.0, 5.0, 5 / 15, 12.0),
                     (dt.date(2024, 1, 2), 2, at("2024-01-02 00:00:00"), 0.0, 0.0, None, 0.0)]


def test_occupancy_drift(spark):
    counts = spark.createDataFrame([
        (1, 1, at("2024-01-01 10:00:00"), -4.0), (2, 1, at("2024-01-01 11:00:00"), 6.0),
        (3, 1, at("2024-01-01 12:00:00"), None), (4, 1, at("2024-01-02 00:00:00"), 3.0)],
        "count_id long, site_id long, ts timestamp_ntz, occupancy double")
    assert rows(occupancy.drift_by_day(counts)) == [(1, dt.date(2024, 1, 1), 2, -4, 4, 10, 5.0),
                                                    (1, dt.date(2024, 1, 2), 1, 3, 0, 0, 0.0)]
    assert {r.count_id: r.corrected for r in occupancy.rebased_counts(counts).collect()} == {1: 0, 2: 10, 4: 0}


def feed(spark, entries):
    names = [f"hr{lead}_{v}" for lead in (0, 24, 48, 72, 96, 120) for v in (
        "temperature", "humidity", "wind_speed", "wind_direction", "cloud_amount", "precipitation")]
    return spark.createDataFrame([(i, 1, when, *(values.get(n) for n in names)) for i, when, values in entries],
                                 ", ".join(["feed_row_id long", "site_id long", "issued_for string",
                                            *(f"{n} string" for n in names)]))


def test_forecast_skill_and_lead(spark):
    table = feed(spark, [
        (1, "1/1/2024 10:00", {"hr0_temperature": "99", "hr24_temperature": "1"}),
        (2, "1/1/2024 10:00", {"hr0_temperature": "50", "hr24_temperature": "44", "hr24_wind_speed": "10",
                               "hr24_wind_direction": "90", "hr0_humidity": "-9999"}),
        (3, "1/2/2024 10:00", {"hr0_temperature": "NA"}), (4, "no time", {"hr0_temperature": "1"})])
    station = spark.createDataFrame([
        (1, 1, "10:05 1/1/2024", "46", "50", "--"), (2, 1, "10:55 1/1/2024", "50", None, None),
        (3, 1, "10:00 1/2/2024", "41", "-9999", None)],
        "obs_id long, site_id long, logged string, out_temp string, out_humi string, avg_wind string")
    assert rows(forecasts.forecast_skill(table, station)) == [(1, "temperature", 0, 1, 2.0, 2.0, 2.0),
                                                              (1, "temperature", 24, 1, 3.0, 3.0, 3.0)]
    chosen = {r.ts: r for r in forecasts.at_lead(table, 24).collect()}[at("2024-01-01 10:00:00")]
    assert (chosen.temperature, chosen.wind_x, chosen.wind_y, chosen.humidity) == (44.0, 0.0, 4.4704, None)
    with pytest.raises(ValueError, match="lead"):
        forecasts.at_lead(table, 25)


def test_day_ahead_uses_the_past_only(spark):
    start, days = at("2024-01-01 00:00:00"), 21
    def table(changed):
        entries = []
        for h in range(24 * days):
            day, value = h // 24, 100 + 30 * math.sin(h / 24 * 2 * math.pi) + 5 * (h // 24 % 3)
            value = value * 9 if changed and day >= 20 else value
            entries.append((1, start + dt.timedelta(hours=h), None if h % 50 == 7 else value, 20.0 + day % 4))
        entries.append((2, start, float("nan"), None))
        return spark.createDataFrame(entries, "site_id long, ts timestamp_ntz, y double, t double")
    found = [{(r.site_id, r.ts): r.predicted for r in dayahead.day_ahead(table(c), "y", "t").collect()}
             for c in (False, True)]
    last = start + dt.timedelta(days=20)
    assert all(found[0][k] == found[1][k] for k in found[0] if k[1] < last + dt.timedelta(days=1))
    assert all(math.isfinite(v) for v in found[1].values())
    assert abs(found[0][1, last + dt.timedelta(hours=6)] - 130) < 12
    assert rows(dayahead.test_days(table(False))) == [(1, dt.date(2024, 1, d)) for d in (19, 20, 21)]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_csv_exports(spark, tmp_path, caplog):
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id long")
    write(f"{tmp_path}/point_log/1.csv", 'row_id, site_id ,"logged_at,",object_name,object_value,\n'
          '1,1,2024-01-05 08:02,"Boiler ""A"", main\nline\té",3.5,\n2,1,2024-01-05 08:03,P,offline,\n')
    write(f"{tmp_path}/point_log/2.csv", "object_value,object_name,site_id,row_id,logged_at\n7,P,2,3,2024-01-05 08:02\n")
    write(f"{tmp_path}/point_log/3.csv", "")
    write(f"{tmp_path}/gas_meter/1.csv", "gas_read_id,site_id,date_time,meter_readings,flow\n9,1,2024-01-05 08:02,12,?\n")
    found = exports.import_exports(spark, str(tmp_path), sites, f"{tmp_path}/used")
    when = at("2024-01-05 08:02:00")
    assert rows(found) == sorted([("point_log", 1, 1, when, "Boiler_A_main_line_é", 3.5), ("point_log", 2, 3, when, "P", 7.0),
                                  ("gas_meter", 1, 9, when, "gas_meter_readings", 12.0)], key=str)
    assert rows(spark.read.parquet(f"{tmp_path}/used").select("site_id", "source", "records")) == sorted(
        [(1, "point_log", 2), (2, "point_log", 1), (1, "gas_meter", 1)], key=str)
    assert "no site has an export of station_obs" in caplog.text and "1 of 3 sites" in caplog.text
    write(f"{tmp_path}/gas_meter/2.csv", "gas_read_id,site_id,when\n9,1,x\n")
    with pytest.raises(exports.MissingColumns, match="date_time, meter_readings, flow"):
        exports.import_exports(spark, str(tmp_path), sites)
    assert exports.import_exports(spark, f"{tmp_path}/none", sites).count() == 0


def test_manifest(spark):
    lines = exports.parse_manifest("\n b \n\nout  temp\nHour\nDay sin\ngoal\n", "goal")
    assert lines == exports.parse_manifest("b, out temp ,Hour,,Day  sin,goal", "goal") == ["b", "out temp", "Hour", "Day sin"]
    table = spark.createDataFrame([(7, at("2024-01-01 06:00:00"), 1.0, None)], "row_no long, ts timestamp_ntz,"
                                  " ` out  temp` double, b double")
    assert rows(conform_to_manifest(table, lines, 4)) == [(7, 1, "b", None), (7, 2, "out temp", 1.0),
                                                          (7, 3, "Hour", 6.0), (7, 4, "Day sin", 1.0)]
    with pytest.raises(MissingFeatures, match="x, B"):
        conform_to_manifest(table, ["x", "b", "B"])
    with pytest.raises(ValueError, match="takes 5"):
        conform_to_manifest(table, lines, 5)


def test_errors_of_arriving_forecasts(spark, tmp_path):
    def arrive(name, entries, schema):
        spark.createDataFrame(entries, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
    def run():
        monitor.run_monitor(spark, f"{tmp_path}/p", f"{tmp_path}/m", f"{tmp_path}/state", f"{tmp_path}/errors", 1)
        return rows(monitor.read_errors(spark, f"{tmp_path}/errors"))
    early, late, day = "2024-01-01 05:00:00", "1/1/2024 06:00", dt.date(2024, 1, 1)
    arrive("p", [("a", 1, early, 12.0, None), ("a", 1, early, 12.0, None), ("a", 1, late, 1.0, "daily"),
                 ("b", 1, early, float("inf"), None)], monitor.PREDICTIONS)
    arrive("m", [(1, early, 10.0, 50.0, 60.0)], monitor.MEASUREMENTS)
    assert run() == [("a", 1, day, 1, 2.0, 2.0, 2.0)]
    # The second measurement comes after its prediction, and a known prediction comes again.
    arrive("m", [(1, "2024-01-01 06:00:00", 10.0, 5.0, 60.0)], monitor.MEASUREMENTS)
    arrive("p", [("a", 1, early, 12.0, None)], monitor.PREDICTIONS)
    assert run() == [("a", 1, day, 2, 3.0, math.sqrt(10), -1.0)]
    assert run() == [("a", 1, day, 2, 3.0, math.sqrt(10), -1.0)]
