import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from sensorcast.functions.calendar import add_weekly_cycle
from sensorcast.functions.names import sanitize_point_name
from sensorcast.functions.numeric import coerce_numeric
from sensorcast.functions.timeparse import with_parsed_time


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_parse_layouts_and_invalid_dates(spark):
    cases = {
        "2024-01-05 08:02:00": (datetime(2024, 1, 5, 8, 2), 1),
        "1/5/2024 08:02": (datetime(2024, 1, 5, 8, 2), 2),
        "08:02 1/5/2024": (datetime(2024, 1, 5, 8, 2), 3),
        "2024-01-05 08:02": (datetime(2024, 1, 5, 8, 2), 4),
        "2024-1-5 8:02:07": (datetime(2024, 1, 5, 8, 2, 7), 1),
        " 2024-01-05 08:02 ": (datetime(2024, 1, 5, 8, 2), 4),
        "\t12/31/2023 23:59　": (datetime(2023, 12, 31, 23, 59), 2),
        "2024-02-30 08:00:00": (None, 0),
        "2024-13-01 08:00": (None, 0),
        "2024-01-05 24:00": (None, 0),
        "2024-01-05 08:02:00 extra": (None, 0),
        "garbage": (None, 0),
        "": (None, 0),
        None: (None, 0),
    }
    df = _one_col(spark, list(cases))
    rows = with_parsed_time(df, "v", "ts", "layout").orderBy("i").collect()
    for (text, (ts, layout)), row in zip(cases.items(), rows):
        assert (row["ts"], row["layout"]) == (ts, layout), text


def test_parse_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Detroit")
    try:
        # 02:30 on this day does not exist in Detroit; the naive reading must survive.
        row = with_parsed_time(_one_col(spark, ["2024-03-10 02:30:00"]), "v").first()
        assert row["ts"] == datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_coerce_numeric(spark):
    cases = {"1": 1.0, " -2.5 ": -2.5, "+3.": 3.0, ".5": 0.5, "1e3": 1000.0, "2E-2": 0.02,
             "-9999": -9999.0, "NaN": None, "nan": None, "inf": None, "-inf": None, "2f": None,
             "1d": None, "Active": None, "offline": None, "--": None, "": None, " ": None,
             "1.#QNAN": None, "1e999": None, "0x1A": None, "1,5": None, None: None}
    rows = _one_col(spark, list(cases)).select("i", coerce_numeric(F.col("v")).alias("x")) \
        .orderBy("i").collect()
    for (text, want), row in zip(cases.items(), rows):
        assert row["x"] == want, text


def test_sanitize_point_names(spark):
    cases = {
        "HX1 FLOW.Present Value (Trend1)": "HX1_FLOW_Present_Value_Trend1",
        "HX1 FLOW.Present Value (Trend1) ": "HX1_FLOW_Present_Value_Trend1",
        "HX11 FLOW　Present Value\t(Trend1)": "HX11_FLOW_Present_Value_Trend1",
        "Boiler-7/Supply Water Temp °F.Present Value": "Boiler_7_Supply_Water_Temp_F_Present_Value",
        "(Zone) Kälte %": "_Zone_Kälte",
        "\tpump__2  ": "pump__2",
    }
    rows = _one_col(spark, list(cases)).select("i", sanitize_point_name(F.col("v")).alias("p")) \
        .orderBy("i").collect()
    for (raw, want), row in zip(cases.items(), rows):
        assert row["p"] == want, raw


def test_weekly_cycle_monday_is_zero(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 6, 0),)], "ts timestamp_ntz")  # a Monday
    row = add_weekly_cycle(df).first()
    assert row.dow_sin == pytest.approx(0.0) and row.dow_cos == pytest.approx(1.0)
    assert row.hod_sin == pytest.approx(math.sin(2 * math.pi * 6 / 24))
