"""Jobs on long series and many readings keep their results and spread or bound their work."""

import os
import re

import pytest
from pyspark.sql import functions as F

from sensorcast.operators import fill
from sensorcast.operators.outages import outages
from sensorcast.plans import series, training
from sensorcast.sources import exports, ingest, readers, tables
from sensorcast.streaming import hourly, upsert

LOG = "row_id long, site_id long, logged_at string, object_name string, object_value string"


def plan(df):
    return df._jdf.queryExecution().toString()


def test_csv_rows_are_not_broadcast(spark, tmp_path):
    """Only the small table of headings is sent to all tasks."""
    os.makedirs(f"{tmp_path}/gas")
    with open(f"{tmp_path}/gas/1.csv", "w", encoding="utf-8") as file:
        file.write('flow, id ,"when,"\n5,1,x\n6,2,\n')
    found = exports.read_export(spark, f"{tmp_path}/gas", ("id", "when", "flow"))
    assert sorted(map(tuple, found.drop("file").collect())) == [("1", "x", "5"), ("2", None, "6")]
    shared = plan(found).split("== Physical Plan ==")[1].split("BroadcastExchange")
    assert len(shared) == 2 and "FileScan csv" not in shared[1]


def test_stream_takes_all_files_at_once_and_late_rows(spark, tmp_path):
    # Made-up export rows: two readings of one time in different files, then late rows for the same hour.
    source, check, out = (f"{tmp_path}/{n}" for n in ("log", "check", "out"))
    add = lambda *rows: spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(source)
    hours = lambda: [(r.mean_value, r.n_readings) for r in hourly.read_upserted(spark, out).orderBy("hour").collect()]
    add((5, 1, "2024-01-01 00:10", "P", "10"))
    add((2, 1, "2024-01-01 00:10", "P", "99"), (3, 1, "2024-01-01 02:00", "P", "7"))
    hourly.run_hourly_stream(spark, source, check, out)
    assert hours() == [(10.0, 1), (7.0, 1)]
    assert len(os.listdir(f"{out}/hours")) == 1
    add((4, 1, "2024-01-01 00:10", "P", "50"), (1, 1, "2024-01-01 00:40", "P", "20"))
    hourly.run_hourly_stream(spark, source, check, out)
    hourly.run_hourly_stream(spark, source, check, out)
    assert hours() == [(15.0, 2), (7.0, 1)]


def test_interpolation_reads_a_series_once(spark):
    """A frame up to the series' end takes time by the square of its length."""
    series = spark.range(2000).select(F.lit(1).alias("site_id"), F.col("id").alias("hour"),
                                      F.when(F.col("id") % 5 == 0, F.col("id").cast("double")).alias("value"))
    filled = fill.interpolate(series, ["site_id"], "value")
    assert "unboundedfollowing" not in plan(filled).lower()
    assert filled.where("hour <= 1995 and abs(value - hour) > 1e-9 or value is null").count() == 0


@pytest.fixture
def one_point(spark):
    """A day of readings of a single point, with small partitions left as they are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark.range(24 * 12).select(
        F.col("id").alias("row_id"), F.lit(1).cast("long").alias("site_id"),
        F.format_string("2024-01-01 %02d:%02d", (F.col("id") / 12).cast("int"), F.col("id") % 12 * 5).alias("logged_at"),
        F.lit("P").alias("object_name"), F.col("id").cast("string").alias("object_value"))
    spark.conf.set(name, before)


@pytest.mark.parametrize("read", [ingest.clean_readings, readers.read_point_log])
def test_one_points_readings_are_spread(one_point, read):
    found = read(one_point)
    assert found.count() == 24 * 12
    assert found.select(F.spark_partition_id()).distinct().count() > 2
    # No readings are gathered in memory before they are spread.
    physical = plan(found).split("== Physical Plan ==")[1]
    assert "HashAggregate" not in physical.split("Exchange hashpartitioning")[-1]


def test_merge_shuffles_readings_once(one_point, spark, tmp_path):
    for _ in range(2):
        upsert.merge_batch(spark, f"{tmp_path}/table", one_point)
    assert upsert.read_table_version(spark, f"{tmp_path}/table").count() == 24 * 12


def test_outages_parse_readings_once(one_point):
    log = one_point.where("row_id < 12 or row_id >= 240")
    found = outages(readers.point_readings(log))
    assert [r.hours for r in found.collect()] == [19]
    assert all("reading-hours" in f for f in found.inputFiles()) and found.inputFiles()


def test_readings_of_a_partition_are_sorted_not_hashed(one_point):
    """A hash table of nearly all readings takes several times the memory of a sort."""
    reduced = plan(ingest.clean_readings(one_point)).split("== Physical Plan ==")[1]
    assert "SortAggregate" in reduced and "HashAggregate" not in reduced


@pytest.fixture
def twenty_rows_a_task(one_point, spark, monkeypatch):
    """Tasks are sized as for a large export, and Spark may join small ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)


def test_tasks_hold_a_bounded_number_of_readings(one_point, twenty_rows_a_task, spark, tmp_path):
    one_point.write.parquet(f"{tmp_path}/log")
    found = ingest.clean_readings(spark.read.parquet(f"{tmp_path}/log"))
    assert found.count() == 24 * 12
    assert found.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize("job", [series.forward_fill])
def test_tasks_hold_a_bounded_number_of_series(one_point, twenty_rows_a_task, spark, tmp_path, job):
    points = spark.range(40).select(F.col("id").alias("p"))
    one_point.where("row_id % 48 = 0").crossJoin(points).withColumn("object_name", F.format_string("P%d", "p")).drop(
        "p").write.parquet(f"{tmp_path}/point_log.parquet")
    found = job(spark, str(tmp_path))
    assert found.count() == 40 * 21
    assert found.select(F.spark_partition_id()).distinct().count() > 6


def test_time_text_is_not_split_into_fields(one_point):
    assert "split(" not in plan(readers.point_readings(one_point))


def test_windows_are_stored_once_and_keep_their_split(spark):
    """Only single rows are joined with the split; a window's values are kept in one column."""
    table = spark.range(43).select(
        F.col("id").alias("row_no"), F.lit(1).cast("long").alias("site_id"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, cast(id as int))").alias("ts"),
        F.sin("id").alias("load"), F.col("id").cast("double").alias("label"))
    found = training.prepare_windows(table, 3, 1, "label", "label", feats=["load"]).windows
    assert "x" not in found.columns
    assert {r["split"]: (r["n"], r["first"]) for r in found.groupBy("split").agg(
        F.count("features").alias("n"), F.min("label_raw").alias("first")).collect()} == {
        "train": (32, 3.0), "validation": (4, 35.0), "test": (4, 39.0)}
