"""Upserting successive point-log exports into a reading table.

The table is keyed by (site_id, point, ts) and holds the clean numeric reading with the
largest ``row_id`` seen so far. Each merge reads the current version, combines it with the
cleaned batch by key (largest ``row_id`` wins, so replaying a batch changes nothing) and
writes a new, uniquely named version folder. The version becomes current only when a
small commit marker is atomically renamed into place, so readers see either the old or the new table, never a
partial merge. Versions are written partitioned by site, through the Hadoop file system
API, so the same code runs on local disks and shared cluster storage.

This is the plain-Parquet form of ``MERGE INTO``; with a transactional table format on
the cluster the same merge condition applies directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.timeparse import hour_start
from sensorcast.sources.ingest import READING_KEYS, latest_readings, numeric_readings

COMMIT_PREFIX = "_committed_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _commits(spark: SparkSession, table_dir: str) -> list[tuple[int, object]]:
    fs, jvm = _fs(spark, table_dir)
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(COMMIT_PREFIX):
            found.append((int(name[len(COMMIT_PREFIX):]), status.getPath()))
    return sorted(found, key=lambda item: item[0])


def current_version(spark: SparkSession, table_dir: str) -> int:
    """Latest committed version number, or 0 for a table not yet written."""
    commits = _commits(spark, table_dir)
    return commits[-1][0] if commits else 0


def _version_folder(spark: SparkSession, table_dir: str) -> str | None:
    commits = _commits(spark, table_dir)
    if not commits:
        return None
    fs, jvm = _fs(spark, table_dir)
    stream = fs.open(commits[-1][1])
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
        return f"{table_dir}/{reader.readLine().strip()}"
    finally:
        stream.close()


def _commit(spark: SparkSession, table_dir: str, version: int, folder: str) -> None:
    """Make ``folder`` the table's current version by renaming a new marker into place.

    The marker name is new for every version, so the rename is atomic and never replaces an
    existing file; a concurrent writer of the same version loses the rename and fails.
    """
    fs, jvm = _fs(spark, table_dir)
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = Path(f"{table_dir}/.{COMMIT_PREFIX}{version:010d}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(f"{folder}\n", "utf-8"))
    finally:
        out.close()
    if not fs.rename(tmp, Path(f"{table_dir}/{COMMIT_PREFIX}{version:010d}")):
        raise RuntimeError(f"could not commit version {version} of {table_dir}")


def read_table_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    folder = _version_folder(spark, table_dir)
    return None if folder is None else spark.read.parquet(folder)


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> int:
    """Merge raw point-log rows into the reading table; returns the new version number."""
    version = current_version(spark, table_dir)
    combined = numeric_readings(batch)
    current = read_table_version(spark, table_dir)
    if current is not None:
        combined = combined.unionByName(current.withColumn("hour", hour_start(F.col("ts"))))
    merged = latest_readings(combined).drop("hour")
    folder = f"v{version + 1}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").partitionBy("site_id").parquet(f"{table_dir}/{folder}")
    _commit(spark, table_dir, version + 1, folder)
    return version + 1


def row_id_cuts(point_log: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Consecutive row_id ranges covering the export in ``n_batches`` parts."""
    bounds = point_log.agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).first()
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, (hi - lo + n_batches) // n_batches)
    return [(start, min(start + step - 1, hi)) for start in range(lo, hi + 1, step)]


def merge_in_batches(spark: SparkSession, table_dir: str, point_log: DataFrame,
                     n_batches: int = 3) -> DataFrame:
    """Apply the export as consecutive row_id ranges and return the final table."""
    for lo, hi in row_id_cuts(point_log, n_batches):
        merge_batch(spark, table_dir, point_log.where(F.col("row_id").between(lo, hi)))
    return read_table_version(spark, table_dir).select(*READING_KEYS, "value", "row_id")
