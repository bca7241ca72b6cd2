"""Spark session defaults and the shared work folder.

The operators rely on three session properties: ANSI mode (bad casts fail loudly, so the
code uses the ``try_`` functions on purpose), a UTC session time zone (so instants derived
from naive times are stable) and adaptive query execution (runtime coalescing, skew-join
splitting and size-checked broadcast joins).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
# Local sessions run the whole job in the driver JVM.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str | None = None, app_name: str = "sensorcast",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        settings["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and Spark runs in
    local mode does the job create a private folder and register it; on a cluster an unset
    setting is an error, because a machine-local folder is not visible to every executor.
    """
    context = spark.sparkContext
    folder = context._jsc.sc().getCheckpointDir()
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or context.getConf().get("spark.checkpoint.dir", None))
    if configured:
        if not folder.isDefined():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not folder.isDefined():
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sensorcast-"))
        folder = context._jsc.sc().getCheckpointDir()
    return folder.get().rstrip("/")


_run_folders: dict[str, str] = {}


def _remote(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path on it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    files, place = _remote(spark, path)
    return files.exists(place)


def _run_folder(spark: SparkSession) -> str:
    """This process's own folder under the shared work folder, deleted when its JVM ends."""
    root = checkpoint_root(spark)
    if root not in _run_folders:
        path = os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")
        files, place = _remote(spark, path)
        files.mkdirs(place)
        files.deleteOnExit(place)
        _run_folders[root] = path
    return _run_folders[root]


def materialize(df, label: str = "frame"):
    """Write ``df`` as a Parquet table under the shared work folder and return it read back.

    Cuts the lineage of a frame that is read many times (several aggregates of one parsed
    export, iterative fits, searches): later jobs neither recompute it nor re-plan its long
    logical plan. The frame is computed exactly once, stored columnar and compressed, and
    read back in partitions sized by the file reader, so a small frame comes back in few
    partitions and a large one keeps its width. The table lives on shared storage and so
    survives the loss of an executor. It is deleted by ``discard``, or else when the process
    that made it ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    saved._saved_path = path
    return saved


def discard(*frames) -> None:
    """Delete the tables behind frames that ``materialize`` returned; nothing may read them later."""
    for df in frames:
        files, place = _remote(df.sparkSession, df._saved_path)
        files.delete(place, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run's output, deleted when the process ends."""
    return os.path.join(_run_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")
