"""Choosing an input among candidates: the first path that exists, else the first file whose
name matches a pattern, compared by name. Paths are checked with the Hadoop file system
API, so local folders and cluster storage behave alike."""

from __future__ import annotations

import fnmatch

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def first_available(spark: SparkSession, candidates: list[str], folder: str | None = None,
                    pattern: str | None = None) -> str:
    """The first existing candidate; otherwise the name-wise first match of ``pattern`` in
    ``folder``. Raises when nothing is found."""
    for path in candidates:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            return path
    if folder and pattern:
        fs, root = _fs(spark, folder)
        if fs.exists(root):
            names = sorted(s.getPath().getName() for s in fs.listStatus(root))
            for name in names:
                if fnmatch.fnmatch(name, pattern):
                    return f"{folder.rstrip('/')}/{name}"
    raise FileNotFoundError(f"none of {candidates} exists and nothing matches {pattern!r}")
