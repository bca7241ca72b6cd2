"""Row-ordered window operators over site series: lags, rolling means, sequence windows
and train/validation/test splits.

Positions count rows, not elapsed hours: a series is ordered by ``ts`` (ties broken by a
tie column such as ``row_no``) within its ``keys``. Every window is partitioned by the
series keys; an hourly series spans at most the export period, so one partition never
holds more than one series' rows however many sites are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys).orderBy(*order)


def lag_columns(keys: list[str], order: list[str], cols: list[str], lags: list[int]
                ) -> dict[str, Column]:
    """``{c}_lag{L}``: the value L rows earlier in the same series (null when fewer precede)."""
    w = series_window(keys, order)
    return {f"{c}_lag{lag}": F.lag(c, lag).over(w) for c in cols for lag in lags}


def add_lags(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
             lags: list[int]) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns(lag_columns(keys, order, present, lags)) if present and lags else df


def rolling_mean(col: str, n: int, keys: list[str], order: list[str]) -> Column:
    """Mean of the non-null values in the n rows ending at the current row; null unless at
    least ``max(1, n // 3)`` of them are non-null."""
    frame = series_window(keys, order).rowsBetween(1 - n, 0)
    need = max(1, n // 3)
    return F.when(F.count(col).over(frame) >= need, F.avg(col).over(frame))


def rolling_columns(keys: list[str], order: list[str], cols: list[str], windows: list[int]
                    ) -> dict[str, Column]:
    return {f"{c}_roll{n}m": rolling_mean(c, n, keys, order) for c in cols for n in windows}


def add_rolling_means(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                      windows: list[int]) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns(rolling_columns(keys, order, present, windows)) if present else df


def sequence_windows(df: DataFrame, keys: list[str], order: list[str], features: list[str],
                     label: str, length: int, horizon: int, ts: str = "ts",
                     end_extra: tuple = (), label_extra: tuple = ()) -> DataFrame:
    """Windows of ``length`` consecutive rows labelled with ``label`` ``horizon`` rows after
    the window's last row (``horizon = 0``: the last row itself).

    Output: keys, end_ts (last row's time), label_ts, x (list of rows, each the list of
    feature values in the given order), label. Only full windows whose label row exists are
    kept, so a series of n rows gives max(0, n - length - horizon + 1) windows.
    ``end_extra`` columns are carried from the window's last row and ``label_extra`` columns
    from its label row.
    """
    w = series_window(keys, order)
    frame = w.rowsBetween(1 - length, 0)
    row = F.array(*[F.col(c).cast("double") for c in features])
    out = df.select(*keys, F.col(ts).alias("end_ts"),
                    F.collect_list(row).over(frame).alias("x"),
                    (F.lead(ts, horizon).over(w) if horizon else F.col(ts)).alias("label_ts"),
                    (F.lead(label, horizon).over(w) if horizon else F.col(label))
                    .cast("double").alias("label"),
                    *[F.col(c) for c in end_extra],
                    *[(F.lead(c, horizon).over(w) if horizon else F.col(c)).alias(c)
                      for c in label_extra])
    return out.where((F.size("x") == length) & F.col("label_ts").isNotNull())


def history_windows(df: DataFrame, keys: list[str], order: list[str], features: list[str],
                    label: str, length: int, ts: str = "ts") -> DataFrame:
    """For each row i, the ``length`` rows before it (i-length ... i-1) labelled with row i."""
    w = series_window(keys, order)
    frame = w.rowsBetween(-length, -1)
    row = F.array(*[F.col(c).cast("double") for c in features])
    out = df.select(*keys, F.col(ts).alias("label_ts"),
                    F.collect_list(row).over(frame).alias("x"),
                    F.col(label).cast("double").alias("label"))
    return out.where(F.size("x") == length)


def chronological_split(windows: DataFrame, keys: list[str], order: str = "end_ts",
                        val_ratio: float = 0.1, test_ratio: float = 0.1) -> DataFrame:
    """Add ``split``: the last floor(test_ratio N) windows of a series are test, the
    floor(val_ratio N) before them validation, the rest train. A series with no train
    window fails the job."""
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    n_test = F.floor(n * test_ratio)
    n_val = F.floor(n * val_ratio)
    split = (F.when(rn > n - n_test, F.lit("test"))
             .when(rn > n - n_test - n_val, F.lit("validation"))
             .otherwise(F.lit("train")))
    checked = F.when(n - n_test - n_val <= 0,
                     F.raise_error(F.concat(F.lit("no training window for series "),
                                            F.to_json(F.struct(*keys)))).cast("string")
                     ).otherwise(split)
    return windows.withColumn("split", checked)


def random_split(windows: DataFrame, keys: list[str], seed: int = 42, test_ratio: float = 0.1,
                 identity: str = "end_ts") -> DataFrame:
    """Add ``split``: exactly ceil(test_ratio N) windows per series are test, chosen by a
    seeded hash of the window identity, so the choice does not depend on partitioning."""
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    draw = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(identity))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(draw, identity))
    return windows.withColumn("split", F.when(rank <= F.ceil(n * test_ratio), F.lit("test"))
                              .otherwise(F.lit("train")))


def contiguous_slice(windows: DataFrame, keys: list[str], offset: int = 120, length: int = 72,
                     order: str = "end_ts") -> DataFrame:
    """Windows at 0-based positions offset ... offset+length-1 of each series."""
    position = (F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1).cast("int")
    out = windows.withColumn("position", position)
    return out.where((F.col("position") >= offset) & (F.col("position") < offset + length))
