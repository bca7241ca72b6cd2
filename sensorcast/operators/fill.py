"""Gap filling of densified hourly series: forward fill, backward fill and linear
interpolation by row position, each with a limit, and their combination.

Every step is a window over one series (partitioned by its keys, ordered by hour), so the
three steps of :func:`impute` run as stacked projections on one partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: list[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def forward_fill(df: DataFrame, keys: list[str], col: str, limit: int = 6,
                 order: str = "hour") -> DataFrame:
    """A null takes the last non-null value among the ``limit`` preceding rows."""
    frame = _w(keys, order).rowsBetween(-limit, 0)
    return df.withColumn(col, F.last(col, ignorenulls=True).over(frame))


def backward_fill(df: DataFrame, keys: list[str], col: str, limit: int = 2,
                  order: str = "hour") -> DataFrame:
    """A null takes the first non-null value among the ``limit`` following rows."""
    frame = _w(keys, order).rowsBetween(0, limit)
    return df.withColumn(col, F.first(col, ignorenulls=True).over(frame))


def _known(col: str, pos: Column) -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(pos.alias("i"), F.col(col).alias("v")))


def interpolate(df: DataFrame, keys: list[str], col: str, limit: int = 4,
                order: str = "hour") -> DataFrame:
    """Linear interpolation by row position of nulls near a known value.

    A null at position k between known values at i and j takes
    v_i + (v_j - v_i) (k - i) / (j - i) when k - i <= limit or j - k <= limit. Before the
    first or after the last known value the nearest value is copied into at most ``limit``
    rows.
    """
    staged = df.withColumn("__pos", F.row_number().over(_w(keys, order)))
    known = _known(col, F.col("__pos"))
    # The next known value is the last one in reverse order. A frame that ends at the series'
    # end would be searched anew for each row, which grows with the square of its length.
    until = lambda at: F.last(known, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0))
    staged = staged.withColumns({"__prev": until("__pos"), "__next": until(F.desc("__pos"))})
    k, i, j = F.col("__pos"), F.col("__prev.i"), F.col("__next.i")
    vi, vj = F.col("__prev.v"), F.col("__next.v")
    between = vi + (vj - vi) * (k - i) / (j - i)
    value = (F.when(F.col(col).isNotNull(), F.col(col))
             .when(F.col("__prev").isNotNull() & F.col("__next").isNotNull(),
                   F.when((k - i <= limit) | (j - k <= limit), between))
             .when(F.col("__next").isNotNull(), F.when(j - k <= limit, vj))
             .when(F.col("__prev").isNotNull(), F.when(k - i <= limit, vi)))
    return staged.withColumn(col, value).drop("__pos", "__prev", "__next")


def impute(df: DataFrame, keys: list[str], col: str, order: str = "hour",
           ffill_limit: int = 6, bfill_limit: int = 2, interp_limit: int = 4) -> DataFrame:
    """Forward fill, then backward fill, then interpolation, each seeing the earlier fills.

    Adds ``imputed``: the value was missing and is now filled.
    """
    out = df.withColumn("__was_null", F.col(col).isNull())
    out = forward_fill(out, keys, col, ffill_limit, order)
    out = backward_fill(out, keys, col, bfill_limit, order)
    out = interpolate(out, keys, col, interp_limit, order)
    return out.withColumn("imputed", F.col("__was_null") & F.col(col).isNotNull()).drop("__was_null")
