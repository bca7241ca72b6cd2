"""Data-quality operators: missing-value profiles, sparse and empty columns, complete rows.

Profiles are computed with one grouped aggregation over the wide table (partial
aggregation before the shuffle, so a large site costs one partial row per task) and then
turned long with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.numeric import is_finite


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _long(df: DataFrame, keys: list[str], cols: list[str], fields: dict[str, str],
          name_col: str) -> DataFrame:
    """Turn per-column aggregate columns ``{field}__{col}`` into rows (keys, name, fields)."""
    structs = [F.struct(F.lit(c).alias(name_col),
                        *[F.col(f"{f}__{c}").alias(f) for f in fields]) for c in cols]
    out = df.select(*keys, F.explode(F.array(*structs)).alias("_p"))
    return out.select(*keys, *[F.col(f"_p.{n}").alias(n) for n in [name_col, *fields]])


def null_profile(df: DataFrame, keys: list[str], cols: list[str],
                 mask: Column | None = None) -> DataFrame:
    """Per key and column: rows counted, nulls (null or NaN) and their ratio.

    ``mask`` limits the rows counted; a key whose masked view is empty keeps its rows with
    ``rows = 0`` and a null ratio.
    """
    inside = mask if mask is not None else F.lit(True)
    aggs = [F.count_if(inside).alias("rows")]
    aggs += [F.count_if(inside & _missing(c)).alias(f"nulls__{c}") for c in cols]
    wide = df.groupBy(*keys).agg(*aggs)
    wide = wide.withColumns({f"rows__{c}": F.col("rows") for c in cols})
    long = _long(wide, keys, cols, {"rows": "", "nulls": ""}, "column_name")
    return long.withColumn("null_ratio", F.try_divide(F.col("nulls").cast("double"),
                                                      F.col("rows")))


def sparse_columns(profile: DataFrame, max_null_ratio: float = 0.5,
                   protected: tuple = ()) -> DataFrame:
    """Add ``dropped``: null ratio strictly above the limit and the column not protected."""
    dropped = F.coalesce(F.col("null_ratio") > max_null_ratio, F.lit(False))
    return profile.withColumn("dropped", dropped & ~F.col("column_name").isin(*protected)
                              if protected else dropped)


def empty_columns(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key and column: ``empty`` when no row holds a non-null, non-NaN value."""
    wide = df.groupBy(*keys).agg(*[F.count_if(~_missing(c)).alias(f"values__{c}") for c in cols])
    long = _long(wide, keys, cols, {"values": ""}, "column_name")
    return long.select(*keys, "column_name", (F.col("values") == 0).alias("empty"))


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed columns are all non-null and finite (+-inf and NaN count as missing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c))
    return df.where(cond)


def operating_hours(df: DataFrame, first_hour: int = 5, ts: str = "ts") -> DataFrame:
    """Rows whose hour of day is at least ``first_hour``."""
    return df.where(F.hour(ts) >= first_hour)
