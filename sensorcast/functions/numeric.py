"""Coercion of exported measurement text into doubles.

A value is numeric when its trimmed text is an optional sign, digits with an optional
decimal point and fraction (or a point and digits), and an optional exponent. Everything
else -- ``offline``, ``--``, ``Active``, ``NaN``, ``inf``, type suffixes such as ``2f`` or
``1d`` that a plain cast would accept, long error messages -- becomes null. A literal that
overflows to infinity is not a usable reading either and also becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.binding import trim_text, with_bound

NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _parsed_number(trimmed: Column) -> Column:
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def coerce_numeric(text: Column) -> Column:
    """Double value of number text; null for junk, blanks, NaN and infinities.

    A plain expression for ad-hoc use; jobs over whole tables use :func:`with_numbers`,
    which evaluates the match and the cast once per row.
    """
    return finite_or_null(_parsed_number(trim_text(text)))


def with_numbers(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add one coerced double column per ``{output: text column}``."""
    raw = {out: f"__raw_{out}" for out in mapping}
    bound = with_bound(df, {raw[out]: _parsed_number(trim_text(F.col(src)))
                            for out, src in mapping.items()})
    return bound.withColumns({out: finite_or_null(F.col(raw[out])) for out in mapping}) \
        .drop(*raw.values())


def finite_or_null(col: Column) -> Column:
    """The double itself when finite; NaN and +-inf become null."""
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; infinities and finite values are kept."""
    return F.when(~F.isnan(col), col)


def is_finite(col: Column) -> Column:
    """True for a non-null finite double, false otherwise (never null)."""
    return F.coalesce(F.abs(col) < F.lit(float("inf")), F.lit(False))
