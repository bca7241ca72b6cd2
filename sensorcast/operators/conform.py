"""Bringing a table into the column order that a trained model expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.calendar import calendar_columns
from sensorcast.functions.names import normalize_headers

CYCLE_PLACES = 6


class MissingFeatures(ValueError):
    """A table lacks features that a model needs."""


def conform_to_manifest(table: DataFrame, features: list[str], width: int | None = None) -> DataFrame:
    """(row_no, position, name, value): the ``features`` of every row of ``table``, in their order.

    Headings are compared after trimming and with single spaces inside. Calendar features that the
    table lacks are computed from ``ts``. Features that are still missing fail the job together, and
    so does a number of features other than ``width``, the model's input width.
    """
    if width is not None and len(features) != width:
        raise ValueError(f"the manifest names {len(features)} features, but the model takes {width}")
    table = normalize_headers(table)
    calendar = {name: value if name == "Hour" else F.round(value, CYCLE_PLACES)
                for name, value in calendar_columns(F.col("ts")).items()}
    missing = [f for f in features if f not in table.columns and f not in calendar]
    if missing:
        raise MissingFeatures(f"the table lacks {', '.join(missing)}")
    value = lambda f: F.col(f"`{f}`") if f in table.columns else calendar[f]
    entries = (F.struct(F.lit(i).alias("position"), F.lit(f).alias("name"), value(f).cast("double").alias("value"))
               for i, f in enumerate(features, 1))
    return table.select("row_no", F.inline(F.array(*entries)))
