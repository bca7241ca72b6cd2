"""Resolution of a site's requested target point among its point names.

An exact name wins. Otherwise the request, or the pattern of a known alias, is searched
case-insensitively anywhere in each candidate name; an invalid pattern matches nothing.
Matches are preferred when they contain ``FLOW``, then ``PRESENT_VALUE`` (case ignored),
then when shorter, then by code point order.

Requests are user-typed regular expressions in Python syntax, so the search runs in an
Arrow-batched pandas UDF over (request, candidate) pairs; the pairs are one row per point
of a site, a small table next to the readings.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# The Python functions below run on executors; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Loose names users type for the main steam-flow target, and the pattern they stand for.
ALIASES = {
    "steam": r"steam|HX\d*_FLOW",
    "steamflow_main": r"steam|HX\d*_FLOW",
}


@F.pandas_udf(BooleanType())
def regex_search(patterns: pd.Series, names: pd.Series) -> pd.Series:
    """Case-insensitive search of each pattern in its name; invalid patterns never match."""
    compiled: dict = {}

    def search(pattern, name):
        if pattern is None or name is None:
            return False
        if pattern not in compiled:
            try:
                compiled[pattern] = re.compile(pattern, re.IGNORECASE)
            except re.error:
                compiled[pattern] = None
        rx = compiled[pattern]
        return bool(rx.search(name)) if rx is not None else False

    return pd.Series([search(p, n) for p, n in zip(patterns, names)], dtype="bool")


def alias_pattern(request) -> F.Column:
    key = F.lower(F.trim(request))
    expr = request
    for alias, pattern in ALIASES.items():
        expr = F.when(key == alias, F.lit(pattern)).otherwise(expr)
    return expr


def resolve_point(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pick each site's point: requests (site_id, target_request), candidates (site_id, point).

    Output: site_id, target_request, point (null when nothing matches).
    """
    pairs = requests.join(candidates, "site_id")
    exact = F.col("point") == F.col("target_request")
    matched = pairs.where(exact | regex_search(alias_pattern(F.col("target_request")),
                                               F.col("point")))
    upper = F.upper(F.col("point"))
    w = Window.partitionBy("site_id").orderBy(
        F.desc(exact), F.desc(upper.contains("FLOW")), F.desc(upper.contains("PRESENT_VALUE")),
        F.length("point"), "point")
    best = matched.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return requests.join(best.select("site_id", "point"), "site_id", "left").select(
        "site_id", "target_request", "point")
