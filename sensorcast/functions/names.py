"""Point-name sanitizing and column-header normalizing.

Raw point names carry dots, spaces, parentheses, slashes, ``%``, ``°``, tabs and Unicode
spaces. A sanitized name is the trimmed raw name with every run of characters other than
Unicode letters, Unicode digits and underscore replaced by one ``_``, and trailing
underscores removed. Case and a leading underscore are kept, so names that differ only by
edge spaces or punctuation runs become one point.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorcast.functions.binding import trim_text

_NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def sanitize_point_name(name: Column) -> Column:
    """Sanitized column name of a raw point name."""
    replaced = F.regexp_replace(trim_text(name), _NON_WORD_RUN, "_")
    return F.rtrim(replaced, F.lit("_"))


def normalize_header(name: str, mode: str = "collapse") -> str:
    """Normalize a column header: ``trim``; ``commas`` (trim and strip edge commas);
    ``collapse`` (trim and collapse inner white space to one space)."""
    text = name.strip()
    if mode == "commas":
        return text.strip(",").strip()
    if mode == "collapse":
        return re.sub(r"\s+", " ", text)
    return text


def normalize_headers(df, mode: str = "collapse"):
    """Rename every column of ``df`` by :func:`normalize_header`."""
    return df.toDF(*[normalize_header(c, mode) for c in df.columns])
