"""Parsing of exported time text into naive timestamps.

Exports write wall-clock times in one of four layouts. Each row is tried against them in
order and the first layout whose shape covers the whole trimmed text decides the fields:

    1  yyyy-MM-dd HH:mm:ss     2024-01-05 08:02:00
    2  M/d/yyyy HH:mm          1/5/2024 08:02
    3  HH:mm M/d/yyyy          08:02 1/5/2024
    4  yyyy-MM-dd HH:mm        2024-01-05 08:02

Month, day and hour may have one or two digits; minutes and seconds have two. The
text is put in the order of year, month, day and time and cast to a timestamp without time
zone, so impossible dates (February 30, month 13, hour 24) give null, and the session time
zone never shifts a wall-clock time.
The four shapes are disjoint, so a text that has a layout's shape but an impossible date
does not fall through to a later layout.

Every row costs one trim, at most four shape tests and one cast; splitting the text into
fields would take twice the time. ``with_parsed_time`` binds each stage once per row (see
:mod:`sensorcast.functions.binding`), so filtering on the parsed time does not parse again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.binding import trim_text, with_bound

# Shape of each layout, in the order they are tried (layout number = position + 1).
LAYOUT_PATTERNS = (
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:[0-5]\d:[0-5]\d$",
    r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d$",
    r"^\d{1,2}:[0-5]\d \d{1,2}/\d{1,2}/\d{4}$",
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:[0-5]\d$",
)

def layout_of_trimmed(t: Column) -> Column:
    """Layout number 1-4 whose shape matches already-trimmed text, else 0."""
    expr = F.lit(0)
    for number in range(len(LAYOUT_PATTERNS), 0, -1):
        expr = F.when(t.rlike(LAYOUT_PATTERNS[number - 1]), F.lit(number)).otherwise(expr)
    return expr


def _iso_text(text: Column, layout: Column) -> Column:
    """The trimmed text rearranged to year-month-day and time of day; null for layout 0."""
    def rearranged(date: Column, clock: Column) -> Column:
        month_day = F.substring_index(date, "/", 2)
        return F.concat(F.substring_index(date, "/", -1), F.lit("-"), F.substring_index(month_day, "/", 1),
                        F.lit("-"), F.substring_index(month_day, "/", -1), F.lit(" "), clock)
    first, last = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    return (F.when(layout.isin(1, 4), text)
            .when(layout == 2, rearranged(first, last))
            .when(layout == 3, rearranged(last, first)))


def timestamp_of_layout(text: Column, layout: Column) -> Column:
    """Timestamp of trimmed text with a known layout; null for layout 0 or bad dates."""
    return _iso_text(text, layout).try_cast("timestamp_ntz")


def _parsed(text: Column) -> Column:
    """Struct of (ts, layout) for one time text, as a single column expression."""
    t = trim_text(text)
    layout = layout_of_trimmed(t)
    ts = timestamp_of_layout(t, layout)
    return F.struct(ts.alias("ts"), F.when(ts.isNull(), F.lit(0)).otherwise(layout).alias("layout"))


def parse_timestamp(text: Column) -> Column:
    """Naive timestamp of an export time text, null when no layout reads it.

    A plain expression for ad-hoc use; jobs over whole tables use :func:`with_parsed_time`,
    which evaluates every stage once per row.
    """
    return _parsed(text)["ts"]


def parsed_layout(text: Column) -> Column:
    """Layout number 1-4 that read the text, or 0 when it did not parse."""
    return _parsed(text)["layout"]


def with_parsed_time(df: DataFrame, text_col: str, ts_col: str = "ts",
                     layout_col: str | None = None) -> DataFrame:
    """Add ``ts_col`` parsed from ``text_col`` (and optionally the layout that read it)."""
    text, layout = (f"__{ts_col}_{s}" for s in ("text", "layout"))
    out = df.withColumn(text, trim_text(F.col(text_col)))
    out = with_bound(out, {layout: layout_of_trimmed(F.col(text))})
    out = with_bound(out, {ts_col: timestamp_of_layout(F.col(text), F.col(layout))})
    if layout_col:
        out = out.withColumn(layout_col,
                             F.when(F.col(ts_col).isNull(), F.lit(0)).otherwise(F.col(layout)))
    return out.drop(text, layout)


def hour_start(ts: Column) -> Column:
    """Start of the hour holding a naive timestamp, computed without any time zone."""
    return F.window(ts, "1 hour").start
