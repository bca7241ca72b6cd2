"""Columns that are evaluated exactly once per row.

A column added by a projection is an alias the optimizer may inline wherever it is used:
a later filter on it is pushed below the projection and evaluates the whole expression a
second time, and a projection that reads it several times may copy it. For cheap
expressions that is harmless; for the regex parsing of raw export text it doubles (or, for
nested fields, multiplies) the cost of a scan.

Columns produced by a generator are not aliases: filters that test them stay above the
generator and later projections read the stored value. ``with_bound`` therefore adds its
columns through ``inline`` of a one-element array, which yields exactly one output row per
input row and keeps the generator inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad through hair space (U+2000 to
# U+200A), line separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def trim_text(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def with_bound(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` (name -> expression), each computed once per row."""
    if not columns:
        return df
    bound = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(bound)))
