"""Raw CSV exports of many buildings, read into one table of typed observations.

A folder holds one subfolder per source with any number of CSV files. Files differ in the order of
their columns, carry stray white space and commas in their headings, and may have unnamed columns.
So each file is read by its own heading, but all files of a source in one scan: the rows come as
lists of cells, and the small table of headings tells where each file keeps which column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.names import normalize_header
from sensorcast.session import materialize, path_exists
from sensorcast.sources import ingest, readers

# The columns that an export must have, the record's number first.
REQUIRED = {
    "point_log": ("row_id", "site_id", "logged_at", "object_name", "object_value"),
    "forecast_feed": ("feed_row_id", "site_id", "issued_for", *readers.FORECAST_RENAMES),
    "station_obs": ("obs_id", "site_id", "logged", *readers.STATION_RENAMES, *readers.STATION_KEPT),
    "room_sensors": ("observation_id", "site_id", "observed", *(
        f"{side}{kind}" for kind in (readers.ROOM_TEMPERATURE_SUFFIX, readers.ROOM_HUMIDITY_SUFFIX)
        for side in "nsew")),
    "occupancy_counts": ("count_id", "site_id", "interval_stop", *readers.OCCUPANCY_COLUMNS),
    "gas_meter": ("gas_read_id", "site_id", "date_time", *readers.GAS_RENAMES),
}
READERS = {
    "forecast_feed": readers.read_forecast_feed, "station_obs": readers.read_weather_station,
    "room_sensors": readers.read_room_sensors, "occupancy_counts": readers.read_occupancy,
    "gas_meter": readers.read_gas_meter,
}
# The widest export that is read; further columns would be unnamed or unknown.
MAX_COLUMNS = 64

log = logging.getLogger(__name__)


class MissingColumns(ValueError):
    """An export lacks required columns."""


def read_export(spark: SparkSession, folder: str, required: tuple[str, ...]) -> DataFrame:
    """The ``required`` columns, as text, of all CSV files below ``folder``, and each row's ``file``.

    Empty files have no rows. A file without some required column raises ``MissingColumns`` naming them.
    Values keep their quotes, commas, line breaks and edge spaces.
    """
    # Rows are shorter than the schema. Spark reports each such row as malformed, which is slow, unless it
    # reads by chosen columns; so the schema has one column more than is ever read.
    names = [f"_c{i}" for i in range(MAX_COLUMNS + 1)]
    table = (spark.read.schema(", ".join(f"{n} string" for n in names))
             .options(header=False, multiLine=True, quote='"', escape='"', recursiveFileLookup=True, columnPruning=True,
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder))
    scan = lambda width: table.select(F.array(*names[:width]).alias("cells"), F.col("_metadata.file_path").alias("file"))
    trim = lambda cell: F.regexp_replace(cell, r"^[\s,]+|[\s,]+$", "")
    # Only numbers are kept of each file's first row, and they are saved: a small table beside the rows.
    headings = materialize(scan(MAX_COLUMNS).withColumn("row", F.monotonically_increasing_id()).groupBy("file").agg(
        *(F.min_by(F.array_position(F.transform("cells", trim), c), "row").alias(f"at_{c}") for c in required)), "headings")
    lacks = F.array_compact(F.array(*(F.when(F.coalesce(f"at_{c}", F.lit(0)) == 0, F.lit(c)) for c in required)))
    bad = headings.select("file", lacks.alias("lacks")).where(F.size("lacks") > 0).orderBy("file").first()
    if bad:
        raise MissingColumns(f"{bad.file} has no column {', '.join(bad.lacks)}")
    cell = {c: F.get("cells", F.col(f"at_{c}").cast("int") - 1) for c in required}
    is_heading = F.lit(True)
    for c in required:
        is_heading &= F.coalesce(trim(cell[c]) == c, F.lit(False))
    # Spark may take the rows for the smaller side, as it expects few bytes of a list of cells.
    widest = headings.agg(F.max(F.greatest(*(f"at_{c}" for c in required)))).first()[0] or 1
    return scan(widest).join(F.broadcast(headings), "file").where(~is_heading).select(
        "file", *(cell[c].alias(c) for c in required))


def _observations(source: str, rows: DataFrame) -> DataFrame:
    """(source, site_id, record_id, ts, feature, value) of one source, null values left out."""
    record = REQUIRED[source][0]
    rows = rows.withColumns({c: F.col(c).cast("long") for c in (record, "site_id")})
    if source == "point_log":
        long = ingest.latest_readings(ingest.numeric_readings(rows)).select("site_id", record, "ts", F.col("point").alias("feature"), "value")
    else:
        typed = READERS[source](rows)
        values = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                           for c in readers.SOURCE_FEATURES[source]))
        long = typed.select("site_id", record, "ts", F.inline(values)).where("value is not null")
    return long.select(F.lit(source).alias("source"), "site_id", F.col(record).alias("record_id"), "ts",
                       "feature", "value")


def import_exports(spark: SparkSession, folder: str, sites: DataFrame, used_dir: str | None = None) -> DataFrame:
    """All observations of the exports below ``folder``, one subfolder per source.

    Absent and empty exports are skipped with a warning that says how many of the ``sites`` have none.
    ``used_dir`` takes a table of the exports that each site used (site_id, source, records).
    """
    parts, used = [], []
    for source, required in REQUIRED.items():
        if not path_exists(spark, f"{folder}/{source}"):
            log.warning("no site has an export of %s", source)
            continue
        rows = read_export(spark, f"{folder}/{source}", required)
        parts.append(_observations(source, rows))
        used.append(rows.groupBy(F.col("site_id").cast("long").alias("site_id"))
                    .agg(F.count(F.lit(1)).alias("records")).withColumn("source", F.lit(source)))
    if not parts:
        return spark.createDataFrame([], "source string, site_id long, record_id long, ts timestamp_ntz,"
                                         " feature string, value double")
    if used_dir:
        union = used[0]
        for more in used[1:]:
            union = union.unionByName(more)
        union.write.mode("errorifexists").parquet(used_dir)
        having = {r.source: r.n for r in spark.read.parquet(used_dir).join(sites.select("site_id").distinct(), "site_id")
                  .groupBy("source").agg(F.count_distinct("site_id").alias("n")).collect()}
        total = sites.select("site_id").distinct().count()
        for source in REQUIRED:
            if having.get(source, 0) < total:
                log.warning("%d of %d sites have no records of %s", total - having.get(source, 0), total, source)
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def parse_manifest(text: str, target: str) -> list[str]:
    """The feature names in a model's manifest: one per line, or by commas if there is only one line.

    Names lose edge spaces and have single spaces inside; blank names and the target are left out.
    """
    names = text.split("\n") if "\n" in text.strip() else text.split(",")
    return [n for n in map(normalize_header, names) if n and n != target]


def read_manifest(spark: SparkSession, path: str, target: str) -> list[str]:
    """The feature names of a stored manifest."""
    return parse_manifest(spark.read.text(path, wholetext=True).first()[0], target)
