"""Readers that turn each raw export into a typed, site-keyed DataFrame.

Every reader parses its time text with :func:`parse_timestamp`, drops rows whose time does
not parse, and coerces measurement text with :func:`coerce_numeric`. Readers are narrow
projections over the scan, so Catalyst prunes unread columns at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from sensorcast.functions.names import sanitize_point_name
from sensorcast.functions.numeric import nan_to_null, with_numbers
from sensorcast.functions.timeparse import with_parsed_time
from sensorcast.sources.tables import tasks_for

FORECAST_LEADS = (0, 24, 48, 72, 96, 120)
FORECAST_VARIABLES = ("temperature", "humidity", "wind_speed", "wind_direction",
                      "cloud_amount", "precipitation")

# Lead-0 forecast columns and the weather names they are given.
FORECAST_RENAMES = {
    "hr0_temperature": "noaa_temp",
    "hr0_humidity": "noaa_hum",
    "hr0_wind_speed": "noaa_wind",
    "hr0_wind_direction": "noaa_wdir",
    "hr0_cloud_amount": "noaa_cloud",
    "hr0_precipitation": "noaa_precip",
}

# Weather-station columns and the station names they are given; the rest keep their names.
STATION_RENAMES = {
    "out_temp": "ws_outTemp",
    "out_humi": "ws_outHum",
    "avg_wind": "ws_wind",
    "solar_rad": "ws_solarrad",
    "uvi": "ws_uvi",
    "rain_of_hourly": "ws_rain_hour",
}
STATION_KEPT = ("gust_speed", "event_rain", "daily_gust")

ROOM_TEMPERATURE_SUFFIX = "_temperature"
ROOM_HUMIDITY_SUFFIX = "_humidity"

OCCUPANCY_COLUMNS = ("occupancy", "total_in", "total_out")
GAS_RENAMES = {"meter_readings": "gas_meter_readings", "flow": "gas_flow"}

FEATURE_TABLE_TARGETS = ("energy_consumed_hourly_kw", "daily_max_energy", "tomorrow_max_energy")

# Measurement columns each reader yields, in output order.
SOURCE_FEATURES = {
    "forecast_feed": tuple(FORECAST_RENAMES.values()),
    "station_obs": tuple(STATION_RENAMES.values()) + STATION_KEPT,
    "room_sensors": ("win_temp_mean", "win_hum_mean"),
    "occupancy_counts": OCCUPANCY_COLUMNS,
    "gas_meter": tuple(GAS_RENAMES.values()),
}


def with_measurements(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add numeric ``{output: source}`` columns whatever the source type.

    Text is coerced (junk becomes null); stored doubles keep their value with NaN as null.
    """
    texts = {o: s for o, s in mapping.items() if isinstance(df.schema[s].dataType, StringType)}
    out = with_numbers(df, {f"__num_{o}": s for o, s in texts.items()})
    cols = {}
    for o, s in mapping.items():
        if o in texts:
            cols[o] = F.col(f"__num_{o}")
        elif isinstance(df.schema[s].dataType, (DoubleType, FloatType)):
            cols[o] = nan_to_null(F.col(s).cast("double"))
        else:
            cols[o] = F.col(s).cast("double")
    return out.withColumns(cols).drop(*[f"__num_{o}" for o in texts])


def with_time(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``ts`` parsed from ``time_col`` and keep only rows where it parsed."""
    return with_parsed_time(df, time_col, "ts").where(F.col("ts").isNotNull())


def point_readings(point_log: DataFrame) -> DataFrame:
    """Every point-log row with its parsed time, numeric value and sanitized point name.

    Rows keep their export position ``row_id``; time and value may be null here.
    """
    rows = with_parsed_time(point_log.select("row_id", "site_id", "logged_at", "object_name",
                                             "object_value"), "logged_at", "ts")
    rows = with_numbers(rows, {"value": "object_value"})
    return rows.select("row_id", "site_id", "ts",
                       sanitize_point_name(F.col("object_name")).alias("point"), "value")


def read_point_log(point_log: DataFrame) -> DataFrame:
    """Long form of the wide point table: per (site_id, ts, point) the last valid value.

    The value kept is the non-null value with the largest ``row_id``; rows without a valid
    time or a numeric value never contribute, so a (site_id, ts) with no value is absent.
    """
    valid = point_readings(point_log).where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    # Hardly any two rows share a key, so combining them before the shuffle would only fill memory.
    tasks = tasks_for(point_log.sparkSession, point_log.count())
    return (valid.repartition(tasks, "site_id", "ts", "point").groupBy("site_id", "ts", "point")
            .agg(F.max_by("value", "row_id").alias("value")))


def read_forecast_feed(feed: DataFrame) -> DataFrame:
    """Lead-0 forecast per row, renamed to six weather variables; all-null rows dropped."""
    present = [c for c in FORECAST_RENAMES if c in feed.columns]
    if not present:
        raise ValueError("forecast feed has none of the lead-0 columns")
    names = [FORECAST_RENAMES[c] for c in present]
    rows = with_time(feed.select("feed_row_id", "site_id", "issued_for", *present), "issued_for")
    out = with_measurements(rows, dict(zip(names, present))).select(
        "feed_row_id", "site_id", "ts", *names)
    return out.dropna(how="all", subset=names)


def read_weather_station(station: DataFrame) -> DataFrame:
    """On-site station readings as numbers; ``--``, ``N/A`` and blanks become null."""
    mapping = {STATION_RENAMES[c]: c for c in STATION_RENAMES if c in station.columns}
    mapping.update({f"{c}": c for c in STATION_KEPT if c in station.columns})
    rows = with_time(station, "logged")
    renamed = {o: s for o, s in mapping.items() if o != s}
    kept = [o for o, s in mapping.items() if o == s]
    out = with_measurements(rows, {**renamed, **{f"__kept_{k}": k for k in kept}})
    out = out.drop(*kept).withColumnsRenamed({f"__kept_{k}": k for k in kept})
    return out.select("obs_id", "site_id", "ts", *mapping)


def row_mean(cols: list) -> F.Column:
    """Null-skipping mean across columns of one row; null if all are null."""
    if not cols:
        return F.lit(None).cast("double")
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, count)


def read_room_sensors(rooms: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean temperature and mean humidity across the zone sensors of each reading.

    ``columns`` restricts the sensor columns used (for instance to drop columns that are
    empty for the whole table, see ``empty_sensor_columns``); by default every
    ``*_temperature`` and ``*_humidity`` column is used, which gives the same means
    because the row mean skips nulls.
    """
    sensor_cols = columns if columns is not None else [
        c for c in rooms.columns
        if c.endswith(ROOM_TEMPERATURE_SUFFIX) or c.endswith(ROOM_HUMIDITY_SUFFIX)]
    rows = with_measurements(with_time(rooms, "observed"), {f"__v_{c}": c for c in sensor_cols})
    temps = [F.col(f"__v_{c}") for c in sensor_cols if c.endswith(ROOM_TEMPERATURE_SUFFIX)]
    hums = [F.col(f"__v_{c}") for c in sensor_cols if c.endswith(ROOM_HUMIDITY_SUFFIX)]
    return rows.select(
        "observation_id", "site_id", "ts",
        row_mean(temps).alias("win_temp_mean"), row_mean(hums).alias("win_hum_mean"))


def read_occupancy(counts: DataFrame) -> DataFrame:
    """People counts stamped at the end of their interval; negative occupancy is kept."""
    present = [c for c in OCCUPANCY_COLUMNS if c in counts.columns]
    rows = with_measurements(with_time(counts, "interval_stop"), {f"__v_{c}": c for c in present})
    return rows.select("count_id", "site_id", "ts", *[F.col(f"__v_{c}").alias(c) for c in present])


def read_gas_meter(gas: DataFrame) -> DataFrame:
    """Register readings and flow as numbers; rollovers are not corrected."""
    mapping = {GAS_RENAMES[c]: c for c in GAS_RENAMES if c in gas.columns}
    rows = with_measurements(with_time(gas, "date_time"), mapping)
    return rows.select("gas_read_id", "site_id", "ts", *mapping)


def numeric_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    """Double-typed columns of ``df`` in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in exclude]


def read_feature_table(table: DataFrame) -> DataFrame:
    """The pre-joined hourly table with parsed ``ts``; NaN becomes null; order is ``row_no``."""
    doubles = set(numeric_columns(table))
    cols = []
    for name in table.columns:
        if name == "date_time":
            continue
        cols.append(nan_to_null(F.col(name)).alias(name) if name in doubles else F.col(name))
    parsed = with_parsed_time(table, "date_time", "ts").select(*cols, "ts")
    ordered = ["row_no", "site_id", "ts"] + [c for c in parsed.columns
                                              if c not in ("row_no", "site_id", "ts")]
    return parsed.where(F.col("ts").isNotNull()).select(*ordered)


def feature_columns(table: DataFrame, targets: tuple = FEATURE_TABLE_TARGETS) -> list[str]:
    """Model input columns of a feature table: its double columns except the targets."""
    return numeric_columns(table, exclude=targets)
