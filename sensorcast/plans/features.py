"""Jobs over the pre-joined hourly feature table: profiling, calendar and cycle features,
lags and rolling means, scaling, sequence windows and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.calendar import CALENDAR_COLUMNS, add_weekly_cycle
from sensorcast.operators import quality, scaling, windows
from sensorcast.sources import readers
from sensorcast.sources.tables import read_table

KEYS = ["site_id"]
ORDER = ["ts", "row_no"]
HOURLY_TARGET = "energy_consumed_hourly_kw"
PEAK_TARGET = "tomorrow_max_energy"
TARGETS = readers.FEATURE_TABLE_TARGETS
LAGS = [1, 2, 3, 6, 12, 24]
ROLLING = [3, 6, 12, 24]
SMALL_SERIES_ROWS = 200
# Columns that get lags in every recipe and rolling means in the full one.
CORE_LAG_COLUMNS = ("energy_consumed_hourly_kw", "energy_in", "energy_out", "hr0_temperature",
                    "occupancy")


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_feature_table(read_table(spark, base_dir, "feature_table"))


def double_columns(df: DataFrame) -> list[str]:
    return readers.numeric_columns(df)


def input_features(df: DataFrame) -> list[str]:
    """Model inputs: the double columns except the three targets, in table order."""
    return readers.numeric_columns(df, exclude=TARGETS + ("row_no", "site_id"))


def read_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row number, site, parsed time and the three targets of every parseable row."""
    return feature_table(spark, base_dir).select("row_no", "site_id", "ts", *TARGETS)


def null_profile(spark: SparkSession, base_dir: str, mask=None) -> DataFrame:
    """Share of null or NaN values of each double column per site."""
    raw = read_table(spark, base_dir, "feature_table")
    return quality.null_profile(raw, KEYS, double_columns(raw), mask).select(
        "site_id", "column_name", "rows", "nulls", "null_ratio")


def drop_sparse_columns(spark: SparkSession, base_dir: str, max_null_ratio: float = 0.5,
                        protected: tuple = TARGETS, mask=None) -> DataFrame:
    """Which double columns a site would drop for being mostly empty."""
    profile = null_profile(spark, base_dir, mask)
    return quality.sparse_columns(profile, max_null_ratio, protected).select(
        "site_id", "column_name", "null_ratio", "dropped")


def drop_empty_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone-sensor columns that never hold a value for a site."""
    rooms = read_table(spark, base_dir, "room_sensors")
    cols = [c for c in rooms.columns if c.endswith(readers.ROOM_TEMPERATURE_SUFFIX)
            or c.endswith(readers.ROOM_HUMIDITY_SUFFIX)]
    return quality.empty_columns(rooms, KEYS, cols)


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    table = feature_table(spark, base_dir)
    return quality.complete_cases(table, double_columns(table))


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the feature table whose every double column is present and finite."""
    return complete_rows(spark, base_dir).select("row_no", "site_id", "ts")


def weekly_cycle_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day and day-of-week sine and cosine of every row."""
    return add_weekly_cycle(feature_table(spark, base_dir)).select(
        "row_no", "hod_sin", "hod_cos", "dow_sin", "dow_cos")


def operating_hours(spark: SparkSession, base_dir: str, first_hour: int = 5) -> DataFrame:
    """Rows from 05:00 onward each day."""
    return quality.operating_hours(feature_table(spark, base_dir), first_hour).select(
        "row_no", "site_id", "ts")


def site_energy_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and peak hourly energy per site by hour of day, on weekdays and at weekends.

    The site's typical load shape, against which forecasts and unusual days are compared.
    One partial aggregation: each task combines its rows before the shuffle, so a busy site
    costs no more than its share of rows.
    """
    table = feature_table(spark, base_dir)
    weekend = F.dayofweek("ts").isin(1, 7)
    return table.groupBy(
        "site_id", F.hour("ts").alias("hour_of_day"),
        F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
    ).agg(F.count(HOURLY_TARGET).alias("n_hours"),
          F.avg(HOURLY_TARGET).alias("mean_energy"),
          F.max(HOURLY_TARGET).alias("peak_energy"))


def fit_scaler(spark: SparkSession, base_dir: str, fit_on=None) -> DataFrame:
    """Mean and population deviation of every double column per site."""
    table = read_table(spark, base_dir, "feature_table")
    return scaling.fit_scaler(table, KEYS, double_columns(table), fit_on).select(
        "site_id", "feature", "n", "mean", "scale")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized value of every feature of every row, and its inverse."""
    table = feature_table(spark, base_dir)
    cols = double_columns(table)
    stats = scaling.fit_scaler(read_table(spark, base_dir, "feature_table"), KEYS, cols)
    return scaling.standardize_long(table, stats, KEYS, ["row_no"], cols)


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy one and 24 rows earlier in the same site (lags 1-24 of energy and temperature)."""
    table = feature_table(spark, base_dir)
    lagged = windows.add_lags(table, KEYS, ORDER, [HOURLY_TARGET, "hr0_temperature"], LAGS)
    return lagged.select("row_no", F.col(f"{HOURLY_TARGET}_lag1").alias("energy_lag1"),
                         F.col(f"{HOURLY_TARGET}_lag24").alias("energy_lag24"))


def rolling_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 3, 6, 12 and 24-row means of hourly energy with a minimum count."""
    table = feature_table(spark, base_dir)
    rolled = windows.add_rolling_means(table, KEYS, ORDER, [HOURLY_TARGET], ROLLING)
    return rolled.select("row_no", *[F.col(f"{HOURLY_TARGET}_roll{n}m").alias(f"energy_roll{n}")
                                     for n in ROLLING])


def adaptive_recipe(table: DataFrame, shortest: int) -> tuple[dict, dict]:
    """(lag columns, rolling columns) of the recipe chosen by the shortest series length."""
    core = [c for c in CORE_LAG_COLUMNS if c in table.columns]
    if shortest < SMALL_SERIES_ROWS:
        return {c: [1, 2] for c in core}, {}
    others = [c for c in input_features(table) if c not in core]
    return {c: LAGS for c in core + others}, {c: ROLLING for c in core}


def shortest_series(table: DataFrame) -> int:
    """Row count of the shortest site series (a small aggregate brought to the driver)."""
    row = table.groupBy(*KEYS).count().agg(F.min("count").alias("n")).first()
    return int(row["n"] or 0)


def add_adaptive_features(table: DataFrame, shortest: int | None = None) -> tuple[DataFrame, list]:
    n = shortest_series(table) if shortest is None else shortest
    lag_spec, roll_spec = adaptive_recipe(table, n)
    cols = {}
    for c, lags in lag_spec.items():
        cols.update(windows.lag_columns(KEYS, ORDER, [c], lags))
    for c, ns in roll_spec.items():
        cols.update(windows.rolling_columns(KEYS, ORDER, [c], ns))
    return table.withColumns(cols), list(cols)


def adaptive_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lags and rolling means whose recipe depends on the shortest site's row count; long."""
    table = feature_table(spark, base_dir)
    out, added = add_adaptive_features(table)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in added]
    return out.select("row_no", F.explode(F.array(*structs)).alias("_f")).select(
        "row_no", "_f.feature", "_f.value")


def horizon_windows(table: DataFrame, length: int = 24, horizon: int = 1,
                    label: str = HOURLY_TARGET) -> DataFrame:
    complete = quality.complete_cases(table, double_columns(table))
    return windows.sequence_windows(complete, KEYS, ORDER, input_features(table), label,
                                    length, horizon)


def sequences_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """24-row windows per site labelled with hourly energy one row after the window."""
    return horizon_windows(feature_table(spark, base_dir)).select(
        "site_id", "end_ts", "label_ts", "x", "label")


def aligned_windows(table: DataFrame, length: int = 10, label: str = PEAK_TARGET) -> DataFrame:
    complete = quality.complete_cases(table, double_columns(table))
    return windows.sequence_windows(complete, KEYS, ORDER, input_features(table), label,
                                    length, 0)


def sequences_aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-row windows per site labelled with tomorrow's peak at their own last row."""
    return aligned_windows(feature_table(spark, base_dir)).select("site_id", "end_ts", "x", "label")


def sequences_history(spark: SparkSession, base_dir: str, length: int = 10) -> DataFrame:
    """The 10 rows before each row, labelled with that row's hourly energy."""
    table = feature_table(spark, base_dir)
    complete = quality.complete_cases(table, double_columns(table))
    return windows.history_windows(complete, KEYS, ORDER, input_features(table), HOURLY_TARGET,
                                   length).select("site_id", "label_ts", "x", "label")


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, validation or test for each 24-row window, in time order per site."""
    wins = horizon_windows(feature_table(spark, base_dir))
    return windows.chronological_split(wins, KEYS).select("site_id", "end_ts", "split")


def random_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Seeded hold-out of exactly ceil(10%) of each site's 10-row windows."""
    wins = aligned_windows(feature_table(spark, base_dir))
    return windows.random_split(wins, KEYS, seed).select("site_id", "end_ts", "split")


def contiguous_slice(spark: SparkSession, base_dir: str, offset: int = 120,
                     length: int = 72) -> DataFrame:
    """Windows 121 to 192 of each site's 10-row windows."""
    wins = aligned_windows(feature_table(spark, base_dir))
    return windows.contiguous_slice(wins, KEYS, offset, length).select(
        "site_id", "position", "end_ts")


def manifest_columns(table: DataFrame, target: str = PEAK_TARGET) -> list[tuple[str, str]]:
    """(name, role) of the model inputs after calendar features, target last."""
    names = [" ".join(c.split()) for c in input_features(table)]
    names = [n for n in names if n]
    return [(n, "feature") for n in names + list(CALENDAR_COLUMNS)] + [(target, "target")]


def feature_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered model input columns with the target last, from the feature table's schema."""
    entries = manifest_columns(feature_table(spark, base_dir))
    return spark.createDataFrame([(i + 1, n, r) for i, (n, r) in enumerate(entries)],
                                 "position int, name string, role string")


def feature_drift(spark: SparkSession, base_dir: str, test_ratio: float = 0.1) -> DataFrame:
    """Mean and population deviation of each double column on training and held-out rows."""
    table = feature_table(spark, base_dir)
    return drift_table(table, double_columns(table), test_ratio)


def drift_table(table: DataFrame, cols: list[str], test_ratio: float = 0.1) -> DataFrame:
    """Per site and column: train and test mean and population deviation (last rows test)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    rn = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*ORDER))
    marked = table.withColumn("_test", rn > n - F.floor(n * test_ratio))
    aggs = []
    for c in cols:
        for side, cond in (("train", ~F.col("_test")), ("test", F.col("_test"))):
            v = F.when(cond, F.col(c))
            aggs += [F.avg(v).alias(f"{side}_mean__{c}"), F.stddev_pop(v).alias(f"{side}_std__{c}")]
    wide = marked.groupBy(*KEYS).agg(*aggs)
    fields = ("train_mean", "train_std", "test_mean", "test_std")
    structs = [F.struct(F.lit(c).alias("feature"), *[F.col(f"{f}__{c}").alias(f) for f in fields])
               for c in cols]
    return wide.select(*KEYS, F.explode(F.array(*structs)).alias("_d")).select(
        *KEYS, "_d.feature", *[f"_d.{f}" for f in fields])


# Reference SQL (DuckDB dialect) over the raw tables registered under their own names.
# Each states the same result as the job of the same name, for comparison in tests.

FEATURE_TABLE_DOUBLES = (
    "energy_consumed_hourly_kw", "daily_max_energy", "tomorrow_max_energy", "energy_in",
    "energy_out", "energy_consumed", "condensate_temperature", "pressure_trend", "out_humi",
    "gust_speed", "daily_gust", "uvi", "solar_rad", "event_rain", "rain_of_hourly",
    "hr0_temperature", "hr24_temperature", "hr24_humidity", "hr24_wind_speed",
    "hr24_wind_direction", "hr24_cloud_amount", "tomorrow_temperature_1_day_ago", "occupancy")

PARSED_FEATURE_TABLE_SQL = """
WITH t AS (
  SELECT *, try_strptime(trim(date_time), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN isnan(energy_consumed_hourly_kw) THEN NULL
              ELSE energy_consumed_hourly_kw END AS energy
  FROM feature_table)
"""

SITE_ENERGY_PROFILE_SQL = PARSED_FEATURE_TABLE_SQL + """
SELECT site_id, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(energy) AS n_hours, avg(energy) AS mean_energy, max(energy) AS peak_energy
FROM t WHERE ts IS NOT NULL
GROUP BY ALL
"""

OPERATING_HOURS_SQL = PARSED_FEATURE_TABLE_SQL + """
SELECT row_no, site_id, ts FROM t WHERE ts IS NOT NULL AND hour(ts) >= 5
"""

COMPLETE_CASES_SQL = PARSED_FEATURE_TABLE_SQL + """
SELECT row_no, site_id, ts FROM t
WHERE ts IS NOT NULL AND """ + " AND ".join(
    f"coalesce(isfinite({c}), false)" for c in FEATURE_TABLE_DOUBLES) + "\n"

LAG_FEATURES_SQL = PARSED_FEATURE_TABLE_SQL + """
SELECT row_no,
       lag(energy, 1) OVER w AS energy_lag1,
       lag(energy, 24) OVER w AS energy_lag24
FROM t WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY site_id ORDER BY ts, row_no)
"""

ROLLING_MEANS_SQL = PARSED_FEATURE_TABLE_SQL + """
SELECT row_no,
  CASE WHEN count(energy) OVER w3 >= 1 THEN avg(energy) OVER w3 END AS energy_roll3,
  CASE WHEN count(energy) OVER w6 >= 2 THEN avg(energy) OVER w6 END AS energy_roll6,
  CASE WHEN count(energy) OVER w12 >= 4 THEN avg(energy) OVER w12 END AS energy_roll12,
  CASE WHEN count(energy) OVER w24 >= 8 THEN avg(energy) OVER w24 END AS energy_roll24
FROM t WHERE ts IS NOT NULL
WINDOW w3 AS (PARTITION BY site_id ORDER BY ts, row_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY site_id ORDER BY ts, row_no ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY site_id ORDER BY ts, row_no ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       w24 AS (PARTITION BY site_id ORDER BY ts, row_no ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

_LONG_FEATURES = """
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT site_id, '{c}' AS feature, {c} AS x FROM feature_table"
    for c in FEATURE_TABLE_DOUBLES) + """)
"""

FIT_SCALER_SQL = "WITH" + _LONG_FEATURES + """
, v AS (SELECT site_id, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM long)
SELECT site_id, feature, count(x) AS n, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM v GROUP BY site_id, feature
"""
