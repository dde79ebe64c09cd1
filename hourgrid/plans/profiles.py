"""Profiles of the raw trip table: summaries, durations, calendar features, nulls, repeats.

These read every trip row, copies included, and never filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.functions.timefns import time_features, trip_duration_minutes
from hourgrid.operators import profile, stats
from hourgrid.operators.fill import forward_fill
from hourgrid.operators.rows import head_rows, preview_transposed
from hourgrid.plans.files import month_or_last, with_file_table
from hourgrid.plans.ingest import ORDER, PASSENGERS, TS, VENDOR
from hourgrid.sources import tables

KEY = "record_id"


def describe_trips(trips: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean, std, extremes and quartiles of every numeric trip column, in one pass."""
    return stats.describe(trips, stats.numeric_columns(trips), approx=approx)


def trip_duration(trips: DataFrame) -> DataFrame:
    """Duration in fractional minutes per trip, with distance and total amount."""
    return trips.select(KEY, "trip_distance",
                        trip_duration_minutes(TS, "tpep_dropoff_datetime").alias("trip_duration_min"),
                        "total_amount")


def trip_duration_profile(trips: DataFrame) -> DataFrame:
    """Summary statistics of distance, duration in minutes and total amount."""
    return stats.describe(trip_duration(trips), ["trip_distance", "trip_duration_min", "total_amount"])


def trip_time_features(trips: DataFrame) -> DataFrame:
    """Hour, day, weekday (Monday 0), ISO week and month of every trip's pickup."""
    feats = time_features(TS, week_of_year=True)
    order = ["hour", "day", "dayofweek", "week_of_year", "month"]
    return trips.select(KEY, TS, *[feats[k].cast("int").alias(k) for k in order])


def forward_fill_trips(trips: DataFrame) -> DataFrame:
    """Passenger count and vendor carried forward over all trips in (pickup, record id) order."""
    filled = forward_fill(trips.select(KEY, TS, PASSENGERS, VENDOR), [PASSENGERS, VENDOR], list(ORDER), TS)
    return filled.select(KEY, TS, PASSENGERS, VENDOR)


def trip_table_shape(trips: DataFrame) -> DataFrame:
    return profile.table_shape(trips)


def trip_column_info(trips: DataFrame) -> DataFrame:
    return profile.column_info(trips)


def null_count_by_column(trips: DataFrame) -> DataFrame:
    return profile.null_count_by_column(trips)


def null_histogram_columns(trips: DataFrame) -> DataFrame:
    return profile.null_histogram_columns(profile.null_count_by_column(trips))


def null_count_by_row(trips: DataFrame) -> DataFrame:
    return profile.null_count_by_row(trips, KEY)


def null_histogram_rows(trips: DataFrame) -> DataFrame:
    return profile.null_histogram_rows(trips)


def null_mask_trips(trips: DataFrame) -> DataFrame:
    return profile.null_mask(trips, KEY)


def trip_duplicate_count(trips: DataFrame) -> DataFrame:
    return profile.duplicate_summary(trips, KEY)


def preview_trips_transposed(trips: DataFrame, n: int = 5) -> DataFrame:
    """First trips in delivery order (file month, then record id), columns as rows.

    The file month comes from the per-file table, so only file names, not
    rows, are parsed; the first rows are a top-k over the whole table.
    """
    ordered = with_file_table(trips, {"_file_order": month_or_last()})
    top = head_rows(ordered, [F.col("_file_order"), F.col(KEY)], n).drop("_file_order")
    return preview_transposed(top, [month_or_last(), F.col(KEY)], n)


# ----------------------------------------------------------------------
# The same results stated in DuckDB SQL (tables as views named after them), for tests.

_TRIP_FIELDS = list(tables.TRIP_SCHEMA.fields)
_NUMERIC_TRIP_COLUMNS = [f.name for f in _TRIP_FIELDS if f.dataType.simpleString() in ("int", "bigint", "double")]


def _summary_sql(source: str, columns: list[str]) -> str:
    # Two-pass standard deviation: squared deviations from the exact mean.
    parts = [f"""
SELECT '{c}' AS "column", CAST(COUNT({c}) AS BIGINT) AS count, avg({c}) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN sqrt(sum(pow({c} - (SELECT avg({c}) FROM {source}), 2)) / (COUNT({c}) - 1))
       END AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max
FROM {source}""" for c in columns]
    return "\nUNION ALL".join(parts)


TRIP_SUMMARY_SQL = _summary_sql("trip_records", _NUMERIC_TRIP_COLUMNS)

TRIP_DURATION_SQL = """
SELECT record_id, trip_distance,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration_min,
       total_amount
FROM trip_records
"""

TRIP_DURATION_SUMMARY_SQL = f"WITH d AS ({TRIP_DURATION_SQL}) " + _summary_sql(
    "d", ["trip_distance", "trip_duration_min", "total_amount"])

TRIP_CALENDAR_SQL = """
SELECT record_id, tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day, CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS dayofweek,
       CAST(week(tpep_pickup_datetime) AS INTEGER) AS week_of_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM trip_records
"""

FORWARD_FILLED_TRIPS_SQL = """
SELECT record_id, tpep_pickup_datetime,
       last_value(passenger_count IGNORE NULLS) OVER w AS passenger_count,
       last_value(VendorID IGNORE NULLS) OVER w AS VendorID
FROM trip_records
WINDOW w AS (ORDER BY tpep_pickup_datetime, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_NAMES_LIST_SQL = "[" + ", ".join(f"'{f.name}'" for f in _TRIP_FIELDS) + "]"
TRIP_SHAPE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows, {len(_TRIP_FIELDS)} AS columns, {_NAMES_LIST_SQL} AS column_names
FROM trip_records
"""

TRIP_COLUMN_INFO_SQL = "\nUNION ALL".join(
    f"\nSELECT {i + 1} AS position, '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
    f"CAST(COUNT({f.name}) AS BIGINT) AS non_null FROM trip_records"
    for i, f in enumerate(_TRIP_FIELDS))

TRIP_NULLS_BY_COLUMN_SQL = "\nUNION ALL".join(
    f"\nSELECT '{f.name}' AS \"column\", CAST(count_if({f.name} IS NULL) AS BIGINT) AS nulls FROM trip_records"
    for f in _TRIP_FIELDS)

TRIP_NULL_COLUMN_HISTOGRAM_SQL = f"""
WITH c AS ({TRIP_NULLS_BY_COLUMN_SQL})
SELECT nulls, CAST(COUNT(*) AS BIGINT) AS columns FROM c GROUP BY nulls
"""

_ROW_NULLS_SQL = " + ".join(f"CAST({f.name} IS NULL AS INTEGER)" for f in _TRIP_FIELDS)
TRIP_NULLS_BY_ROW_SQL = f"SELECT record_id, CAST({_ROW_NULLS_SQL} AS INTEGER) AS nulls FROM trip_records"
TRIP_NULL_ROW_HISTOGRAM_SQL = f"""
SELECT CAST({_ROW_NULLS_SQL} AS INTEGER) AS nulls, CAST(COUNT(*) AS BIGINT) AS rows FROM trip_records GROUP BY 1
"""

TRIP_NULL_MASK_SQL = "SELECT record_id, " + ", ".join(
    f"{f.name} IS NULL AS {f.name}" for f in _TRIP_FIELDS if f.name != "record_id") + " FROM trip_records"

_ALL_COLUMNS_SQL = ", ".join(f.name for f in _TRIP_FIELDS)
TRIP_REPEATS_SQL = f"""
WITH s AS (
  SELECT COUNT(*) AS rows, COUNT(DISTINCT ROW({_ALL_COLUMNS_SQL})) AS distinct_rows,
         COUNT(DISTINCT record_id) AS distinct_records FROM trip_records
)
SELECT CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(distinct_records AS BIGINT) AS distinct_records, CAST(rows - distinct_rows AS BIGINT) AS repeated_rows
FROM s
"""


def _cell_text_sql(f) -> str:
    t = f.dataType.simpleString()
    if t.startswith("timestamp"):
        return f"strftime({f.name}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({f.name} AS VARCHAR)"


TRIP_PREVIEW_TRANSPOSED_SQL = """
WITH top AS (
  SELECT *, row_number() OVER (ORDER BY
      coalesce(CAST(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'),
               '(19|20)[0-9]{2}-(0[1-9]|1[0-2])'), '') || '-01' AS DATE), DATE '9999-12-31'),
      source_file, record_id) AS rn
  FROM trip_records
),
five AS (SELECT * FROM top WHERE rn <= 5)
""" + "\nUNION ALL".join(
    f"\nSELECT '{f.name}' AS \"column\", "
    + ", ".join(f"max(CASE WHEN rn = {i} THEN {_cell_text_sql(f)} END) AS row_{i}" for i in range(1, 6))
    + " FROM five"
    for f in _TRIP_FIELDS)
