"""Ingest: raw trips to gap-free hourly demand series.

The canonical ingest keeps each trip picked up at or after the start of the
month named in its delivery file, counts a missing passenger count as 0,
aggregates passengers and trips per clock hour (empty hours included) and
drops the first and last hour, which are usually incomplete.

Because the month bound falls on an hour boundary, trips are first reduced
to (key, file, hour) partial counts and the file-month test runs on those
few rows; parsing the file name never touches each trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourgrid.functions.casts import narrow
from hourgrid.functions.timefns import hour_start
from hourgrid.operators.fill import forward_filled_totals
from hourgrid.operators.grid import complete_grid, resample_hourly
from hourgrid.session import checkpointed
from hourgrid.sources import tables
from hourgrid.sources.files import base_name, file_month_start
from hourgrid.sources.sinks import write_by_suffix, write_parquet

TS = "tpep_pickup_datetime"
PASSENGERS = "passenger_count"
VENDOR = "VendorID"
FILE = "source_file"
ORDER = (TS, "record_id")
MEASURES = ("passenger_demand", "taxi_demand")
ZERO_FILL = {"passenger_demand": 0, "taxi_demand": 0}


# A lookup of more files than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_FILES = 200_000
# Month start of a file name without a month: later than any pickup.
NEVER = "9999-12-31 00:00:00"


def file_names(rows: DataFrame) -> DataFrame:
    """The distinct delivery files of ``rows``, materialised as a small table.

    Parsing a file name costs far more than any per-trip arithmetic. The
    checkpoint is a barrier: expressions over this table run once per file
    and the optimizer cannot push them back onto every row of ``rows``.
    """
    return checkpointed(rows.select(FILE).distinct())


def file_months(rows: DataFrame, strict: bool = True) -> DataFrame:
    """One row per delivery file in ``rows``: ``source_file`` and its month start ``_month_start``."""
    names = file_names(rows)
    # A name without a month keeps no rows: the far-future start stands in
    # for null, which also keeps the column non-nullable so the optimizer
    # infers no null test to push back onto every row.
    start = F.coalesce(file_month_start(F.col(FILE), strict), F.lit(NEVER).cast("timestamp_ntz"))
    return names.select(FILE, start.alias("_month_start"))


def with_file_month(rows: DataFrame, strict: bool = True, names_from: DataFrame | None = None) -> DataFrame:
    """Add ``_month_start`` of each row's file by joining the per-file month table.

    File names come from ``names_from`` when given (for example the raw
    table under an aggregate, whose name column is cheap to scan). The table
    is broadcast once its row count is checked against
    ``MAX_BROADCAST_FILES``; beyond that it is joined by shuffle.
    """
    months = file_months(names_from if names_from is not None else rows, strict)
    if months.count() <= MAX_BROADCAST_FILES:
        months = F.broadcast(months)
    return rows.join(months, FILE, "inner")


def keep_from_file_month(trips: DataFrame, strict: bool = True, names_from: DataFrame | None = None) -> DataFrame:
    """Keep trips picked up at or after 00:00 on the first day of their file's month.

    The month is the ``YYYY-MM`` token in the base name of ``source_file``;
    with ``strict`` a file without one fails the job. There is no upper bound.
    """
    if trips.isStreaming:
        # A stream has no finished file list to join; each row's name is parsed.
        return trips.where(F.col(TS) >= file_month_start(F.col(FILE), strict))
    kept = with_file_month(trips, strict, names_from).where(F.col(TS) >= F.col("_month_start"))
    return kept.select(*trips.columns)


def keep_after(trips: DataFrame, cutoff: str) -> DataFrame:
    """Keep trips picked up strictly after ``cutoff`` (a literal, pushed to the scan)."""
    return trips.where(F.col(TS) > F.lit(cutoff).cast("timestamp_ntz"))


def zero_filled_passengers() -> Column:
    """Passenger count with null as 0, truncated toward zero to ``int`` (overflow fails)."""
    return narrow(F.coalesce(F.col(PASSENGERS), F.lit(0.0)), "int", PASSENGERS)


def file_hourly_counts(trips: DataFrame, by: Sequence[str] = (), fill: str = "zero",
                       keep: str = "file_month", cutoff: str | None = None) -> DataFrame:
    """Passengers and trips per (key, file, clock hour), before any grid is built.

    ``fill="zero"`` sums passengers with null as 0 and counts every trip;
    ``fill="none"`` sums non-null passengers and counts trips with a vendor.
    ``keep="file_month"`` drops hours before the file's month (tested on the
    aggregated rows); ``keep="after"`` keeps trips after ``cutoff``.
    """
    if keep == "after":
        trips = keep_after(trips, cutoff)
    hour = hour_start(TS).alias(TS)
    if fill == "zero":
        p, n = F.sum(zero_filled_passengers()), F.count(F.lit(1))
    elif fill == "none":
        p, n = F.sum(PASSENGERS), F.count(VENDOR)
    else:
        raise ValueError(f"unknown fill: {fill}")
    aggs = [F.coalesce(p, F.lit(0)).cast("bigint").alias("passenger_demand"), n.cast("bigint").alias("taxi_demand")]
    per_file = trips.where(F.col(TS).isNotNull()).groupBy(*by, FILE, hour).agg(*aggs)
    if keep == "file_month":
        # The month bound falls on an hour boundary, so it is tested on the
        # aggregated (file, hour) rows, against the per-file month table.
        per_file = keep_from_file_month(per_file, names_from=trips)
    return per_file


def hourly_demand(trips: DataFrame, by: Sequence[str] = (), fill: str = "zero", trim: bool = True) -> DataFrame:
    """Hourly passenger and trip demand over a gap-free grid per ``by`` series.

    ``fill`` decides missing passenger counts: ``zero`` counts them as 0
    (every row is a trip), ``ffill`` carries the previous kept trip's count
    forward in (pickup time, record id) order and counts leading nulls as
    0, ``none`` skips them and counts only trips with a vendor. With
    ``trim`` the first and last hour of each series are dropped.
    """
    if fill == "ffill":
        kept = keep_from_file_month(trips).withColumn(PASSENGERS, narrow(F.col(PASSENGERS), "int", PASSENGERS))
        hours = forward_filled_totals(kept, [PASSENGERS], list(ORDER), TS, by)
        aggs = {"passenger_demand": F.sum(f"sum_{PASSENGERS}").cast("bigint"), "taxi_demand": F.sum("rows").cast("bigint")}
        return resample_hourly(hours, TS, aggs, ZERO_FILL, by=by, trim=trim)
    per_file = file_hourly_counts(trips, by, fill)
    agg = per_file.groupBy(*by, TS).agg(F.sum("passenger_demand").cast("bigint").alias("passenger_demand"),
                                        F.sum("taxi_demand").cast("bigint").alias("taxi_demand"))
    return complete_grid(agg, TS, ZERO_FILL, by, trim=trim)


def ingest_hourly_demand(trips: DataFrame, by: Sequence[str] = (), fill: str = "zero") -> DataFrame:
    """The canonical ingest: one gap-free hourly series (per ``by`` key), edges trimmed."""
    return hourly_demand(trips, by=by, fill=fill, trim=True)


def extract_hourly_demand(trips: DataFrame, output_path: str | None = None) -> DataFrame:
    """Ingest with forward-filled passenger counts, optionally written by suffix.

    ``output_path`` ending in ``.parquet`` or ``.csv`` selects the format;
    any other suffix is an error; no path writes nothing.
    """
    result = ingest_hourly_demand(trips, fill="ffill")
    write_by_suffix(result, output_path)
    return result


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    """The canonical ingest run for every pickup zone at once."""
    out = ingest_hourly_demand(trips, by=["PULocationID"])
    return out.select("PULocationID", TS, *MEASURES)


def borough_hourly_demand(trips: DataFrame, zones: DataFrame, zone_rows_limit: int = 100_000) -> DataFrame:
    """The canonical ingest per borough of the pickup zone.

    Trips are first reduced to (zone, file, hour) counts; only those meet
    the zone lookup. Zones missing from the lookup form a group with a null
    borough. The lookup is broadcast only after its row count is checked
    against ``zone_rows_limit``; a larger lookup is joined by shuffle.
    """
    lookup = zones.select(F.col("LocationID").alias("_zone_id"), "Borough")
    if lookup.count() <= zone_rows_limit:
        lookup = F.broadcast(lookup)
    per_zone = file_hourly_counts(trips, by=["PULocationID"])
    joined = per_zone.join(lookup, per_zone["PULocationID"].cast("bigint") == lookup["_zone_id"], "left")
    agg = joined.groupBy("Borough", TS).agg(F.sum("passenger_demand").cast("bigint").alias("passenger_demand"),
                                           F.sum("taxi_demand").cast("bigint").alias("taxi_demand"))
    out = complete_grid(agg, TS, ZERO_FILL, ["Borough"], trim=True)
    return out.select("Borough", TS, *MEASURES)


def hourly_median_fare(trips: DataFrame, approx_accuracy: int | None = None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Hourly passengers, vendor-reported trips and median fare over the full hour grid.

    The exact median keeps each hour's distinct fares in memory; with
    ``approx_accuracy`` a quantile sketch bounds memory instead, with a rank
    error of about ``1 / approx_accuracy``.
    """
    kept = keep_from_file_month(trips)
    if approx_accuracy is None:
        median = F.median("fare_amount")
    else:
        median = F.percentile_approx("fare_amount", 0.5, approx_accuracy).cast("double")
    aggs = {"passenger_demand": F.coalesce(F.sum(PASSENGERS), F.lit(0.0)).cast("bigint"),
            "taxi_demand": F.count(VENDOR).cast("bigint"),
            "median_fare": median}
    return resample_hourly(kept, TS, aggs, ZERO_FILL, by=by, trim=False)


def single_month_demand(trips: DataFrame, month: str = "2025-01", cutoff: str = "2024-12-31 23:00:00") -> DataFrame:
    """Hourly passengers and vendor counts for one monthly file, narrowed to small types.

    Trips from the file whose base name holds ``month``, picked up after
    ``cutoff``, are forward filled in (pickup time, record id) order (leading
    nulls stay null), summed per hour over a gap-free grid and narrowed to
    ``int`` and ``smallint``; a count that does not fit fails the job.
    """
    files = file_names(trips).where(base_name(F.col(FILE)).contains(month))
    if files.count() <= MAX_BROADCAST_FILES:
        files = F.broadcast(files)
    picked = keep_after(trips.join(files, FILE, "left_semi"), cutoff)
    hours = forward_filled_totals(picked, [PASSENGERS, VENDOR], list(ORDER), TS)
    aggs = {PASSENGERS: F.sum(f"sum_{PASSENGERS}"), VENDOR: F.sum(F.col("rows") - F.col(f"open_{VENDOR}"))}
    hourly = resample_hourly(hours, TS, aggs, {PASSENGERS: 0.0, VENDOR: 0})
    return hourly.select(TS, narrow(F.col(PASSENGERS), "int", PASSENGERS).alias(PASSENGERS),
                         narrow(F.col(VENDOR), "smallint", VENDOR).alias(VENDOR))


def read_demand_trips(spark: SparkSession, folder: str, extra: Sequence[str] = ()) -> DataFrame:
    """The trip columns the demand jobs need, read with the declared schema."""
    cols = list(dict.fromkeys([*tables.DEMAND_COLUMNS, *extra]))
    return tables.read_trips(spark, folder, cols)


def run_ingest(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Read the trips, ingest them, write the hourly series as Parquet and return it from there."""
    write_parquet(ingest_hourly_demand(read_demand_trips(spark, folder)), output_path)
    return spark.read.parquet(output_path)


# ----------------------------------------------------------------------
# The same results stated in DuckDB SQL (tables as views named after them), for tests.

# Month start named in a file's base name, as a timestamp.
FILE_MONTH_START_SQL = (
    "CAST(CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), "
    "'(19|20)[0-9]{2}-(0[1-9]|1[0-2])') || '-01' AS DATE) AS TIMESTAMP)"
)

# CTE "hourly": the canonical gap-free hourly series, edges trimmed.
HOURLY_SERIES_CTE = f"""
kept_trips AS (
  SELECT tpep_pickup_datetime AS ts, passenger_count
  FROM trip_records
  WHERE tpep_pickup_datetime >= {FILE_MONTH_START_SQL}
),
hour_counts AS (
  SELECT date_trunc('hour', ts) AS h,
         SUM(CAST(trunc(coalesce(passenger_count, 0)) AS BIGINT)) AS p,
         COUNT(*) AS n
  FROM kept_trips GROUP BY 1
),
hour_bounds AS (SELECT min(h) AS lo, max(h) AS hi FROM hour_counts),
hour_grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h, lo, hi FROM hour_bounds),
hourly AS (
  SELECT g.h AS tpep_pickup_datetime,
         CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand,
         CAST(coalesce(c.n, 0) AS BIGINT) AS taxi_demand
  FROM hour_grid g LEFT JOIN hour_counts c ON c.h = g.h
  WHERE date_diff('hour', g.lo, g.hi) + 1 <= 2 OR (g.h > g.lo AND g.h < g.hi)
)"""

HOURLY_DEMAND_SQL = f"WITH {HOURLY_SERIES_CTE} SELECT * FROM hourly"

# Same series with passenger counts carried forward over kept trips.
FORWARD_FILLED_HOURLY_DEMAND_SQL = f"""
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, record_id, passenger_count
  FROM trip_records
  WHERE tpep_pickup_datetime >= {FILE_MONTH_START_SQL}
),
filled AS (
  SELECT ts, coalesce(last_value(passenger_count IGNORE NULLS) OVER (
           ORDER BY ts, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS p
  FROM kept
),
hc AS (SELECT date_trunc('hour', ts) AS h, SUM(CAST(trunc(p) AS BIGINT)) AS p, COUNT(*) AS n FROM filled GROUP BY 1),
hb AS (SELECT min(h) AS lo, max(h) AS hi FROM hc),
hg AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h, lo, hi FROM hb)
SELECT g.h AS tpep_pickup_datetime, CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand,
       CAST(coalesce(c.n, 0) AS BIGINT) AS taxi_demand
FROM hg g LEFT JOIN hc c ON c.h = g.h
WHERE date_diff('hour', g.lo, g.hi) + 1 <= 2 OR (g.h > g.lo AND g.h < g.hi)
"""

# Canonical ingest per pickup zone.
ZONE_HOURLY_SERIES_CTE = f"""
zone_counts AS (
  SELECT PULocationID AS z, date_trunc('hour', tpep_pickup_datetime) AS h,
         SUM(CAST(trunc(coalesce(passenger_count, 0)) AS BIGINT)) AS p, COUNT(*) AS n
  FROM trip_records
  WHERE tpep_pickup_datetime >= {FILE_MONTH_START_SQL}
  GROUP BY 1, 2
),
zone_bounds AS (SELECT z, min(h) AS lo, max(h) AS hi FROM zone_counts GROUP BY z),
zone_grid AS (SELECT z, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h, lo, hi FROM zone_bounds),
zone_hourly AS (
  SELECT g.z AS PULocationID, g.h AS tpep_pickup_datetime,
         CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand, CAST(coalesce(c.n, 0) AS BIGINT) AS taxi_demand
  FROM zone_grid g LEFT JOIN zone_counts c ON c.z = g.z AND c.h = g.h
  WHERE date_diff('hour', g.lo, g.hi) + 1 <= 2 OR (g.h > g.lo AND g.h < g.hi)
)"""

ZONE_HOURLY_DEMAND_SQL = f"WITH {ZONE_HOURLY_SERIES_CTE} SELECT * FROM zone_hourly"

BOROUGH_HOURLY_DEMAND_SQL = f"""
WITH bc AS (
  SELECT z.Borough AS b, date_trunc('hour', t.tpep_pickup_datetime) AS h,
         SUM(CAST(trunc(coalesce(t.passenger_count, 0)) AS BIGINT)) AS p, COUNT(*) AS n
  FROM trip_records t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
  WHERE t.tpep_pickup_datetime >= {FILE_MONTH_START_SQL.replace('source_file', 't.source_file')}
  GROUP BY 1, 2
),
bb AS (SELECT b, min(h) AS lo, max(h) AS hi FROM bc GROUP BY b),
bg AS (SELECT b, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h, lo, hi FROM bb)
SELECT g.b AS Borough, g.h AS tpep_pickup_datetime,
       CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand, CAST(coalesce(c.n, 0) AS BIGINT) AS taxi_demand
FROM bg g LEFT JOIN bc c ON c.b IS NOT DISTINCT FROM g.b AND c.h = g.h
WHERE date_diff('hour', g.lo, g.hi) + 1 <= 2 OR (g.h > g.lo AND g.h < g.hi)
"""

HOURLY_MEDIAN_FARE_SQL = f"""
WITH kept AS (
  SELECT * FROM trip_records WHERE tpep_pickup_datetime >= {FILE_MONTH_START_SQL}
),
hc AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS h,
         CAST(coalesce(SUM(passenger_count), 0) AS BIGINT) AS p, COUNT(VendorID) AS n,
         median(fare_amount) AS m
  FROM kept GROUP BY 1
),
hb AS (SELECT min(h) AS lo, max(h) AS hi FROM hc),
hg AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM hb)
SELECT g.h AS tpep_pickup_datetime, CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand,
       CAST(coalesce(c.n, 0) AS BIGINT) AS taxi_demand, CAST(c.m AS DOUBLE) AS median_fare
FROM hg g LEFT JOIN hc c ON c.h = g.h
"""

SINGLE_MONTH_DEMAND_SQL = """
WITH picked AS (
  SELECT tpep_pickup_datetime AS ts, record_id, passenger_count, VendorID
  FROM trip_records
  WHERE regexp_extract(source_file, '[^/]*$') LIKE '%2025-01%'
    AND tpep_pickup_datetime > TIMESTAMP '2024-12-31 23:00:00'
),
filled AS (
  SELECT ts,
         last_value(passenger_count IGNORE NULLS) OVER w AS p,
         last_value(VendorID IGNORE NULLS) OVER w AS v
  FROM picked
  WINDOW w AS (ORDER BY ts, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
hc AS (SELECT date_trunc('hour', ts) AS h, coalesce(SUM(p), 0) AS p, COUNT(v) AS n FROM filled GROUP BY 1),
hb AS (SELECT min(h) AS lo, max(h) AS hi FROM hc),
hg AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM hb)
SELECT g.h AS tpep_pickup_datetime, CAST(trunc(coalesce(c.p, 0)) AS INTEGER) AS passenger_count,
       CAST(coalesce(c.n, 0) AS SMALLINT) AS VendorID
FROM hg g LEFT JOIN hc c ON c.h = g.h
"""

ZONE_HOURLY_MEDIAN_FARE_SQL = f"""
WITH kept AS (
  SELECT * FROM trip_records WHERE tpep_pickup_datetime >= {FILE_MONTH_START_SQL}
),
hc AS (
  SELECT PULocationID AS z, date_trunc('hour', tpep_pickup_datetime) AS h,
         CAST(coalesce(SUM(passenger_count), 0) AS BIGINT) AS p, COUNT(VendorID) AS n,
         median(fare_amount) AS m
  FROM kept GROUP BY 1, 2
),
hb AS (SELECT z, min(h) AS lo, max(h) AS hi FROM hc GROUP BY z),
hg AS (SELECT z, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM hb)
SELECT g.z AS PULocationID, g.h AS tpep_pickup_datetime, CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand,
       CAST(coalesce(c.n, 0) AS BIGINT) AS taxi_demand, CAST(c.m AS DOUBLE) AS median_fare
FROM hg g LEFT JOIN hc c ON c.z = g.z AND c.h = g.h
"""
