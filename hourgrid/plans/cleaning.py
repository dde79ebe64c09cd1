"""Cleaning jobs: the flagship trip ETL and the per-zone demand feed.

The flagship job ingests trips into the hourly series and cleans it:
repeated rows, rows with nulls and repeated timestamps go, then outliers
are removed by IQR fences computed one measure after the other. The feed
jobs apply the same steps per pickup zone to exported hourly demand whose
times arrive as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourgrid.functions.timefns import parse_datetime_text, time_features
from hourgrid.operators.clean import (
    distinct_rows,
    drop_null_rows,
    filter_not_after,
    filter_within_bounds,
    iqr_bounds,
    iqr_filter,
    keep_first,
)
from hourgrid.operators.grid import fill_time_gaps
from hourgrid.plans.ingest import HOURLY_SERIES_CTE, MEASURES, TS, ingest_hourly_demand
from hourgrid.sources.files import file_month
from hourgrid.sources.sinks import write_csv, write_parquet
from hourgrid.sources.tables import require_columns

ZONE = "PULocationID"
FEED_TIME = "tpep_pickup_datetime"
FEED_COLUMNS = (FEED_TIME, "passenger_demand", "taxi_demand", ZONE)
OUTLIER_COLUMNS = ("passenger_demand", "taxi_demand")


def standardize_timestamp(df: DataFrame, source: str = TS, target: str = "timestamp") -> DataFrame:
    """Parse ``source`` into ``target`` (placed last) and drop ``source``, if present.

    Text that doesn't parse gives null; a column that already holds times is
    kept as it is.
    """
    if source not in df.columns:
        return df
    dtype = df.schema[source].dataType.simpleString()
    if dtype.startswith("timestamp"):
        parsed = F.col(source).cast("timestamp_ntz")
    else:
        parsed = parse_datetime_text(source)
    return df.withColumn(target, parsed).drop(source)


def clean_demand(df: DataFrame, by: Sequence[str] = (), time_col: str = TS,
                 outlier_cols: Sequence[str] = OUTLIER_COLUMNS) -> DataFrame:
    """The canonical clean of an hourly demand table, per ``by`` series.

    In order: drop repeated rows; drop rows with a null; parse the time into
    ``timestamp`` (unparseable text stays as a null time); keep one row per
    series and timestamp (the least passengers, then trips); remove
    outliers by IQR fences, one measure after the other.
    """
    require_columns(df, [*by, *outlier_cols])
    out = drop_null_rows(distinct_rows(df))
    out = standardize_timestamp(out, time_col, "timestamp")
    require_columns(out, ["timestamp"])
    measures = [c for c in out.columns if c not in (*by, "timestamp")]
    out = keep_first(out, [*by, "timestamp"], [F.col(c) for c in measures])
    return iqr_filter(out, list(outlier_cols), by).select(*by, *measures, "timestamp")


def etl_hourly_demand(trips: DataFrame) -> DataFrame:
    """Flagship job: the hourly ingest, then the canonical clean, sorted by time."""
    return clean_demand(ingest_hourly_demand(trips)).orderBy("timestamp")


def cleaning_audit(hourly: DataFrame) -> DataFrame:
    """Rows in and out of each clean stage of the flagship job, with the fences used.

    ``hourly`` should be a materialised table (it is read once per stage).
    """
    s0 = hourly
    s1 = distinct_rows(s0)
    s2 = drop_null_rows(s1)
    s2t = standardize_timestamp(s2, TS, "timestamp")
    s3 = keep_first(s2t, ["timestamp"], [F.col(c) for c in MEASURES])
    f4 = iqr_bounds(s3, "passenger_demand")
    s4 = filter_within_bounds(s3, "passenger_demand", f4)
    f5 = iqr_bounds(s4, "taxi_demand")
    s5 = filter_within_bounds(s4, "taxi_demand", f5)

    stages = [(1, "distinct"), (2, "drop_nulls"), (3, "dedupe_time"),
              (4, "iqr_passenger_demand"), (5, "iqr_taxi_demand")]
    counts = None
    for idx, frame in enumerate((s0, s1, s2, s3, s4, s5)):
        c = frame.agg(F.count(F.lit(1)).cast("bigint").alias("n")).withColumn("idx", F.lit(idx))
        counts = c if counts is None else counts.unionByName(c)
    fences = (f4.select(F.lit(4).alias("step"), "lower", "upper")
                .unionByName(f5.select(F.lit(5).alias("step"), "lower", "upper")))
    names = hourly.sparkSession.createDataFrame(stages, "step int, stage string")
    rows_in = counts.select((F.col("idx") + 1).alias("step"), F.col("n").alias("rows_in"))
    rows_out = counts.select(F.col("idx").alias("step"), F.col("n").alias("rows_out"))
    out = (names.join(rows_in, "step", "left").join(rows_out, "step", "left")
                .join(fences, "step", "left"))
    return out.select(F.col("step").cast("int"), "stage", "rows_in", "rows_out",
                      F.col("lower").cast("double"), F.col("upper").cast("double"))


def run_cleaning_audit(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Materialise the hourly series, write the cleaned series and its audit side by side."""
    hourly_path = f"{out_dir}/hourly.parquet"
    write_parquet(ingest_hourly_demand(trips), hourly_path)
    hourly = spark.read.parquet(hourly_path)
    write_parquet(clean_demand(hourly).orderBy("timestamp"), f"{out_dir}/cleaned.parquet")
    write_parquet(cleaning_audit(hourly), f"{out_dir}/audit.parquet")
    return spark.read.parquet(f"{out_dir}/audit.parquet")


def featured_demand_series(cleaned: DataFrame) -> DataFrame:
    """Cleaned hourly demand plus hour, day, month and weekday (Monday 0)."""
    return cleaned.withColumns({k: v.cast("int") for k, v in time_features("timestamp").items()})


# ----------------------------------------------------------- demand feed


def clean_feed(feed: DataFrame) -> DataFrame:
    """The canonical clean per pickup zone of the exported hourly demand feed.

    The file name column is ignored. Output is sorted by zone and time,
    null times last.
    """
    require_columns(feed, FEED_COLUMNS)
    out = clean_demand(feed.select(*FEED_COLUMNS), by=[ZONE], time_col=FEED_TIME)
    return out.select(ZONE, "passenger_demand", "taxi_demand", "timestamp") \
              .orderBy(F.col(ZONE).asc_nulls_last(), F.col("timestamp").asc_nulls_last())


def offending_lines(feed: DataFrame) -> DataFrame:
    """Lines of the feed, repeats included, whose time text is not null and does not parse."""
    return feed.where(F.col(FEED_TIME).isNotNull() & parse_datetime_text(FEED_TIME).isNull())


def clean_feed_basic(feed: DataFrame, cutoff: str = "2025-12-31 00:00:00") -> DataFrame:
    """One row per zone and hour, hours after ``cutoff`` dropped; outliers and null times kept.

    Offending lines take no part; see :func:`offending_lines`.
    """
    require_columns(feed, FEED_COLUMNS)
    parsed = feed.select(ZONE, "passenger_demand", "taxi_demand", F.col(FEED_TIME).isNull().alias("_untimed"),
                         parse_datetime_text(FEED_TIME).alias("timestamp"))
    parsed = parsed.where(F.col("_untimed") | F.col("timestamp").isNotNull()).drop("_untimed")
    one = keep_first(parsed, [ZONE, "timestamp"], [F.col("passenger_demand"), F.col("taxi_demand")])
    kept = filter_not_after(one, "timestamp", cutoff)
    return kept.select(ZONE, "passenger_demand", "taxi_demand", "timestamp") \
               .orderBy(F.col(ZONE).asc_nulls_last(), F.col("timestamp").asc_nulls_last())


def run_clean_feed_basic(feed: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the report of offending lines, then the basic-cleaned feed as CSV; return the cleaned rows.

    A ``strict`` run fails if there is any offending line, after the report
    is written.
    """
    report = write_parquet(offending_lines(feed), f"{out_dir}/offending_lines.parquet")
    if strict:
        count = feed.sparkSession.read.parquet(report).count()
        if count:
            raise ValueError(f"{count} lines have a time that does not parse; see {report}")
    clean = write_parquet(clean_feed_basic(feed), f"{out_dir}/clean_basic.parquet")
    result = feed.sparkSession.read.parquet(clean)
    write_csv(result.orderBy(F.col(ZONE).asc_nulls_last(), F.col("timestamp").asc_nulls_last()), f"{out_dir}/clean_basic.csv")
    return result


def clean_feed_gap_filled(cleaned: DataFrame) -> DataFrame:
    """The cleaned feed on a full hourly grid per zone; absent hours get 0 and 0."""
    timed = cleaned.where(F.col("timestamp").isNotNull())
    filled = fill_time_gaps(timed.select(ZONE, "timestamp", "passenger_demand", "taxi_demand"),
                            "timestamp", [ZONE], 0)
    return filled.select(ZONE, "passenger_demand", "taxi_demand", "timestamp")


def feed_times(feed: DataFrame) -> DataFrame:
    """The feed with its parsed time as ``_ts`` (null when missing or unparseable)."""
    return feed.withColumn("_ts", parse_datetime_text(FEED_TIME))


def validate_demand_feed(feed: DataFrame) -> DataFrame:
    """One row per export file: month, rows, missing and bad times, missing counts, repeated lines."""
    require_columns(feed, (*FEED_COLUMNS, "source_file"))
    t = feed_times(feed)
    whole_row = F.struct(*[F.col(c) for c in (*FEED_COLUMNS, "source_file")])
    agg = t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(FEED_TIME).isNull()).alias("null_time"),
        F.count_if(F.col(FEED_TIME).isNotNull() & F.col("_ts").isNull()).alias("bad_time"),
        F.count_if(F.col("passenger_demand").isNull()).alias("null_passenger_demand"),
        F.count_if(F.col("taxi_demand").isNull()).alias("null_taxi_demand"),
        F.count_distinct(whole_row).alias("_distinct"),
    )
    return agg.select("source_file", file_month(F.col("source_file")).alias("file_month"),
                      *[F.col(c).cast("bigint").alias(c) for c in
                        ("rows", "null_time", "bad_time", "null_passenger_demand", "null_taxi_demand")],
                      (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"))


def hourly_duplicate_count(feed: DataFrame) -> DataFrame:
    """Per zone: rows, rows repeating a parsed hour, and exact repeated lines."""
    t = feed_times(feed)
    whole_row = F.struct(*[F.col(c) for c in (*FEED_COLUMNS, "source_file")])
    agg = t.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_ts").alias("_timed"),
        F.count_distinct("_ts").alias("_hours"),
        F.count_distinct(whole_row).alias("_distinct"),
    )
    return agg.select(ZONE, F.col("rows").cast("bigint"),
                      (F.col("_timed") - F.col("_hours")).cast("bigint").alias("repeated_hours"),
                      (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"))


def feed_duplicate_flags(feed: DataFrame) -> DataFrame:
    """First occurrences against repeats of (zone, parsed hour); a missing time is one key per zone."""
    from hourgrid.operators.profile import duplicate_flag_counts

    return duplicate_flag_counts(feed_times(feed), [ZONE, "_ts"])


# ----------------------------------------------------------------------
# The same results stated in DuckDB SQL (tables as views named after them), for tests.

# Feed time text parsed the library's way: blanks trimmed, space or T.
FEED_TIME_SQL = (
    "CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') "
    "THEN TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) END"
)

# CTE "cleaned_feed": the canonical per-zone clean of the demand feed.
CLEANED_FEED_CTE = f"""
feed_distinct AS (
  SELECT DISTINCT tpep_pickup_datetime, passenger_demand, taxi_demand, PULocationID FROM hourly_demand_feed
),
feed_complete AS (
  SELECT * FROM feed_distinct
  WHERE tpep_pickup_datetime IS NOT NULL AND passenger_demand IS NOT NULL
    AND taxi_demand IS NOT NULL AND PULocationID IS NOT NULL
),
feed_parsed AS (
  SELECT PULocationID AS z, passenger_demand AS p, taxi_demand AS n, {FEED_TIME_SQL} AS ts FROM feed_complete
),
feed_one AS (
  SELECT z, p, n, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY z, ts ORDER BY p, n) AS rk FROM feed_parsed) WHERE rk = 1
),
feed_f1 AS (SELECT z, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM feed_one GROUP BY z),
feed_s1 AS (
  SELECT o.* FROM feed_one o JOIN feed_f1 f USING (z)
  WHERE o.p BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
feed_f2 AS (SELECT z, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM feed_s1 GROUP BY z),
cleaned_feed AS (
  SELECT s.z AS PULocationID, s.p AS passenger_demand, s.n AS taxi_demand, s.ts AS timestamp
  FROM feed_s1 s JOIN feed_f2 f USING (z)
  WHERE s.n BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
)"""

CLEANED_FEED_SQL = f"WITH {CLEANED_FEED_CTE} SELECT * FROM cleaned_feed"

GAP_FILLED_CLEANED_FEED_SQL = f"""
WITH {CLEANED_FEED_CTE},
timed AS (SELECT * FROM cleaned_feed WHERE timestamp IS NOT NULL),
b AS (SELECT PULocationID AS z, min(timestamp) AS lo, max(timestamp) AS hi FROM timed GROUP BY 1),
g AS (SELECT z, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM b)
SELECT g.z AS PULocationID, coalesce(t.passenger_demand, 0) AS passenger_demand,
       coalesce(t.taxi_demand, 0) AS taxi_demand, g.h AS timestamp
FROM g LEFT JOIN timed t ON t.PULocationID = g.z AND t.timestamp = g.h
"""

# CTE "cleaned_hourly": the flagship clean of the canonical hourly series.
CLEANED_HOURLY_CTE = f"""
{HOURLY_SERIES_CTE},
ch_f1 AS (SELECT quantile_cont(passenger_demand, 0.25) AS q1, quantile_cont(passenger_demand, 0.75) AS q3 FROM hourly),
ch_s1 AS (
  SELECT h.* FROM hourly h, ch_f1 f
  WHERE h.passenger_demand BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
ch_f2 AS (SELECT quantile_cont(taxi_demand, 0.25) AS q1, quantile_cont(taxi_demand, 0.75) AS q3 FROM ch_s1),
cleaned_hourly AS (
  SELECT s.passenger_demand, s.taxi_demand, s.tpep_pickup_datetime AS timestamp
  FROM ch_s1 s, ch_f2 f
  WHERE s.taxi_demand BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
)"""

CLEANED_HOURLY_SQL = f"WITH {CLEANED_HOURLY_CTE} SELECT * FROM cleaned_hourly"

FEATURED_CLEANED_HOURLY_SQL = f"""
WITH {CLEANED_HOURLY_CTE}
SELECT passenger_demand, taxi_demand, timestamp,
       CAST(hour(timestamp) AS INTEGER) AS hour, CAST(day(timestamp) AS INTEGER) AS day,
       CAST(month(timestamp) AS INTEGER) AS month, CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek
FROM cleaned_hourly
"""

CLEAN_STAGE_COUNTS_SQL = f"""
WITH {HOURLY_SERIES_CTE},
a1 AS (SELECT DISTINCT * FROM hourly),
a2 AS (SELECT * FROM a1 WHERE tpep_pickup_datetime IS NOT NULL AND passenger_demand IS NOT NULL
       AND taxi_demand IS NOT NULL),
a3 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tpep_pickup_datetime
       ORDER BY passenger_demand, taxi_demand) AS rk FROM a2) WHERE rk = 1),
f4 AS (SELECT quantile_cont(passenger_demand, 0.25) AS q1, quantile_cont(passenger_demand, 0.75) AS q3 FROM a3),
a4 AS (SELECT a3.* FROM a3, f4 WHERE passenger_demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f5 AS (SELECT quantile_cont(taxi_demand, 0.25) AS q1, quantile_cont(taxi_demand, 0.75) AS q3 FROM a4),
a5 AS (SELECT a4.* FROM a4, f5 WHERE taxi_demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
SELECT 1 AS step, 'distinct' AS stage, (SELECT count(*) FROM hourly) AS rows_in, (SELECT count(*) FROM a1) AS rows_out,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
UNION ALL SELECT 2, 'drop_nulls', (SELECT count(*) FROM a1), (SELECT count(*) FROM a2), NULL, NULL
UNION ALL SELECT 3, 'dedupe_time', (SELECT count(*) FROM a2), (SELECT count(*) FROM a3), NULL, NULL
UNION ALL SELECT 4, 'iqr_passenger_demand', (SELECT count(*) FROM a3), (SELECT count(*) FROM a4),
                 (SELECT q1 - 1.5 * (q3 - q1) FROM f4), (SELECT q3 + 1.5 * (q3 - q1) FROM f4)
UNION ALL SELECT 5, 'iqr_taxi_demand', (SELECT count(*) FROM a4), (SELECT count(*) FROM a5),
                 (SELECT q1 - 1.5 * (q3 - q1) FROM f5), (SELECT q3 + 1.5 * (q3 - q1) FROM f5)
"""

FEED_FILE_CHECKS_SQL = f"""
SELECT source_file,
       CAST(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '(19|20)[0-9]{{2}}-(0[1-9]|1[0-2])'), '')
            || '-01' AS DATE) AS file_month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(count_if(tpep_pickup_datetime IS NULL) AS BIGINT) AS null_time,
       CAST(count_if(tpep_pickup_datetime IS NOT NULL AND ({FEED_TIME_SQL}) IS NULL) AS BIGINT) AS bad_time,
       CAST(count_if(passenger_demand IS NULL) AS BIGINT) AS null_passenger_demand,
       CAST(count_if(taxi_demand IS NULL) AS BIGINT) AS null_taxi_demand,
       CAST(COUNT(*) - COUNT(DISTINCT ROW(tpep_pickup_datetime, passenger_demand, taxi_demand, PULocationID,
            source_file)) AS BIGINT) AS repeated_rows
FROM hourly_demand_feed GROUP BY source_file
"""

FEED_ZONE_REPEATS_SQL = f"""
WITH t AS (SELECT *, {FEED_TIME_SQL} AS ts FROM hourly_demand_feed)
SELECT PULocationID, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(ts) - COUNT(DISTINCT ts) AS BIGINT) AS repeated_hours,
       CAST(COUNT(*) - COUNT(DISTINCT ROW(tpep_pickup_datetime, passenger_demand, taxi_demand, PULocationID,
            source_file)) AS BIGINT) AS repeated_rows
FROM t GROUP BY PULocationID
"""

FEED_KEY_REPEAT_FLAGS_SQL = f"""
WITH t AS (SELECT PULocationID, {FEED_TIME_SQL} AS ts FROM hourly_demand_feed),
k AS (SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT PULocationID, ts FROM t)) AS keys, (SELECT COUNT(*) FROM t) AS rows)
SELECT * FROM (
  SELECT false AS is_repeat, CAST(keys AS BIGINT) AS rows FROM k
  UNION ALL SELECT true, CAST(rows - keys AS BIGINT) FROM k
) WHERE rows > 0
"""
