"""Jobs that mend or judge raw trips, one row per record, instead of dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourgrid.functions.timefns import trip_duration_minutes
from hourgrid.operators.isolation import unusual_scores
from hourgrid.operators.stats import exact_quantiles
from hourgrid.plans.ingest import TS
from hourgrid.session import checkpointed
from hourgrid.sources.sinks import write_parquet

KEY = "record_id"
DROPOFF = "tpep_dropoff_datetime"
FILLED_BY_MEDIAN = ("passenger_count", "congestion_surcharge", "Airport_fee")
FILLED_BY_MODE = ("VendorID", "RatecodeID", "store_and_fwd_flag")
MEASURES = ("trip_distance", "trip_duration_min", "total_amount")
REPAIRED = (KEY, TS, "PULocationID", "VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge",
            "Airport_fee", *MEASURES)
REPAIR_INPUT = (*(c for c in REPAIRED if c != "trip_duration_min"), DROPOFF)
SCORED_INPUT = (KEY, TS, DROPOFF, "trip_distance", "total_amount")


def one_per_record(trips: DataFrame) -> DataFrame:
    """Trips with their duration in minutes; records delivered more than once count once."""
    return trips.dropDuplicates([KEY]).withColumn("trip_duration_min", trip_duration_minutes(TS, DROPOFF))


def _most_frequent(rows: DataFrame, column: str) -> object:
    """The value that most rows have, the least of several; None without any."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).count()
    first = counts.orderBy(F.desc("count"), column).first()
    return None if first is None else first[column]


def repair_trips(trips: DataFrame, path: str, factor: float = 1.5) -> DataFrame:
    """One repaired row per record, written to ``path``: gaps filled, extreme measures moved to the nearest fence.

    Missing amounts and passengers (null or NaN) become the column's median,
    missing codes its most frequent value. Distance, duration and total stay
    within ``factor`` interquartile ranges of the middle half. ``filled`` and
    ``capped`` count the changes to a record.
    """
    records = one_per_record(trips).select(*REPAIRED)
    doubles = [c for c, t in records.dtypes if t == "double"]
    records = checkpointed(records.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles}))

    middle = {r["measure"]: r["_q"] for r in exact_quantiles(records, [*FILLED_BY_MEDIAN, *MEASURES]).collect()}
    usual = {c: middle[c] and middle[c][1] for c in FILLED_BY_MEDIAN} | {c: _most_frequent(records, c) for c in FILLED_BY_MODE}

    def within_fences(c: str) -> Column:
        low, _, high = middle[c] or (0.0, 0.0, 0.0)
        low, high = low - factor * (high - low), high + factor * (high - low)
        return F.when(F.col(c) < low, F.lit(low)).when(F.col(c) > high, F.lit(high)).otherwise(F.col(c))

    filled = sum((F.col(c).isNull().cast("int") for c, value in usual.items() if value is not None), F.lit(0))
    capped = sum((F.coalesce(F.abs(within_fences(c) - F.col(c)) > 1e-6, F.lit(False)).cast("int") for c in MEASURES), F.lit(0))
    types = dict(records.dtypes)
    new = {c: F.coalesce(c, F.lit(value).cast(types[c])) for c, value in usual.items()} | {c: within_fences(c) for c in MEASURES}
    repaired = records.select(*(new.get(c, F.col(c)).alias(c) for c in REPAIRED), filled.alias("filled"), capped.alias("capped"))
    return trips.sparkSession.read.schema(repaired.schema).parquet(write_parquet(repaired, path))


def score_unusual_trips(trips: DataFrame) -> DataFrame:
    """How unusual each record's distance, duration and total amount are together."""
    records = checkpointed(one_per_record(trips).select(KEY, "trip_distance", "trip_duration_min", "total_amount"))
    return unusual_scores(records, MEASURES)


# ----------------------------------------------------------------------
# Repaired trips stated in DuckDB SQL (tables as views named after them), for tests.

_MEDIANS_SQL = ", ".join(f"median({c}) AS m_{c}" for c in FILLED_BY_MEDIAN)
_MODES_SQL = ", ".join(f"(SELECT {c} FROM records WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS m_{c}"
                       for c in FILLED_BY_MODE)
_FENCES_SQL = ", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in MEASURES)
_FILLED = (*FILLED_BY_MEDIAN, *FILLED_BY_MODE)


def _fenced_sql(c: str) -> str:
    reach = f"1.5 * (q3_{c} - q1_{c})"
    return f"CASE WHEN {c} IS NOT NULL THEN least(greatest({c}, q1_{c} - {reach}), q3_{c} + {reach}) END"


REPAIRED_TRIPS_SQL = f"""
WITH once AS (SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
records AS (
  SELECT record_id, tpep_pickup_datetime, PULocationID, VendorID, store_and_fwd_flag,
         {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"
                    for c in (*FILLED_BY_MEDIAN, "RatecodeID", "trip_distance", "total_amount"))},
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration_min
  FROM once
),
stats AS (SELECT {_MEDIANS_SQL}, {_FENCES_SQL}, {_MODES_SQL} FROM records)
SELECT {", ".join(f"{_fenced_sql(c)} AS {c}" if c in MEASURES else f"coalesce({c}, m_{c}) AS {c}" if c in _FILLED else c
                  for c in REPAIRED)},
       CAST({" + ".join(f"({c} IS NULL AND m_{c} IS NOT NULL)::INT" for c in _FILLED)} AS INT) AS filled,
       CAST({" + ".join(f"coalesce(abs({_fenced_sql(c)} - {c}) > 1e-6, false)::INT" for c in MEASURES)} AS INT) AS capped
FROM records, stats
"""
