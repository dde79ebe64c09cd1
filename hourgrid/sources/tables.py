"""Readers for the trip, demand-feed and zone tables, with declared schemas.

Each reader checks the stored schema (a footer read, no data scan) for the
columns a job needs and their types, then reads with the declared schema so
that Parquet scans prune to those columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the raw trip table, in table order.
TRIP_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])

# Declared schema of the hourly demand export feed (times are text).
FEED_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.StringType()),
    T.StructField("passenger_demand", T.LongType()),
    T.StructField("taxi_demand", T.LongType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

# Declared schema of the zone lookup.
ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

FILE_NAME = "source_file"  # the delivery that a trip came in

# Columns the demand jobs read from the trip table.
DEMAND_COLUMNS = ("record_id", "source_file", "tpep_pickup_datetime", "passenger_count", "VendorID")


class SchemaError(ValueError):
    """A table lacks a required column or stores it with another type."""


def table_path(folder: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, required: Iterable[str]) -> None:
    """Raise SchemaError unless every required column is stored with its declared type."""
    have = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise SchemaError(f"missing required column(s): {', '.join(missing)}")
    wrong = [f"{c} is {have[c].simpleString()}, expected {want[c].simpleString()}"
             for c in required if have[c] != want[c]]
    if wrong:
        raise SchemaError("; ".join(wrong))


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``path`` with the declared schema after checking the stored one.

    ``columns`` are the required columns (default: all declared ones); the
    result holds exactly those, in declared order.
    """
    names = [f.name for f in declared.fields]
    required = list(columns) if columns is not None else names
    unknown = [c for c in required if c not in names]
    if unknown:
        raise SchemaError(f"unknown column(s): {', '.join(unknown)}")
    stored = spark.read.parquet(path).schema
    check_schema(stored, declared, required)
    subset = T.StructType([f for f in declared.fields if f.name in required])
    return spark.read.schema(subset).parquet(path)


def read_trips(spark: SparkSession, folder: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The raw trip table ``trip_records`` from ``folder``."""
    return read_declared(spark, table_path(folder, "trip_records"), TRIP_SCHEMA, columns)


def read_feed(spark: SparkSession, folder: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The hourly demand export feed ``hourly_demand_feed`` from ``folder``."""
    return read_declared(spark, table_path(folder, "hourly_demand_feed"), FEED_SCHEMA, columns)


def read_zones(spark: SparkSession, folder: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The zone lookup ``taxi_zones`` from ``folder``."""
    return read_declared(spark, table_path(folder, "taxi_zones"), ZONE_SCHEMA, columns)


def read_demand_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand exports: CSV files with a header, in a sub-folder ``source_file=NAME`` for each export.

    Fails if a header lacks a column or a number can't be read. Texts may hold
    commas, line breaks and quotes (doubled inside quotes).
    """
    return (spark.read.schema(FEED_SCHEMA)
            .options(header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST")
            .csv(folder))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise SchemaError when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"missing required column(s): {', '.join(missing)}")


def read_trip_files(spark: SparkSession, paths: Iterable[str], columns: Iterable[str] | None = None) -> DataFrame:
    """Read several monthly trip deliveries at once, keeping each row's delivery as ``source_file``.

    Every delivery must store the columns with their declared types; a path
    given twice is read once. Deliveries that store ``source_file`` are read in
    one scan. One that doesn't gets its own path as the name (a file, or a
    folder of part files) and a scan of its own.
    """
    cols = list(columns) if columns is not None else [f.name for f in TRIP_SCHEMA.fields]
    named, parts, paths = [], [], list(dict.fromkeys(paths))
    with ThreadPoolExecutor(32) as readers:
        schemas = list(readers.map(lambda path: spark.read.parquet(path).schema, paths))
    for path, stored in zip(paths, schemas, strict=True):
        if FILE_NAME not in cols or FILE_NAME in stored.fieldNames():
            check_schema(stored, TRIP_SCHEMA, cols)
            named.append(path)
        else:
            rest = [c for c in cols if c != FILE_NAME]
            parts.append(read_declared(spark, path, TRIP_SCHEMA, rest).withColumn(FILE_NAME, F.lit(path)).select(*cols))
    if named:
        subset = T.StructType([f for f in TRIP_SCHEMA.fields if f.name in cols])
        parts.append(spark.read.schema(subset).parquet(*named).select(*cols))
    if not parts:
        raise ValueError("no trip files given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
