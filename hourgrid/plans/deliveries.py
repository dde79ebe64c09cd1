"""Jobs that take in delivered files: monthly trip files and hourly demand exports in CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourgrid.functions.timefns import parse_datetime_text
from hourgrid.plans.cleaning import FEED_TIME, ZONE
from hourgrid.plans.ingest import FILE, MEASURES, TS
from hourgrid.sources.files import file_month
from hourgrid.sources.sinks import write_parquet
from hourgrid.sources.tables import read_demand_exports, read_trip_files

MONTH = "pickup_month"


def merge_trip_files(spark: SparkSession, paths: Iterable[str], out_dir: str) -> DataFrame:
    """Merge monthly trip files into one store in ``out_dir`` and sum it up by month.

    The store holds every ``record_id`` once, in a folder for the month of its
    pickup, in pickup order. Of differing rows with one ``record_id`` the least
    stays, so the order of the files doesn't matter. Trips are dealt out by
    ranges of pickup time, so a busy month is written by many tasks.

    Returns per month its records, those from a file of another month (or of
    none), and the first and last pickup.
    """
    trips = read_trip_files(spark, paths)
    rest = [c for c in trips.columns if c != "record_id"]
    once = trips.groupBy("record_id").agg(F.min(F.struct(*rest)).alias("trip")).select("record_id", "trip.*")
    dated = once.select(*trips.columns, F.trunc(TS, "month").alias(MONTH))
    ordered = dated.repartitionByRange(TS, "record_id").sortWithinPartitions(MONTH, TS, "record_id")
    store = f"{out_dir}/trips"
    ordered.write.partitionBy(MONTH).parquet(store)

    # File names are parsed once per month and file, not once per trip.
    by_file = spark.read.schema(dated.schema).parquet(store).groupBy(MONTH, FILE).agg(
        F.count("*").alias("n"), F.min(TS).alias("first"), F.max(TS).alias("last"))
    same_month = F.coalesce(file_month(F.col(FILE)) == F.col(MONTH), F.lit(False))
    return by_file.groupBy(MONTH).agg(
        F.sum("n").alias("records"), F.sum(F.when(same_month, 0).otherwise(F.col("n"))).alias("from_other_months"),
        F.min("first").alias("first_pickup"), F.max("last").alias("last_pickup"))


def load_demand_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the CSV exports in ``folder`` into one typed table, ``out_dir/loaded``, and return it.

    Records whose time is missing or doesn't parse go to ``out_dir/rejected``
    instead, with their file and the time as it was written. Repeated records stay.
    """
    exports = read_demand_exports(spark, folder).withColumn("timestamp", parse_datetime_text(FEED_TIME))
    write_parquet(exports.where("timestamp is null").drop("timestamp"), f"{out_dir}/rejected")
    loaded = exports.where("timestamp is not null").select(FILE, ZONE, "timestamp", *MEASURES)
    return spark.read.schema(loaded.schema).parquet(write_parquet(loaded, f"{out_dir}/loaded"))
