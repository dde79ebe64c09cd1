"""Delivered files: the merged trip store and the loaded CSV exports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourgrid.plans import deliveries
from hourgrid.sources import tables
from tests.test_io_and_state import make_trips


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_store_holds_each_trip_once_in_its_month(spark, scratch):
    def trip(i, file, month, minute=0):
        return i, file, dt.datetime(2025, month, 3, 8, minute), 1.0, 1, 100

    january = [trip(1, "in/t_2025-01.parquet", 1, 9), trip(2, "in/t_2025-01.parquet", 1), trip(2, "in/t_2025-01.parquet", 1)]
    other = [trip(3, "in/t_2025-02.parquet", 1, 5), trip(4, "in/t_2025-02.parquet", 2), trip(5, "in/undated.parquet", 2)]
    paths = [f"{scratch}/january", f"{scratch}/other"]
    for path, rows in zip(paths, (january, other), strict=True):
        make_trips(spark, rows).write.parquet(path)
    at = dt.datetime
    want = [(dt.date(2025, 1, 1), 3, 1, at(2025, 1, 3, 8, 0), at(2025, 1, 3, 8, 9)),
            (dt.date(2025, 2, 1), 2, 1, at(2025, 2, 3, 8, 0), at(2025, 2, 3, 8, 0))]
    for run, order in enumerate((paths, [*reversed(paths), paths[0]])):
        got = deliveries.merge_trip_files(spark, order, f"{scratch}/store{run}")
        assert sorted(map(tuple, got.collect())) == want
    month = spark.read.parquet(f"{scratch}/store0/trips/pickup_month=2025-01-01").withColumn("part", F.input_file_name())
    assert [r["record_id"] for r in month.orderBy("part", F.monotonically_increasing_id()).collect()] == [2, 3, 1]


def test_trip_file_without_a_column_fails(spark, scratch):
    rows = make_trips(spark, [(1, "in/t_2025-01.parquet", dt.datetime(2025, 1, 3), 1.0, 1, 100)])
    rows.write.parquet(f"{scratch}/whole")
    rows.drop("VendorID").write.parquet(f"{scratch}/part")
    with pytest.raises(tables.SchemaError, match="VendorID"):
        deliveries.merge_trip_files(spark, [f"{scratch}/whole", f"{scratch}/part"], f"{scratch}/store")


def test_exports_split_into_loaded_and_rejected(spark, scratch):
    head = "tpep_pickup_datetime,passenger_demand,taxi_demand,PULocationID\n"
    write_file(f"{scratch}/in/source_file=a.csv/1.csv",
               head + '2025-01-01 05:00:00,3,2,7\n2025-01-01 05:00:00,3,2,7\n" 2025-01-01T06:00:00 ",,1,7\n')
    write_file(f"{scratch}/in/source_file=b.csv/1.csv", head + '"no, ""time""\nhere",1,1,8\n,4,4,8\n')
    five, six = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 1, 6)
    loaded = deliveries.load_demand_exports(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(map(tuple, loaded.collect()), key=str) == [
        ("a.csv", 7, five, 3, 2), ("a.csv", 7, five, 3, 2), ("a.csv", 7, six, None, 1)]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").select("source_file", "tpep_pickup_datetime", "taxi_demand")
    assert sorted(map(tuple, rejected.collect()), key=str) == [("b.csv", 'no, "time"\nhere', 1), ("b.csv", None, 4)]


def test_export_without_a_column_fails(spark, scratch):
    write_file(f"{scratch}/in/source_file=a.csv/1.csv", "tpep_pickup_datetime,passenger_demand,PULocationID\n2025-01-01 05:00:00,3,7\n")
    with pytest.raises(Exception, match="(?i)header"):
        deliveries.load_demand_exports(spark, f"{scratch}/in", f"{scratch}/out")
