"""Sinks, schema checks, merges, resumable ingest and streaming, on files written here.

Trip rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourgrid.plans import ingest
from hourgrid.sources import tables

T = dt.datetime


def listing(folder: str) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names}


def make_trips(spark, rows):
    """Trip rows (record_id, file, pickup, passengers, vendor, zone) in the declared schema."""
    full = []
    for rid, f, ts, p, v, z in rows:
        full.append((rid, f, v, ts, ts + dt.timedelta(minutes=9), p, 1.0, 1.0, "N", z, 1, 1,
                     10.0, 0.0, 0.5, 1.0, 0.0, 1.0, 12.5, 2.5, 0.0, 0.0))
    return spark.createDataFrame(full, tables.TRIP_SCHEMA)


def sample_trips(spark):
    rows = []
    rid = 0
    for f, month in (("in/trips_2025-01.parquet", 1), ("in/trips_2025-02_february.parquet", 2),
                     ("in/trips_2025-03_(march).parquet", 3)):
        for d in range(3):
            for h in (0, 5, 23):
                rid += 1
                rows.append((rid, f, T(2025, month, 1 + d, h, 10), float(rid % 4) if rid % 5 else None, 1, 100 + rid % 3))
        rid += 1
        rows.append((rid, f, T(2025, month, 1, 0, 0) - dt.timedelta(hours=2), 1.0, 2, 148))  # late row
    return make_trips(spark, rows)


def test_declared_schema_rejects_missing_or_retyped_columns(spark, scratch):
    trips = sample_trips(spark)
    trips.drop("VendorID").write.parquet(f"{scratch}/a/trip_records.parquet")
    with pytest.raises(tables.SchemaError, match="VendorID"):
        tables.read_trips(spark, f"{scratch}/a", tables.DEMAND_COLUMNS)
    trips.withColumn("VendorID", F.col("VendorID").cast("string")).write.parquet(f"{scratch}/b/trip_records.parquet")
    with pytest.raises(tables.SchemaError, match="expected int"):
        tables.read_trips(spark, f"{scratch}/b", tables.DEMAND_COLUMNS)


def test_command_line_goes_on_from_its_state_folder(spark, scratch, small_folder, capsys):
    from hourgrid.__main__ import main

    for _ in range(2):
        main(["upsert_hourly_demand", small_folder, "--state", f"{scratch}/state", "--show", "1"])
        listing = sorted(os.walk(f"{scratch}/state"))
    main(["upsert_hourly_demand", small_folder, "--state", f"{scratch}/state", "--show", "1"])
    assert sorted(os.walk(f"{scratch}/state")) == listing
    with pytest.raises(SystemExit):
        main(["weekly_demand", small_folder, "--state", f"{scratch}/state"])
    assert "keeps no state" in capsys.readouterr().err
