"""Edge cases of the operators on small tables built here.

Trip times and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hourgrid.functions.casts import narrow
from hourgrid.functions.timefns import (
    day_of_week,
    iso_week,
    month_end_label,
    parse_datetime_text,
    quarter_end_label,
    week_end_label,
)
from hourgrid.operators import grid, stats
from hourgrid.operators.diagnostics import rolling_stats
from hourgrid.plans import ingest
from hourgrid.sources.files import file_month

T = dt.datetime
TRIP_DDL = "record_id bigint, source_file string, tpep_pickup_datetime timestamp_ntz, passenger_count double, VendorID int"


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_DDL)


def test_resample_emits_empty_hours_with_zero_and_null_median(spark):
    df = spark.createDataFrame(
        [(T(2025, 1, 1, 0, 10), 1.0), (T(2025, 1, 1, 0, 20), None), (T(2025, 1, 1, 2, 0), 3.0),
         (T(2025, 1, 1, 2, 59), 5.0)], "ts timestamp_ntz, v double")
    out = grid.resample_hourly(df, "ts", {"s": F.coalesce(F.sum("v"), F.lit(0.0)), "c": F.count("v"),
                                          "m": F.median("v")}, {"s": 0.0, "c": 0})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(T(2025, 1, 1, 0), 1.0, 1, 1.0), (T(2025, 1, 1, 1), 0.0, 0, None), (T(2025, 1, 1, 2), 8.0, 2, 4.0)]


def test_fill_time_gaps_keeps_existing_nulls(spark):
    df = spark.createDataFrame([(T(2025, 1, 1, 0), 1), (T(2025, 1, 1, 1), None), (T(2025, 1, 1, 3), 3)],
                               "ts timestamp_ntz, v bigint")
    got = [r.v for r in grid.fill_time_gaps(df, "ts").orderBy("ts").collect()]
    assert got == [1, None, 0, 3]


@pytest.mark.parametrize("fill,expected", [("zero", 5), ("ffill", 7), ("none", 5)])
def test_passenger_fill_modes(spark, fill, expected):
    f = "trips_2025-01.parquet"
    df = trips(spark, [(1, f, T(2025, 1, 1, 5, 1), None, 1), (2, f, T(2025, 1, 1, 5, 2), 2.0, 1),
                       (3, f, T(2025, 1, 1, 5, 3), None, 1), (4, f, T(2025, 1, 1, 5, 4), 3.0, 1)])
    out = ingest.hourly_demand(df, fill=fill, trim=False).collect()
    assert out[0].passenger_demand == expected


def test_forward_fill_carries_across_hours(spark):
    f = "trips_2025-01.parquet"
    df = trips(spark, [(1, f, T(2025, 1, 1, 5, 1), 4.0, 1), (2, f, T(2025, 1, 1, 7, 2), None, 1),
                       (3, f, T(2025, 1, 1, 7, 3), None, 1)])
    out = ingest.hourly_demand(df, fill="ffill", trim=False).orderBy(ingest.TS).collect()
    assert [r.passenger_demand for r in out] == [4, 0, 8]


@pytest.mark.parametrize("name,month", [
    ("incoming/trips_2025-01.parquet", dt.date(2025, 1, 1)),
    ("trips_2025-01_january.parquet", dt.date(2025, 1, 1)),
    ("a/b/trips_2025-01_(january).parquet", dt.date(2025, 1, 1)),
    ("x_2024-13_trips.parquet", None),
    ("2025-03/trips.parquet", None),
    ("trips.parquet", None),
])
def test_file_month_forms(spark, name, month):
    got = spark.createDataFrame([(name,)], "p string").select(file_month(F.col("p"))).first()[0]
    assert got == month


def test_missing_month_fails_ingest(spark):
    df = trips(spark, [(1, "trips.parquet", T(2025, 1, 1, 5), 1.0, 1)])
    with pytest.raises(Exception, match="YYYY-MM"):
        ingest.ingest_hourly_demand(df).collect()


@pytest.mark.parametrize("hours,rows", [(0, 0), (1, 1), (2, 2), (3, 1), (5, 3)])
def test_trim_edges(spark, hours, rows):
    f = "trips_2025-01.parquet"
    df = trips(spark, [(i, f, T(2025, 1, 1, i), 1.0, 1) for i in range(hours)])
    assert ingest.ingest_hourly_demand(df).count() == rows


def test_unparseable_times_collapse_to_one_null_row(spark):
    from hourgrid.plans.cleaning import clean_demand

    df = spark.createDataFrame([("n/a", 5, 3), ("#VALUE!", 4, 2), ("2025-01-01 00:00:00", 5, 3),
                                ("2025-01-01T01:00:00", 6, 4), ("30/02/2025 10:00", 7, 5)],
                               "tpep_pickup_datetime string, passenger_demand bigint, taxi_demand bigint")
    out = clean_demand(df, outlier_cols=()).orderBy(F.col("timestamp").asc_nulls_last()).collect()
    assert [r.timestamp for r in out] == [T(2025, 1, 1, 0), T(2025, 1, 1, 1), None]
    assert (out[-1].passenger_demand, out[-1].taxi_demand) == (4, 2)


def test_time_text_forms(spark):
    texts = [" 2025-05-28 06:00:00  ", "2025-04-01T12:00:00", "2025-02-30 10:00:00", "", "null", None,
             "2025-03-01 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_datetime_text("t")).collect()]
    assert got == [T(2025, 5, 28, 6), T(2025, 4, 1, 12), None, None, None, None, T(2025, 3, 1, 10)]


def test_narrowing_truncates_and_fails_on_overflow(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,)], "v double")
    assert [r[0] for r in df.select(narrow(F.col("v"), "int")).collect()] == [1, -1]
    big = spark.createDataFrame([(40000,)], "v bigint")
    with pytest.raises(Exception, match="smallint"):
        big.select(narrow(F.col("v"), "smallint")).collect()


def test_period_labels(spark):
    df = spark.createDataFrame([(T(2025, 1, 5, 23),), (T(2025, 1, 6, 0),), (T(2025, 3, 31, 23),), (T(2025, 4, 1),)],
                               "ts timestamp_ntz")
    rows = df.select(week_end_label("ts"), month_end_label("ts"), quarter_end_label("ts")).collect()
    assert [r[0] for r in rows] == [T(2025, 1, 5), T(2025, 1, 12), T(2025, 4, 6), T(2025, 4, 6)]
    assert [r[2] for r in rows][2:] == [T(2025, 3, 31), T(2025, 6, 30)]
    assert [r[1] for r in rows][:1] == [T(2025, 1, 31)]


def test_rolling_std_needs_a_full_window(spark):
    vals = [1.0, 2.0, 4.0, None, 5.0, 6.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    out = rolling_stats(df, "v", ["i"], window=3).orderBy("i").collect()
    got = [None if r.rolling_std is None else round(r.rolling_std, 6) for r in out]
    assert got == [None, None, 1.527525, None, None, None, 1.0]


def test_weekday_and_iso_week(spark):
    df = spark.createDataFrame([(T(2024, 12, 30),)], "ts timestamp_ntz")
    r = df.select(day_of_week("ts"), iso_week("ts")).first()
    assert tuple(r) == (0, 1)


def test_unknown_column_is_an_error(spark):
    from hourgrid.sources.tables import SchemaError, require_columns

    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(SchemaError):
        require_columns(df, ["a", "b"])
    with pytest.raises(AnalysisException):
        df.select("b").collect()


@pytest.mark.parametrize("partitions", ["1", "8", "64"])
def test_exact_quantiles_match_numpy(spark, partitions):
    import numpy as np

    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 997).astype(float)
    b = rng.normal(1e13, 1000, 997)
    rows = [(float(x), float(y) if i % 7 else None, None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.measure: r._q for r in stats.exact_quantiles(df, ["a", "b", "c"], (0.0, 0.25, 0.5, 0.9, 1.0)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    levels = [0.0, 0.25, 0.5, 0.9, 1.0]
    assert got["a"] == pytest.approx(list(np.quantile(a, levels)), rel=1e-12)
    kept = np.array([y for i, y in enumerate(b) if i % 7])
    assert got["b"] == pytest.approx(list(np.quantile(kept, levels)), rel=1e-15)
    assert got["c"] is None


@pytest.mark.parametrize("hours,rows", [(1, 1), (2, 2), (3, 1), (6, 4)])
def test_trim_edges_of_a_series_on_its_grid(spark, hours, rows):
    df = spark.createDataFrame([(k, T(2025, 1, 1, i), i) for k in ("a", "b") for i in range(hours)],
                               "k string, ts timestamp_ntz, v bigint")
    out = grid.trim_hourly_edges(df, "ts", ["k"])
    assert out.where("k = 'a'").count() == rows and out.where("k = 'b'").count() == rows
    if hours > 2:
        assert out.agg(F.min("v"), F.max("v")).first() == (1, hours - 2)
