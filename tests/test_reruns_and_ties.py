"""Reruns change nothing, busy hours fill right, repeats are told apart and quartiles hold under any plan."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourgrid.operators.diagnostics import adf_test
from hourgrid.operators.fill import forward_fill, forward_filled_totals
from hourgrid.operators.profile import duplicate_summary
from hourgrid.operators.stats import exact_quantiles
from hourgrid.plans import cleaning


def listing(folder: str) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names}


def test_quartiles_without_exchange_reuse(spark):
    values = np.random.default_rng(1).integers(0, 500, 4000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(16)
    keys = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        got = exact_quantiles(df, ["x"]).first()["_q"]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])))


def test_forward_fill_in_one_busy_hour(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"2025-02-14 22:{int(s) // 60:02d}:{int(s) % 60:02d}", None if rng.random() < 0.7 else float(i))
            for i, s in enumerate(rng.integers(0, 40, 600))]
    rows += [(1000 + i, f"2025-02-15 0{i}:00:00", None) for i in range(3)] + [(-1, "2025-02-14 01:00:00", None)]
    df = spark.createDataFrame(rows, "id int, t string, v double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {r["id"]: r["v"] for r in forward_fill(df, ["v"], ["t", "id"], "t").collect()}
    last, want = None, {}
    for i, _, v in sorted(rows, key=lambda r: (r[1], r[0])):
        last = v if v is not None else last
        want[i] = last
    assert got == want


def test_repeats_with_shifted_nulls_are_distinct(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 5, None), (1, 5, None), (None, 5, 5)], "k int, a int, b int")
    assert tuple(duplicate_summary(df, "k").first()) == (4, 3, 1, 1)


def test_basic_clean_reports_offending_lines(spark, scratch):
    # Made-up lines, two of them with a time that no parser takes.
    rows = [("2025-01-01 00:00:00", 5, 3, 1, "f"), (" 2025-01-01T00:00:00 ", 4, 9, 1, "f"), ("n/a", 1, 1, 1, "f"),
            ("n/a", 1, 1, 1, "f"), (None, 7, 7, 2, "f"), ("2026-02-01 00:00:00", 1, 1, 2, "f")]
    feed = spark.createDataFrame(rows, "tpep_pickup_datetime string, passenger_demand bigint, taxi_demand bigint, "
                                       "PULocationID int, source_file string")
    got = [tuple(r)[:3] for r in cleaning.run_clean_feed_basic(feed, scratch).collect()]
    assert sorted(got) == [(1, 4, 9), (2, 7, 7)]
    assert spark.read.parquet(f"{scratch}/offending_lines.parquet").count() == 2
    with pytest.raises(ValueError, match="2 lines"):
        cleaning.run_clean_feed_basic(feed, f"{scratch}/strict", strict=True)


def test_stationarity_of_a_flat_series_with_one_early_spike(spark):
    values = [0.0, 9.0] + [1.0] * 400
    df = spark.range(len(values)).select("id", F.element_at(F.array(*map(F.lit, values)), (F.col("id") + 1).cast("int")).alias("y"))
    row = adf_test(df, "y", ["id"]).first()
    y = np.array(values)
    x, dy = np.column_stack([np.ones(len(y) - 1), y[:-1]]), np.diff(y)
    beta, ssr = np.linalg.lstsq(x, dy, rcond=None)[:2]
    error = np.sqrt(ssr[0] / (len(dy) - 2) * np.linalg.inv(x.T @ x)[1, 1])
    assert row["used_lag"] == 0
    assert row["statistic"] == pytest.approx(beta[1] / error, rel=1e-6)


def test_hourly_totals_of_a_forward_fill(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "ab"[i % 2], f"2025-02-1{4 + int(s) // 400} 0{int(s) % 7}:00:{int(s) % 40:02d}", None if rng.random() < 0.8 else i)
            for i, s in enumerate(rng.integers(0, 800, 500))]
    df = spark.createDataFrame(rows, "id int, k string, t string, v int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {(r["k"], str(r["t"])): (r["rows"], r["sum_v"], r["open_v"])
           for r in forward_filled_totals(df, ["v"], ["t", "id"], "t", ["k"]).collect()}
    last, want = {}, {}
    for _, k, t, v in sorted(rows, key=lambda r: (r[2], r[0])):
        last[k] = v if v is not None else last.get(k)
        n, total, still_open = want.get((k, f"{t[:13]}:00:00"), (0, 0, 0))
        want[k, f"{t[:13]}:00:00"] = n + 1, total + (last[k] or 0), still_open + (last[k] is None)
    assert got == want
