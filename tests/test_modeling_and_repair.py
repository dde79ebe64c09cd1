"""Isolation scores, demand models, the hourly report, and approximate statistics hold what they promise."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourgrid import jobs
from hourgrid.operators.isolation import unusual_scores
from hourgrid.plans import analysis, ingest, modeling, report


def simulated_scores(points: np.ndarray, trees: int = 4000, deepest: int = 8) -> np.ndarray:
    """Mean path lengths from splitting the group around each point anew, without any stored tree."""
    rng, total = np.random.default_rng(5), np.zeros(len(points))

    def usual(n: int) -> float:
        return 0.0 if n < 2 else 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n

    for _ in range(trees):
        groups = [(np.arange(len(points)), 0)]
        while groups:
            group, depth = groups.pop()
            spans = np.ptp(points[group], axis=0)
            if depth == deepest or not spans.any():
                total[group] += depth + usual(len(group))
                continue
            column = rng.choice(np.flatnonzero(spans))
            values = points[group, column]
            left = values <= rng.uniform(values.min(), values.max())
            groups += [(group[left], depth + 1), (group[~left], depth + 1)]
    return 2.0 ** (-total / trees / usual(len(points)))


def test_isolation_scores_equal_a_simulation(spark):
    rng = np.random.default_rng(4)
    points = np.round(np.vstack([rng.normal(0, 1, (60, 2)), [[9, 9], [9, 9], [-7, 0]]]), 2)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(points)] + [(100, float("nan"), 1.0), (101, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    got = {r["id"]: r["unusual_score"] for r in unusual_scores(df, ["x", "y"]).collect()}
    assert got.pop(100) is None and got.pop(101) is None
    assert np.abs(np.array([got[i] for i in range(len(points))]) - simulated_scores(points)).max() < 0.05
    assert unusual_scores(df.limit(0), ["x", "y"]).count() == 0
    assert {r[0] for r in unusual_scores(df.where("id = 3"), ["x", "y"]).select("unusual_score").collect()} == {0.5}


def zone_series(spark, changed: dt.datetime | None = None, zones: int = 2):
    """Made-up zones with a daily rhythm; one hour can be changed."""
    start, rows = dt.datetime(2025, 6, 1), []
    for h in range(24 * 90):
        t = start + dt.timedelta(hours=h)
        rows += [(zone, t, 0, 500 if t == changed else zone * (5 + (h * 7 + h // 24) % 4 + t.hour)) for zone in range(1, zones + 1)]
    return spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz, passenger_demand long, taxi_demand long")


def test_forecasts_look_back_a_day_at_least(spark, scratch):
    changed = dt.datetime(2025, 8, 12, 9)
    runs = []
    for name, when in (("a", None), ("b", changed)):
        out = modeling.compare_demand_models(zone_series(spark, when, zones=30), f"{scratch}/{name}").collect()
        runs.append({(r["model"], r["PULocationID"], r["tpep_pickup_datetime"]): r["prediction"] for r in out})
        assert len({r["model"] for r in out if r["chosen"]}) == 1
        assert spark.read.parquet(f"{scratch}/{name}/trials").count() == 4 and os.path.isdir(f"{scratch}/{name}/model")
    different = {t for (m, z, t), p in runs[0].items() if runs[1][m, z, t] != p}
    assert different and min(different) >= changed + dt.timedelta(days=1)


def test_no_training_hours_leave_the_baseline(spark, scratch):
    august = zone_series(spark).where("tpep_pickup_datetime >= timestamp_ntz'2025-08-01'")
    out = modeling.compare_demand_models(august, scratch)
    assert out.where("prediction = baseline and prediction = 0").count() == out.count() > 0


def test_new_rows_are_prepared_by_the_saved_values(spark, scratch):
    zones = spark.createDataFrame([(1, "Queens"), (3, "Bronx")], "LocationID long, Borough string")
    hourly = zone_series(spark)
    whole = modeling.zone_demand_features(hourly, zones, scratch, split="2025-08-01")
    again = modeling.prepare_features(modeling.with_past_demand(hourly), spark.read.parquet(f"{scratch}/scaler"),
                                      spark.read.parquet(f"{scratch}/encoder"), "2025-08-01")
    assert again.exceptAll(whole).isEmpty() and whole.exceptAll(again).isEmpty()
    assert {tuple(r) for r in whole.select("PULocationID", "borough_code").distinct().collect()} == {(1, 1), (2, -1)}


def test_report_holds_the_single_results(spark, small_folder, scratch):
    trips = ingest.read_demand_trips(spark, small_folder)
    got = report.hourly_demand_report(trips, f"{scratch}/report")
    hourly = ingest.ingest_hourly_demand(trips)
    acf = {(r["lag"], f"{r['measure']}.r"): r["r"] for r in analysis.acf_bartlett(hourly).collect()}
    held = {(r["lag"], r["measure"]): r["value"] for r in got.where("report = 'acf_bartlett' and measure like '%.r'").collect()}
    assert held == pytest.approx(acf)
    weeks = sum(r["taxi_trips"] for r in analysis.period_demand(hourly, "week").collect())
    assert got.where("report = 'weekly_demand' and measure = 'taxi_trips'").agg(F.sum("value")).first()[0] == weeks
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_approximate_quartiles_stay_within_their_rank_error(spark, small_folder):
    trips = jobs._all_trips(spark, small_folder).select("trip_distance", "total_amount", "fare_amount", "tpep_pickup_datetime").toPandas()
    rows = {r["column"]: r for r in jobs.describe_trips_approx(spark, small_folder).collect()}
    for c in ("trip_distance", "total_amount"):
        values = np.sort(trips[c].to_numpy())
        for name, level in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            low, high = (np.searchsorted(values, rows[c][name], side) for side in ("left", "right"))
            assert low - 2 <= level * len(values) <= high + 2
    exact = {r["tpep_pickup_datetime"]: r for r in jobs.hourly_median_fare(spark, small_folder).collect()}
    for r in jobs.hourly_median_fare_approx(spark, small_folder).collect():
        same = exact[r["tpep_pickup_datetime"]]
        assert (r["passenger_demand"], r["taxi_demand"]) == (same["passenger_demand"], same["taxi_demand"])
        fares = np.sort(trips["fare_amount"][trips["tpep_pickup_datetime"].dt.floor("h") == r["tpep_pickup_datetime"]])
        assert (r["median_fare"] is None) == (same["median_fare"] is None)
        assert r["median_fare"] is None or fares[0] <= r["median_fare"] <= fares[-1]
