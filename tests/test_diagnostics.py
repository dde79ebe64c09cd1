"""Diagnostics checked against direct NumPy computations on series built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourgrid.operators import diagnostics as diag
from hourgrid.operators.fill import forward_fill

START = dt.datetime(2025, 1, 1)


def series_df(spark, values, keys=None):
    keys = keys or ["a"] * len(values)
    rows = [(k, START + dt.timedelta(hours=i), float(v)) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, y double")


def adf_least_squares(y, p):
    """OLS of dy[t] on 1, y[t-1], dy[t-1..t-p] over rows t = p+2..n (1-based); t-statistic of y[t-1]."""
    y = np.asarray(y, dtype=float)
    dy = np.diff(y)
    rows = []
    target = []
    for t in range(p + 1, len(y)):          # 0-based index of y[t]
        rows.append([1.0, y[t - 1], *[dy[t - 1 - i] for i in range(1, p + 1)]])
        target.append(dy[t - 1])
    X = np.array(rows)
    z = np.array(target)
    beta, *_ = np.linalg.lstsq(X, z, rcond=None)
    resid = z - X @ beta
    ssr = float(resid @ resid)
    dof = len(z) - p - 2
    cov = ssr / dof * np.linalg.inv(X.T @ X)
    return beta[1] / math.sqrt(cov[1, 1]), ssr, len(z)


def adf_autolag_least_squares(y):
    n = len(y)
    maxlag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    best, best_aic = None, None
    dy = np.diff(np.asarray(y, float))
    for p in range(maxlag + 1):
        rows, target = [], []
        for t in range(maxlag + 1, n):
            rows.append([1.0, y[t - 1], *[dy[t - 1 - i] for i in range(1, p + 1)]])
            target.append(dy[t - 1])
        X, z = np.array(rows), np.array(target)
        beta, *_ = np.linalg.lstsq(X, z, rcond=None)
        ssr = float(((z - X @ beta) ** 2).sum())
        m = len(z)
        aic = m * math.log(ssr / m) + 2 * (p + 2)
        if best_aic is None or aic < best_aic:
            best, best_aic = p, aic
    stat, _, _ = adf_least_squares(y, best)
    return stat, best


@pytest.fixture(scope="module")
def walks():
    rng = np.random.default_rng(7)
    noise = rng.normal(10, 3, 400)
    walk = np.cumsum(rng.normal(0, 1, 400)) + 1e4
    ar = np.zeros(400)
    for i in range(2, 400):
        ar[i] = 0.6 * ar[i - 1] - 0.2 * ar[i - 2] + rng.normal()
    return {"noise": noise, "walk": walk, "ar": ar}


@pytest.mark.parametrize("kind,block", [("noise", 8192), ("walk", 8192), ("ar", 8192), ("ar", 7), ("walk", 50)])
def test_adf_fixed_lag_matches_least_squares(spark, walks, kind, block):
    y = walks[kind]
    got = diag.adf_test(series_df(spark, y), "y", ["ts"], fixed_lag=2, block=block).first()
    stat, _, rows = adf_least_squares(y, 2)
    assert got.used_lag == 2 and got.n_obs == len(y) - 3 == rows
    assert got.statistic == pytest.approx(stat, rel=1e-8)
    assert got.p_value == pytest.approx(diag.mackinnon_p_value(stat), rel=1e-9)


@pytest.mark.parametrize("kind,block", [("noise", 8192), ("walk", 8192), ("ar", 8192), ("ar", 30), ("noise", 64)])
def test_adf_autolag_matches_least_squares(spark, walks, kind, block):
    y = walks[kind]
    got = diag.adf_test(series_df(spark, y), "y", ["ts"], block=block).first()
    stat, lag = adf_autolag_least_squares(list(y))
    assert got.used_lag == lag
    assert got.statistic == pytest.approx(stat, rel=1e-7)


@pytest.mark.parametrize("block", [8192, 20])
def test_adf_per_series_and_degenerate_series(spark, walks, block):
    short = [1.0, 2.0, 3.0]
    flat = [5.0] * 50
    y = list(walks["ar"][:120])
    keys = ["short"] * len(short) + ["flat"] * len(flat) + ["ar"] * len(y)
    df = series_df(spark, short + flat + y, keys)
    got = {r.k: r for r in diag.adf_test(df, "y", ["ts"], by=["k"], block=block).collect()}
    assert got["short"].statistic is None and got["short"].p_value is None
    assert got["flat"].statistic is None and got["flat"].p_value is None
    stat, lag = adf_autolag_least_squares(y)
    assert got["ar"].used_lag == lag
    assert got["ar"].statistic == pytest.approx(stat, rel=1e-7)


def test_mackinnon_p_value_anchors():
    assert diag.mackinnon_p_value(-3.43) == pytest.approx(0.01, abs=0.002)
    assert diag.mackinnon_p_value(-2.86) == pytest.approx(0.05, abs=0.005)
    assert diag.mackinnon_p_value(-2.57) == pytest.approx(0.10, abs=0.01)
    assert diag.mackinnon_p_value(-20) == 0.0 and diag.mackinnon_p_value(3) == 1.0


def acf_direct(y):
    y = np.asarray(y, float)
    c = y - y.mean()
    den = (c * c).sum()
    return [float((c[: len(y) - h] * c[h:]).sum() / den) for h in range(len(y) + 1)]


@pytest.mark.parametrize("block", [7, 64, 1024])
def test_autocorrelation_every_lag(spark, walks, block):
    y = walks["ar"][:150]
    got = diag.autocorrelation(series_df(spark, y), "y", ["ts"], min_lag=1, block=block)
    rows = {r.lag: r.r for r in got.collect()}
    ref = acf_direct(y)
    assert sorted(rows) == list(range(1, len(y) + 1))
    for h in range(1, len(y) + 1):
        assert rows[h] == pytest.approx(ref[h], abs=1e-12)


@pytest.mark.parametrize("block", [8192, 25, 5])
def test_acf_bartlett_bands(spark, walks, block):
    y = walks["noise"][:200]
    got = diag.acf_bartlett(series_df(spark, y), "y", ["ts"], block=block).orderBy("lag").collect()
    n = len(y)
    max_lag = min(math.ceil(10 * math.log10(n)), n // 2)
    ref = acf_direct(y)
    assert [r.lag for r in got] == list(range(max_lag + 1))
    for r in got:
        band = 0.0 if r.lag == 0 else 1.959964 * math.sqrt((1 + 2 * sum(ref[j] ** 2 for j in range(1, r.lag))) / n)
        assert r.r == pytest.approx(ref[r.lag], abs=1e-12)
        assert r.band == pytest.approx(band, rel=1e-12)


def test_constant_series_has_null_autocorrelation(spark):
    got = diag.autocorrelation(series_df(spark, [3.0] * 10), "y", ["ts"], min_lag=1).collect()
    assert all(r.r is None for r in got) and len(got) == 10


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=60),
       st.lists(st.integers(0, 200), min_size=60, max_size=60))
def test_forward_fill_equals_pandas(spark, values, minutes):
    """Forward fill over several hour buckets equals pandas ffill in the same order."""
    rows = [(i, START + dt.timedelta(minutes=m * 7), None if v is None else float(v))
            for i, (v, m) in enumerate(zip(values, minutes))]
    df = spark.createDataFrame(rows, "record_id bigint, ts timestamp_ntz, v double")
    got = {r.record_id: r.v for r in forward_fill(df, ["v"], ["ts", "record_id"], "ts").collect()}
    pdf = pd.DataFrame(rows, columns=["record_id", "ts", "v"]).sort_values(["ts", "record_id"])
    want = dict(zip(pdf.record_id, pdf.v.ffill()))
    for k, w in want.items():
        assert (got[k] is None and pd.isna(w)) or got[k] == w


def test_trend_fit_is_exact_least_squares(spark):
    rows = [(START + dt.timedelta(hours=h), float(3 + 2 * (h % 24) + (h % 5))) for h in range(100)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, y double")
    got = diag.trend_fit(df, "y", F.hour("ts")).first()
    x = np.array([h % 24 for h in range(100)], float)
    y = np.array([r[1] for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    assert got.slope == pytest.approx(slope, rel=1e-10)
    assert got.intercept == pytest.approx(intercept, rel=1e-10)
    flat = spark.createDataFrame([(START, 1.0), (START + dt.timedelta(days=1), 2.0)], "ts timestamp_ntz, y double")
    r = diag.trend_fit(flat, "y", F.hour("ts")).first()
    assert r.slope is None and r.intercept is None and r.n == 2


def test_stationarity_verdict_per_series(spark, walks):
    y = list(walks["noise"][:200]) + list(walks["walk"][:200])
    keys = ["noise"] * 200 + ["walk"] * 200
    out = diag.stationarity_verdict(diag.adf_test(series_df(spark, y, keys), "y", ["ts"], by=["k"]))
    got = {r.k: r for r in out.collect()}
    for k in ("noise", "walk"):
        stat, lag = adf_autolag_least_squares(list(walks[k][:200]))
        assert got[k].statistic == pytest.approx(stat, rel=1e-7)
        assert got[k].stationary == (diag.mackinnon_p_value(stat) < 0.05)
    assert got["noise"].stationary is True and got["walk"].stationary is False


def test_hour_positions_agree_with_row_numbers(spark, walks):
    y = list(walks["ar"][:150]) + list(walks["walk"][:90])
    keys = ["ar"] * 150 + ["walk"] * 90
    df = series_df(spark, y, keys)
    for dense in (False, True):
        adf = {r.k: r.statistic for r in diag.adf_test(df, "y", ["ts"], by=["k"], block=40,
                                                       dense_hours=dense).collect()}
        assert adf["ar"] == pytest.approx(adf_autolag_least_squares(y[:150])[0], rel=1e-7)
        acf = {(r.k, r.lag): r.r for r in diag.acf_bartlett(df, "y", ["ts"], by=["k"], block=33,
                                                           dense_hours=dense).collect()}
        assert acf[("walk", 3)] == pytest.approx(acf_direct(y[150:])[3], abs=1e-12)
        full = {r.lag: r.r for r in diag.autocorrelation(df.where("k = 'ar'"), "y", ["ts"], min_lag=1,
                                                          block=16, dense_hours=dense).collect()}
        assert full[17] == pytest.approx(acf_direct(y[:150])[17], abs=1e-12)


def test_hour_positions_reject_gaps(spark):
    df = series_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]).where("ts != timestamp_ntz'2025-01-01 02:00:00'")
    with pytest.raises(Exception, match="one row per hour"):
        diag.adf_test(df, "y", ["ts"], fixed_lag=0, dense_hours=True).collect()
