"""Trend, weekly season and remainder of a random series equal a plain NumPy version."""

from __future__ import annotations

import numpy as np
import pandas as pd

from hourgrid.plans.outlook import decompose_demand


def test_decomposition_equals_numpy(spark):
    hours, y = np.arange(900), np.random.default_rng(1).integers(0, 50, 900)
    rows = pd.DataFrame({"PULocationID": 1, "at": pd.date_range("2025-01-01", periods=900, freq="h").astype(str), "taxi_demand": y})
    series = spark.createDataFrame(rows).selectExpr(
        "PULocationID", "cast(at as timestamp_ntz) tpep_pickup_datetime", "taxi_demand")
    got = decompose_demand(series).orderBy("tpep_pickup_datetime").toPandas()

    trend = np.full(900, np.nan)
    trend[84:-84] = np.convolve(y, np.r_[0.5, np.ones(167), 0.5] / 168, "valid")
    usual = pd.Series(y - trend).groupby(hours % 168).mean()
    seasonal = (usual - usual.mean()).to_numpy()[hours % 168]
    for column, want in (("trend", trend), ("seasonal", seasonal), ("remainder", y - trend - seasonal)):
        np.testing.assert_allclose(got[column].astype(float), want, atol=1e-8)
