"""One table with the numbers behind every chart and test of an hourly demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.plans import analysis
from hourgrid.plans.ingest import TS, ingest_hourly_demand
from hourgrid.session import cached
from hourgrid.sources.sinks import write_parquet

KEYS = {TS: "timestamp_ntz", "lag": "int"}


def _long(report: str, result: DataFrame) -> DataFrame:
    """One row per value column of ``result``; a column ``measure`` is written before the value column's name."""
    labels = [c for c in (*KEYS, "measure") if c in result.columns]
    values = [c for c in result.columns if c not in labels]
    rows = result.select(*labels, *(F.col(c).cast("double").alias(c) for c in values)).unpivot(labels, values, "_column", "value")
    keys = (F.col(k).cast(t).alias(k) if k in labels else F.lit(None).cast(t).alias(k) for k, t in KEYS.items())
    measure = F.concat_ws(".", "measure", "_column") if "measure" in labels else F.col("_column")
    return rows.select(F.lit(report).alias("report"), *keys, measure.alias("measure"), "value")


def hourly_demand_report(trips: DataFrame, path: str) -> DataFrame:
    """Trend, rollups, rolling statistics, stationarity and autocorrelation of one ingested series, written to ``path``.

    The series is ingested once and kept in memory while all results are worked
    out from it. It holds a row per hour, however many trips there are.
    """
    with cached(ingest_hourly_demand(trips)) as hourly:
        results = {
            "trend_predict": analysis.trend_predict(hourly),
            "weekly_demand": analysis.period_demand(hourly, "week"),
            "monthly_demand": analysis.period_demand(hourly, "month"),
            "quarterly_demand": analysis.period_demand(hourly, "quarter"),
            "rolling_demand_stats": analysis.rolling_demand(hourly),
            "stationarity_verdict": analysis.stationarity(hourly),
            "autocorrelation": analysis.autocorrelation(hourly),
            "acf_bartlett": analysis.acf_bartlett(hourly),
        }
        parts = [_long(name, result) for name, result in results.items()]
        report = parts[0]
        for part in parts[1:]:
            report = report.unionByName(part)
        write_parquet(report, path)
    return trips.sparkSession.read.schema(report.schema).parquet(path)
