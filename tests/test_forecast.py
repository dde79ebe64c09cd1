"""Forecasts of hourly demand beat or equal the plain hourly mean and look no nearer than a day."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourgrid import jobs
from hourgrid.plans import outlook


def test_forecast_is_as_good_as_the_hourly_mean(spark, small_folder):
    found = jobs.forecast_zone_demand(spark, small_folder)
    errors = outlook.forecast_errors(found).first()
    assert errors["rmse"] <= 1.01 * errors["baseline_rmse"]
    assert found.where("prediction is null or isnan(prediction) or baseline is null").isEmpty()


def test_forecast_ignores_the_day_before(spark, scratch):
    """Two series made up for the test: a change at one hour moves no forecast before the same hour of the next day."""
    hours = spark.range(24 * 70).select(
        F.lit(7).alias("PULocationID"), ((F.col("id") * 7) % 24 + F.col("id") % 5).alias("taxi_demand"),
        F.timestamp_add("HOUR", F.col("id"), F.lit("2025-07-10").cast("timestamp_ntz")).alias("tpep_pickup_datetime"))
    at = F.lit("2025-09-05 10:00:00").cast("timestamp_ntz")
    changed = hours.withColumn("taxi_demand", F.when(F.col("tpep_pickup_datetime") == at, 5000).otherwise(F.col("taxi_demand")))
    before, after = ({r["tpep_pickup_datetime"]: r["prediction"] for r in outlook.forecast_demand(h, f"{scratch}/{i}").collect()}
                     for i, h in enumerate((hours, changed)))
    moved = [t for t in before if before[t] != after[t]]
    assert str(min(moved)) == "2025-09-06 10:00:00"


def test_forecast_without_history_is_the_baseline(spark, scratch):
    hours = spark.sql("select 1 PULocationID, timestamp_ntz'2025-09-02 00:00:00' tpep_pickup_datetime, 4L taxi_demand")
    assert outlook.forecast_demand(hours, scratch + "/model").first()["prediction"] == 0
