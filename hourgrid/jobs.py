"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``trip_records.parquet``, ``hourly_demand_feed.parquet``
and ``taxi_zones.parquet``. Jobs that write results put them in a fresh
folder under the session's checkpoint root (``spark.checkpoint.dir``) and
return the result as a DataFrame. Jobs that take a ``state`` folder go on
from what earlier runs left there. Run one from the command line with
``python -m hourgrid JOB FOLDER``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourgrid.plans import analysis, cleaning, files, ingest, modeling, outlook, profiles, repair, report
from hourgrid.session import checkpointed, work_dir
from hourgrid.sources import tables
from hourgrid.streaming import hourly as streaming

# --------------------------------------------------------------- readers


def _trips(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    return ingest.read_demand_trips(spark, folder, extra)


def _all_trips(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_trips(spark, folder)


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical hourly series H (built lazily from the trips)."""
    return ingest.ingest_hourly_demand(_trips(spark, folder))


def _zone_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.zone_hourly_demand(_trips(spark, folder, ["PULocationID"]))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed(spark, folder)


# --------------------------------------------------------------- ingest


def ingest_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips to one gap-free hourly series, written as Parquet and returned from there."""
    return ingest.run_ingest(spark, folder, f"{work_dir(spark, 'ingest_hourly_demand')}/hourly.parquet")


def extract_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series with forward-filled passenger counts (no output path: nothing written)."""
    return ingest.extract_hourly_demand(_trips(spark, folder))


def single_month_demand(spark: SparkSession, folder: str) -> DataFrame:
    """January file alone, forward filled and narrowed; written as Parquet and returned from there."""
    path = f"{work_dir(spark, 'single_month_demand')}/single_month.parquet"
    ingest.single_month_demand(_trips(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def zone_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _zone_hourly(spark, folder)


def borough_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.borough_hourly_demand(_trips(spark, folder, ["PULocationID"]),
                                        tables.read_zones(spark, folder, ["LocationID", "Borough"]))


def hourly_median_fare(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.hourly_median_fare(_trips(spark, folder, ["fare_amount"]))


def hourly_median_fare_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.hourly_median_fare(_trips(spark, folder, ["fare_amount"]), approx_accuracy=1000)


def zone_hourly_median_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone: hourly passengers, vendor-reported trips and exact median fare on its own grid."""
    out = ingest.hourly_median_fare(_trips(spark, folder, ["fare_amount", "PULocationID"]), by=["PULocationID"])
    return out.select("PULocationID", "tpep_pickup_datetime", "passenger_demand", "taxi_demand", "median_fare")


# ------------------------------------------------------------ per file


def multi_month_demand(spark: SparkSession, folder: str) -> DataFrame:
    return files.multi_month_demand(spark, _trips(spark, folder), work_dir(spark, "multi_month_demand"))


def multi_month_demand_summed(spark: SparkSession, folder: str) -> DataFrame:
    return files.multi_month_demand_summed(_trips(spark, folder))


def overlapping_file_hours(spark: SparkSession, folder: str) -> DataFrame:
    return files.overlapping_file_hours(_trips(spark, folder))


def multi_month_clean_demand(spark: SparkSession, folder: str) -> DataFrame:
    return files.multi_month_clean_demand(spark, _trips(spark, folder), work_dir(spark, "multi_month_clean_demand"))


def upsert_hourly_demand(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return files.upsert_hourly_demand(spark, _trips(spark, folder), state or work_dir(spark, "upsert_hourly_demand"))


def resume_monthly_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return files.resume_monthly_ingest(spark, _trips(spark, folder), state or work_dir(spark, "resume_monthly_ingest"))


def validate_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.validate_trip_files(files.read_validation_trips(spark, folder))


def write_trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return files.write_trips_by_day(spark, _all_trips(spark, folder), work_dir(spark, "write_trips_by_day"))


# ------------------------------------------------------------- cleaning


def etl_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship job: ingest, then clean; the cleaned series is written and returned from there."""
    path = f"{work_dir(spark, 'etl_hourly_demand')}/cleaned.parquet"
    cleaning.etl_hourly_demand(_trips(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.run_cleaning_audit(spark, _trips(spark, folder), work_dir(spark, "cleaning_audit"))


def featured_demand_series(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.featured_demand_series(cleaning.etl_hourly_demand(_trips(spark, folder)))


def clean_demand(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_feed(_feed(spark, folder))


def clean_demand_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Basic clean of the feed, written as CSV beside a report of the lines whose time does not parse."""
    return cleaning.run_clean_feed_basic(_feed(spark, folder), work_dir(spark, "clean_demand_basic"))


def clean_demand_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_feed_gap_filled(cleaning.clean_feed(_feed(spark, folder)))


def validate_demand_feed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validate_demand_feed(_feed(spark, folder))


def hourly_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.hourly_duplicate_count(_feed(spark, folder))


def duplicate_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.feed_duplicate_flags(_feed(spark, folder))


# --------------------------------------------------------------- outlook


def demand_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.demand_hotspots(_trips(spark, folder, ["PULocationID"]), tables.read_zones(spark, folder))


def zone_demand_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.decompose_demand(_zone_hourly(spark, folder))


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """September's trips per zone and hour, forecast a day ahead; model, forecasts and their errors are saved together."""
    path = work_dir(spark, "forecast_zone_demand")
    outlook.forecast_demand(checkpointed(_zone_hourly(spark, folder)), f"{path}/model").write.parquet(f"{path}/forecasts")
    forecasts = spark.read.parquet(f"{path}/forecasts")
    outlook.forecast_errors(forecasts).write.parquet(f"{path}/errors")
    return forecasts


def trip_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.trip_drift_report(_all_trips(spark, folder))


def zone_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows for demand models, written with the scaler and encoder that made them."""
    return modeling.zone_demand_features(_zone_hourly(spark, folder), tables.read_zones(spark, folder, ["LocationID", "Borough"]),
                                         work_dir(spark, "zone_demand_features"))


def compare_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """August's day-ahead forecasts of two tuned models; the better one is saved, with the errors of all settings."""
    return modeling.compare_demand_models(checkpointed(_zone_hourly(spark, folder)), work_dir(spark, "compare_demand_models"))


# --------------------------------------------------------------- repair


def repair_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """One repaired row per trip record, written as Parquet."""
    trips = tables.read_trips(spark, folder, repair.REPAIR_INPUT)
    return repair.repair_trips(trips, f"{work_dir(spark, 'repair_trip_records')}/trips")


def score_unusual_trips(spark: SparkSession, folder: str) -> DataFrame:
    return repair.score_unusual_trips(tables.read_trips(spark, folder, repair.SCORED_INPUT))


# ------------------------------------------------------------- rollups


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.period_demand(_hourly(spark, folder), "week")


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.period_demand(_hourly(spark, folder), "month")


def quarterly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.period_demand(_hourly(spark, folder), "quarter")


def zone_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.period_demand(_zone_hourly(spark, folder), "week", ["PULocationID"])


# ---------------------------------------------------------- distribution


def describe_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.describe_series(_hourly(spark, folder))


def demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.demand_quantiles(_hourly(spark, folder))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.iqr_fences(_hourly(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.box_summary(_hourly(spark, folder))


def zone_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.box_summary(_zone_hourly(spark, folder), ["PULocationID"])


def letter_values(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.letter_values(_hourly(spark, folder))


def density_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.density_estimate(_hourly(spark, folder))


# ---------------------------------------------------------- diagnostics


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trend_fit(_hourly(spark, folder))


def trend_predict(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trend_predict(_hourly(spark, folder))


def zone_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trend_fit(_zone_hourly(spark, folder), ["PULocationID"])


def rolling_demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rolling_demand(_hourly(spark, folder))


def zone_rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rolling_demand(_zone_hourly(spark, folder), ["PULocationID"])


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.adf(checkpointed(_hourly(spark, folder)))


def adf_test_fixed_lag(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.adf(_hourly(spark, folder), fixed_lag=2)


def stationarity_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.stationarity(checkpointed(_hourly(spark, folder)))


def zone_adf_test(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.adf(checkpointed(_zone_hourly(spark, folder)), ["PULocationID"])


def zone_stationarity_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone: the ADF test of hourly passenger demand and whether p < 0.05."""
    return analysis.stationarity(checkpointed(_zone_hourly(spark, folder)), by=["PULocationID"])


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.autocorrelation(_hourly(spark, folder))


def acf_bartlett(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.acf_bartlett(checkpointed(_hourly(spark, folder)))


def zone_acf_bartlett(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.acf_bartlett(checkpointed(_zone_hourly(spark, folder)), ["PULocationID"])


def hourly_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    """The numbers behind every chart and test of the hourly series, in one table."""
    return report.hourly_demand_report(_trips(spark, folder), f"{work_dir(spark, 'hourly_demand_report')}/report")


def series_start_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.series_start_calendar(_hourly(spark, folder))


def head_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.head_hours(_hourly(spark, folder))


def tail_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.tail_hours(_hourly(spark, folder))


# -------------------------------------------------------- trip profiles


def describe_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.describe_trips(_all_trips(spark, folder))


def describe_trips_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.describe_trips(_all_trips(spark, folder), approx=True)


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trip_duration(tables.read_trips(
        spark, folder, ["record_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"]))


def trip_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trip_duration_profile(tables.read_trips(
        spark, folder, ["record_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"]))


def trip_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trip_time_features(tables.read_trips(spark, folder, ["record_id", "tpep_pickup_datetime"]))


def forward_fill_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.forward_fill_trips(_trips(spark, folder))


def trip_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trip_table_shape(spark.read.parquet(tables.table_path(folder, "trip_records")))


def trip_column_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trip_column_info(spark.read.parquet(tables.table_path(folder, "trip_records")))


def null_count_by_column(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_count_by_column(spark.read.parquet(tables.table_path(folder, "trip_records")))


def null_histogram_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_histogram_columns(spark.read.parquet(tables.table_path(folder, "trip_records")))


def null_count_by_row(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_count_by_row(spark.read.parquet(tables.table_path(folder, "trip_records")))


def null_histogram_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_histogram_rows(spark.read.parquet(tables.table_path(folder, "trip_records")))


def null_mask_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_mask_trips(_all_trips(spark, folder))


def trip_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trip_duplicate_count(spark.read.parquet(tables.table_path(folder, "trip_records")))


def preview_trips_transposed(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.preview_trips_transposed(spark.read.parquet(tables.table_path(folder, "trip_records")))


# ------------------------------------------------------------ streaming


def stream_hourly_demand(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return streaming.stream_hourly_demand(spark, folder, state or work_dir(spark, "stream_hourly_demand"))


def stream_zone_hourly_demand(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    out = streaming.stream_hourly_demand(spark, folder, state or work_dir(spark, "stream_zone_hourly_demand"),
                                         by=["PULocationID"])
    return out.select("PULocationID", "tpep_pickup_datetime", "passenger_demand", "taxi_demand")


def stream_hourly_demand_late_drop(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return streaming.stream_hourly_demand_late_drop(spark, folder, state or work_dir(spark, "stream_hourly_demand_late_drop"))


JOBS = {name: fn for name, fn in list(globals().items())
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == __name__}
