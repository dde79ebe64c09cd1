"""Demand models: the table they learn from, and a comparison of tree ensembles."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.functions.timefns import day_of_month, day_of_week, hour_of_day, month_of_year
from hourgrid.plans.ingest import TS, ZONE_HOURLY_SERIES_CTE
from hourgrid.plans.outlook import FORECAST_FEATURES, ZONE, forecast_errors, forecast_features
from hourgrid.session import checkpointed
from hourgrid.sources.sinks import write_parquet

LAGS = {"lag_24h": 24, "lag_168h": 168}
FEATURE_COLUMNS = (ZONE, TS, "dataset", "taxi_demand", "hour", "day", "month", "dayofweek", *LAGS, "borough_code")


def with_past_demand(hourly: DataFrame) -> DataFrame:
    """Zone series with the demand of a day and a week before each hour; series are gap-free, so a row is an hour."""
    past = Window.partitionBy(ZONE).orderBy(TS)
    return hourly.select(ZONE, TS, "taxi_demand", *(F.lag("taxi_demand", n).over(past).cast("double").alias(c) for c, n in LAGS.items()))


def fit_scaler(train: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each lag, as one row per ``feature``."""
    return train.unpivot([], list(LAGS), "feature", "value").groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def fit_encoder(zones: DataFrame) -> DataFrame:
    """Code of every zone: the place of its borough among all boroughs in code point order."""
    codes = zones.select("Borough").distinct().select("Borough", (F.row_number().over(Window.orderBy("Borough")) - 1).alias("borough_code"))
    return zones.join(codes, "Borough").groupBy(F.col("LocationID").alias("zone")).agg(F.min("borough_code").alias("borough_code"))


def prepare_features(past: DataFrame, scaler: DataFrame, encoder: DataFrame, split: str, zone_rows_limit: int = 100_000) -> DataFrame:
    """Features of ``with_past_demand`` rows by a saved scaler and encoder; rows before ``split`` are for training.

    The encoder is broadcast up to ``zone_rows_limit`` rows and joined by a shuffle beyond.
    """
    scale = {r["feature"]: (r["mean"], r["std"] or 1.0) for r in scaler.collect()}  # a row per lag

    def scaled(c: str) -> Column:
        mean, std = scale.get(c, (None, 1.0))
        value = (F.col(c) - F.lit(mean).cast("double")) / F.lit(std)
        return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)

    codes = F.broadcast(encoder) if encoder.count() <= zone_rows_limit else encoder
    calendar = {"hour": hour_of_day(TS), "day": day_of_month(TS), "month": month_of_year(TS), "dayofweek": day_of_week(TS)}
    return past.join(codes, F.col(ZONE).cast("bigint") == F.col("zone"), "left").select(
        ZONE, TS, F.when(F.col(TS) < F.lit(split).cast("timestamp_ntz"), "train").otherwise("test").alias("dataset"), "taxi_demand",
        *(part.cast("int").alias(c) for c, part in calendar.items()), *(scaled(c).alias(c) for c in LAGS),
        F.coalesce("borough_code", F.lit(-1)).alias("borough_code"))


def zone_demand_features(hourly: DataFrame, zones: DataFrame, out_dir: str, split: str = "2025-09-01") -> DataFrame:
    """Write ``train`` and ``test`` features, and the ``scaler`` and ``encoder`` behind them, to ``out_dir``; return both sets.

    Means and deviations come from the training rows alone.
    """
    spark, past = hourly.sparkSession, checkpointed(with_past_demand(hourly))
    write_parquet(fit_scaler(past.where(F.col(TS) < F.lit(split).cast("timestamp_ntz"))), f"{out_dir}/scaler")
    write_parquet(fit_encoder(zones), f"{out_dir}/encoder")
    features = prepare_features(past, spark.read.parquet(f"{out_dir}/scaler"), spark.read.parquet(f"{out_dir}/encoder"), split)
    paths = [write_parquet(features.where(F.col("dataset") == part), f"{out_dir}/{part}") for part in ("train", "test")]
    return spark.read.schema(features.schema).parquet(*paths)


def candidate_models() -> dict[str, list[Estimator]]:
    """Models in order of preference, each in the settings to try; leaves are large, as most hours of most zones see few trips."""
    shared = {"labelCol": "unusual", "subsamplingRate": 0.5, "seed": 1}
    return {
        "random_forest": [RandomForestRegressor(numTrees=20, maxDepth=depth, minInstancesPerNode=rows, **shared)
                          for depth, rows in ((4, 2000), (7, 500))],
        "gradient_boosting": [GBTRegressor(maxIter=trees, maxDepth=3, stepSize=0.2, minInstancesPerNode=rows, **shared)
                              for trees, rows in ((6, 2000), (12, 500))],
    }


def _forecast(model: Model | None, rows: DataFrame) -> DataFrame:
    """Forecasts: usual demand (``baseline``) and what the model expects beyond it; without a model the baseline."""
    if model is None:
        return rows.withColumn("prediction", F.col("baseline"))
    expected = model.transform(rows).withColumnRenamed("prediction", "_beyond")
    return expected.withColumn("prediction", F.greatest(F.col("baseline") + F.col("_beyond"), F.lit(0.0)))


def _settings(estimator: Estimator) -> str:
    names = ("numTrees", "maxIter", "maxDepth", "minInstancesPerNode")
    return ", ".join(f"{n}={estimator.getOrDefault(n)}" for n in names if estimator.hasParam(n))


def compare_demand_models(hourly: DataFrame, out_dir: str, start: str = "2025-08-01", end: str = "2025-09-01",
                          fit_days: int = 31, tune_days: int = 7) -> DataFrame:
    """Forecast every zone's trips from ``start`` to ``end`` a day ahead with several models, and mark the best one.

    Models learn how demand departs from the zone's mean at that hour of day,
    from the last ``fit_days`` before ``start``; the last ``tune_days`` of them
    choose each model's settings. Nothing later than a day before an hour enters
    its forecast. ``out_dir`` receives the ``forecasts``, the errors of all
    settings (``trials``) and of the forecasts (``errors``), and the chosen
    ``model``. Without any hours to learn from, forecasts are the baseline.
    """
    spark, begin = hourly.sparkSession, F.lit(start).cast("timestamp_ntz")
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")

    def rows_between(low: Column, high: Column) -> DataFrame:
        rows = forecast_features(hourly, low).where((F.col(TS) >= low) & (F.col(TS) < high))
        return checkpointed(assembler.transform(rows.withColumn("unusual", F.col("taxi_demand") - F.col("baseline"))))

    known = rows_between(F.timestamp_add("DAY", F.lit(-fit_days), begin), begin)
    last_days = F.col(TS) >= F.timestamp_add("DAY", F.lit(-tune_days), begin)
    learnt, held_back = known.where(~last_days), known.where(last_days)
    ahead = rows_between(begin, F.lit(end).cast("timestamp_ntz"))
    can_tune, trials, models, errors = not (learnt.isEmpty() or held_back.isEmpty()), [], {}, []
    for name, settings in candidate_models().items():
        best = settings[0]
        if can_tune:
            tried = [forecast_errors(_forecast(s.fit(learnt), held_back)).first() for s in settings]
            trials += [(name, _settings(s), e["rmse"], e["r2"]) for s, e in zip(settings, tried, strict=True)]
            best = min(zip(tried, settings, strict=True), key=lambda t: t[0]["rmse"])[1]
        models[name] = None if known.isEmpty() else best.fit(known)
        e = forecast_errors(_forecast(models[name], ahead)).first()
        errors.append((name, e["rmse"], e["r2"], e["baseline_rmse"]))
    chosen = min(errors, key=lambda e: e[1] or 0.0)[0]
    if models[chosen] is not None:
        models[chosen].write().save(f"{out_dir}/model")
    write_parquet(spark.createDataFrame(trials, "model string, settings string, rmse double, r2 double"), f"{out_dir}/trials")
    write_parquet(spark.createDataFrame(errors, "model string, rmse double, r2 double, baseline_rmse double"), f"{out_dir}/errors")
    columns = (ZONE, TS, "taxi_demand", "baseline", "prediction")
    parts = [_forecast(model, ahead).select(F.lit(name).alias("model"), *columns, F.lit(name == chosen).alias("chosen"))
             for name, model in models.items()]
    forecasts = parts[0]
    for part in parts[1:]:
        forecasts = forecasts.unionByName(part)
    return spark.read.schema(forecasts.schema).parquet(write_parquet(forecasts, f"{out_dir}/forecasts"))


# ----------------------------------------------------------------------
# The modelling table stated in DuckDB SQL (tables as views named after them), for tests.

ZONE_FEATURES_SQL = f"""
WITH {ZONE_HOURLY_SERIES_CTE},
past AS (
  SELECT PULocationID, tpep_pickup_datetime AS t, taxi_demand, tpep_pickup_datetime < TIMESTAMP '2025-09-01' AS train,
         lag(taxi_demand, 24) OVER w AS a, lag(taxi_demand, 168) OVER w AS b
  FROM zone_hourly WINDOW w AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)
),
scale AS (
  SELECT avg(a) AS ma, coalesce(nullif(stddev_pop(a), 0), 1) AS sa, avg(b) AS mb, coalesce(nullif(stddev_pop(b), 0), 1) AS sb
  FROM past WHERE train
),
boroughs AS (SELECT Borough, row_number() OVER (ORDER BY Borough) - 1 AS code FROM (SELECT DISTINCT Borough FROM taxi_zones)),
codes AS (SELECT LocationID, code FROM taxi_zones JOIN boroughs USING (Borough)),
scaled AS (SELECT past.*, (a - ma) / sa AS sa_, (b - mb) / sb AS sb_ FROM past, scale)
SELECT PULocationID, t AS tpep_pickup_datetime, CASE WHEN train THEN 'train' ELSE 'test' END AS dataset, taxi_demand,
       hour(t)::INT AS hour, day(t)::INT AS day, month(t)::INT AS month, (isodow(t) - 1)::INT AS dayofweek,
       CASE WHEN abs(sa_) < 1e-9 THEN 0 ELSE sa_ END AS lag_24h, CASE WHEN abs(sb_) < 1e-9 THEN 0 ELSE sb_ END AS lag_168h,
       coalesce(code, -1)::INT AS borough_code
FROM scaled LEFT JOIN codes ON LocationID = PULocationID
"""
