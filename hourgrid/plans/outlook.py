"""Where demand is high, what is routine in it, what to expect next, and whether the trips have changed."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.functions.timefns import day_of_week, hour_of_day, trip_duration_minutes
from hourgrid.operators.stats import melt
from hourgrid.plans.ingest import (
    FILE, FILE_MONTH_START_SQL, NEVER, TS, ZONE_HOURLY_SERIES_CTE, file_hourly_counts, with_file_month,
)
from hourgrid.session import checkpointed

ZONE = "PULocationID"
WEEK = 168
DRIFT_MEASURES = ("passenger_count", "trip_distance", "trip_duration_min", "total_amount")
FORECAST_FEATURES = ("baseline", "weekly", "level", "same_hour", "week_ago")


def demand_hotspots(trips: DataFrame, zones: DataFrame, zone_rows_limit: int = 100_000) -> DataFrame:
    """Rank of every pickup zone within each weekday and hour of day, with its trips in total and per clock hour.

    Trips are reduced to hourly counts before anything else; the ranking sees
    one row per zone, weekday and hour. The zone lookup is broadcast up to
    ``zone_rows_limit`` rows and joined by a shuffle beyond.
    """
    slots = checkpointed(file_hourly_counts(trips, [ZONE]).groupBy(
        day_of_week(TS).cast("int").alias("dayofweek"), hour_of_day(TS).cast("int").alias("hour"), ZONE).agg(
        F.sum("taxi_demand").cast("bigint").alias("taxi_demand"), F.min(TS).alias("first"), F.max(TS).alias("last")))
    first, last = slots.agg(F.min("first"), F.max("last")).first()
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (first, last))
    # A weekday and hour recurs once a week, from its first occurrence in the span on.
    offset = F.pmod(F.col("dayofweek") * 24 + F.col("hour") - day_of_week(first) * 24 - hour_of_day(first), F.lit(WEEK))
    hours = F.floor((F.timestamp_diff("HOUR", first, last) - offset) / WEEK) + 1
    ranked = slots.withColumn("rank", F.rank().over(
        Window.partitionBy("dayofweek", "hour").orderBy(F.desc("taxi_demand"))))
    names = zones.select(F.col("LocationID").alias("_zone"), "Borough", "Zone")
    if names.count() <= zone_rows_limit:
        names = F.broadcast(names)
    return ranked.join(names, F.col(ZONE).cast("bigint") == F.col("_zone"), "left").select(
        "dayofweek", "hour", ZONE, "Borough", "Zone", "taxi_demand",
        (F.col("taxi_demand") / hours).alias("mean_taxi_demand"), "rank")


def _with_running_sum(hourly: DataFrame, by: str) -> DataFrame:
    """Add ``_sum``: the trips of a series up to and including each hour."""
    upto = Window.partitionBy(by).orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("_sum", F.sum("taxi_demand").over(upto))


def decompose_demand(hourly: DataFrame, by: str = ZONE) -> DataFrame:
    """Hourly trips of each series as trend (centred weekly mean), weekly season and remainder.

    The season is the mean distance from the trend at each hour of the week,
    centred on zero. A series with less than a week of trend has neither season
    nor remainder. ``hourly`` is gap-free, so a row is an hour.
    """
    y = F.col("taxi_demand")
    around = Window.partitionBy(by).orderBy(TS)
    half = WEEK // 2
    # A difference of running sums; a frame of a week would be summed again for every hour.
    total = F.lead("_sum", half).over(around) - F.coalesce(F.lag("_sum", half + 1).over(around), F.lit(0))
    ends = F.lag(y, half).over(around) + F.lead(y, half).over(around)  # null unless all hours are there
    slot = day_of_week(TS) * 24 + hour_of_day(TS)
    same_slot, series = Window.partitionBy(by, "_slot"), Window.partitionBy(by)
    found = _with_running_sum(hourly, by).select(by, TS, y, ((total - ends / 2) / WEEK).alias("trend"), slot.alias("_slot"))
    found = found.withColumns({"_usual": F.avg(y - F.col("trend")).over(same_slot),
                               "_rows": F.count(F.lit(1)).over(same_slot)})
    # Each hour of the week counts once, however many rows it has.
    centred = F.col("_usual") - F.sum(F.col("_usual") / F.col("_rows")).over(series) / WEEK
    found = found.withColumn("seasonal", F.when(F.count("trend").over(series) >= WEEK, centred))
    found = found.withColumn("remainder", y - F.col("trend") - F.col("seasonal"))
    return found.select(by, TS, "taxi_demand", "trend", *(
        F.when(F.abs(c) < 1e-9, 0.0).otherwise(F.col(c)).alias(c) for c in ("seasonal", "remainder")))


def forecast_features(hourly: DataFrame, known_until: Column) -> DataFrame:
    """What is known of each hour a day ahead: usual demand until ``known_until``, and demand a day to eight days before."""
    y = F.when(F.col(TS) < known_until, F.col("taxi_demand"))
    hour, day = hour_of_day(TS), day_of_week(TS)
    past = Window.partitionBy(ZONE).orderBy(TS)
    days = [F.lag("taxi_demand", 24 * d).over(past) for d in range(1, 8)]
    found = _with_running_sum(hourly, ZONE).select(
        ZONE, TS, "taxi_demand",
        F.coalesce(F.avg(y).over(Window.partitionBy(ZONE, hour)), F.lit(0.0)).alias("baseline"),
        F.avg(y).over(Window.partitionBy(ZONE, hour, day)).alias("weekly"),
        ((F.lag("_sum", 24).over(past) - F.lag("_sum", 24 + WEEK).over(past)) / WEEK).alias("level"),
        (sum(days[1:], days[0]) / 7).alias("same_hour"), days[-1].cast("double").alias("week_ago"))
    return found.withColumns({c: F.coalesce(c, "baseline") for c in FORECAST_FEATURES[1:]})


def forecast_demand(hourly: DataFrame, model_path: str, start: str = "2025-09-01", fit_days: int = 31) -> DataFrame:
    """Forecast every zone's hourly trips from ``start`` on, one day ahead, with ``baseline`` for comparison.

    A linear model weighs usual demand (by hour of day, and by hour of week)
    against that of the days before. Its weights are fitted on the last
    ``fit_days`` before ``start``, where usual demand comes from the time before
    them, as it will in the forecast. Weights and usual demand are saved under
    ``model_path``. Without any hours to fit on, the forecast is the baseline,
    which is the zone's mean at that hour of day before ``start``.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    fit_from = F.timestamp_add("DAY", F.lit(-fit_days), begin)
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    rows = forecast_features(hourly, fit_from).where((F.col(TS) >= fit_from) & (F.col(TS) < begin))
    rows = checkpointed(rows)
    ahead = forecast_features(hourly, begin).where(F.col(TS) >= begin)
    usual = hourly.where(F.col(TS) < begin).groupBy(ZONE, day_of_week(TS).alias("dayofweek"), hour_of_day(TS).alias("hour"))
    usual.agg(F.avg("taxi_demand").alias("taxi_demand"), F.count(F.lit(1)).alias("hours")).write.parquet(f"{model_path}/usual")
    if rows.isEmpty():
        return ahead.select(ZONE, TS, "taxi_demand", "baseline", F.col("baseline").alias("prediction"))
    model = LinearRegression(labelCol="taxi_demand", regParam=1e-3).fit(assembler.transform(rows))
    model.save(f"{model_path}/weights")
    forecast = sum((F.col(c) * float(w) for c, w in zip(FORECAST_FEATURES, model.coefficients, strict=True)),
                   F.lit(float(model.intercept)))
    return ahead.select(ZONE, TS, "taxi_demand", "baseline", F.greatest(forecast, F.lit(0.0)).alias("prediction"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: ``rmse`` and ``r2`` of the predictions, and ``baseline_rmse``."""
    y = F.col("taxi_demand")
    squares = F.avg((y - F.col("prediction")) ** 2)
    return forecasts.agg(F.sqrt(squares).alias("rmse"), (1 - squares / F.nullif(F.var_pop(y), F.lit(0.0))).alias("r2"),
                         F.sqrt(F.avg((y - F.col("baseline")) ** 2)).alias("baseline_rmse"))


def trip_drift_report(trips: DataFrame) -> DataFrame:
    """Per file month and measure: values, share of nulls, and the largest gap to the earliest month's distribution.

    The gap is the Kolmogorov-Smirnov distance. Trips are reduced to counts per
    month and value first; values are then range-partitioned and summed up within
    partitions, and a small table carries the totals of the partitions before.
    """
    columns = trips.select(FILE, "passenger_count", "trip_distance", "total_amount",
                           trip_duration_minutes(TS, "tpep_dropoff_datetime").alias("trip_duration_min"))
    dated = with_file_month(columns, strict=False).where(F.col("_month_start") < F.lit(NEVER).cast("timestamp_ntz"))
    dated = dated.withColumn("file_month", F.to_date("_month_start"))
    values = melt(dated, DRIFT_MEASURES, ["file_month"]).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    counts = checkpointed(values.groupBy("file_month", "measure", "value").agg(F.count(F.lit(1)).alias("n")))

    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    months = counts.groupBy("file_month", "measure").agg(known.cast("bigint").alias("count"),
                                                         (1 - known / F.sum("n")).alias("null_share"))
    names = sorted(r[0] for r in counts.select("file_month").distinct().collect())  # a few per year
    sums = [F.sum(F.when(F.col("file_month") == F.lit(m), F.col("n")).otherwise(0)).alias(f"m{i}") for i, m in enumerate(names)]
    if not names:
        return months.withColumn("drift", F.lit(None).cast("double"))
    by_value = counts.where("value is not null").groupBy("measure", "value").agg(*sums)
    ranged = checkpointed(by_value.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    each = [f"m{i}" for i in range(len(names))]
    totals = ranged.groupBy("measure", "part").agg(*(F.sum(m).alias(m) for m in each))
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("measure", "part", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"before_{m}") for m in each),
                            *(F.sum(m).over(Window.partitionBy("measure")).alias(f"all_{m}") for m in each))
    upto = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.select("measure", "part", *(F.sum(m).over(upto).alias(m) for m in each))
    # One row per partition and measure, so small enough to broadcast.
    placed = running.join(F.broadcast(offsets), ["measure", "part"])

    def share(m: str) -> Column:
        return (F.col(m) + F.col(f"before_{m}")) / F.nullif(F.col(f"all_{m}"), F.lit(0))

    gaps = placed.groupBy("measure").agg(*(F.max(F.abs(share(m) - share("m0"))).alias(m) for m in each))
    drift = gaps.select("measure", F.explode(F.array(*(
        F.struct(F.lit(name).alias("file_month"), F.col(m).alias("drift")) for name, m in zip(names, each, strict=True)))).alias("g"))
    return months.join(drift.select("measure", "g.*"), ["file_month", "measure"], "left").select(
        "file_month", "measure", "count", "null_share", "drift")


# Trips and rank of each pickup zone by weekday and hour of day.
ZONE_HOTSPOTS_SQL = f"""
WITH kept AS (
  SELECT PULocationID, tpep_pickup_datetime AS t FROM trip_records WHERE tpep_pickup_datetime >= {FILE_MONTH_START_SQL}
),
clock AS (
  SELECT isodow(h) - 1 AS d, hour(h) AS hr, COUNT(*) AS hours
  FROM (SELECT unnest(generate_series(date_trunc('hour', min(t)), date_trunc('hour', max(t)), INTERVAL 1 HOUR)) AS h FROM kept)
  GROUP BY 1, 2
),
slots AS (SELECT isodow(t) - 1 AS d, hour(t) AS hr, PULocationID, COUNT(*) AS n FROM kept GROUP BY 1, 2, 3)
SELECT CAST(s.d AS INT) AS dayofweek, CAST(s.hr AS INT) AS hour, s.PULocationID, z.Borough, z.Zone, s.n AS taxi_demand,
       s.n / c.hours AS mean_taxi_demand, CAST(rank() OVER (PARTITION BY s.d, s.hr ORDER BY s.n DESC) AS INT) AS rank
FROM slots s JOIN clock c USING (d, hr) LEFT JOIN taxi_zones z ON z.LocationID = s.PULocationID
"""

# Trend, weekly season and remainder of each zone's hourly trips.
ZONE_DECOMPOSITION_SQL = f"""
WITH {ZONE_HOURLY_SERIES_CTE},
trended AS (
  SELECT PULocationID AS z, tpep_pickup_datetime AS t, taxi_demand AS y,
         isodow(tpep_pickup_datetime) * 24 + hour(tpep_pickup_datetime) AS slot,
         (SUM(taxi_demand) OVER (w ROWS BETWEEN 84 PRECEDING AND 84 FOLLOWING)
          - (lag(taxi_demand, 84) OVER w + lead(taxi_demand, 84) OVER w) / 2.0) / 168 AS trend
  FROM zone_hourly WINDOW w AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)
),
usual AS (SELECT z, slot, AVG(y - trend) AS m, COUNT(trend) AS n FROM trended GROUP BY 1, 2),
middle AS (SELECT z, AVG(m) AS m FROM usual GROUP BY z HAVING SUM(n) >= 168),
parts AS (
  SELECT t.*, u.m - c.m AS s, y - trend - (u.m - c.m) AS r
  FROM trended t LEFT JOIN usual u ON u.z IS NOT DISTINCT FROM t.z AND u.slot = t.slot
  LEFT JOIN middle c ON c.z IS NOT DISTINCT FROM t.z
)
SELECT z AS PULocationID, t AS tpep_pickup_datetime, y AS taxi_demand, trend,
       CASE WHEN abs(s) < 1e-9 THEN 0 ELSE s END AS seasonal, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS remainder
FROM parts
"""

# Distance of each file month's values from the earliest month's.
TRIP_DRIFT_SQL = f"""
WITH dated AS (
  SELECT CAST({FILE_MONTH_START_SQL} AS DATE) AS file_month, passenger_count, trip_distance, total_amount,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration_min
  FROM trip_records WHERE source_file IS NOT NULL
),
cells AS (
  SELECT file_month, m.measure, CASE WHEN isnan(m.v) THEN NULL ELSE m.v END AS v
  FROM dated, unnest([
    {{'measure': 'passenger_count', 'v': CAST(passenger_count AS DOUBLE)}}, {{'measure': 'trip_distance', 'v': trip_distance}},
    {{'measure': 'trip_duration_min', 'v': trip_duration_min}}, {{'measure': 'total_amount', 'v': total_amount}}]) AS u(m)
),
months AS (
  SELECT file_month, measure, COUNT(v) AS n, 1 - COUNT(v) / COUNT(*) AS null_share FROM cells GROUP BY 1, 2
),
counted AS (SELECT file_month, measure, v, COUNT(*) AS c FROM cells WHERE v IS NOT NULL GROUP BY 1, 2, 3),
points AS (
  SELECT m.file_month, m.measure, p.v, coalesce(a.c, 0) AS a, coalesce(b.c, 0) AS b
  FROM months m JOIN (SELECT DISTINCT measure, v FROM counted) p USING (measure)
  LEFT JOIN counted a ON a.file_month = m.file_month AND a.measure = m.measure AND a.v = p.v
  LEFT JOIN counted b ON b.file_month = (SELECT min(file_month) FROM months) AND b.measure = m.measure AND b.v = p.v
),
shares AS (
  SELECT file_month, measure, SUM(a) OVER w / nullif(SUM(a) OVER g, 0) AS a, SUM(b) OVER w / nullif(SUM(b) OVER g, 0) AS b
  FROM points WINDOW w AS (PARTITION BY file_month, measure ORDER BY v), g AS (PARTITION BY file_month, measure)
)
SELECT m.file_month, m.measure, m.n AS count, m.null_share, d.drift
FROM months m LEFT JOIN (SELECT file_month, measure, MAX(abs(a - b)) AS drift FROM shares GROUP BY 1, 2) d USING (file_month, measure)
"""
