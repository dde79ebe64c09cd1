"""Analysis of hourly demand series: calendar rollups, distribution and diagnostics.

Every function takes an hourly series (one global series, or one per
``by`` key such as the pickup zone) and returns a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.functions.timefns import day_of_week, day_of_year, hour_of_day
from hourgrid.operators import diagnostics as diag
from hourgrid.operators import stats
from hourgrid.operators.grid import rollup_period
from hourgrid.operators.rows import head_rows, tail_rows
from hourgrid.plans.ingest import HOURLY_SERIES_CTE, MEASURES, TS, ZONE_HOURLY_SERIES_CTE

ROLLUP_FILL = {"passenger_demand": 0, "taxi_demand": 0, "taxi_trips": 0}


def period_demand(hourly: DataFrame, period: str, by: Sequence[str] = ()) -> DataFrame:
    """Hourly demand rolled up to ``week``, ``month`` or ``quarter``, empty periods as 0.

    ``taxi_demand`` counts hourly rows (hours), ``taxi_trips`` sums trips.
    """
    aggs = {"passenger_demand": F.sum("passenger_demand").cast("bigint"),
            "taxi_demand": F.count(F.lit(1)).cast("bigint"),
            "taxi_trips": F.sum("taxi_demand").cast("bigint")}
    out = rollup_period(hourly, TS, period, aggs, ROLLUP_FILL, by)
    return out.select(*by, TS, "passenger_demand", "taxi_demand", "taxi_trips")


def describe_series(hourly: DataFrame) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of both measures."""
    return stats.describe(hourly, list(MEASURES))


def demand_quantiles(hourly: DataFrame, levels: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    return stats.quantiles(hourly, list(MEASURES), levels)


def iqr_fences(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stats.iqr_fences(hourly, list(MEASURES), by)


def box_summary(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stats.box_summary(hourly, list(MEASURES), by)


def letter_values(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stats.letter_values(hourly, list(MEASURES), by)


def density_estimate(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stats.density_estimate(hourly, list(MEASURES), 100, by)


def trend_fit(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of passenger demand on hour of day."""
    return diag.trend_fit(hourly, "passenger_demand", hour_of_day(TS), by)


def trend_predict(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each hour with its hour of day, passenger demand and fitted trend."""
    fit = trend_fit(hourly, by)
    out = diag.trend_predict(hourly.withColumn("hour", hour_of_day(TS).cast("int")), fit, "hour", by)
    return out.select(*by, TS, "hour", "passenger_demand", "trend")


def rolling_demand(hourly: DataFrame, by: Sequence[str] = (), window: int = 24) -> DataFrame:
    out = diag.rolling_stats(hourly, "passenger_demand", [TS], by, window)
    return out.select(*by, TS, "passenger_demand", "rolling_mean", "rolling_std")


def adf(hourly: DataFrame, by: Sequence[str] = (), fixed_lag: int | None = None,
        dense_hours: bool = True) -> DataFrame:
    """ADF test of passenger demand per series.

    Series are gap-free hourly grids here, so positions are hours since the
    series start (``dense_hours``); pass False for series with gaps.
    """
    return diag.adf_test(hourly, "passenger_demand", [TS], by, fixed_lag, dense_hours=dense_hours)


def stationarity(hourly: DataFrame, alpha: float = 0.05, by: Sequence[str] = (),
                 dense_hours: bool = True) -> DataFrame:
    return diag.stationarity_verdict(adf(hourly, by, dense_hours=dense_hours), alpha)


def autocorrelation(hourly: DataFrame, dense_hours: bool = True) -> DataFrame:
    """Autocorrelation of passenger demand at every lag 1..n, with flat 95% and 99% bands."""
    acf = diag.autocorrelation(hourly, "passenger_demand", [TS], min_lag=1, dense_hours=dense_hours)
    n = F.col("_n").cast("double")
    return acf.select("lag", "r", (F.lit(diag.NORMAL_95) / F.sqrt(n)).alias("band95"),
                      (F.lit(diag.NORMAL_99) / F.sqrt(n)).alias("band99"))


def acf_bartlett(hourly: DataFrame, by: Sequence[str] = (), dense_hours: bool = True) -> DataFrame:
    """Short-lag autocorrelation of both measures with Bartlett bands."""
    long = stats.melt(hourly, list(MEASURES), [*by, TS])
    out = diag.acf_bartlett(long, "value", [TS], [*by, "measure"], dense_hours=dense_hours)
    return out.select(*by, "measure", "lag", "r", "band")


def series_start_calendar(hourly: DataFrame) -> DataFrame:
    """The first hour of the series with its weekday (Monday 0) and day of year."""
    first = hourly.agg(F.min(TS).alias("first_hour"))
    return first.select("first_hour", day_of_week("first_hour").cast("int").alias("dayofweek"),
                        day_of_year("first_hour").cast("int").alias("dayofyear"))


def head_hours(hourly: DataFrame, n: int = 5) -> DataFrame:
    return head_rows(hourly, [TS], n)


def tail_hours(hourly: DataFrame, n: int = 5) -> DataFrame:
    return tail_rows(hourly, [TS], n)


# ----------------------------------------------------------------------
# The same results stated in DuckDB SQL (tables as views named after them), for tests.

# Period labels of an hourly time t, at midnight of the period's last day.
_PERIOD_LABEL_SQL = {
    "week": "CAST(CAST({t} AS DATE) + CAST(7 - isodow({t}) AS INTEGER) AS TIMESTAMP)",
    "month": "CAST(last_day({t}) AS TIMESTAMP)",
    "quarter": "CAST(last_day(date_trunc('quarter', {t}) + INTERVAL 2 MONTH) AS TIMESTAMP)",
}
# Every label from lo to hi.
_PERIOD_SPINE_SQL = {
    "week": "generate_series(lo, hi, INTERVAL 7 DAY)",
    "month": "generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)",
    "quarter": "generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 3 MONTH)",
}
_SPINE_LABEL_SQL = {"week": "{s}", "month": "CAST(last_day({s}) AS TIMESTAMP)",
                    "quarter": "CAST(last_day({s}) AS TIMESTAMP)"}


def _period_rollup_sql(period: str, source_cte: str, source: str, key: str | None) -> str:
    k = f"{key}, " if key else ""
    kj = f"g.{key} = c.{key} AND " if key else ""
    kg = "GROUP BY 1" if key else ""
    label = _PERIOD_LABEL_SQL[period].format(t="tpep_pickup_datetime")
    spine_label = _SPINE_LABEL_SQL[period].format(s="g.s")
    return f"""
WITH {source_cte},
pc AS (
  SELECT {k}{label} AS lbl, SUM(passenger_demand) AS p, COUNT(*) AS hrs, SUM(taxi_demand) AS trips
  FROM {source} GROUP BY {"1, 2" if key else "1"}
),
pb AS (SELECT {k}min(lbl) AS lo, max(lbl) AS hi FROM pc {kg}),
pg AS (SELECT {k}unnest({_PERIOD_SPINE_SQL[period]}) AS s FROM pb)
SELECT {"g." + key + ", " if key else ""}{spine_label} AS tpep_pickup_datetime,
       CAST(coalesce(c.p, 0) AS BIGINT) AS passenger_demand, CAST(coalesce(c.hrs, 0) AS BIGINT) AS taxi_demand,
       CAST(coalesce(c.trips, 0) AS BIGINT) AS taxi_trips
FROM pg g LEFT JOIN pc c ON {kj}c.lbl = {spine_label}
"""


WEEKLY_DEMAND_SQL = _period_rollup_sql("week", HOURLY_SERIES_CTE, "hourly", None)
MONTHLY_DEMAND_SQL = _period_rollup_sql("month", HOURLY_SERIES_CTE, "hourly", None)
QUARTERLY_DEMAND_SQL = _period_rollup_sql("quarter", HOURLY_SERIES_CTE, "hourly", None)
ZONE_WEEKLY_DEMAND_SQL = _period_rollup_sql("week", ZONE_HOURLY_SERIES_CTE, "zone_hourly", "PULocationID")

# Both measures of an hourly CTE as (measure, value) rows.
_MELT_SQL = """
SELECT {k}'passenger_demand' AS measure, CAST(passenger_demand AS DOUBLE) AS value FROM {src}
UNION ALL SELECT {k}'taxi_demand', CAST(taxi_demand AS DOUBLE) FROM {src}"""

HOURLY_SUMMARY_SQL = f"""
WITH {HOURLY_SERIES_CTE}, m AS ({_MELT_SQL.format(k="", src="hourly")})
SELECT measure AS "column", CAST(COUNT(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM m GROUP BY measure
"""

HOURLY_QUANTILES_SQL = f"""
WITH {HOURLY_SERIES_CTE}, m AS ({_MELT_SQL.format(k="", src="hourly")})
SELECT measure, 0.25 AS level, quantile_cont(value, 0.25) AS value FROM m GROUP BY measure
UNION ALL SELECT measure, 0.5, quantile_cont(value, 0.5) FROM m GROUP BY measure
UNION ALL SELECT measure, 0.75, quantile_cont(value, 0.75) FROM m GROUP BY measure
"""

HOURLY_IQR_FENCES_SQL = f"""
WITH {HOURLY_SERIES_CTE}, m AS ({_MELT_SQL.format(k="", src="hourly")}),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM m GROUP BY measure)
SELECT measure, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""


def _box_sql(source_cte: str, source: str, key: str | None) -> str:
    k = f"{key}, " if key else ""
    join = f"USING ({key}, measure)" if key else "USING (measure)"
    return f"""
WITH {source_cte}, m AS ({_MELT_SQL.format(k=k, src=source)}),
q AS (SELECT {k}measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM m GROUP BY {k}measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT {k}measure, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(lower) AS lower, any_value(upper) AS upper,
       min(CASE WHEN value BETWEEN lower AND upper THEN value END) AS lower_whisker,
       max(CASE WHEN value BETWEEN lower AND upper THEN value END) AS upper_whisker,
       CAST(count_if(NOT (value BETWEEN lower AND upper)) AS BIGINT) AS outliers
FROM m JOIN f {join} GROUP BY {k}measure
"""


HOURLY_BOX_SUMMARY_SQL = _box_sql(HOURLY_SERIES_CTE, "hourly", None)
ZONE_BOX_SUMMARY_SQL = _box_sql(ZONE_HOURLY_SERIES_CTE, "zone_hourly", "PULocationID")

HOURLY_LETTER_VALUES_SQL = f"""
WITH {HOURLY_SERIES_CTE}, m AS ({_MELT_SQL.format(k="", src="hourly")}),
s AS (SELECT measure, list_sort(list(value)) AS xs, COUNT(*) AS n FROM m GROUP BY measure),
lv AS (SELECT measure, xs, n, unnest(generate_series(1, greatest(CAST(floor(log2(n)) AS BIGINT) - 3, 1))) AS i FROM s),
pos AS (SELECT measure, xs, n, i, pow(2.0, -(i + 1)) AS pl FROM lv),
h AS (SELECT *, pl * (n - 1) AS hl, (1 - pl) * (n - 1) AS hh FROM pos)
SELECT measure, CAST(i AS INTEGER) AS level, pl AS p_low, 1 - pl AS p_high,
       xs[CAST(floor(hl) AS BIGINT) + 1] + (hl - floor(hl)) *
         (xs[least(CAST(floor(hl) AS BIGINT) + 2, n)] - xs[CAST(floor(hl) AS BIGINT) + 1]) AS lower,
       xs[CAST(floor(hh) AS BIGINT) + 1] + (hh - floor(hh)) *
         (xs[least(CAST(floor(hh) AS BIGINT) + 2, n)] - xs[CAST(floor(hh) AS BIGINT) + 1]) AS upper
FROM h
"""

HOURLY_DENSITY_SQL = f"""
WITH {HOURLY_SERIES_CTE}, m AS ({_MELT_SQL.format(k="", src="hourly")}),
st AS (
  SELECT measure, COUNT(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi FROM m
  GROUP BY measure HAVING COUNT(*) >= 2 AND stddev_samp(value) > 0
),
bw AS (SELECT *, s * pow(n, -0.2) AS b FROM st),
grid AS (SELECT measure, n, b, unnest(generate_series(0, 99)) AS point, lo, hi FROM bw),
gx AS (SELECT *, (lo - 2 * b) + point * (hi - lo + 4 * b) / 99 AS x FROM grid)
SELECT g.measure, CAST(g.point AS INTEGER) AS point, g.x,
       SUM(exp(-((g.x - m.value) * (g.x - m.value)) / (2 * g.b * g.b))) / (g.n * g.b * sqrt(2 * pi())) AS density
FROM gx g JOIN m USING (measure) GROUP BY g.measure, g.point, g.x, g.n, g.b
"""

HOURLY_TREND_FIT_SQL = f"""
WITH {HOURLY_SERIES_CTE}
SELECT regr_slope(passenger_demand, hour(tpep_pickup_datetime)) AS slope,
       regr_intercept(passenger_demand, hour(tpep_pickup_datetime)) AS intercept, CAST(COUNT(*) AS BIGINT) AS n
FROM hourly
"""

ZONE_TREND_FIT_SQL = f"""
WITH {ZONE_HOURLY_SERIES_CTE}
SELECT PULocationID,
       CASE WHEN var_pop(hour(tpep_pickup_datetime)) > 0
            THEN regr_slope(passenger_demand, hour(tpep_pickup_datetime)) END AS slope,
       CASE WHEN var_pop(hour(tpep_pickup_datetime)) > 0
            THEN regr_intercept(passenger_demand, hour(tpep_pickup_datetime)) END AS intercept,
       CAST(COUNT(*) AS BIGINT) AS n
FROM zone_hourly GROUP BY PULocationID
"""

HOURLY_TREND_PREDICT_SQL = f"""
WITH {HOURLY_SERIES_CTE},
fit AS (SELECT regr_slope(passenger_demand, hour(tpep_pickup_datetime)) AS slope,
               regr_intercept(passenger_demand, hour(tpep_pickup_datetime)) AS intercept FROM hourly)
SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, passenger_demand,
       intercept + slope * hour(tpep_pickup_datetime) AS trend
FROM hourly, fit
"""


def _rolling_sql(source_cte: str, source: str, key: str | None) -> str:
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    return f"""
WITH {source_cte}
SELECT {k}tpep_pickup_datetime, passenger_demand,
       CASE WHEN COUNT(passenger_demand) OVER w = 24 THEN avg(passenger_demand) OVER w END AS rolling_mean,
       CASE WHEN COUNT(passenger_demand) OVER w = 24 THEN stddev_samp(passenger_demand) OVER w END AS rolling_std
FROM {source}
WINDOW w AS ({part}ORDER BY tpep_pickup_datetime ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""


HOURLY_ROLLING_SQL = _rolling_sql(HOURLY_SERIES_CTE, "hourly", None)
ZONE_ROLLING_SQL = _rolling_sql(ZONE_HOURLY_SERIES_CTE, "zone_hourly", "PULocationID")

HOURLY_AUTOCORRELATION_SQL = f"""
WITH {HOURLY_SERIES_CTE},
y AS (SELECT row_number() OVER (ORDER BY tpep_pickup_datetime) AS t,
             passenger_demand - avg(passenger_demand) OVER () AS c FROM hourly),
d AS (SELECT sum(c * c) AS den, COUNT(*) AS n FROM y),
ls AS (SELECT b.t - a.t AS lag, sum(a.c * b.c) AS s FROM y a JOIN y b ON b.t > a.t GROUP BY 1),
lags AS (SELECT unnest(generate_series(1, n)) AS lag FROM d)
SELECT CAST(l.lag AS INTEGER) AS lag, CASE WHEN d.den > 0 THEN coalesce(ls.s, 0) / d.den END AS r,
       1.959964 / sqrt(d.n) AS band95, 2.575829 / sqrt(d.n) AS band99
FROM lags l LEFT JOIN ls USING (lag), d
"""


def _acf_bartlett_sql(source_cte: str, source: str, key: str | None) -> str:
    k = f"{key}, " if key else ""
    kk = [key] if key else []
    part = ", ".join([*kk, "measure"])
    jk = " AND ".join([*(f"a.{c} = b.{c}" for c in kk), "a.measure = b.measure"])
    return f"""
WITH {source_cte}, m AS ({_MELT_SQL.format(k=k, src=source).replace("AS value FROM", "AS value, tpep_pickup_datetime FROM")
                             .replace("CAST(taxi_demand AS DOUBLE) FROM", "CAST(taxi_demand AS DOUBLE), tpep_pickup_datetime FROM")}),
y AS (SELECT {k}measure, row_number() OVER (PARTITION BY {part} ORDER BY tpep_pickup_datetime) AS t,
             value - avg(value) OVER (PARTITION BY {part}) AS c, COUNT(*) OVER (PARTITION BY {part}) AS n FROM m),
mx AS (SELECT {k}measure, any_value(n) AS n, sum(c * c) AS den,
              least(CAST(ceil(10 * log10(any_value(n))) AS BIGINT), any_value(n) // 2) AS maxlag
       FROM y GROUP BY {part}),
ls AS (SELECT {"a." + key + ", " if key else ""}a.measure, b.t - a.t AS lag, sum(a.c * b.c) AS s
       FROM y a JOIN y b ON {jk} AND b.t >= a.t AND b.t - a.t <= 64 GROUP BY {"a." + key + ", " if key else ""}a.measure, b.t - a.t),
lags AS (SELECT {k}measure, n, den, unnest(generate_series(0, maxlag)) AS lag FROM mx),
r AS (SELECT l.*, CASE WHEN l.den > 0 THEN coalesce(ls.s, 0) / l.den END AS r
      FROM lags l LEFT JOIN ls USING ({k}measure, lag))
SELECT {k}measure, CAST(lag AS INTEGER) AS lag, r,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN r * r END) OVER (
         PARTITION BY {part} ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
"""


HOURLY_ACF_BARTLETT_SQL = _acf_bartlett_sql(HOURLY_SERIES_CTE, "hourly", None)
ZONE_ACF_BARTLETT_SQL = _acf_bartlett_sql(ZONE_HOURLY_SERIES_CTE, "zone_hourly", "PULocationID")

SERIES_START_SQL = f"""
WITH {HOURLY_SERIES_CTE}, f AS (SELECT min(tpep_pickup_datetime) AS first_hour FROM hourly)
SELECT first_hour, CAST(isodow(first_hour) - 1 AS INTEGER) AS dayofweek, CAST(dayofyear(first_hour) AS INTEGER) AS dayofyear
FROM f
"""

FIRST_HOURS_SQL = f"WITH {HOURLY_SERIES_CTE} SELECT * FROM hourly ORDER BY tpep_pickup_datetime LIMIT 5"
LAST_HOURS_SQL = f"WITH {HOURLY_SERIES_CTE} SELECT * FROM hourly ORDER BY tpep_pickup_datetime DESC LIMIT 5"
