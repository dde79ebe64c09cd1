"""Regular time grids: hourly resampling, gap filling, edge trimming, rollups.

A series is identified by its ``by`` key columns (none for one global
series). Aggregation runs as a partial (map-side) hash aggregate followed by a
shuffle on (key, bucket), so a hot key never lands whole in one task. The
aggregated series (one row per present bucket) is then ordered per series
once: each row emits itself and the empty buckets up to the next present
row, so the grid costs one small ordered pass and no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.functions.timefns import (
    hour_start,
    month_end_label,
    quarter_end_label,
    week_end_label,
)

LO, HI, NB = "_grid_lo", "_grid_hi", "_grid_n"


def join_on_keys(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``cols`` treating null keys as equal; keeps ``left``'s key columns."""
    if not cols:
        raise ValueError("join_on_keys needs at least one key; use attach_stats for one-row statistics")
    r = right.select(*[F.col(c).alias(f"_rk_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
    return left.join(r, cond, how).drop(*[f"_rk_{c}" for c in cols])


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Add each series' statistics row to every row of that series.

    With keys this is an equi-join on them. With no keys ``stats`` is a
    global aggregate with exactly one row; it is attached as a scalar
    subquery, evaluated once, with no join at all.
    """
    if by:
        return join_on_keys(df, stats, by, how)
    cols = list(stats.columns)
    packed = stats.select(F.struct(*[F.col(c) for c in cols]).alias("_stats")).scalar()
    return df.withColumn("_stats", packed).select(*df.columns, *[F.col(f"_stats.{c}").alias(c) for c in cols])


def bounds(df: DataFrame, ts: str, by: Sequence[str] = ()) -> DataFrame:
    """First and last bucket per series, with the number of buckets present."""
    return df.groupBy(*by).agg(F.min(ts).alias(LO), F.max(ts).alias(HI), F.count(F.lit(1)).alias(NB))


def _gap_buckets(ts: Column, nxt: Column, period: str) -> Column:
    """This bucket and every empty bucket before the next present one, as an array."""
    if period in ("hour", "week"):
        step = F.make_dt_interval(F.lit(0), F.lit(1)) if period == "hour" else F.make_dt_interval(F.lit(7))
        return F.sequence(ts, F.coalesce(nxt - step, ts), step)
    step = {"month": 1, "quarter": 3}[period]
    first = F.trunc(F.to_date(ts), "month")
    last = F.coalesce(F.add_months(F.trunc(F.to_date(nxt), "month"), -step), first)
    months = F.sequence(first, last, F.make_ym_interval(F.lit(0), F.lit(step)))
    return F.transform(months, lambda m: F.last_day(m).cast("timestamp_ntz"))


def complete_grid(agg: DataFrame, ts: str, fill: Mapping[str, object], by: Sequence[str] = (),
                  period: str = "hour", trim: bool = False) -> DataFrame:
    """Put an aggregated series on its full grid of buckets and fill the absent ones.

    ``agg`` has one row per present bucket and series. In one ordered pass
    per series each row emits itself and the empty buckets up to the next
    present one, so the grid needs neither a separate spine nor a join.
    ``fill`` maps measures to the value of an absent bucket (others are
    null there); present rows keep their values, nulls included. With
    ``trim`` (hourly grids only) each series with more than two hours loses
    its first and last hour.
    """
    keys = [*by, ts]
    measures = [c for c in agg.columns if c not in keys]
    ordered = Window.partitionBy(*by).orderBy(ts)
    whole = Window.partitionBy(*by)
    g = agg.select(*keys, *measures, F.lead(ts).over(ordered).alias("_grid_next"),
                   F.min(ts).over(whole).alias(LO), F.max(ts).over(whole).alias(HI))
    g = g.select("*", F.explode(_gap_buckets(F.col(ts), F.col("_grid_next"), period)).alias("_grid_t"))
    present = F.col("_grid_t") == F.col(ts)
    out_measures = []
    for m in measures:
        empty = F.lit(fill[m]).cast(agg.schema[m].dataType) if m in fill else F.lit(None).cast(agg.schema[m].dataType)
        out_measures.append(F.when(present, F.col(m)).otherwise(empty).alias(m))
    out = g.select(*by, F.col("_grid_t").alias(ts), *out_measures, LO, HI)
    if trim:
        n_hours = F.timestamp_diff("HOUR", F.col(LO), F.col(HI)) + 1
        out = out.where((n_hours <= 2) | ((F.col(ts) > F.col(LO)) & (F.col(ts) < F.col(HI))))
    return out.select(*by, ts, *measures)


def trim_hourly_edges(series: DataFrame, ts: str, by: Sequence[str] = ()) -> DataFrame:
    """Drop each series' first and last hour when it spans more than two hours."""
    whole = Window.partitionBy(*by)
    lo, hi = F.min(ts).over(whole), F.max(ts).over(whole)
    out = series.withColumns({LO: lo, HI: hi})
    n_hours = F.timestamp_diff("HOUR", F.col(LO), F.col(HI)) + 1
    return (out.where((n_hours <= 2) | ((F.col(ts) > F.col(LO)) & (F.col(ts) < F.col(HI))))
               .drop(LO, HI))


def resample_hourly(df: DataFrame, ts: str, aggs: Mapping[str, Column], fill: Mapping[str, object],
                    by: Sequence[str] = (), trim: bool = False, out_ts: str | None = None) -> DataFrame:
    """Aggregate rows into clock hours ``[h, h + 1h)`` labelled ``h``, empty hours included.

    ``aggs`` maps output names to aggregate expressions; ``fill`` gives the
    value of an empty hour per measure (for example 0 for sums and counts,
    nothing for a median). Rows with a null time fall in no hour.
    """
    out_ts = out_ts or ts
    bucketed = df.where(F.col(ts).isNotNull()).withColumn(out_ts, hour_start(ts))
    agg = bucketed.groupBy(*by, out_ts).agg(*[e.alias(n) for n, e in aggs.items()])
    return complete_grid(agg, out_ts, fill, by, trim=trim)


def fill_time_gaps(series: DataFrame, ts: str, by: Sequence[str] = (), value=0) -> DataFrame:
    """Add the missing hours of an hourly series with ``value`` in every measure.

    Existing rows keep their measures, nulls included; only absent hours
    are filled.
    """
    measures = [c for c in series.columns if c not in (*by, ts)]
    timed = series.where(F.col(ts).isNotNull())
    return complete_grid(timed, ts, {m: value for m in measures}, by).select(*by, ts, *measures)


PERIOD_LABELS = {"week": week_end_label, "month": month_end_label, "quarter": quarter_end_label}


def rollup_period(series: DataFrame, ts: str, period: str, aggs: Mapping[str, Column],
                  fill: Mapping[str, object], by: Sequence[str] = ()) -> DataFrame:
    """Roll an hourly series up to weeks, months or quarters, empty periods included.

    Weeks run Monday to Sunday and are labelled by their Sunday; months and
    quarters by their last day; the whole label day belongs to the period.
    """
    label = PERIOD_LABELS[period]
    agg = (series.withColumn("_period", label(ts))
                 .groupBy(*by, "_period").agg(*[e.alias(n) for n, e in aggs.items()])
                 .withColumnRenamed("_period", ts))
    return complete_grid(agg, ts, fill, by, period=period)
