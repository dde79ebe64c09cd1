"""Distribution statistics: quantiles, summaries, box and boxen numbers, densities.

Summaries of many columns run as one aggregate over the table (partial
aggregation per task, one small merge), then the one-row result is turned
into one row per column. Exact quantiles use ``percentile``, which holds a
group's distinct values with their counts; ``approx=True`` switches to a
quantile sketch of bounded size for very large inputs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourgrid.operators.grid import join_on_keys
from hourgrid.session import checkpointed

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType, T.FloatType)
SUMMARY_COLUMNS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
NORMAL_95 = 1.959964
NORMAL_99 = 2.575829


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of int, bigint or double type (and other plain numbers), in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def melt(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), name: str = "measure",
         value: str = "value") -> DataFrame:
    """One row per input row and column of ``cols``, values cast to double."""
    return df.unpivot(list(keys), [F.col(c).cast("double").alias(c) for c in cols], name, value)


# Size of the sketches that bracket a quantile, and three times their rank error as a share of the rows.
SKETCH_SIZE, SKETCH_MARGIN = 4096, 0.004


@dataclass
class Bracket:
    """A range of one column's values that should hold the order statistics ``ranks`` (0-based)."""

    column: str
    ranks: tuple[int, int]
    share: float  # how far the quantile lies between the two
    low: float = -math.inf
    high: float = math.nan  # sorts after all other doubles, so this is the whole column


def rank_brackets(df: DataFrame, cols: Sequence[str], levels: Sequence[float]) -> list[Bracket]:
    """Narrow value ranges around the quantiles of every column that has values, from one pass of sketches."""
    around = F.array(*(F.lit(min(max(q + side, 0.0), 1.0)) for q in levels for side in (-SKETCH_MARGIN, SKETCH_MARGIN)))
    values = [F.col(c).cast("double") for c in cols]
    # Few values need no narrowing.
    sketched = df.agg(*(F.struct(F.count(v), F.when(F.count(v) > SKETCH_SIZE, F.kll_sketch_get_quantile_double(
        F.kll_sketch_agg_double(v, SKETCH_SIZE), around))) for v in values)).first()
    brackets = []
    for column, (n, at) in zip(cols, sketched, strict=True):
        for i, q in enumerate(levels if n else ()):
            h = float(q) * (n - 1)
            bracket = Bracket(column, (int(h), min(int(h) + 1, n - 1)), h - int(h))
            if at:
                bracket.low, bracket.high = at[2 * i:2 * i + 2]
            brackets.append(bracket)
    return brackets


def values_at_ranks(df: DataFrame, brackets: dict[int, Bracket]) -> dict[tuple[int, int], float]:
    """The order statistics (bracket number, rank) that the brackets do hold.

    One pass counts what lies below each bracket and moves only the values inside
    it, as (value, count) pairs. These are range-partitioned and ranked by running
    counts inside each partition plus the totals of the partitions before it.
    """
    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, b in brackets.items():
                x = batch[b.column].drop_null().to_numpy(zero_copy_only=False)
                below = x < b.low
                found, times = np.unique(x[~below if math.isnan(b.high) else ~below & (x <= b.high)], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "bracket": pa.repeat(i, len(found) + 1), "value": pa.array([None, *found], pa.float64()),
                    "count": np.append(below.sum(), times)})

    columns, ranks = dict.fromkeys(b.column for b in brackets.values()), {i: b.ranks for i, b in brackets.items()}
    pairs = df.select(*(F.col(c).cast("double").alias(c) for c in columns)).mapInArrow(
        inside, "bracket long, value double, count long").groupBy("bracket", "value").agg(F.sum("count").alias("count"))
    # Both branches below must see the same partition numbers, so these are written down first.
    ranged = checkpointed(pairs.repartitionByRange("bracket", "value").withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part", "bracket").agg(F.sum("count").alias("_t"))
    before = Window.partitionBy("bracket").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", "bracket", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before"))
    # Null stands for everything below the bracket and sorts first.
    upto = Window.partitionBy("_part", "bracket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # One row per (partition, bracket): bounded by partitions times columns and levels.
    ranked = ranged.withColumn("_upto", F.sum("count").over(upto)).join(F.broadcast(offsets), ["_part", "bracket"])
    end = F.col("_before") + F.col("_upto")
    wanted = F.expr(f"map({', '.join(f'{i}L, array({low}L, {high}L)' for i, (low, high) in ranks.items())})[bracket]")
    hits = ranked.select("bracket", "value", F.explode(wanted).alias("rank"), (end - F.col("count")).alias("_from"),
                         end.alias("_end")).where("value is not null and rank >= _from and rank < _end")
    return {(b, rank): value for b, value, rank in hits.select("bracket", "value", "rank").collect()}


def exact_quantiles(df: DataFrame, cols: Sequence[str], levels: Sequence[float] = (0.25, 0.5, 0.75),
                    name: str = "measure") -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) of many columns, at any size.

    Sketches bracket the wanted ranks, so that only values close to them are
    moved and ranked. A bracket that misses its ranks is looked at again as the
    whole column. Returns one row per column with ``_q``, the quantiles in
    ``levels`` order (null for a column without values).
    """
    brackets = dict(enumerate(rank_brackets(df, cols, levels)))
    found = values_at_ranks(df, brackets) if brackets else {}
    missed = {i: Bracket(b.column, b.ranks, b.share) for i, b in brackets.items() if any((i, r) not in found for r in b.ranks)}
    if missed:
        found |= values_at_ranks(df, missed)
    quantiles: dict[str, list[float]] = {c: [] for c in cols}
    for i, b in brackets.items():
        low, high = (found[i, rank] for rank in b.ranks)
        quantiles[b.column].append(low + b.share * (high - low) if b.share else low)
    return df.sparkSession.createDataFrame([(c, q or None) for c, q in quantiles.items()], f"{name} string, _q array<double>")


def with_pilot_shift(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_d{i}`` = column ``i`` minus a pilot value ``_p{i}`` taken from one row.

    Moments of values far from zero (such as ids near 1e13) lose digits in
    one-pass updates; moments of shifted values do not, and any shift gives
    the same variance. The pilot row is read by a scalar subquery that
    stops after one row, so it costs no extra scan.
    """
    pilot = df.select(*[F.col(c).cast("double").alias(f"_p{i}") for i, c in enumerate(cols)]).limit(1)
    packed = pilot.select(F.struct(*pilot.columns).alias("_pilot")).scalar()
    out = df.withColumn("_pilot", packed)
    shifts = {f"_p{i}": F.coalesce(F.col(f"_pilot._p{i}"), F.lit(0.0)) for i in range(len(cols))}
    out = out.withColumns(shifts)
    return out.withColumns({f"_d{i}": F.col(c).cast("double") - F.col(f"_p{i}") for i, c in enumerate(cols)})


def describe(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False,
             accuracy: int = 10_000, name: str = "column") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    Moments and extremes of all columns come from one pass. Exact quartiles
    (linear interpolation between order statistics) come from
    :func:`exact_quantiles`, which never holds a column in one task; with
    ``approx`` they come from a sketch with rank error about ``1 / accuracy``.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    shifted = with_pilot_shift(df, cols)
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        d = F.col(f"_d{i}")
        parts = [F.lit(c).alias(name), F.count(x).alias("count"), (F.avg(d) + F.first(f"_p{i}")).alias("mean"),
                 F.stddev_samp(d).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")]
        if approx:
            parts.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q"))
        exprs.append(F.struct(*parts).alias(f"_s{i}"))
    one = shifted.agg(*exprs)
    rows = one.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])).alias("s")).select("s.*")
    if not approx:
        rows = rows.join(exact_quantiles(df, cols, (0.25, 0.5, 0.75), name), name, "left")
    return rows.select(
        F.col(name),
        F.col("count").cast("bigint").alias("count"),
        F.col("mean"),
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        F.col("min"),
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        F.col("max"),
    )


def quantiles(df: DataFrame, cols: Sequence[str], levels: Sequence[float] = (0.25, 0.5, 0.75),
              by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles (linear interpolation) of each column at each level."""
    m = melt(df, cols, by)
    q = m.groupBy(*by, "measure").agg(F.percentile("value", list(levels)).alias("_q"))
    lv = F.array(*[F.lit(float(x)) for x in levels])
    return (q.select(*by, "measure", F.posexplode(F.arrays_zip(lv.alias("level"), F.col("_q").alias("value"))))
             .select(*by, "measure", F.col("col.level").alias("level"), F.col("col.value").alias("value")))


def iqr_fences(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), factor: float = 1.5) -> DataFrame:
    """Q1, Q3, IQR and inclusive fences of each column, each over all rows."""
    m = melt(df, cols, by)
    q = m.groupBy(*by, "measure").agg(F.percentile("value", [0.25, 0.75]).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(*by, "measure", q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
                    (q1 - factor * (q3 - q1)).alias("lower"), (q3 + factor * (q3 - q1)).alias("upper"))


def box_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), factor: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers (extreme observed values inside the fences) and outlier counts."""
    m = melt(df, cols, by).where(F.col("value").isNotNull())
    keys = [*by, "measure"]
    q = m.groupBy(*keys).agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    fences = q.select(*keys, q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      (q1 - factor * (q3 - q1)).alias("lower"), (q3 + factor * (q3 - q1)).alias("upper"))
    inside = F.col("value").between(F.col("lower"), F.col("upper"))
    stats = (join_on_keys(m, fences.select(*keys, "lower", "upper"), keys, "inner")
             .groupBy(*keys)
             .agg(F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
                  F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
                  F.count_if(~inside).cast("bigint").alias("outliers")))
    out = join_on_keys(fences, stats, keys, "left")
    return out.select(*keys, "q1", "median", "q3", "lower", "upper", "lower_whisker", "upper_whisker",
                      F.coalesce("outliers", F.lit(0).cast("bigint")).alias("outliers"))


# Letter values reach at most this depth: 2^-(MAX_DEPTH+1) is below any
# quantile step of a table with fewer than 2^63 rows.
MAX_DEPTH = 62


def letter_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Nested tail quantiles: level i spans 2^-(i+1) to 1 - 2^-(i+1), down to depth max(floor(log2 n) - 3, 1)."""
    m = melt(df, cols, by).where(F.col("value").isNotNull())
    keys = [*by, "measure"]
    lows = [2.0 ** -(i + 1) for i in range(1, MAX_DEPTH + 1)]
    levels = lows + [1.0 - p for p in lows]
    q = m.groupBy(*keys).agg(F.count("value").alias("_n"), F.percentile("value", levels).alias("_q"))
    depth = F.greatest(F.floor(F.log2(F.col("_n"))).cast("int") - 3, F.lit(1))
    idx = F.explode(F.sequence(F.lit(1), F.least(depth, F.lit(MAX_DEPTH)))).alias("level")
    out = q.select(*keys, "_n", "_q", idx)
    p_low = F.pow(F.lit(2.0), -(F.col("level") + 1))
    return out.select(*keys, F.col("level").cast("int").alias("level"), p_low.alias("p_low"),
                      (F.lit(1.0) - p_low).alias("p_high"),
                      F.element_at("_q", F.col("level")).alias("lower"),
                      F.element_at("_q", F.col("level") + MAX_DEPTH).alias("upper"))


def density_estimate(df: DataFrame, cols: Sequence[str], points: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` from min - 2b to max + 2b (Scott's bandwidth b).

    Values are first reduced to (value, count) pairs; each pair is expanded
    over the fixed-size grid where it sits, and the per-point sums aggregate
    partially before the shuffle, so a large series is spread over all tasks.
    """
    m = melt(df, cols, by).where(F.col("value").isNotNull())
    keys = [*by, "measure"]
    st = (m.groupBy(*keys)
           .agg(F.count("value").alias("_n"), F.stddev_samp("value").alias("_s"),
                F.min("value").alias("_min"), F.max("value").alias("_max"))
           .where((F.col("_n") >= 2) & (F.col("_s") > 0))
           .withColumn("_b", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
           .drop("_s"))
    counts = m.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    pairs = join_on_keys(counts, st, keys, "inner")
    pairs = pairs.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = (F.col("_min") - 2 * F.col("_b")
         + F.col("point") * (F.col("_max") - F.col("_min") + 4 * F.col("_b")) / F.lit(points - 1))
    z = (x - F.col("value")) / F.col("_b")
    dens = (pairs.groupBy(*keys, "point", "_n", "_b", "_min", "_max")
                 .agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k")))
    return dens.select(*keys, F.col("point").cast("int").alias("point"), x.alias("x"),
                       (F.col("_k") / (F.col("_n") * F.col("_b") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
