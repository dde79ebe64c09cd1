"""Time-series diagnostics: trend, rolling statistics, autocorrelation, ADF test.

Every statistic is computed per series (``by`` keys, none for one series)
and returned as a table. The heavy passes run in Spark:

* trend lines are closed-form least squares from ``regr_*`` aggregates;
* rolling statistics are bounded row windows;
* autocorrelation cuts each series into position blocks, pairs blocks by
  an equi-join on the partner block id, and sums each pair's lagged
  products in an Arrow-batched pandas function, so no task ever holds a
  whole series and no row pairs are materialised;
* the augmented Dickey-Fuller regression needs only sums of lagged
  products, which Spark aggregates per series; a pandas function then
  solves the small normal equations for each candidate lag.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourgrid.operators.grid import attach_stats, join_on_keys

NORMAL_95 = 1.959964
NORMAL_99 = 2.575829


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ trend


def trend_fit(df: DataFrame, y: str, x: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` per series.

    ``n`` counts the series' rows; slope and intercept are null when every
    ``x`` is equal (or fewer than two pairs are present).
    """
    xv = _col(x).cast("double")
    yv = F.col(y).cast("double")
    flat = F.var_pop(F.when(yv.isNotNull(), xv))
    ok = F.coalesce(flat, F.lit(0.0)) > 0
    return df.groupBy(*by).agg(
        F.when(ok, F.regr_slope(yv, xv)).alias("slope"),
        F.when(ok, F.regr_intercept(yv, xv)).alias("intercept"),
        F.count(F.lit(1)).alias("n"),
    )


def trend_predict(df: DataFrame, fit: DataFrame, x: str | Column, by: Sequence[str] = (),
                  name: str = "trend") -> DataFrame:
    """Add the fitted value ``intercept + slope * x`` of the row's series."""
    f = fit.select(*by, F.col("slope").alias("_slope"), F.col("intercept").alias("_icpt"))
    joined = attach_stats(df, f, by)
    return (joined.withColumn(name, F.col("_icpt") + F.col("_slope") * _col(x).cast("double"))
                  .drop("_slope", "_icpt"))


# ---------------------------------------------------------------- rolling


def rolling_stats(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str] = (),
                  window: int = 24) -> DataFrame:
    """Trailing mean and sample std over the row and the ``window - 1`` rows before it.

    Windows count rows, not clock time; both are null unless the window
    holds ``window`` non-null values.
    """
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(-(window - 1), 0)
    v = F.col(value).cast("double")
    full = F.count(v).over(w) == window
    return df.withColumns({
        "rolling_mean": F.when(full, F.avg(v).over(w)),
        "rolling_std": F.when(full, F.stddev_samp(v).over(w)),
    })


# -------------------------------------------------------- series positions


def series_positions(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str],
                     dense_hours: bool = False) -> DataFrame:
    """Keys, ``_pos`` (1-based position in time order), ``_n`` (series length), ``_c`` (value minus mean).

    By default positions come from a row number in time order. With
    ``dense_hours`` the series must hold exactly one row per clock hour of
    its span (``order_by[0]`` the hour); positions are then hours since the
    series start, from one small aggregate and no ordering at all, and a
    series that breaks the premise fails the job.
    """
    y = F.col(value).cast("double")
    if not dense_hours:
        w = Window.partitionBy(*by).orderBy(*order_by)
        whole = Window.partitionBy(*by)
        return df.select(*by, F.row_number().over(w).alias("_pos"), F.count(F.lit(1)).over(whole).alias("_n"),
                         (y - F.avg(y).over(whole)).alias("_c"))
    ts = order_by[0]
    st = df.groupBy(*by).agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"),
                             F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_m"))
    out = attach_stats(df.select(*by, ts, y.alias("_y")), st, by, "inner")
    span = F.timestamp_diff("HOUR", F.col("_start"), F.col("_end")) + 1
    pos = F.timestamp_diff("HOUR", F.col("_start"), F.col(ts)) + 1
    checked = F.when(span != F.col("_n"), F.raise_error(F.lit("series is not one row per hour"))).otherwise(pos)
    return out.select(*by, checked.alias("_pos"), "_n", (F.col("_y") - F.col("_m")).alias("_c"))


def positioned_blocks(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str],
                      context: int, block: int, dense_hours: bool = False) -> DataFrame:
    """Series values regrouped into position blocks of ``block`` rows.

    Each block also receives the ``context`` values just before it, so
    lagged terms up to that depth can be formed inside the block. Columns:
    keys, ``_blk``, ``_pos`` (1-based), ``_n`` (series length), ``_c``
    (value minus the series mean). Every group holds at most
    ``block + context`` rows, whatever the length of the series.
    """
    block = max(block, context + 1)
    pos = series_positions(df, value, order_by, by, dense_hours)
    blk = ((F.col("_pos") - 1) / block).cast("long")
    off = (F.col("_pos") - 1) % block
    targets = F.when(off >= block - context, F.array(blk, blk + 1)).otherwise(F.array(blk))
    return pos.select(*by, F.explode(targets).alias("_blk"), "_pos", "_n", "_c")


def _block_values(pdf: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """First position, values by position (contiguous) and positions of one block group."""
    pdf = pdf.sort_values("_pos")
    first = int(pdf["_pos"].iloc[0])
    return first, pdf["_c"].to_numpy(dtype=float), pdf["_pos"].to_numpy()


# -------------------------------------------------------- autocorrelation

BLOCK_SIZE = 1024


def _lagged_dots(x: np.ndarray, y: np.ndarray, first: int, last: int) -> np.ndarray:
    """Sums of x[p] * y[p + k] for offsets k = first..last (positions in range only)."""
    out = np.zeros(max(0, last - first + 1))
    size = 1 << int(np.ceil(np.log2(len(x) + len(y))))
    full = np.fft.irfft(np.fft.rfft(x[::-1], size) * np.fft.rfft(y, size), size)[:len(x) + len(y) - 1]
    idx = np.arange(first, last + 1) + len(x) - 1
    ok = (idx >= 0) & (idx < len(full))
    out[ok] = full[idx[ok]]
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _pair_products(a: pd.Series, b: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """Lagged product sums between two blocks of one series, offsets ``first..last``.

    Offset k pairs a[p] with b[p + k]; a block paired with itself asks only
    for k >= 0, so each pair of values counts once.
    """
    out = []
    for x, y, f, g in zip(a, b, first, last):
        out.append(_lagged_dots(np.asarray(x, dtype=float), np.asarray(y, dtype=float), int(f), int(g)))
    return pd.Series(out)


def lagged_product_sums(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str] = (),
                        max_lag: Column | None = None, block: int = BLOCK_SIZE,
                        dense_hours: bool = False) -> DataFrame:
    """Per series and lag h >= 0: sum over t of c[t] * c[t + h], c the values minus their mean.

    ``max_lag`` is an expression over the series length ``_n`` (default:
    every lag). Values are cut into position blocks of ``block``; each
    block meets only the partner blocks that can hold lags up to
    ``max_lag``, through an equi-join on the partner's block id.
    Also returns ``_n`` per series.
    """
    pos = series_positions(df, value, order_by, by, dense_hours)
    c = pos.select(*by, "_n", ((F.col("_pos") - 1) / block).cast("long").alias("_blk"),
                   ((F.col("_pos") - 1) % block).cast("int").alias("_off"), "_c")
    blocks = (c.groupBy(*by, "_blk")
                .agg(F.max("_n").alias("_n"),
                     F.transform(F.array_sort(F.collect_list(F.struct("_off", "_c"))), lambda s: s["_c"]).alias("_v")))
    limit = max_lag if max_lag is not None else F.col("_n")
    last_blk = ((F.col("_n") - 1) / block).cast("long")
    reach = F.least(last_blk, F.col("_blk") + F.ceil(limit / F.lit(block)).cast("long"))
    left = blocks.select(*by, "_n", F.col("_blk").alias("_bi"), F.col("_v").alias("_va"),
                         F.explode(F.sequence(F.col("_blk"), reach)).alias("_blk"))
    right = blocks.select(*by, "_blk", F.col("_v").alias("_vb"))
    pairs = join_on_keys(left, right, [*by, "_blk"], "inner")
    gap = (F.col("_blk") - F.col("_bi")) * block
    # Offsets k (b's position minus a's) give lag gap + k; keep lags 0..limit.
    first = F.when(F.col("_bi") == F.col("_blk"), F.lit(0)).otherwise(F.lit(1) - F.size("_va"))
    last = F.least(F.size("_vb") - 1, limit - gap)
    sums = pairs.select(*by, "_n", (gap + first).alias("_start"),
                        _pair_products(F.col("_va"), F.col("_vb"), first, last).alias("_s"))
    flat = sums.select(*by, "_n", "_start", F.posexplode("_s").alias("_k", "_v"))
    flat = flat.select(*by, "_n", (F.col("_start") + F.col("_k")).alias("lag"), "_v")
    return flat.groupBy(*by, "lag").agg(F.sum("_v").alias("acov_sum"), F.max("_n").alias("_n"))


def autocorrelation(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str] = (),
                    max_lag: Column | None = None, min_lag: int = 0,
                    block: int = BLOCK_SIZE, dense_hours: bool = False) -> DataFrame:
    """Autocorrelation r[h] = sum c[t]c[t+h] / sum c[t]^2 with one overall mean per series.

    One row per series and lag from ``min_lag`` to ``max_lag`` (an
    expression over the series length ``_n``; default ``_n``, where r is 0).
    A constant series gives null r. Returns ``_n`` alongside.
    """
    sums = lagged_product_sums(df, value, order_by, by, max_lag, block, dense_hours)
    denom = sums.where(F.col("lag") == 0).select(*by, F.col("acov_sum").alias("_d"), "_n")
    limit = max_lag if max_lag is not None else F.col("_n")
    spine = denom.select(*by, "_n", "_d", F.explode(F.sequence(F.lit(min_lag), F.greatest(limit, F.lit(min_lag))))
                         .alias("lag"))
    spine = spine.where(F.col("lag") <= limit)
    out = join_on_keys(spine, sums.select(*by, "lag", "acov_sum"), [*by, "lag"], "left")
    r = F.when(F.col("_d") > 0, F.coalesce(F.col("acov_sum"), F.lit(0.0)) / F.col("_d"))
    return out.select(*by, F.col("lag").cast("int").alias("lag"), r.alias("r"), "_n")


def short_lag_product_sums(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str],
                           max_lag: Column, bound: int, block: int = 8192, dense_hours: bool = False) -> DataFrame:
    """Per series and lag h = 0..min(max_lag, bound): sum over t of c[t] * c[t - h].

    Position blocks carry the ``bound`` values before them; each block sums
    the products whose later term it owns, vectorised, and the per-lag
    partial sums are added up per series.
    """
    blocks = positioned_blocks(df, value, order_by, by, bound, block, dense_hours)
    key_fields = [blocks.schema[c] for c in by]
    schema = T.StructType([*key_fields, T.StructField("lag", T.IntegerType()),
                           T.StructField("acov_sum", T.DoubleType()), T.StructField("_n", T.LongType())])
    size = max(block, bound + 1)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        first, c, positions = _block_values(pdf)
        blk = int(pdf["_blk"].iloc[0])
        own_from = blk * size + 1 - first          # index of the block's first owned value
        own = c[own_from:]
        rows = []
        for h in range(bound + 1):
            lo = max(own_from, h)
            total = float(np.dot(c[lo:], c[lo - h:len(c) - h])) if lo < len(c) else 0.0
            rows.append((h, total))
        keys = [pdf[k].iloc[0] for k in by]
        n = int(pdf["_n"].iloc[0])
        out = pd.DataFrame([[*keys, h, v, n] for h, v in rows], columns=[f.name for f in schema.fields])
        return out if len(own) else out.iloc[0:0]

    sums = blocks.groupBy(*by, "_blk").applyInPandas(kernel, schema)
    total = sums.groupBy(*by, "lag").agg(F.sum("acov_sum").alias("acov_sum"), F.max("_n").alias("_n"))
    return total.where(F.col("lag") <= max_lag)


def bartlett_max_lag(n: Column) -> Column:
    """min(ceil(10 log10 n), floor(n / 2))."""
    return F.least(F.ceil(F.lit(10.0) * F.log10(n)).cast("long"), F.floor(n / 2).cast("long"))


def acf_bartlett(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str] = (),
                 longest_series: int | None = None, block: int = 8192, dense_hours: bool = False) -> DataFrame:
    """Short-lag autocorrelation, h = 0..min(ceil(10 log10 n), floor(n/2)), with Bartlett bands.

    band = 1.959964 * sqrt((1 + 2 * sum_{j<h} r[j]^2) / n), 0 at h = 0.
    ``longest_series`` (rows in the longest series) sizes the plan; it is
    counted when not given.
    """
    if longest_series is None:
        longest_series = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    bound = max(0, min(math.ceil(10 * math.log10(longest_series)) if longest_series > 0 else 0,
                       longest_series // 2))
    limit = bartlett_max_lag(F.col("_n"))
    sums = short_lag_product_sums(df, value, order_by, by, limit, bound, block, dense_hours)
    denom = sums.where(F.col("lag") == 0).select(*by, F.col("acov_sum").alias("_d"))
    acf = join_on_keys(sums, denom, by, "inner") if by else attach_stats(sums, denom)
    acf = acf.select(*by, F.col("lag").cast("int").alias("lag"),
                     F.when(F.col("_d") > 0, F.col("acov_sum") / F.col("_d")).alias("r"), "_n")
    w = Window.partitionBy(*by).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    r2 = F.when(F.col("lag") >= 1, F.col("r") * F.col("r")).otherwise(F.lit(0.0))
    acc = F.coalesce(F.sum(r2).over(w), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.lit(NORMAL_95) * F.sqrt((F.lit(1.0) + 2 * acc) / F.col("_n")))
    return acf.withColumn("band", band).drop("_n")


# ------------------------------------------------------------ ADF test

ADF_SCHEMA = T.StructType([
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("used_lag", T.IntegerType()),
    T.StructField("n_obs", T.LongType()),
])


def mackinnon_p_value(stat: float) -> float:
    """MacKinnon (1994) approximate p-value of the ADF statistic, constant only."""
    if stat is None or not math.isfinite(stat):
        return float("nan")
    if stat > 2.74:
        return 1.0
    if stat < -18.83:
        return 0.0
    if stat <= -1.61:
        z = 2.1659 + 1.4412 * stat + 0.038269 * stat ** 2
    else:
        z = 1.7339 + 0.93202 * stat - 0.12745 * stat ** 2 - 0.010368 * stat ** 3
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def _adf_block_kernel(by: Sequence[str], kmax: int, fixed_lag: int | None, size: int):
    """Per position block: partial interior sums of lagged products and the edge values.

    Terms are owned by their latest position, so a block needs only the
    values before it. ``a{k}`` = dy[s] dy[s-k], ``b{k}`` = y[s] dy[s-k],
    ``bm1`` = y[s-1] dy[s] (owned by s, counted for s - 1 in range).
    """
    sum_names = ["y", "yy", "d", "bm1", *[f"a{k}" for k in range(kmax + 1)], *[f"b{k}" for k in range(kmax)]]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        first, c, _ = _block_values(pdf)
        blk = int(pdf["_blk"].iloc[0])
        n = int(pdf["_n"].iloc[0])
        M = fixed_lag if fixed_lag is not None else min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
        L = M + 3
        small = n < 2 * L + M + 2
        own_lo = blk * size + 1
        own_hi = min(n, (blk + 1) * size)
        keys = [pdf[k].iloc[0] for k in by]
        if own_lo > n or own_lo > first + len(c) - 1:
            return pd.DataFrame(columns=[*by, "n", "sums", "edge_pos", "edge_val"])
        pos = np.arange(first, first + len(c))
        dy = np.full(len(c), np.nan)
        dy[1:] = c[1:] - c[:-1]

        def lagged(v: np.ndarray, k: int) -> np.ndarray:
            out = np.full(len(v), np.nan)
            if k == 0:
                return v.copy()
            if k < len(v):
                out[k:] = v[:len(v) - k]
            return out

        own = (pos >= own_lo) & (pos <= own_hi)
        inside = own & (pos >= L) & (pos <= n - L) & (not small)
        prev_inside = own & (pos - 1 >= L) & (pos - 1 <= n - L) & (not small)
        sums = {"y": c[inside].sum(), "yy": (c[inside] ** 2).sum(), "d": dy[inside].sum(),
                "bm1": (lagged(c, 1) * dy)[prev_inside].sum()}
        for k in range(kmax + 1):
            sums[f"a{k}"] = (dy * lagged(dy, k))[inside].sum()
        for k in range(kmax):
            sums[f"b{k}"] = (c * lagged(dy, k))[inside].sum()
        edge = own & (small | (pos <= L + 1) | (pos >= n - L - M - 1))
        row = [*keys, n, [float(np.nan_to_num(sums[k])) for k in sum_names],
               pos[edge].astype(int).tolist(), c[edge].tolist()]
        return pd.DataFrame([row], columns=[*by, "n", "sums", "edge_pos", "edge_val"])

    return kernel, sum_names


class _SegmentSums:
    """Prefix sums of the ADF base sequences over one run of known positions.

    ``values`` holds y at positions ``first .. first + len - 1``. Base
    sequences: 1, y, y^2, dy, dy[s]*dy[s-k] (``a{k}``) and y[s]*dy[s-k]
    (``b{k}``, with ``bm1`` for the lead). Queried ranges always lie where
    every term is defined.
    """

    def __init__(self, values: np.ndarray, first: int, kmax: int):
        m = len(values)
        self.first = first
        dy = np.full(m, np.nan)
        dy[1:] = values[1:] - values[:-1]

        def lag(v: np.ndarray, k: int) -> np.ndarray:
            out = np.full(m, np.nan)
            if k == 0:
                return v.copy()
            if k > 0 and k < m:
                out[k:] = v[:m - k]
            if k < 0 and -k < m:
                out[:m + k] = v[-k:]
            return out

        seqs = {"one": np.ones(m), "y": values, "yy": values * values, "d": dy,
                "bm1": values * lag(dy, -1)}
        for k in range(kmax + 1):
            seqs[f"a{k}"] = dy * lag(dy, k)
        for k in range(kmax):
            seqs[f"b{k}"] = values * lag(dy, k)
        self.prefix = {k: np.concatenate([[0.0], np.cumsum(np.nan_to_num(v))]) for k, v in seqs.items()}

    def sum(self, name: str, lo: int, hi: int) -> float:
        if hi < lo:
            return 0.0
        p = self.prefix[name]
        return float(p[hi - self.first + 1] - p[lo - self.first])


def _adf_solve(n: int, known: dict, interior_sums: dict, kmax: int, fixed_lag: int | None) -> tuple:
    """Statistic, p-value, lag and observation count from one series' sums and edge values."""
    M = fixed_lag if fixed_lag is not None else min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if M < 0:
        return (None, None, None, None)
    L = M + 3
    small = n < 2 * L + M + 2
    if small:
        whole = _SegmentSums(np.array([known[s] for s in range(1, n + 1)]), 1, kmax)
        head = tail = whole
        interior = None
    else:
        head_end = L + 1
        head = _SegmentSums(np.array([known[s] for s in range(1, head_end + 1)]), 1, kmax)
        tail_start = n
        while tail_start - 1 > head_end and (tail_start - 1) in known:
            tail_start -= 1
        tail = _SegmentSums(np.array([known[s] for s in range(tail_start, n + 1)]), tail_start, kmax)
        interior = dict(interior_sums)
        interior["one"] = float(n - 2 * L + 1)

    def r(name: str, lo: int, hi: int) -> float:
        if interior is None:
            return head.sum(name, lo, hi)
        return head.sum(name, lo, min(hi, L - 1)) + interior[name] + tail.sum(name, max(lo, n - L + 1), hi)

    def b_name(i: int) -> str:
        return "bm1" if i == 0 else f"b{i - 1}"

    def gram(a: int, p: int):
        """X'X, X'z and z'z for regressors 1, y[t-1], dy[t-1..t-p] over rows t = a..n."""
        k = p + 2
        xtx = np.zeros((k, k))
        xtz = np.zeros(k)
        xtx[0, 0] = n - a + 1
        xtx[0, 1] = r("y", a - 1, n - 1)
        xtx[1, 1] = r("yy", a - 1, n - 1)
        xtz[0] = r("d", a, n)
        xtz[1] = r(b_name(0), a - 1, n - 1)
        for i in range(1, p + 1):
            xtx[0, 1 + i] = r("d", a - i, n - i)
            xtx[1, 1 + i] = r(b_name(i), a - 1, n - 1)
            xtz[1 + i] = r(f"a{i}", a, n)
            for j in range(i, p + 1):
                xtx[1 + i, 1 + j] = r(f"a{j - i}", a - i, n - i)
        xtx = np.triu(xtx) + np.triu(xtx, 1).T
        return xtx, xtz, r("a0", a, n)

    def fit(xtx, xtz, ztz):
        try:
            beta = np.linalg.solve(xtx, xtz)
        except np.linalg.LinAlgError:
            return None
        return beta, float(ztz - beta @ xtz)

    if fixed_lag is not None:
        best = fixed_lag
    else:
        # Every candidate uses the same rows, so its normal equations are a
        # leading block of the largest candidate's.
        xtx, xtz, ztz = gram(M + 2, M)
        m = n - M - 1
        best, best_aic = None, None
        for p in range(M + 1):
            res = fit(xtx[:p + 2, :p + 2], xtz[:p + 2], ztz)
            if ztz == 0 or (res is not None and res[1] <= 1e-12 * ztz):
                # Nothing is left to explain: no larger lag can fit better.
                best = p
                break
            if res is None:
                continue
            aic = m * math.log(res[1] / m) + 2 * (p + 2)
            if best_aic is None or aic < best_aic:
                best, best_aic = p, aic
        if best is None:
            return (None, None, None, None)
    rows = n - best - 1
    dof = rows - best - 2
    if dof <= 0:
        return (None, None, best, rows)
    xtx, xtz, ztz = gram(best + 2, best)
    res = fit(xtx, xtz, ztz)
    if res is None or not (res[1] > 0):
        return (None, None, best, rows)
    beta, ssr = res
    try:
        var = ssr / dof * np.linalg.inv(xtx)[1, 1]
    except np.linalg.LinAlgError:
        return (None, None, best, rows)
    if not (var > 0):
        return (None, None, best, rows)
    stat = float(beta[1] / math.sqrt(var))
    return (stat, mackinnon_p_value(stat), best, rows)


def adf_test(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str] = (),
             fixed_lag: int | None = None, block: int = 8192, dense_hours: bool = False) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant, per series, by position in time order.

    Regresses dy[t] on a constant, y[t-1] and dy[t-1..t-p]. Without
    ``fixed_lag`` the lag p is chosen in 0..M by AIC on common rows
    (M = min(ceil(12 (n/100)^0.25), floor(n/2) - 2)) and refitted on all
    usable rows. Returns statistic, MacKinnon p_value, used_lag and n_obs;
    a constant or too short series gives null statistic and p_value.

    The regression needs only sums of lagged products. Each series is cut
    into position blocks (with the values just before each block copied
    in); every block's sums are computed vectorised, and each series' solve
    sees only its blocks' sums and about 3M edge values.
    """
    if fixed_lag is not None:
        kmax = int(fixed_lag)
    else:
        n_max = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        kmax = max(0, min(math.ceil(12 * (n_max / 100) ** 0.25), n_max // 2 - 2))
    context = kmax + 2
    size = max(block, context + 1)
    blocks = positioned_blocks(df, value, order_by, by, context, size, dense_hours)
    key_fields = [blocks.schema[c] for c in by]
    kernel, sum_names = _adf_block_kernel(by, kmax, fixed_lag, size)
    part_schema = T.StructType([*key_fields, T.StructField("n", T.LongType()),
                                T.StructField("sums", T.ArrayType(T.DoubleType())),
                                T.StructField("edge_pos", T.ArrayType(T.LongType())),
                                T.StructField("edge_val", T.ArrayType(T.DoubleType()))])
    parts = blocks.groupBy(*by, "_blk").applyInPandas(kernel, part_schema)
    out_schema = T.StructType([*key_fields, *ADF_SCHEMA.fields])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].iloc[0])
        totals = np.sum(np.stack([np.asarray(v, dtype=float) for v in pdf["sums"]]), axis=0)
        interior = dict(zip(sum_names, totals.tolist()))
        known = {}
        for ps, vs in zip(pdf["edge_pos"], pdf["edge_val"]):
            known.update({int(p): float(v) for p, v in zip(ps, vs)})
        keys = [pdf[k].iloc[0] for k in by]
        return pd.DataFrame([[*keys, *_adf_solve(n, known, interior, kmax, fixed_lag)]],
                            columns=[f.name for f in out_schema.fields])

    return parts.groupBy(*by).applyInPandas(solve, out_schema)


def stationarity_verdict(adf: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add ``stationary``: p_value < alpha (null when p_value is null)."""
    return adf.withColumn("stationary", F.col("p_value") < F.lit(alpha))
