"""Forward fill over an ordered table, without moving the table into one task.

A plain running window with no partition key sends every row to one task.
Instead rows are split by the second of ``time_col`` (per ``by`` key), and each
second is filled by a running window of its own. What a second starts with is
carried over from the seconds before it: first within its hour, then over the
hours. A busy hour is thus spread over its seconds, and the carries run over
tables bounded by the time span, not by the number of rows. The rows themselves
are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.functions.timefns import hour_start
from hourgrid.operators.grid import join_on_keys

SECOND = "_ff_second"


def _within_seconds(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], time_col: str,
                    by: Sequence[str]) -> DataFrame:
    """Fill ``cols`` inside each second and mark its last row, which then holds the second's last values."""
    if not order_by or order_by[0] != time_col:
        raise ValueError("order_by must start with time_col")
    second = Window.partitionBy(*by, SECOND).orderBy(*order_by)
    upto = second.rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn(SECOND, F.date_trunc("second", F.col(time_col)).cast("timestamp_ntz"))
    return d.select("*", F.lead(F.lit(False), 1, True).over(second).alias("_ff_is_last"),
                    *(F.last(c, ignorenulls=True).over(upto).alias(f"_ff_{c}") for c in cols))


def _carried(seconds: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """For each second the last value of each column before it, as ``_in_COLUMN``, from the last values inside each."""
    def before(order: str, name: str, *keys: str) -> list[Column]:
        past = Window.partitionBy(*by, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.last(f"_ff_{c}", ignorenulls=True).over(past).alias(f"{name}_{c}") for c in cols]

    timed = seconds.withColumn("_hour", hour_start(SECOND))
    hours = timed.groupBy(*by, "_hour").agg(
        *(F.max_by(f"_ff_{c}", F.when(F.col(f"_ff_{c}").isNotNull(), F.col(SECOND))).alias(f"_ff_{c}") for c in cols))
    hours = hours.select(*by, "_hour", *before("_hour", "_earlier"))
    in_hour = timed.select(*by, SECOND, "_hour", *before(SECOND, "_same", "_hour"))
    return join_on_keys(in_hour, hours, [*by, "_hour"], "left").select(
        *by, SECOND, *(F.coalesce(f"_same_{c}", f"_earlier_{c}").alias(f"_in_{c}") for c in cols))


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], time_col: str,
                 by: Sequence[str] = ()) -> DataFrame:
    """Replace nulls in ``cols`` with the nearest earlier non-null value.

    Order is ``order_by`` within each ``by`` series; its first column must be
    ``time_col`` (or order the same way). Nulls before any value stay null.
    """
    filled = _within_seconds(df, cols, order_by, time_col, by)
    lasts = filled.where("_ff_is_last").select(*by, SECOND, *(f"_ff_{c}" for c in cols))
    carry = _carried(lasts, cols, by)
    # Without series keys a plain equality keeps the rows where the window has put them.
    out = join_on_keys(filled, carry, [*by, SECOND], "left") if by else filled.join(carry, SECOND, "left")
    return out.withColumns({c: F.coalesce(f"_ff_{c}", f"_in_{c}") for c in cols}).select(*df.columns)


def forward_filled_totals(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], time_col: str,
                          by: Sequence[str] = ()) -> DataFrame:
    """What each clock hour's rows add up to once ``cols`` are filled forward, without filling the rows.

    Returns ``by``, ``time_col`` (the hour), ``rows``, and for each column
    ``sum_COLUMN`` and ``open_COLUMN``, the rows that no earlier value could fill.
    Rows before a second's first value are counted, and get their value once that
    is known: from an earlier second of the hour, or else from an earlier hour.
    Each step runs over the few rows that the one before it left.
    """
    def filled_between(parts: DataFrame, order: str, *keys: str) -> DataFrame:
        past = Window.partitionBy(*by, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        new = {}
        for c in cols:
            value = F.last(f"last_{c}", ignorenulls=True).over(past)
            new[f"sum_{c}"] = F.col(f"sum_{c}") + F.coalesce(value * F.col(f"open_{c}"), F.lit(0))
            new[f"open_{c}"] = F.when(value.isNull(), F.col(f"open_{c}")).otherwise(0)
        return parts.withColumns(new)

    rows = _within_seconds(df, cols, order_by, time_col, by)
    seconds = rows.groupBy(*by, SECOND).agg(F.count(F.lit(1)).alias("rows"), *(part for c in cols for part in (
        F.coalesce(F.sum(f"_ff_{c}"), F.lit(0)).alias(f"sum_{c}"), F.count_if(F.col(f"_ff_{c}").isNull()).alias(f"open_{c}"),
        F.max(F.when(F.col("_ff_is_last"), F.col(f"_ff_{c}"))).alias(f"last_{c}"))))
    timed = filled_between(seconds.withColumn("_hour", hour_start(SECOND)), SECOND, "_hour")
    hours = timed.groupBy(*by, "_hour").agg(F.sum("rows").alias("rows"), *(part for c in cols for part in (
        F.sum(f"sum_{c}").alias(f"sum_{c}"), F.sum(f"open_{c}").alias(f"open_{c}"),
        F.max_by(f"last_{c}", F.when(F.col(f"last_{c}").isNotNull(), F.col(SECOND))).alias(f"last_{c}"))))
    return filled_between(hours, "_hour").withColumnRenamed("_hour", time_col).drop(*(f"last_{c}" for c in cols))
