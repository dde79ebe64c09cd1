"""Table profiles: shape, column info, missing values and duplicates.

Column-wise profiles run as one aggregate over the table (one partial
buffer per task), then the single result row is unpivoted into one row
per column. Row-wise profiles are plain projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count, column count and column names in table order."""
    names = F.array(*[F.lit(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), names.alias("column_names"))


def _per_column(df: DataFrame, exprs: dict[str, object], value_name: str, value_type: str) -> DataFrame:
    """Evaluate one aggregate per column in a single pass; one row per column."""
    one = df.agg(*[e.alias(f"_c{i}") for i, e in enumerate(exprs.values())])
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                               F.col(f"_c{i}").cast(value_type).alias(value_name))
                      for i, c in enumerate(exprs)])
    return one.select(F.explode(pairs).alias("p")).select("p.position", "p.column", f"p.{value_name}")


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name and non-null count."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = _per_column(df, {c: F.count(F.col(c)) for c in df.columns}, "non_null", "bigint")
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return counts.select(F.col("position").cast("int").alias("position"), "column",
                         type_map[F.col("column")].alias("type"), "non_null")


def null_count_by_column(df: DataFrame) -> DataFrame:
    """Per column: the number of null cells (a floating NaN is not null)."""
    counts = _per_column(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "nulls", "bigint")
    return counts.select("column", "nulls")


def null_histogram_columns(null_counts: DataFrame) -> DataFrame:
    """How many columns have each distinct number of nulls."""
    return null_counts.groupBy("nulls").agg(F.count(F.lit(1)).cast("bigint").alias("columns"))


def null_cells(df: DataFrame, cols: Sequence[str] | None = None):
    """Number of null cells of a row, over ``cols`` (default: all columns)."""
    cols = list(cols) if cols is not None else df.columns
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int")


def null_count_by_row(df: DataFrame, key: str) -> DataFrame:
    """Per row: its key and its number of null cells."""
    return df.select(key, null_cells(df).alias("nulls"))


def null_histogram_rows(df: DataFrame) -> DataFrame:
    """How many rows have each distinct number of null cells (aggregated partially per task)."""
    return (df.select(null_cells(df).alias("nulls"))
              .groupBy("nulls").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def null_mask(df: DataFrame, key: str) -> DataFrame:
    """Cell-level mask: the key, then every other column as ``is null``."""
    return df.select(key, *[F.col(c).isNull().alias(c) for c in df.columns if c != key])


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows (nulls equal), distinct keys and rows beyond the first copy.

    Rows are told apart by the key and two 64-bit hashes of all values (and of
    which ones are null), so only those are shuffled, not whole rows.
    """
    cols = [F.col(c) for c in df.columns]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    hashes = [F.xxhash64(nulls, *cols).alias("_h1"), F.xxhash64(F.lit("second"), *reversed(cols), nulls).alias("_h2")]
    per_row = df.select(key, *hashes).groupBy(key, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct(F.col(key)).cast("bigint").alias("distinct_records"),
    ).select("rows", "distinct_rows", "distinct_records",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")).na.fill(0)


def duplicate_flag_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """First occurrences against repeats of ``key`` (null is one key value); empty groups omitted."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
    totals = per_key.agg(F.count(F.lit(1)).cast("bigint").alias("_first"),
                         F.sum(F.col("_c") - 1).cast("bigint").alias("_repeat"))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit(False).alias("is_repeat"), F.col("_first").alias("rows")),
        F.struct(F.lit(True).alias("is_repeat"), F.col("_repeat").alias("rows")))).alias("g"))
    return rows.select("g.is_repeat", "g.rows").where(F.col("rows") > 0)
