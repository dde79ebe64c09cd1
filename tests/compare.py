"""Helpers that compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("trip_records", "hourly_demand_feed", "taxi_zones")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    return x == y


def _row_close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff_rows(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, digits: int = 9) -> str | None:
    """None when both hold the same rows (any order, doubles to ``digits`` significant digits)."""
    if list(spark_pdf.columns) != list(sql_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(sql_pdf.columns)}"
    a, b = _rows(spark_pdf, digits), _rows(sql_pdf, digits)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _row_close(x, y)]
    if bad:
        return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"
    return None


def spark_rows(df) -> pd.DataFrame:
    """Collect a (small) Spark result as pandas through Arrow; wall-clock times stay as they are."""
    return df.toPandas()
