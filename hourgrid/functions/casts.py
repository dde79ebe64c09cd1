"""Narrowing casts with the null and overflow rules of the demand jobs.

Float-to-integer casts truncate toward zero. A value outside the target
type's range fails the job instead of wrapping around, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of the integral Spark types.
INT_RANGES = {
    "tinyint": (-(2 ** 7), 2 ** 7 - 1),
    "smallint": (-(2 ** 15), 2 ** 15 - 1),
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
}


def narrow(c: Column, type_name: str, name: str = "value") -> Column:
    """Truncate toward zero and cast to ``type_name``; out-of-range fails."""
    lo, hi = INT_RANGES[type_name]
    # Anything that truncates into [lo, hi] lies strictly inside (lo - 1, hi + 1).
    bad = (c <= F.lit(lo - 1)) | (c >= F.lit(hi + 1))
    msg = F.concat(F.lit(f"{name} out of {type_name} range: "), c.cast("string"))
    return F.when(bad, F.raise_error(msg)).otherwise(c.cast(type_name))
