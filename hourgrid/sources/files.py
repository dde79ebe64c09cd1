"""Month tokens in delivered file names.

Monthly deliveries name their month as ``YYYY-MM`` somewhere in the base
name, in forms such as ``trips_2025-01.parquet``,
``trips_2025-02_february.parquet`` or ``trips_2025-03_(march).parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year and a calendar month, as written in delivered file names.
MONTH_TOKEN = r"((19|20)\d{2}-(0[1-9]|1[0-2]))"


def base_name(path: Column) -> Column:
    """The last path component of a file path."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def file_month(path: Column) -> Column:
    """First day of the month named in the file's base name, or null if none."""
    token = F.regexp_extract(base_name(path), MONTH_TOKEN, 1)
    return F.when(token != "", F.to_date(F.concat(token, F.lit("-01")), "yyyy-MM-dd"))


def file_month_start(path: Column, strict: bool = True) -> Column:
    """Midnight of the named month's first day as ``timestamp_ntz``.

    With ``strict`` a base name without a month fails the job.
    """
    month = file_month(path)
    if strict:
        month = F.when(month.isNull(),
                       F.raise_error(F.concat(F.lit("file name holds no YYYY-MM month: "), path))
                       ).otherwise(month)
    return month.cast("timestamp_ntz")
