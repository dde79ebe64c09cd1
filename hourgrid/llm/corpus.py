"""What the text operators share: table readers, stored intermediates and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourgrid.session import work_dir
from hourgrid.sources.tables import table_path


BATCH_ROWS = 1000  # texts that a Python worker holds at once; some are long


def small_batches(spark: SparkSession) -> None:
    """Let the session pass texts to Python workers in batches of ``BATCH_ROWS`` at most."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns (default: all) of a Parquet table in ``folder``."""
    small_batches(spark)
    df = spark.read.parquet(table_path(folder, table))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Several passes over the result then share one computation, and losing an
    executor costs no recomputation of what lies before it.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``; rows without a doc_id stay.

    A list of up to ``broadcast_rows`` ids is sent to every task, a longer one is
    joined by a shuffle.
    """
    ids = stored(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped_ids")
    return docs.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, "doc_id", "left_anti").select(docs.columns)


def hash_share(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(buckets)) < share * F.lit(buckets)


def bounded_sample(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key``; all of them when there are fewer."""
    total = df.count() if total is None else total
    return df if total <= rows else df.where(hash_share(F.col(key), rows / total))


def span_digest(spans: str, base: tuple[str, ...]) -> list[Column]:
    """Columns that sum up an array of (kind, start, end): a count per base kind, a hash of the base spans, all as text."""
    def text(kept: Column) -> Column:
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return [*counts, F.sha2(text(of(*base)), 256).alias("base_sha256"), text(F.col(spans)).alias("spans")]
