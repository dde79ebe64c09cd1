"""Prepare documents for training: from raw texts to batches of similar length.

Stages run in order, each on everything that the one before it kept: drop texts
in no known language, keep one of each group of near copies, drop texts that
hold benchmark items, mask personal data, and pack the rest into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourgrid.llm import language, near_dups, packing, personal_data, tilings
from hourgrid.llm.corpus import read_table, small_batches, stored, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.4) -> DataFrame:
    """Drop documents without a letter or with no language at ``least`` this likely; fill in a missing ``lang``.

    Languages are learnt from the documents that name theirs. Where none does, every text with a letter stays.
    """
    small_batches(spark)
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    known = language.predict(whole, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least))
    columns = [F.coalesce("doc.lang", "lang_pred").alias("lang") if c == "lang" else F.col("doc")[c].alias(c)
               for c in docs.columns]
    return known.select(columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    small_batches(spark)
    groups = stored(near_dups.near_duplicate_groups(docs, words=5, percent=80), "near_dup_groups")
    kept = without(docs, groups.where("not kept"))
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return without(docs, tilings.benchmark_leaks(docs, read_table(spark, folder, "benchmark", "item_id", "text")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring ``n_chars`` up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut texts to the sequence length in tokens and put each piece into a batch of pieces of similar length."""
    return packing.pack(stored(packing.cut_texts(docs), "sequences"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; each result is written to the shared work folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
