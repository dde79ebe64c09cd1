"""Runnable jobs over the text tables: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourgrid.llm import language, near_dups, packing, personal_data, rule_forest, secret_scan, tilings
from hourgrid.llm import cross_entropy, divergence, fingerprints, grades, simplex_clusters
from hourgrid.llm.corpus import read_table, span_digest, stored
from hourgrid.llm.token_counts import default_model, token_count


def guessable_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, positions and the highest guess cost of a credential value."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", *span_digest("secret_spans", secret_scan.KINDS[:3]), "top_guess_cost")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document of it is kept."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return near_dups.near_duplicate_groups(docs, words=3, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in any order, with the share covered."""
    return tilings.benchmark_leaks(read_table(spark, folder, "documents", "doc_id", "text"),
                                   read_table(spark, folder, "benchmark", "item_id", "text"))


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, cut to the sequence length, in a batch of sequences of similar length."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return packing.pack(stored(packing.cut_texts(docs).select("doc_id", "length", "piece"), "sequence_lengths"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and positions."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", *span_digest("personal_spans", personal_data.BASE_KINDS))


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and subword tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), default_model()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def cross_entropy_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good documents predicts each document than a model of all does."""
    return cross_entropy.score_documents(read_table(spark, folder, "documents", "doc_id", "text"),
                                         read_table(spark, folder, "labels").where("quality = 1 and toxic = 0"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    judged = rule_forest.judge_by_rules(read_table(spark, folder, "documents", "doc_id", "text"),
                                        read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomaly")


def expected_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chance of each grade or better, and whether it is kept."""
    return grades.grade_documents(read_table(spark, folder, "documents", "doc_id", "text"),
                                  grades.ratings(read_table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    known = docs.where("not held_out and lang is not null").select("doc_id", "text", "lang")
    model = language.train(known)
    return language.predict(docs.select("doc_id", "text", "held_out"), model).drop("text")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every complete embedding, its distance, and the sums over its cluster and over all."""
    return simplex_clusters.cluster_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.audit_sources(read_table(spark, folder, "documents", "lang", "source", "text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document as it is and edited, and how alike these and the next document's are."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents", "doc_id", "text"))
