"""Grade documents on an ordered scale from hashed words.

One weight per hashed word places a document on a line; ordered thresholds cut
the line into grades (a cumulative-link model). That gives the chance of each
grade or better and the expected grade, so that users can select by either.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import bounded_sample

BUCKETS = 1 << 20
TOKEN = re.compile(rb"[a-z\x80-\xff]+|[!-/:-@\[-`{-~]+|[0-9]+")
MARKS = frozenset(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
GRADES = ("toxic", "poor", "good")


def ratings(labels: DataFrame) -> DataFrame:
    """Labels (quality 0/1, toxic 0/1) as one grade per document: 0 toxic, 1 poor, 2 good; the worst counts."""
    grade: Column = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).where("grade is not null")


def word_buckets(text: str | None) -> np.ndarray:
    """Buckets of the distinct words and marks of a text, and of the shares of repeats, marks and capitals."""
    if not text:
        return np.array([], np.int64)
    tokens = TOKEN.findall(text.lower().encode("utf-8", "surrogatepass"))
    total = max(len(tokens), 1)
    again = sum(a == b for a, b in zip(tokens, tokens[1:], strict=False))
    shares = {"again": again / total, "marks": sum(t[0] in MARKS for t in tokens) / total,
              "capitals": sum(map(str.isupper, text)) / len(text)}
    shapes = [f"{name} share {int(share * 10)}".encode() for name, share in shares.items()]
    words = {*tokens, *shapes}
    return np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class GradeModel:
    """Shared word weights and the ordered thresholds between grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, buckets: np.ndarray) -> np.ndarray:
        """The chance of grade 1 or better, of 2 or better, and so on."""
        return sigmoid(self.weights[buckets].sum() - self.cuts)


def fit(rows: list[tuple[np.ndarray, int]], grades: int = len(GRADES), epochs: int = 5, rate: float = 0.1,
        lasso: float = 1.0, ridge: float = 0.1, seed: int = 3) -> GradeModel:
    """Fit by stochastic gradients; the lasso keeps words that say nothing at exactly zero."""
    model = GradeModel(np.zeros(BUCKETS), np.linspace(-2.0, -1.0, grades - 1))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, grade = rows[i]
            above = np.concatenate([[1.0], model.at_least(found), [0.0]])
            high, low = above[grade], above[grade + 1]
            # Derivative of the log-likelihood's negative by the position on the line.
            slope = high + low - 1
            new = n[found] + slope**2
            z[found] += slope - (np.sqrt(new) - np.sqrt(n[found])) / rate * model.weights[found]
            n[found] = new
            shrunk = np.sign(z[found]) * np.maximum(np.abs(z[found]) - lasso, 0)
            model.weights[found] = -shrunk / (ridge + (1 + np.sqrt(new)) / rate)
            gap = max(high - low, 1e-9)
            if grade:
                model.cuts[grade - 1] -= 0.02 * high * (1 - high) / gap
            if grade < grades - 1:
                model.cuts[grade] += 0.02 * low * (1 - low) / gap
            model.cuts = np.maximum.accumulate(model.cuts)
    return model


def grade_documents(docs: DataFrame, rated: DataFrame, sample_rows: int = 20_000, least: float = 0.5) -> DataFrame:
    """Per document ``expected_grade``, ``p_poor_or_better``, ``p_good`` and ``kept`` (p_good of ``least`` or more).

    ``rated`` has doc_id and grade. The model is fitted on about ``sample_rows``
    rated documents at most and applied to every document. A null or empty text
    has no words and gets the scale's middle chances; without any ratings every
    document does. Repeated rows stay repeated.
    """
    buckets = F.pandas_udf(lambda texts: pd.Series([word_buckets(t).astype("int32").tobytes() for t in texts]), "binary")
    sample = (docs.join(F.broadcast(bounded_sample(rated, "doc_id", sample_rows)), "doc_id")
              .select("doc_id", "grade", buckets("text").alias("found")).toPandas().sort_values("doc_id"))
    model = fit([(np.frombuffer(f, np.int32), int(g)) for f, g in zip(sample["found"], sample["grade"], strict=True)])
    used = np.flatnonzero(model.weights)
    weights, cuts = model.weights[used].astype("float32"), model.cuts

    def grade(texts: pd.Series) -> pd.DataFrame:
        all_weights = np.zeros(BUCKETS, np.float32)
        all_weights[used] = weights
        fitted = GradeModel(all_weights, cuts)
        chances = np.array([fitted.at_least(word_buckets(t)) for t in texts]).reshape(-1, len(cuts))
        return pd.DataFrame({"expected_grade": chances.sum(1), "p_poor_or_better": chances[:, 0], "p_good": chances[:, 1]})

    udf = F.pandas_udf(grade, "expected_grade double, p_poor_or_better double, p_good double")
    graded = docs.select("doc_id", udf("text").alias("grade")).select("doc_id", "grade.*")
    return graded.withColumn("kept", F.col("p_good") >= least)
