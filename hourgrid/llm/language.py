"""Identify the language of texts: sparse logistic regression on character n-grams.

Features are hashed character n-grams (1 to 3 letters) weighted by TF-IDF. The
multinomial model is trained with follow-the-regularised-leader, whose elastic
net keeps most weights at zero; a temperature, fitted on rows kept aside, turns
its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import hash_share

BUCKETS = 1 << 15
UNKNOWN = "und"
MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))  # odd constants that spread hashes
# Digits, punctuation and blanks all read as a space, so that only letters tell languages apart.
LETTERS = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's n-grams fall into, and how often."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, LETTERS[np.minimum(codes, 127)], codes)
    codes = codes[(codes != 32) | np.append(True, codes[:-1] != 32)]
    one = codes * MIX[0]
    two = (one[:-1] ^ codes[1:]) * MIX[1]
    three = (two[:-1] ^ codes[2:]) * MIX[2]
    counts = sum(np.bincount(h >> np.uint32(17), minlength=BUCKETS) for h in (one, two, three))
    found = np.flatnonzero(counts)
    return found, counts[found]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language; ``idf`` weighs the buckets."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[found]
        return x / max(np.sqrt(x @ x), 1e-9)

    def logits(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.features(found, counts) @ self.weights[found] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without a letter or a learnt language."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits(*ngrams(text)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def bucket_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all rows of ``docs``, counted before it is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[ngrams(text or "")[0]] += 1
            rows += len(batch)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": [*found, -1], "docs": [*seen[found], rows]})

    counted = docs.select("text").mapInPandas(count, "bucket int, docs long").groupBy("bucket").agg(
        F.sum("docs").alias("docs")).toPandas()
    total = int(counted.loc[counted["bucket"] == -1, "docs"].sum())
    seen = np.zeros(BUCKETS)
    counted = counted[counted["bucket"] >= 0]
    seen[counted["bucket"]] = counted["docs"]
    return np.log((1 + total) / (1 + seen)) + 1


def train(docs: DataFrame, rows_per_language: int = 1500, epochs: int = 4, rate: float = 0.5,
          lasso: float = 0.02, ridge: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit a model on ``docs`` (doc_id, text, lang).

    Document frequencies come from all rows; the weights from a sample of about
    ``rows_per_language`` rows per language, a fifth of which fits the
    temperature. Rows with a null language or no letter are left out.
    """
    docs = docs.where("lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, rows_per_language / r["count"]) for r in docs.groupBy("lang").count().collect()}
    languages = sorted(shares)
    idf = bucket_weights(docs)
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    if len(languages) < 2:
        return model

    def pack(texts: pd.Series) -> pd.DataFrame:
        grams = [ngrams(t) if has_letter(t) else (np.array([], int), np.array([], int)) for t in texts]
        return pd.DataFrame({"found": [f.astype("uint16").tobytes() for f, _ in grams],
                             "counts": [c.astype("float32").tobytes() for _, c in grams]})

    share = F.create_map(*(x for lang, s in shares.items() for x in (F.lit(lang), F.lit(s))))[F.col("lang")]
    sample = (docs.where(hash_share(F.col("doc_id"), share))
              .select("doc_id", "lang", F.pandas_udf(pack, "found binary, counts binary")("text").alias("grams"))
              .select("doc_id", "lang", "grams.*").toPandas().sort_values(["doc_id", "lang"]))
    rows = [(np.frombuffer(f, np.uint16), np.frombuffer(c, np.float32), languages.index(lang))
            for f, c, lang in zip(sample["found"], sample["counts"], sample["lang"], strict=True) if len(f)]
    order = np.random.default_rng(seed).permutation(len(rows))
    aside, fit = order[: len(rows) // 5], order[len(rows) // 5:]

    # Per weight: z gathers gradients, n their squares; weights follow from both.
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for epoch in range(epochs):
        for i in np.roll(fit, epoch * 7919):
            found, counts, truth = rows[i]
            x = model.features(found, counts)
            w, p = model.weights[found], softmax(x @ model.weights[found] + model.bias)
            p[truth] -= 1
            grad = np.outer(x, p)
            new = n[found] + grad**2
            z[found] += grad - (np.sqrt(new) - np.sqrt(n[found])) / rate * w
            n[found] = new
            shrunk = np.sign(z[found]) * np.maximum(np.abs(z[found]) - lasso, 0)
            model.weights[found] = -shrunk / (ridge + (1 + np.sqrt(new)) / rate)
            model.bias -= 0.01 * p
    if len(aside):
        logits = [(model.logits(*rows[i][:2]), rows[i][2]) for i in aside]
        model.temperature = min(np.geomspace(0.05, 5, 40), key=lambda t: -sum(
            np.log(max(softmax(x / t)[y], 1e-12)) for x, y in logits))
    model.weights = model.weights.astype("float32")
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the text alone, replacing columns of those names.

    A null text, or one without any letter, gets ``und`` with score 0. Repeated
    rows stay repeated.
    """
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    guessed = docs.withColumn("lang_pred", F.pandas_udf(guess, "lang_pred string, score double")("text"))
    return guessed.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang_pred"))
