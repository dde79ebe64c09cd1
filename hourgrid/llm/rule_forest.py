"""Drop anomalous documents: an isolation forest over the statistics that quality rules look at.

Every text is summed up in a few counts (words, symbols, repeated lines,
repeated word windows, capitals ...). Trees of random splits, each grown on a
small random sample, isolate unusual rows after few splits. The verdict's
threshold comes from labelled documents: it is the one that catches most poor
documents for the good ones it loses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import bounded_sample, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct")
BLANKS = b" \t\n\x0b\x0c\r"
IS_BLANK, IS_UPPER, IS_MARK = (np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    BLANKS, bytes(range(65, 91)), bytes(c for c in range(33, 127) if not chr(c).isalnum())))
STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that mixes the bits of a hash


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (ids[:-2] * STEP ^ ids[1:-1]) * STEP ^ ids[2:]
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[where] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``; all 0 for a null or empty text."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode()
    words = raw.split()
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(BLANKS.decode())]
    return (len(words), len(text) - int(chars[IS_BLANK].sum()), sum(int(chars[ord(c)]) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), int(chars[IS_UPPER].sum()), int(chars[IS_MARK].sum()),
            len(set(words)))


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``COUNTS`` (long), replacing any of the same names."""
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")

    udf = F.pandas_udf(count, ", ".join(f"{c} long" for c in COUNTS))
    rest = docs.select(*(c for c in docs.columns if c not in COUNTS), udf(F.col(text)).alias("__counts"))
    return rest.select(*(c for c in rest.columns if c != "__counts"), "__counts.*")


def rule_features(counts: pd.DataFrame) -> np.ndarray:
    """One row of rates per document, so that a document's length alone is not unusual."""
    words = counts["n_words"].to_numpy(float)
    chars = np.maximum(counts["word_chars"].to_numpy(float), 1)
    per_word = np.maximum(words, 1)
    return np.column_stack([
        # Squares keep one repeated line of a short text from standing out.
        counts["n_symbols"] / per_word, (counts["n_repeat_words"] / per_word) ** 2, counts["n_upper"] / chars,
        counts["n_marks"] / chars, chars / per_word,
        # Vocabulary grows with the square root of the length in normal prose.
        counts["n_distinct"] / per_word ** 0.5 / (1 + np.log1p(per_word))])


@dataclass
class IsolationForest:
    """Random split trees in flat arrays; ``depth`` holds the expected path length at each leaf."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    usual: float

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = 200, size: int = 256, seed: int = 7) -> IsolationForest:
        """Grow trees on random samples of ``size`` rows; node i has the children 2i+1 and 2i+2."""
        rng, size = np.random.default_rng(seed), max(1, min(size, len(rows)))
        levels = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (levels + 1) - 1
        feature, split, depth = np.zeros((trees, nodes), int), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
        for t in range(trees):
            open_nodes = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])] if len(rows) else []
            while open_nodes:
                node, level, part = open_nodes.pop()
                depth[t, node] = level + path_length(len(part))
                low, high = part.min(0), part.max(0)
                wide = np.flatnonzero(high > low)
                if level == levels or not len(wide):
                    continue
                f = rng.choice(wide)
                at = rng.uniform(low[f], high[f])
                left = part[:, f] <= at
                feature[t, node], split[t, node] = f, at
                open_nodes += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(feature, split, depth, max(path_length(size), 1e-9))

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Score between 0 and 1 for each row; the higher, the sooner random splits isolate it."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth, strict=True):
            node = np.zeros(len(rows), int)
            while True:
                inner = split[node] < np.inf
                if not inner.any():
                    break
                right = rows[every, feature[node]] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def path_length(n: int) -> float:
    """Mean depth of a search that fails in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def calibrated_threshold(scored: DataFrame, good: str, score: str, good_weight: float) -> float:
    """The score above which rows are dropped: it catches most poor rows for the good ones it loses.

    Maximises the caught share of the poor rows less ``good_weight`` times the
    lost share of the good ones, over all labelled rows. They are counted in
    10,000 steps of the score, so what comes to the driver is bounded. Infinity
    (drop nothing) unless there are both good and poor rows.
    """
    steps = 10_000
    bins = (scored.groupBy(F.ceil(F.col(score) * steps).cast("int").alias("step"))
            .agg(F.count_if(F.col(good)).alias("good"), F.count_if(~F.col(good)).alias("poor"))
            .toPandas().sort_values("step", ascending=False))
    if not bins["good"].sum() or not bins["poor"].sum():
        return float("inf")
    gain = (bins["poor"].cumsum() / bins["poor"].sum() - good_weight * bins["good"].cumsum() / bins["good"].sum())
    best = int(gain.to_numpy().argmax())
    return float((bins["step"].iloc[best] - 1) / steps) if gain.iloc[best] > 0 else float("inf")


def judge_by_rules(docs: DataFrame, labels: DataFrame, good_weight: float = 5.0, sample_rows: int = 20_000) -> DataFrame:
    """Per document the counts, ``base_failed``, the ``anomaly`` score and whether it is ``kept``.

    ``labels`` has doc_id and quality (1 good, 0 poor). A document fails the
    base rules with fewer than 50 words or with more than half of its words in
    repeated windows. Trees are grown on documents that pass the base rules:
    ``sample_rows`` of them at most. A null text counts as no words and fails.
    Without labels nothing but the base rules drops a document. Repeated rows
    stay repeated; the result has doc_id and the judged columns only.
    """
    counted = with_text_counts(docs.select("doc_id", "text")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "rule_counts")

    passed = counted.where(~F.col("base_failed"))
    sample = bounded_sample(passed, "doc_id", sample_rows).select(*COUNTS).toPandas()
    forest = IsolationForest.grow(rule_features(sample))

    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.anomaly(rule_features(pd.concat(columns, axis=1, keys=COUNTS))))

    scored = counted.withColumn("anomaly", F.pandas_udf(score, "double")(*COUNTS))
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    rated = scored.where(~F.col("base_failed")).join(known, "doc_id")
    threshold = calibrated_threshold(rated, "good", "anomaly", good_weight)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= F.lit(threshold)))
