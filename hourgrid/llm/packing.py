"""Pack texts into training batches of similar length, with the least padding.

Texts are cut to the longest allowed sequence, in tokens. The lengths of all sequences form
one histogram; dynamic programming over it finds the bucket boundaries for which
padding every sequence to its bucket's length wastes fewest tokens. Inside each
bucket, sequences fill batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.llm.token_counts import token_pieces


def cut_texts(docs: DataFrame, longest: int = 8192, model_path: str | None = None) -> DataFrame:
    """Split ``text`` into pieces of ``longest`` tokens at most; joined again, the pieces give the text.

    Adds ``piece`` (0, 1, ...) and ``length``, the tokens of the piece. Cuts lie
    behind a blank where there is one. An empty or null text stays one piece of
    length 0.
    """
    rest = [c for c in docs.columns if c not in ("text", "piece", "length")]
    cut = docs.select(*rest, "text", F.posexplode(token_pieces(F.col("text"), longest, model_path)).alias("piece", "__cut"))
    text = F.substring("text", F.col("__cut.start") + 1, F.col("__cut.chars"))
    return cut.select(*rest, "piece", text.alias("text"), F.col("__cut.length").alias("length"))


def cut_lengths(docs: DataFrame, longest: int = 8192) -> DataFrame:
    """As ``cut_texts``, but from a ``length`` column alone, without the texts."""
    length = F.coalesce(F.col("length"), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(length / longest) - 1, F.lit(0)).cast("int")
    cut = docs.withColumn("length", length).withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    return cut.withColumn("length", F.least(F.lit(longest), F.col("length") - F.col("piece") * longest))


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length ranges for which padding is least; lengths ascend."""
    sizes, n = np.array(lengths, float), np.array(counts, float)
    rows = np.concatenate([[0], n.cumsum()])
    tokens = np.concatenate([[0], (n * sizes).cumsum()])
    cost, back = np.full(len(sizes) + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, len(sizes))):
        new, start = np.full_like(cost, np.inf), np.zeros(len(cost), int)
        new[0] = 0
        for end in range(1, len(cost)):
            # Sequences from `begin` on are padded to the length at `end`.
            padded = cost[:end] + sizes[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            start[end] = padded.argmin()
            new[end] = padded[start[end]]
        cost = new
        back.append(start)
    ends, end = [], len(sizes)
    for start in reversed(back):
        if end == 0:
            break
        ends.append(int(sizes[end - 1]))
        end = start[end]
    return ends[::-1]


def pack(sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536, longest: int = 8192,
         rows_per_group: int = 20_000) -> DataFrame:
    """Add ``padded_length`` and ``batch`` to every sequence.

    Sequences (doc_id, length and perhaps piece) longer than ``longest`` are cut
    first. All sequences of a batch share ``padded_length``, and their padded
    tokens stay within ``token_budget``. Sequences of length 0 are in no batch
    (both columns null). Batches form inside groups of about ``rows_per_group``
    sequences of one bucket, so no task holds a whole bucket; each group may end
    with one batch that isn't full. The histogram that comes to the driver has
    ``longest`` rows at most.
    """
    if "piece" not in sequences.columns:
        sequences = cut_lengths(sequences, longest)
    histogram = sorted(map(tuple, sequences.where("length > 0").groupBy("length").count().collect()))
    if not histogram:
        return sequences.withColumns({"padded_length": F.lit(None).cast("long"), "batch": F.lit(None).cast("string")})
    ends = best_boundaries(*map(list, zip(*histogram, strict=True)), buckets)

    padded = groups = F.lit(None).cast("long")
    for low, end in reversed(list(zip([0, *ends], ends, strict=False))):
        rows = sum(n for length, n in histogram if low < length <= end)
        fits = F.col("length") <= end
        padded = F.when(fits, F.lit(end).cast("long")).otherwise(padded)
        groups = F.when(fits, F.lit(-(-rows // rows_per_group)).cast("long")).otherwise(groups)
    place = F.xxhash64("doc_id", "piece")
    keyed = sequences.withColumn("padded_length", F.when(F.col("length") > 0, padded)).withColumn(
        "__group", F.when(F.col("length") > 0, F.pmod(place, groups)).otherwise(place))
    order = Window.partitionBy("padded_length", "__group").orderBy("doc_id", "piece")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("padded_length")))
    number = F.floor((F.row_number().over(order) - 1) / per_batch)
    batch = F.when(F.col("length") > 0, F.concat_ws("-", "padded_length", "__group", number))
    return keyed.withColumn("batch", batch).drop("__group")
