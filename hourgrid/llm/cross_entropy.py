"""Score documents by how much a target model prefers them over a background model.

Two bigram models with the same smoothing are counted over the corpus: the target
from chosen documents, the background from all. A document's score is its
cross-entropy per word under the target less that under the background; the
lower, the more it is like the target. A document's own counts are taken out
before it is scored, so having been counted gives no advantage.

Every word and every pair of words has its own count, however large the corpus.
Texts are dealt into portions. Each portion sends its counts of every word and
pair that it holds, once each, to the range of hashes where they are added up,
and gets the sums back in the same order. A word in every text therefore
travels once a portion, and no task holds more than a portion or a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import stored

MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that tells a pair from its reverse
START = b"\n"  # stands before the first word of a text; no word can equal it
TRUST = 4.0  # the fewer times the preceding word was seen, the more the plain word frequency counts
ROW_BYTES = 16  # what a row without text adds to its portion
PORTIONS_A_RANGE = 2  # portions whose words and pairs would fill one range of hashes
SIDES = ("n", "n_target")  # counts over all documents, and over those of the target


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, with ``START`` before each text that has any, told apart by 64-bit hashes.

    Returns for every word its text's position, its hash and whether it is a real
    word, and for every real word the hash of it with the word before.
    """
    split = [(text or "").lower().encode().split() for text in texts]
    split = [[START, *words] if words else words for words in split]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = pd.util.hash_array(np.fromiter(chain.from_iterable(split), object, lengths.sum()), categorize=False)
    doc = np.repeat(np.arange(len(split)), lengths)
    real = np.diff(doc, prepend=-1) == 0
    return doc, words, real, words[np.flatnonzero(real) - 1] * MIX + words[real]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as many bytes as the largest needs: the low bytes of all, then the next, and so on."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").reshape(-1, 1).view(np.uint8).T[:width].tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    columns = np.frombuffer(raw, np.uint8, offset=1).reshape(raw[0], -1)
    numbers = np.zeros((columns.shape[1], 8), np.uint8)
    numbers[:, :raw[0]] = columns.T
    return numbers.view("<u8").ravel()


def deal(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each portion of about ``size`` bytes of text: its rows, compressed. A longer text ends a portion."""
    def portions() -> Iterator[pa.Table]:
        held, total = [], 0
        for batch in batches:
            start = 0
            for row, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
                total += (length or 0) + ROW_BYTES
                if total >= size:
                    yield pa.Table.from_batches([*held, batch.slice(start, row - start)])
                    held, total, start = [], 0, row
            held.append(batch.slice(start))
        if total:
            yield pa.Table.from_batches(held)

    first = TaskContext.get().partitionId() << 32
    for number, rows in enumerate(portions(), first):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(rows)
        yield pa.RecordBatch.from_pydict({"portion": [number], "texts": [sink.getvalue().to_pybytes()]})


def opened(texts: bytes) -> pa.Table:
    """The rows (doc_id, text, target) of a portion."""
    return pa.ipc.open_stream(texts).read_all()


def ask(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """A portion's counts of its words and of its pairs, in order of their hashes, a row for each range of these."""
    for portion, texts in ((row["portion"], row["texts"]) for batch in batches for row in batch.to_pylist()):
        rows = opened(texts)
        doc, words, real, pairs = encode(rows["text"].to_pylist())
        target = rows["target"].to_numpy()[doc]
        for is_word, keys, chosen in ((True, words, target), (False, pairs, target[real])):
            found, at = np.unique(keys, return_inverse=True)
            counts = np.stack([np.bincount(at, minlength=len(found)), np.bincount(at[chosen], minlength=len(found))])
            places, starts = np.unique((found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
            slices = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(found)], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "portion": pa.array([portion] * len(places), pa.int64()), "is_word": pa.array([is_word] * len(places), pa.bool_()),
                "place": places.astype(np.int64), "least": found[starts].view(np.int64),
                # Hashes come in order, so the steps between them are shorter.
                "steps": pa.array([packed(np.diff(found[s], prepend=found[s.start])) for s in slices], pa.binary()),
                **{name: pa.array([packed(side[s]) for s in slices], pa.binary())
                   for name, side in zip(SIDES, counts, strict=True)}})


def answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one range over all portions; each gets the sums of what it asked for.

    The first row also tells how many different keys the range has, and how often they occur.
    """
    keys = [least + unpacked(steps.as_py()).cumsum()
            for least, steps in zip(asked["least"].to_numpy().view(np.uint64), asked["steps"], strict=True)]
    ends = np.cumsum([len(k) for k in keys])
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    once = np.arange(len(ends)) == 0
    out = {name: asked[name] for name in ("portion", "is_word", "place")} | {"n_keys": once * len(found)}
    for name in SIDES:
        counts = np.concatenate([unpacked(raw.as_py()) for raw in asked[name]])
        sums = np.bincount(at, counts).astype(np.int64)[at]
        out[name] = pa.array([packed(part) for part in np.split(sums, ends[:-1])], pa.binary())
        out[f"total_{name}"] = once * int(counts.sum())
    return pa.table(out)


def losses(portion: pa.Table, replies: pa.Table, vocabulary: int, totals: tuple[int, int]) -> pa.Table:
    """Words and losses per word of every row of a portion, given the corpus counts of its words and pairs."""
    rows = opened(portion["texts"][0].as_py())
    doc, words, real, pairs = encode(rows["text"].to_pylist())
    target, size = rows["target"].to_numpy(), len(rows)
    replies = replies.sort_by("place")

    def others(is_word: bool, keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """How often all other documents, and those of the target, have each key."""
        asked = replies.filter(pc.equal(replies["is_word"], is_word))
        at = np.unique(keys, return_inverse=True)[1]
        _, where, own = np.unique(at * size + doc, return_inverse=True, return_counts=True)
        return np.stack([np.concatenate([unpacked(raw.as_py()) for raw in asked[name]]).astype(np.int64)[at] - own[where] * counted
                         for name, counted in zip(SIDES, (1, target[doc]), strict=True)])

    lengths, sums = np.bincount(doc[real], minlength=size), np.zeros((2, size))
    if len(words):
        single, double = others(True, words, doc), others(False, pairs, doc[real])
        doc, before = doc[real], single[:, np.flatnonzero(real) - 1]
        for side, counted in enumerate((1, target[doc])):
            plain = (single[side, real] + 0.5) / (totals[side] - counted * lengths[doc] + 0.5 * vocabulary)
            sums[side] = np.bincount(doc, np.log(before[side] + TRUST) - np.log(double[side] + TRUST * plain), size)
    background, chosen = (pa.array(part / np.maximum(lengths, 1), mask=lengths == 0) for part in sums)
    return pa.table({"doc_id": rows["doc_id"], "n_words": lengths, "target_loss": chosen, "background_loss": background})


def score_documents(docs: DataFrame, target: DataFrame, portion_bytes: int = 4_000_000,
                    broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per document ``n_words``, ``target_loss``, ``background_loss`` and their difference ``score``.

    ``target`` lists the doc_ids of the target. A text without words (or null)
    has null losses and score. Without any target document the target model holds
    nothing but smoothing, and scores say nothing. Repeated rows stay repeated
    and count as often as they occur; an empty table gives an empty result. The
    list of targets is broadcast up to ``broadcast_rows`` rows and joined by a
    shuffle beyond. ``portion_bytes`` of text are taken apart at once; the number
    changes no score.
    """
    chosen = target.select("doc_id").where("doc_id is not null").distinct().withColumn("target", F.lit(True))
    chosen = F.broadcast(chosen) if chosen.count() <= broadcast_rows else chosen
    marked = docs.select("doc_id", "text").join(chosen, "doc_id", "left").fillna(False, "target")
    portions = stored(marked.mapInArrow(lambda rows: deal(rows, portion_bytes), "portion long, texts binary"), "text_portions")
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // (PORTIONS_A_RANGE * portion_bytes)

    place = "portion long, is_word boolean, place long"
    asked = portions.mapInArrow(lambda rows: ask(rows, ranges), f"{place}, least long, steps binary, n binary, n_target binary")
    replies = stored(asked.groupBy("is_word", "place").applyInArrow(
        answer, f"{place}, n_keys long, n binary, total_n long, n_target binary, total_n_target long"), "corpus_counts")
    # START is counted among the words, but every word ends just one pair.
    distinct, *totals = replies.agg(F.sum(F.expr("if(is_word, n_keys, 0)")), *(
        F.sum(F.expr(f"if(is_word, 0, total_{side})")) for side in SIDES)).first()
    vocabulary = (distinct or 1) - 1

    counted = replies.select("portion", "is_word", "place", *SIDES).groupBy("portion")
    scored = portions.groupBy("portion").cogroup(counted).applyInArrow(
        lambda portion, counts: losses(portion, counts, vocabulary, totals),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
