"""Find benchmark items inside documents, also when their parts are reordered.

Greedy string tiling: matching runs of words are marked longest first, and no
word is used twice. Runs are found from rolling hashes of short word windows
that a document shares with an item. An item counts as leaked when the marked
runs cover most of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
BASE = np.uint64(0x100000001B3)  # an odd base of the rolling hash


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def rolling_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` words."""
    out = np.zeros(max(len(ids) - width + 1, 0), np.uint64)
    for shift in range(width):
        out = out * BASE + ids[shift: shift + len(out)]
    return out


def matching_runs(item: np.ndarray, text: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """All longest runs of words (item position, text position, length) that two sequences of window hashes share.

    Only the places where runs begin are held, however many windows match.
    """
    order = np.argsort(text, kind="stable")
    found = text[order]
    begins = []
    for p, h in enumerate(item):
        t = order[np.searchsorted(found, h):np.searchsorted(found, h, side="right")]
        if p:  # a match that goes on from the word before belongs to an earlier run
            t = t[(t == 0) | (text[t - 1] != item[p - 1])]
        begins.append(np.column_stack([np.full(len(t), p), t]))
    places = np.concatenate(begins)
    length, open_runs = np.zeros(len(places), np.int64), np.arange(len(places))
    while len(open_runs):
        length[open_runs] += 1
        p, t = (places[open_runs] + length[open_runs, None]).T
        inside = (p < len(item)) & (t < len(text))
        open_runs, p, t = open_runs[inside], p[inside], t[inside]
        open_runs = open_runs[item[p] == text[t]]
    return [(p, t, n + width - 1) for (p, t), n in zip(places.tolist(), length.tolist(), strict=True)]


def tile(runs: list[tuple[int, int, int]], width: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (item position, text position, length), longest first.

    A match that a longer one has cut is looked at again with what is left of it,
    if that is ``width`` words or more.
    """
    used_item, used_text, tiles = set(), set(), []
    within_reach = len({i for p, n in {(p, n) for p, _, n in runs} for i in range(p, p + n)})
    by_length = defaultdict(list)
    for p, t, n in runs:
        by_length[n].append((p, t))
    for n in range(max(by_length, default=0), width - 1, -1):
        for p, t in sorted(by_length.pop(n, ())):
            if len(used_item) == within_reach:
                return tiles
            free = [i for i in range(n) if p + i not in used_item and t + i not in used_text]
            if len(free) == n:
                used_item.update(range(p, p + n))
                used_text.update(range(t, t + n))
                tiles.append((p, t, n))
                continue
            start = 0
            for i in range(1, len(free) + 1):
                if i == len(free) or free[i] != free[i - 1] + 1:
                    if i - start >= width:
                        by_length[i - start].append((p + free[start], t + free[start]))
                    start = i
    return tiles


class ItemIndex:
    """Word windows of a block of benchmark items, looked up by hash."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.items = []
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            short = min(width, len(words))
            hashes = rolling_hashes(self.ids(words), short)
            for p, h in enumerate(hashes.tolist()):
                self.places[short][h].append((len(self.items), p))
            self.items.append((item_id, len(words), short, hashes))
        self.sorted = {short: np.sort(np.fromiter(found, np.uint64, len(found))) for short, found in self.places.items()}

    @staticmethod
    def ids(words: list[str]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    def matches(self, text: str | None, least: float) -> Iterator[tuple[int, int, int, int]]:
        """Items of which at least the share ``least`` is covered: (item_id, words, covered words, tiles)."""
        ids, windows, shared = self.ids(words_of(text)), {}, defaultdict(set)
        for short, known in self.sorted.items():
            windows[short] = hashes = rolling_hashes(ids, short)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for h in np.unique(hashes[known[at] == hashes]).tolist():
                for item, p in self.places[short][h]:
                    shared[item].update(range(p, p + short))
        for item, words in sorted(shared.items()):
            item_id, length, short, hashes = self.items[item]
            if len(words) < least * length:
                continue
            tiles = tile(matching_runs(hashes, windows[short], short), short)
            covered = sum(n for _, _, n in tiles)
            if covered >= least * length:
                yield item_id, length, covered, len(tiles)


def benchmark_leaks(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8,
                    block_bytes: int = 16_000_000) -> DataFrame:
    """One row per document and benchmark item it holds: item_words, covered_words, tiles and coverage.

    Words are compared in lower case without punctuation. A run must have
    ``width`` words (an item of fewer words must occur whole). Null, empty and
    wordless texts match nothing; repeated rows on either side give repeated
    results. The items are held against all documents in blocks of about
    ``block_bytes``, so that a worker's index stays small however long the
    benchmark is.
    """
    items = items.select("item_id", "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + int(size) // block_bytes
    kind = dict(items.dtypes)["item_id"]
    schema = f"{docs.select('doc_id').schema.simpleString()[7:-1]}, item_id {kind}, item_words int, covered_words int, tiles int"
    found = []
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]

        def search(batches: Iterator[pd.DataFrame], part: list = part) -> Iterator[pd.DataFrame]:
            index = ItemIndex(part, width)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                        for hit in index.matches(text, least)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "item_words", "covered_words", "tiles"])

        found.append(docs.select("doc_id", "text").mapInPandas(search, schema.replace("doc_id:", "doc_id ")))
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks.withColumn("coverage", F.col("covered_words") / F.col("item_words"))
