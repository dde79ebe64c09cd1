"""Audit how far the sources of a language differ in the words that they use.

Terms are runs of letters, counted per source. Counting works on the bytes of
many texts at once: terms of up to eight bytes are packed into one 64-bit word
and terms of up to sixteen into two, sorted by radix and counted as runs; the few
longer ones are sorted as bytes, in buckets of similar length. Frequencies become
whole numbers (parts of a billion), so that all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.llm.corpus import stored

UNIT = 1_000_000_000
CHUNK = 16_000_000  # bytes of text that a task counts at once
CELLS = 4_000_000  # frequencies that a task compares at once
# Letters: a-z, A-Z as a-z, and every byte of other alphabets; 0 for the rest.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
LETTERS[65:91] = np.arange(97, 123)
COUNTS = "lang string, source string, term string, n long, docs long"


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """Stable order by the unsigned ``keys``, the last one first in rank; 16 bits a pass."""
    order = None
    for key in keys:
        for digit in key.view(np.uint16).reshape(len(key), -1).T:  # least significant first
            if order is None:
                order = np.argsort(digit, kind="stable")
            elif digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offset: int) -> np.ndarray:
    """Up to eight bytes of each term from ``offset`` on, as one number that orders like the bytes."""
    words = np.zeros(len(starts), np.uint64)
    for i in range(offset, min(offset + 8, int(lengths.max()))):
        more = np.flatnonzero(lengths > i)
        words[more] |= letters[starts[more] + i].astype(np.uint64) << np.uint64(56 - 8 * (i - offset))
    return words


def runs(doc: np.ndarray, group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row of each run of equal group and keys, its length, and in how many documents it lies.

    Rows come ordered by the keys, then group, then document.
    """
    new = np.ones(len(doc), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in (group, *keys)], axis=0)
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(doc)), np.add.reduceat(new_doc.astype(np.int64), first)


def count_terms(data: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Per length class: group, term, occurrences and documents of every term of every group.

    ``data`` holds the texts' bytes one after another, ``ends`` where each text
    ends, and ``groups`` the number of its group.
    """
    letters = LETTERS[data]
    inside = np.concatenate([[False], letters > 0, [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A term ends with its text, also when the next text goes on with a letter.
    borders = ends[(ends > 0) & (ends < len(data))]
    first[borders], last[borders] = inside[1:][borders], inside[:-1][borders]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    if not len(starts):
        return
    lengths, doc = stops - starts, np.searchsorted(ends, starts, side="right")
    group = groups[doc]
    for width in (8, 16):
        some = np.flatnonzero((lengths <= width) & (lengths > width - 8))
        if len(some):
            words = [packed(letters, starts[some], lengths[some], offset) for offset in range(0, width, 8)]
            order = radix_order(group[some].astype(np.uint32), *reversed(words))
            words, some = [w[order] for w in words], some[order]
            at, n, docs = runs(doc[some], group[some], *words)
            terms = np.column_stack([w[at] for w in words]).astype(">u8").view(f"S{width}").ravel()
            yield group[some[at]], pa.array(terms.tolist(), pa.binary()), n, docs
    long = np.flatnonzero(lengths > 16)
    bucket = np.ceil(np.log2(np.maximum(lengths[long], 17))).astype(int)
    for size in np.unique(bucket).tolist():
        some = long[bucket == size]
        terms = np.empty(len(some), object)
        terms[:] = [letters[a:b].tobytes() for a, b in zip(starts[some].tolist(), stops[some].tolist(), strict=True)]
        order = sorted(range(len(some)), key=lambda i: (terms[i], group[some[i]]))
        terms, some = terms[order], some[order]
        at, n, docs = runs(doc[some], group[some], terms)
        yield group[some[at]], pa.array(terms[at].tolist(), pa.binary()), n, docs


def source_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every term by language and source, added up over about ``CHUNK`` bytes of text."""
    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        labels = pa.StructArray.from_arrays([table[c].combine_chunks().cast(pa.string()) for c in ("lang", "source")], ["lang", "source"])
        names: dict[tuple[str, str], int] = {}
        groups = np.array([names.setdefault((x["lang"], x["source"]), len(names)) for x in labels.to_pylist()], np.int64)
        text = table["text"].combine_chunks().cast(pa.large_binary())
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        keys = [pa.array([key[i] for key in names], pa.string()) for i in (0, 1)]
        for group, terms, n, docs in count_terms(data, ends[1:] - ends[0], groups):
            yield pa.RecordBatch.from_pydict({"lang": keys[0].take(pa.array(group)), "source": keys[1].take(pa.array(group)),
                                              "term": terms.cast(pa.string()), "n": n.astype(np.int64), "docs": docs.astype(np.int64)})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK:
            yield from counted(held)
            held, size = [], 0
    if held:
        yield from counted(held)


def parts_of_unit(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * n / total), without leaving 64 bits: three digits at a time."""
    whole, rest = np.divmod(n, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart.

    ``docs`` has text, lang and source; nulls count as ''. A language keeps the
    terms of ``least_docs`` documents or more. With n occurrences of a kept term,
    N of all and V kept terms, a source has p = 1 + floor(10^9 (n + 2) / (N + 2V)).
    Two values p and q are floor((p - q)^2 / (p + q)) apart.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other
    source of the language with the distance added up over all kept terms; part
    ``term`` the ``top`` terms more frequent in the source than in the language.
    Sources without terms are included, repeated rows count as often as they
    occur, and an empty table gives no rows. A task holds one number for each
    pair of sources of a language, as does the result. The list of sources is
    broadcast up to ``broadcast_rows`` rows and joined by a shuffle beyond.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*text)
    counted = docs.mapInArrow(source_terms, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(counted.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs).drop("docs"), "kept_terms")

    single = terms.select("lang", "term", F.col("n").alias("n_lang"), F.inline("sources"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total_lang"))
    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .fillna(0, ["terms", "total_lang", "total"]), "term_sources")

    # Every pair of them is in the result, so the list itself is far smaller.
    sources: dict[str, dict[str, tuple[int, int]]] = {}
    for lang, source, total, n_terms in groups.select("lang", "source", "total", "terms").orderBy("lang", "source").collect():
        sources.setdefault(lang, {})[source] = len(sources.get(lang, ())), total + 2 * n_terms

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {}
        for batch in batches:
            rows = batch.select(["lang", "sources"]).to_pylist()
            for lang in {r["lang"] for r in rows}:
                known, found = sources[lang], [r["sources"] for r in rows if r["lang"] == lang]
                size = np.array([n for _, n in known.values()])
                sums = apart.setdefault(lang, np.zeros((len(known), len(known)), np.int64))
                step = max(1, CELLS // len(known))
                for part in (found[i:i + step] for i in range(0, len(found), step)):
                    n = np.zeros((len(part), len(known)), np.int64)
                    for row, held in zip(n, part, strict=True):
                        row[[known[s["source"]][0] for s in held]] = [s["n"] for s in held]
                    p = parts_of_unit(n + 2, size).T.copy()
                    for i in range(len(known) - 1):
                        sums[i, i + 1:] += distance(p[i], p[i + 1:]).sum(1)
        for lang, sums in apart.items():
            names = list(sources[lang])
            for i, row in enumerate(sums + sums.T):
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(names)), "source": pa.repeat(names[i], len(names)),
                                                  "item": names, "value": row})

    measured = terms.select("lang", "sources").mapInArrow(compare, "lang string, source string, item string, value long")
    measured = measured.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(measured, ["lang", "source", "item"], "left").fillna(0, ["value"])

    def share(n: str, total: str) -> str:
        return f"1 + ({UNIT} * cast({n} + 2 as decimal(28, 0))) div ({total} + 2 * terms)"

    few = sum(map(len, sources.values())) <= broadcast_rows
    telling = single.join(F.broadcast(groups) if few else groups, ["lang", "source"]).withColumns(
        {"p": F.expr(share("n", "total")), "q": F.expr(share("n_lang", "total_lang"))}).where("p > q")
    telling = telling.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(telling, "term").where(F.col("rank") <= top))
