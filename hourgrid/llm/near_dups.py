"""Group near-duplicate texts by the word shingles that they share.

Every text is reduced to a HyperMinHash sketch: one pass over its shingles fills
a fixed number of buckets with the smallest hash each, kept as its number of
leading zeros and the ten bits after them. Texts that agree in a band of
registers are candidates; the sketches give an estimate of their similarity,
corrected for registers that agree by chance, and pairs that pass are confirmed
on their full shingle sets.

Exact copies are folded into one representative first. In a group of candidates
only the pairs with its most central text are looked at, and after those links
are known, only pairs that they left apart. Large groups of texts that are still
apart are split by further registers where that leaves fewer pairs; the others
meet in blocks, whose common shingles are counted for all pairs at once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.components import connected_components
from hourgrid.llm.corpus import stored

BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
WAYS, MORE = 12, 3  # how often, and by how many registers, a large band is split
CHANCE = 0.17 / 2**MANTISSA  # share of registers in which unrelated sets agree
MIX = tuple(np.uint64(c) for c in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15))
# An empty bucket takes the register of the first filled one in an order of its own.
ORDERS = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1).astype(np.uint8)


def spread(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits so that every one depends on all."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * MIX[0]
    hashes = (hashes ^ (hashes >> np.uint64(33))) * MIX[1]
    return hashes ^ (hashes >> np.uint64(33))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.array([], np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(ids))
    runs = np.full(len(ids) - width + 1, width, np.uint64)
    for shift in range(width):
        runs = (runs ^ ids[shift: shift + len(runs)]) * MIX[2]
        runs ^= runs >> np.uint64(29)
    return np.unique(spread(runs))


def sketch(runs: np.ndarray) -> np.ndarray:
    """The registers of a non-empty shingle set."""
    bucket = ((runs >> np.uint64(40)) * np.uint64(REGISTERS) >> np.uint64(24)).astype(np.int64)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(least, bucket, spread(runs ^ MIX[2]) >> np.uint64(1))
    filled = least < np.iinfo(np.uint64).max
    part, exponent = np.frexp(least.astype(np.float64))
    zeros = np.clip(63 - exponent, 0, 63)
    registers = (zeros << MANTISSA | ((2 * part - 1) * 2**MANTISSA).astype(np.int64) & (2**MANTISSA - 1)).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = ORDERS[empty]
        registers[empty] = registers[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return registers


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles from two sketches."""
    return max(0.0, ((a == b).mean() - CHANCE) / (1 - CHANCE))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets) and registers; both null for an empty set."""
    def summarise(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = shingles(text, words)
            rows.append((len(runs), xxhash.xxh3_128_digest(runs.tobytes()), sketch(runs).tobytes()) if len(runs)
                        else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])

    udf = F.pandas_udf(summarise, "n_shingles long, set_key binary, registers binary")
    return docs.select("doc_id", udf("text").alias("s")).select("doc_id", "s.*")


def band_members(texts: DataFrame) -> DataFrame:
    """(band, band_key, id, size) for every band that at least two texts share."""
    def keys(registers: pd.Series) -> pd.Series:
        return pd.Series([[xxhash.xxh3_64_intdigest(r[i * 2 * ROWS: (i + 1) * 2 * ROWS], seed=i) - 2**63
                           for i in range(BANDS)] for r in registers])

    keyed = F.pandas_udf(keys, "array<long>")("registers")
    members = texts.select("id", F.posexplode(keyed).alias("band", "band_key"))
    shared = members.groupBy("band_key").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared, "band_key")


class Linker:
    """Decides whether two texts are near copies: by their sketches, then on their full sets."""

    def __init__(self, percent: int):
        self.percent = percent
        share = percent / 100
        # Seven standard errors of the estimate below the limit, so that it turns no link away.
        self.least = share - 7 * (share * (1 - share) / REGISTERS) ** 0.5

    def linked(self, runs: bytes, others: bytes) -> bool:
        small, large = sorted((len(runs) // 8, len(others) // 8))
        if 100 * small < self.percent * large:
            return False
        both = np.concatenate([np.frombuffer(runs, np.uint64), np.frombuffer(others, np.uint64)])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= self.percent * (small + large - common)

    def estimated(self, registers: bytes, others: bytes) -> bool:
        return similarity(np.frombuffer(registers, np.uint16), np.frombuffer(others, np.uint16)) >= self.least


def central_links(members: DataFrame, sets: DataFrame, linker: Linker) -> tuple[DataFrame, DataFrame]:
    """Confirmed links (a, b) of each band's texts with its most central one, and the members without those.

    The most central text shares bands with most others; of a text and its
    altered copies that is the original, to which all copies are close.
    """
    central = members.groupBy("id").agg(F.sum("size").alias("met"))
    pivots = (members.join(central, "id").groupBy("band_key")
              .agg(F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("p"))
              .select("band_key", (-F.col("p.id")).alias("pivot")))
    others = stored(members.join(pivots, "band_key").where("id != pivot"), "near_dup_members")

    def check(*columns: pd.Series) -> pd.Series:
        return pd.Series([linker.estimated(r, s) and linker.linked(x, y) for r, s, x, y in zip(*columns, strict=True)])

    pairs = others.select("id", "pivot").distinct().join(sets, "id").join(
        sets.select(F.col("id").alias("pivot"), F.col("registers").alias("r"), F.col("runs").alias("x")), "pivot")
    links = pairs.where(F.pandas_udf(check, "boolean")("registers", "r", "runs", "x"))
    return links.select(F.col("id").alias("a"), F.col("pivot").alias("b")), others


def apart_by_size(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the groups that hold several components, with ``main_size`` and ``rest``: texts in the largest one, and others."""
    labeled = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counted = labeled.groupBy("band_key", "component").agg(F.count("*").alias("n"))
    groups = counted.groupBy("band_key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
    groups = groups.where(F.col("size") > F.col("main.n")).select(
        "band_key", F.col("main.component").alias("main"), F.col("main.n").alias("main_size"), (F.col("size") - F.col("main.n")).alias("rest"))
    return labeled.join(groups, "band_key")


def split_groups(members: DataFrame, sets: DataFrame, level: int) -> DataFrame:
    """Smaller groups of the same texts: in each of ``WAYS`` ways, those that agree in ``MORE`` further registers stay together.

    ``parent`` is the band_key of the group that was split.
    """
    rng = np.random.default_rng(level)
    chosen = [rng.choice(REGISTERS, MORE, replace=False) for _ in range(WAYS)]

    def keys(band_keys: pd.Series, registers: pd.Series) -> pd.Series:
        drawn = np.frombuffer(b"".join(registers), np.uint16).reshape(len(registers), REGISTERS)
        parts = [drawn[:, places] for places in chosen]
        return pd.Series([[xxhash.xxh3_64_intdigest(part[i].tobytes() + key.to_bytes(8, "little", signed=True), seed=way) - 2**63
                           for way, part in enumerate(parts)] for i, key in enumerate(band_keys.tolist())])

    again = members.select("band_key", "id").join(sets.select("id", "registers"), "id")
    again = again.select("id", F.col("band_key").alias("parent"), F.explode(F.pandas_udf(keys, "array<long>")("band_key", "registers")).alias("band_key"))
    shared = again.groupBy("band_key").agg(F.count("*").alias("size")).where("size > 1")
    return again.join(shared, "band_key").select("parent", "band_key", "id", "size")


def kept_whole(large: DataFrame, split: DataFrame) -> DataFrame:
    """The band_key of groups whose split leaves more than half as many pairs as the group has.

    Texts that are all somewhat alike agree in most further registers too, so
    that every way to split them copies most of the group.
    """
    sizes = large.groupBy("band_key").agg(F.count("*").cast("double").alias("whole"))
    pairs = split.groupBy(F.col("parent").alias("band_key")).agg(F.sum(F.col("size").cast("double")).alias("pairs"))
    return sizes.join(pairs, "band_key").where("2 * pairs > whole * whole").select("band_key")


def common_shingles(sets: list[np.ndarray], rows: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles each of the sets ``rows`` shares with every set: a matrix product over ``width`` shingles at a time."""
    owner, runs = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    order = np.argsort(runs, kind="stable")
    owner, runs = owner[order], runs[order]
    starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    held = np.diff(np.append(starts, len(runs)))
    shared = held > 1
    owner, column = owner[np.repeat(shared, held)], np.repeat(np.arange(shared.sum()), held[shared])
    common = np.zeros((len(rows), len(sets)), np.int64)
    for first in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), column[high - 1] - first + 1), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        common += (part[rows] @ part.T).astype(np.int64)
    return common


def block_parts(block: int) -> Column:
    """Where a text of a group meets others: an array of (part, is_row), so that no part has many more than 2 * ``block`` texts.

    Texts outside the largest component are the rows. Each of their blocks meets
    every block of the largest component and every other block of rows.
    """
    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / block).cast("int")

    def place(part: Column, is_row: Column) -> Column:
        return F.struct(part.alias("part"), is_row.alias("is_row"))

    mains, rows = blocks("main_size"), blocks("rest")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("component") == F.col("main"), mains).otherwise(rows)).cast("int")
    main_parts = F.transform(F.sequence(F.lit(0), rows - 1), lambda r: place(r * (mains + rows) + own, F.lit(False)))
    row_parts = F.transform(F.sequence(F.lit(0), mains - 1), lambda m: place(own * (mains + rows) + m, F.lit(True)))
    others = F.filter(F.sequence(F.lit(0), rows - 1), lambda r: r != own)
    between = F.transform(others, lambda r: place(F.least(r, own) * (mains + rows) + mains + F.greatest(r, own), own < r))
    return F.when(F.col("component") == F.col("main"), main_parts).otherwise(F.concat(row_parts, between))


def remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame, linker: Linker, block: int,
                    levels: int = 3) -> DataFrame:
    """Links between texts that share a band but lie in different components so far, as pairs of components.

    The texts outside a band's largest component meet all others, block by
    block. A band with many such texts is first split by further registers, in
    which near copies mostly agree and others don't, and each text is copied
    ``WAYS`` times. Where that would leave about as many pairs, and after
    ``levels`` splits, a band meets in blocks whatever its size.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        components, found = group["component"].to_numpy(), []
        registers = np.frombuffer(b"".join(group["registers"]), np.uint16).reshape(len(group), REGISTERS)
        rows, root = np.flatnonzero(group["is_row"]), {c: c for c in components.tolist()}

        def top(c: int) -> int:
            while root[c] != c:
                c = root[c]
            return c

        least = REGISTERS * (linker.least * (1 - CHANCE) + CHANCE)
        near = np.zeros((len(rows), len(group)), bool)
        for place, i in enumerate(rows):
            near[place] = (components != components[i]) & (np.count_nonzero(registers == registers[i], axis=1) >= least)
        rows, near = rows[near.any(1)], near[near.any(1)]
        if len(rows):
            met = np.union1d(rows, np.flatnonzero(near.any(0)))
            sets_met, places = [np.frombuffer(runs, np.uint64) for runs in group["runs"].iloc[met]], np.searchsorted(met, rows)
            common, sizes = common_shingles(sets_met, places), np.array([len(runs) for runs in sets_met])
            linked = near[:, met] & (100 * common >= linker.percent * (sizes[places][:, None] + sizes - common))
            for i, j in np.argwhere(linked).tolist():
                ends = int(components[rows[i]]), int(components[met[j]])
                a, b = map(top, ends)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    found.append(ends)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = []
    for level in range(levels + 1):
        apart = stored(apart_by_size(members.select("band_key", "id"), labels), "near_dup_apart")
        large = apart.where(F.col("rest") > block)
        last = level == levels or large.isEmpty()
        met = apart
        if not last:
            split = stored(split_groups(large, sets, level), "near_dup_splits")
            whole = stored(kept_whole(large, split), "near_dup_whole")
            met = apart.where(F.col("rest") <= block).unionByName(large.join(whole, "band_key", "left_semi"))
            members = split.join(whole.select(F.col("band_key").alias("parent")), "parent", "left_anti")
        met = met.select("band_key", "id", "component", F.inline(block_parts(block)))
        links.append(met.join(sets, "id").groupBy("band_key", "part").applyInPandas(compare, "a long, b long"))
        if last:
            break
    return reduce(DataFrame.unionByName, links)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, broadcast_rows: int = 1_000_000,
                          many_copies: int = 1000, block: int = 512) -> DataFrame:
    """Per document n_shingles, component_id (the smallest doc_id that links reach) and kept (it is that document).

    Two documents are linked when 100 * common shingles >= percent * all
    shingles of both. A null text, or one without words, is linked with
    nothing. A row without a doc_id is linked with nothing either, has no
    component and is kept. Repeated rows stay repeated and get the same result.
    Up to ``broadcast_rows`` texts that have more than ``many_copies`` exact copies
    are sent to every task; neither number changes a result. Texts of a large
    band meet in blocks of about ``block``.
    """
    linker = Linker(percent)
    drawn = stored(sketches(docs.select("doc_id", "text"), words), "near_dup_sketches")
    texts = stored(drawn.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").cast("long").alias("id"), "registers")).alias("t"), F.count("*").alias("copies"))
        .select("set_key", "copies", "t.*"),
        "near_dup_texts")
    members = stored(band_members(texts), "near_dup_bands")

    ids = stored(members.select("id").distinct(), "near_dup_ids")
    chosen = F.broadcast(ids) if ids.count() <= broadcast_rows else ids
    runs = F.pandas_udf(lambda t: pd.Series([shingles(x, words).tobytes() for x in t]), "binary")
    full = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(chosen, "id").select("id", runs("text").alias("runs"))
    sets = stored(full.dropDuplicates(["id"]).join(texts.select("id", "registers"), "id"), "near_dup_sets")

    links, others = central_links(members, sets, linker)
    labels = connected_components(links)
    merged = connected_components(remaining_links(others, labels, sets, linker, block))
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("final"))
    # A text that only the second step links has no label yet: it was a component of its own.
    labels = labels.join(merged, "component", "full").select(
        F.coalesce("id", "component").alias("id"), F.coalesce("final", "component").alias("component_id"))
    by_set = labels.join(texts.select("id", "set_key"), "id").select("set_key", "component_id")
    first = stored(texts.join(by_set, "set_key", "left").select("set_key", "copies", F.coalesce("component_id", "id").alias("component_id")),
                   "near_dup_components")
    # Texts with many copies go to the tasks that hold these, so that they don't all meet in one.
    often = first.where(F.col("copies") > many_copies).drop("copies")
    rows, none = drawn.drop("registers"), F.lit(None).cast("long").alias("component_id")
    rare = rows.where("set_key is not null")
    parts = [rows.where("set_key is null").select("*", none)]
    if 0 < often.count() <= broadcast_rows:
        parts.append(rare.join(F.broadcast(often), "set_key"))
        rare = rare.join(F.broadcast(often.select("set_key")), "set_key", "left_anti")
    parts.append(rare.join(first.drop("copies"), "set_key", "left"))
    grouped = reduce(DataFrame.unionByName, parts).withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return grouped.select("doc_id", "n_shingles", "component_id",
                          F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
