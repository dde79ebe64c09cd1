"""Fingerprints of texts: the smallest hashes of their word shingles, with DataFrame functions only.

A fingerprint is an array of the ``SIZE`` smallest distinct hashes, ascending, or
of all when there are fewer. Two of them tell how much their texts share, the
smallest hashes of several make the fingerprint of all their texts together, and
how small the largest one is tells how many distinct shingles there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourgrid.llm.corpus import hash_share

SIZE = 128
BITS = 40  # of a hash; ten hexadecimal digits
WORDS = 5


def fingerprint(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The fingerprint of a text; a text of fewer than ``words`` words is one shingle, one without words has none.

    Words are what lies between blanks, in lower case. Null counts as empty.
    """
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")

    def smallest(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - words + 1, F.lit(1)))
        hashes = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(found, i, words)), 64 - BITS))
        return F.when(F.size(found) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size))

    # A one-element array holds the words, so that they are split once.
    none = F.array().cast("array<bigint>")
    return F.coalesce(F.transform(F.array(split), smallest)[0], none)


def as_text(found: Column) -> Column:
    """A fingerprint as hexadecimal digits, ten a hash."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h)), BITS // 4, "0")), "")


def _both(a: Column, b: Column, size: int) -> Column:
    """The smallest hashes of both fingerprints together: a random sample of all shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of two texts; 1 for two without any, 0 for one without."""
    both = _both(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(a == b, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; null when the first has none."""
    both = _both(a, b, size)
    return F.try_divide(F.size(F.array_intersect(both, F.array_intersect(a, b))), F.size(F.array_intersect(both, a)))


def distinct_shingles(found: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint; exact below ``size``."""
    estimate = F.lit((size - 1) * 2.0**BITS) / F.element_at(found, -1)
    return F.when(F.size(found) < size, F.size(found).cast("double")).otherwise(estimate)


def merged_fingerprints(parts: DataFrame, by: Sequence[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of ``by``: that of all texts behind its parts, whichever way they were split.

    Each task passes on ``size`` hashes a group at most. Groups without any hash have an empty fingerprint.
    """
    hashes = parts.select(*by, F.explode_outer(column).alias("_hash")).distinct()
    least = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.asc_nulls_last("_hash"))))
    return least.where(F.col("_rank") <= size).groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def with_next(docs: DataFrame, columns: Sequence[str], rows_per_task: int = 5_000, most_ranges: int = 20_000) -> DataFrame:
    """Add the next document's ``columns`` as ``next_COLUMN``: by descending doc_id, and after the last the first.

    Documents are dealt out by ranges of doc_id of about ``rows_per_task`` rows
    (more, if that took over ``most_ranges`` ranges), so that none but these stand
    in order in one task. Every 16th of some ids drawn by hash ends a range; the
    document there also goes along with the range above, where it comes last.
    Documents with equal ids come in the order of their texts, documents without
    one before the first again.
    """
    rows, highest = docs.agg(F.count("*"), F.max("doc_id")).first()
    ranges = min(most_ranges, 1 + rows // rows_per_task)
    drawn = docs.where(hash_share(F.col("doc_id"), min(1.0, 16 * ranges / max(rows, 1)))).select("doc_id").distinct()
    ends = sorted({highest, *sorted(r[0] for r in drawn.collect())[15::16]} - {None})
    if not ends:
        order = Window.partitionBy(F.lit(0)).orderBy("text")
        return docs.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))))
    bounds = F.from_json(F.lit(str(ends)), "array<bigint>")

    def further(at: Column, step: Column) -> Column:
        return F.when(F.get(bounds, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)

    place = F.aggregate(steps, F.lit(0), further)  # how many ends are smaller, by halving
    placed = docs.withColumn("_range", place)
    is_end = F.get(bounds, F.col("_range")) == F.col("doc_id")
    own, above = (F.struct(at.alias("range"), F.lit(guest).alias("guest"))
                  for at, guest in ((F.col("_range"), False), ((F.col("_range") + 1) % len(ends), True)))
    dealt = placed.withColumn("_at", F.explode(F.when(is_end, F.array(own, above)).otherwise(F.array(own))))
    dealt = dealt.select(*docs.columns, F.col("_at.range").alias("_range"), F.col("_at.guest").alias("_guest"))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), "text")
    found = dealt.select(*docs.columns, "_guest", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return found.where(~F.col("_guest")).drop("_guest")


def edited_text(text: Column, other: Column, parts: int = 3) -> Column:
    """``text`` with its last part of ``parts`` replaced by as much of the beginning of ``other``."""
    changed = F.floor(F.length(text) / parts).cast("int")
    return F.concat(F.left(text, F.length(text) - changed), F.left(other, changed))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts before and after an edit, and how alike they and the next document's are.

    ``docs`` has doc_id and text. The edit replaces a text's last third by the
    beginning of the next document's text. A null text counts as empty, repeated
    rows stay repeated, an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_next(texts.withColumn("found", fingerprint(F.col("text"))), ["text", "found"])
    edited = ordered.select("doc_id", F.length("text").cast("long").alias("n_chars"), "found", "next_found",
                            edited_text(F.col("text"), F.coalesce("next_text", F.lit(""))).alias("edited"))
    edited = edited.withColumn("edited_found", fingerprint(F.col("edited")))
    return edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("found")).alias("fingerprint"),
                         as_text(F.col("edited_found")).alias("edited_fingerprint"),
                         resemblance(F.col("found"), F.col("edited_found")).alias("near_edited"),
                         F.coalesce(resemblance(F.col("found"), F.col("next_found")), F.lit(0.0)).alias("near_next"))
