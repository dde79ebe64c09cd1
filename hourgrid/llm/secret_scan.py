"""Find secrets in texts: fixed formats, and credential values that are costly to guess.

Three fixed formats are always reported: assignments to a credential name
(``assign``), cloud access keys (``access``) and long hexadecimal runs
(``hex``). Beyond those, any value that stands in a credential context
("login:", "pwd is", "Bearer ...") is priced by the number of guesses a
password cracker would need. The price is the cheapest way to cut the value
into dictionary words, dates, repeats, keyboard walks and characters tried one
by one; a value above the limit is reported as kind ``guess``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from math import log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import stored

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A run shorter than the limit can hold no longer one, so the limits may stand in the patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?ai)\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|login|credentials?|secret|token|bearer|auth|api[_-]?key"""
    r"""|(?:access|private|client|signing)[_-](?:key|secret|token))\b["']?(?:\x20*[:=]\x20*|\x20+is\x20+|\x20+)["']?"""
    r"""([^\s"'<>,;]+)""")
LONGEST_CONTEXT = 24  # characters of a context word with its quote and colon, and some to spare

# Words that crackers try first, most common first; a word's rank is its number of guesses.
COMMON_WORDS = (
    "password love admin welcome monkey dragon master login princess sunshine shadow football baseball "
    "superman batman michael jordan charlie secret summer winter spring autumn hello freedom whatever "
    "trustno hunter ranger buster soccer hockey killer george andrew thomas jessica ashley daniel joshua "
    "pepper ginger cookie flower purple orange yellow silver golden computer internet server service "
    "user root test guest demo default change letmein access system manager office company house money "
    "happy lucky angel star moon the and for with that this from your have correct horse battery staple"
).split()
WORD_COST = {word: log10(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
LONGEST_WORD = 24
WORD = re.compile(rf"[^\W\d_]{{3,{LONGEST_WORD}}}")
LEET = str.maketrans("4@31!0$57", "aaeiiosst")

# Each looks ahead only, so that dates may begin inside others.
DATES = [re.compile(pattern) for pattern in (
    r"(?a)(?=((?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])))",
    r"(?a)(?=((?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d))",
    r"(?a)(?=((?:19|20)\d\d))")]
DATE_COST = log10(365 * 120)
LONGEST_UNIT = 8  # characters that a repeat may repeat
REACH = 32  # repeats and walks up to this length may begin anywhere, longer ones where they can first begin
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
KEY_AT = {key: (x, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}


def _char_cost(char: str) -> float:
    if char.isdigit():
        return 1.0
    return log10(26) if char.isalpha() else log10(33)


def _walks(value: str) -> tuple[list[int], list[int]]:
    """For every character, where the walk over neighbouring keys that leads to it begins, and the turns so far."""
    keys = [KEY_AT.get(c) for c in value.lower()] if len(value.lower()) == len(value) else [None] * len(value)
    begins, turns, last = [0], [0], None
    for i in range(1, len(keys)):
        step = (keys[i][0] - keys[i - 1][0], keys[i][1] - keys[i - 1][1]) if keys[i] and keys[i - 1] else (0, 0)
        step = step if max(map(abs, step)) == 1 else None
        begins.append(begins[-1] if step else i)
        turns.append(turns[-1] + bool(step and last and step != last))
        last = step
    return begins, turns


def guess_cost(value: str, words: dict[str, float] = WORD_COST) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs.

    Linear in the length of the value: words and repeated units have a bounded
    length, and so has the choice of places where a repeat or a walk may begin
    (see ``REACH``). Up to that length the result is the minimum over all splits.
    """
    dates: dict[int, list[int]] = {}
    for m in chain.from_iterable(pattern.finditer(value) for pattern in DATES):
        dates.setdefault(m.end(1), []).append(m.start())
    spent = list(accumulate(map(_char_cost, value), initial=0.0))
    begins, turns = _walks(value)
    alike = [0] * (LONGEST_UNIT + 1)  # by length of the unit: characters in a row that equal the one a unit before
    plain = value.lower()
    plain = plain.translate(LEET) if len(plain) == len(value) else value
    best = [0.0]
    for end, char in enumerate(value, 1):
        cost = best[-1] + _char_cost(char)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            word = words.get(plain[start:end])
            if word is not None:
                odd = sum(a != b for a, b in zip(value[start:end], plain[start:end], strict=True))
                cost = min(cost, best[start] + word + odd * log10(2))
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + DATE_COST)
        first = begins[end - 1]
        if end - first >= 3:
            for start in (first, *range(max(first + 1, end - REACH), end - 2)):
                turned = turns[end - 1] - turns[start + 1]
                cost = min(cost, best[start] + log10(len(KEY_AT) * (end - start)) + turned * log10(8))
        for unit in range(1, min(LONGEST_UNIT, end - 1) + 1):
            alike[unit] = alike[unit] + 1 if char == value[end - 1 - unit] else 0
            most = alike[unit] // unit + 1
            # A unit that itself repeats a shorter one never costs less than that one.
            if most > 1 and not any(unit % part == 0 and alike[part] + part >= alike[unit] + unit for part in range(1, unit // 2 + 1)):
                for copies in (most, *range(2, min(most, REACH // unit + 1))):
                    cost = min(cost, best[end - copies * unit] + spent[end] - spent[end - unit] + log10(copies))
        best.append(cost)
    return best[-1]


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of what follows each context word, which may be a context word with a value of its own."""
    found = CONTEXT.search(text)
    while found:
        yield found.span(1)
        # Only a context word at the end of a value can have its own value behind it.
        found = CONTEXT.search(text, max(found.start(1), found.end(1) - LONGEST_CONTEXT))


def find_secrets(text: str, min_cost: float = 10.0, min_length: int = 8,
                 words: dict[str, float] = WORD_COST) -> tuple[list[tuple[int, int, int]], float]:
    """Spans (start, kind number, end) in order, and the highest guess cost of a credential value."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    base, reach, top = iter([*found, (len(text) + 1, 0, len(text) + 1)]), 0, 0.0
    ahead = next(base)
    for start, end in credential_values(text):
        value = text[start:end].rstrip(".!?:)")
        end = start + len(value)
        if len(value) < min_length:
            continue
        cost = guess_cost(value, words)
        top = max(top, cost)
        while ahead[0] < end:
            reach = max(reach, ahead[2])
            ahead = next(base)
        if cost >= min_cost and start >= reach:
            found.append((start, 3, end))
            reach = end
    return sorted(found), top


def most_frequent(counted: DataFrame, size: int) -> DataFrame:
    """Rows with the highest ``n``, ``size`` at most: whole levels of about equal ``n``, so nothing is ranked."""
    leveled = counted.withColumn("level", F.floor(16 * F.log2("n")).cast("int"))
    least, rows = None, 0
    for level, there in sorted(map(tuple, leveled.where("n > 1").groupBy("level").count().collect()), reverse=True):
        rows += there
        if rows > size:
            break
        least = level
    return leveled.where(F.lit(False) if least is None else F.col("level") >= least).drop("level")


def corpus_words(docs: DataFrame, text: str, size: int) -> dict[str, float]:
    """Guess costs of the words in most texts, ``size`` at most, and of ``COMMON_WORDS``.

    Credential values don't count, so a secret that many texts repeat is no word.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for whole in batch["text"].dropna():
                rest, last = [], 0
                for start, end in credential_values(whole):
                    rest.append(whole[last:start])
                    last = max(last, end)
                seen.update(set(WORD.findall(" ".join([*rest, whole[last:]]).lower())))
            if len(seen) > 500_000:
                yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": list(seen.values())})
                seen = Counter()
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": list(seen.values())})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = most_frequent(stored(counted.where("n > 2"), "corpus_words"), size).select("n", "word").collect()
    ranked = sorted(found, key=lambda row: (-row["n"], row["word"]))
    return {row["word"]: log10(rank + 2) for rank, row in enumerate(ranked)} | WORD_COST


def scan_secrets(docs: DataFrame, text: str = "text", min_cost: float = 10.0, n_words: int = 200_000) -> DataFrame:
    """Add ``secret_spans`` (kind, start, end; code points, end exclusive) and ``top_guess_cost`` to every row.

    Spans are ordered by start, then by kind as in ``KINDS``. A null or empty
    text has no spans and a cost of 0. Repeated rows stay repeated. Existing
    columns of those two names are replaced. A ``guess`` span is left out where
    a fixed format already covers the place. Prose behind a context word is cheap,
    as up to ``n_words`` words of the texts themselves count as guessable.
    """
    words = docs.sparkSession.sparkContext.broadcast(corpus_words(docs, text, n_words))

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [find_secrets(t or "", min_cost, words=words.value) for t in texts]
        return pd.DataFrame({
            "spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans, _ in rows],
            "cost": [cost for _, cost in rows]})

    udf = F.pandas_udf(scan, "spans array<struct<kind:string,start:int,end:int>>, cost double")
    scanned = docs.withColumn("secret_spans", udf(F.col(text)))
    return (scanned.withColumn("top_guess_cost", F.col("secret_spans.cost"))
            .withColumn("secret_spans", F.col("secret_spans.spans")))
