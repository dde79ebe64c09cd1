"""Find and mask personal data in texts, with DataFrame functions only.

Addresses of people and machines, card numbers and phone numbers in their fixed
forms are always reported. Looser forms (numbers without a country code,
"name at host dot com") are weighed instead: several labelers, each looking at a
span's form, at lists of known codes or at the words before it, vote or abstain.
Expectation-maximisation learns from their agreement over the whole table how
far each can be trusted, and a classifier trained on the resulting chances
decides which loose spans are personal data.

Patterns are written so that each character is read a bounded number of times,
whatever the text.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # matches that are placed together
BASE_KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("number", "address")

PATTERNS = {
    # \G lets a match start right where the last one ended, in the middle of a run of address characters.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9](?:[\x20-]?[0-9]){15})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9+.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{2,3}[\x20.-][0-9]{4}(?![A-Za-z0-9-])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?(?:[\[(]at[\])]|\x20at\x20)\x20?[A-Za-z0-9-]++"
               r"\x20?(?:[\[(]dot[\])]|\x20dot\x20)\x20?[A-Za-z]{2,}+",
}
# A text without this can't hold the kind, so it is not searched.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]",
         "number": "[0-9]{4}", "address": "dot"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# What the labelers know: common top-level domains, calling codes, and words before a span that speak for or against it.
DOMAINS = "com|org|net|edu|gov|io|info|biz|de|fr|es|uk|it|nl|eu|us|ca|au|ch|at|jp|cn|in|br|mx"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
FOR_WORDS = "mail|contact|phone|tel|call|fax|mobile|cell|card|visa|account|ssn|reach|write|user|from|address|name"
AGAINST_WORDS = "version|release|isbn|issn|page|section|build|item|order|part|serial|figure|table|lines?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        n = digit.cast("int") * (place % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)

    weights = F.transform(F.split(F.reverse(_digits(value)), ""), weighed)
    return F.aggregate(weights, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    if kind == "ip":
        return value.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return value.isNotNull()


def _parts(text: Column, kind: str) -> Column:
    """The text as an array of (gap, hit): what lies before each match, and the match; the last hit is null."""
    pattern = F.lit(PATTERNS[kind])
    return F.when(text.rlike(NEEDS[kind]), F.zip_with(
        F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str) -> Column:
    """All valid matches of a kind in order: start, end, value and the text before.

    Matches are placed in blocks, and then the blocks, as every match added to a
    list copies it.
    """
    one = "struct<kind:string,start:int,end:int,value:string,before:string>"
    empty = F.array().cast(f"array<{one}>")
    begin = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["hit"].alias("value"),
                        F.right(part["gap"], F.lit(30)).alias("before")).cast(one)
        found = F.when(F.coalesce(_valid(kind, part["hit"]), F.lit(False)), F.array_append(state["found"], span))
        return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    def in_blocks(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.aggregate(F.slice(parts, i * BLOCK + 1, BLOCK), begin, step))

    def placed(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.array_append(at, F.element_at(at, -1) + block["at"]))
        return F.flatten(F.zip_with(F.slice(starts, 1, F.size(blocks)), blocks, lambda at, block: F.transform(
            block["found"], lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + at).alias("start"), (s["end"] + at).alias("end"),
                                               s["value"].alias("value"), s["before"].alias("before")))))

    parts = _parts(text, kind)
    return F.coalesce(_once(parts, lambda p: F.when(p.isNotNull(), _once(in_blocks(p), placed))), empty)


def _votes(kind: Column, value: Column, before: Column) -> Column:
    """One word per labeler, "name:yes", "name:no" or "name:-" (abstains), after the span's kind."""
    digits = _digits(value)
    by_mail = kind.isin("email", "address")
    labelers = {
        "form": F.when(by_mail, value.rlike("[A-Za-z]{2,}$"))
                 .when(kind == "number", value.rlike("^(?:\\([0-9]{3}\\) ?|[0-9]{3}([.-]))[0-9]{2,3}[.-][0-9]{4}$"))
                 .when(kind == "phone", F.length(digits).between(10, 13)),
        "known": F.when(by_mail, F.lower(value).rlike(f"\\b(?:{DOMAINS})$"))
                  .when(kind == "phone", digits.rlike(f"^(?:{CALLING_CODES})"))
                  .when(kind == "card", digits.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6)"))
                  .when(kind == "ip", ~value.rlike("^(?:0|127|255)\\."))
                  .when(kind == "number", digits.rlike("^[2-9]")),
        "context": F.when(F.lower(before).rlike(f"\\b(?:{AGAINST_WORDS})\\b[^a-z]*$"), F.lit(False))
                    .when(F.lower(before).rlike(f"(?:{FOR_WORDS})"), F.lit(True)),
    }
    said = [F.concat(F.lit(f"{name}:"), F.coalesce(F.when(vote, "yes").when(~vote, "no"), F.lit("-")))
            for name, vote in labelers.items()]
    return F.array(F.concat(F.lit("kind:"), kind), *said)


def labeler_chances(counts: dict[tuple[str, ...], int], rounds: int = 50) -> dict[tuple[str, ...], float]:
    """Chance that spans with these votes are personal data, by expectation-maximisation.

    ``counts`` has the number of spans for each combination of votes; its size
    depends on the labelers only. Labelers err independently within the true
    class; at first the majority is believed.
    """
    chance = {votes: min(0.95, max(0.05, 0.5 + 0.2 * sum(v.endswith(":yes") - v.endswith(":no") for v in votes)))
              for votes in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        mass = (sum(n * chance[v] for v, n in counts.items()), sum(n * (1 - chance[v]) for v, n in counts.items()))
        rate: dict[tuple[str, bool], float] = {}
        for votes, n in counts.items():
            for vote in votes[1:]:
                rate[vote, True] = rate.get((vote, True), 1.0) + n * chance[votes]
                rate[vote, False] = rate.get((vote, False), 1.0) + n * (1 - chance[votes])
        for votes in counts:
            odds = log((mass[0] + 1) / (total + 2)) - log((mass[1] + 1) / (total + 2))
            odds += sum(log(rate[v, True] / (mass[0] + 3)) - log(rate[v, False] / (mass[1] + 3)) for v in votes[1:])
            chance[votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return chance


def span_weights(counts: dict[tuple[str, ...], int], chance: dict[tuple[str, ...], float], steps: int = 400,
                 ridge: float = 0.01) -> dict[str, float]:
    """Logistic regression of the chances on kind and votes: one weight for each of their values."""
    weights = {value: 0.0 for votes in counts for value in votes}
    total = max(1, sum(counts.values()))
    for _ in range(steps):
        slope = {value: ridge * w for value, w in weights.items()}
        for votes, n in counts.items():
            off = 1 / (1 + exp(-sum(weights[v] for v in votes))) - chance[votes]
            for value in votes:
                slope[value] += off * n / total
        for value in weights:
            weights[value] -= slope[value]
    return weights


def learn_weights(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Weights of the span classifier, learnt from every span of every text without any labels."""
    value = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*(_spans(value, kind) for kind in (*BASE_KINDS, *LOOSE_KINDS)))
    votes = docs.select(F.explode(spans).alias("s")).select(_votes(F.col("s.kind"), F.col("s.value"), F.col("s.before")).alias("votes"))
    counts = {tuple(r["votes"]): r["count"] for r in votes.groupBy("votes").count().collect()}
    return span_weights(counts, labeler_chances(counts))


def _accepted(weights: dict[str, float], kind: Column, value: Column, before: Column) -> Column:
    """Whether the classifier takes a loose span for personal data."""
    if not weights:
        return F.lit(False)
    table = F.create_map(*(x for item in sorted(weights.items()) for x in map(F.lit, item)))
    score = F.aggregate(_votes(kind, value, before), F.lit(0.0),
                        lambda total, vote: total + F.coalesce(F.try_element_at(table, vote), F.lit(0.0)))
    return score > 0


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_spans`` (kind, start, end; code points, end exclusive), ordered by kind, then start.

    Kinds come in the order of ``BASE_KINDS``, then ``LOOSE_KINDS``. A loose span
    that overlaps a fixed form is left out. A null or empty text has no spans;
    repeated rows stay repeated; an existing column of that name is replaced.
    """
    weights = learn_weights(docs, text)
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("__fixed", F.concat(*(_spans(value, kind) for kind in BASE_KINDS)))
    found = found.withColumn("__loose", F.filter(
        F.concat(*(_spans(value, kind) for kind in LOOSE_KINDS)),
        lambda s: _accepted(weights, s["kind"], s["value"], s["before"])
        & ~F.exists("__fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))))
    spans = F.transform(F.concat("__fixed", "__loose"), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    spans = spans.cast("array<struct<kind:string,start:int,end:int>>")
    return found.withColumn("personal_spans", spans).drop("__fixed", "__loose")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[email]``; null stays null."""
    weights = learn_weights(docs, text)
    for kind in (*BASE_KINDS, *LOOSE_KINDS):
        def shown(part: Column) -> Column:
            personal = _valid(kind, part["hit"])
            if kind in LOOSE_KINDS:
                personal &= _accepted(weights, F.lit(kind), part["hit"], F.right(part["gap"], F.lit(30)))
            return F.concat(part["gap"], F.when(personal, f"[{kind}]").otherwise(F.coalesce(part["hit"], F.lit(""))))

        masked = F.array_join(F.transform(_parts(F.col(text), kind), shown), "")
        docs = docs.withColumn(text, F.coalesce(masked, F.col(text)))
    return docs
