"""Near copies, leaks, packing and the learnt models on small generated corpora with odd rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from hourgrid.llm import cross_entropy, grades, language, near_dups, packing, rule_forest, tilings, token_counts

SYLLABLES = {"aa": "ka lo mi tu re sa".split(), "bb": "schü brö ung keit lich ver".split()}


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def altered(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "new" + str(rng.random())
    return " ".join(words)


ODD = [None, "", " \n\t", "one", "one two", "one two", "ONE  two", "1 2 3", "a b c d e"]


@pytest.fixture(scope="module")
def texts() -> list:
    rng, out = random.Random(4), list(ODD)
    for _ in range(12):
        original = prose(rng, rng.choice([8, 30, 120, 300]))
        out += [altered(rng, original, rng.randint(0, len(original.split()) // 25 + 1)) for _ in range(12)] + [original] * 2
    rng.shuffle(out)
    return out


def exact_groups(texts: list, words: int, percent: int) -> dict[int, int]:
    def runs(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = lowered.replace("\n", " ").replace("\t", " ").split(" ")
        found = [w for w in found if w]
        width = min(words, len(found))
        return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()

    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 256), (5, 80, 256), (3, 85, 2)])
def test_groups_equal_those_of_all_pairs(spark, texts, words, percent, block):
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "one two")], "doc_id long, text string")
    rows = near_dups.near_duplicate_groups(docs, words, percent, block=block, many_copies=block).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == exact_groups(texts, words, percent)
    assert all(r["kept"] for r in rows if r["doc_id"] is None)


def test_texts_with_a_common_passage_are_told_apart(spark):
    """Three quarters of each text are shared, which puts many into common bands; some have a copy with one word changed."""
    rng = random.Random(12)
    passage = prose(rng, 150)
    texts = [f"{passage} {prose(rng, 50)}" for _ in range(90)]
    texts += [altered(rng, t, 1) for t in texts[:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dups.near_duplicate_groups(docs, 3, 85, block=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == exact_groups(texts, 3, 85)


def test_many_texts_just_too_different_are_not_copied_over_and_over(spark, monkeypatch):
    rng, written = random.Random(8), []
    original = prose(rng, 300)
    texts = [altered(rng, original, 6) for _ in range(60)]

    def counted(df, job, store=near_dups.stored):
        kept = store(df, job)
        if job == "near_dup_apart":
            written.append(kept.count())
        return kept

    monkeypatch.setattr(near_dups, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dups.near_duplicate_groups(docs, 3, 85, block=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == exact_groups(texts, 3, 85)
    assert max(written) == written[0] > 0


def test_reordered_items_are_found(spark):
    rng = random.Random(6)
    item = prose(rng, 30)
    w = item.split()
    docs = [(1, prose(rng, 80) + " " + item.upper() + ". " + prose(rng, 9)), (2, " ".join(w[15:] + ["gap"] + w[:15])),
            (3, " ".join(w[:12]) + " " + prose(rng, 50)), (4, None), (5, ""), (6, "two words")]
    items = [(7, item), (8, None), (9, "!!"), (10, "two words"), (11, prose(rng, 20))]
    leaks = tilings.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string"), block_bytes=100)
    assert {(r["doc_id"], r["item_id"], r["tiles"], r["coverage"]) for r in leaks.collect()} == {
        (1, 7, 1, 1.0), (2, 7, 2, 1.0), (6, 10, 1, 1.0)}


def test_boundaries_waste_least():
    lengths, counts = [1, 2, 5, 6, 9, 14], [5, 1, 7, 2, 4, 1]

    def waste(ends):
        return sum(n * (min(e for e in ends if e >= size) - size) for size, n in zip(lengths, counts, strict=True))

    least = min(waste((*c, 14)) for c in itertools.combinations(lengths[:-1], 2))
    assert waste(packing.best_boundaries(lengths, counts, 3)) == least


def test_batches_hold_every_word_within_the_budget(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack(packing.cut_texts(docs, 50), buckets=4, token_budget=400, longest=50, rows_per_group=20)
    rows = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for i, text in enumerate(texts):
        assert "".join(r["text"] or "" for r in rows if r["doc_id"] == i) == (text or "")
    for _, batch in itertools.groupby(sorted((r for r in rows if r["batch"]), key=lambda r: r["batch"]), lambda r: r["batch"]):
        batch = list(batch)
        assert len({r["padded_length"] for r in batch}) == 1 and sum(r["padded_length"] for r in batch) <= 400
        assert max(r["length"] for r in batch) <= batch[0]["padded_length"]
    assert packing.pack(docs.limit(0).select("doc_id", F.lit(1).alias("length"))).count() == 0


def test_long_texts_are_taken_apart_once(monkeypatch):
    rng, counter, taken = random.Random(6), token_counts.shared_counter(token_counts.default_model())(), []
    blanks = [" ", " ", " ", "  ", "\n", "\n\n", " \n ", "\u2581"]
    text = "".join(word + rng.choice(blanks) for word in prose(rng, 4000).split())

    def units(self, part, split=token_counts.TokenCounter._units):
        taken.append(len(part))
        return split(self, part)

    monkeypatch.setattr(token_counts.TokenCounter, "_units", units)
    (pieces,) = counter.cut([text], 500)
    assert sum(taken) < 1.2 * len(text)
    assert "".join(text[start:start + chars] for start, chars, _ in pieces) == text
    library = counter.sp.encode([text[start:start + chars] for start, chars, _ in pieces])
    assert [length for *_, length in pieces] == [len(ids) for ids in library]
    assert len(pieces) > 5 and max(length for *_, length in pieces) <= 500


def test_lengths_are_tokens_also_without_blanks(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    texts = ["天地玄黄宇宙洪荒" * 40, "a " + "Zx9" * 300, "  two  blanks\n\n" * 60, "unbelievably " * 90, "é😀 " * 50, "short", "", None]
    cut = packing.cut_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40)
    rows = sorted(cut.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for i, text in enumerate(texts):
        assert "".join(r["text"] or "" for r in rows if r["doc_id"] == i) == (text or "")
    for row in rows:
        assert row["length"] == len(model.encode(row["text"] or "")) <= 40
    assert all(sum(r["doc_id"] == i for r in rows) > 1 for i in range(5))


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(8), []
    for i in range(400):
        lang, quality, toxic = rng.choice(["aa", "bb"]), int(i % 5 > 0), int(i % 7 == 0)
        text = prose(rng, rng.randint(60, 150), lang)
        text = text if quality else " ".join(f"{w}##" for w in text.upper().split())
        rows.append((i, f"{text} vile" if toxic else text, lang, quality, toxic))
    rows += [(1000, None, None, None, None), (1001, "", "aa", 1, 0), (1002, "123 456", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_language_of_held_out_texts(labelled):
    held = F.col("doc_id") % 3 == 0
    model = language.train(labelled.where(~held))
    rows = language.predict(labelled.withColumn("score", F.lit("clash")), model).collect()
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert row["lang_pred"] == ("und" if row["doc_id"] >= 1000 else row["lang"])
    assert {r["lang_pred"] for r in language.predict(labelled, language.train(labelled.limit(0))).collect()} == {"und"}


def test_grades_tell_good_from_poor(labelled):
    rated = grades.ratings(labelled)
    rows = {r["doc_id"]: r for r in grades.grade_documents(labelled, rated).collect()}
    known = labelled.where("doc_id < 1000").collect()
    right = sum(rows[r["doc_id"]]["kept"] == (r["quality"] == 1 and r["toxic"] == 0) for r in known)
    assert right >= 0.97 * len(known)


def test_rules_find_the_few_poor_texts(labelled):
    # What the forest finds is unusual, so poor texts are one in twenty here.
    few = labelled.where("coalesce(quality, 1) = 1 or doc_id % 20 = 0")
    known = few.where("doc_id < 1000").collect()
    judged = {r["doc_id"]: r["kept"] for r in rule_forest.judge_by_rules(few, few).collect()}
    assert sum(judged[r["doc_id"]] == (r["quality"] == 1) for r in known) >= 0.95 * len(known)
    assert not judged[1000] and not judged[1001]


def test_target_texts_score_lower(labelled):
    target = labelled.where("lang = 'bb' and doc_id % 2 = 0")
    rows = {r["doc_id"]: r for r in cross_entropy.score_documents(labelled, target).collect()}
    scores = {lang: [rows[r["doc_id"]]["score"] for r in labelled.where(f"lang = '{lang}' and doc_id % 2 = 1 and doc_id < 1000").collect()]
              for lang in ("aa", "bb")}
    assert max(scores["bb"]) < min(scores["aa"])
    assert rows[1000]["score"] is None and rows[1000]["n_words"] == 0


def exact_losses(rows: list, targets: set) -> list:
    """Losses per word under the target and under all rows, each row's own counts left out."""
    split = [(i, (text or "").lower().split()) for i, text in rows]
    vocabulary, out = len({w for _, words in split for w in words}), []
    totals = {side: [Counter(), Counter()] for side in (True, False)}

    def counts(words):
        return Counter(words) + Counter({None: 1}), Counter(zip([None, *words], words))

    for i, words in split:
        for side in {i in targets, False} if words else ():
            for total, own in zip(totals[side], counts(words), strict=True):
                total.update(own)
    sizes = {side: sum(n for w, n in totals[side][0].items() if w) for side in totals}
    for i, words in split:
        own, losses = counts(words), []
        for side in (True, False):
            out_of = not side or i in targets
            single, double = ((lambda k, a=a, b=b: a[k] - out_of * b[k]) for a, b in zip(totals[side], own, strict=True))
            size = sizes[side] - out_of * len(words)
            losses.append(sum(math.log(single(a) + 4) - math.log(double((a, b)) + 4 * (single(b) + 0.5) / (size + vocabulary / 2))
                              for a, b in zip([None, *words], words)) / len(words) if words else None)
        out.append((i, len(words), *losses))
    return out


@pytest.mark.parametrize("size", [300, 40_000, 4_000_000])
def test_every_word_and_pair_counts(spark, texts, size):
    # More different words than any fixed list would hold, each in two texts.
    rare = [" ".join(f"w{k}" for k in range(i, i + 500)) for i in range(0, 60_000, 500)]
    rows = [*enumerate(texts + rare + rare), (0, texts[0]), (0, texts[0]), (None, "one two"), (None, None)]
    targets = set(range(0, len(rows), 3))
    scored = cross_entropy.score_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame([(i,) for i in targets], "doc_id long"), portion_bytes=size)

    def key(row):
        return row[0] is None, row[0] or 0, row[1]

    got = sorted(scored.select("doc_id", "n_words", "target_loss", "background_loss").collect(), key=key)
    for row, expected in zip(got, sorted(exact_losses(rows, targets), key=key), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == (pytest.approx(expected[2:], rel=1e-9) if row["n_words"] else (None, None))


def naive_tiles(item: list[str], text: list[str], width: int) -> list[int]:
    """Lengths of the longest common runs of unmarked words, marked one after another."""
    marked_item, marked_text, lengths = set(), set(), []
    while True:
        best = (0, 0, 0)
        for p, t in itertools.product(range(len(item)), range(len(text))):
            n = 0
            while (p + n < len(item) and t + n < len(text) and item[p + n] == text[t + n]
                   and p + n not in marked_item and t + n not in marked_text):
                n += 1
            best = max(best, (n, -p, -t))
        n, p, t = best[0], -best[1], -best[2]
        if n < width:
            return lengths
        marked_item.update(range(p, p + n))
        marked_text.update(range(t, t + n))
        lengths.append(n)


def test_tiles_equal_a_naive_search():
    rng = random.Random(13)
    for _ in range(150):
        item, text = (rng.choices("abc", k=rng.randint(3, 25)) for _ in range(2))
        hashes = [tilings.rolling_hashes(tilings.ItemIndex.ids(w), 3) for w in (item, text)]
        tiles = tilings.tile(tilings.matching_runs(*hashes, 3), 3)
        assert [n for _, _, n in tiles] == naive_tiles(item, text, 3)


def test_a_word_repeated_very_often():
    found = tilings.ItemIndex([(1, "buffalo " * 200), (2, "buffalo " * 100 + "herd of many animals " * 5)], 5).matches("buffalo " * 200_000, 0.8)
    assert list(found) == [(1, 200, 200, 1), (2, 120, 100, 1)]


def test_texts_stay_when_no_language_can_be_learnt(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "日本", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4] and kept.columns == docs.columns


def test_pipeline_stages_keep_the_columns(spark, labelled, scratch):
    docs = labelled.select("doc_id", "text", "lang", F.lit("s").alias("source"), F.length("text").alias("n_chars"))
    docs.unionByName(docs.where("doc_id < 3")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "no such passage in these texts")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    step = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, scratch)
        assert step.columns == docs.columns
    assert step.count() == 400
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 400
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0
