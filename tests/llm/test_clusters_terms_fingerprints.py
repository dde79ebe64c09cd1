"""Vector clusters, source divergence and fingerprints against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourgrid.llm import divergence, fingerprints, simplex_clusters


def brute_clusters(rows, scale=64, clusters=16, rounds=3):
    rows = [(i, [int(x * scale // 1) for x in v]) for i, v in rows]
    first = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows)


@pytest.mark.parametrize("kind", ["spread", "flat", "equal"])
def test_clusters_equal_brute_force(spark, kind):
    rng = np.random.default_rng(8)
    points = {"spread": rng.normal(0, 3, (300, 5)), "flat": rng.normal(0, 3, (120, 1)) * np.arange(5), "equal": np.ones((40, 5))}[kind]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [1e30] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    got = simplex_clusters.cluster_vectors(df, dimensions=5).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == brute_clusters(rows)
    assert {r["inertia"] for r in got} == {sum(r["distance"] for r in got)}
    assert simplex_clusters.cluster_vectors(df.limit(0), dimensions=5).collect() == []


def test_simplex_bounds_leave_few_centroids():
    rng = np.random.default_rng(9)
    centres = rng.integers(-500, 500, (16, 64))
    vectors = centres[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 64))
    simplex = simplex_clusters.Simplex(centres, 8)
    cluster, distance, compared = simplex_clusters.nearest(vectors, simplex.apexes(vectors), centres, simplex.apexes(centres))
    exact = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert compared < 8 * len(vectors)


TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_audit(rows, least, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((c for g, c in counts.items() if g[0] == lang), Counter())

        def share(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = share(counts[lang, source]), share(whole)
        pairs = []
        for g, c in counts.items():
            if g[0] == lang and g[1] != source:
                r = share(c)
                pairs.append((-sum(apart(p[t], r[t]) for t in kept), g[1].encode()))
        telling = sorted((-apart(p[t], q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t])[:top]
        for part, found in (("pair", sorted(pairs)), ("term", telling)):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_source_audit_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    words = ["a", "The", "ähnlich", "eightlet", "ninelette", "sixteenlettersab", "seventeenlettersx", "seventeenlettersy", "日本語", "x" * 300,
             "don't", "e-mail", "5G"]
    rows = [(str(rng.choice(["en", "de"])), str(rng.choice(["s1", "s2", "s3"])), " ".join(rng.choice(words, rng.integers(1, 40))))
            for _ in range(200)]
    rows += [("fr", "s1", None), ("fr", "s2", "12 34"), (None, None, "a"), ("en", None, "the THE end"), ("de", "s9", ""), ("en", "s1", "end"), ("en", "s1", "end")]
    df = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1)).repartition(5)
    got = [tuple(r) for r in divergence.audit_sources(df, least_docs=3, top=4).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_audit(rows, 3, 4)
    assert divergence.audit_sources(df.limit(0)).collect() == []


def test_shares_stay_exact_beyond_64_bits():
    n, total = np.array([3, 7 * 10**14, 10**15]), np.array([10**15, 10**15 + 7, 10**15])
    assert divergence.parts_of_unit(n, total).tolist() == [1 + 10**9 * int(a) // int(b) for a, b in zip(n, total)]


def shingle_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_of_edits(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 4000, rng.integers(1, 900))) for _ in range(60)] + [None, "", "  ", "One", "日本語 テスト"]
    rows = [(int(i), t) for i, t in zip(rng.permutation(10_000), texts + texts[:5])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).withColumn("fingerprint", F.lit("clash"))
    order = sorted(rows, key=lambda r: -r[0])
    found = {}
    for size in (1, 9, 10_000):  # rows that stand in order in one task
        both = fingerprints.with_next(df, ["text", "doc_id"], size).select("doc_id", "next_doc_id").collect()
        assert sorted(map(tuple, both)) == sorted((a[0], b[0]) for a, b in zip(order, order[1:] + order[:1]))
    for r in fingerprints.fingerprint_edits(df).collect():
        found[r["doc_id"]] = r
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        r, text, following = found[doc_id], text or "", following or ""
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for near, other in ((r["near_edited"], edited), (r["near_next"], following)):
            a, b = shingle_set(text), shingle_set(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.2)
    assert len({(r["fingerprint"]) for r in found.values()}) == len({" ".join((t or "").lower().split()) for t in texts})
    assert fingerprints.fingerprint_edits(df.limit(0)).collect() == []


def test_merged_fingerprints_count_and_contain(spark):
    text = " ".join(f"w{i}" for i in range(20_004))
    words = text.split()
    parts = [("all", " ".join(words[i:i + 1004])) for i in range(0, 20_000, 1000)] + [("none", None), ("few", "a b c d e f")]
    df = spark.createDataFrame(parts, "part string, text string").select("part", fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    merged = fingerprints.merged_fingerprints(df, ["part"]).withColumn("n", fingerprints.distinct_shingles(F.col("fingerprint")))
    got = {r["part"]: r for r in merged.collect()}
    whole = spark.createDataFrame([(text, " ".join(words[:5004]))], "a string, b string").select(
        *(fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab")).withColumn("in_a", fingerprints.containment(F.col("b"), F.col("a")))
    first = whole.first()
    assert got["all"]["fingerprint"] == first["a"] and first["in_a"] == 1.0
    assert got["all"]["n"] == pytest.approx(20_000, rel=0.3) and got["few"]["n"] == 2 and got["none"]["n"] == 0
