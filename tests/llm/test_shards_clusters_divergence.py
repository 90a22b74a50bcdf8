"""Sharding, clustering and source comparison against brute-force versions, on tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelake.llm import centroids, divergence, sharding

DOCS = "doc_id long, text string, lang string, source string, shard string, rank int, n int"


def documents(spark, count, seed=4):
    """Documents with a source that holds a third of them, NULLs, repeated rows and clashing column names."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(60)]
    rows = []
    for i in range(count):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", "", None])
        text = " ".join(rng.choices(words, k=rng.randint(0, 30))).upper().replace("É", "É" if i % 2 else "é")
        rows.append((i, rng.choice([text, text + " 12-x", None]), rng.choice(["en", "fr", None]), source, "x", i, 1))
    return spark.createDataFrame(rows + rows[:5] + [(None, None, None, None, None, None, None)] * 2, DOCS)


@pytest.mark.parametrize(("count", "shards"), [(900, 7), (3, 7), (0, 3)])
def test_shards_are_equal_and_have_the_mixture(spark, count, shards):
    docs = documents(spark, count) if count else spark.createDataFrame([], DOCS)
    rows = sharding.interleave(docs, shards, block_rows=50).collect()
    expected = [(r.doc_id, r.text, r.source, r.rank) for r in docs.collect()]
    assert Counter((r.doc_id, r.text, r.source, r["rank"]) for r in rows) == Counter(expected)
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    sizes = [len(slots[i]) for i in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(expected)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    held = Counter((r["shard"], r["source"] or "") for r in rows)
    share = Counter(source or "" for _, _, source, _ in expected)
    for (shard, source), n in held.items():
        assert abs(n - share[source] / shards) <= 2 + len(share) * share[source] / len(expected)


def test_shuffle_of_a_source_depends_on_the_seed(spark):
    docs = documents(spark, 200).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])

    def placed(seed):
        return {r.doc_id: (r["shard"], r["slot"]) for r in sharding.interleave(docs, 4, seed).collect()}

    assert placed(1) == placed(1) != placed(2)


def test_run_columns_match_term_by_term_comparison(spark):
    docs = documents(spark, 700)
    terms, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in docs.collect():
        lang, source = row["lang"] or "", row["source"] or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups.add((lang, source))
        terms[lang, source].update(found)
        holders[lang].update(set(found))
    expected = []
    for lang, source in groups:
        kept = [t for t, n in holders[lang].items() if n >= 30]
        everywhere = Counter()
        for other in groups:
            if other[0] == lang:
                everywhere.update(terms[other])

        def p(counts, term):
            return 1 + 10 ** 9 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        own = terms[lang, source]
        pairs = [(-sum(abs(p(own, t) - p(terms[lang, o], t)) for t in kept), o)
                 for of, o in groups if of == lang and o != source]
        more = [(p(everywhere, t) - p(own, t), t) for t in kept if own[t] and p(own, t) > p(everywhere, t)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(more, key=lambda r: (r[0], r[1].encode()))[:8])):
            expected += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    found = divergence.source_divergence(docs, top_terms=8, slice_entries=10)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(row[2] == "term" for row in expected)


def test_comparison_of_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x"), (2, None, "en", None), (3, "c", None, "x")],
                                 "doc_id long, text string, lang string, source string")
    found = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert found == [("en", "", "pair", "x", 0, 1), ("en", "x", "pair", "", 0, 1)]
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 1, 10 ** 14, 3 * 10 ** 15])
    exact = [1 + 10 ** 9 * (int(n) + 5) // (5 * 10 ** 15 + 35) for n in counts]
    assert divergence.shares(counts, 5 * 10 ** 15, 7).tolist() == exact


def lloyd(rows, clusters, rounds):
    """Plain rounds on Python's whole numbers."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    means = [point for _, point in order[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(point, m)), j) for j, m in enumerate(means)) for _, point in rows]

    for _ in range(rounds):
        found = assigned()
        for j in range(len(means)):
            own = [point for (_, point), (_, at) in zip(rows, found) if at == j]
            if own:
                means[j] = [sum(column) // len(own) for column in zip(*own)]
    return means, Counter((i, j, d) for (i, _), (d, j) in zip(rows, assigned()))


@pytest.mark.parametrize("scale", [1.0, 100_000.0])
def test_clusters_match_plain_rounds(spark, monkeypatch, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((12, 6))[rng.integers(0, 12, 400)] + rng.standard_normal((400, 6)) * 0.4) * scale
    table = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
    table += [table[5]] * 60 + [(1000 + i, table[7][1], 1) for i in range(50)]
    odd = [(2000, None, 0), (2001, [], 0), (2002, [math.nan] * 6, 0), (2003, [math.inf] + [0.0] * 5, 0),
           (2004, [None] + [0.0] * 5, 0), (2005, [0.0] * 5, 0), (None, [0.0] * 6, 0)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, cluster int").repartition(3)
    monkeypatch.setattr(centroids, "PART_ROWS", 40)
    found, clusters = centroids.cluster_vectors(frame, clusters=9, width=6)
    means, members = lloyd([(i, [math.floor(256 * x) for x in v]) for i, v, _ in table], 9, 5)
    assert Counter(map(tuple, found.collect())) == members
    assert [r.centroid for r in clusters.orderBy("cluster").collect()] == means
    assert sum(r.inertia for r in clusters.collect()) == sum(d * n for (_, _, d), n in members.items())


def test_only_expired_vectors_are_measured_again(monkeypatch):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.integers(-20, 20, (500, 4)) + at for at in (0, 1000)])
    means = np.array([[0, 0, 0, 0], [1000, 1000, 1000, 1000]])
    rows = centroids.pd.DataFrame({"vec_id": np.arange(1000), "point": list(points)})
    part = next(centroids.first_parts(means)(iter([rows])))
    measured, nearest = [], centroids.nearest
    monkeypatch.setattr(centroids, "nearest", lambda p, c: measured.append(len(p)) or nearest(p, c))
    next(centroids.next_parts(means + 3, np.array([12.0, 12.0]))(iter([part])))
    next(centroids.next_parts(means + 900, np.array([3600.0, 3600.0]))(iter([part])))
    assert measured == [0, 1000]


def test_clusters_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    found, clusters = centroids.cluster_vectors(frame, width=2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)]
    assert clusters.count() == 2
    found, clusters = centroids.cluster_vectors(frame.limit(0), width=2)
    assert found.collect() == clusters.collect() == []
