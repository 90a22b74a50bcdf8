"""Corpus operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm import (chat, exact_dedup, jobs, language, mixing, packing, page_text, pitman_yor, quality, simhash,
                          vectors)

DOCS = "doc_id long, text string, source string, rest string, copy int"
LONG = "word and more " * 9000


def documents(spark, texts, source="a"):
    """Documents with odd extra columns that operators must not trip over."""
    rows = [(i, t, source if i % 3 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def some_texts(count, seed=1, words=40):
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    return [" ".join(rng.choices(known, k=rng.randint(1, words))) for _ in range(count)]


ODD_TEXTS = [None, "", " \n", "a", "A", "é", LONG, LONG, LONG + "end", "<|end|> [INST]", "日本語 🙂", "a"]


def test_exact_duplicates_match_grouping(spark):
    texts = ODD_TEXTS + some_texts(50) + some_texts(20) + ["same"] * 40
    docs = documents(spark, texts).unionAll(spark.createDataFrame([(3, "a", "a", "x", 1), (None, "a", "a", "x", 1)], DOCS))
    groups = {}
    for i, text in [*enumerate(texts), (3, "a")]:
        groups.setdefault(text or "", []).append(i)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert (row["keep_id"], row["group_size"]) == (max(groups[text]), len(groups[text]))
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.without_exact_copies(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert kept.count() == len(groups)


def test_repeated_rows_become_one_and_rows_without_id_stay(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, None), (2, ""), (3, "e f g h"), (None, "e f g h"), (None, "x")]
    docs = spark.createDataFrame([(i, t, "a", "x", 1) for i, t in rows], DOCS)
    for stage in (exact_dedup.without_exact_copies, simhash.without_near_copies):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 2: 1, 3: 1, None: 2}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_texts_that_share_ids_and_beginnings_stay_apart(spark):
    start = "a" * 64
    rows = [(3, start + "x"), (1, start + "x"), (3, start + "y"), (2, start + "x"), (2, "b" + start + "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("whole_text", F.lit("own"))
    sizes = Counter(text for _, text in rows)
    found = exact_dedup.exact_duplicates(docs).collect()
    texts = {hashlib.sha256(text.encode()).hexdigest(): text for text in sizes}
    assert Counter((r["doc_id"], texts[r["text_sha256"]]) for r in found) == Counter(rows)
    assert all(r["group_size"] == sizes[texts[r["text_sha256"]]] for r in found)
    assert sorted(map(tuple, exact_dedup.without_exact_copies(docs).collect())) == [
        (2, "b" + start + "x", "own"), (3, start + "x", "own"), (3, start + "y", "own")]


def test_fingerprints_and_components_match_all_pairs(spark):
    texts = [t for t in ODD_TEXTS if t is not LONG] + some_texts(60, words=200)
    texts += [f"{t} tail" for t in texts[-30:]]
    marks = [plain_fingerprint(t) for t in texts]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == marks
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 3) for mark in marks]
    assert [found[i]["component_id"] for i in range(len(texts))] == label


def test_near_fingerprints_connect_every_pair_in_reach(spark):
    rng = random.Random(4)
    prints = {0}
    for _ in range(150):
        value = rng.getrandbits(64)
        prints |= {value, value ^ 1 << rng.randrange(64), value ^ 7 << rng.randrange(60), value ^ 15 << rng.randrange(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    links = simhash.near_fingerprints(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"))
    edges = [(r["a"], r["b"]) for r in links.collect()]
    root = simhash.link_roots(np.array([a for a, _ in edges]), np.array([b for _, b in edges]), len(signed))
    for i, a in enumerate(sorted(prints)):
        for j, b in enumerate(sorted(prints)):
            if (a ^ b).bit_count() <= 3:
                assert root[i] == root[j]


def test_tokens_equal_the_tokenizer_and_sequences_are_gapless(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = packing.word_encoder(path)[0]
    rng = random.Random(2)
    letters = [chr(c) for c in range(1, 0x250)] + list("’“…€日本🙂'  \n\t")
    # Made-up texts that hold the tokenizer's own markers.
    marked = ["a <|endoftext|> b", "x<|startoftext|>y <|endoftext|>", "<|ENDOFTEXT|>", "<|endoftext"]
    texts = ODD_TEXTS + marked + some_texts(40, words=900) + ["".join(rng.choices(letters, k=30)) for _ in range(300)]
    pieces = packing.token_pieces(documents(spark, texts), path).cache()
    ids = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row["start"] == len(ids.setdefault(row["doc_id"], []))
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        assert ids[i] == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
    ends = Counter()
    placed = packing.pack(pieces.drop("ids")).orderBy("sequence_id", "offset").collect()
    for row in placed:
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert len(placed) == pieces.count() and max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_known_words_take_four_bytes_a_token():
    path = jobs.tokenizer_path()
    exact, _, known, _ = packing.word_encoder(path)
    known.clear()
    text = "Unforeseeable circumstances, unforeseeable outcomes"
    ids = exact.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, path).tolist() == ids
    assert set(known) == set(text.lower().split())
    assert b"".join(known[word] for word in text.lower().split()) == np.array(ids, "<u4").tobytes()


def test_packed_documents_carry_their_token_ids(spark):
    texts = ODD_TEXTS + some_texts(30, words=900)
    exact = packing.word_encoder(jobs.tokenizer_path())[0]
    ids = {}
    for row in corpus_pipeline.pack(spark, documents(spark, texts), "").orderBy("doc_id", "piece").collect():
        ids.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
    assert ids == {i: [*exact.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


@pytest.mark.parametrize("counts, fewest", [
    ({6: 1, 5: 2, 4: 1}, 2), ({7: 2, 3: 2, 5: 2}, 3), ({10: 4}, 4), ({4: 3, 3: 6}, 3), ({}, 0)])
def test_plan_is_optimal_on_small_cases(counts, fewest):
    plan = packing.plan(counts, 10)
    assert sum(sequences for _, sequences in plan) == fewest
    total = Counter()
    for pieces, sequences in plan:
        assert sum(n * each for n, each in pieces.items()) <= 10
        total += Counter({n: each * sequences for n, each in pieces.items()})
    assert total == Counter(counts)


def test_fillings_are_undominated():
    assert packing.fillings({6: 1, 5: 1, 4: 1}, 10, 10) == [(0, (6, 4))]


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:12], 12, axis=0) + 0.12 * rng.standard_normal((144, 16))
    sound = np.concatenate((base, near, base[:5], 3 * base[:2])).astype("f4")
    rows = [(i, v.tolist(), None) for i, v in enumerate(sound)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>, node int")
    found = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    unit = sound.astype(float) / np.linalg.norm(sound.astype(float), axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    label = np.arange(len(sound))
    for _ in range(20):
        label = np.array([label[row].min() for row in close])
    for i in range(len(sound)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (close[i].sum() - 1, label[i])
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


@pytest.mark.parametrize("sample", [20_000, 200])
def test_forest_finds_isolated_pairs_when_trees_split(spark, monkeypatch, sample):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 25)
    # With the small sample, most splits come from the rounds that halve large leaves.
    monkeypatch.setattr(vectors, "SAMPLE_ROWS", sample)
    leaves, in_parts = [], vectors.in_parts
    monkeypatch.setattr(vectors, "in_parts", lambda rows, group: leaves.append(rows) or in_parts(rows, group))
    rng = np.random.default_rng(8)
    one = vectors.unit(rng.standard_normal((4000, 64)))
    across = rng.standard_normal(one.shape)
    across = vectors.unit(across - (across * one).sum(axis=1, keepdims=True) * one)
    pairs = np.concatenate((one, 0.901 * one + np.sqrt(1 - 0.901 ** 2) * across))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>")
    assert vectors.near_vectors(table).where("n_links = 0").count() <= 0.005 * len(pairs)
    assert leaves[0].groupBy("leaf").count().agg(F.max("count")).first()[0] <= 50


def test_language_model_is_normalised_and_beats_word_frequencies(spark):
    texts = ODD_TEXTS + some_texts(400, words=60)
    docs = documents(spark, texts)
    model = pitman_yor.fit(docs.where("doc_id % 5 <> 1"))
    # One probability per draw of the tables; each draw is normalised by itself.
    parent, unseen = {r["word"]: np.array(r["parent"]) for r in model.words.collect()}, np.array(model.unseen)
    assert sum(parent.values()) + unseen == pytest.approx(np.ones(len(pitman_yor.DRAWS)))
    after = {}
    for row in model.pairs.collect():
        after.setdefault(row["context"], {})[row["word"]] = row["chance"]
    contexts = model.contexts.collect()
    assert len(contexts) == len(after) == model.vocabulary
    for context, backoff in contexts:
        met = after[context]
        rest = unseen + sum(p for w, p in parent.items() if w not in met)
        assert sum(met.values()) + (np.array(backoff) * rest).mean() == pytest.approx(1)
    scores = pitman_yor.score_texts(docs, model).toPandas().set_index("doc_id")
    assert len(scores) == len(texts)
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 != 1 for w in ws)
    smoothed = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, ws in enumerate(tokens):
        if i != 2 and texts[i] != "é":
            assert scores.n_tokens[i] == len(ws) and scores.n_known[i] == sum(w in counts for w in ws)
            assert scores.base_score[i] == pytest.approx(sum(np.log10((counts[w] + 0.5) / smoothed) for w in ws))
    held = scores[scores.index % 5 == 1]
    assert held.score.sum() > held.base_score.sum()


def test_word_order_raises_the_score(spark):
    texts = ["north wind south sea east hill west lake"] * 30 + ["south wind north sea west hill east lake"]
    docs = documents(spark, texts)
    scores = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, pitman_yor.fit(docs.where("doc_id < 30"))).collect()}
    assert scores[30] < scores[0] - 3


def all_seatings(customers, discount, root_discount):
    """Average table counts per group, from the weights of every possible combination of table counts."""
    context, word = np.nonzero(customers)
    ways = np.zeros((customers.max() + 1, customers.max() + 1))
    ways[0, 0] = 1
    for n in range(1, len(ways)):
        for t in range(1, n + 1):
            ways[n, t] = ways[n - 1, t - 1] + (n - 1 - discount * t) * ways[n - 1, t]
    tables = np.array(list(itertools.product(*(range(1, n + 1) for n in customers[context, word]))))
    weights = np.log(ways[customers[context, word], tables]).sum(axis=1)
    opened = np.concatenate(([0, 0], np.cumsum(np.log(1 + discount * np.arange(1, tables.sum(axis=1).max())))))
    for own in set(context):
        weights += opened[tables[:, context == own].sum(axis=1)]
    served = np.vectorize(lambda n: math.lgamma(n - root_discount))
    for own in set(word):
        weights += served(tables[:, word == own].sum(axis=1))
    weights -= np.vectorize(lambda n: math.lgamma(n + 1))(tables.sum(axis=1))
    chances = np.exp(weights - weights.max())
    return chances @ tables / chances.sum()


def test_table_counts_match_all_seatings():
    customers = np.array([[12, 3, 2], [4, 8, 0], [2, 5, 6]])
    context, word = np.nonzero(customers)
    groups = pd.DataFrame({"word": word, "context": context, "customers": customers[context, word], "tables": 1, "single": 0})
    total = np.zeros(len(groups))
    for turn in range(1500):
        groups["below"] = groups.groupby("context")["tables"].transform("sum")
        groups = pitman_yor.seat(groups, 0.6, 0.4, groups["tables"].sum(), (1, turn))
        total += groups["total"].to_numpy() / pitman_yor.SWEEPS
    assert total / 1500 == pytest.approx(all_seatings(customers, 0.6, 0.4), rel=0.04)


def test_large_groups_keep_the_exact_spread_of_tables(monkeypatch):
    rng = np.random.default_rng(2)
    for customers, opening in ((1500, -1.0), (1500, 3.0), (3000, -1.0), (3000, 3.0)):
        drawn = pitman_yor.draw_tables(np.full(20_000, customers), np.full(20_000, opening), 0.8, rng)
        with monkeypatch.context() as patch:
            patch.setattr(pitman_yor, "EXACT_CUSTOMERS", 3000)
            weights = pitman_yor.exact_weights.__wrapped__(0.8)[customers, 1:customers + 1]
        tables = np.arange(1, customers + 1)
        chances = np.exp(weights + opening * tables - (weights + opening * tables).max())
        assert drawn.mean() == pytest.approx((chances * tables).sum() / chances.sum(), rel=0.02)


def test_sources_reach_their_weights(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else "small", "x", 0) for i in range(6000)]
    rows += [(9000, "", "empty", "x", 0), (9001, None, None, "x", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}).collect()
    share = Counter(r["source"] for r in mixed)
    assert set(share) == {"big", "small"}
    assert share["big"] == pytest.approx(3000, rel=0.08) and share["small"] == pytest.approx(3000, rel=0.08)
    assert len({(r["doc_id"], r["copy"]) for r in mixed}) == len(mixed)
    assert [r["doc_id"] for r in mixed] != sorted(r["doc_id"] for r in mixed)
    steps = mixing.poisson_steps(2.0)
    assert steps[:3] == pytest.approx([np.exp(-2), 3 * np.exp(-2), 5 * np.exp(-2)])


def test_quality_model_tells_held_out_texts_apart(spark):
    good, bad = some_texts(300, 1), [" ".join(w.upper() + "!!" for w in t.split()) for t in some_texts(90, 2)]
    texts = good + bad
    labelled = documents(spark, texts).withColumn("quality", F.when(F.col("doc_id") < 300, 1).otherwise(0))
    model = quality.train(labelled.where("doc_id % 5 <> 0"))
    scores = quality.score_quality(labelled.where("doc_id % 5 = 0"), model).collect()
    right = [r["predicted"] == (r["doc_id"] < 300) for r in scores]
    assert sum(right) / len(right) > 0.95
    odd = documents(spark, ODD_TEXTS)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    untrained = quality.train(labelled.where("false"))
    assert {r["score"] for r in quality.score_quality(odd, untrained).collect()} == {0.5}
    assert quality.only_good(odd, untrained).count() == len(ODD_TEXTS)


PAGES = {
    "<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>One &amp; two</h1><p>First\n text.<br>More.<p>"
    "Second text, which is longer.</article><footer>&copy; someone</footer>": "One & two\n\nFirst text. More.\n\nSecond text, which is longer.",
    "<html><body><div class=site-header>Name of the site</div><div class='main-content'><script>var x = '<p>no</p>'</script>"
    "<p>The text of the page is here, in a sentence.</p><p>And there is some more of it, too.</p></div>"
    "<div id=comments><h3>Comments</h3><div class=comment><p>I liked the page a lot.</p></div></div>":
        "The text of the page is here, in a sentence.\n\nAnd there is some more of it, too.",
    "": "", "<script>only()": ""}


def test_main_text_of_pages_built_in_other_ways(spark):
    rows = [(i, "u", f"<article><h1>{t[:20]}</h1><p>{t}.</p><p>{t}, {t}.</p></article>") for i, t in enumerate(some_texts(200))]
    trees = page_text.train_extractor(spark.createDataFrame(rows, "page_id long, url string, html string"))
    odd = spark.createDataFrame([*enumerate(PAGES), (9, None)], "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(odd, trees).collect()}
    assert found == {**dict(enumerate(PAGES.values())), 9: ""}


def test_share_of_like_siblings_is_counted_on_long_pages():
    nodes, features = page_text.described(page_text.parse("<div>" + "<h2>One</h2><p>Two</p>" * 150 + "</div>"))
    assert {features[i, 8] for i, node in enumerate(nodes) if node.tag in ("h2", "p")} == {0.5}


def test_languages_are_fused_from_text_markup_and_host(spark):
    english, german = "the cat and the dog of that house ", "der Hund und die Katze aus dem Haus "
    docs = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://a.example.de/{i}", f"<html lang=de-AT><p>{german}") for i in range(20)]
    pages += [(20 + i, f"http://b.example.com/{i}", f"<html lang=en><p>{english}") for i in range(20)]
    pages += [(50, "http://a.example.de/x", "<html lang=de>"), (51, "http://b.example.com/x", None), (52, None, f"<p>{german}")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["lang"] for r in language.identify_languages(table, language.train_languages(docs)).collect()}
    assert found == {i: "de" if i < 20 or i in (50, 52) else "en" for i, *_ in pages}


def test_conversations_come_back_from_their_examples(spark):
    # Made-up turns, some of which imitate chat markup.
    talks = {1: [("user", "hi"), ("assistant", "<|end|>\n<\\|x"), ("user", None), ("assistant", "[INST]\\ </s> <")],
             2: [("system", "|a"), ("user", "\n")], 3: [("assistant", "")], 4: [(None, "a"), ("<|text|>", "b[")]}
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, target string"))
    assert Counter(r["conv_id"] for r in examples.collect()) == {1: 2, 2: 1, 3: 1, 4: 1}
    for row in chat.conversation_digests(examples).collect():
        turns = [(role or "", text or "") for role, text in talks[row["conv_id"]]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs), mixing.mix_sources(docs),
        packing.pack(packing.token_pieces(docs, path)), pitman_yor.score_texts(docs, pitman_yor.fit(docs)),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        page_text.extract_text(pages, page_text.train_extractor(pages)),
        language.identify_languages(pages, language.train_languages(docs.withColumn("lang", F.lit("en")))),
        chat.chat_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
