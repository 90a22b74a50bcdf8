"""Linkage of candidate records, with people made up for the test."""

from __future__ import annotations

import random

import numpy as np

from hirelake.plans import linkage

PEOPLE = "candidate_id string, first_name string, last_name string, email string, phone string, skills string"
EDUCATION = "candidate_id string, degree string, institution string, graduation_year int"


def test_planted_copies_are_linked(spark, monkeypatch):
    rng = random.Random(5)

    def word():
        return "".join(rng.choices("abcdefghij", k=7)).title()

    lasts = [word() for _ in range(60)]
    people = [(f"C{i:03d}", word(), rng.choice(lasts), None, rng.choice([None, f"555-01{rng.randint(0, 9)}"]),
               rng.choice([None, "[]", str(rng.sample(["a", "b", "c", "d"], 3)).replace("'", '"')])) for i in range(400)]
    schools = [(p[0], rng.choice(["BSc", None]), word(), rng.randint(1990, 2020)) for p in people[::2]]
    copies = {p[0]: (f"X{p[0]}", p[1][:-1] if i % 2 else p[1].upper(), p[2] if i % 2 else p[2][::-1], *p[3:])
              for i, p in enumerate(people[::7])}
    schools += [(f"X{s[0]}", *s[1:]) for s in schools if s[0] in copies]
    odd = [("N1", "", "", None, None, None), ("N2", " ", None, None, "", "null"), (None, "x", "y", None, None, None)]
    # Nine records of one person, alike in every field.
    same = [(f"S{i}", "Same", lasts[0], None, "555", '["a"]') for i in range(9)]
    candidates = spark.createDataFrame(people + list(copies.values()) + odd + same, PEOPLE)
    education = spark.createDataFrame(schools, EDUCATION)
    found = linkage.link_candidate_records(candidates, education).collect()
    pairs = {(r.candidate_id, r.other_id) for r in found}
    assert len(pairs) == len(found) and all(one < two for one, two in pairs) and all(0.5 <= r.probability <= 1 for r in found)
    assert {(f"S{i}", f"S{j}") for i in range(9) for j in range(i + 1, 9)} <= pairs
    pairs = {pair for pair in pairs if pair[0][0] != "S"}
    planted = {(old, new[0]) for old, new in copies.items()}
    assert len(planted & pairs) >= 0.9 * len(planted) and len(planted & pairs) >= 0.9 * len(pairs)

    # With names that count as very common, copies still meet, and records alike in everything meet once each.
    monkeypatch.setattr(linkage, "BLOCK_PEOPLE", 5)
    met = {tuple(r) for r in linkage.candidate_pairs(linkage.people(candidates, education)).collect()}
    assert planted <= met
    assert {pair for pair in met if pair[0][0] == pair[1][0] == "S"} == {("S0", f"S{i}") for i in range(1, 9)}


def test_pairs_are_neither_grouped_nor_sorted(spark):
    # Pairs outnumber people by far, so they must not pass a step that holds them in memory.
    people = spark.createDataFrame([("A", "x", "y", None, "1", None), ("B", "x", "y", None, "1", None)], PEOPLE)
    met = linkage.candidate_pairs(linkage.people(people, spark.createDataFrame([], EDUCATION)))
    assert [tuple(r) for r in met.collect()] == [("A", "B")]
    steps = [line.lstrip(" :+-") for line in met._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    above = steps[:next(i for i, step in enumerate(steps) if step.startswith("Join"))]
    assert all(step.startswith(("Union", "Project")) for step in above)


def test_no_people_and_few_patterns(spark):
    none = linkage.link_candidate_records(spark.createDataFrame([], PEOPLE), spark.createDataFrame([], EDUCATION))
    assert none.collect() == [] and none.columns == ["candidate_id", "other_id", "probability"]
    chances = linkage.match_chances(np.array([[2, 2, 2], [0, 2, 0], [2, -1, -1]]), np.array([50.0, 900.0, 5.0]))
    assert chances[0] > 0.99 and chances[1] < 0.01
