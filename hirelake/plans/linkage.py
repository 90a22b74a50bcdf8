"""Probabilistic linkage: find people who are registered under several candidate ids.

Candidates are compared only within blocks of people who share a name. How much
each agreement says is learnt from the pairs themselves: expectation
maximisation (Fellegi-Sunter model) splits the pairs into matches and others
and estimates for both how often each field agrees, nearly agrees or differs.
It works on counts per pattern of agreement, of which there are few hundred at
any size, so pairs never leave the cluster.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import skill_names
from hirelake.session import staged

#: A name shared by more people than this must come with a second agreement.
BLOCK_PEOPLE = 200
FIELDS = ["first", "last", "phone", "skills", "education"]
#: Levels of agreement: 0 differs, 1 is close, 2 agrees. NULL: a side is missing, which says nothing.
LEVELS = 3
EM_ROUNDS = 200
#: How often matches and other pairs reach each level: a first guess, which counts as PRIOR_PAIRS pairs.
MATCHES, OTHERS = (0.05, 0.15, 0.8), (0.8, 0.1, 0.1)
PRIOR_PAIRS = 50


def people(raw_candidates: DataFrame, raw_education: DataFrame) -> DataFrame:
    """(id, first, last, phone, skills, education) in comparable form; what is missing or blank is NULL."""
    entries = raw_education.groupBy("candidate_id").agg(F.array_sort(F.collect_set(F.to_json(F.struct(
        "degree", "institution", "graduation_year")))).alias("education"))

    def filled(value: Column) -> Column:
        return F.nullif(F.lower(F.trim(value)), F.lit(""))

    skills = F.array_sort(F.array_distinct(skill_names(F.col("skills"))))
    return raw_candidates.where(F.col("candidate_id").isNotNull()).join(entries, "candidate_id", "left").select(
        F.col("candidate_id").alias("id"), filled(F.col("first_name")).alias("first"), filled(F.col("last_name")).alias("last"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"),
        F.when(F.size(skills) > 0, skills).alias("skills"), "education")


def agreement(field: str) -> Column:
    """How far the two sides of a pair agree in a field."""
    one, two = F.col(f"one.{field}"), F.col(f"two.{field}")
    if field in ("skills", "education"):
        # At least half of what either side lists; neither lists anything twice.
        near = F.size(F.array_intersect(one, two)) * 3 >= F.size(one) + F.size(two)
    elif field == "phone":
        near = F.lit(False)
    else:
        # A letter more, less or other; or the same letters in another order.
        near = (F.levenshtein(one, two) <= 1) | (F.col(f"one.{field}_letters") == F.col(f"two.{field}_letters"))
    return F.when(one == two, 2).when(near, 1).when(one.isNotNull() & two.isNotNull(), 0).alias(field)


def people_pairs(persons: DataFrame) -> DataFrame:
    """(one, two): people who share a name, as structs of id and FIELDS, each pair once.

    Holders of a very common name are paired if they also share their phone,
    skills or education or the other name's first letters. Should even that be
    common, those alike in every field are paired with the least id among them.

    There are many more pairs than people. So each block brings its people's
    fields along, and a pair is made only in the first block that both are in:
    pairs are neither shuffled nor sorted, and a task holds people, not pairs.
    """
    def keyed(rows: DataFrame, *keys: Column) -> DataFrame:
        return rows.withColumn("key", F.explode(F.array_compact(F.array(*keys))))

    def sized(rows: DataFrame, kind: int) -> tuple[DataFrame, DataFrame]:
        """People in blocks that have a number, and people with keys that are too common for one."""
        rows = staged(rows, "name-blocks")
        sizes = staged(rows.groupBy("key").agg((F.count("*") > BLOCK_PEOPLE).alias("common")).withColumn(
            "block", F.monotonically_increasing_id() * 2 + kind), "block-sizes")
        rows = rows.join(sizes, "key")
        return rows.where("NOT common").select("id", "block"), rows.where("common").drop("common", "block")

    rare, common = sized(keyed(persons, F.concat(F.lit("first "), "first"), F.concat(F.lit("last "), "last")), 0)
    second = [F.to_json(F.struct("key", name)) for name in ("phone", "skills", "education")]
    second = [F.when(F.col(name).isNotNull(), key) for name, key in zip(("phone", "skills", "education"), second)]
    start = F.to_json(F.struct("key", F.left("first", F.lit(3)).alias("f"), F.left("last", F.lit(3)).alias("l")))
    narrow, crowded = sized(keyed(common.withColumnRenamed("key", "name").withColumn("key", F.col("name")), *second, start), 1)

    blocks = staged(rare.unionAll(narrow).groupBy("id").agg(F.collect_set("block").alias("blocks")), "people-blocks")
    letters = [F.array_join(F.sort_array(F.split(name, "")), "").alias(f"{name}_letters") for name in ("first", "last")]
    person = F.struct("id", *FIELDS, *letters)
    members = staged(persons.join(blocks, "id").select(F.explode("blocks").alias("block"), "blocks", person.alias("person")),
                     "block-members")
    one, two = (members.select("block", F.col("blocks").alias(f"{side}_blocks"), F.col("person").alias(side)) for side in ("one", "two"))
    pairs = one.join(two, "block").where(
        (F.col("one.id") < F.col("two.id"))
        & (F.col("block") == F.array_min(F.array_intersect("one_blocks", "two_blocks")))).select("one", "two")

    # Structs are equal if their fields are, missing ones included.
    crowded = crowded.dropDuplicates(["id"]).select("id", F.struct(*FIELDS, *letters).alias("fields"))
    alike = crowded.groupBy("fields").agg(F.min("id").alias("least"))
    stars = crowded.join(alike, "fields").where(F.col("least") < F.col("id"))
    for side, key in (("one", "least"), ("two", "id")):
        stars = stars.join(blocks.select(F.col("id").alias(key), F.col("blocks").alias(f"{side}_blocks")), key, "left")
    stars = stars.where(~F.coalesce(F.arrays_overlap("one_blocks", "two_blocks"), F.lit(False))).select(
        *[F.struct(F.col(key).alias("id"), "fields.*").alias(side) for side, key in (("one", "least"), ("two", "id"))])
    return pairs.unionAll(stars)


def candidate_pairs(persons: DataFrame) -> DataFrame:
    """(one, two): the ids of `people_pairs`."""
    return people_pairs(persons).select(F.col("one.id").alias("one"), F.col("two.id").alias("two"))


def match_chances(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance that pairs of each pattern (levels per field, -1 missing) are matches, by expectation maximisation."""
    share = 0.1
    matches, others = (np.tile(guess, (patterns.shape[1], 1)) for guess in (MATCHES, OTHERS))
    for _ in range(EM_ROUNDS):
        odds = np.full(len(patterns), np.log(share / (1 - share)))
        for field, levels in enumerate(patterns.T):
            known = levels >= 0
            odds[known] += np.log(matches[field] / others[field])[levels[known]]
        chances = 1 / (1 + np.exp(-odds))
        share = float(np.clip((counts * chances).sum() / counts.sum(), 1e-6, 1 - 1e-6))
        for found, guess, own in ((matches, MATCHES, counts * chances), (others, OTHERS, counts * (1 - chances))):
            for field, levels in enumerate(patterns.T):
                sums = np.bincount(levels[levels >= 0], own[levels >= 0], LEVELS) + PRIOR_PAIRS * np.array(guess)
                found[field] = sums / sums.sum()
    return chances


def link_candidate_records(raw_candidates: DataFrame, raw_education: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of candidate ids that are one person with a probability of at least `least`.

    Returns candidate_id, other_id (the greater one) and probability. Names,
    phones, skills and education count, ids and emails don't.
    """
    persons = staged(people(raw_candidates, raw_education), "people")
    compared = staged(people_pairs(persons).select(
        F.col("one.id").alias("candidate_id"), F.col("two.id").alias("other_id"), *[agreement(field) for field in FIELDS]), "compared-pairs")
    patterns = [F.coalesce(field, F.lit(-1)).alias(field) for field in FIELDS]
    found = compared.groupBy(*patterns).count().collect()
    if not found:
        return compared.select("candidate_id", "other_id", F.lit(0.0).alias("probability"))
    levels = np.array([row[:-1] for row in found])
    chances = match_chances(levels, np.array([row["count"] for row in found], float))
    names = [" ".join(map(str, row)) for row in levels.tolist()]
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(zip(names, chances.tolist()))])
    return compared.select("candidate_id", "other_id", lookup[F.concat_ws(" ", *patterns)].alias("probability")).where(
        F.col("probability") >= least)
