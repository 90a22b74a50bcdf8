"""Suggest candidates for open jobs by the skills of people hired under the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import skill_names
from hirelake.operators.ordering import global_rank
from hirelake.session import drop_staged, staged

PROFILE_SKILLS = 10
SUGGESTIONS = 10
#: How many of a title's best candidates are tried first; more are when too many of them applied already.
FIRST_DEPTH = 100
#: What a candidate's match depends on: the profiles' skills that they know and how many skills they list.
KIND = ["known", "listed"]


def title_profiles(jobs: DataFrame, skills: DataFrame, fct_applications: DataFrame) -> DataFrame:
    """(title, skill, profile_size): the skills that most distinct people hired under each title list.

    `jobs` has job_id and title, `skills` a row per candidate_id and skill.
    """
    hired = fct_applications.where("is_hired").select("job_id", "candidate_id").join(
        jobs.where("title IS NOT NULL"), "job_id").select("title", "candidate_id").distinct()
    counts = hired.join(skills, "candidate_id").groupBy("title", "skill").agg(F.count("*").alias("people"))
    order = Window.partitionBy("title").orderBy(F.desc("people"), "skill")
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SKILLS).select(
        "title", "skill", F.count("*").over(Window.partitionBy("title")).alias("profile_size"))


def best_matches(people: DataFrame, kinds: DataFrame, titles: DataFrame, levels: DataFrame, depth: int) -> DataFrame:
    """(title, place, candidate_id, match): each title's best `depth` candidates.

    Every kind of candidate has a first member, so a title's best candidates
    are all found in as many of its best kinds. `levels` counts the kinds per
    match and tells which matches are too low for that, so that few of all
    pairs of kind and title are ever kept.
    """
    above = F.sum("kinds").over(Window.partitionBy("title").orderBy(F.desc("match")).rowsBetween(Window.unboundedPreceding, -1))
    least = levels.withColumn("above", F.coalesce(above, F.lit(0))).where(F.col("above") < depth).groupBy("title").agg(
        F.min("match").alias("least"))
    best_first = Window.partitionBy("title").orderBy(F.desc("match"), "first_id")
    best_kinds = staged(compared(kinds, titles.join(least, "title")).where("match >= least AND match > 0").withColumn(
        "place", F.row_number().over(best_first)).where(F.col("place") <= depth).select("title", *KIND, "match"), "best-kinds")
    members = people.join(best_kinds.select(*KIND).distinct(), KIND, "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy(*KIND).orderBy("candidate_id"))).where(F.col("place") <= depth).drop("place")
    best = staged(best_kinds.join(members, KIND).withColumn("place", F.row_number().over(
        Window.partitionBy("title").orderBy(F.desc("match"), "candidate_id"))).where(F.col("place") <= depth).select(
            "title", "place", "candidate_id", "match"), "title-matches")
    drop_staged(best_kinds)
    return best


def compared(kinds: DataFrame, titles: DataFrame) -> DataFrame:
    """Each kind of candidate with each title and their match; nothing is shuffled for it."""
    shared = F.size(F.array_intersect("known", "profile"))
    return kinds.crossJoin(F.broadcast(titles)).withColumn(
        "match", shared / (F.col("listed") + F.size("profile") - shared))


def suggest_candidates(raw_jobs: DataFrame, raw_candidates: DataFrame, fct_applications: DataFrame) -> DataFrame:
    """(job_id, rank, candidate_id, match): up to ten candidates for each open job.

    match is the number of skills that a candidate shares with the title's
    profile over the number that either has; ties go to the lesser id. People
    who applied to the job and those without a shared skill are left out.

    Candidates who know the same of all profiles' skills and list equally many
    match alike, so titles are compared with such kinds of candidates. They are
    ranked per title, not per job, and only to a fixed depth. If a job's
    applicants take up so many of these places that it gets too few
    suggestions, the depth grows.
    """
    listed = F.array_distinct(skill_names(F.col("skills")))
    skills = staged(raw_candidates.where("candidate_id IS NOT NULL").select("candidate_id", listed.alias("skills")).select(
        "candidate_id", F.size("skills").alias("listed"), F.explode("skills").alias("skill"))
        .repartition("candidate_id"), "skills")
    open_jobs = raw_jobs.where(F.upper("status") == "OPEN").select("job_id", "title")
    profiles = staged(title_profiles(raw_jobs.select("job_id", "title"), skills.select("candidate_id", "skill"),
                                     fct_applications).join(open_jobs, "title", "left_semi"), "title-profiles")
    numbers = staged(global_rank(profiles.select("skill").distinct(), [F.col("skill")], "number"), "profile-skills")
    titles = staged(profiles.join(numbers, "skill").groupBy("title").agg(F.collect_set("number").alias("profile")), "profiles")
    people = staged(skills.join(numbers, "skill").groupBy("candidate_id", "listed").agg(
        F.array_sort(F.collect_set("number")).alias("known")), "known-skills")
    # Few bytes, but much work: every core gets a share of the kinds.
    tasks = int(raw_jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = staged(people.groupBy(*KIND).agg(F.min("candidate_id").alias("first_id")).repartition(tasks, *KIND), "kinds")
    levels = staged(compared(kinds, titles).groupBy("title", "match").agg(F.count("*").alias("kinds")), "match-levels")
    drop_staged(skills, profiles, numbers)
    applied = fct_applications.select("job_id", "candidate_id").join(open_jobs, "job_id")
    depth = FIRST_DEPTH
    while True:
        best = best_matches(people, kinds, titles, levels, depth)
        taken = applied.join(best, ["title", "candidate_id"]).groupBy("job_id").agg(F.collect_set("place").alias("taken"))
        places = open_jobs.join(best.groupBy("title").agg(F.max("place").alias("last")), "title").join(taken, "job_id", "left")
        free = F.array_except(F.sequence(F.lit(1), F.col("last")), F.coalesce("taken", F.array().cast("array<int>")))
        places = staged(places.select("job_id", "title", "last", F.slice(free, 1, SUGGESTIONS).alias("free")), "free-places")
        if places.where((F.col("last") == depth) & (F.size("free") < SUGGESTIONS)).isEmpty():
            found = places.select("job_id", "title", F.posexplode("free").alias("rank", "place")).join(best, ["title", "place"])
            found = staged(found.select("job_id", (F.col("rank") + 1).alias("rank"), "candidate_id", "match"), "suggestions")
            drop_staged(people, kinds, titles, levels, best, places)
            return found
        drop_staged(best, places)
        depth *= 8
