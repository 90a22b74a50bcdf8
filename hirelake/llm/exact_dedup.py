"""Exact deduplication by distributed MSD radix partitioning.

Documents are split by successive runs of their bytes, most significant
first. Every round takes the next digit (a run of bytes) of the documents that
still share a group, counts each digit within its group, and splits the group.
A document leaves once it is alone or its text has ended; texts that end
together in one group are equal. No digest decides equality.

The first digit is short, so unique texts leave at once. Digits then grow
sixteenfold, so a long text needs few rounds. Counting combines on the map
side and no group is ever collected, so a text with any number of copies is
one counted row; adaptive execution splits its rows in the join with the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import staged

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
LONGEST_DIGIT_BYTES = 1 << 24


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are byte for byte the same.

    Returns one row per document: doc_id, keep_id (the largest id in its
    group), group_size, kept (doc_id = keep_id) and text_sha256 (lowercase hex
    of the UTF-8 text). A NULL text counts as empty, and empty texts equal each
    other. Rows that repeat an id and its text each count and get a row. Rows
    without an id are left out, since no result could name them. Other columns
    are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    shared = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("group"),
        F.sha2(text, 256).alias("text_sha256"), text.alias("rest"))
    width, settled = FIRST_DIGIT_BYTES, []
    while True:
        dealt = shared.withColumn("digit", F.substring("rest", 1, width))
        # Written first, so that the join deals both sides anew and can split the rows of a large group.
        # A group gets a number of its own, since one id can occur in several groups.
        sizes = staged(dealt.groupBy("group", "digit").agg(
            F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")).where("group_size > 1").withColumn(
                "number", F.monotonically_increasing_id()), "shared-digits")
        goes_on = (F.col("group_size") > 1) & (F.length("digit") == width)
        split = staged(
            dealt.join(sizes.hint("merge"), ["group", "digit"], "left").select(
                "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"), "number", "text_sha256",
                F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest")),
            "radix-split")
        settled.append(split.where("rest IS NULL").drop("number", "rest"))
        shared = split.where("rest IS NOT NULL").select(
            "doc_id", F.col("number").alias("group"), "text_sha256", "rest")
        if shared.isEmpty():
            break
        width = min(width * DIGIT_GROWTH, LONGEST_DIGIT_BYTES)
    return reduce(DataFrame.unionAll, settled).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def kept_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` that `kept` names by doc_id and, if it has that column, text_sha256.

    Rows that repeat an id and its text become one, and rows without an id all stay.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    names = kept.groupBy(*kept.columns).agg(F.count("*").alias("copies"))
    same = docs["doc_id"] == names["doc_id"]
    if "text_sha256" in kept.columns:
        same &= F.sha2(text.cast("binary"), 256) == names["text_sha256"]
    found = docs.join(names, same, "left_semi")
    repeated = names.where("copies > 1")
    if not repeated.isEmpty():
        # Few ids are repeated as a rule, so only their rows are compared.
        once = docs.join(names.where("copies = 1"), same, "left_semi")
        found = once.unionAll(docs.join(repeated, same, "left_semi").select(F.struct("*").alias("row")).withColumns(
            {"id": F.col("row.doc_id"), "text": F.coalesce("row.text", F.lit(""))}).dropDuplicates(["id", "text"]).select("row.*"))
    return found.unionAll(docs.where("doc_id IS NULL"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one row, with the largest doc_id, of each group of equal texts, with all its columns.

    Rows without an id all stay, since they cannot be told apart by name.
    """
    return kept_rows(docs, exact_duplicates(docs).where("kept").select("doc_id", "text_sha256"))
