r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are the context, and only its text is trained on. A conversation that does
not end with an assistant turn gets one more example with all its turns and
nothing to train on, so no turn is lost.

A turn is written ``<|start|>role<|text|>text<|end|>`` and a newline. Control
strings inside roles and texts (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a backslash after their first character, or one more where
they have some already, so removing one backslash restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """`text` with its control strings made harmless."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as training examples.

    Returns conv_id, target (position of the example's last turn, from 0),
    text, loss_start and loss_chars (the trainable part of text in code
    points, from 0). Turns are ordered by turn, then role and text where
    numbers repeat; NULL numbers come first. A NULL role or text counts as
    empty, and rows with a NULL conv_id form one conversation. Other columns
    are ignored; an empty table gives an empty result.
    """
    written = F.concat(F.lit(START), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")), F.lit(END))
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    ordered = (clean.withColumn("written", written).groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written"))).alias("turns")))
    answers = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                       lambda i: (F.col("turns")[i]["role"] == "assistant") | (i == F.size("turns") - 1))
    targets = ordered.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.written").alias("written"),
                             F.explode(answers).alias("target"))
    header = len(START) + len("assistant") + len(TEXT)
    trained = F.col("roles")[F.col("target")] == "assistant"
    last = F.length(F.col("written")[F.col("target")])
    return targets.select(
        "conv_id", "target", F.array_join(F.slice("written", 1, F.col("target") + 1), "").alias("text"),
        last.alias("last"), trained.alias("trained"),
    ).select(
        "conv_id", "target", "text",
        F.when(F.col("trained"), F.length("text") - F.col("last") + header).otherwise(F.length("text"))
        .alias("loss_start"),
        F.when(F.col("trained"), F.col("last") - header - len(END)).otherwise(0).alias("loss_chars"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, as counts and digests for comparing with the source.

    Returns per conversation: conv_id, n_turns, turns_sha256 (over role,
    newline, text, newline of each turn), loss_chars and loss_sha256 (over all
    text trained on, in order) and formatted_chars (of all examples).
    """
    trained = unescaped(F.expr("substring(text, loss_start + 1, loss_chars)"))
    whole = (examples.withColumn("trained", trained).groupBy("conv_id").agg(
        F.max_by("text", "target").alias("text"),
        F.sort_array(F.collect_list(F.struct("target", "trained"))).alias("losses"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars")))
    parts = F.split("text", r"<\|end\|>\n")
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1),
                        lambda part: F.split(F.substring(part, len(START) + 1, 2**31 - 1), r"<\|text\|>", 2))
    lines = F.transform("turns", lambda turn: F.concat(unescaped(turn[0]), F.lit("\n"), unescaped(turn[1]), F.lit("\n")))
    return whole.withColumn("turns", turns).withColumn("loss", F.array_join("losses.trained", "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
