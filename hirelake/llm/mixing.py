"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: the characters it should contribute
over the characters it has. A document's number of copies is the quantile of a
Poisson distribution with that mean at a point between 0 and 1 that a seeded
hash of its id gives. The expected mix has exactly the target weights, no
document depends on another, and a repeated task draws the same numbers. The
copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import staged

SEED = 20240117
SMOOTHING = 0.7


def poisson_steps(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities for 0, 1, 2, ... copies, up to where the rest is below 1e-15."""
    most = int(mean + 12 * np.sqrt(mean) + 30)
    counts = np.arange(most + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log(counts[1:]))))
    return np.cumsum(np.exp(counts * np.log(mean) - mean - logs)) if mean > 0 else np.ones(1)


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = SMOOTHING,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, rate): mean copies per document that give each source its weight at an unchanged total size.

    Without `weights`, a source's weight is its share of characters to the
    power `smoothing`, which lifts small sources. With `weights`, a source
    that is not named gets none.
    """
    sizes = staged(docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double")).alias("chars")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("chars", F.lit(smoothing)))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighted = sizes.join(named, "source", "left").fillna(0.0, "weight")
    all_chars, all_weight = weighted.where("chars > 0").agg(F.sum("chars"), F.sum("weight")).first()
    if not all_weight:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    share = F.col("weight") / F.lit(all_weight)
    return weighted.select(
        "source", F.when(F.col("chars") > 0, share * F.lit(all_chars) / F.col("chars")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = SMOOTHING,
                seed: int = SEED) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in shuffled order.

    Returns the columns of `docs` plus copy (from 0; it replaces a column of
    that name), one row per copy.
    Documents without a source form a source of their own. A source with only
    empty texts cannot contribute and gets no copies. Rows that repeat an id
    draw the same number. An empty table gives an empty result.
    """

    def stepped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["source"]].assign(steps=[poisson_steps(rate) for rate in batch["rate"]])

    steps = source_rates(docs, weights, smoothing).mapInPandas(stepped, "source string, steps array<double>")
    rates = steps.select(F.col("source").alias("_mix_source"), F.col("steps").alias("_mix_steps"))
    point = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    drawn = (docs.withColumn("_mix_point", point)
             .join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
             .withColumn("_mix_copies", F.size(F.filter("_mix_steps", lambda step: step < F.col("_mix_point")))))
    copies = drawn.where("_mix_copies > 0").select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"],
        F.explode(F.sequence(F.lit(0), F.col("_mix_copies") - 1)).alias("copy"))
    # Rows go to random partitions and are put in random order within each.
    order = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy"))
    return copies.repartition(order).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), F.col("doc_id"), F.col("copy")))
