"""How far the sources of a language differ in their words, over run-length columns.

Every source has a column: how often it holds each term of the language's
vocabulary. Most terms are rare, so most of a column repeats few counts. The
vocabulary is put in an order where terms with equal counts meet, and each
column is stored as runs of one count. To compare two sources, the ends of
their runs are merged; between two ends both counts are constant, so the
difference is computed once and multiplied by the length of the stretch.

Terms whose counts agree in all sources are one entry with a length from the
start. Entries are dealt into slices, whose sums per pair of sources add up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import staged

#: Letters A-Z, lower-cased before, and everything outside ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
TEXTS_TOGETHER = 5000
SLICE_ENTRIES = 5000
#: Shares are whole numbers: parts of this, plus one.
WHOLE = 1_000_000_000
#: Added to every count, so that no term has a share of nothing.
SMOOTHING = 5


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of every term, and the documents that hold it."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.iloc[at:at + TEXTS_TOGETHER]
                terms: dict[tuple, Counter] = defaultdict(Counter)
                holders: dict[tuple, Counter] = defaultdict(Counter)
                for lang, source, text in zip(part["lang"], part["source"], part["text"]):
                    found = TERM.findall(text.lower())
                    terms[lang, source].update(found)
                    holders[lang, source].update(set(found))
                for (lang, source), counts in terms.items():
                    yield pd.DataFrame({
                        "lang": lang, "source": source, "term": list(counts), "n": list(counts.values()),
                        "documents": [holders[lang, source][term] for term in counts]})

    kind = "lang string, source string, term binary, n long, documents long"
    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInPandas(counted, kind).groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a column's total, as a whole number."""
    return F.expr(f"1 + ({WHOLE} * CAST({count} + {SMOOTHING} AS DECIMAL(20, 0))) DIV ({total} + {SMOOTHING} * {terms})")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same as `share` for many counts, by long division, so that no product exceeds 64 bits."""
    left, whole = counts + SMOOTHING, total + SMOOTHING * terms
    found = np.zeros(len(counts), np.int64)
    for _ in range(3):
        found = found * 1000 + left * 1000 // whole
        left = left * 1000 % whole
    return found + 1


def run_columns(entries: pd.DataFrame, sources: pd.DataFrame) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Put entries in an order where equal counts meet, and store each source's column as runs.

    Returns how many terms lie before each entry, and per source the first
    entry of each run and the share that holds in it.
    """
    order = sorted(range(len(entries)), key=lambda i: tuple(zip(entries["sources"][i], entries["counts"][i])))
    entries = entries.iloc[order]
    before = np.concatenate(([0], np.cumsum(entries["terms"])))
    number = {source: i for i, source in enumerate(sources["source"])}
    held = np.concatenate([*entries["sources"], []])
    column = np.fromiter((number[source] for source in held), int, len(held))
    place = np.repeat(np.arange(len(entries)), entries["sources"].map(len))
    counts = np.concatenate([*entries["counts"], []]).astype(np.int64)
    by_column = np.argsort(column, kind="stable")
    ends = np.searchsorted(column[by_column], np.arange(len(sources) + 1))
    columns = []
    for i, (total, terms) in enumerate(zip(sources["total"].tolist(), sources["terms"].tolist())):
        own = by_column[ends[i]:ends[i + 1]]
        whole = np.zeros(len(entries), np.int64)
        whole[place[own]] = counts[own]
        starts = np.concatenate(([0], np.flatnonzero(np.diff(whole)) + 1))
        columns.append((starts, shares(whole[starts], total, terms)))
    return before, columns


def compared(entries: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The summed difference of every two sources over one slice of their language's vocabulary."""
    sources = sources.sort_values("source", ignore_index=True)
    names = sources["source"].to_numpy()
    value = np.zeros((len(names), len(names)), np.int64)
    if len(entries):
        before, columns = run_columns(entries, sources)
        for i, (starts, own) in enumerate(columns):
            for j, (other_starts, other) in enumerate(columns[:i]):
                merged = np.union1d(starts, other_starts)
                lengths = np.diff(np.append(before[merged], before[-1]))
                apart = np.abs(own[np.searchsorted(starts, merged, "right") - 1]
                               - other[np.searchsorted(other_starts, merged, "right") - 1])
                value[i, j] = value[j, i] = (apart * lengths).sum()
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"][0], "source": names[i], "item": names[j], "value": value[i, j]})


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), F.col("item").cast("string").alias("item"), "value",
                       F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      slice_entries: int = SLICE_ENTRIES) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.
    A language keeps those in at least `least_documents` of its documents. A
    term's share of a source is 1 + floor(10^9 (n + 5) / (N + 5 V)): n and N
    are its and all kept terms' occurrences there, V the number of kept terms.

    Returns lang, source, part, item, value and rank. In part `pair`, item is
    another source of the language and value the summed difference of all
    shares, largest first. In part `term`, items are the `top_terms` terms that
    the source holds more of than its language does, by that difference. Ties
    go by item. NULL in lang, source or text counts as empty. A source without
    terms is compared like any other; one that is alone in its language has no
    pairs. An empty table gives an empty result, and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    found = staged(term_counts(docs), "source-terms")
    kept = staged(found.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("everywhere"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("held")
    ).where(F.col("documents") >= least_documents).drop("documents"), "kept-terms")
    held = kept.select("lang", "term", "everywhere", F.explode("held").alias("at")).select(
        "lang", "term", "everywhere", "at.source", "at.n")
    none = F.lit(0).cast("long")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("all"))
    sources = staged(
        docs.select("lang", "source").distinct()
        .join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(name, none).alias(name) for name in ("total", "terms", "all")]), "sources")

    terms = held.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "terms")).withColumn(
        "q", share("everywhere", "all", "terms")).where("p > q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    # Terms with the same counts in all sources are one entry.
    entries = staged(kept.groupBy("lang", "held").agg(F.count("*").alias("terms")), "entries")
    slices = entries.count() // slice_entries + 1
    dealt = entries.select("lang", F.col("held.source").alias("sources"), F.col("held.n").alias("counts"), "terms",
                           F.pmod(F.xxhash64("held"), F.lit(slices)).alias("slice"))
    everywhere = sources.withColumn("slice", F.explode(F.sequence(none, F.lit(slices - 1).cast("long"))))
    pairs = dealt.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice")).applyInPandas(
        compared, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs, "pair").unionAll(ranked(terms, "term").where(F.col("rank") <= top_terms))
