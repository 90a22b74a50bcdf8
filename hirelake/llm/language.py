"""Language identification of web pages by Bayesian evidence fusion.

Three kinds of evidence are combined for each page:

* the likelihood of its visible text under byte n-gram models of each language;
* the language that its markup declares, weighed by how often pages with that
  declaration turn out to be in each language;
* a prior from its address: the languages of other pages of the same host,
  smoothed towards those of the domain, of the address suffix, and of all pages.

The second and third are grouped sums of the text's posteriors, so what a
declaration or a suffix is worth is learnt from the pages themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import staged

GRAM_BUCKETS = 1 << 14
GRAM_BYTES = 3
#: N-grams overlap and repeat, so each counts for less than an independent draw.
TEXT_WEIGHT = 0.25
PRIOR_PAGES = 5.0
UNSEEN = 0.5
MARKUP = re.compile(r"<!--.*?-->|<(script|style|title)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def grams(text: str) -> np.ndarray:
    """Hash buckets of a text's lower-case byte n-grams, repeats included."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(18)


@dataclass(frozen=True)
class Languages:
    """Names of the languages and the log probability of each n-gram bucket in each of them."""

    names: list[str]
    logs: np.ndarray

    def posterior(self, text: str) -> np.ndarray:
        """Probability of each language from the text alone, all languages being as likely before."""
        scores = TEXT_WEIGHT * self.logs[:, grams(text)].sum(1)
        chances = np.exp(scores - scores.max())
        return chances / chances.sum()


def train_languages(docs: DataFrame) -> Languages:
    """Count the n-grams of all texts of `docs` (text, lang) by language. Rows without a language are skipped."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(GRAM_BUCKETS, np.int64)
                for text in texts:
                    counts += np.bincount(grams(text), minlength=GRAM_BUCKETS)
                found = np.nonzero(counts)[0]
                yield pd.DataFrame({"lang": lang, "gram": found, "n": counts[found]})

    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
              .mapInPandas(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # At most GRAM_BUCKETS rows per language, whatever the size of the corpus.
    found = counts.toPandas()
    names = sorted(found["lang"].unique())
    table = np.full((len(names), GRAM_BUCKETS), UNSEEN)
    table[found["lang"].map({n: i for i, n in enumerate(names)}).astype(int), found["gram"]] += found["n"]
    return Languages(names, np.log(table / table.sum(1, keepdims=True)))


def identify_languages(pages: DataFrame, languages: Languages) -> DataFrame:
    """Name the language of every page (page_id, url, html).

    Returns page_id, url, lang, probability, text_lang (from the text alone)
    and declared_lang (lower case, without region; NULL if none). Pages without
    text, url or declaration are judged by the evidence left; pages without a
    host share one. Repeated rows get a row each. Without any trained
    language, lang is NULL.
    """
    names = F.array(*[F.lit(n) for n in languages.names]).cast("array<string>")
    count = len(languages.names)
    if not count:
        return pages.select("page_id", "url", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared_lang", "string"))])
    read = F.pandas_udf(lambda rows: pd.Series([languages.posterior(" ".join(MARKUP.sub(" ", page).split()))
                                                for page in rows], dtype=object), "array<double>")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    judged = staged(
        pages.select("page_id", "url", F.nullif(declared, F.lit("")).alias("declared_lang"),
                     F.coalesce(host, F.lit("")).alias("host"), read(F.coalesce("html", F.lit(""))).alias("text")),
        "page-languages")

    def sums(frame: DataFrame, key: str, name: str) -> DataFrame:
        """Sums of an array column by element for each key."""
        return frame.groupBy(key).agg(F.array(*[F.sum(F.col(name)[i]) for i in range(count)]).alias("pages"))

    def smoothed(own: Column, prior: Column) -> Column:
        """Shares of `own` counts with PRIOR_PAGES pages added that are spread like `prior`."""
        total = F.aggregate(own, F.lit(PRIOR_PAGES), lambda a, b: a + b)
        return F.zip_with(own, prior, lambda n, p: (n + F.lit(PRIOR_PAGES) * p) / total)

    overall = judged.agg(*[F.coalesce(F.sum(F.col("text")[i]), F.lit(0.0)) for i in range(count)]).first()
    everywhere = (np.array(overall) + 1) / (sum(overall) + count)
    base = F.array(*[F.lit(float(p)) for p in everywhere])
    hosts = (sums(judged, "host", "text").withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^([^.]*)$", 0))
             .withColumn("suffix", F.substring_index("domain", ".", -1)))
    domains = sums(hosts, "domain", "pages").withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = sums(domains, "suffix", "pages").select("suffix", smoothed(F.col("pages"), base).alias("prior"))
    domains = domains.join(suffixes, "suffix").select("domain", smoothed(F.col("pages"), F.col("prior")).alias("prior"))
    hosts = hosts.join(domains, "domain").select("host", "pages", "prior")
    tags = sums(judged.where("declared_lang IS NOT NULL"), "declared_lang", "text").withColumn(
        "declaring", F.aggregate("pages", F.lit(0.0), lambda a, b: a + b))
    # How much likelier the declaration is in each language than among all pages.
    evidence = tags.select("declared_lang", F.zip_with(
        "pages", base, lambda n, p: (n + p) / ((F.col("declaring") + 1) * p)).alias("evidence"))
    fused = (judged.join(hosts, "host").join(evidence, "declared_lang", "left")
             # A page's own text must not count again in its host's prior.
             .withColumn("others", F.zip_with("pages", "text", lambda n, own: F.greatest(n - own, F.lit(0.0))))
             .withColumn("weight", F.zip_with("text", smoothed(F.col("others"), F.col("prior")), lambda t, p: t * p))
             .withColumn("weight", F.zip_with("weight", F.coalesce("evidence", F.array_repeat(F.lit(1.0), count)),
                                              lambda w, e: w * e)))
    likeliest = lambda column: F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))
    return fused.select(
        "page_id", "url", likeliest(F.col("weight")).alias("lang"),
        (F.array_max("weight") / F.aggregate("weight", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        likeliest(F.col("text")).alias("text_lang"), "declared_lang")
