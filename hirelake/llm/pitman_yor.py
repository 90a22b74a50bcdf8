"""Language-model scoring with a hierarchical Pitman-Yor model.

Each token is seated in the restaurant of its context, the word before it. All
context restaurants share one parent, which holds a customer for every table
below it and hands out new words. New words come from a continuous base, so the
parent has one table per word.

The seating is sampled by blocked Gibbs. Given the parent's word probabilities
and one gamma variable per context, the table counts of all (context, word)
groups are independent, so every sweep draws each of them anew, which reseats
all customers of a group at once; then the parent's probabilities are drawn
given the tables. Groups are sampled in parallel over words, and the contexts'
variables are drawn anew in every round. Every round but the first leaves a
draw of all table counts. The model's probabilities are the average of the
predictive probabilities under each of these draws.

Scores of the most frequent pairs of words (HEAD_PAIRS) are sent to every task,
which also keeps them from forming hot groups; the other tokens meet their
pair's probability in a join, and pairs not seen in training those of their
word and context.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import drop_staged, staged

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
STRENGTH = 1.0
ROUNDS = 4
SWEEPS = 3
SEATED_TOGETHER = 200_000
HEAD_PAIRS = 200_000
TEXTS_TOGETHER = 1000
#: Columns with the table counts that each round but the first ends with.
DRAWS = [f"draw{turn}" for turn in range(1, ROUNDS)]
#: Up to this many customers, the weights of table counts are exact.
EXACT_CUSTOMERS = 2000
#: Up to this many customers, every table count is weighed; above, a grid over the likely ones.
ALL_WEIGHED = 150
GRID = 41


@dataclass(frozen=True)
class Tokens:
    """Tokens of several texts: text number of each, and the hashes of the word and of the word before it."""

    text: np.ndarray
    word: np.ndarray
    context: np.ndarray


def tokens(texts: list[str]) -> Tokens:
    """Split texts at ASCII white space, lower-case A-Z, and close each with an end token (the empty word)."""
    flat: list[bytes] = []
    sizes = []
    for text in texts:
        words = WORD.findall(text.encode("utf-8", "surrogatepass").lower())
        flat += words
        flat.append(b"")
        sizes.append(len(words) + 1)
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in flat), np.int64, len(flat))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64).view(np.int64)[word]
    # The end token is the context of a text's first word.
    return Tokens(np.repeat(np.arange(len(texts)), sizes), hashes, np.concatenate((hashes[-1:], hashes[:-1])))


def token_counts(docs: DataFrame) -> DataFrame:
    """(word, context, customers): how often each word follows each other word; words as hashes."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                found = tokens(batch["text"].iloc[at:at + TEXTS_TOGETHER].tolist())
                pairs = pd.DataFrame({"word": found.word, "context": found.context})
                yield pairs.groupby(["word", "context"], sort=False).size().reset_index(name="n")

    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(counted, "word long, context long, n long")
            .groupBy("word", "context").agg(F.sum("n").alias("customers")))


@lru_cache(maxsize=2)
def exact_weights(discount: float) -> np.ndarray:
    """Log weight of all seatings of n customers at t tables (generalised Stirling numbers), at [n, t]."""
    size = EXACT_CUSTOMERS + 1
    found = np.full((size, size), -np.inf)
    found[0, 0] = 0
    tables = np.arange(1, size)
    for n in range(1, size):
        joins = np.log(np.maximum(n - 1 - discount * tables, 1e-300))
        joins[tables >= n] = -np.inf
        found[n, 1:] = np.logaddexp(found[n - 1, :-1], found[n - 1, 1:] + joins)
    return found


@lru_cache(maxsize=2)
def saddles(discount: float) -> tuple[np.ndarray, ...]:
    """Along a grid of saddle points s = logit(x): s, customers per table, their spread, and log(x (1-x)^(d-1))."""
    s = np.linspace(-15, 120, 200_001)
    log_x, log_y = -np.logaddexp(0, -s), -np.logaddexp(0, s)
    per_table = discount * np.exp(log_x + (discount - 1) * log_y) / -np.expm1(discount * log_y)
    return s, per_table, np.gradient(per_table, s) / np.exp(log_y), log_x + (discount - 1) * log_y


def log_factorial(n: np.ndarray) -> np.ndarray:
    """Logarithm of n! for n of at least 1, by Stirling's series."""
    return n * np.log(n) - n + 0.5 * np.log(2 * np.pi * n) + 1 / (12 * n) - 1 / (360 * n ** 3) + 1 / (1260 * n ** 5)


def shared_gamma(keys: np.ndarray, shape: np.ndarray, seed: int) -> np.ndarray:
    """Gamma variables of `shape` (at least 1) that depend on keys and seed only, so all tasks draw the same."""
    found, open_rows = np.zeros(len(keys)), np.arange(len(keys))
    state = pd.util.hash_array(pd.util.hash_array(keys) ^ np.uint64(seed))
    a = shape - 1 / 3
    while open_rows.size:
        chances = []
        for _ in range(3):
            state = pd.util.hash_array(state + np.uint64(0x9E3779B97F4A7C15))
            chances.append(((state >> np.uint64(11)) + 0.5) / 2 ** 53)
        normal = np.sqrt(-2 * np.log(chances[0])) * np.cos(2 * np.pi * chances[1])
        rows = a[open_rows]
        cube = np.maximum(1 + normal / np.sqrt(9 * rows), 1e-100) ** 3
        taken = np.log(chances[2]) < normal ** 2 / 2 + rows * (1 - cube + np.log(np.maximum(cube, 1e-300)))
        found[open_rows[taken]] = (rows * cube)[taken]
        open_rows, state = open_rows[~taken], state[~taken]
    return found


@lru_cache(maxsize=2)
def correction(discount: float) -> np.ndarray:
    """What saddle_weights misses at few tables, which hardly depends on the number of customers."""
    tables = np.arange(1, EXACT_CUSTOMERS // 2)
    found = exact_weights(discount)[-1, tables] - saddle_weights(np.array(float(EXACT_CUSTOMERS)), tables, discount)
    return np.concatenate((found[:1], found))


def saddle_weights(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """The log weights of exact_weights for many customers, by saddle point, up to a term per number of customers."""
    grid, per_table, spread, _ = saddles(discount)
    s = np.interp(np.log(customers / tables), np.log(per_table), grid)
    log_x, log_y = -np.logaddexp(0, -s), -np.logaddexp(0, s)
    return (tables * np.log(-np.expm1(discount * log_y) / discount) - customers * log_x - log_factorial(tables)
            - 0.5 * np.log(tables * np.interp(s, grid, spread)))


def draw(weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random column of each row, given log weights."""
    ends = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
    return (ends < rng.random((len(ends), 1)) * ends[:, -1:]).sum(axis=1)


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw each group's number of tables, given its customers and the log weight of opening a table."""
    found = np.ones(len(customers), np.int64)
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, rows in zip(sizes, np.split(order, starts[1:])):
        if 1 < n <= ALL_WEIGHED:
            tables = np.arange(1, n + 1)
            found[rows] = 1 + draw(exact_weights(discount)[n, 1:n + 1] + opening[rows, None] * tables, rng)
    large = np.nonzero(customers > ALL_WEIGHED)[0]
    large = large[np.argsort(customers[large], kind="stable")]
    exact = np.searchsorted(customers[large], EXACT_CUSTOMERS, "right")
    for rows in (part for half in (large[:exact], large[exact:]) if half.size
                 for part in np.array_split(half, len(half) // 10_000 + 1)):
        n, log_z = customers[rows].astype(float), opening[rows]
        grid, _, _, slope = saddles(discount)
        s = np.interp(np.log(n) - log_z, slope, grid)
        log_y = -np.logaddexp(0, s)
        middle = np.minimum(np.exp(log_z) * -np.expm1(discount * log_y) / discount, n)
        spread = np.sqrt(np.maximum(middle - n / (1 + (1 - discount) * np.exp(s)), 0))
        # Neighbouring counts share a grid point when the likely range is wide.
        step = 2 * np.ceil((6 * spread + 8) / GRID).astype(np.int64) - 1
        first = np.maximum(np.round(middle).astype(np.int64) - step * (GRID // 2), 1 + step // 2)
        tables = first[:, None] + step[:, None] * np.arange(GRID)
        possible = np.minimum(tables, customers[rows, None])
        if customers[rows[-1]] <= EXACT_CUSTOMERS:
            weights = exact_weights(discount)[customers[rows, None], possible]
        else:
            weights = saddle_weights(n[:, None], possible, discount) + correction(discount)[
                np.minimum(possible, EXACT_CUSTOMERS // 2 - 1)]
        weights = np.where(tables == possible, weights + log_z[:, None] * tables, -np.inf)
        chosen = tables[np.arange(len(rows)), draw(weights, rng)] + rng.integers(-(step // 2), step // 2 + 1)
        found[rows] = np.clip(chosen, 1, customers[rows])
    return found


def seat(groups: pd.DataFrame, discount: float, root_discount: float, root_customers: float, seed: tuple) -> pd.DataFrame:
    """Sample the tables of (word, context) groups of customers in SWEEPS sweeps.

    `groups` has word, context, customers, tables (now), single (the word's
    groups of one customer, which are not among the rows) and below (tables of
    the context). Returns the last `tables`, and `total`, their sum over sweeps.
    """
    rng = np.random.default_rng(seed)
    word, words = groups["word"].factorize()
    single = np.zeros(len(words))
    single[word] = groups["single"]
    customers, tables = groups["customers"].to_numpy(), groups["tables"].to_numpy()
    # Every part that holds groups of a context draws the same variable for it.
    gamma = shared_gamma(groups["context"].to_numpy(), STRENGTH / discount + groups["below"].to_numpy(float),
                         seed[0] * 1_000_003 + seed[1])
    others = STRENGTH + root_customers - (np.bincount(word, tables, len(words)) + single - root_discount).sum()
    total = np.zeros(len(groups))
    for _ in range(SWEEPS):
        shares = rng.standard_gamma(np.bincount(word, tables, len(words)) + single - root_discount)
        shares = np.maximum(shares / (shares.sum() + rng.standard_gamma(max(others, STRENGTH))), 1e-300)
        tables = draw_tables(customers, np.log(discount * gamma * shares[word]), discount, rng)
        total += tables
    return groups.assign(tables=tables, total=total)


def discount_of(ones: float, twos: float) -> float:
    """Discount at which as many new words appear as the numbers of words seen once and twice suggest."""
    return float(np.clip(ones / (ones + 2 * twos), 0.1, 0.95)) if ones + twos else 0.5


@dataclass(frozen=True)
class Model:
    """A fitted model.

    `pairs` has a row per pair of words met: word, context, n (how often),
    chance (the word's probability after the context) and customers (how often
    the word occurs). `words` has word, customers and parent (the parent's
    probability of the word, by draw); `contexts` has context and backoff (the
    parent's weight in it, by draw). `unseen` is the parent's probability of
    all new words, by draw.
    """

    pairs: DataFrame
    words: DataFrame
    contexts: DataFrame
    tokens: int
    vocabulary: int
    unseen: list[float]


def by_draw(value: Callable[[int], Column]) -> Column:
    """An array with a value for each draw."""
    return F.array(*[value(i) for i in range(len(DRAWS))])


def backed_off(backoff: Column, parent: Column) -> Column:
    """The parent's share in a word's probability, averaged over the draws."""
    products = F.zip_with(backoff, parent, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / len(DRAWS)


def sampled_tables(counts: DataFrame, words: DataFrame, contexts: DataFrame, discount: float, root_discount: float,
                   seed: int) -> DataFrame:
    """(word, context, customers, and DRAWS): table counts of each group of more than one customer."""
    start = F.greatest(F.lit(1), F.round(F.pow("customers", F.lit(discount)))).cast("long")
    state = staged(counts.where("customers > 1").join(words.select("word", "single"), "word").select(
        "word", "context", "customers", start.alias("tables"), "single",
        *[F.lit(0).cast("long").alias(draw) for draw in DRAWS]), "seats")
    single = words.agg(F.coalesce(F.sum("single"), F.lit(0))).first()[0]
    for turn in range(ROUNDS):
        groups, seated = state.agg(F.count("*"), F.coalesce(F.sum("tables"), F.lit(0))).first()
        below = (state.groupBy("context").agg(F.sum("tables").alias("several")).join(contexts, "context")
                 .select("context", (F.col("several") + F.col("single")).alias("below")))

        def sweeps(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["word", "context"], ignore_index=True)
            found = seat(rows, discount, root_discount, seated + single, (seed, turn, int(rows["word"][0]) & 0xFFFFFFFF))
            # The first round only leaves the starting guess behind.
            if turn:
                found[DRAWS[turn - 1]] = found["tables"]
            return found[["word", "context", "customers", "tables", "single", *DRAWS]]

        part = F.expr(f"pmod(word, {groups // SEATED_TOGETHER + 1})")
        before, state = state, staged(state.join(below, "context").groupBy(part).applyInPandas(sweeps, state.schema), "seats")
        drop_staged(before)
    return state.select("word", "context", "customers", *DRAWS)


def fit(docs: DataFrame, seed: int = 5) -> Model:
    """Fit the model on the texts of `docs`."""
    counts = staged(token_counts(docs), "token-counts")
    total = F.coalesce(F.sum("customers"), F.lit(0))
    tokens_all, ones, twos = counts.agg(
        total, F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    discount = discount_of(ones, twos)
    single = F.count_if(F.col("customers") == 1).alias("single")
    words = staged(counts.groupBy("word").agg(F.sum("customers").alias("customers"), single,
                                              F.count("*").alias("contexts")), "words")
    contexts = staged(counts.groupBy("context").agg(F.sum("customers").alias("customers"), single), "contexts")
    vocabulary, ones, twos = words.agg(
        F.count("*"), F.count_if(F.col("contexts") == 1), F.count_if(F.col("contexts") == 2)).first()
    root_discount = discount_of(ones, twos)
    seats = sampled_tables(counts, words, contexts, discount, root_discount, seed)
    several = [F.sum(draw).alias(draw) for draw in DRAWS]

    def tables(i: int) -> Column:
        return F.coalesce(DRAWS[i], F.lit(0)) + F.col("single")

    words = staged(words.join(seats.groupBy("word").agg(*several), "word", "left")
                   .select("word", "customers", by_draw(tables).alias("tables")), "word-tables")
    roots = [STRENGTH + total for total in words.agg(*[
        F.coalesce(F.sum(F.col("tables")[i]), F.lit(0)) for i in range(len(DRAWS))]).first()]
    words = words.select("word", "customers", by_draw(
        lambda i: (F.col("tables")[i] - root_discount) / roots[i]).alias("parent"))
    share = STRENGTH + F.col("customers")
    contexts = staged(contexts.join(seats.groupBy("context").agg(*several), "context", "left").select(
        "context", share.alias("share"), by_draw(lambda i: (STRENGTH + discount * tables(i)) / share).alias("backoff")),
        "context-weights")
    mean = sum(map(F.col, DRAWS)) / len(DRAWS)
    groups = seats.select("word", "context", "customers", mean.alias("mean")).unionAll(
        counts.where("customers = 1").select("word", "context", "customers", F.lit(1.0)))
    own = (F.col("n") - discount * F.col("mean")) / F.col("share")
    pairs = groups.withColumnRenamed("customers", "n").join(contexts, "context").join(words, "word").select(
        "word", "context", "n", (own + backed_off(F.col("backoff"), F.col("parent"))).alias("chance"), "customers")
    return Model(staged(pairs, "pair-probabilities"), words, contexts.select("context", "backoff"), tokens_all, vocabulary,
                 [(STRENGTH + root_discount * vocabulary) / root for root in roots])


def pair_keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One number per pair of hashes; different pairs seldom share one."""
    return context * np.int64(0x1E3779B97F4A7C15) + word


def frequent_pairs(model: Model) -> pd.DataFrame:
    """The rows of about HEAD_PAIRS frequent pairs, sorted by their key."""
    count = model.pairs.count()
    rank = max(0.0, 1 - HEAD_PAIRS / max(count, 1))
    least = model.pairs.agg(F.percentile_approx("n", F.lit(rank), 100_000)).first()[0] if rank else 0
    head = model.pairs.where(F.col("n") > F.lit(least)).toPandas()
    return head.assign(key=pair_keys(head["word"].to_numpy("int64"), head["context"].to_numpy("int64"))).sort_values("key")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts of `docs` (doc_id, text) in log10 probability.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed word frequencies) and score (the model). All unseen
    words count as one outcome, in both scores. A NULL or empty text has only
    its end token. Rows that repeat an id are added up in one row, and rows
    without an id are left out. Without training texts every token is unseen.
    """
    head = frequent_pairs(model)
    keys, head_words, head_contexts = (head[c].to_numpy("int64") for c in ("key", "word", "context"))
    smoothed = model.tokens + 0.5 * (model.vocabulary + 1)
    head_scores = np.log10(head["chance"].to_numpy(float))
    head_base = np.log10((head["customers"].to_numpy(float) + 0.5) / smoothed)

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.iloc[at:at + TEXTS_TOGETHER]
                ids, found = part["doc_id"].to_numpy(), tokens(part["text"].tolist())
                common = np.zeros(len(found.word), bool)
                spot = np.zeros(len(found.word), np.int64)
                if len(keys):
                    spot = np.minimum(np.searchsorted(keys, pair_keys(found.word, found.context)), len(keys) - 1)
                    common = (head_words[spot] == found.word) & (head_contexts[spot] == found.context)
                text, spot = found.text[common], spot[common]
                known = np.bincount(text, minlength=len(part))
                yield pd.DataFrame({
                    "doc_id": ids, "word": None, "context": None, "n": known, "n_known": known,
                    "base_score": np.bincount(text, head_base[spot], len(part)),
                    "score": np.bincount(text, head_scores[spot], len(part))})
                yield pd.DataFrame({"doc_id": ids[found.text[~common]], "word": found.word[~common],
                                    "context": found.context[~common], "n": 1, "n_known": 0, "base_score": 0.0, "score": 0.0})

    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = staged(texts.mapInPandas(
        looked_up, "doc_id long, word long, context long, n long, n_known long, base_score double, score double"),
        "token-scores")
    base = F.log10((F.coalesce("customers", F.lit(0)) + 0.5) / F.lit(float(smoothed)))
    columns = ["doc_id", "n", "n_known", "base_score", "score"]
    met = staged(found.where("word IS NOT NULL").select("doc_id", "word", "context").join(
        model.pairs, ["word", "context"], "left").select(
        "doc_id", F.when(F.col("chance").isNull(), F.col("word")).alias("word"),
        F.when(F.col("chance").isNull(), F.col("context")).alias("context"),
        F.when(F.col("chance").isNotNull(), base).alias("base_score"), F.log10("chance").alias("score")), "pair-scores")
    one = F.lit(1).cast("long")
    seen = met.where("word IS NULL").select("doc_id", one.alias("n"), one.alias("n_known"), "base_score", "score")
    chance = backed_off(F.coalesce("backoff", by_draw(lambda i: F.lit(1.0))),
                        F.coalesce("parent", by_draw(lambda i: F.lit(float(model.unseen[i])))))
    new = (met.where("word IS NOT NULL").select("doc_id", "word", "context").join(model.words, "word", "left")
           .join(model.contexts, "context", "left").select(
               "doc_id", one.alias("n"), F.when(F.col("customers") > 0, one).otherwise(0).alias("n_known"),
               base.alias("base_score"), F.log10(chance).alias("score")))
    return found.where("word IS NULL").select(columns).unionAll(seen).unionAll(new).groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
