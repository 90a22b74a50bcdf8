"""Packing documents into training sequences by bin completion.

Documents become token ids, longer ones are cut, and the pieces are packed into
as few sequences of fixed capacity as possible. Pieces of one length are
interchangeable, so the packing is planned on the histogram of lengths, which
has at most `capacity` entries at any corpus size:

* best fit in decreasing order gives the first plan;
* branch and bound then completes one sequence at a time around the largest
  length left. It tries fillings in order of waste, keeps only undominated ones
  (no left-over length fits in place of a smaller one), applies each as often
  as the counts allow, and turns back when the waste so far rules out a plan
  with fewer sequences than the best one.

The plan is a short table of slots: which running numbers of a length go to
which sequences. Pieces get running numbers in parallel and look up their slot.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.session import staged

CAPACITY = 2048
SEPARATOR = 0
BUCKET_PIECES = 100_000
SEARCH_STEPS = 20_000
FILLINGS_TRIED = 4
FILLING_ITEMS = 4
KNOWN_WORDS = 500_000

#: Text made of these characters splits into words the same way under every version of Unicode.
PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-\xac\xae-ɏ‐-‧€]*")
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+|[\d\xb2\xb3\xb9\xbc-\xbe]|(?:[^\w\s]|_)+")
#: Stands for a word's end. Lower-cased text has no capital letter.
WORD_END = "A"


@lru_cache(maxsize=2)
def word_encoder(path: str) -> tuple[Tokenizer, tiktoken.Encoding, dict[str, bytes], list[str]]:
    """The tokenizer file as it is, its merges in a faster encoder for plain text, a store of known words' ids, and
    the strings that stand for one added token each, in lower case.

    In this kind of vocabulary a token's id is also its merge rank, and a word's
    last byte carries the word end, here written as one more byte.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {}
    for token, rank in content["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix("</w>")
            ranks[bytes(byte_of[c] for c in word) + WORD_END.encode() * (word != token)] = rank
    fast = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})
    return Tokenizer.from_file(path), fast, {}, [token.lower() for token in special]


def token_ids(text: str, path: str) -> np.ndarray:
    """A text's token ids without special tokens."""
    exact, fast, known, added = word_encoder(path)
    lowered = text.lower()
    if not PLAIN.fullmatch(text) or any(token in lowered for token in added):
        return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")
    # Ids are kept as bytes: a list of numbers takes several times the memory.
    ids: list[bytes] = []
    for word in lowered.split():
        found = known.get(word)
        if found is None:
            found = np.array(fast.encode_ordinary(WORD_END.join(PLAIN_WORD.findall(word)) + WORD_END), "<u4").tobytes()
            if len(known) < KNOWN_WORDS:
                known[word] = found
        ids.append(found)
    return np.frombuffer(b"".join(ids), "<u4")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Turn documents into pieces of at most `capacity` token ids.

    `tokenizer` is the path of a tokenizer file that every executor can read.
    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit). Each document ends with one
    separator id, so an empty or NULL text is a single id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, text in batch.iloc[at:at + 256].itertuples(index=False):
                    ids = np.append(token_ids(text, tokenizer), np.uint32(SEPARATOR)).astype("<u4")
                    rows += [(doc_id, start // capacity, start, min(capacity, len(ids) - start),
                              ids[start:start + capacity].tobytes()) for start in range(0, len(ids), capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Best fit in decreasing order on a histogram: [(pieces per length, sequences filled like that)]."""
    groups: list[list] = []  # [room, pieces, sequences]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fullest = min((g for g in groups if g[0] >= length), key=lambda g: g[0], default=None)
            if fullest is None:
                fullest = [capacity, Counter(), -(-left // (capacity // length))]
                groups.append(fullest)
            room, pieces, sequences = fullest
            each = min(room // length, left)
            filled = min(sequences, left // each)
            if filled < sequences:
                groups.append([room, pieces, sequences - filled])
            fullest[:] = [room - each * length, pieces + Counter({length: each}), filled]
            left -= each * filled
        groups = [g for g in groups if g[2]]
    return [(pieces, sequences) for _, pieces, sequences in groups if pieces]


def undominated(counts: dict[int, int], waste: int, chosen: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Add left-over pieces to a filling, or swap its pieces for larger ones, as long as its waste has room."""
    used = Counter(chosen)
    while swap := max(((m - n, m, n) for n in (0, *+used) for m in counts if 0 < m - n <= waste and counts[m] > used[m]),
                      default=None):
        gain, larger, smaller = swap
        used[larger] += 1
        used[smaller] -= 1
        waste -= gain
    return waste, tuple(sorted(used.elements(), reverse=True))


def fillings(counts: dict[int, int], room: int, most_waste: int) -> list[tuple[int, tuple[int, ...]]]:
    """The FILLINGS_TRIED least wasteful undominated fillings of `room`, as (waste, lengths).

    Larger pieces come first, since one large piece is harder to place later
    than the small ones it stands for.
    """
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    left = dict(counts)
    steps = 0

    def extend(room: int, first: int, chosen: tuple[int, ...]) -> None:
        nonlocal steps
        fits = False
        if left.get(room, 0) and (not chosen or room <= chosen[-1]):
            found.append((0, (*chosen, room)))
            return
        if len(chosen) < FILLING_ITEMS:
            for i in range(first, len(lengths)):
                n = lengths[i]
                if n > room or not left[n]:
                    continue
                steps += 1
                if steps > 400 or sum(not waste for waste, _ in found) >= FILLINGS_TRIED:
                    return
                fits = True
                left[n] -= 1
                extend(room - n, i, (*chosen, n))
                left[n] += 1
        if not fits:
            # Deep fillings are finished greedily with the largest piece that fits.
            used = Counter(chosen)
            for n in lengths[first:]:
                while n <= room and counts[n] > used[n]:
                    used[n] += 1
                    chosen, room = (*chosen, n), room - n
            if room <= most_waste:
                found.append((room, chosen))

    extend(room, 0, ())
    order = lambda filling: (filling[0], [-n for n in filling[1]])
    kept: set[tuple[int, tuple[int, ...]]] = set()
    for waste, chosen in sorted(set(found), key=order):
        kept.add(undominated(counts, waste, chosen) if waste else (waste, chosen))
        if len(kept) == FILLINGS_TRIED:
            break
    return sorted(kept, key=order)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Pack a histogram of lengths into few sequences: [(pieces per length, sequences filled like that)].

    The search takes at most SEARCH_STEPS completions and returns the best plan
    found by then; a plan that meets the bound total / capacity ends it at once.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    best = best_fit(counts, capacity)
    fewest = sum(sequences for _, sequences in best)
    least = -(-total // capacity)
    # Each level: its other fillings, and what it has taken.
    levels: list[tuple[list, Counter, int, int]] = []
    left, waste, used = dict(counts), 0, 0

    def options() -> list:
        largest = max(left)
        left[largest] -= 1
        allowed = (fewest - 1) * capacity - total - waste
        found = [(w, Counter((largest, *chosen))) for w, chosen in fillings(
            {n: c for n, c in left.items() if c}, capacity - largest, allowed)]
        left[largest] += 1
        return found[::-1]

    choices = options() if left and fewest > least else []
    for _ in range(SEARCH_STEPS):
        if fewest <= least:
            break
        while choices and waste + choices[-1][0] > (fewest - 1) * capacity - total:
            choices.pop()
        if not choices:
            if not levels:
                break
            choices, pieces, copies, lost = levels.pop()
            for n, each in pieces.items():
                left[n] = left.get(n, 0) + each * copies
            waste, used = waste - lost * copies, used - copies
            continue
        lost, pieces = choices.pop()
        copies = min(left[n] // each for n, each in pieces.items())
        if lost:
            copies = min(copies, max(1, ((fewest - 1) * capacity - total - waste) // lost))
        levels.append((choices, pieces, copies, lost))
        for n, each in pieces.items():
            left[n] -= each * copies
            if not left[n]:
                del left[n]
        waste, used = waste + lost * copies, used + copies
        if left:
            choices = options()
        else:
            fewest, best, choices = used, [(p, c) for _, p, c, _ in levels], []
    return best


def slots(packed: list[tuple[Counter, int]]) -> pd.DataFrame:
    """Which running numbers of each length a plan puts where."""
    taken, rows, sequence = Counter(), [], 0
    for pieces, sequences in packed:
        offset = 0
        for length, each in sorted(pieces.items(), reverse=True):
            rows.append((length, taken[length], taken[length] + each * sequences, each, sequence, offset))
            taken[length] += each * sequences
            offset += each * length
        sequence += sequences
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "each", "first_sequence", "first_offset"],
                        dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (doc_id, piece, length up to `capacity`, ...) in sequences.

    Returns the columns of `pieces` plus sequence_id and offset; offsets in a
    sequence run from 0 without gaps. Repeated rows are placed one by one. An
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    stored = staged(pieces, "pieces")
    buckets = stored.count() // BUCKET_PIECES + 1
    dealt = stored.withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, piece), {buckets})"))
    # A length may be very common, so pieces are numbered within buckets that then follow each other.
    sizes = staged(dealt.groupBy("length", "bucket").count(), "length-counts")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = (dealt.withColumn("within", within).join(starts, ["length", "bucket"])
              .withColumn("rank", F.col("earlier") + F.col("within") - 1))
    # At most one row per length, whatever the size of the corpus.
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    layout = slots(plan(histogram, capacity)) if histogram else slots([])
    places = spark.createDataFrame(
        layout, "length long, from_rank long, to_rank long, each long, first_sequence long, first_offset long")
    step = F.col("rank") - F.col("from_rank")
    # The layout has a few rows per length at most, so it is small enough to broadcast.
    return (ranked.join(F.broadcast(places), "length").where("rank >= from_rank AND rank < to_rank")
            .select(*[F.col(f"`{c}`") for c in pieces.columns],
                    (F.col("first_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + step % F.col("each") * F.col("length")).alias("offset")))
