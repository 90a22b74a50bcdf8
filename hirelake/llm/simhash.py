"""Near-duplicate detection with SimHash fingerprints and tiled exact comparison.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the text's word shingles. Two texts are linked when their
fingerprints differ in few bits.

Equal fingerprints are merged first. The distinct ones are dealt into tiles by
the population counts of their four 16-bit quarters. Two fingerprints within
r bits have population counts that differ by at most r in total over the
quarters, so all other tile pairs are skipped without losing a link. The
remaining pairs are compared in full with numpy exclusive-or and bit counts.
A compared pair of tiles reports only the links that connect its members, one
for each member at most, never all pairs of a large group of near copies.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.exact_dedup import kept_rows
from hirelake.llm.links import components, link_roots
from hirelake.session import staged

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
QUARTERS = 4
TILE_ROWS = 2048


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles (as a signed integer); 0 without words."""
    tokens = WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(tokens) - words + 1, 1)
    stops = ends[-1:] - 1 if len(tokens) < words else ends[words - 1:] - 1
    digest = xxhash.xxh64_intdigest
    ones, shingles = np.zeros(64, np.int64), last
    for at in range(0, last, 65536):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:min(at + 65536, last)].tolist(), stops[at:at + 65536].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > shingles, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as long) for every row with an id; ASCII letters are lower-cased, NULL text is empty."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(hashed, "doc_id long, fingerprint long")


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_bits` bits.

    `prints` has (node, fingerprint), fingerprints distinct. Fingerprints
    within reach are always connected, directly or through others in reach.
    """
    counts = [F.expr(f"bit_count(shiftrightunsigned(fingerprint, {16 * q}) & 65535)") for q in range(QUARTERS)]
    keyed = prints.select("node", "fingerprint", F.array(*[c.cast("int") for c in counts]).alias("tile"))
    # A tile is one of 17^4 count vectors; its rows are dealt into parts of bounded size.
    sizes = keyed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = staged(
        keyed.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.expr("pmod(xxhash64(fingerprint), parts)").alias("part"))
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("rows"))
        .select("tile", "part", F.col("rows.node").alias("nodes"), F.col("rows.fingerprint").alias("prints")),
        "tiles")
    steps = [s for s in itertools.product(range(-max_bits, max_bits + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= max_bits and s >= (0,) * QUARTERS]
    near = F.explode(F.array(*[F.array(*[F.col("tile")[q] + s[q] for q in range(QUARTERS)]) for s in steps]))
    left = tiles.select(near.alias("tile"), F.col("tile").alias("home"), F.col("part").alias("home_part"),
                        F.col("nodes").alias("left_nodes"), F.col("prints").alias("left_prints"))
    pairs = left.join(tiles, "tile").where("home <> tile OR home_part <= part")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = np.asarray(row.left_prints, np.int64), np.asarray(row.prints, np.int64)
                apart = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64))
                i, j = np.nonzero(apart <= max_bits)
                if not i.size:
                    continue
                ids = np.concatenate((row.left_nodes, row.nodes))
                nodes, flat = np.unique(ids, return_inverse=True)
                root = link_roots(flat[i], flat[len(a) + j], len(nodes))
                own = np.nonzero(root != np.arange(len(nodes)))[0]
                yield pd.DataFrame({"a": nodes[own], "b": nodes[root[own]]})

    return pairs.select("left_nodes", "left_prints", "nodes", "prints").mapInPandas(compared, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Label documents connected by fingerprints at most `max_bits` bits apart.

    Returns one row per document: doc_id, fingerprint (16 lowercase hex
    digits) and component_id (the least doc_id reachable over links). Texts
    shorter than a shingle are hashed whole; texts without words, NULL
    included, have fingerprint zero and link like any other. Rows without a
    doc_id are left out; repeated ids keep a row each. Only doc_id and text
    are read, and an empty table gives an empty result.
    """
    marked = staged(fingerprints(docs, words), "fingerprints")
    classes = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    joined = components(near_fingerprints(classes, max_bits))
    labelled = classes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document, the least doc_id, of each group of near duplicates, with all its columns.

    Rows that repeat an id and its text become one; different texts under one
    kept id all stay, and so do rows without an id.
    """
    return kept_rows(docs, near_duplicates(docs).where("doc_id = component_id").select("doc_id"))
