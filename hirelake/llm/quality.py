"""Quality classifier: a linear support vector machine on naive Bayes features.

A text is described by which byte n-grams it contains. Each n-gram's indicator
is scaled by the log ratio of its smoothed counts in good and bad texts, and
the vector is brought to unit length so that long texts weigh no more than
short ones. A linear model with hinge loss is fitted by dual coordinate
descent, and its margins are turned into probabilities on rows kept apart.

The model is fitted in one task on a bounded sample of labelled texts
(TRAINING_ROWS); every text is then scored whole, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 18
LONGEST_GRAM = 4
TRAINING_ROWS = 6000
EPOCHS = 10
FOLDS = 3
PENALTY = 1.0
GOOD_FROM = 0.3
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """Weights per n-gram bucket, already scaled; log ratios for the length; and the calibration of margins."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: str) -> float:
        """Probability that a text is good."""
        found = grams(text)
        margin = self.weights[found].sum() / length(self.ratios, found) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def grams(text: str) -> np.ndarray:
    """Distinct hash buckets of a text's byte n-grams of 1 to LONGEST_GRAM bytes."""
    data = text.encode("utf-8", "surrogatepass")
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for at in range(0, len(data), SLICE_BYTES):
        part = np.frombuffer(data[at:at + SLICE_BYTES + LONGEST_GRAM - 1], np.uint8).astype(np.uint32)
        code = part
        for n in range(1, LONGEST_GRAM + 1):
            if n > 1:
                code = (code[:-1] << np.uint32(8)) | part[n - 1:]
            mixed = (code ^ np.uint32(n * 0x3C6EF372 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
            seen[mixed >> np.uint32(32 - BUCKET_BITS)] = True
    return np.nonzero(seen)[0]


def descend(features: list[np.ndarray], labels: np.ndarray, rows: np.ndarray,
            rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, log-count ratios and bias of the linear model on some `rows`, by dual coordinate descent."""
    counts = np.ones((2, 1 << BUCKET_BITS))
    for i in rows:
        counts[labels[i], features[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias, duals = np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(len(features))
    scaled = {i: ratios[features[i]] / length(ratios, features[i]) for i in rows}
    signs = np.where(labels == 1, 1.0, -1.0)
    # Rare labels count as much in total as common ones.
    most = PENALTY * len(rows) / (2 * np.bincount(labels[rows], minlength=2))
    for _ in range(EPOCHS):
        for i in rng.permutation(rows):
            slope = signs[i] * (weights[features[i]] @ scaled[i] + bias) - 1
            # The squared length of a row is 1 for its n-grams and 1 for the bias.
            dual = min(max(duals[i] - slope / 2, 0.0), most[labels[i]])
            step = (dual - duals[i]) * signs[i]
            weights[features[i]] += step * scaled[i]
            bias += step
            duals[i] = dual
    return weights * ratios, ratios, bias


def length(ratios: np.ndarray, found: np.ndarray) -> float:
    """Length of a text's vector of scaled indicators."""
    return float(np.sqrt((ratios[found] ** 2).sum())) or 1.0


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the model on texts with labels 1 (good) and 0 (bad).

    Margins are calibrated on texts that the model at hand was not fitted on,
    part by part. With fewer than FOLDS rows of a class, every score is the
    smoothed share of good rows.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    if np.bincount(labels, minlength=2).min() < FOLDS:
        nothing = np.zeros(1 << BUCKET_BITS)
        return QualityModel(nothing, nothing, 0.0, 0.0, float(np.log(prior / (1 - prior))))
    rng = np.random.default_rng(seed)
    features = [grams(t) for t in texts]
    part, margins = np.zeros(len(texts), int), np.zeros(len(texts))
    for label in (0, 1):
        own = rng.permutation(np.nonzero(labels == label)[0])
        part[own] = np.arange(len(own)) % FOLDS
    for k in range(FOLDS):
        weights, ratios, bias = descend(features, labels, np.nonzero(part != k)[0], rng)
        for i in np.nonzero(part == k)[0]:
            margins[i] = weights[features[i]].sum() / length(ratios, features[i]) + bias
    weights, ratios, bias = descend(features, labels, np.arange(len(texts)), rng)
    return QualityModel(weights, ratios, bias, *calibrated(margins, labels))


def calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits smoothed labels best."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack((margins, np.ones(len(margins))))
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(curvature, x.T @ (p - target) + 1e-3 * curve), -5, 5)
    return float(curve[0]), float(curve[1])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model on about `rows` of `labelled` (doc_id, text, quality), chosen by a hash of doc_id."""
    usable = labelled.where("quality IN (0, 1)").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int").alias("quality"))
    share = min(1.0, rows / max(usable.count(), 1))
    chosen = usable.where(F.expr("pmod(xxhash64(doc_id), 1000000)") < share * 1_000_000)

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        model = fit(group["text"].tolist(), group["quality"].to_numpy())
        return pd.DataFrame({
            "weights": [model.weights.astype("<f4").tobytes()], "ratios": [model.ratios.astype("<f4").tobytes()],
            "bias": [model.bias], "slope": [model.slope], "offset": [model.offset]})

    found = chosen.withColumn("sample", F.lit(0)).groupBy("sample").applyInPandas(
        fitted, "weights binary, ratios binary, bias double, slope double, offset double").first()
    if found is None:
        return fit([], np.zeros(0, int))
    return QualityModel(np.frombuffer(found["weights"], "<f4"), np.frombuffer(found["ratios"], "<f4"),
                        found["bias"], found["slope"], found["offset"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted): the probability that each whole text is good, and 1 from GOOD_FROM on.

    Only doc_id and text are read. A NULL text counts as empty and gets the
    score of a text without n-grams. Repeated rows get a row each.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(scored, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def only_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model predicts to be good, with all their columns."""
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype=float), "double")
    return docs.where(score(F.coalesce("text", F.lit(""))) >= GOOD_FROM)
