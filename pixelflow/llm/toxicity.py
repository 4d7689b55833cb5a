"""Toxicity by two Kneser-Ney language models.

One model is learned from toxic documents and one from ordinary ones.  Their
expressions are runs of ``GRAM`` bytes with case, signs and digits folded, so
an inflected or rare form shares most expressions with its common relatives.
An expression counts once for each document of the class that holds it.  Each
count is discounted by less than one document, estimated for each class, and
what was taken off is dealt out by a backoff that both classes share: as in Kneser-Ney smoothing, the number of different bytes
that the expression follows.  A rare expression is thus judged alike by both.

A text is scored by the difference of the two log-likelihoods, normalised by
length: once over the whole text and once over its most toxic passage, the run
of ``PASSAGE`` expressions where it is largest.  The more passages a text has,
the higher the largest is by chance alone, so the curve from scores to a
probability also takes their number into account.

Models are learned from a bounded sample of the labelled documents, whose labels
are sent to every task, so no text moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.llm.words import slices, text_buffers

GRAM = 6
#: Labelled documents to learn from at most; of more, a sample by a hash of their id.
LABELLED = 200_000
#: Expressions are hashed into so many bits, several times what LABELLED documents hold.
BITS = 21
PASSAGE = 16
_SPACE = 32
_FOLD = np.full(256, _SPACE, np.uint64)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratio of each expression hash, and the curve that turns a text's scores into a probability."""

    ratio: np.ndarray
    curve: np.ndarray

    def probability(self, column: pa.Array) -> np.ndarray:
        """Probability of each text to be toxic."""
        return 1 / (1 + np.exp(-np.clip(_design(text_scores(column, self.ratio)) @ self.curve, -30, 30)))


def _design(scores: np.ndarray) -> np.ndarray:
    return np.concatenate((scores * (1, 1, -1), np.ones((len(scores), 1))), 1)


def _expressions(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the expression at each folded byte, the byte before it, and each row's range of expressions."""
    data, offsets = text_buffers(column)
    folded = _FOLD[data]
    keep = folded != _SPACE  # a run of spaces counts as one
    keep[1:] |= folded[:-1] != _SPACE
    folded = folded[keep]
    ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(keep)))[offsets]
    count = max(len(folded) - GRAM + 1, 0)
    code = np.zeros(count, np.uint64)
    for i in range(GRAM):
        code = code * np.uint64(257) + folded[i : i + count]
    code = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
    before = np.concatenate((np.full(1, _SPACE, np.uint64), folded))[:count]
    return code, before, np.stack((ends[:-1], np.maximum(ends[:-1], ends[1:] - GRAM + 1)), 1)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, text, toxic) of up to LABELLED documents with a label.  A document labelled twice is toxic if one label says so."""
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("key", F.xxhash64("doc_id"))
    share = LABELLED / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.shiftrightunsigned("key", 32) < int(share * (1 << 32)))
    return docs.select("doc_id", "text").dropna().join(F.broadcast(labels.limit(LABELLED)), "doc_id").select("key", "text", "toxic")


def _count_expressions(labelled: DataFrame) -> np.ndarray:
    """For each expression hash: ordinary documents with it, toxic documents with it, and different bytes before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, before = np.zeros((2, 1 << BITS), np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                code, previous, ranges = _expressions(part.column("text"))
                bit = np.left_shift(np.int64(1), (previous % np.uint64(63)).astype(np.int64))
                for (start, end), toxic in zip(ranges, part.column("toxic").to_pylist(), strict=True):
                    classes[int(toxic > 0), np.unique(code[start:end])] += 1
                    np.bitwise_or.at(before, code[start:end], bit[start:end])
        found = np.flatnonzero(before)
        yield pa.RecordBatch.from_pydict(
            {"code": found.astype(np.int32), "ordinary": classes[0, found], "toxic": classes[1, found], "before": before[found]}
        )

    counts = (
        labelled.mapInArrow(count, "code int, ordinary long, toxic long, before long")
        .groupBy("code")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("before")).alias("contexts"))
    )
    table = np.zeros((3, 1 << BITS))
    for part in counts.toArrow().to_batches():  # at most 2 ** BITS rows, kept as columns
        table[:, part.column("code").to_numpy()] = [part.column(c).to_numpy() for c in ("ordinary", "toxic", "contexts")]
    return table


def discount(counts: np.ndarray) -> float:
    """Kneser-Ney discount, below 1, from how many expressions of a class were seen once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * max(twice, 1))


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Log of each expression's toxic over its ordinary probability, from the table of counts."""
    *classes, contexts = counts
    shared = (contexts + 0.5) / (contexts + 0.5).sum()
    sizes = [max(c.sum(), 1.0) for c in classes]
    discounts = [discount(c) for c in classes]
    taken = np.mean([np.minimum(c, d).sum() / n for c, d, n in zip(classes, discounts, sizes, strict=True)])
    ordinary, toxic = (
        np.maximum(c - d, 0) / n + max(taken, 1e-3) * shared for c, d, n in zip(classes, discounts, sizes, strict=True)
    )
    return np.log(toxic / ordinary).astype(np.float32)


def text_scores(column: pa.Array, ratio: np.ndarray) -> np.ndarray:
    """For each text the mean log ratio of its expressions, the largest mean over its passages, and the doublings in their number.

    All three are 0 for a text too short to hold an expression.
    """
    code, _, ranges = _expressions(column)
    total = np.concatenate(([0.0], np.cumsum(ratio[code], dtype=np.float64)))
    out = np.zeros((len(column), 3))
    for i, (start, end) in enumerate(ranges):
        if end > start:
            n = min(PASSAGE, end - start)
            largest = (total[start + n : end + 1] - total[start : end + 1 - n]).max() / n
            out[i] = (total[end] - total[start]) / (end - start), largest, np.log2(end - start - n + 1)
    return out


def _calibrate(held: DataFrame, ratio: np.ndarray) -> np.ndarray:
    """Logistic curve over the scores of labelled texts, of which there are LABELLED at most."""
    shared = held.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                whole, passage, doublings = text_scores(part.column("text"), shared.value).T
                yield pa.RecordBatch.from_pydict({"whole": whole, "passage": passage, "doublings": doublings, "toxic": part.column("toxic").cast(pa.float64())})

    found = held.mapInArrow(score, "whole double, passage double, doublings double, toxic double").toPandas().sort_values(["whole", "passage"]).to_numpy()
    # Pseudo-observations keep the curve finite and rising when the classes are separable or missing, and a text that tells nothing ordinary.
    usual = found[:, 2].mean() if len(found) else 0.0
    found = np.concatenate((found, [[-2.0, -2.0, usual, 0.0], [0.0, 0.0, 0.0, 0.0], [2.0, 2.0, usual, 1.0]]))
    design, toxic = _design(found[:, :3]), found[:, 3]
    weights = _fit(design, toxic)
    if weights[2] < 0:  # length alone must not make a text toxic
        weights = np.insert(_fit(design[:, [0, 1, 3]], toxic), 2, 0.0)
    return weights


def _fit(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from documents (doc_id, text) and labels (doc_id, toxic).

    Three quarters of the labelled documents, by a hash of their id, are
    counted; the rest set the curve from score to probability.
    """
    labelled = _labelled(docs, labels)
    counted = F.pmod("key", F.lit(4)) != 0
    ratio = log_ratio(_count_expressions(labelled.where(counted)))
    return ToxicityModel(ratio, _calibrate(labelled.where(~counted), ratio))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``into``: the probability, 0 to 1, that the whole text is toxic.

    A text that is NULL, empty or too short to hold an expression gets the probability of a text that tells nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.drop(into).withColumn(into, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for part in slices(batch, text):
                found = m.probability(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], names=[*part.schema.names, into])

    return docs.drop(into).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``threshold``, with the same columns."""
    scored = score_toxicity(docs, model, into="_toxicity")
    return scored.where(F.col("_toxicity") < threshold).select(docs.columns)
