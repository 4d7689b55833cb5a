"""Languages of whole documents, mixtures included.

Each language has a distribution over hashed byte trigrams, counted from
labelled documents.  For a document, expectation-maximisation estimates which
share of its trigrams each language wrote.  Languages then join the answer in
order of share, as long as the likelihood gains more than a penalty for one
more parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.llm.words import slices, text_buffers

GRAMS = 2048
UNKNOWN = "und"
#: Neighbouring trigrams overlap, so three of them tell about as much as one independent draw.
OVERLAP = 3.0
_ROWS = 256
#: Letters keep their (folded) value; ASCII digits, signs and white space all read as one space.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _gram_counts(column: pa.Array) -> np.ndarray:
    """Trigram counts of each text, one row for each."""
    data, offsets = text_buffers(column)
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, GRAMS), np.float32)
    b = _FOLD[data]
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    gram = (code * np.uint32(2654435761)) >> np.uint32(32 - GRAMS.bit_length() + 1)
    row = np.repeat(np.arange(n), np.diff(offsets))
    keep = (row[:-2] == row[2:]) & (code != 0x202020)
    return np.bincount(row[:-2][keep] * GRAMS + gram[keep], minlength=n * GRAMS).reshape(n, GRAMS).astype(np.float32)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Trigram distribution of each language in ``docs``.  Rows without text or language are left out.

    The result has one row of fixed length for each language, whatever the input's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, rows=_ROWS):
                counts, langs = _gram_counts(part.column("text")), np.array(part.column("lang").to_pylist())
                for name in set(langs.tolist()):
                    totals[name] = totals.get(name, 0) + counts[langs == name].sum(0, dtype=np.float64)
        for name, total in totals.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(gram), pa.string()), "gram": gram.astype(np.int32), "n": total[gram]})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = rows.mapInArrow(count, "lang string, gram int, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for name, gram, n in sums.toLocalIterator():
        profiles.setdefault(name, np.full(GRAMS, 0.5))[gram] += n
    return {name: profiles[name] / profiles[name].sum() for name in sorted(profiles)}


def mixture(counts: np.ndarray, profiles: np.ndarray, shares: np.ndarray, steps: int) -> np.ndarray:
    """``shares`` of the languages in each document after ``steps`` rounds of expectation-maximisation."""
    total = counts.sum(1, keepdims=True)
    for _ in range(steps):
        told = shares * ((counts / (shares @ profiles)) @ profiles.T) / np.maximum(total, 1)
        shares = np.where((total > 0) & (shares > 0), np.maximum(told, 1e-6), shares)
    return shares


def choose_languages(counts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Shares of the languages chosen for each document by penalised likelihood; 0 for the others."""
    full = mixture(counts, profiles, np.full((len(counts), len(profiles)), 1 / len(profiles), np.float32), 10)
    order = np.argsort(-full, axis=1, kind="stable")
    penalty = OVERLAP * 0.5 * np.log(np.maximum(counts.sum(1), 1))

    def fit(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.zeros_like(full[rows])
        top = order[rows, :size]
        np.put_along_axis(start, top, np.maximum(np.take_along_axis(full[rows], top, 1), 1e-6), 1)
        shares = mixture(counts[rows], profiles, start / start.sum(1, keepdims=True), 4 if size > 1 else 0)
        return shares, (counts[rows] * np.log(shares @ profiles)).sum(1)

    rows = np.arange(len(counts))
    chosen, best = fit(rows, 1)
    for size in range(2, len(profiles) + 1):
        shares, likelihood = fit(rows, size)
        better = likelihood - best[rows] > penalty[rows]
        rows = rows[better]
        if not len(rows):
            break
        chosen[rows], best[rows] = shares[better], likelihood[better]
    return chosen / np.maximum(chosen.sum(1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``languages``, (lang, share) pairs by falling share.

    Documents that are NULL or hold no letter, and all documents if nothing
    was learned, get an empty list.  A text too short for a trigram gets the
    alphabetically first language.
    """
    names = sorted(profiles)
    table = docs.sparkSession.sparkContext.broadcast(np.array([profiles[n] for n in names], np.float32))
    kind = "array<struct<lang:string,share:double>>"
    if not names:
        return docs.withColumn("languages", F.array().cast(kind))
    ready = docs.drop("languages").withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    schema = ready.drop("_letters").withColumn("languages", F.lit(None).cast(kind)).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, _ROWS):
                shares = choose_languages(_gram_counts(part.column(text)), table.value)
                found = [
                    [{"lang": names[i], "share": float(row[i])} for i in np.argsort(-row, kind="stable") if row[i] > 0] if letters else []
                    for row, letters in zip(shares, part.column("_letters").to_pylist(), strict=True)
                ]
                columns = [part.column(n) for n in part.schema.names if n != "_letters"]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                    names=[*(n for n in part.schema.names if n != "_letters"), "languages"],
                )

    return ready.mapInArrow(identify, schema)
