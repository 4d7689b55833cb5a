"""Periodic runs of words: stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a smallest period, as long as its neighbours
allow.  Every run holds its period as a Lyndon word (one smaller than all its
proper suffixes) that is the longest one at its place, under one of two
orders of the words, the second being the reverse of the first.  So the longest
Lyndon word at each place is found under both orders, and each is extended to
both sides as long as the words repeat.

The Lyndon words come straight from the first phase of Baier's suffix sorter.
Suffixes are grouped by the word they begin with.  From the highest group
down, each suffix is joined to the nearest one before it that is in a lower
group, which moves up to a group of its own; the places still left delimit the
longest Lyndon words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words or more, and this many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
_RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word at each place.  ``ranks`` are 0, 1, ... without gaps; the end is smaller than all."""
    n = len(ranks)
    group, members = list(ranks), [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 1))  # neighbours among the places not yet passed
    lengths, current = [0] * n, len(members) - 1
    while current >= 0:
        found = [place for place in members[current] if group[place] == current]
        for place in found:
            lengths[place] = right[place] - place
        joined: dict[int, int] = {}
        for place in found:
            before, after = left[place], right[place]
            left[after] = before
            if before >= 0:
                right[before] = after
                joined[before] = joined.get(before, 0) + 1
        fresh: dict[tuple[int, int], int] = {}
        for before, times in sorted(joined.items(), key=lambda item: -item[1]) if len(joined) > 1 else joined.items():
            old = group[before]
            new = fresh.get((times, old))
            if new is None:  # right above the old group, below those joined more often
                new = fresh[times, old] = len(members)
                members.append([])
                higher = above[old]
                below.append(old)
                above.append(higher)
                above[old] = below[higher] = new
            members[new].append(before)
            group[before] = new
        current = below[current]
    return lengths


def _runs_of(words: list[int]) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs in a sequence of numbered words."""
    ranks = np.unique(words, return_inverse=True)[1]
    found, n = set(), len(words)
    for order in (ranks, ranks.max(initial=0) - ranks):
        passed: dict[int, int] = {}  # for each period, where the last stretch that repeats with it ends
        for place, period in enumerate(lyndon_lengths(order.tolist())):
            end = place + period
            if passed.get(period, 0) >= end:
                continue
            while end < n and words[end] == words[end - period]:
                end += 1
            start = place
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            passed[period] = end
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.add((start, end - start, period))
    return found


def find_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in ``words``, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # Each three words in a row of a run occur three times in it or more, so only stretches of such words are searched.
    threes = (ids[:-2] * len(numbers) + ids[1:-1]) * len(numbers) + ids[2:]
    _, which, counts = np.unique(threes, return_inverse=True, return_counts=True)
    often = np.concatenate(([False], counts[which] >= LEAST_REPEATS - 1, [False]))
    edges = np.flatnonzero(often[1:] != often[:-1])
    found = set()
    for start, end in edges.reshape(-1, 2).tolist():
        found |= {(start + at, length, period) for at, length, period in _runs_of(ids[start : end + 2].tolist())}
    return sorted(found)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", into: str = "collapsed") -> DataFrame:
    """``docs`` with the column ``runs``: each (start, length, period) in words; and ``into``: the text with each run cut to one period.

    A run has six words or more and at least four times its period.  Words are
    separated by ASCII white space, by one space in the result.  A word inside
    several runs goes if it lies behind the first period of any.  NULL is read as
    empty: no runs, and an empty text.  Columns named like the new ones are replaced.
    """
    rest = docs.drop(runs, into)
    schema = rest.withColumn(runs, F.lit(None).cast(_RUNS)).withColumn(into, F.lit("")).schema
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for value in batch.column(text):
                words = (value.as_py() or "").encode().split()
                of_text = find_runs(words)
                if of_text:
                    kept = np.ones(len(words), bool)
                    for start, length, period in of_text:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in of_text])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind), pa.array(texts, pa.string())], names=[*batch.schema.names, runs, into])

    return rest.mapInArrow(collapse, schema)
