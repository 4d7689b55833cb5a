"""Groups spelling variants of a corpus's words: rare words one edit away from a much more common one.

Words one edit apart are found in sorted lists.  A word is compared with a
list by an edit matrix of which only the three cells around the diagonal
matter.  Neighbours in a sorted list begin alike, so the matrix rows of their
common prefix are kept, and once a prefix is more than one edit away, all
words that begin with it are skipped.

No list holds the whole vocabulary.  An edit lies either in the first or in
the second half of a word, and the other half is the same in both words: words
are dealt into lists by each half.  A list that is still long is dealt again by
halves of what may differ, down to one place, so its length has a bound.  Only
the parts of words that their list doesn't share are compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import inf, log10
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.session import new_run_dir

#: Words are runs of these letters, A-Z as a-z.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of one list; longer lists are dealt again.
LIST_WORDS = 64
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18
_AFTER_ALL = "\U0010ffff"


def one_edit_apart(words: list[str], short: float = inf) -> Iterator[tuple[int, int]]:
    """Index pairs of those ``words``, sorted and all different, that one inserted, deleted or replaced character tells apart.

    Pairs of two words with more than ``short`` characters are left out.
    """
    shared = [0] + [len(commonprefix(pair)) for pair in pairwise(words)]
    for i, word in enumerate(words):
        # Row d holds the edits from the first d characters of a listed word to the first d - 1, d and d + 1 of this one.
        padded, at, is_long = word + "\0\0", i + 1, len(word) > short
        rows = [(2, 0, 1)] + [(1, 0, 1)] * len(word)
        while at < len(words):
            other = words[at]
            del rows[shared[at] + 1 :]  # what was skipped has more in common with the word before it
            if is_long and len(other) > short:
                at += 1
                continue
            shorter, same, longer = rows[-1]
            for depth in range(len(rows), min(len(other), len(word) + 1) + 1):
                c = other[depth - 1]
                # Of each cell the least of three ways to it; min() would take most of the time here.
                shorter += padded[depth - 2] != c
                if shorter > same + 1:
                    shorter = same + 1
                beside = longer if longer < shorter else shorter
                same += padded[depth - 1] != c
                if same > beside + 1:
                    same = beside + 1
                longer += padded[depth] != c
                if longer > same + 1:
                    longer = same + 1
                if shorter > 1 and same > 1 and longer > 1:
                    at += 1
                    if at < len(words) and shared[at] >= depth:
                        at = bisect_left(words, other[:depth] + _AFTER_ALL, at)
                    break
                rows.append((shorter, same, longer))
            else:
                if abs(len(word) - len(other)) <= 1 and rows[-1][len(word) - len(other) + 1] == 1:
                    yield i, at
                at += 1


def count_words(docs: DataFrame, shortest: int, text: str = "text") -> DataFrame:
    """(word, n) of each word of ``shortest`` characters or more.  A NULL text has none."""
    # In Latin-1 each letter is one byte, and lower() on bytes changes A-Z only.
    find = re.compile(f"[{LETTERS}]{{{shortest},}}".encode("latin-1")).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for value in batch.column(0):
                counts.update(find((value.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _list_key() -> Column:
    """What the words of a list have in common: all before place ``low`` and all after ``high``, counted in the shorter one of two words."""
    after = F.col("least") - F.col("high")
    return F.concat_ws(" ", "least", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.right("word", after))


def _lists(dealt: DataFrame) -> DataFrame:
    """Rows (word, n, least, low, high, key) of a list side by side, sorted by their ``middle``, with the number of ``words`` in the list.

    ``middle`` is the part of a word that the list doesn't share.  Lists that can bring no new pair are left out: those of one
    word, and those without a word of ``least`` characters, as words of equal length meet in a list of that length too.
    """
    shared = F.col("low") + F.col("least") - F.col("high")
    dealt = dealt.withColumn("middle", F.substring("word", F.col("low") + 1, F.char_length("word") - shared))
    whole = Window.partitionBy("key").orderBy("middle").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dealt = dealt.withColumn("words", F.count("*").over(whole)).withColumn("_shortest", F.min(F.char_length("word")).over(whole))
    return dealt.where((F.col("words") > 1) & (F.col("_shortest") == F.col("least"))).drop("_shortest")


def _near(lists: DataFrame) -> DataFrame:
    """(word, near, near_n) of each word and each one that is one edit away, from ``_lists``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, middles, words, counts = None, [], [], []
        found: dict[str, list] = {"word": [], "near": [], "near_n": []}
        schema = pa.schema({"word": pa.string(), "near": pa.string(), "near_n": pa.int64()})

        def compare() -> None:
            # Two words that are both longer than the shortest also meet in a list of their own length.
            for a, b in one_edit_apart(middles, min(map(len, middles), default=0)):
                found["word"] += words[a], words[b]
                found["near"] += words[b], words[a]
                found["near_n"] += counts[b], counts[a]

        for batch in batches:
            for at, middle, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if at != key:
                    compare()
                    key, middles, words, counts = at, [], [], []
                middles.append(middle)
                words.append(word)
                counts.append(n)
            yield pa.RecordBatch.from_pydict(found, schema)
            for values in found.values():
                values.clear()
        compare()
        yield pa.RecordBatch.from_pydict(found, schema)

    return lists.select("key", "middle", "word", "n").mapInArrow(scan, "word string, near string, near_n long")


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) of each two words of ``counts`` (word, n; each word once) that are one edit apart, in both directions."""
    spark, folder = counts.sparkSession, new_run_dir(counts.sparkSession, "near-words")
    length = F.char_length("word")
    # A pair has lengths c and c or c and c + 1: a word is the longer one for c = length - 1.
    dealt = counts.withColumn("least", F.explode(F.array(length, length - 1))).where("least > 0")
    dealt = dealt.select("word", "n", "least", F.lit(0).alias("low"), F.col("least").alias("high"))
    level = 0
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        dealt = dealt.withColumn("part", F.explode(halves)).select("word", "n", "least", "part.low", "part.high").where("low < high")
        dealt.withColumn("key", _list_key()).write.parquet(f"{folder}/dealt-{level}")
        dealt = spark.read.parquet(f"{folder}/dealt-{level}")
        if level and dealt.isEmpty():
            return spark.read.parquet(f"{folder}/near").select("word", "near", "near_n").distinct()
        lists = _lists(dealt)
        long = (F.col("words") > LIST_WORDS) & (F.col("high") - F.col("low") > 1)
        _near(lists.where(~long)).write.parquet(f"{folder}/near/level={level}")
        dealt = lists.where(long)
        level += 1


def group_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, text: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root) of each word of ``docs`` with ``shortest`` characters or more that occurs ``least`` times or more.

    n_near counts the words that one edit tells apart from it.  The most
    common of them (of several, the first in code-point order) is its form if
    it is at least ``ratio`` times as common, else form is NULL.  root is what
    forms lead to in the end, the word itself without one.  Words are runs of
    Latin letters up to U+00FF, with A-Z as a-z; NULL and empty texts have none.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "variants")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = keep(count_words(docs, shortest, text).where(F.col("n") >= least), "counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.n")
    words = counts.join(near, "word", "left").withColumn("_common", F.coalesce(form_n >= ratio * F.col("n"), F.lit(False)))
    words = keep(
        words.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("_common"), F.col("best.form")).alias("form"), F.when(F.col("_common"), form_n).alias("form_n")),
        "words",
    )
    forms = words.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("_next"))
    # Each step leads to a word ``ratio`` times as common, so the largest count bounds their number.
    most = words.agg(F.max("n")).first()[0] or 1
    out = words.withColumn("root", F.coalesce("form", "word"))
    for _ in range(int(log10(max(most / least, 1)) / log10(ratio))):
        out = out.join(forms, "root", "left").withColumn("root", F.coalesce("_next", "root")).drop("_next")
    return out.select("word", "n", "n_near", "form", "form_n", "root")
