"""Benchmark decontamination by winnowing.

Texts are read as sequences of words.  A window is ``n`` consecutive words of
a benchmark item.  Each window, on both sides, is represented by the smallest
hash among its shorter runs of words.  Neighbouring windows mostly share that
run, so a text has few fingerprints, yet every span of ``n`` words that a text
and an item share gives both the same one.  Fingerprints are joined, and each
hit is extended to the whole window and compared word by word.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.session import new_run_dir

#: ASCII letters and digits and all characters beyond ASCII make up words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Fingerprints of the benchmark up to this many rows (16 bytes each) are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 500_000
#: More values than any text has; slice() adds it to its start, so the sum must fit an int.
_END = 1 << 30
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text, A-Z as a-z; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _sliding(rows: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column], into: str) -> DataFrame:
    """``rows`` with ``into``: ``combine`` over each run of ``width`` values of an array, by joining runs of half the width."""
    if width == 1:
        return rows.withColumn(into, F.col(column))
    half, part = width // 2, f"{into}_{width // 2}"
    rows = _sliding(rows, column, half, combine, part)
    joined = F.zip_with(part, F.slice(part, half + 1, _END), combine)
    if width % 2:
        joined = F.zip_with(joined, F.slice(column, 2 * half + 1, _END), combine)
    return rows.withColumn(into, F.slice(joined, F.lit(1), F.greatest(F.size(column) - (width - 1), F.lit(0))))


def _fingerprint(rows: DataFrame, n: int, into: str) -> DataFrame:
    """``rows`` with ``into``: the smallest hash among the runs of (n + 1) // 2 words in each window of ``words``, in order.

    Each step is a column of its own, so that it is computed once for each row.
    """
    run = (n + 1) // 2
    rows = rows.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = _sliding(rows, "_hashes", run, lambda x, y: F.xxhash64(x, y), f"_runs{n}")
    return _sliding(rows, f"_runs{n}", n - run + 1, lambda x, y: F.least(x, y), into)


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if a count shows that they are few; else Spark joins them by shuffle."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def item_windows(items: DataFrame, n: int) -> DataFrame:
    """(n, words, items) of each different window.  An item of fewer than ``n`` words is one window."""
    whole = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(n), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = whole.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words"))
    windows = windows.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    return windows.select(F.size("words").alias("n"), "words", "items")


def _identity(docs: DataFrame) -> tuple[Column, Column]:
    """The id and a hash of the text of each row: together they tell texts of one id, or of none, apart."""
    return F.coalesce(docs["doc_id"], F.lit(-1)), F.xxhash64(docs["text"])


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of each row of ``docs``.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  n_hit
    counts the words inside any occurrence of an item's window of ``n`` words;
    ``items`` are the ids, as sorted strings, of the items with a window in
    the text.  A NULL text has no words.  An item without an id marks words
    but isn't listed.
    """
    return _contamination(docs, items, n).drop("_key", "_text")


def _contamination(docs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """What find_contamination returns, with _key and _text of each row."""
    key, text = _identity(docs)
    docs = docs.select("doc_id", "text", key.alias("_key"), text.alias("_text"))
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "contamination")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = keep(item_windows(items, n), "windows")
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most n values
    if not lengths:
        nothing = F.array().cast("array<string>").alias("items")
        n_words = F.size(words_of(F.col("text"))).cast("long").alias("n_words")
        return docs.select("_key", "_text", "doc_id", n_words, F.lit(0).cast("long").alias("n_hit"), nothing)
    first = [_fingerprint(windows.where(F.col("n") == k), k, "prints").select(F.get("prints", F.lit(0)).alias("fingerprint")) for k in lengths]
    wanted = _small(reduce(DataFrame.unionByName, first).distinct())
    prints = docs.select("_key", "_text", words_of(F.col("text")).alias("words"))
    for k in lengths:
        prints = _fingerprint(prints, k, f"prints{k}")
    every = F.array_distinct(F.concat(F.array().cast("array<long>"), *[f"prints{k}" for k in lengths]))
    matched = keep(
        prints.select("_key", "_text", F.explode(every).alias("fingerprint"))
        .join(wanted, "fingerprint")
        .groupBy("_key", "_text")
        .agg(F.collect_set("fingerprint").alias("matched")),
        "matched",
    )

    # Second reading: every text's words are counted, and windows near a match are kept to be compared as a whole.
    near = docs.join(_small(matched), ["_key", "_text"], "left").withColumn("_words", words_of(F.col("text")))
    near = near.withColumn("words", F.when(F.col("matched").isNotNull(), F.col("_words")))
    for k in lengths:
        near = _fingerprint(near, k, f"prints{k}")

    def close(k: int) -> Column:
        prints = F.col(f"prints{k}")
        places = F.filter(
            F.sequence(F.lit(1), F.greatest(F.size(prints), F.lit(1))), lambda i: F.coalesce(F.array_contains("matched", F.get(prints, i - 1)), F.lit(False))
        )
        return F.transform(places, lambda i: F.struct(i.alias("start"), F.slice("words", i, k).alias("window")))

    none = F.array().cast("array<struct<start:int,window:array<string>>>")
    read = keep(
        near.select(
            "doc_id", "_key", "_text", F.size("_words").cast("long").alias("n_words"), F.concat(none, *map(close, lengths)).alias("near")
        ),
        "read",
    )
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1)))
    hits = (
        read.select("_key", "_text", F.explode("near").alias("h"))
        .select("_key", "_text", "h.start", "h.window")
        .distinct()
        .join(_small(windows.withColumnRenamed("words", "window")), "window")
        .groupBy("_key", "_text")
        .agg(F.collect_set(F.struct("start", "n")).alias("hits"), F.collect_set("items").alias("items"))
        .select("_key", "_text", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    return read.join(hits, ["_key", "_text"], "left").select(
        "_key", "_text", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The rows of ``docs`` without any window of an item, with the same columns."""
    hit = _contamination(docs, items, n).where("n_hit > 0").select("_key", "_text").distinct()
    key, text = _identity(docs)
    return docs.join(hit, (key == hit["_key"]) & (text == hit["_text"]), "left_anti")
