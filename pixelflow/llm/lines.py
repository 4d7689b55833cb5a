"""Fuzzy line deduplication over a whole corpus.

Lines are compared by their shingles of five characters.  MinHash signatures
are cut into bands, and lines with an equal band are candidates.  Each band's
lines are scanned with bit sketches that never reject a similar pair.  From a
band comes first only a forest of pairs that connects what the sketches let
pass, so n variants of a common line cost about n comparisons.  These pairs are
compared exactly, and only bands with a pair that turned out to be different
are scanned again for the rest.  Bands with the same lines are scanned once.  Only
lines with a shared band have a sketch, and texts are fetched for lines in such
pairs alone; of all others only hashes are moved.  Similar lines are
joined into components, and of each component the first line of the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.llm.membership import bit_filter, may_hold, passes
from pixelflow.llm.setjoin import DEALT, SKETCH_WORDS, deal_keys, scan_lists, shared_lists
from pixelflow.llm.words import mix, slices, span_hashes, text_buffers
from pixelflow.operators.identity_graph import components
from pixelflow.session import RunTables, new_run_dir

SHINGLE = 5
BANDS, ROWS = 10, 4  # finds 99.5 % of the pairs at a similarity of 0.8
PERCENT = 80
SIMILARITY = PERCENT / 100
_NONE = np.uint64(1 << 32)


def _characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts; start, end and row of each line."""
    data, offsets = text_buffers(column)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    rows = np.concatenate((np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)))[offsets]
    breaks = np.flatnonzero(chars == 10)
    starts, ends = np.sort(np.concatenate((rows[:-1], breaks + 1))), np.sort(np.concatenate((breaks, rows[1:])))
    held = np.searchsorted(breaks, rows[1:]) - np.searchsorted(breaks, rows[:-1]) + 1
    return chars, starts, ends, np.repeat(np.arange(len(column)), held)


def _shingles(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of the lines, the line of each, and their number by line; lines too short for one have none."""
    count = max(len(chars) - SHINGLE + 1, 0)
    code = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        code = (code + chars[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
    held = np.maximum(ends - starts - SHINGLE + 1, 0)
    line = np.repeat(np.arange(len(starts)), held)
    return mix(code[np.arange(len(line)) + np.repeat(starts - np.cumsum(held) + held, held)]), line, held


def _bands(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Band hashes of each line; ``lines`` hashes its whole content and stands for a line too short for a shingle."""
    drawn, line, held = _shingles(chars, starts, ends)
    cells = BANDS * ROWS
    least = np.full(len(starts) * cells, _NONE)
    np.minimum.at(least, line * cells + ((drawn >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64), drawn & np.uint64(0xFFFFFFFF))
    least = least.reshape(-1, cells)
    # An empty cell borrows from the next filled one.
    twice = np.concatenate((least, least), 1)
    filled = np.where(twice != _NONE, np.arange(2 * cells), 2 * cells - 1)
    filled = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1][:, :cells]
    least = np.take_along_axis(twice, filled, 1) + ((filled - np.arange(cells)) << 33).astype(np.uint64)
    least[held == 0] = lines[held == 0, None]
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(ROWS):
        bands = mix(bands + least[:, i::ROWS] + np.uint64(i))
    return mix(bands + np.arange(BANDS, dtype=np.uint64))


def _sets(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Each line's different shingles in order, as the line's number followed by a hash, and the bits left to the hash.

    A shorter line is one shingle.
    """
    drawn, line, held = _shingles(chars, starts, ends)
    short = np.flatnonzero(held == 0)
    drawn, line = np.concatenate((drawn, span_hashes(chars, starts[short], ends[short]))), np.concatenate((line, short))
    bits = np.uint64(len(starts).bit_length())
    found = np.sort(line.astype(np.uint64) << (np.uint64(64) - bits) | drawn >> bits)
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    return found[new], np.uint64(64) - bits


def _sketches(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each line's shingle set, and the parity of its shingles in each of 64 * SKETCH_WORDS cells."""
    found, bits = _sets(chars, starts, ends)
    cells = 64 * SKETCH_WORDS
    cell = found >> (bits - np.uint64(cells.bit_length() - 1))
    first = np.flatnonzero(np.concatenate((np.ones(1, bool), cell[1:] != cell[:-1]))[: len(cell)])
    odd = cell[first[np.diff(first, append=len(cell)) % 2 == 1]]
    words = np.zeros(len(starts) * SKETCH_WORDS, np.uint64)
    np.add.at(words, (odd >> np.uint64(6)).astype(np.int64), np.uint64(1) << (odd & np.uint64(63)))
    return np.bincount((found >> bits).astype(np.int64), minlength=len(starts)), words


def _read_lines(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Code points of all texts; start, end, row, place and content hash of each line that isn't blank."""
    chars, starts, ends, row = _characters(part.column("text"))
    ink = np.concatenate((np.zeros(1, np.int64), np.cumsum((chars != 32) & ((chars < 9) | (chars > 13)))))
    at = np.arange(len(row)) - np.searchsorted(row, row)
    full = ink[ends] > ink[starts]
    starts, ends = starts[full], ends[full]
    return chars, starts, ends, row[full], at[full], span_hashes(chars, starts, ends)


def _lines(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """(doc_id, key, at, line, size, sketch) of each line that isn't blank; ``line`` is a hash of its characters.

    Lines have a sketch if the filter ``shared`` lets them pass, of equal ones that are read together only the first.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chars, starts, ends, row, at, line = _read_lines(part)
                once = np.sort(np.unique(line, return_index=True)[1])
                once = once[may_hold(shared.value, line[once])]
                size, words = _sketches(chars, starts[once], ends[once])
                number = np.full(len(line), -1)
                number[once] = np.arange(len(once))
                number = pa.array(number, mask=number < 0)
                sketches = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * SKETCH_WORDS), len(once), [None, pa.py_buffer(words)])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(row)),
                        "key": part.column("key").take(pa.array(row)),
                        "at": at.astype(np.int32),
                        "line": line.view(np.int64),
                        "size": pa.array(size).take(number),
                        "sketch": sketches.cast(pa.binary()).take(number),
                    }
                )

    return docs.mapInArrow(read, "doc_id long, key long, at int, line long, size long, sketch binary")


def _shared_bands(docs: DataFrame) -> DataFrame:
    """(key, node) of each set of different lines that have a band in common."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chars, starts, ends, _, _, line = _read_lines(part)
                line, once = np.unique(line, return_index=True)
                bands = _bands(chars, starts[once], ends[once], line).reshape(-1)
                yield deal_keys(bands, np.repeat(line, BANDS))

    return shared_lists(docs.select("text").mapInArrow(deal, DEALT))


def _texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, content) of the given lines."""
    held = bit_filter(lines, "line")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chars, starts, ends, _ = _characters(part.column("text"))
                line = span_hashes(chars, starts, ends)
                at = np.flatnonzero(may_hold(held.value, line))
                at = at[np.unique(line[at], return_index=True)[1]]
                content = [chars[s:e].tobytes().decode("utf-32-le") for s, e in zip(starts[at], ends[at], strict=True)]
                yield pa.RecordBatch.from_pydict({"line": line[at].view(np.int64), "content": pa.array(content, pa.string())})

    return docs.mapInArrow(read, "line long, content string").join(lines, "line", "left_semi").groupBy("line").agg(F.min("content").alias("content"))


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of two lines' shingles; a shorter line is one shingle."""
    x, y = ({s[i : i + SHINGLE] for i in range(max(1, len(s) - SHINGLE + 1))} for s in (a, b))
    return len(x & y) / len(x | y)


def similar(x: pa.Array, y: pa.Array) -> np.ndarray:
    """Which lines of ``x`` reach SIMILARITY with the line of ``y`` in the same row."""
    (a, bits), (b, _) = (_sets(*_characters(column)[:3]) for column in (x, y))
    both = np.sort(np.concatenate((a, b)))
    size, common = (np.bincount((found >> bits).astype(np.int64), minlength=len(x)) for found in (both, both[1:][both[1:] == both[:-1]]))
    return common * 100 >= (size - common) * PERCENT


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of lines that are similar, compared by their content in ``texts``."""
    both = pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("x")), "a").join(
        texts.select(F.col("line").alias("b"), F.col("content").alias("y")), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "x"):
                yield part.select(["a", "b"]).filter(pa.array(similar(part.column("x"), part.column("y"))))

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def drop_repeated_lines(docs: DataFrame, text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` with every line taken out of ``text`` that is similar to an earlier one, in the order of doc_id and place.

    ``removed`` names a column to add with the number of lines taken out.
    Similar are lines with a Jaccard similarity of 0.8 or more of their
    shingles, and those that a chain of such pairs connects.  Blank lines
    stay.  A NULL text stays NULL.  Rows equal in doc_id and text are one
    document and keep the same lines.
    """
    tables = RunTables(docs.sparkSession, new_run_dir(docs.sparkSession, "lines"))
    keep = tables.keep

    key = F.xxhash64("doc_id", F.col(text))
    texts = docs.select("doc_id", key.alias("key"), F.col(text).alias("text"))
    bands = keep(_shared_bands(texts), "bands")
    found = keep(_lines(texts, bit_filter(bands, "node")), "lines")
    sketches = found.where("sketch is not null").select(F.col("line").alias("node"), "size", "sketch")
    sketches = keep(sketches.dropDuplicates(["node"]), "sketches")

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        contents = keep(_texts(texts, pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()), f"{name}-contents")
        return keep(_similar(pairs, contents), f"{name}-links")

    pairs = keep(scan_lists(bands.join(sketches, "node").withColumn("group", F.col("node")), PERCENT, forest=True, keys=True), "forest")
    links = compare(pairs.select("a", "b").distinct(), "forest")
    groups = keep(components(links).select("node", F.col("component").alias("group")), "groups")
    # A pair of the forest that is not similar may have stood for others that are.
    failed = pairs.join(links, ["a", "b"], "left_anti")
    for end in "ab":
        failed = failed.join(groups.toDF(end, f"group_{end}"), end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    unsettled = failed.where("group_a <> group_b").select("key").distinct()
    placed = bands.join(unsettled, "key", "left_semi").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    rest = keep(scan_lists(placed.join(sketches, "node"), PERCENT, forest=False).join(pairs, ["a", "b"], "left_anti"), "rest")
    more = compare(rest, "rest")
    if not more.isEmpty():
        groups = components(links.unionByName(more)).select("node", F.col("component").alias("group"))
    groups = groups.select(F.col("node").alias("line"), F.col("group").alias("component"))

    # Only lines that are repeated or similar to others can be spare.
    repeated = found.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    found = found.drop("size", "sketch").join(repeated.unionByName(groups.select("line")), "line", "left_semi")
    place = F.struct("doc_id", "key", "at")
    first = found.groupBy("line").agg(F.min(place).alias("first")).join(groups, "line", "left")
    first = first.select("line", "first", F.coalesce("component", "line").alias("component"))
    kept = first.groupBy("component").agg(F.min("first").alias("kept"))
    spare = found.join(first.join(kept, "component").select("line", "kept"), "line").where(~place.eqNullSafe(F.col("kept")))
    spare = keep(spare.select("key", "at").distinct().groupBy("key").agg(F.collect_list("at").alias("_spare")), "spare")
    tables.drop("bands", "lines", "sketches", "forest", "groups", "rest")

    # Only documents that lose lines are moved to their list.
    keyed = docs.withColumn("_key", key).withColumn("_loses", passes(bit_filter(spare, "key"), "_key"))
    lines = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_spare", i))
    cut = keyed.where("_loses").join(spare.withColumnRenamed("key", "_key"), "_key", "left")
    cut = cut.withColumn(text, F.when(F.col("_spare").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n")))
    out = cut.unionByName(keyed.where("not _loses").withColumn("_spare", F.lit(None).cast("array<int>")))
    extra = [F.coalesce(F.size("_spare"), F.lit(0)).alias(removed)] if removed else []
    return out.select(*docs.columns, *extra)
