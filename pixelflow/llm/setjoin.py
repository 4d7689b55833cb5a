"""Size-aware similarity join of word n-gram sets, and the groups that its links form.

Two sets link when their Jaccard similarity reaches a threshold.  Each set is
given keys so that linked sets always share one:

* Small sets enumerate their subsets of fixed size.  Linked sets have a common
  subset as large as the overlap that the threshold asks for.
* Large sets are entered into inverted lists.  A set is dealt into more
  parts than linked sets can differ in elements, so that some parts are the
  same in both, and each part with elements has a list.  Should as many parts
  be empty, the empty ones get lists too, split by a second, independent deal.

The boundary is the size from which on subsets would cost more than lists.

Equal sets are one to begin with.  Lists are scanned with bit sketches, which
never reject a linked pair.  From each list comes first only a forest of pairs
that connects what the sketches let pass.  These pairs are compared exactly,
and only lists that still span several groups are scanned again for the rest.
A group of n near copies so costs about n comparisons, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.llm.membership import bit_filter, may_hold, passes
from pixelflow.llm.words import WHITESPACE, fold_table, mix, shingles, slices, word_hashes
from pixelflow.operators.identity_graph import components
from pixelflow.session import RunTables, new_run_dir

#: What comparing one list entry costs, in subset keys.
LIST_COST = 8
#: Sets of one list that a task compares with each other at a time; longer lists are split into pairs of blocks.
BLOCK = 4096
SKETCH_WORDS = 8
#: Groups that keys are dealt into, each searched for shared ones at once.
GROUPS = 1024
DEALT = "group int, keys array<int>, nodes array<long>"
_WORDS = fold_table(WHITESPACE)
_GROWTH = 1.3


class JaccardKeys:
    """Keys of sets for a threshold of ``percent`` / 100: sets that link share at least one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, int(self.bounds[-1] * _GROWTH)))
        self.boundary = 1
        while self._subsets(self.boundary + 1) <= LIST_COST * self._parts(self.boundary + 1)[0]:
            self.boundary += 1

    def _overlap(self, size: int) -> int:
        """Least overlap of a set of ``size`` with one that is as large or larger."""
        return -(-2 * size * self.percent // (100 + self.percent))

    def _subset_sizes(self, size: int) -> set[int]:
        return {self._overlap(s) for s in range(-(-size * self.percent // 100), size + 1)}

    def _subsets(self, size: int) -> int:
        return sum(comb(size, c) for c in self._subset_sizes(size))

    def _parts(self, size: int) -> tuple[int, int]:
        """Parts for the class of pairs whose smaller set has ``size``, and how many of them are the same in linked sets at least."""
        top = self.bounds[int(np.searchsorted(self.bounds, size, "right"))] - 1
        differ = top * (100 - self.percent) // self.percent
        same = 1 + differ * (100 - self.percent) // 80
        return differ + same, same

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Keys of a set given as distinct, sorted 64-bit hashes."""
        size, keys = len(elements), []
        if size <= self.boundary:
            for c in self._subset_sizes(size):
                chosen = np.array(list(combinations(range(size), c)))
                keys.append(mix(mix(elements)[chosen].sum(1, dtype=np.uint64) + np.uint64(c)))
        if size * 100 > self.boundary * self.percent:  # it may link with a set beyond the boundary
            smallest = -(-size * self.percent // 100)
            keys += [self._lists(elements, *parts) for parts in sorted({self._parts(smallest), self._parts(size)})]
        return np.unique(np.concatenate(keys))

    def _lists(self, elements: np.ndarray, parts: int, same: int) -> np.ndarray:
        def deal(seed: int) -> tuple[np.ndarray, np.ndarray]:
            drawn = mix(elements ^ np.uint64(seed))
            part = (drawn % np.uint64(parts)).astype(np.int64)
            held = np.bincount(part, minlength=parts)
            ends = np.concatenate(([0], np.cumsum(held)))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(drawn[np.argsort(part, kind="stable")], dtype=np.uint64)))
            total = sums[ends[1:]] - sums[ends[:-1]]
            place = np.arange(parts, dtype=np.uint64) + np.uint64(parts << 32)
            return mix(total + mix(place)), held

        keys, held = deal(1)
        if (held == 0).sum() < same:  # then one of the parts that are the same has elements
            return keys[held > 0]
        again, _ = deal(2)
        return np.concatenate((keys[held > 0], *[mix(key ^ again) for key in keys[held == 0]]))


def sketch(elements: np.ndarray) -> np.ndarray:
    """Parity of the elements in each of 64 * SKETCH_WORDS cells: sets differ in at least as many elements as bits."""
    cells = np.bincount((mix(elements ^ np.uint64(3)) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(cells.astype(np.uint8))


def _sets(part: pa.RecordBatch, n: int) -> Iterator[np.ndarray]:
    words, first = word_hashes(part.column("text"), _WORDS)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(shingles(words[a:b], n))


def _enter(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, row, node, size, sketch, keys) of each document.  Equal sets have the same node, a 64-bit hash; empty sets have none."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = JaccardKeys(percent)
        for batch in batches:
            for part in slices(batch):
                found = list(_sets(part, n))
                keys = [scheme.of(x).view(np.int64) if len(x) else np.zeros(0, np.int64) for x in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "row": part.column("row"),
                        "node": pa.array([_node(x) for x in found], pa.int64()),
                        "size": pa.array(map(len, found), pa.int64()),
                        "sketch": pa.array([sketch(x).tobytes() for x in found], pa.binary()),
                        "keys": pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate(keys)),
                    }
                )

    return docs.mapInArrow(enter, "doc_id long, row long, node long, size long, sketch binary, keys array<long>")


def _node(elements: np.ndarray) -> int | None:
    return int(mix(mix(elements).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(elements) else None


def deal_keys(keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """The ``keys`` of ``nodes`` by group: 32 bits of each in arrays, which takes less space than single rows.

    Two keys that are taken for one do no harm.
    """
    group = (keys % np.uint64(GROUPS)).astype(np.int16)
    order = np.argsort(group, kind="stable")
    ends = np.concatenate((np.zeros(1, np.int32), np.cumsum(np.bincount(group, minlength=GROUPS), dtype=np.int32)))
    columns = ((keys[order] >> np.uint64(32)).astype(np.uint32).view(np.int32), nodes[order[: len(nodes)]].view(np.int64))
    lists = [pa.ListArray.from_arrays(ends if len(x) else np.zeros_like(ends), x) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(GROUPS, dtype=np.int32)), *lists], names=["group", "keys", "nodes"])


def _join_arrays(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([x.flatten().to_numpy() for x in table.column(column).chunks])


def shared_lists(dealt: DataFrame) -> DataFrame:
    """(key, node) of each set of several nodes that have a key in common, from what deal_keys returns.

    The new key is a hash of the set, so nodes that share many keys make one list.
    """

    def share(table: pa.Table) -> pa.Table:
        key, node = (_join_arrays(table, c) for c in ("keys", "nodes"))
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node = key[new], node[new]
        first = np.flatnonzero(np.concatenate((np.ones(1, bool), key[1:] != key[:-1]))[: len(key)])
        held = np.diff(first, append=len(key))
        sets = np.add.reduceat(mix(node.view(np.uint64)), first) if len(key) else np.zeros(0, np.uint64)
        several = np.repeat(held > 1, held)
        return pa.table({"key": np.repeat(sets, held)[several].view(np.int64), "node": node[several]})

    return dealt.groupBy("group").applyInArrow(share, "key long, node long").distinct()


def _lists(entries: DataFrame) -> DataFrame:
    """(key, node) of each set of several nodes that have a key in common."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                node, once = np.unique(part.column("node").to_numpy(), return_index=True)
                keys = part.column("keys").take(pa.array(once))
                yield keys.flatten().to_numpy().view(np.uint64), np.repeat(node, keys.value_lengths().to_numpy())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _ in read(batches):
            yield deal_keys(keys, np.zeros(0, np.int64))

    def repeat(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        key = np.sort(_join_arrays(table, "keys").view(np.uint32))
        return pa.table({"key": np.unique(key[1:][key[1:] == key[:-1]]).astype(np.int64) * GROUPS + group[0].as_py()})

    # Most keys are in one set only.  They are recognised without their nodes.
    entries = entries.where("node is not null").select("node", "keys")
    held = bit_filter(entries.mapInArrow(deal, DEALT).select("group", "keys").groupBy("group").applyInArrow(repeat, "key long"), "key")

    def deal_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes in read(batches):
            passed = may_hold(held.value, (keys >> np.uint64(32)) * np.uint64(GROUPS) + keys % np.uint64(GROUPS))
            yield deal_keys(keys[passed], nodes[passed])

    return shared_lists(entries.mapInArrow(deal_repeated, DEALT))


def scan_lists(lists: DataFrame, percent: int, forest: bool, keys: bool = False) -> DataFrame:
    """Pairs (a, b) of nodes from one list and of different groups that may link, or for each long list a forest of them.

    ``lists`` has key, node, size, sketch and group.  With ``keys``, each pair comes with the key of every list that named it.
    """
    blocks = lists.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod("node", F.col("blocks")).cast("int")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    single = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = (
        lists.join(F.broadcast(blocks), "key", "left")  # at most one row for BLOCK rows of ``lists``
        .withColumn("at", F.explode(F.when(F.col("blocks").isNull(), single).otherwise(pairs)))
        .select("key", "at.i", "at.j", "node", "size", "sketch", "group")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j", "node")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            lists = _list_numbers(table)
            whole = int(np.searchsorted(lists, lists[-1])) if len(lists) else 0
            rest = table.slice(whole)
            yield _compare(table.slice(0, whole), lists[:whole], percent, forest)
        if rest is not None:
            yield _compare(rest, _list_numbers(rest), percent, forest)

    pairs = dealt.mapInArrow(scan, "key long, a long, b long")
    return pairs if keys else pairs.select("a", "b").distinct()


def _list_numbers(table: pa.Table) -> np.ndarray:
    columns = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("key", "i", "j")])
    return np.cumsum(np.concatenate((np.zeros(1, np.int64), (columns[:, 1:] != columns[:, :-1]).any(0))))[: table.num_rows]


def _compare(table: pa.Table, lists: np.ndarray, percent: int, forest: bool) -> pa.RecordBatch:
    node, size, group = (table.column(c).to_numpy() for c in ("node", "size", "group"))
    bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)

    def may_link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
        close = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
        return close & (np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * percent) & (group[a] != group[b])

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    lengths = np.bincount(lists)
    offset, first = 1, np.flatnonzero(lengths[lists] <= 8) if forest else np.arange(len(lists))
    while len(first := first[first + offset < len(lists)]) and len(first := first[lists[first] == lists[first + offset]]):
        passed = first[may_link(first, first + offset)]
        found.append((passed, passed + offset))
        offset += 1
    for long in np.flatnonzero(lengths > 8) if forest else ():
        start = int(np.searchsorted(lists, long))
        left = np.arange(start, start + lengths[long])
        while len(left):  # walk through one connected piece after the other
            ready, left = [left[0]], left[1:]
            while ready and len(left):
                at = ready.pop()
                near = may_link(np.full(len(left), at), left)
                found.append((np.full(int(near.sum()), at), left[near]))
                ready.extend(left[near])
                left = left[~near]
    first, second = (np.concatenate(x) for x in zip(*found, strict=True))
    a, b = node[first], node[second]
    return pa.RecordBatch.from_pydict({"key": table.column("key").to_numpy()[first], "a": np.minimum(a, b), "b": np.maximum(a, b)})


def _key(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(-1))


def _verify(pairs: DataFrame, entries: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` whose sets link, compared element by element."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = entries.join(nodes, "node", "left_semi").groupBy("node").agg(F.min(_key(F.col("doc_id"))).alias("doc_id"))
    held = bit_filter(chosen, "doc_id")

    def list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(held.value, batch.column("doc_id").to_numpy())))
            for part in slices(batch):
                found = [x for x in _sets(part, n)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array([_node(x) for x in found], pa.int64()),
                        "elements": pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64)),
                    }
                )

    sets = docs.select(_key(F.col("doc_id")).alias("doc_id"), "text").mapInArrow(list_elements, "node long, elements array<long>")
    sets = sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b")


def _links(docs: DataFrame, entries: DataFrame, n: int, percent: int, tables: RunTables) -> DataFrame:
    """(node, group) of every node that links with another; the group is its smallest node."""
    keep = tables.keep
    lists = keep(_lists(entries), "lists")
    nodes = entries.where("node is not null").dropDuplicates(["node"]).select("node", "size", "sketch")
    first = keep(scan_lists(lists.join(nodes, "node").withColumn("group", F.col("node")), percent, forest=True), "first")
    links = keep(_verify(first, entries, docs, n, percent), "links")
    groups = components(links).select("node", F.col("component").alias("group"))
    # Some links of a forest may have failed: compare whatever is left between different groups.
    placed = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    open_lists = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = placed.join(open_lists.select("key"), "key", "left_semi").join(nodes, "node")
    second = keep(scan_lists(placed, percent, forest=False).join(first, ["a", "b"], "left_anti"), "second")
    more = keep(_verify(second, entries, docs, n, percent), "more")
    if not more.isEmpty():
        groups = components(links.unionByName(more)).select("node", F.col("component").alias("group"))
    groups = keep(groups, "groups")
    tables.drop("lists", "first", "links", "second", "more")
    return groups


def _grouped(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame, RunTables]:
    """The entries of ``docs`` (doc_id, row, text), (node, group) of every node that links with another, and the tables that hold both."""
    tables = RunTables(docs.sparkSession, new_run_dir(docs.sparkSession, "set-join"))
    entries = tables.keep(_enter(docs, n, percent), "entries")
    return entries, _links(docs, entries, n, percent, tables), tables


def group_near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    A document's set holds its distinct runs of ``n`` words, A-Z as a-z; with
    fewer words, all of them are one run.  Two documents link when 100 *
    intersection >= ``percent`` * union.  component_id is the smallest doc_id
    that links lead to, the document's own included.  A text that is NULL,
    empty or without words has an empty set and links with nothing.  Sets are
    told apart by 64-bit hashes of runs and of whole sets.
    """
    entries, groups, _ = _grouped(docs.select("doc_id", F.lit(None).cast("long").alias("row"), F.col(text).alias("text")), n, percent)
    nodes = entries.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("low")).join(groups, "node", "left")
    nodes = nodes.select("node", "low", F.coalesce("group", "node").alias("group"))
    smallest = nodes.groupBy("group").agg(F.min("low").alias("component_id"))
    labels = nodes.join(smallest, "group").select("node", "component_id")
    return entries.join(labels, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` without the near duplicates: of each group exactly one row stays, that with the smallest doc_id.

    Rows equal in doc_id and text are one document, and other texts of a
    doc_id are judged on their own.  A row without doc_id stays only if its
    group has none with one.  Rows without words are in no group; they stay,
    but repeated ones of a doc_id are one.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    entries, groups, tables = _grouped(docs.select("doc_id", row.alias("row"), "text"), n, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    nodes = entries.where("node is not null").groupBy("node").agg(first).join(groups, "node", "left")
    kept = nodes.groupBy(F.coalesce("group", "node")).agg(F.min("first").alias("first")).select("first.row")
    kept = kept.unionByName(entries.where("node is null and doc_id is not null").select("row").distinct())
    # Only documents that go, or that come several times, are moved to their entry.
    stays = entries.groupBy("row").agg(F.count(F.lit(1)).alias("n")).join(kept.withColumn("stays", F.lit(True)), "row", "left")
    moved = tables.keep(stays.where("n > 1 or stays is null").select("row", F.coalesce("stays", F.lit(False)).alias("stays")), "moved")
    tables.drop("entries", "groups")
    rows = docs.select(F.struct(docs.columns).alias("doc"), row.alias("row")).withColumn("moves", passes(bit_filter(moved, "row"), "row"))
    one = rows.where("moves").join(moved, "row", "left").where("coalesce(stays, true)").dropDuplicates(["row"])
    one = one.select("doc").unionByName(rows.where("not moves").select("doc"))
    nameless = docs["doc_id"].isNull() & ~F.coalesce(docs["text"], F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return one.select("doc.*").unionByName(docs.where(nameless))
