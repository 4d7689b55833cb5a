"""Byte-level BPE encoding and decoding of whole documents.

Encoding is a tree reduction: a long text is halved until the pieces are
short, the pieces are encoded, and neighbours are joined.  A join widens a
window around the seam to the nearest places where the split pattern must cut
whatever surrounds them (a letter or digit followed by a space or line
break).  Tokens outside the window cannot change, so only the window is
encoded again.  The result equals encoding the text in one go.  Decoding joins
the bytes of short runs of ids up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS, LEAF_IDS = 1 << 10, 1 << 10
_CUT = re.compile(r"[^\W_](?=[ \n])")


class Codec:
    """Encodes and decodes with one vocabulary, given as the bytes of a .tiktoken rank file."""

    def __init__(self, vocabulary: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines()) if a}
        self.leaf_chars = leaf_chars
        self.encode_leaf = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.pieces.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encode_leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        low, high, reach = start, end, 64
        while middle - reach > start:  # the last certain cut before the seam
            if cuts := [m.end() for m in _CUT.finditer(text, middle - reach, middle)]:
                low = cuts[-1]
                break
            reach *= 2
        if cut := _CUT.search(text, middle, end):  # the first one after it
            high = cut.end()
        keep, over = len(left), len(text[low:middle].encode())
        while over > 0:
            keep -= 1
            over -= len(self.pieces[left[keep]])
        skip, over = 0, len(text[middle:high].encode())
        while over > 0:
            over -= len(self.pieces[right[skip]])
            skip += 1
        del left[keep:]
        left += self.encode_leaf(text[low:high])
        left += right[skip:]
        return left


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of the whole text.  NULL is read as empty and gives no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = docs.drop(ids).withColumn(ids, F.lit(None).cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            found = [np.array(codec.encode(t.as_py() or ""), np.int32) for t in batch.column(text)]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=[*batch.schema.names, ids])

    return docs.drop(ids).mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, vocabulary: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the column ``into``: the bytes that the token ids stand for.  NULL ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = docs.drop(into).withColumn(into, F.lit(None).cast("binary")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            found = [codec.decode(x.as_py() or ()) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, into])

    return docs.drop(into).mapInArrow(decode, schema)
