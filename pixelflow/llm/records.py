"""Token ids of a corpus as length-delimited binary records with an offset index.

Documents are sorted by id over all tasks, encoded, and written one record
each, in the TFRecord framing: the payload's length (8 bytes), its checksum,
the payload, and the payload's checksum, all little-endian.  Checksums are
CRC-32C, rotated and offset ("masked") so that a record inside a record can't
pass for one.  The payload is the document's token ids, 2 bytes each if the
vocabulary allows it, else 4.

The index is a Parquet table with the place of every record, so that readers
can fetch records in any order.  A record file counts only if the index names
it: what a failed or repeated task left behind is never read.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixelflow.llm.words import WHITESPACE, mix, slices, span_hashes, text_buffers

#: Pieces of text after which an encoder forgets those that its latest texts don't have.
KNOWN_PIECES = 1 << 20
#: Bytes up to which a piece is told from others by its hash, and its ids are kept.
SHORT = 64
_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, np.frombuffer(string.ascii_letters.encode(), np.uint8))
_WHITE = np.isin(_BYTES, np.frombuffer(WHITESPACE, np.uint8))
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER
#: Second bytes of the letters from À to ÿ, whose first byte is 0xC3; × and ÷ are none.
_LATIN = (_BYTES >= 0x80) & (_BYTES < 0xC0) & (_BYTES != 0x97) & (_BYTES != 0xB7)
HEAD, TAIL = 12, 4
_POLYNOMIAL = 0x82F63B78  # of CRC-32C, lowest bit last
_SCHEMA = "doc_id long, part int, file string, offset long, length long, first_token long, tokens long"


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all elements of the given spans, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _before(flags: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, bool), flags))[: len(flags)]


class Encoder:
    """Encodes texts with a byte-level tokenizer, given as the text of its JSON file.

    Texts are cut before white space that follows a visible character, and
    between a letter and a sign or digit.  The tokenizer never merges across
    these places.  Texts repeat most of their pieces, so each is encoded once
    and its ids are kept.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        #: Bytes of an id: two if all ids fit.
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # each character of a token stands for a byte
        self._token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        self._hashes, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, f"<u{self.width}")

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and how many each has.  Those that are ``joinable`` may follow each other in one text."""
        sizes = ends - starts
        text = data[_gather(starts, sizes)].tobytes()
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        runs = np.flatnonzero(np.concatenate(([True], ~(joinable[1:] & joinable[:-1]) | (np.arange(1, len(starts)) % 256 == 0), [True])))
        cuts = bounds[runs].tolist()
        found = self._tokenizer.encode_batch_fast([text[a:b].decode() for a, b in pairwise(cuts)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), self._ids.dtype)
        return ids, np.diff(np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right"), prepend=0)[1:]

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of each text of a column, ``width`` bytes each; none for NULL."""
        data, offsets = text_buffers(column)
        letter = _LETTER[data] | _LATIN[data] & _before(data == 0xC3)
        sign, white = _SIGN[data], _WHITE[data]
        visible = letter | sign
        cut = np.append(white & _before(visible) | sign & _before(letter), True)
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        starts, ends = starts[:-1], starts[1:]
        hashes, long = span_hashes(data, starts, ends), ends - starts > SHORT
        hashes[long] = mix(starts[long].astype(np.uint64))  # each stands for itself
        pieces, first, piece = np.unique(hashes, return_index=True, return_inverse=True)

        at = np.searchsorted(self._hashes, pieces)
        known = np.append(self._hashes, np.uint64(0))[at] == pieces
        known &= (at < len(self._hashes)) & ~long[first]
        new = first[~known]
        joinable = white[starts[new]] & visible[ends[new] - 1]
        order = np.argsort(~joinable, kind="stable")
        new = new[order]
        if len(new):
            ids, sizes = self._encode_pieces(data, starts[new], ends[new], joinable[order])
        else:
            ids, sizes = self._ids[:0], self._sizes[:0]
        begin, held = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        begin[known], held[known] = self._starts[at[known]], self._sizes[at[known]]
        fresh = np.flatnonzero(~known)[order]
        begin[fresh], held[fresh] = len(self._ids) + np.cumsum(sizes) - sizes, sizes
        store = np.concatenate((self._ids, ids))

        counts = held[piece]
        out = store[_gather(begin[piece], counts)].tobytes()
        ends_of_texts = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)] * self.width
        self._remember(store, pieces, begin, held, fresh, ~long[first])
        return [out[a:b] for a, b in pairwise(ends_of_texts.tolist())]

    def _remember(self, store: np.ndarray, pieces: np.ndarray, begin: np.ndarray, held: np.ndarray, fresh: np.ndarray, short: np.ndarray) -> None:
        if len(self._hashes) + len(fresh) > KNOWN_PIECES:
            self._hashes, self._starts, self._sizes = pieces[short], begin[short], held[short]
        else:
            fresh = np.sort(fresh[short[fresh]])
            at = np.searchsorted(self._hashes, pieces[fresh])
            self._hashes = np.insert(self._hashes, at, pieces[fresh])
            self._starts, self._sizes = np.insert(self._starts, at, begin[fresh]), np.insert(self._sizes, at, held[fresh])
        self._ids = store
        if len(store) > 2 * self._sizes.sum() + KNOWN_PIECES:  # mostly ids of forgotten or long pieces
            self._ids = store[_gather(self._starts, self._sizes)]
            self._starts = np.cumsum(self._sizes) - self._sizes


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _advance(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksums after as many zero bytes as the ``table`` stands for."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@lru_cache(maxsize=64)
def _zeros(doublings: int) -> np.ndarray:
    """Table that advances a checksum by 4 * 2 ** ``doublings`` zero bytes, for each value of each of its bytes."""
    if doublings:
        half = _zeros(doublings - 1)
        return _advance(half, half)
    table = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(32):
        table = table >> np.uint32(1) ^ (table & np.uint32(1)) * np.uint32(_POLYNOMIAL)
    return table


def _before_all() -> bytes:
    """Four bytes that turn a checksum of zero into all ones, with which CRC-32C begins."""
    crc = 0xFFFFFFFF
    for _ in range(32):
        crc = (crc ^ _POLYNOMIAL) << 1 | 1 if crc >> 31 else crc << 1
    return crc.to_bytes(4, "little")


def masked_checksums(payloads: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each payload.

    Payloads of similar length are lined up at their ends, as leading zeros
    don't change a checksum, and halves are joined until one value is left.
    """
    start = _before_all()
    sizes = np.array([len(p) // 4 + 2 for p in payloads])
    doublings, out = np.ceil(np.log2(sizes)).astype(int), np.zeros(len(payloads), np.uint32)
    for k in np.unique(doublings):
        rows = np.flatnonzero(doublings == k)
        lined_up = b"".join((start + payloads[i]).rjust(4 << k, b"\0") for i in rows)
        crc = np.frombuffer(lined_up, "<u4").reshape(len(rows), -1)
        for level in range(k):
            crc = _advance(crc[:, ::2], _zeros(level)) ^ crc[:, 1::2]
        out[rows] = ~_advance(crc[:, 0], _zeros(0))
    return (out >> np.uint32(15) | out << np.uint32(17)) + np.uint32(0xA282EAD8)


def frame(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a record."""
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    heads, tails = (masked_checksums(x).astype("<u4") for x in (lengths, payloads))
    return [b"".join((n, h.tobytes(), p, t.tobytes())) for n, h, p, t in zip(lengths, heads, payloads, tails, strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The payload of each record; a damaged record is an error."""
    payloads = [r[HEAD:-TAIL] for r in records]
    if frame(payloads) != records:
        raise ValueError("a record is damaged: its length or checksum is wrong")
    return payloads


def _place(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location)


def write_records(docs: DataFrame, tokenizer: str, location: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to the new folder ``location``, in the order of doc_id.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file.  Each
    document ends with ``end_id``, so a NULL or empty text is that id alone.
    Rows without doc_id come first, and each row of a repeated doc_id has a
    record.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        end = end_id.to_bytes(encoder.width, "little")
        system, folder = _place(f"{location}/records")
        system.create_dir(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tfrecord"
        offset = tokens = 0
        with system.open_output_stream(f"{folder}/{name}") as file:
            for batch in batches:
                for rows in slices(batch):
                    payloads = [ids + end for ids in encoder.encode(rows.column("text"))]
                    records = frame(payloads)
                    file.write(b"".join(records))
                    lengths, counts = np.array([*map(len, records)]), np.array([len(p) // encoder.width for p in payloads])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": rows.column("doc_id"),
                            "part": np.full(len(records), part, np.int32),
                            "file": [name] * len(records),
                            "offset": offset + np.cumsum(lengths) - lengths,
                            "length": lengths,
                            "first_token": tokens + np.cumsum(counts) - counts,
                            "tokens": counts,
                        }
                    )
                    offset, tokens = offset + int(lengths.sum()), tokens + int(counts.sum())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(write, _SCHEMA).write.parquet(f"{location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, start, tokens, part, file, offset, length) of each record; ``tokens`` counts its ids, ``start`` counts the token ids of all records before it."""
    index = spark.read.schema(_SCHEMA).parquet(f"{location}/index")
    held = index.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row for each record file
    starts = held.select("part", before.alias("before"))
    return index.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "tokens", "part", "file", "offset", "length")


def read_records(spark: SparkSession, location: str, shuffle_seed: int | None = None) -> DataFrame:
    """(doc_id, start, tokens) of each record that ``write_records`` wrote to ``location``.

    ``tokens`` are the ids as unsigned little-endian 32-bit integers.  With
    ``shuffle_seed`` the records come in a random order that depends on it.
    """
    index = read_index(spark, location)
    if shuffle_seed is not None:
        index = index.orderBy(F.xxhash64(F.lit(shuffle_seed), "part", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _place(f"{location}/records")
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                places = list(zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "length")), range(rows.num_rows), strict=True))
                records = [b""] * rows.num_rows
                for name, wanted in groupby(sorted(places), lambda place: place[0]):
                    with system.open_input_file(f"{folder}/{name}") as file:
                        for _, offset, length, row in wanted:
                            file.seek(offset)
                            records[row] = file.read(length)
                counts = rows.column("tokens").to_pylist()
                tokens = [np.frombuffer(p, f"<u{len(p) // n}").astype("<u4").tobytes() for p, n in zip(unframe(records), counts, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), pa.array(tokens, pa.binary())], names=["doc_id", "start", "tokens"])

    return index.mapInArrow(read, "doc_id long, start long, tokens binary")
