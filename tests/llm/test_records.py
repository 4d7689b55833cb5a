"""Binary token records: framing, order, index and damaged files."""

import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pixelflow.llm import records
from pixelflow.llm.queries import read_tokenizer

TEXTS = ["", None, "one", " 　a!\x1c! b\t\n  c\x85\u2028d", "it's 12345 héé 漢字 " * 50, " " * 70, "x" * 3000, "<|endoftext|> is plain text here" + " " * 3, "it's (we'll) don't!a½5 x_y a1 e\u0301 naïve's,b  ,c", "repeated", "repeated"]


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_match_a_bitwise_version():
    assert crc32c(b"123456789") == 0xE3069283  # the published check value
    draw = random.Random(1)
    payloads = [draw.randbytes(n) for n in (0, 1, 2, 3, 4, 5, 8, 31, 64, 65, 300)]
    expected = [crc32c(p) for p in payloads]
    assert records.masked_checksums(payloads).tolist() == [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in expected]


def test_a_damaged_record_is_an_error():
    record = records.frame([b"12345678"])[0]
    assert records.unframe([record]) == [b"12345678"]
    for damaged in (record[:-1], record[:14] + b"x" + record[15:], record[:2] + b"\1" + record[3:]):
        with pytest.raises(ValueError, match="damaged"):
            records.unframe([damaged])


def test_pieces_have_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(records, "KNOWN_PIECES", 2000)
    draw, letters = random.Random(3), "ab é×÷Àz'’st \t\n\x1c\x85\u2003\u3000.,1½漢字🙂é_<|>ªº"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 90))) for _ in range(3000)] + [None, "word " * 9, "x" * 200]
    plain, encoder, got = Tokenizer.from_str(read_tokenizer()), records.Encoder(read_tokenizer()), []
    for start in range(0, len(texts), 400):
        got += encoder.encode(pa.array(texts[start : start + 400], pa.string()))
    expected = plain.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [e.ids for e in expected]


@pytest.fixture(scope="module")
def written(spark):
    location = tempfile.mkdtemp(prefix="pixelflow-records-") + "/tokens"
    ids = [7, 3, 12, None, 5, 40, 41, 42, 43, 9, 9]
    rows = [(i, t, "clash") for i, t in zip(ids, TEXTS, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    records.write_records(docs, read_tokenizer(), location)
    return location, dict(zip(ids, TEXTS, strict=True))


def test_records_come_back_in_the_order_of_ids(spark, written):
    location, texts = written
    plain = Tokenizer.from_str(read_tokenizer())
    plain.encode_special_tokens = True
    got = sorted(records.read_records(spark, location).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 3, 5, 7, 9, 9, 12, 40, 41, 42, 43]
    start = 0
    for r in got:
        tokens = np.frombuffer(r.tokens, "<u4").tolist()
        assert r.start == start
        assert tokens == [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        start += len(tokens)


def test_a_shuffled_reading_holds_the_same_records(spark, written):
    plain, first, again, other = (list(map(tuple, records.read_records(spark, written[0], seed).collect())) for seed in (None, 1, 1, 2))
    assert first == again != other
    assert sorted(first, key=repr) == sorted(plain, key=repr) == sorted(other, key=repr)


def test_an_empty_table_has_no_records(spark):
    location = tempfile.mkdtemp(prefix="pixelflow-records-") + "/tokens"
    records.write_records(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(), location)
    assert records.read_records(spark, location).collect() == []
