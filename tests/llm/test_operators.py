"""Corpus operators on small rows made up for the tests, odd ones included."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pixelflow.llm import bpe, decontaminate, lines, neighbours, setjoin, sharding, toxicity
from pixelflow.llm.queries import read_vocabulary

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("ado", "iru", "ota", "ema", "ulo")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, _key string")


def shingle_set(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_link_share_a_key(percent):
    draw, keys = np.random.default_rng(0), setjoin.JaccardKeys(percent)
    for _ in range(2000):
        union = int(draw.integers(1, 150))
        elements, differ = draw.integers(0, 1 << 63, union, dtype=np.uint64), union * (100 - percent) // 100
        cut = int(draw.integers(0, differ + 1))
        a, b = np.sort(elements[cut:]), np.sort(elements[: union - differ + cut])
        assert len(np.intersect1d(keys.of(a), keys.of(b)))


def test_near_duplicates_match_brute_force(spark):
    rows = [(7, None, "x"), (8, "", "x"), (None, "no id here", "x"), (9, " \n ", "x"), (3, "one", "x"), (4, "ONE", "x"), (4, "ONE", "x")]
    for group in range(4):
        base = prose(group, 60)
        for copy in range(12):
            words = list(base)
            for place in random.Random(copy).sample(range(60), copy % 3):
                words[place] = "changed"
            rows.append((100 * group + 20 + copy, " ".join(words), None))
    label = {i: i for i, _, _ in rows if i is not None}
    sets = {i: shingle_set(t, 3) for i, t, _ in rows if i is not None}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if all(label[label[a]] == label[a] for a in label):
            break
    got = setjoin.group_near_duplicates(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(sets[i]), label[i]) for i in sets}


def test_exactly_one_row_of_each_group_stays(spark):
    base, other, third = (" ".join(prose(seed, 60)) for seed in (40, 41, 42))
    rows = [(1, base, "x"), (1, base, "x"), (2, f"{base} more", "x"), (2, other, "x"), (None, base, "x"), (None, third, "x"), (None, third, "x")]
    empty = [(3, "", "x"), (3, "", "x"), (4, None, "x"), (None, None, "x"), (None, None, "x")]
    got = sorted(map(repr, map(tuple, setjoin.keep_one_of_each_group(table(spark, rows + empty)).collect())))
    assert got == sorted(map(repr, [rows[0], rows[3], rows[5], *empty[1:]]))


def test_contamination_counts_words_inside_item_windows(spark):
    item, short = prose(50, 14), ["zebra", "quilt"]
    rows = [
        (1, " ".join(prose(1, 30) + item + prose(2, 5)), None),
        (2, " ".join(prose(3, 30) + item[:9] + prose(4, 5)), None),
        (3, "Zebra, QUILT! zebra", "x"),
        (4, None, None),
        (5, "", None),
    ]
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short)), (12, ""), (13, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(table(spark, rows), items).collect()}
    assert got == {1: (49, 14, ["10"]), 2: (44, 0, []), 3: (3, 2, ["11"]), 4: (0, 0, []), 5: (0, 0, [])}
    assert decontaminate.drop_contaminated(table(spark, rows), items).count() == 3


def test_clean_rows_stay_beside_a_contaminated_one_of_the_same_or_no_id(spark):
    item = " ".join(prose(50, 14))
    clean = [(None, " ".join(prose(51, 30)), "x"), (None, None, "x"), (1, " ".join(prose(52, 30)), "x")]
    rows = [*clean, (None, f"before {item}", "x"), (1, f"{item} after", "x")]
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.drop_contaminated(table(spark, rows), items).collect()} == set(clean)


def test_first_of_similar_lines_stays(spark):
    line = " ".join(prose(60, 20))
    rows = [(1, f"{line}\n\nown words of one", "x"), (2, f"entirely other text\n{line}!", None), (3, None, None), (4, "", None)]
    out = lines.drop_repeated_lines(table(spark, rows), removed="n")
    assert {(r.doc_id, r.text, r.n) for r in out.collect()} == {(1, rows[0][1], 0), (2, "entirely other text", 1), (3, None, 0), (4, "", 0)}


def test_neighbours_skip_unusable_vectors_and_break_ties_by_id(spark):
    rows = [(i, [1.0, 2.0, 3.0, float(i % 5)]) for i in range(40)] + [(50, None), (51, [0.0] * 4), (52, [float("nan")] * 4), (53, [None, 1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (0, 51)"), k=9, probe=1.0).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, i, 0.0) for i in range(5, 40, 5)] + [(0, 1, 1.0), (0, 6, 1.0)]


def test_tree_reduction_equals_plain_encoding():
    codec = bpe.Codec(read_vocabulary(), leaf_chars=16)
    for text in ("", " ", "a  b\n\n c" * 30, "'s 12345 héé 漢字 " * 20, " " * 100, "x" * 200, " ".join(prose(5, 200))):
        ids = codec.encode(text)
        assert ids == codec.encode_leaf(text)
        assert codec.decode(ids) == text.encode()


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(2000)
    both = keys.select(sharding.rendezvous_shard(keys.id, [1.0] * 5).alias("a"), sharding.rendezvous_shard(keys.id, [1.0] * 6).alias("b")).collect()
    assert all(r.a == r.b or r.b == 5 for r in both)
    assert len({r.a for r in both}) == 5


def test_expressions_of_few_toxic_documents_count_as_toxic():
    draw = np.random.default_rng(2)
    ordinary, toxic = draw.geometric(0.3, 5000) - 1, draw.geometric(0.6, 5000) - 1
    ordinary[:4], toxic[:4] = 0, (1, 2, 3, 4)
    ratio = toxicity.log_ratio(np.stack((ordinary, toxic, np.ones(5000))).astype(float))
    assert 0 < ratio[0] < ratio[1] < ratio[2] < ratio[3]
    assert 0 < toxicity.discount(toxic) < 1


def test_long_clean_text_is_not_toxic_for_its_length(spark):
    draw = np.random.default_rng(3)
    ratio = draw.normal(0, 1, 1 << toxicity.BITS).astype(np.float32)
    marked = "z" * 40  # stands for a toxic passage
    ratio[toxicity._expressions(pa.array([marked]))[0]] = 1.1
    texts = [(" ".join(prose(i, 40)) + (marked if i % 2 else ""), i % 2) for i in range(60)] + [(" ".join(prose(i, 6000)), 0) for i in range(60, 90)]
    curve = toxicity._calibrate(spark.createDataFrame(texts, "text string, toxic int"), ratio)
    found = toxicity.ToxicityModel(ratio, curve).probability(pa.array([t for t, _ in texts]))
    assert [int(p >= 0.5) for p in found] == [toxic for _, toxic in texts]


def test_similar_lines_are_found_among_many_variants_of_a_template(spark):
    draw, letters = random.Random(4), "abcdefghijklmnopqrstuvwxyz"
    template, rows = draw.choices(letters, k=200), []
    for family in range(400):
        own = list(template)
        own[20:48] = draw.choices(letters, k=28)
        other = list(own)
        other[100:112] = draw.choices(letters, k=12)
        rows += [(2 * family, "".join(own), None), (2 * family + 1, "".join(other), None)]
    assert lines.similarity(rows[0][1], rows[1][1]) > 0.84 > 0.8 > lines.similarity(rows[0][1], rows[2][1])
    left = {r.doc_id for r in lines.drop_repeated_lines(table(spark, rows), removed="n").where("n = 0").collect()}
    chars, starts, ends, _ = lines._characters(pa.array([t for _, t, _ in rows]))
    bands = lines._bands(chars, starts, ends, np.arange(len(rows), dtype=np.uint64))
    apart = {i for i in range(1, 800, 2) if not (bands[i] == bands[i - 1]).any()}  # pairs that no band brings together
    assert len(apart) <= 2
    assert left == set(range(0, 800, 2)) | apart
