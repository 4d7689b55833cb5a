"""Spelling variants against brute force, on vocabularies made up for the tests."""

import random

from pixelflow.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def vocabulary(seed: int, n: int, length: int, letters: str = "abé") -> list[str]:
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(1, length))) for _ in range(n)})


def test_pairs_of_a_sorted_list_match_brute_force():
    for seed, length in ((1, 4), (2, 7), (3, 10)):
        words = vocabulary(seed, 150, length)
        expected = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if edits(words[i], words[j]) == 1}
        found = list(spelling.one_edit_apart(words))
        assert len(found) == len(set(found))
        assert set(found) == expected
        assert set(spelling.one_edit_apart(words, 3)) == {(i, j) for i, j in expected if min(len(words[i]), len(words[j])) <= 3}
    assert list(spelling.one_edit_apart([])) == []


def test_lists_that_bring_no_new_pair_are_left_out(spark):
    rows = [("abcd", 4, 0, 2, "own length"), ("xbcd", 4, 0, 2, "own length"), ("abcd", 3, 0, 1, "longer words"), ("xbcd", 3, 0, 1, "longer words"), ("abcd", 4, 2, 4, "one word")]
    dealt = spark.createDataFrame([(word, 1, *rest) for word, *rest in rows], "word string, n long, least int, low int, high int, key string")
    assert {(r.key, r.middle, r.words) for r in spelling._lists(dealt).collect()} == {("own length", "ab", 2), ("own length", "xb", 2)}


def test_near_words_do_not_depend_on_how_lists_are_dealt(spark, monkeypatch):
    words = vocabulary(4, 400, 9)
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    expected = {(a, b, i + 1) for a in words for i, b in enumerate(words) if edits(a, b) == 1}
    for longest in (512, 4):
        monkeypatch.setattr(spelling, "LIST_WORDS", longest)
        got = [tuple(r) for r in spelling.near_words(counts).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected


def test_variants_lead_to_the_common_form(spark):
    texts = ["Garden garden, GARDEN!" * 70, "gardan " * 22 + "gardn gardn gärden", "Étés étés Étés", "rare 漢gardon gardon_gardon", "", None, "lamp lamp"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(docs, shortest=4).collect()}
    assert got == {
        "garden": (210, 3, None, None, "garden"),
        "gardan": (22, 3, None, None, "gardan"),  # garden is not ten times as common
        "gardn": (2, 3, "garden", 210, "garden"),
        "gardon": (3, 3, "garden", 210, "garden"),
        "Étés": (2, 0, None, None, "Étés"),
        "lamp": (2, 0, None, None, "lamp"),
    }


def test_a_form_of_a_form_is_the_root(spark):
    text = " ".join(["abcdefgh"] * 200 + ["abcdefg"] * 20 + ["abcdef"] * 2)
    got = {r.word: (r.form, r.root) for r in spelling.group_variants(spark.createDataFrame([(1, text)], "doc_id long, text string"), shortest=5).collect()}
    assert got == {"abcdefgh": (None, "abcdefgh"), "abcdefg": ("abcdefgh", "abcdefgh"), "abcdef": ("abcdefg", "abcdefgh")}


def test_a_table_without_words_has_no_variants(spark):
    for rows in ([], [(1, None)], [(1, "12 34")]):
        assert spelling.group_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []
