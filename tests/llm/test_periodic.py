"""Periodic runs against brute force."""

import random

from pixelflow.llm import periodic


def brute_lyndon(s: list[int]) -> list[int]:
    out = []
    for i in range(len(s)):
        out.append(max(n for n in range(1, len(s) - i + 1) if all(s[i : i + n] < s[j : i + n] for j in range(i + 1, i + n))))
    return out


def brute_runs(s: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(s) // 4 + 1):
        start = 0
        while start + period < len(s):
            end = start + period
            while end < len(s) and s[end] == s[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences():
    draw = random.Random(1)
    for _ in range(300):
        yield draw.choices(range(draw.randint(1, 4)), k=draw.randint(0, 40))
    for _ in range(60):
        phrase = draw.choices(range(5), k=draw.randint(1, 6))
        yield draw.choices(range(5), k=7) + phrase * draw.randint(3, 7) + phrase[: draw.randint(0, 5)] + draw.choices(range(5), k=7)
    yield [0] * 50
    yield list(range(50))


def test_lyndon_words_match_brute_force():
    for s in sequences():
        ranks = [sorted(set(s)).index(x) for x in s]
        assert periodic.lyndon_lengths(ranks) == brute_lyndon(ranks)


def test_runs_match_brute_force():
    for s in sequences():
        assert periodic.find_runs([b"w%d" % x for x in s]) == brute_runs(s)


def test_each_run_is_cut_to_one_period(spark):
    texts = ["so  so so\tso so so it goes", "a b " * 9 + "end", "no runs here", "", None, "la " * 50000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()}
    assert got == {
        0: ([(0, 6, 1)], "so it goes"),
        1: ([(0, 18, 2)], "a b end"),
        2: ([], "no runs here"),
        3: ([], ""),
        4: ([], ""),
        5: ([(0, 50000, 1)], "la"),
    }
    assert periodic.collapse_runs(docs.limit(0)).collect() == []
