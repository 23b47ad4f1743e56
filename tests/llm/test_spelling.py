"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from carelens.llm import spelling

DOCUMENTS = "doc_id long, text string, word string, n string"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, best in form.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, best, root, counts[word], len(near[word]), counts.get(best)))
    return rows


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    counts = Counter({"aaaaa": 400, "aaaab": 150, "aaabb": 60, "aabbb": 25, "aabbbb": 9, "ÿaaaa": 150, "aaaa": 900, "straße": 3})
    for _ in range(500):
        counts["".join(rng.choice("abcéÿ") for _ in range(rng.randint(4, 7)))] += rng.choice((1, 3, 8, 30))
    frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(counts)


def test_full_filters_lose_nothing(spark):
    words = spark.createDataFrame([("abcde", 5), ("abcd", 5), ("abxde", 5), ("vwxyz", 5)], "word string, n long")
    filters = spelling.build_filters(words, most_bytes=1)
    assert all(len(content) == 1 for content in filters.values())
    pairs = {(r.word, r.near) for r in spelling.near_words(words).collect()}
    assert pairs == {("abcde", "abcd"), ("abcd", "abcde"), ("abcde", "abxde"), ("abxde", "abcde")}


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Ärger ärger ARGER\nnaïve-naïve x1y", "clash", "clash"), (1, "arger", None, None), (2, None, None, None), (3, "", "", "")]
    counts = spelling.word_counts(spark.createDataFrame(rows, DOCUMENTS).repartition(2))
    assert dict(counts.collect()) == {"Ärger": 1, "ärger": 1, "arger": 2, "naïve": 2, "x": 1, "y": 1}


def test_empty_table(spark, no_documents):
    assert spelling.spelling_variants(spelling.word_counts(no_documents)).collect() == []
