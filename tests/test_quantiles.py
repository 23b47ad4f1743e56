"""Grouped exact quantiles, counts and means equal a brute-force computation per group."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from carelens.operators.stats import exact_quantiles

QUANTILES = {"q10": 0.1, "median": 0.5, "q90": 0.9, "top": 1.0}


def _brute_force(rows):
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[(a, b)].append(v)
    expected = {}
    for key, values in groups.items():
        values.sort()
        n = len(values)
        picks = {}
        for name, q in QUANTILES.items():
            # smallest value with at least q of the group's values at or below it
            picks[name] = next(v for i, v in enumerate(values, start=1) if i >= q * n)
        expected[key] = (picks, n, sum(values) / n)
    return expected


def test_grouped_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        a = rng.choice(["x", "y", None])
        b = rng.choice([1, 2, None])
        v = rng.choice([None, rng.randint(-5, 40)])
        rows.append((a, b, v))
    # one hot group holding most rows, with many repeats of one value
    rows += [("hot", 0, 3)] * 4000 + [("hot", 0, rng.randint(0, 9)) for _ in range(2000)]
    # a group whose values are all null is left out, as nulls are ignored
    rows += [("empty", 9, None)] * 5
    df = spark.createDataFrame(rows, "a string, b int, v int")

    got = exact_quantiles(df, ["a", "b"], "v", QUANTILES, count="n", mean="mean").collect()
    expected = _brute_force(rows)

    assert len(got) == len(expected)
    for row in got:
        picks, n, mean = expected[(row["a"], row["b"])]
        assert {name: row[name] for name in QUANTILES} == picks
        assert row["n"] == n
        assert math.isclose(row["mean"], mean, rel_tol=1e-12)


def test_single_key_matches_a_list_of_one_key(spark):
    df = spark.createDataFrame([("p", 1), ("p", 5), ("p", 5), ("q", 2), (None, 4)], "g string, v int")
    one = exact_quantiles(df, "g", "v", {"median": 0.5}).collect()
    listed = exact_quantiles(df, ["g"], "v", {"median": 0.5}).collect()
    assert sorted(one, key=str) == sorted(listed, key=str)
    assert {r["g"]: r["median"] for r in one} == {"p": 5, "q": 2, None: 4}
