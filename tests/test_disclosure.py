"""Published counts give no small count away and withhold none needlessly. All counts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carelens.operators.disclosure import bridges, withhold_small_counts
from carelens.plans.release import publishable_completions
from carelens.plans.therapy import outcomes_and_predictors_with_flags


def follows(lines: list[tuple], withheld: list[int]) -> set[int]:
    """The withheld lines whose count the sums of rows and columns fix, by linear algebra."""
    sums = {}
    for i in withheld:
        level, row, column = lines[i]
        sign = {"cell": (1, 1), "row": (-1, 1), "column": (1, -1), "all": (-1, -1)}[level]
        for key, s in zip([("r", level in ("column", "all"), row), ("c", level in ("row", "all"), column)], sign):
            sums.setdefault(key, np.zeros(len(withheld)))[withheld.index(i)] += s
    if not sums:
        return set()
    _, sizes, directions = np.linalg.svd(np.array(list(sums.values())))
    free = directions[int((sizes > 1e-9).sum()):]
    return {i for n, i in enumerate(withheld) if np.abs(free[:, n]).sum() < 1e-9}


def check(table, cells: dict[tuple, int]) -> None:
    """Every published count is right, no small one follows, and each large withheld one is needed."""
    true = {}
    for (row, column), n in cells.items():
        for line in [("cell", row, column), ("row", row, None), ("column", None, column), ("all", None, None)]:
            true[line] = true.get(line, 0) + n
    found = {tuple(r)[:3]: r[3] for r in table.collect()}
    assert found.keys() == true.keys() and all(n in (None, true[line]) for line, n in found.items())
    lines = list(found)
    withheld = [i for i, line in enumerate(lines) if found[line] is None]
    small = {i for i, line in enumerate(lines) if true[line] < 5}
    assert small <= set(withheld) and not small & follows(lines, withheld)
    for large in set(withheld) - small:
        assert small & follows(lines, [i for i in withheld if i != large]), lines[large]


@pytest.mark.parametrize("seed", range(8))
def test_random_tables(spark, seed):
    rng = random.Random(seed)
    labels = [None, "a", "b", "total", "missing"][:rng.randint(1, 5)]
    cells = {(f"p{i}", label): rng.choice([1, 3, 4, 5, 9, 30, 31]) if rng.random() < 0.2 + seed / 10 else rng.randint(5, 60)
             for i in range(rng.randint(1, 9)) for label in labels if rng.random() < 0.7}
    rows = spark.createDataFrame([(*key, n) for key, n in cells.items()], "p string, c string, n long")
    check(withhold_small_counts(rows, "p", "c", "n"), cells)


def test_empty_table_stays_empty(spark):
    assert withhold_small_counts(spark.createDataFrame([], "p string, c string, n long"), "p", "c", "n").count() == 0


def test_bridges_are_the_links_on_no_cycle():
    assert bridges([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (4, 5), (6, 7)]) == {3, 6}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completions_as_published(spark, data_root, folder):
    features = outcomes_and_predictors_with_flags(spark, f"{data_root}/{folder}").toPandas()
    completed = features[features["CompletedTreatment_Flag"].eq(True) & features["OrgID_Provider"].notna()]
    counts = completed.groupby(["OrgID_Provider", "PresentingComplaint"], dropna=False)["PathwayID"].nunique()
    cells = {(provider, label if isinstance(label, str) else None): int(n) for (provider, label), n in counts.items()}
    table = publishable_completions(spark, f"{data_root}/{folder}")
    assert table.columns == ["level", "OrgID_Provider", "PresentingComplaint", "pathways"]
    check(table.replace({"provider": "row", "complaint": "column"}, subset="level"), cells)
