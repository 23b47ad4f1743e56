"""Shrunken rates come closer to the true ones than raw rates. All counts are simulated for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from carelens.operators.shrinkage import shrunken_rates

COUNTS = "unit int, measure string, cases long, events long"


def test_known_rates_are_recovered(spark):
    rng = np.random.default_rng(7)
    true = rng.beta(12, 18, 2000)
    cases = rng.integers(0, 60, 2000)
    events = rng.binomial(cases, true)
    rows = [(i, "differs", int(n), int(k)) for i, (n, k) in enumerate(zip(cases, events))]
    rows += [(i, "alike", int(n), int(k)) for i, (n, k) in enumerate(zip(cases, rng.binomial(cases, 0.4)))]
    found = shrunken_rates(spark.createDataFrame(rows, COUNTS), "measure", "cases", "events").toPandas()
    differs = found[found.measure == "differs"].sort_values("unit")
    seen = cases > 0
    error = lambda column: np.sqrt(np.mean((differs[column].to_numpy() - true)[seen] ** 2))
    assert error("shrunken_rate") < 0.65 * error("rate")
    within = np.abs(differs["shrunken_rate"].to_numpy() - true) < 1.96 * differs["standard_error"].to_numpy()
    assert 0.93 < within.mean() < 0.97
    alike = found[found.measure == "alike"]
    assert np.abs(alike["shrunken_rate"] - 0.4).max() < 0.05


def test_odd_counts(spark):
    rows = [(1, "one unit", 10, 3), (1, "no spread", 4, 4), (2, "no spread", 6, 6), (1, "apart", 5, 0), (2, "apart", 5, 5), (3, "apart", 0, 0)]
    found = shrunken_rates(spark.createDataFrame(rows, COUNTS), "measure", "cases", "events")
    rates = {(r.measure, r.unit): (r.rate, r.shrunken_rate) for r in found.collect()}
    assert rates == {("one unit", 1): (0.3, pytest.approx(0.3)), ("no spread", 1): (1, 1), ("no spread", 2): (1, 1),
                     ("apart", 1): (0, 0), ("apart", 2): (1, 1), ("apart", 3): (None, 0.5)}
    assert shrunken_rates(spark.createDataFrame([], COUNTS), "measure", "cases", "events").count() == 0
