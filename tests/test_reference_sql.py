"""Every job that has reference SQL returns the same rows as that SQL.

Run over the sf0.01 extracts and over the small extracts with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from carelens.plans import therapy, workforce, quality, outcomes, activity, journeys
from carelens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, run_reference

JOBS = {}
for module in (therapy, workforce, quality, outcomes, activity, journeys):
    for name in dir(module):
        obj = getattr(module, name)
        if callable(obj) and getattr(obj, "__module__", None) == module.__name__ and not name.startswith("_"):
            JOBS[name] = obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, rows = run_reference(data_dir, reference_sql(name))
    assert_same_rows(JOBS[name](spark, data_dir), cols, rows)
