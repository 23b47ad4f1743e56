"""The provider summary classifies pathways once and counts each of a provider's pathways once."""

from __future__ import annotations

import re

from carelens.plans.outcomes import provider_outcome_summary


def test_pathways_are_classified_and_counted_once(spark, data_root):
    summary = provider_outcome_summary(spark, f"{data_root}/sf0.001")
    plan = summary._jdf.queryExecution().executedPlan().toString()
    # the classes are read from where they were written, not built again from the procedures
    assert "CodeProcAndProcStatus" not in plan
    # several distinct counts in one aggregation multiply its rows
    assert not re.search(r"\bExpand\b", plan)
