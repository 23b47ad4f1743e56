"""The research extract hides identities and small groups. All patients are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators.release import pseudonym, withhold_small_groups
from carelens.plans.release import GROUP, RELEASED, research_extract
from carelens.plans.therapy import outcomes_and_predictors_with_flags

SECRET = b"made up for the test"


def test_references_are_stable_keyed_and_kept_apart(spark):
    rows = spark.createDataFrame([("p1",), ("p1",), ("p2",), (None,), ("",)], "id string").coalesce(1)
    refs = lambda secret, kind: [r[0] for r in rows.select(pseudonym(F.col("id"), secret, kind)).collect()]
    first = refs(SECRET, "patient")
    assert first == refs(SECRET, "patient") and first[0] == first[1] and first[3] is None
    assert len({*first, *refs(SECRET, "pathway"), *refs(b"another", "patient")}) == 1 + 9
    with pytest.raises(ValueError):
        pseudonym(F.col("id"), b"", "patient")


def test_secret_is_in_no_plan(spark, capsys):
    rows = spark.createDataFrame([("p1",)], "id string").select(pseudonym(F.col("id"), SECRET, "patient"))
    rows.explain("extended")
    assert SECRET.decode() not in capsys.readouterr().out + rows._jdf.queryExecution().toString()


def test_groups_under_the_limit_are_withheld_whole(spark):
    rows = [(f"p{i}", None, 1) for i in range(5)] + [("p0", None, 1), (None, None, 1)] + [(f"p{i % 4}", "F", 1) for i in range(9)]
    kept = withhold_small_groups(spark.createDataFrame(rows, "person string, a string, b int"), ["a", "b"], "person")
    assert kept.count() == 7 and kept.where("a is not null").count() == 0


def test_extract_holds_every_row_of_the_large_groups(spark, odd):
    band = (F.floor(F.col("Age_ReferralRequest_ReceivedDate") / 10) * 10).cast("int").alias("age_band")
    features = outcomes_and_predictors_with_flags(spark, odd).select("Person_ID", band, *GROUP[1:], *RELEASED).toPandas()
    groups = features.groupby(GROUP, dropna=False)
    expected = features[groups["Person_ID"].transform("nunique") >= 5]
    extract = research_extract(spark, odd, SECRET)
    assert extract.columns == ["patient_ref", "pathway_ref", *GROUP, *RELEASED]
    found = extract.toPandas()
    count = lambda rows: rows[[*GROUP, *RELEASED]].astype(str).value_counts().to_dict()
    assert count(found) == count(expected) and 0 < len(found)
    assert found["patient_ref"].nunique() == expected["Person_ID"].nunique()
