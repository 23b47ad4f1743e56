"""A pathway recorded under several patient identifiers waits once. The rows are made up for the test."""

from __future__ import annotations

from datetime import date

from carelens.plans.outcomes import provider_waits


def test_pathway_counts_once_with_its_smallest_wait(spark):
    pathways = spark.createDataFrame(
        [("p1", "a", date(2024, 3, 20)), (None, "a", date(2024, 2, 10)), ("p2", "b", date(2024, 2, 5))],
        "Person_ID string, PathwayID string, first_contact date")
    baselines = spark.createDataFrame(
        [("a", date(2024, 2, 1), "X"), ("a", date(2024, 3, 1), "X"), ("a", date(2024, 3, 1), "Y"), ("b", date(2024, 2, 1), None)],
        "PathwayID string, RecordStartDate date, OrgID_Provider string")
    referrals = spark.createDataFrame([("a", date(2024, 2, 1)), ("b", None)], "PathwayID string, ReferralRequestReceivedDate date")
    found = [tuple(r) for r in provider_waits(pathways, baselines, referrals).orderBy("OrgID_Provider").collect()]
    assert found == [("X", "a", 9), ("Y", "a", 9)]
