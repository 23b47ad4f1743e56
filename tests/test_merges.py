"""Merged current-state tables: exact results, and unchanged by re-applying input."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelens.plans import merges
from carelens.plans.publish import publish_analysis_views
from carelens.sources.tables import read_table


def test_referral_current_state_is_latest_month_and_idempotent(spark, odd, tmp_path):
    state = str(tmp_path / "state")
    result = merges.referral_current_state(spark, odd, state_path=state).persist()
    referrals = read_table(spark, odd, "referral_records")
    expected = referrals.groupBy("PathwayID").agg(F.max("Unique_MonthID").alias("Unique_MonthID"),
                                                  F.count(F.lit(1)).alias("submissions"))
    assert result.select("PathwayID", "Unique_MonthID", "submissions").exceptAll(expected).count() == 0
    assert result.count() == expected.count()
    # the carried columns come from a row of the latest month
    latest = referrals.join(expected.select("PathwayID", "Unique_MonthID"), ["PathwayID", "Unique_MonthID"])
    assert result.select(*merges.REFERRAL_STATE_COLUMNS[:2], *merges.REFERRAL_STATE_COLUMNS[3:]).exceptAll(
        latest.select(*merges.REFERRAL_STATE_COLUMNS[:2], *merges.REFERRAL_STATE_COLUMNS[3:])).count() == 0
    # re-applying every month, as after a lost progress record, changes nothing
    again = merges.apply_referral_months(spark, referrals, state + "_again", months_per_step=5)
    assert again.exceptAll(result).count() == 0
    replayed = merges.apply_referral_months(spark, referrals, state + "_again", months_per_step=5)
    assert replayed.exceptAll(result).count() == 0 and replayed.count() == result.count()


def test_referral_months_resume_after_a_stop(spark, odd, tmp_path):
    referrals = read_table(spark, odd, "referral_records")
    state = str(tmp_path / "resume")
    months = sorted(r[0] for r in referrals.select("Unique_MonthID").distinct().collect())
    cut = months[len(months) // 2]
    merges.apply_referral_months(spark, referrals.where(F.col("Unique_MonthID") <= cut), state, months_per_step=7)
    resumed = merges.apply_referral_months(spark, referrals, state, months_per_step=7)
    whole = merges.apply_referral_months(spark, referrals, str(tmp_path / "whole"), months_per_step=100)
    assert resumed.exceptAll(whole).count() == 0 and whole.exceptAll(resumed).count() == 0


COLUMNS = ("PathwayID string, Unique_MonthID int, Person_ID string, OrgID_Provider string, UsePathway_Flag boolean, "
           "Recovery_Flag boolean, PHQ9_LastScore int, GAD_LastScore int")


def _referral(pathway, month, score):
    return (pathway, month, "p", None, None, True, score, None)


def _state(table):
    return sorted(((r.PathwayID, r.Unique_MonthID, r.submissions, r.PHQ9_LastScore) for r in table.collect()), key=str)


def test_a_backlog_of_months_is_reduced_once(spark, tmp_path, monkeypatch):
    rows = [_referral("a", 1, 9), _referral("a", 1, 9), _referral("a", 3, 5), _referral("b", 2, 7), _referral("b", None, 1),
            _referral(None, 1, 4), _referral(None, 3, 6)]
    reduced = []
    plain = merges._latest_by_pathway_month
    monkeypatch.setattr(merges, "_latest_by_pathway_month", lambda frame: reduced.append(1) or plain(frame))
    table = merges.apply_referral_months(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path / "state"))
    # a row without a month is left out; rows without a pathway aren't added up over months
    assert _state(table) == sorted([("a", 3, 3, 5), ("b", 2, 1, 7), (None, 3, 1, 6)], key=str)
    assert len(reduced) == 1
    # each month is still an update of its own
    assert [spark.read.parquet(f"{tmp_path}/state/table/step-{n}").count() for n in (1, 2, 3)] == [2, 1, 2]


def test_a_month_written_but_not_recorded_counts_once(spark, tmp_path, monkeypatch):
    referrals = spark.createDataFrame([_referral("a", m, m) for m in (1, 2, 2, 3)] + [_referral("b", 2, 8)], COLUMNS)
    state, record = str(tmp_path / "state"), merges.record_months

    def stop_at_the_second(spark, months, path):
        if months == [2]:
            raise KeyboardInterrupt
        record(spark, months, path)

    with monkeypatch.context() as patched:
        patched.setattr(merges, "record_months", stop_at_the_second)
        with pytest.raises(KeyboardInterrupt):
            merges.apply_referral_months(spark, referrals, state)
    assert _state(merges.apply_referral_months(spark, referrals, state)) == [("a", 3, 4, 3), ("b", 2, 1, 8)]
    late = spark.createDataFrame([_referral("a", 0, 0), _referral("c", 0, 1)], COLUMNS)
    assert _state(merges.apply_referral_months(spark, late, state)) == [("a", 3, 4, 3), ("b", 2, 1, 8), ("c", 0, 1, 1)]


def test_contact_submission_merge(spark, odd, tmp_path):
    state = str(tmp_path / "contacts")
    first = merges.contact_submission_merge(spark, odd, state_path=state).persist()
    contacts = read_table(spark, odd, "care_contacts")
    expected = contacts.groupBy("Unique_CareContactID").agg(
        F.max("Unique_MonthID").alias("latest_month"), F.count(F.lit(1)).alias("submissions"))
    assert first.count() == expected.count()
    assert first.select("Unique_CareContactID", "latest_month", "submissions").exceptAll(expected).count() == 0
    versions = contacts.distinct().groupBy("Unique_CareContactID").agg(F.count(F.lit(1)).alias("versions"))
    assert first.select("Unique_CareContactID", "versions").exceptAll(versions).count() == 0
    second = merges.contact_submission_merge(spark, odd, state_path=state)
    assert second.exceptAll(first).count() == 0 and second.count() == first.count()


def test_publish_analysis_views_twice(spark, odd, tmp_path):
    counts = publish_analysis_views(spark, odd, str(tmp_path / "v1"))
    again = {r["view_name"]: r["rows"] for r in publish_analysis_views(spark, odd, str(tmp_path / "v2")).collect()}
    first = {r["view_name"]: r["rows"] for r in counts.collect()}
    assert first == again and len(first) == 8
    assert spark.table("pathways").count() == first["pathways"]
    assert spark.table("flow_analytics").count() == first["flow_analytics"]
