"""Class rules, flow measures and row orders against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelens.operators import workforce as W
from carelens.operators.pathways import therapy_intensity_class
from carelens.operators.referrals import last_scores
from carelens.sources.schemas import REFERRAL_RECORDS

JAN, FEB = dt.date(2023, 1, 10), dt.date(2023, 2, 10)


@pytest.mark.parametrize("high, low, contacts, first_high, first_low, expected", [
    (2, 1, 3, FEB, JAN, "high"),
    (2, 2, 4, JAN, FEB, "high"),
    (2, 2, 4, JAN, JAN, "high"),
    (1, 2, 3, JAN, FEB, "low"),
    (2, 2, 4, FEB, JAN, "stepped"),
    (0, 1, 1, None, JAN, "did not start treatment"),
    (1, 1, 5, JAN, FEB, "did not start treatment"),
    (2, 2, 4, None, JAN, "unassigned"),
])
def test_class_rules(spark, high, low, contacts, first_high, first_low, expected):
    row = spark.createDataFrame(
        [(high, low, contacts, first_high, first_low)],
        "high_intensity_contacts long, low_intensity_contacts long, contacts long, "
        "high_intensity_first_date date, low_intensity_first_date date")
    assert row.select(therapy_intensity_class()).first()[0] == expected


def test_tied_last_scores_give_one_row(spark):
    def record(month, score):
        values = {"PathwayID": "p", "Unique_MonthID": month, "UsePathway_Flag": True, "PHQ9_LastScore": score}
        return tuple(values.get(name) for name in REFERRAL_RECORDS.fieldNames())

    rows = last_scores(spark.createDataFrame([record(2, 5), record(2, 9), record(1, 20)], REFERRAL_RECORDS)).collect()
    assert [r.PHQ9_LastScore for r in rows] == [9]


# profession before, now, after; occupation before, after; age; newly qualified; recruited abroad
FLOWS = [
    ((None, "Nurse", "Nurse", None, "N1", 30, False, False), {"joiner", "joiner_WLM", "stayer"}),
    ((None, "Nurse", None, None, None, 54, True, True), {"joiner", "joiner_NQ", "leaver", "leaverUnder55"}),
    (("Nurse", "Nurse", None, "N1", None, 55, False, True), {"joiner_IR", "remainer", "leaver", "leaver55andOver"}),
    (("Porter", "Nurse", "Midwife", "P1", "M1", 40, False, False), {"churn_joiner", "churn_leaver"}),
    (("Porter", "Nurse", "nurse", "P1", "N1", 40, None, False), {"churn_leaver"}),
    (("Nurse", "Nurse", None, "N1", None, None, False, False), {"remainer", "leaver"}),
]


@pytest.mark.parametrize("post, expected", FLOWS)
def test_flow_measures(spark, post, expected):
    before, now, after, occ_before, occ_after, age, qualified, recruited = post
    values = {
        "Fact_Unique_NHS_Identifier": "s", "Time_Tm_End_Date": dt.date(2023, 3, 31), "Fact_Contracted_WTE": Decimal("0.5"),
        "profession": now, "profession_From_Yearly_Working": before, "profession_To_Yearly_Working": after,
        "Occ_Occupation_Code_From_Yearly_Working": occ_before, "Occ_Occupation_Code_To_Yearly_Working": occ_after,
        "Derived_Age_In_Years": age, "newly_qualified_check": qualified, "international_recruit_check": recruited}
    types = {"Time_Tm_End_Date": "date", "Fact_Contracted_WTE": "decimal(9,5)", "Derived_Age_In_Years": "int",
             "newly_qualified_check": "boolean", "international_recruit_check": "boolean"}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in W.TRANSITION_COLUMNS)
    row = W.flow_analytics(spark.createDataFrame([tuple(map(values.get, W.TRANSITION_COLUMNS))], schema)).first()
    assert {name: row[name] for name in W.MEASURES} == {
        name: Decimal("0.5") if name in expected else Decimal(0) for name in W.MEASURES}


def test_reports_are_sorted(spark, sf001):
    from carelens.plans import workforce

    dates = [r.time_tm_end_date for r in workforce.joiner_reconciliation(spark, sf001).collect()]
    assert len(dates) > 1 and dates == sorted(dates, reverse=True)
    rows = workforce.workforce_time_series(spark, sf001).collect()
    keys = [(r.profession is not None, r.profession or "", -r[W.DATE].toordinal()) for r in rows]
    assert len(keys) > 1 and keys == sorted(keys)
