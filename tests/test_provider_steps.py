"""A provider's appointments, sessions and patients count once each, from a single shuffle of the appointments."""

from __future__ import annotations

import re

from carelens.operators.providers import appointment_metrics, appointment_steps, contact_steps

COLUMNS = "OrgID_Provider string, Unique_CareContactID string, Person_ID string, Unique_MonthID int"
# an appointment of two patients, one without a patient, repeated rows, and a null provider
ROWS = [("A", "c1", "p1", 5), ("A", "c1", "p2", 4), ("A", "c1", "p1", 6), ("A", "c2", None, 5), ("A", "c2", None, 5),
        ("A", None, "p3", 6), (None, "c3", "p1", 4)]


def test_counts(spark):
    steps = appointment_steps(spark.createDataFrame(ROWS, COLUMNS)).collect()
    found = {(r.OrgID_Provider, r.Unique_MonthID): (r.months, r.appointments, r.patients, r.sessions) for r in steps}
    assert found == {("A", 4): (1, 1, 1, 1), ("A", 5): (1, 1, 1, 2), ("A", 6): (1, 0, 1, 0), (None, 4): (1, 1, 1, 1)}
    metrics = {r.OrgID_Provider: tuple(r)[1:] for r in appointment_metrics(spark.createDataFrame(ROWS, COLUMNS)).collect()}
    assert metrics == {"A": (3 / 3, 2 / 3 / 12), None: (1.0, None)}


def test_appointments_are_shuffled_once(spark):
    metrics = appointment_metrics(spark.createDataFrame(ROWS, COLUMNS))
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*Unique_CareContactID", plan)) == 1


def test_contacts_count_in_their_first_month_and_are_read_once(spark):
    # a contact seen in two months, one that becomes high later, ones without an id, an intensity or a provider, a null month
    rows = [("A", "c1", 0, 5), ("A", "c1", 0, 4), ("A", "c2", 0, 4), ("A", "c2", 1, 6), ("A", "c2", 1, 6), ("A", None, 1, 7),
            ("A", "c3", -1, 5), ("A", "c4", None, 5), (None, "c1", 1, 4), ("A", "c5", 1, None)]
    steps = contact_steps(spark.createDataFrame(rows, "OrgID_Provider string, Unique_CareContactID string, intensity int, Unique_MonthID int"))
    found = {(r.OrgID_Provider, r.Unique_MonthID): (r.intensity_months, r.high_contacts, r.low_contacts) for r in steps.collect()}
    assert found == {("A", 4): (1, 0, 2), ("A", 5): (1, 0, 0), ("A", 6): (1, 1, 0), ("A", 7): (1, 0, 0), (None, 4): (1, 1, 0),
                     ("A", None): (0, 1, 0)}
    plan = steps._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1
