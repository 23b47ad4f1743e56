"""Projected and explained changes of the workforce. All staff are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelens.operators import planning
from carelens.operators import workforce as W
from carelens.plans.workforce import workforce_projection
from carelens.sources.tables import read_table

EARLY, LATE = dt.date(2024, 3, 31), dt.date(2025, 3, 31)


def test_flows_repeat(spark):
    staff = {"nurse": (6.0, [("nurse", 4.0), ("doctor", 1.0)]), "doctor": (2.0, [("doctor", 2.0)])}
    rows = [(EARLY, name, None, wte) for name, (wte, _) in staff.items()]
    rows += [(LATE, now, before.upper() + " ", wte) for before, (_, moved) in staff.items() for now, wte in moved]
    rows += [(LATE, "Nurse", None, 3.0), (LATE, "porter", None, 1.0), (LATE, "nurse", "clerk", 0.5), (dt.date(2025, 6, 30), "nurse", None, 9.0)]
    flows = spark.createDataFrame(rows, f"{W.DATE} date, profession string, {planning.EARLIER} string, {W.WTE} double")
    now, rates, intake = planning.profession_flows(flows)
    assert {r.profession: r.wte for r in now.collect()} == {"nurse": 7.5, "doctor": 3.0, "porter": 1.0}
    ahead = {r.profession: (r.year_end, r.wte) for r in planning.project_year(now, rates, intake).collect()}
    year = dt.date(2026, 3, 31)
    assert ahead == {"nurse": (year, pytest.approx(7.5 * 4 / 6 + 3.5)), "doctor": (year, pytest.approx(7.5 / 6 + 3)), "porter": (year, 2.0)}


def test_a_year_from_the_previous_year_end_gives_the_latest(spark, data_root):
    snapshots = read_table(spark, f"{data_root}/sf0.01", "staff_snapshots")
    flows = W.flow_analytics(W.yearly_transitions(snapshots.where(F.month(W.DATE) == 3))).persist()
    now, rates, intake = planning.profession_flows(flows)
    before, *_ = planning.profession_flows(flows.where(F.col(W.DATE) < now.first().year_end))
    again = {r.profession: r.wte for r in planning.project_year(before, rates, intake).collect()}
    expected = {r.profession: r.wte for r in now.collect()}
    assert {name: again[name] for name in expected} == pytest.approx(expected)
    whole = workforce_projection(spark, f"{data_root}/sf0.01").toPandas()
    assert whole.groupby("profession").size().unique().tolist() == [6] and whole["wte"].ge(0).all()


def test_no_staff_gives_no_projection(spark):
    flows = spark.createDataFrame([], f"{W.DATE} date, profession string, {planning.EARLIER} string, {W.WTE} double")
    assert planning.project_year(*planning.profession_flows(flows)).collect() == []


def test_bridge_parts_add_up(spark):
    columns = "Fact_Unique_NHS_Identifier string, Time_Tm_End_Date date, Org_Ocs_Code string, profession string, Fact_Contracted_WTE decimal(9,5)"
    staff = [("joins", LATE, "A", "nurse", 1), ("leaves", EARLY, "A", "Nurse ", 1), ("moves", EARLY, "A", "nurse", 1), ("moves", LATE, None, "nurse", 1),
             ("stays", EARLY, "A", "nurse", 1), ("stays", LATE, "A", "nurse", None)]
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4])) for r in staff]
    found = {r.Org_Ocs_Code: r for r in planning.workforce_change_bridge(spark.createDataFrame(rows + rows[:2], columns)).collect()}
    parts = {unit: [float(row[name]) for name in planning.BRIDGE_PARTS] for unit, row in found.items()}
    assert parts == {"A": [3, 1, 0, 1, 1, -1, 1], None: [0, 0, 1, 0, 0, 0, 1]}
