"""The monthly refresh equals a full rebuild over the months received, and resumes after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators.features import FEATURE_COLUMNS
from carelens.plans import refresh
from carelens.plans.refresh import read_feature_table, refresh_feature_table
from carelens.plans.therapy import TherapyModel
from carelens.sources.tables import Extracts


def _inputs(spark, folder, through=None):
    ext = Extracts(spark, folder)
    frames = {"contacts": ext.care_contacts, "activities": ext.care_activities, "logs": ext.internet_therapy_logs,
              "referrals": ext.referral_records, "persons": ext.person_records}
    if through is not None:
        frames = {k: (v if k == "activities" else v.where(F.col("Unique_MonthID") <= through))
                  for k, v in frames.items()}
    return frames


def _rebuild(spark, inputs):
    return TherapyModel(spark, contacts=inputs["contacts"], activities=inputs["activities"], logs=inputs["logs"],
                        referrals=inputs["referrals"], persons=inputs["persons"]).outcomes_and_predictors()


def _same(a, b):
    a, b = a.select(*FEATURE_COLUMNS), b.select(*FEATURE_COLUMNS)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_month_equals_a_rebuild_and_a_stopped_run_resumes(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    inputs = _inputs(spark, folder)
    months = sorted(r[0] for r in inputs["contacts"].select("Unique_MonthID").distinct().collect())
    state = str(tmp_path / "state")
    refresh_feature_table(spark, _inputs(spark, folder, months[-6]), state)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # all folders are written, but the months aren't recorded
        patched.setattr(refresh, "record_months", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh_feature_table(spark, inputs, state)
    _same(read_feature_table(spark, state), _rebuild(spark, _inputs(spark, folder, months[-6])))
    refresh_feature_table(spark, inputs, state, through_month=months[-3])
    final = refresh_feature_table(spark, inputs, state)
    _same(final, _rebuild(spark, inputs))
    for month in (months[4], months[len(months) // 2], months[-6], months[-4], months[-3], months[-2]):
        _same(read_feature_table(spark, state, as_of=month), _rebuild(spark, _inputs(spark, folder, month)))


def test_referral_records_are_stored_without_regrouping(spark, data_root):
    inputs = _inputs(spark, f"{data_root}/sf0.001")
    intensities = TherapyModel(spark, f"{data_root}/sf0.001").care_contact_intensities()
    tables = refresh.month_tables(inputs["referrals"], inputs["persons"], inputs["contacts"], intensities)
    shuffled = [name for name, rows in tables.items() if "Exchange" in rows._jdf.queryExecution().executedPlan().toString()]
    assert sorted(shuffled) == ["appointment_steps", "contact_steps", "pathway_steps", "persons"]


def test_late_month_is_an_error(spark, data_root, tmp_path):
    inputs = _inputs(spark, f"{data_root}/sf0.001")
    last = inputs["contacts"].agg(F.max("Unique_MonthID")).first()[0]
    newest = {k: v if k == "activities" else v.where(F.col("Unique_MonthID") == last) for k, v in inputs.items()}
    refresh_feature_table(spark, newest, str(tmp_path / "state"))
    with pytest.raises(ValueError, match="arrived after"):
        refresh_feature_table(spark, inputs, str(tmp_path / "state"))
