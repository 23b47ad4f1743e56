"""Streaming jobs end equal to their batch counterparts.

The extracts are split into files delivered out of month order, one file per
micro-batch, with one file delivered twice; each stream runs in two sittings
on the same checkpoint, as after a stop and restart.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carelens.operators import workforce as W
from carelens.plans import therapy
from carelens.sources.tables import read_table
from carelens.streaming import therapy as ST
from carelens.streaming import workforce as SW


def _split(src: str, dest: str, column: str, groups: int) -> list[str]:
    """Write the table as ``groups`` files by a column's value, later values first."""
    table = pq.read_table(src)
    values = table.column(column)
    if str(values.type).startswith("date"):
        values = pc.year(values)
    values = pc.cast(values, pa.int64())
    ordered = sorted(set(values.to_pylist()), key=lambda v: (v is None, -(v or 0)))
    os.makedirs(dest)
    written = []
    for i in range(groups):
        chunk = ordered[i::groups]
        mask = pc.fill_null(pc.is_in(values, value_set=pa.array([v for v in chunk if v is not None], pa.int64())),
                            False)
        if None in chunk:
            mask = pc.or_(mask, pc.is_null(values))
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.filter(mask), path)
        written.append(path)
    return written


def _replay(first: str, dest: str) -> None:
    pq.write_table(pq.read_table(first), f"{dest}/part-999-replay.parquet")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def stream_inputs(tmp_path_factory, data_root):
    src = f"{data_root}/odd"
    root = tmp_path_factory.mktemp("streams")
    parts = {}
    for name, column in (("care_contacts", "Unique_MonthID"), ("internet_therapy_logs", "Unique_MonthID"),
                         ("referral_records", "Unique_MonthID"), ("staff_snapshots", "Time_Tm_End_Date")):
        dest = f"{root}/{name}"
        parts[name] = _split(f"{src}/{name}.parquet", dest, column, 4)
    return src, str(root), parts


def _two_sittings(stage_dir, parts, run):
    """Run with the first half of the files, then with the rest plus a replayed file."""
    live = f"{stage_dir}_live"
    os.makedirs(live, exist_ok=True)
    half = len(parts) // 2
    for p in parts[:half]:
        os.link(p, f"{live}/{os.path.basename(p)}")
    run(live)
    for p in parts[half:]:
        os.link(p, f"{live}/{os.path.basename(p)}")
    _replay(parts[0], live)
    return run(live)


def test_contact_and_pathway_streams_equal_batch(spark, stream_inputs, tmp_path):
    src, root, parts = stream_inputs
    activities = read_table(spark, src, "care_activities")
    contacts_live, logs_live = f"{tmp_path}/c_live", f"{tmp_path}/l_live"
    os.makedirs(contacts_live)
    os.makedirs(logs_live)
    state_c, state_p = f"{tmp_path}/state_c", f"{tmp_path}/state_p"

    def run_all():
        c = ST.run_contact_intensity_stream(spark, contacts_live, logs_live, activities, state_c,
                                            max_files_per_trigger=1)
        p = ST.run_pathway_intensity_stream(spark, contacts_live, logs_live, activities, state_p,
                                            max_files_per_trigger=1)
        return c, p

    for name, live in (("care_contacts", contacts_live), ("internet_therapy_logs", logs_live)):
        for p in parts[name][:2]:
            os.link(p, f"{live}/{os.path.basename(p)}")
    run_all()
    for name, live in (("care_contacts", contacts_live), ("internet_therapy_logs", logs_live)):
        for p in parts[name][2:]:
            os.link(p, f"{live}/{os.path.basename(p)}")
        _replay(parts[name][0], live)
    c, p = run_all()
    model = therapy.TherapyModel(spark, src)
    _same(c, model.care_contact_intensities())
    _same(p, model.pathway_intensities())


def test_referral_outcomes_stream_equals_batch(spark, stream_inputs, tmp_path):
    src, root, parts = stream_inputs
    state = f"{tmp_path}/state"
    result = _two_sittings(f"{tmp_path}/referrals", parts["referral_records"],
                           lambda live: ST.run_referral_outcomes_stream(spark, live, state, max_files_per_trigger=1))
    _same(result, therapy.TherapyModel(spark, src).pathway_outcomes())


def test_workforce_series_stream_equals_batch(spark, stream_inputs, tmp_path):
    src, root, parts = stream_inputs
    state = f"{tmp_path}/state"
    result = _two_sittings(f"{tmp_path}/staff", parts["staff_snapshots"],
                           lambda live: SW.run_workforce_series_stream(spark, live, state, max_files_per_trigger=1))
    batch = W.workforce_time_series(W.flow_analytics(W.yearly_transitions(read_table(spark, src, "staff_snapshots"))))
    _same(result, batch)
