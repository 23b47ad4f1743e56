"""Keyed tables keep every row whenever an update stops, and write only what changes."""

from __future__ import annotations

import os

import pytest

from carelens.sources import sinks


def _rows(spark, path):
    return sorted(map(tuple, sinks.read_keyed_table(spark, path, ["k"]).collect()), key=str)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


def test_updates_replace_by_key_and_write_only_their_rows(spark, scratch):
    path = f"{scratch}/table"
    assert sinks.read_keyed_table(spark, path, ["k"]) is None
    sinks.upsert_by_key(_frame(spark, [(i, "old") for i in range(100)] + [(None, "old")]), path, ["k"])
    sinks.upsert_by_key(_frame(spark, [(5, "new"), (5, "newer"), (None, "new"), (200, "new")]), path, ["k"])
    expected = [(i, "old") for i in range(100) if i != 5] + [(5, "new"), (5, "newer"), (None, "new"), (200, "new")]
    assert _rows(spark, path) == sorted(expected, key=str)
    assert spark.read.parquet(f"{path}/step-2").count() == 4


def test_an_unfinished_update_changes_nothing(spark, scratch):
    path = f"{scratch}/table"
    sinks.upsert_by_key(_frame(spark, [(i, "old") for i in range(50)]), path, ["k"])
    before = _rows(spark, path)
    # What a stop during the write leaves: files without the mark of success.
    _frame(spark, [(1, "lost")]).write.parquet(f"{path}/step-2")
    os.rename(f"{path}/step-2/_SUCCESS", f"{path}/step-2/_unfinished")
    assert _rows(spark, path) == before
    sinks.upsert_by_key(_frame(spark, [(2, "new")]), path, ["k"])
    assert _rows(spark, path) == sorted([(i, "new" if i == 2 else "old") for i in range(50)], key=str)


def test_a_failed_read_is_not_an_empty_table(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    sinks.upsert_by_key(_frame(spark, [(1, "old")]), path, ["k"])

    def broken(*_):
        raise OSError("store out of reach")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "file_system", broken)
        with pytest.raises(OSError):
            sinks.upsert_by_key(_frame(spark, [(2, "new")]), path, ["k"])
    assert _rows(spark, path) == [(1, "old")]


def test_many_updates_are_compacted(spark, scratch):
    path = f"{scratch}/table"
    for n in range(sinks.COMPACT_AFTER + 2):
        sinks.upsert_by_key(_frame(spark, [(n % 5, str(n)), (100 + n, "own")]), path, ["k"])
    last = {n % 5: str(n) for n in range(sinks.COMPACT_AFTER + 2)}
    expected = [*last.items(), *((100 + n, "own") for n in range(sinks.COMPACT_AFTER + 2))]
    assert _rows(spark, path) == sorted(expected, key=str)
    assert sorted(os.listdir(path)) == [f"base-{sinks.COMPACT_AFTER}", *(f"step-{sinks.COMPACT_AFTER + i}" for i in (1, 2))]


def test_a_rerun_leaves_no_rows_of_the_last_result(spark, scratch):
    table = _frame(spark, [(1, "a"), (2, "b")])
    sinks.write_and_reload(table, f"{scratch}/out", partition_by=["k"])
    assert sinks.write_and_reload(table.where("k = 1"), f"{scratch}/out", partition_by=["k"]).count() == 1
