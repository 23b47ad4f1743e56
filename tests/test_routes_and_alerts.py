"""Frequent sequences, shift alerts and referral history against plain recomputations. All rows are made up, or the small extracts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from carelens.operators.alerts import monthly_evidence, shift_alerts
from carelens.operators.sequences import count_followers, frequent_sequences
from carelens.plans import history
from carelens.plans.journeys import case_mix_adjusted_recovery, frequent_care_sequences, pathway_timeline, recovery_shift_alerts
from carelens.sources.tables import read_table


def _contained(events) -> set[tuple[str, ...]]:
    return {part for size in range(1, len(events) + 1) for part in combinations(events, size)}


def test_sequences_equal_an_enumeration(spark):
    rng = random.Random(2)
    lists = [[rng.choice("abc") for _ in range(rng.randint(1, 7))] for _ in range(60)]
    frame = spark.createDataFrame([(x,) for x in lists], "events array<string>")
    counts = Counter(part for events in lists for part in _contained(events))
    found = frequent_sequences(frame, 0.05)
    assert {tuple(r.events): r.pathways for r in found.collect()} == {s: n for s, n in counts.items() if n >= 3}
    some = frame.where(F.size("events") > 4)
    fewer = Counter(part for events in lists if len(events) > 4 for part in _contained(events))
    assert {tuple(r.events): r.followers for r in count_followers(some, found).collect()} == {
        s: n for s, n in fewer.items() if counts[s] >= 3}


def test_care_sequences_of_the_extracts(spark, odd):
    events, well = defaultdict(list), set()
    for row in pathway_timeline(spark, odd).orderBy("event_number").collect():
        events[row.PathwayID].append(row.event)
    for row in read_table(spark, odd, "referral_records").where("Unique_MonthID < 1492 and Recovery_Flag").collect():
        well.add(row.PathwayID)
    counts, recovered = Counter(), Counter()
    for pathway, names in events.items():
        parts = _contained(names)
        counts.update(parts)
        recovered.update(parts if pathway in well else ())
    expected = {(" > ".join(s), len(s), n, recovered[s]) for s, n in counts.items() if n / len(events) >= 0.05}
    found = frequent_care_sequences(spark, odd).collect()
    assert {(r.sequence, r.events, r.pathways, r.recovered) for r in found} == expected and len(found) == len(expected)


def test_score_resets_after_an_alert(spark):
    evidence = [1.0, -2.0, 2.0, 1.5, 0.5, 3.0, -1.0]
    rows = [("A", month, value) for month, value in enumerate(evidence)] + [("B", 3, -1.0)]
    months = spark.createDataFrame(rows, "OrgID_Provider string, Unique_MonthID int, evidence double").repartition(3)
    found = shift_alerts(months).orderBy("OrgID_Provider", "Unique_MonthID").collect()
    assert [r.score for r in found] == [1, 0, 2, 3.5, 0.5, 3.5, 0, 0]
    assert [r.alert for r in found] == [False, False, False, True, False, True, False, False]


def test_evidence_is_the_log_likelihood_ratio(spark):
    rows = spark.createDataFrame([("A", 1, 3, 1, 0.5), ("A", 1, 2, 0, 0.0)], "OrgID_Provider string, Unique_MonthID int, n long, r long, p double")
    found = monthly_evidence(rows).first()
    assert (found.cases, found.recovered, found.expected) == (5, 1, 1.5)
    assert found.evidence == pytest.approx(-3 * math.log(0.75) + math.log(0.5))


def test_alerts_cover_the_cases_of_the_case_mix_report(spark, odd):
    totals = recovery_shift_alerts(spark, odd).groupBy("OrgID_Provider").agg(*[F.sum(c).alias(c) for c in ("cases", "recovered", "expected")])
    report = {r.OrgID_Provider: r for r in case_mix_adjusted_recovery(spark, odd).collect()}
    found = totals.collect()
    assert len(found) == len(report)
    for row in found:
        other = report[row.OrgID_Provider]
        assert (row.cases, row.recovered, pytest.approx(row.expected)) == (other.cases, other.recovered, other.expected)


def _versions(rows) -> set[tuple]:
    """Versions by a plain walk over each pathway's months."""
    low = lambda status: tuple((v is not None, v if v is not None else 0) for v in status)
    months = defaultdict(list)
    for row in rows:
        months[row.PathwayID, row.Unique_MonthID].append(tuple(row[c] for c in history.STATUS))
    versions = set()
    for pathway, keys in groupby(sorted(months), key=lambda k: k[0]):
        changes = []
        for key in keys:
            status = max(months[key], key=low)
            if not changes or changes[-1][1] != status:
                changes.append((key[1], status))
        ends = [start - 1 for start, _ in changes[1:]] + [None]
        versions |= {(pathway, start, end, *status) for (start, status), end in zip(changes, ends)}
    return versions


def test_history_equals_a_walk_and_resumes(spark, odd, scratch, monkeypatch):
    referrals = read_table(spark, odd, "referral_records")
    months = sorted(r[0] for r in referrals.select("Unique_MonthID").distinct().collect())
    history.apply_submissions(referrals, scratch, through_month=months[len(months) // 2])
    with monkeypatch.context() as patched:
        patched.setattr(history, "record_months", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.apply_submissions(referrals, scratch)
    found = history.referral_history(spark, odd, scratch)
    rows = referrals.collect()
    assert {tuple(r) for r in found.collect()} == _versions(rows) and found.count() == len(_versions(rows))
    month = months[-5]
    latest = {v[0]: v[3:] for v in _versions([r for r in rows if r.Unique_MonthID <= month]) if v[2] is None}
    assert {r.PathwayID: tuple(r)[3:] for r in history.statuses_as_of(found, month).collect()} == latest
