"""The secret scan, the line rules and the quality model."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import line_rules, quality_model, secret_scan

#: Made up for the tests: what credentials look like, whole and broken.
PARTS = ["password", "PassWord", "token", "secret", "api_key", "ſecret", "İ", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4E5",
         "deadbeef", "0123456789abcdef", "4111 1111 1111 1111", "é", "\n", "xyz"]
FORMS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def test_prefilter_misses_no_secret():
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        expected = [
            (match.start(), order, kind, match.end())
            for order, (kind, (pattern, group, least)) in enumerate(FORMS.items())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= least
        ]
        found = [span for span in secret_scan.find_secrets(text) if span[0] in FORMS]
        assert found == [(kind, start, end) for start, _, kind, end in sorted(expected)], text


def test_checksums_decide():
    body = "abcDEF0123456789abcDEF01234567"  # made up for the test
    good, bad = f"ghp_{body}{secret_scan.token_checksum(body)}", f"ghp_{body}000000"
    assert [s[0] for s in secret_scan.find_secrets(f"x {good} y")] == ["checked"]
    assert secret_scan.find_secrets(f"x {bad} y") == []
    kinds = {kind for kind, _, _ in secret_scan.find_secrets("4111 1111 1111 1111 and 4111 1111 1111 1112")}
    assert kinds == {"card"}
    assert secret_scan.mask_secrets(f"a {good} b 4111 1111 1111 1111") == "a [removed] b [removed]"


def test_secret_columns_take_odd_rows(odd_documents, odd_rows, no_documents):
    for documents, count in ((odd_documents, len(odd_rows)), (no_documents, 0)):
        rows = documents.select(
            "text", secret_scan.secret_spans(F.col("text")).alias("s"), secret_scan.masked_text(F.col("text")).alias("m")
        ).collect()
        assert len(rows) == count
        assert all(row.s == [] and row.m == row.text for row in rows)


def test_repeated_windows_against_a_plain_count():
    draw = random.Random(2)
    for _ in range(500):
        words = draw.choices("abc", k=draw.randint(0, 20))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_rules.repeated_window_words(words) == len(inside)


def test_line_rules_clean_and_reject(odd_documents, odd_rows):
    prose = " ".join(f"Sentence{i} says{i} something{i} of its{i} own." for i in range(20))
    *_, failed, kept, share, clean = line_rules.judge(f"Home | About | Contact\n{prose}\nAll rights reserved.\n{prose}")
    assert clean == prose and not kept  # the second copy of the line is more than half of the text
    assert line_rules.judge(f"{prose}\nAll rights reserved.")[5:7] == (False, True)
    symbols = " ".join(f"word{i}###" for i in range(100))
    assert line_rules.judge(symbols)[5:7] == (False, False)
    report = odd_documents.select("doc_id", line_rules.quality_report(F.col("text")).alias("r")).select("doc_id", "r.*")
    rows = report.collect()
    assert len(rows) == len(odd_rows) and not any(row.kept for row in rows)
    assert {row.n_words for row in rows if row.doc_id in (1, 2, 3)} == {0}


def test_quality_model_tells_held_out_texts_apart(spark):
    draw = random.Random(4)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(60)]
        return " ".join(words) + "." if good else " ".join(word.upper() + "!!" for word in words)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(table.drop("quality"), table.where("doc_id < 400").select("doc_id", "quality"))
    scored = table.where("doc_id >= 400").select("quality", quality_model.quality_score(F.col("text"), model).alias("s"))
    assert all((row.s >= 0.3) == (row.quality == 1) for row in scored.collect())


def test_quality_model_without_labels(odd_documents, odd_rows):
    labels = odd_documents.selectExpr("doc_id", "1 as quality").where("false")
    model = quality_model.train(odd_documents, labels)
    scores = odd_documents.select(quality_model.quality_score(F.col("text"), model).alias("s")).collect()
    assert [row.s for row in scores] == [0.5] * len(odd_rows)


def test_risk_and_gradient_equal_a_plain_computation():
    draw = np.random.default_rng(8)
    positives, unlabelled = draw.normal(1, 1, (20, 3)), draw.normal(0, 1, (50, 3))
    signs = set()
    for prior, bias in ((0.3, 0.2), (0.9, -3.0)):
        weights = np.append(draw.normal(size=3), bias)

        def risks(w):
            loss = lambda rows, label: sum(math.log1p(math.exp(-label * (row @ w[:-1] + w[-1]))) for row in rows) / len(rows)
            return prior * loss(positives, 1), loss(unlabelled, -1) - prior * loss(positives, -1)

        def target(w):
            positive, negative = risks(w)
            return positive + negative if negative >= 0 else -negative

        *found, gradient = quality_model.unbiased_risk(weights, positives, unlabelled, prior)
        assert found == pytest.approx(risks(weights))
        signs.add(found[1] >= 0)
        steps = np.eye(4) * 1e-6
        assert gradient == pytest.approx([(target(weights + s) - target(weights - s)) / 2e-6 for s in steps], abs=1e-6)
    assert signs == {True, False}


def test_moments_cover_all_documents(odd_documents, odd_rows):
    features = np.array([quality_model.text_features(row[1] or "") for row in odd_rows], dtype=float)
    mean, deviation = quality_model.feature_moments(odd_documents)
    np.testing.assert_allclose(mean, features.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(deviation, features.std(axis=0), atol=1e-6)
