"""Making patient-level results fit for release: keyed pseudonyms and withheld small groups."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.common import join_null_safe


def pseudonym(identifier: Column, secret: bytes, kind: str) -> Column:
    """A reference that stands for an identifier: equal for equal ones, null for null.

    It is a keyed hash (HMAC-SHA-256), so nobody can compute or check it without
    the secret. ``kind`` keeps equal identifiers of different things apart. The
    secret travels inside the function and not in the plan, where a literal would
    show up in explain output, logs and the history of runs.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    @F.pandas_udf("string")
    def reference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keyed = hmac.new(secret, f"{kind}:".encode(), hashlib.sha256)

        def of(value: str | None) -> str | None:
            if value is None:
                return None
            digest = keyed.copy()
            digest.update(value.encode())
            return digest.hexdigest()[:40]

        for values in batches:
            yield values.map(of).astype(object)

    return reference(identifier)


def withhold_small_groups(rows: DataFrame, group: list[str], person: str, least: int = 5) -> DataFrame:
    """Rows whose group, null being a value like any other, has at least ``least`` distinct non-null persons."""
    large = rows.groupBy(*group).agg(F.count_distinct(person).alias("__persons")).where(F.col("__persons") >= least)
    return join_null_safe(rows, large, group, "inner").drop("__persons")
