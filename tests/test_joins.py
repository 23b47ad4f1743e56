"""The null-spreading left join gives the rows of a plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_left_join_spreading_nulls_equals_plain_left_join(spark):
    from carelens.operators.common import left_join_spreading_nulls

    left = spark.createDataFrame(
        [("a", "p1"), ("a", "p2"), (None, "p3"), (None, "p4"), (None, None), ("b", "p5"), ("z", "p6"),
         ("a", "p1")],
        "k string, pathway string")
    # repeated keys on the right multiply matches; a null right key must match nothing
    right = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("p3", 5)],
        "k string, v int")
    spread = left_join_spreading_nulls(left, right, "k", F.col("pathway")).select("k", "pathway", "v")
    plain = left.join(right, "k", "left").select("k", "pathway", "v")
    assert spread.count() == plain.count() == 11
    assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0
    # a spread value equal to a right key does not turn a null-key row into a match
    assert spread.where(F.col("k").isNull() & F.col("v").isNotNull()).count() == 0
