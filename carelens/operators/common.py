"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on every key where null equals null, as grouping treats nulls."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys that may be null, matching null to null, keeping the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left equi-join on ``key`` in which a null key matches nothing.

    Hash partitioning would send every null-key row to the same join
    partition. Here the left side joins on the key, or on ``spread`` where the
    key is null, together with a flag that is true only for those rows; the
    right side always carries false, so they still find no partner but are
    spread over the partitions by ``spread``. The left side is read once.
    """
    join_key, null_key = "__join_key", "__null_key"
    spread_left = (left.withColumn(join_key, F.coalesce(F.col(key).cast("string"), spread.cast("string")))
                   .withColumn(null_key, F.col(key).isNull()))
    keyed_right = (right.where(F.col(key).isNotNull())
                   .withColumn(join_key, F.col(key).cast("string"))
                   .withColumn(null_key, F.lit(False))
                   .drop(key))
    return spread_left.join(keyed_right, [join_key, null_key], "left").drop(join_key, null_key)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """True division as a double; null when either side is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def distinct_rows_with_counts(df: DataFrame, count_name: str = "__copies") -> DataFrame:
    """Collapse exact repeated rows, keeping how often each occurred.

    Grouping on every column treats nulls as equal, and the partial aggregation
    collapses copies on the map side, so a heavily repeated row never reaches
    one task in full.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
