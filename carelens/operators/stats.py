"""Exact quantiles per group without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str | list[str], value: str, quantiles: dict[str, float],
                    count: str | None = None, mean: str | None = None) -> DataFrame:
    """The smallest value ``v`` per group with at least ``q`` of the group's rows at or below ``v``.

    The rows are first reduced to a histogram of (group, value, count) with a
    partial aggregation; the cumulative counts are then taken over each
    group's distinct values only, so a group with very many rows costs no
    more than its number of distinct values. Nulls are ignored. With
    ``count`` and ``mean`` the group's number of non-null values and their
    mean come from the same histogram, so the input is read only once.
    ``group`` is one column name or a list of them; null group keys form
    groups of their own.
    """
    keys = [group] if isinstance(group, str) else list(group)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    ordered = Window.partitionBy(*keys).orderBy(value)
    cum = (hist.withColumn("__cum", F.sum("__n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("__total", F.sum("__n").over(Window.partitionBy(*keys))))
    picks = [F.min(F.when(F.col("__cum") >= F.col("__total") * F.lit(q), F.col(value))).alias(name)
             for name, q in quantiles.items()]
    if count:
        picks.append(F.max("__total").alias(count))
    if mean:
        picks.append((F.sum(F.col(value) * F.col("__n")) / F.max("__total")).cast("double").alias(mean))
    return cum.groupBy(*keys).agg(*picks)
