"""Rates of small units drawn towards the overall rate, as far as chance may explain their difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.common import safe_ratio


def shrunken_rates(counts: DataFrame, measure: str, cases: str, events: str) -> DataFrame:
    """Adds ``rate``, ``shrunken_rate`` and ``standard_error`` to a line per unit and non-null measure.

    Units' true rates are taken to follow a beta distribution around the overall
    rate. Its spread is the likeness of cases within a unit, estimated by
    comparing the variance between units with that within them. A unit without
    cases gets the overall rate. Where units differ no more than by chance, or
    there is only one, all get the overall rate, without an error of their own.

    The estimate needs only sums over the units, so one partial aggregation
    gives a line per measure, which is joined back.
    """
    n, k = F.col(cases).cast("double"), F.col(events).cast("double")
    sums = counts.where(n > 0).groupBy(measure).agg(
        F.count(F.lit(1)).alias("units"), F.sum(n).alias("all_n"), F.sum(k).alias("all_k"), F.sum(n * n).alias("squares"),
        F.sum(k * k / n).alias("between"), F.sum(k * (n - k) / n).alias("within"))
    apart = F.col("units") - 1
    between = safe_ratio(F.col("between") - F.col("all_k") * F.col("all_k") / F.col("all_n"), apart)
    within = safe_ratio(F.col("within"), F.col("all_n") - F.col("units"))
    size = safe_ratio(F.col("all_n") - F.col("squares") / F.col("all_n"), apart)
    likeness = safe_ratio(between - within, between + (size - 1) * within)
    overall = sums.select(measure, (F.col("all_k") / F.col("all_n")).alias("__overall"),
                          F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(likeness, F.lit(0.0)))).alias("__likeness"))

    rho, middle = F.col("__likeness"), F.col("__overall")
    own = F.coalesce(safe_ratio(n * rho, n * rho + 1 - rho), F.lit(0.0))
    shrunken = F.coalesce(own * F.col("rate"), F.lit(0.0)) + (1 - own) * middle
    return (counts.join(overall, measure).withColumn("rate", safe_ratio(k, n)).withColumn("shrunken_rate", shrunken)
            .withColumn("standard_error", F.sqrt(F.col("shrunken_rate") * (1 - F.col("shrunken_rate")) * rho / (1 + n * rho)))
            .drop("__overall", "__likeness"))
