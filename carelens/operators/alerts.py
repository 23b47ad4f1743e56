"""Sequential detection of providers whose patients recover less often than their severity lets expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROVIDER, MONTH = "OrgID_Provider", "Unique_MonthID"
#: An alert is raised when the evidence for halved odds of recovery comes to this log likelihood ratio.
ALERT_SCORE = 3.0


def monthly_evidence(cases: DataFrame) -> DataFrame:
    """Per provider and month, observed and expected recoveries and the evidence for halved odds of recovery.

    ``cases`` counts a provider's cases (``n``) and recoveries (``r``) of a month with
    one expected rate ``p``. The evidence is the log likelihood ratio against unchanged odds.
    """
    evidence = -F.col("n") * F.log1p(-F.col("p") / 2) + F.col("r") * F.log(F.lit(0.5))
    return cases.groupBy(PROVIDER, MONTH).agg(
        F.sum("n").alias("cases"), F.sum("r").alias("recovered"), F.sum(F.col("n") * F.col("p")).alias("expected"),
        F.sum(evidence).alias("evidence"))


def shift_alerts(months: DataFrame, limit: float = ALERT_SCORE) -> DataFrame:
    """Adds the running ``score`` and ``alert`` to each provider's months of evidence.

    The score sums the evidence up but never falls below zero, and starts anew after
    an alert, so it depends on all months before. A provider's months, a few
    hundred at most, are folded in order.
    """
    columns = [c for c in months.columns if c != PROVIDER]
    in_order = F.array_sort(F.collect_list(F.struct(MONTH, *[c for c in columns if c != MONTH])))
    start = F.struct(F.lit(0.0).alias("score"), F.array().cast("array<double>").alias("scores"))

    def step(so_far, month):
        score = F.greatest(F.when(so_far["score"] >= limit, 0.0).otherwise(so_far["score"]) + month["evidence"], F.lit(0.0))
        return F.struct(score.alias("score"), F.concat(so_far["scores"], F.array(score)).alias("scores"))

    folded = months.groupBy(PROVIDER).agg(in_order.alias("months")).select(
        PROVIDER, "months", F.aggregate("months", start, step)["scores"].alias("scores"))
    return (folded.select(PROVIDER, F.explode(F.arrays_zip("months", "scores")).alias("row"))
            .select(PROVIDER, "row.months.*", F.col("row.scores").alias("score"))
            .withColumn("alert", F.col("score") >= limit))
