"""Open pathways per provider, day by day, summed up by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.discharges import current_discharges

PATHWAY, PROVIDER = "PathwayID", "OrgID_Provider"


def open_spans(referrals: DataFrame, discharges: DataFrame) -> DataFrame:
    """(PathwayID, opened, closed): open from the first referral date to the day before ``closed``, if there is one.

    Pathways without an opening day, with an undated discharge or discharged
    before they open are left out.
    """
    opened = referrals.groupBy(PATHWAY).agg(F.min("ReferralRequestReceivedDate").alias("opened"))
    ended = current_discharges(discharges).select(PATHWAY, F.col("DischargeDate").alias("closed"), F.lit(True).alias("ended"))
    usable = F.col("ended").isNull() | (F.col("closed") >= F.col("opened"))
    return opened.where("opened is not null").join(ended, PATHWAY, "left").where(usable).select(PATHWAY, "opened", "closed")


def caseload_by_month(referrals: DataFrame, discharges: DataFrame) -> DataFrame:
    """Per provider and calendar month: open pathways before and after, intake, discharges, peak day and daily mean.

    Pathways are reduced to openings and closings per provider and day first. The
    running sum then has a row per calendar day of a provider, however many
    pathways it has. A pathway counts for every provider on its records, null included.
    """
    spans = referrals.select(PATHWAY, PROVIDER).distinct().join(open_spans(referrals, discharges), PATHWAY)
    # one date, the end of the report
    last = F.last_day(F.lit(referrals.agg(F.max("ReferralRequestReceivedDate")).first()[0]).cast("date"))
    one, none = F.lit(1), F.lit(0)
    opened = spans.select(PROVIDER, F.col("opened").alias("day"), one.alias("referred"), none.alias("discharged"))
    closed = spans.where("closed is not null").select(PROVIDER, "closed", none, one)
    changes = opened.union(closed).groupBy(PROVIDER, "day").agg(F.sum("referred").alias("referred"), F.sum("discharged").alias("discharged"))
    calendar = changes.where("referred > 0").groupBy(PROVIDER).agg(F.trunc(F.min("day"), "month").alias("start")).select(
        PROVIDER, F.explode(F.sequence("start", last)).alias("day"), none, none)
    days = (changes.where(F.col("day") <= last).union(calendar).groupBy(PROVIDER, "day")
            .agg(F.sum("referred").alias("referred"), F.sum("discharged").alias("discharged")))
    change = F.col("referred") - F.col("discharged")
    daily = days.withColumn("open", F.sum(change).over(Window.partitionBy(PROVIDER).orderBy("day")))
    busiest = F.max(F.struct("open", (-F.unix_date("day")).alias("earliest")))
    return (daily.groupBy(PROVIDER, F.trunc("day", "month").alias("month"))
            .agg(F.min_by(F.col("open") - change, "day").alias("opening"), F.sum("referred").alias("referred"),
                 F.sum("discharged").alias("discharged"), F.max_by("open", "day").alias("closing"),
                 busiest.alias("busiest"), F.avg("open").alias("mean_open"))
            .select(PROVIDER, "month", "opening", "referred", "discharged", "closing", F.col("busiest.open").alias("peak"),
                    F.date_from_unix_date(-F.col("busiest.earliest")).alias("peak_day"), "mean_open"))
