"""The waiting list: referred pathways not yet seen, at the end of each reporting month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.periods import date_to_month_id, month_id_to_date

# Waiting-time thresholds for a first appointment: six and eighteen weeks, in days.
SIX_WEEKS_DAYS, EIGHTEEN_WEEKS_DAYS = 42, 126
WAITING_LIST_COLUMNS = ["OrgID_Provider", "month_end", "waiting", "waiting_over_6_weeks",
                        "waiting_over_18_weeks", "mean_wait_days"]


def referred_pathways(referrals: DataFrame) -> DataFrame:
    """Per pathway, the earliest referral date and the provider it was referred to.

    The provider is the one on the pathway's earliest reporting month with a
    provider, the lowest code on a tie. Pathways without a referral date or a
    provider are left out. One aggregation, partial on the map side.
    """
    provider = F.col("OrgID_Provider")
    first = F.min(F.when(provider.isNotNull(), F.struct(F.col("Unique_MonthID"), provider)))
    return (referrals.groupBy("PathwayID")
            .agg(F.min("ReferralRequestReceivedDate").alias("referral_date"), first.alias("__first"))
            .where(F.col("referral_date").isNotNull() & F.col("__first").isNotNull())
            .select("PathwayID", "referral_date", F.col("__first.OrgID_Provider").alias("OrgID_Provider")))


def waiting_list(referrals: DataFrame, contact_intensities: DataFrame, first_month: int,
                 last_month: int) -> DataFrame:
    """Per provider and month end, pathways referred by then whose first contact is still to come.

    A pathway is waiting at the end of month ``m`` when its referral date is
    on or before that day and it has no attended appointment or internet
    therapy day on or before it. Months run from ``first_month`` to
    ``last_month``. Each pathway expands into one row per month it waits, so
    the work grows with the total waiting time, not with the size of a
    provider; the counts are then summed per (provider, month) with a partial
    aggregation.
    """
    seen = contact_intensities.groupBy("PathwayID").agg(F.min("CareContDate").alias("first_contact"))
    pathways = referred_pathways(referrals).join(seen, "PathwayID", "left")
    start = F.greatest(F.lit(first_month), date_to_month_id(F.col("referral_date")))
    # the last month that ends before the first contact
    stop = F.least(F.lit(last_month),
                   F.coalesce(date_to_month_id(F.col("first_contact")) - F.lit(1), F.lit(last_month)))
    months = F.when(start <= stop, F.sequence(start, stop))
    waiting = (pathways.select("OrgID_Provider", "referral_date", F.explode(months).alias("__month"))
               .withColumn("month_end", F.last_day(month_id_to_date(F.col("__month"))))
               .withColumn("__wait", F.datediff(F.col("month_end"), F.col("referral_date"))))
    wait = F.col("__wait")
    return (waiting.groupBy("OrgID_Provider", "month_end")
            .agg(F.count(F.lit(1)).alias("waiting"),
                 F.count(F.when(wait > SIX_WEEKS_DAYS, F.lit(1))).alias("waiting_over_6_weeks"),
                 F.count(F.when(wait > EIGHTEEN_WEEKS_DAYS, F.lit(1))).alias("waiting_over_18_weeks"),
                 F.avg(wait).alias("mean_wait_days"))
            .select(*WAITING_LIST_COLUMNS))
