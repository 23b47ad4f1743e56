"""Ends of care and what follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.referrals import latest_record

#: Days after a discharge in which a new referral counts as a return.
RETURN_DAYS = 365


def current_discharges(discharges: DataFrame) -> DataFrame:
    """Each pathway's latest submitted discharge; of several, the one with the latest date, then the greatest reason."""
    columns = discharges.select("PathwayID", "Unique_MonthID", "DischargeDate", "EndOfCareReason")
    return latest_record(columns, "PathwayID", "Unique_MonthID", ["DischargeDate", "EndOfCareReason"])


def first_returns(discharged: DataFrame, referrals: DataFrame) -> DataFrame:
    """Per discharged pathway, the patient's next referral to another pathway within ``RETURN_DAYS``.

    ``discharged`` has PathwayID and DischargeDate. Dates are put into spans as
    long as the window, so a discharge meets only the referrals of the same
    patient in the two spans that its window can touch.
    """
    people = referrals.select("PathwayID", "Person_ID").where("Person_ID is not null").distinct()
    dates = referrals.groupBy("PathwayID").agg(F.min("ReferralRequestReceivedDate").alias("referred")).where("referred is not null")

    def span(date):
        return F.floor(F.unix_date(date) / RETURN_DAYS)

    later = people.join(dates, "PathwayID").select(
        "Person_ID", F.col("PathwayID").alias("other"), "referred", span(F.col("referred")).alias("span"))
    ends = F.array_distinct(F.array(*[span(F.date_add("DischargeDate", n)) for n in (1, RETURN_DAYS)]))
    left = discharged.select("PathwayID", "DischargeDate").join(people, "PathwayID").withColumn("span", F.explode(ends))
    days = F.datediff("referred", "DischargeDate")
    return (left.join(later, ["Person_ID", "span"])
            .where((F.col("other") != F.col("PathwayID")) & days.between(1, RETURN_DAYS))
            .groupBy("PathwayID").agg(F.min(days).alias("days_to_return")))
