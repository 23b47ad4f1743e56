"""Monthly referral records: outcome flags, baseline and last scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.codes import presenting_complaint
from carelens.functions.periods import OUTCOME_CUTOFF_MONTH, month_id_to_date
from carelens.functions.scores import wsas_total
from carelens.sources.schemas import OUTCOME_FLAGS, score_columns

INITIAL_SCORE_COLUMNS = [
    "RecordStartDate", "Unique_MonthID", "OrgID_Provider", "PathwayID", "Person_ID",
    "Unique_ServiceRequestID", "ReferralRequestReceivedDate", "CompletedTreatment_Flag",
    "Recovery_Flag", "Caseness_Flag", "ADSM", *score_columns("First"), "WSAS_FirstScore",
    "PresentingComplaintHigherCategory", "PresentingComplaintLowerCategory", "PresentingComplaint",
]
LAST_SCORE_COLUMNS = ["PathwayID", *score_columns("Last"), "WSAS_LastScore"]


def before_month(referrals: DataFrame, cutoff: int = OUTCOME_CUTOFF_MONTH) -> DataFrame:
    return referrals.where(F.col("Unique_MonthID") < F.lit(cutoff))


def usable_referrals(referrals: DataFrame) -> DataFrame:
    """Records flagged for analysis; a null flag drops the record."""
    return referrals.where(F.col("UsePathway_Flag"))


def pathway_outcomes(referrals: DataFrame, cutoff: int = OUTCOME_CUTOFF_MONTH) -> DataFrame:
    """Per pathway, whether each outcome was ever reached before the cutoff month.

    The maximum of a boolean is true if any record is true; nulls are ignored
    and a flag null on every record stays null.
    """
    return (before_month(referrals, cutoff)
            .groupBy("PathwayID")
            .agg(*[F.max(flag).alias(flag) for flag in OUTCOME_FLAGS]))


def initial_scores(referrals: DataFrame) -> DataFrame:
    """Each usable monthly record with its start date, first scores, WSAS total and complaint.

    Repeated records stay repeated: the baseline join decides which month counts.
    """
    return (usable_referrals(referrals)
            .withColumn("RecordStartDate", month_id_to_date(F.col("Unique_MonthID")))
            .withColumn("WSAS_FirstScore", wsas_total("First"))
            .withColumn("PresentingComplaint",
                        presenting_complaint(F.col("PresentingComplaintHigherCategory"),
                                             F.col("PresentingComplaintLowerCategory")))
            .select(*INITIAL_SCORE_COLUMNS))


def latest_record(df: DataFrame, key: str, order: str, tie_break: list[str]) -> DataFrame:
    """The whole row with the highest ``order`` per key.

    Ties are broken by ``tie_break`` columns, each descending with nulls last.
    Written as a maximum over a struct, so it aggregates partially before the
    shuffle and a key with very many rows is reduced on the map side.
    """
    others = [c for c in df.columns if c not in [key, order, *tie_break]]
    best = F.max(F.struct(*[F.col(c) for c in [order, *tie_break, *others]])).alias("__best")
    return df.groupBy(key).agg(best).select(key, "__best.*")


def last_scores(referrals: DataFrame) -> DataFrame:
    """Per pathway, the last scores of its latest usable record, with the WSAS total."""
    last = score_columns("Last")
    latest = latest_record(usable_referrals(referrals).select("PathwayID", "Unique_MonthID", *last),
                           "PathwayID", "Unique_MonthID", last)
    return latest.withColumn("WSAS_LastScore", wsas_total("Last")).select(*LAST_SCORE_COLUMNS)


def pathway_referral_dates(referrals: DataFrame) -> DataFrame:
    """Earliest referral date per pathway over all of its records, usable or not."""
    return referrals.groupBy("PathwayID").agg(
        F.min("ReferralRequestReceivedDate").alias("referral_date"))
