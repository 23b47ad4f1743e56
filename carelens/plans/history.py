"""Every status that a referral has had, with the months it held.

A month's submission is compared with the status before it, and only changes are
stored, a folder per month. Applied months are recorded once their folders are
complete, so a stopped run starts again with the first month that isn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.session import stable_path
from carelens.sources.schemas import OUTCOME_FLAGS
from carelens.sources.sinks import pending_months, read_applied_months, record_months, write_months
from carelens.sources.tables import read_table

PATHWAY, MONTH = "PathwayID", "Unique_MonthID"
STATUS = ["OrgID_Provider", "UsePathway_Flag", "Caseness_Flag", "CompletedTreatment_Flag", "Recovery_Flag",
          "ReliableImprovement_Flag"]


def status_changes(referrals: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The monthly statuses that differ from the pathway's previous one, in the columns PathwayID, month and status.

    Of several rows in a month, the greatest counts, compared column by column.
    ``before`` holds the changes of earlier months; a pathway's last one is its status so far.
    """
    monthly = referrals.groupBy(PATHWAY, MONTH).agg(F.max(F.struct(*STATUS)).alias("status"), F.lit(True).alias("new"))
    if before is not None:
        known = before.join(monthly.select(PATHWAY).distinct(), PATHWAY, "left_semi").groupBy(PATHWAY).agg(
            F.max(MONTH).alias(MONTH), F.max_by(F.struct(*STATUS), MONTH).alias("status"), F.lit(False).alias("new"))
        monthly = monthly.unionByName(known)
    previous = F.lag("status").over(Window.partitionBy(PATHWAY).orderBy(MONTH))
    changed = monthly.withColumn("previous", previous).where(F.col("new") & ~F.col("status").eqNullSafe(F.col("previous")))
    return changed.select(PATHWAY, "status.*", MONTH)


def apply_submissions(referrals: DataFrame, state_path: str, through_month: int | None = None) -> None:
    """Add every unapplied month's changes to the stored history; a backlog is compared in one pass."""
    spark, progress, changes = referrals.sparkSession, f"{state_path}/applied_months", f"{state_path}/changes"
    pending, first = pending_months(referrals.select(MONTH), progress, through_month)
    if pending:
        before = None if first else stored_changes(spark, state_path)
        write_months(status_changes(referrals.where(F.col(MONTH).isin(pending)), before), changes)
        record_months(spark, pending, progress)


def stored_changes(spark: SparkSession, state_path: str) -> DataFrame:
    """The changes of all applied months."""
    applied = read_applied_months(spark, f"{state_path}/applied_months")
    return spark.read.parquet(f"{state_path}/changes").where(F.col(MONTH) <= max(applied))


def read_history(spark: SparkSession, state_path: str) -> DataFrame:
    """A row per version: the status with its first month and its last one, null for the current version."""
    following = F.lead(MONTH).over(Window.partitionBy(PATHWAY).orderBy(MONTH))
    return stored_changes(spark, state_path).select(
        PATHWAY, F.col(MONTH).alias("valid_from"), (following - 1).alias("valid_to"), *STATUS)


def statuses_as_of(history: DataFrame, month: int) -> DataFrame:
    """Each pathway's latest status as of a month."""
    return history.where((F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") >= month)))


def referral_history(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Bring the stored history up to date with a data folder's submissions and return it."""
    state = state_path or stable_path(spark, "referral_history", data_dir)
    apply_submissions(read_table(spark, data_dir, "referral_records"), state)
    return read_history(spark, state)
