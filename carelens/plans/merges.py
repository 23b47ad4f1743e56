"""Current-state tables merged from repeated and monthly submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators.common import distinct_rows_with_counts
from carelens.session import fresh_path, stable_path
from carelens.sources.sinks import (
    read_applied_months, read_keyed_table, record_months, upsert_by_key, write_and_reload)
from carelens.sources.tables import read_table

REFERRAL_STATE_COLUMNS = ["PathwayID", "Unique_MonthID", "submissions", "Person_ID", "OrgID_Provider",
                          "UsePathway_Flag", "Recovery_Flag", "PHQ9_LastScore", "GAD_LastScore"]
CONTACT_STATE_COLUMNS = ["Unique_CareContactID", "latest_month", "submissions", "versions", "PathwayID",
                         "Person_ID", "OrgID_Provider", "CareContDate", "AppType", "AttendOrDNACode"]
STEP = "first_month_of_step"


def _latest_by_pathway_month(rows: DataFrame) -> DataFrame:
    """Per (pathway, month): the submission count and one representative row."""
    carried = REFERRAL_STATE_COLUMNS[3:]
    return (rows.groupBy("PathwayID", "Unique_MonthID")
            .agg(F.count(F.lit(1)).alias("__n"), F.max(F.struct(*carried)).alias("__row")))


def _referral_combine(stored: DataFrame | None, updates: DataFrame, step: Column) -> DataFrame:
    """The state of each updated pathway after every step, as applying the steps in order gives it.

    ``step`` tells in which step a month is applied. Months at or before the
    stored month were applied already and are skipped, so re-applying any
    month leaves the state unchanged.
    """
    if stored is None:
        fresh = updates
        base_month, base_subs = F.lit(None).cast("int"), F.lit(0).cast("long")
    else:
        s = stored.select(F.col("PathwayID").alias("__p"), F.col("Unique_MonthID").alias("__sm"),
                          F.col("submissions").alias("__ss"))
        fresh = updates.join(s, updates["PathwayID"] == s["__p"], "left")
        base_month, base_subs = F.col("__sm"), F.coalesce(F.col("__ss"), F.lit(0).cast("long"))
    newer = fresh.where(base_month.isNull() | (F.col("Unique_MonthID") > base_month)).withColumn(STEP, step)
    # rows without a pathway match no stored row, so each step counts its own
    by_month = Window.partitionBy("PathwayID", F.when(F.col("PathwayID").isNull(), F.col(STEP))).orderBy("Unique_MonthID")
    submissions = (base_subs + F.sum("__n").over(by_month)).cast("long")
    last_of_step = ~F.lead(STEP).over(by_month).eqNullSafe(F.col(STEP))
    return (newer.withColumn("submissions", submissions).withColumn("__last", last_of_step).where("__last")
            .select(STEP, "PathwayID", "Unique_MonthID", "submissions",
                    *[F.col(f"__row.{c}").alias(c) for c in REFERRAL_STATE_COLUMNS[3:]]))


def apply_referral_months(spark: SparkSession, referrals: DataFrame, state_path: str,
                          months_per_step: int = 1) -> DataFrame:
    """Apply monthly referral submissions in month order as upserts keyed by pathway.

    Months are applied in steps of ``months_per_step``; after each step its
    months are recorded, so a restart resumes with the first unrecorded month.
    Within a step each pathway takes its latest month's row and adds the
    step's submissions; a month at or before a pathway's stored month never
    replaces it, which makes re-applying a step harmless.

    What all steps write is worked out in one pass over the submissions and the
    stored table, and kept in a folder per step, so a step reads its own rows only.
    """
    table, progress = f"{state_path}/table", f"{state_path}/applied_months"
    # the distinct reporting months (a few hundred at most) reach the driver
    months = sorted(r[0] for r in referrals.select("Unique_MonthID").distinct().collect() if r[0] is not None)
    done = read_applied_months(spark, progress)
    pending = [m for m in months if m not in done]
    if pending:
        steps = [pending[start:start + months_per_step] for start in range(0, len(pending), months_per_step)]
        step_of = F.create_map(*[F.lit(value) for step in steps for month in step for value in (month, step[0])])
        batch = _latest_by_pathway_month(referrals.where(F.col("Unique_MonthID").isin(pending)))
        states = write_and_reload(
            _referral_combine(read_keyed_table(spark, table, ["PathwayID"]), batch, step_of[F.col("Unique_MonthID")]),
            fresh_path(spark, "referral_months_work"), partition_by=[STEP])
        for step in steps:
            upsert_by_key(states.where(F.col(STEP) == step[0]).drop(STEP), table, ["PathwayID"])
            record_months(spark, step, progress)
    return read_keyed_table(spark, table, ["PathwayID"]).select(*REFERRAL_STATE_COLUMNS)


def referral_current_state(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Each pathway's latest referral record, merged month by month from a data folder's referrals."""
    state = state_path or stable_path(spark, "referral_current_state", data_dir)
    return apply_referral_months(spark, read_table(spark, data_dir, "referral_records"), state)


def contact_summary(contacts: DataFrame) -> DataFrame:
    """One row per appointment: latest month, submissions, distinct versions and a latest row.

    Repeated rows are collapsed with counts first (a partial aggregation), so
    a heavily repeated appointment never reaches one task in full.
    """
    carried = ["PathwayID", "Person_ID", "OrgID_Provider", "CareContDate", "AppType", "AttendOrDNACode"]
    versions = distinct_rows_with_counts(contacts)
    return (versions.groupBy("Unique_CareContactID")
            .agg(F.sum("__copies").alias("submissions"), F.count(F.lit(1)).alias("versions"),
                 F.max(F.struct(F.col("Unique_MonthID").alias("latest_month"), *carried)).alias("__row"))
            .select("Unique_CareContactID", "__row.latest_month", "submissions", "versions",
                    *[f"__row.{c}" for c in carried]))


def _contact_combine(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """An incoming appointment row wins unless the stored one is from a later month."""
    if stored is None:
        return updates
    s = stored.select(*[F.col(c).alias(f"__s_{c}") for c in stored.columns])
    joined = updates.join(s, updates["Unique_CareContactID"].eqNullSafe(s["__s_Unique_CareContactID"]), "left")
    keep_stored = F.col("__s_latest_month") > F.col("latest_month")
    return joined.select(*[F.when(keep_stored, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c)
                           for c in stored.columns])


def contact_submission_merge(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge a data folder's appointment rows into the current appointment table."""
    state = state_path or stable_path(spark, "contact_submission_merge", data_dir)
    summary = contact_summary(read_table(spark, data_dir, "care_contacts"))
    upsert_by_key(summary, f"{state}/table", ["Unique_CareContactID"], combine=_contact_combine)
    return read_keyed_table(spark, f"{state}/table", ["Unique_CareContactID"]).select(*CONTACT_STATE_COLUMNS)
