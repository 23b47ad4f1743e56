"""Data-quality jobs: repeated submissions, orphans, unknown codes and disagreeing records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import quality as Q
from carelens.sources.schemas import IDENTIFYING_COLUMNS
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import Extracts, read_table
from carelens.session import fresh_path


def duplicate_referral_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathway-months reported more than once, and whether the copies disagree."""
    referrals = read_table(spark, data_dir, "referral_records")
    return Q.repeated_key_groups(referrals, ["PathwayID", "Unique_MonthID"],
                                 {"usable_rows": F.coalesce(F.col("UsePathway_Flag"), F.lit(False))})


def staff_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff members with more than one snapshot row on one date, and whether those rows disagree."""
    return Q.repeated_key_groups(read_table(spark, data_dir, "staff_snapshots"),
                                 ["Fact_Unique_NHS_Identifier", "Time_Tm_End_Date"])


def orphan_care_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure rows whose appointment is missing from the appointment table."""
    ext = Extracts(spark, data_dir)
    return Q.orphan_care_activities(ext.care_activities, ext.care_contacts)


def procedure_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each procedure code occurs and which intensity it earns."""
    return Q.procedure_code_profile(read_table(spark, data_dir, "care_activities"))


def conflicting_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose records disagree on gender or deprivation."""
    return Q.conflicting_person_records(read_table(spark, data_dir, "person_records"))


def profession_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professions spelled in several ways."""
    return Q.profession_spelling_variants(read_table(spark, data_dir, "staff_snapshots"))


def multi_provider_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathways reported by more than one provider."""
    referrals = read_table(spark, data_dir, "referral_records")
    return (referrals.groupBy("PathwayID")
            .agg(F.count_distinct("OrgID_Provider").alias("providers"), F.count(F.lit(1)).alias("records"),
                 F.min("Unique_MonthID").alias("first_month"), F.max("Unique_MonthID").alias("last_month"))
            .where(F.col("providers") > 1))


def contacts_without_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathways with appointments but no referral record.

    Appointments are summarised per pathway before the anti-join, so the join
    sees one row per pathway on each side.
    """
    ext = Extracts(spark, data_dir)
    per_pathway = (ext.care_contacts.groupBy("PathwayID")
                   .agg(F.count_distinct("Unique_CareContactID").alias("contacts"),
                        F.min("CareContDate").alias("first_date"), F.max("CareContDate").alias("last_date")))
    referred = ext.referral_records.select("PathwayID").distinct()
    return per_pathway.join(referred, "PathwayID", "left_anti")


def repeat_referrals_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients referred in more than one pathway."""
    referrals = read_table(spark, data_dir, "referral_records")
    return (referrals.groupBy("Person_ID")
            .agg(F.count_distinct("PathwayID").alias("pathways"),
                 F.min("ReferralRequestReceivedDate").alias("first_referral"),
                 F.max("ReferralRequestReceivedDate").alias("last_referral"),
                 F.count_distinct("OrgID_Provider").alias("providers"))
            .where(F.col("pathways") > 1))


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, null-key rows and repeated-key rows of each of the six extracts."""
    ext = Extracts(spark, data_dir)
    profiles = [Q.input_profile(name, getattr(ext, name)) for name in IDENTIFYING_COLUMNS]
    return reduce(DataFrame.unionByName, profiles)


def score_range_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Split referral records with an out-of-range score from the clean ones.

    Writes ``quarantine`` (one row per record and bad score column) and
    ``clean`` (every other record, unchanged) under ``output_path`` and
    returns the quarantined rows.
    """
    referrals = read_table(spark, data_dir, "referral_records")
    root = output_path or fresh_path(spark, "score_range_quarantine")
    write_and_reload(Q.clean_referrals(referrals), f"{root}/clean")
    return write_and_reload(Q.out_of_range_scores(referrals), f"{root}/quarantine")


def reporting_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct pathways (persons for person records) per extract and reporting month."""
    ext = Extracts(spark, data_dir)
    parts = [Q.month_coverage("care_contacts", ext.care_contacts, "PathwayID"),
             Q.month_coverage("referral_records", ext.referral_records, "PathwayID"),
             Q.month_coverage("internet_therapy_logs", ext.internet_therapy_logs, "PathwayID"),
             Q.month_coverage("person_records", ext.person_records, "Person_ID")]
    return reduce(DataFrame.unionByName, parts)


def late_reported_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, appointment rows reported in another month than they took place."""
    return Q.late_reported_contacts(read_table(spark, data_dir, "care_contacts"))
