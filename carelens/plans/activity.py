"""Provider activity and caseload jobs, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.codes import HIGH, LOW
from carelens.functions.periods import financial_year
from carelens.operators.caseload import caseload_by_month
from carelens.operators.contacts import ATTENDED_CODES, DID_NOT_ATTEND_CODE
from carelens.operators.common import safe_ratio
from carelens.operators import providers
from carelens.plans.therapy import TherapyModel
from carelens.sources.tables import read_table

# Relative standard deviation asked of the approximate distinct counts. The
# sketch's error is far inside the 5% these monitoring reports tolerate.
APPROX_RSD = 0.01


def internet_therapy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme and reporting month: log entries, pathways, minutes and session days."""
    logs = read_table(spark, data_dir, "internet_therapy_logs").distinct()
    return (logs.groupBy("IntEnabledTherProg", "Unique_MonthID")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("PathwayID").alias("pathways"),
                 F.sum("DurationIntEnabledTher").cast("long").alias("minutes"),
                 F.count_distinct("PathwayID", "StartDateIntEnabledTherLog").alias("session_days")))


def provider_financial_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and April-to-March year: appointments, attended ones, patients and pathways."""
    contacts = read_table(spark, data_dir, "care_contacts")
    cid = F.col("Unique_CareContactID")
    attended = F.col("AttendOrDNACode").isin(*ATTENDED_CODES)
    return (contacts.withColumn("financial_year", financial_year(F.col("CareContDate")))
            .groupBy("OrgID_Provider", "financial_year")
            .agg(F.count_distinct(cid).alias("appointments"),
                 F.count_distinct(F.when(attended, cid)).alias("attended"),
                 F.count_distinct("Person_ID").alias("patients"),
                 F.count_distinct("PathwayID").alias("pathways")))


def active_caseload_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and reporting month: pathways, patients and contacts delivered."""
    cci = TherapyModel(spark, data_dir).care_contact_intensities()
    cid, intensity = F.col("Unique_CareContactID"), F.col("intensity")
    return (cci.groupBy("OrgID_Provider", "Unique_MonthID")
            .agg(F.count_distinct("PathwayID").alias("pathways"), F.count_distinct("Person_ID").alias("patients"),
                 F.count_distinct(cid).alias("contacts"),
                 F.count_distinct(F.when(intensity == HIGH, cid)).alias("high_contacts"),
                 F.count_distinct(F.when(intensity == LOW, cid)).alias("low_contacts")))


def attendance_by_provider_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and calendar month: booked, attended and missed appointments and the rate."""
    contacts = read_table(spark, data_dir, "care_contacts")
    cid, code = F.col("Unique_CareContactID"), F.col("AttendOrDNACode")
    report = (contacts.withColumn("month", F.trunc("CareContDate", "month"))
              .groupBy("OrgID_Provider", "month")
              .agg(F.count_distinct(cid).alias("appointments"),
                   F.count_distinct(F.when(code.isin(*ATTENDED_CODES), cid)).alias("attended"),
                   F.count_distinct(F.when(code == F.lit(DID_NOT_ATTEND_CODE), cid)).alias("did_not_attend")))
    return report.withColumn("attendance_rate", safe_ratio(F.col("attended"), F.col("appointments")))


def provider_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and reporting month: distinct months, appointments, patients and sessions up to then."""
    return providers.provider_counts_to_date(providers.appointment_steps(read_table(spark, data_dir, "care_contacts")))


def approx_patients_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients and appointments per provider, from mergeable sketches."""
    contacts = read_table(spark, data_dir, "care_contacts")
    return (contacts.groupBy("OrgID_Provider")
            .agg(F.approx_count_distinct("Person_ID", APPROX_RSD).cast("double").alias("approx_patients"),
                 F.approx_count_distinct("Unique_CareContactID", APPROX_RSD).cast("double")
                 .alias("approx_appointments")))


def approx_sessions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions-per-year metric from approximate distinct counts."""
    contacts = read_table(spark, data_dir, "care_contacts")
    stats = (contacts.groupBy("OrgID_Provider")
             .agg(F.approx_count_distinct("Unique_CareContactID", APPROX_RSD).alias("__c"),
                  F.approx_count_distinct("Unique_MonthID", APPROX_RSD).alias("__m")))
    return stats.select("OrgID_Provider", (safe_ratio(F.col("__c"), F.col("__m")) / F.lit(12.0))
                        .alias("sessions_per_year"))


def peak_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and calendar month: open pathways, intake, discharges and the busiest day."""
    return caseload_by_month(read_table(spark, data_dir, "referral_records"), read_table(spark, data_dir, "discharge_records"))
