"""Appointments and internet-therapy days with their therapy intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.codes import activity_intensity, OTHER, LOW

ATTENDED_APPOINTMENT_TYPES = ("01", "02", "03", "05")  # assessment and/or treatment
ATTENDED_CODES = ("5", "6")  # attended on time, or late but seen
DID_NOT_ATTEND_CODE = "3"  # did not attend, no advance warning given
ASSESSMENT_TYPE = "01"
ASSESSMENT_TYPES = ("01", "03")
INTERNET_APP_TYPE = "Internet Enabled Therapy"

CONTACT_KEYS = ["Unique_MonthID", "Person_ID", "PathwayID", "Unique_CareContactID", "AppType",
                "CareContDate", "OrgID_Provider"]
CONTACT_INTENSITY_COLUMNS = CONTACT_KEYS + ["intensity"]


def attended_contacts(contacts: DataFrame) -> DataFrame:
    """Assessment or treatment appointments that were attended; a null code fails."""
    return contacts.where(F.col("AppType").isin(*ATTENDED_APPOINTMENT_TYPES)
                          & F.col("AttendOrDNACode").isin(*ATTENDED_CODES))


def activity_intensity_by_contact(activities: DataFrame) -> DataFrame:
    """Highest procedure intensity per (appointment, pathway).

    Reducing the procedures before the join keeps one row per appointment on
    the build side, so the join never multiplies appointment rows.
    """
    return (activities
            .groupBy("Unique_CareContactID", "PathwayID")
            .agg(F.max(activity_intensity(F.col("CodeProcAndProcStatus"))).alias("activity_intensity")))


def appointment_intensities(contacts: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per distinct attended appointment record with its highest intensity.

    An appointment without procedures is -1. The join is on (appointment,
    pathway); the grouping keys contain both, so the aggregation reuses the
    join's partitioning instead of shuffling again.
    """
    coded = activity_intensity_by_contact(activities)
    joined = attended_contacts(contacts).join(coded, ["Unique_CareContactID", "PathwayID"], "left")
    return (joined
            .groupBy(*CONTACT_KEYS)
            .agg(F.max(F.coalesce(F.col("activity_intensity"), F.lit(OTHER))).cast("int").alias("intensity")))


def internet_therapy_days(logs: DataFrame) -> DataFrame:
    """One low-intensity contact per distinct internet-therapy day of a pathway.

    The day, as ``yyyy-MM-dd`` text, stands in for the appointment identifier.
    """
    day = F.col("StartDateIntEnabledTherLog")
    return (logs
            .select(
                F.col("Unique_MonthID"), F.col("Person_ID"), F.col("PathwayID"),
                F.date_format(day, "yyyy-MM-dd").alias("Unique_CareContactID"),
                F.lit(INTERNET_APP_TYPE).alias("AppType"),
                day.alias("CareContDate"),
                F.col("OrgID_Provider"),
                F.lit(LOW).cast("int").alias("intensity"))
            .distinct())


def care_contact_intensities(contacts: DataFrame, activities: DataFrame, logs: DataFrame) -> DataFrame:
    """Every attended appointment and internet-therapy day with its therapy intensity."""
    return (appointment_intensities(contacts, activities).select(*CONTACT_INTENSITY_COLUMNS)
            .unionByName(internet_therapy_days(logs).select(*CONTACT_INTENSITY_COLUMNS)))
