"""Declared schemas of the six raw extracts.

Identifiers, codes and labels are strings and are never cast to numbers, so
codes such as ``01`` keep their leading zeros. Reporting months are integers
(month 1 is April 1900). Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D, _B = T.StringType(), T.IntegerType(), T.DateType(), T.BooleanType()
WTE_TYPE = T.DecimalType(9, 5)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CARE_CONTACTS = _struct(
    ("Unique_CareContactID", _S), ("PathwayID", _S), ("Person_ID", _S), ("OrgID_Provider", _S),
    ("Unique_MonthID", _I), ("CareContDate", _D), ("AppType", _S), ("AttendOrDNACode", _S),
)

CARE_ACTIVITIES = _struct(
    ("Unique_CareContactID", _S), ("PathwayID", _S), ("CodeProcAndProcStatus", _S),
)

WSAS_PARTS = ("HomeManagement", "PrivateLeisureActivities", "Relationships",
              "SocialLeisureActivities", "Work")


def score_columns(stage: str) -> list[str]:
    """The eight assessment score columns of one stage, ``First`` or ``Last``."""
    return ([f"ADSM_{stage}Score", f"PHQ9_{stage}Score", f"GAD_{stage}Score"]
            + [f"WASAS_{part}_{stage}Score" for part in WSAS_PARTS])


OUTCOME_FLAGS = ("Caseness_Flag", "CompletedTreatment_Flag", "Recovery_Flag",
                 "ReliableImprovement_Flag")

REFERRAL_RECORDS = _struct(
    ("PathwayID", _S), ("Person_ID", _S), ("OrgID_Provider", _S), ("Unique_ServiceRequestID", _S),
    ("Unique_MonthID", _I), ("ReferralRequestReceivedDate", _D), ("UsePathway_Flag", _B),
    *[(flag, _B) for flag in OUTCOME_FLAGS],
    ("ADSM", _S),
    *[(name, _I) for name in score_columns("First")],
    *[(name, _I) for name in score_columns("Last")],
    ("PresentingComplaintHigherCategory", _S), ("PresentingComplaintLowerCategory", _S),
)

INTERNET_THERAPY_LOGS = _struct(
    ("Person_ID", _S), ("PathwayID", _S), ("Unique_MonthID", _I),
    ("StartDateIntEnabledTherLog", _D), ("OrgID_Provider", _S), ("IntEnabledTherProg", _S),
    ("DurationIntEnabledTher", _I),
)

PERSON_RECORDS = _struct(
    ("Person_ID", _S), ("Unique_MonthID", _I), ("Age_RP_StartDate", _I), ("Gender", _S),
    ("GenderIdentity", _S), ("GenderIdentitySameAtBirth", _S),
    ("IndicesOfDeprivationDecile", _I), ("IndicesOfDeprivationQuartile", _I),
)

DISCHARGE_RECORDS = _struct(
    ("PathwayID", _S), ("Unique_ServiceRequestID", _S), ("Unique_MonthID", _I), ("DischargeDate", _D),
    ("EndOfCareReason", _S),
)

STAFF_SNAPSHOTS = _struct(
    ("Fact_Unique_NHS_Identifier", _S), ("Time_Tm_End_Date", _D), ("Fact_Contracted_WTE", WTE_TYPE),
    ("profession", _S), ("Occ_Occupation_Code", _S), ("Org_Ocs_Code", _S),
    ("Derived_Age_In_Years", _I), ("newly_qualified_check", _B), ("international_recruit_check", _B),
)

SCHEMAS = {
    "care_contacts": CARE_CONTACTS,
    "care_activities": CARE_ACTIVITIES,
    "referral_records": REFERRAL_RECORDS,
    "internet_therapy_logs": INTERNET_THERAPY_LOGS,
    "person_records": PERSON_RECORDS,
    "discharge_records": DISCHARGE_RECORDS,
    "staff_snapshots": STAFF_SNAPSHOTS,
}

# Columns that identify a row of each extract; a null in any of them makes the
# row unusable for the joins and groupings that rely on it.
IDENTIFYING_COLUMNS = {
    "care_contacts": ("Unique_CareContactID", "PathwayID", "Unique_MonthID", "CareContDate"),
    "care_activities": ("Unique_CareContactID", "PathwayID", "CodeProcAndProcStatus"),
    "referral_records": ("PathwayID", "Unique_MonthID", "UsePathway_Flag"),
    "internet_therapy_logs": ("PathwayID", "StartDateIntEnabledTherLog"),
    "person_records": ("Person_ID",),
    "staff_snapshots": ("Fact_Unique_NHS_Identifier", "Time_Tm_End_Date", "Fact_Contracted_WTE"),
}
