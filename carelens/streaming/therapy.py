"""Streaming contact intensities, pathway classes and outcome flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.codes import HIGH, LOW, OTHER
from carelens.functions.periods import OUTCOME_CUTOFF_MONTH
from carelens.operators.contacts import (ASSESSMENT_TYPES, CONTACT_INTENSITY_COLUMNS, CONTACT_KEYS,
                                         activity_intensity_by_contact, attended_contacts,
                                         INTERNET_APP_TYPE)
from carelens.operators.pathways import PATHWAY_INTENSITY_COLUMNS, PATHWAY_KEYS, is_treatment, therapy_intensity_class
from carelens.session import fresh_path, stable_path
from carelens.sources.schemas import CARE_CONTACTS, INTERNET_THERAPY_LOGS, OUTCOME_FLAGS, REFERRAL_RECORDS
from carelens.sources.sinks import read_keyed_table, upsert_by_key, write_and_reload
from carelens.sources.tables import read_table, table_path
from carelens.streaming.common import read_stream, run_until_caught_up


def _upsert_batch(output: str, keys: list[str], columns: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*columns).persist()
        try:
            upsert_by_key(batch, output, keys)
        finally:
            batch.unpersist()
    return handle


def contact_rows(contacts: DataFrame, logs: DataFrame, coded: DataFrame) -> DataFrame:
    """Streamed appointment and log rows, each with its contact's intensity.

    ``coded`` is the static per-appointment procedure intensity; joining a
    stream to it needs no state, and an appointment's intensity is fixed by
    its procedures, so each row's value is final when it arrives.
    """
    appointments = (attended_contacts(contacts)
                    .join(coded, ["Unique_CareContactID", "PathwayID"], "left")
                    .select(*CONTACT_KEYS,
                            F.coalesce(F.col("activity_intensity"), F.lit(OTHER)).cast("int").alias("intensity")))
    day = F.col("StartDateIntEnabledTherLog")
    internet = logs.select(
        "Unique_MonthID", "Person_ID", "PathwayID", F.date_format(day, "yyyy-MM-dd").alias("Unique_CareContactID"),
        F.lit(INTERNET_APP_TYPE).alias("AppType"), day.alias("CareContDate"), "OrgID_Provider",
        F.lit(LOW).cast("int").alias("intensity"))
    return appointments.unionByName(internet)


def _sources(spark: SparkSession, contacts_path: str, logs_path: str, activities: DataFrame,
             max_files_per_trigger: int | None):
    coded = write_and_reload(activity_intensity_by_contact(activities), fresh_path(spark, "activity_intensity"))
    contacts = read_stream(spark, contacts_path, CARE_CONTACTS, max_files_per_trigger)
    logs = read_stream(spark, logs_path, INTERNET_THERAPY_LOGS, max_files_per_trigger)
    return contact_rows(contacts, logs, coded)


def run_contact_intensity_stream(spark: SparkSession, contacts_path: str, logs_path: str,
                                 activities: DataFrame, state_path: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep care contact intensities current; returns the maintained table."""
    rows = _sources(spark, contacts_path, logs_path, activities, max_files_per_trigger)
    current = rows.groupBy(*CONTACT_KEYS).agg(F.max("intensity").alias("intensity"))
    output = f"{state_path}/table"
    run_until_caught_up(current, f"{state_path}/checkpoint",
                        _upsert_batch(output, CONTACT_KEYS, CONTACT_INTENSITY_COLUMNS))
    return read_keyed_table(spark, output, CONTACT_KEYS).select(*CONTACT_INTENSITY_COLUMNS)


def pathway_facts(rows: DataFrame) -> DataFrame:
    """Each contact row as the facts it adds to its pathway's counts and dates.

    A fact is (kind, contact id) for the three counts or (kind, date) for the
    four milestones. Deduplicating facts makes each contact count once
    however often it is re-sent, and keeps the state to one entry per fact.
    """
    app, intensity, cid, date = F.col("AppType"), F.col("intensity"), F.col("Unique_CareContactID"), F.col("CareContDate")
    treat = is_treatment(app)
    none_d, none_s = F.lit(None).cast("date"), F.lit(None).cast("string")

    def fact(kind, ident, day):
        return F.struct(F.lit(kind).alias("kind"), ident.alias("ident"), day.alias("day"))

    facts = F.array(
        # every pathway with a row exists, even if no row carries an id or a date
        fact("seen", none_s, none_d),
        fact("contact", F.when(treat, cid), none_d),
        fact("low", F.when(treat & (intensity == LOW), cid), none_d),
        fact("high", F.when(treat & (intensity == HIGH), cid), none_d),
        fact("assessment", none_s, F.when(app.isin(*ASSESSMENT_TYPES), date)),
        fact("low_date", none_s, F.when(intensity == LOW, date)),
        fact("high_date", none_s, F.when(intensity == HIGH, date)),
        fact("first", none_s, date))
    return (rows.select(*PATHWAY_KEYS, F.explode(facts).alias("f"))
            .select(*PATHWAY_KEYS, "f.kind", "f.ident", "f.day")
            .where((F.col("kind") == F.lit("seen")) | F.col("ident").isNotNull() | F.col("day").isNotNull()))


def classify_facts(facts: DataFrame) -> DataFrame:
    kind = F.col("kind")

    def count(k):
        return F.count(F.when(kind == F.lit(k), F.lit(1)))

    def first(k):
        return F.min(F.when(kind == F.lit(k), F.col("day")))

    summary = facts.groupBy(*PATHWAY_KEYS).agg(
        count("contact").alias("contacts"), count("low").alias("low_intensity_contacts"),
        count("high").alias("high_intensity_contacts"), first("assessment").alias("assessment_date"),
        first("first").alias("first_contact"), first("low_date").alias("low_intensity_first_date"),
        first("high_date").alias("high_intensity_first_date"))
    return summary.withColumn("therapy_intensity", therapy_intensity_class()).select(*PATHWAY_INTENSITY_COLUMNS)


def run_pathway_intensity_stream(spark: SparkSession, contacts_path: str, logs_path: str,
                                 activities: DataFrame, state_path: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each pathway's intensity class current; returns the maintained table."""
    rows = _sources(spark, contacts_path, logs_path, activities, max_files_per_trigger)
    facts = pathway_facts(rows).dropDuplicates([*PATHWAY_KEYS, "kind", "ident", "day"])
    output = f"{state_path}/table"
    run_until_caught_up(classify_facts(facts), f"{state_path}/checkpoint",
                        _upsert_batch(output, PATHWAY_KEYS, PATHWAY_INTENSITY_COLUMNS))
    return read_keyed_table(spark, output, PATHWAY_KEYS).select(*PATHWAY_INTENSITY_COLUMNS)


def run_referral_outcomes_stream(spark: SparkSession, referrals_path: str, state_path: str,
                                 cutoff: int = OUTCOME_CUTOFF_MONTH,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each pathway's outcome flags current; returns the maintained table."""
    referrals = read_stream(spark, referrals_path, REFERRAL_RECORDS, max_files_per_trigger)
    flags = (referrals.where(F.col("Unique_MonthID") < F.lit(cutoff))
             .groupBy("PathwayID").agg(*[F.max(f).alias(f) for f in OUTCOME_FLAGS]))
    output = f"{state_path}/table"
    columns = ["PathwayID", *OUTCOME_FLAGS]
    run_until_caught_up(flags, f"{state_path}/checkpoint", _upsert_batch(output, ["PathwayID"], columns))
    return read_keyed_table(spark, output, ["PathwayID"]).select(*columns)


def contact_intensity_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Stream appointments and logs of a data folder into a maintained contact-intensity table."""
    state = state_path or stable_path(spark, "contact_intensity_stream", data_dir)
    return run_contact_intensity_stream(
        spark, table_path(data_dir, "care_contacts"), table_path(data_dir, "internet_therapy_logs"),
        read_table(spark, data_dir, "care_activities"), state)


def pathway_intensity_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Stream appointments and logs of a data folder into a maintained pathway-class table."""
    state = state_path or stable_path(spark, "pathway_intensity_stream", data_dir)
    return run_pathway_intensity_stream(
        spark, table_path(data_dir, "care_contacts"), table_path(data_dir, "internet_therapy_logs"),
        read_table(spark, data_dir, "care_activities"), state)


def referral_outcomes_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Stream referral records of a data folder into a maintained outcome-flag table."""
    state = state_path or stable_path(spark, "referral_outcomes_stream", data_dir)
    return run_referral_outcomes_stream(spark, table_path(data_dir, "referral_records"), state)
