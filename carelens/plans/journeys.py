"""Pathways followed from referral to discharge and beyond."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.codes import HIGH, LOW
from carelens.operators.alerts import monthly_evidence, shift_alerts
from carelens.operators.common import safe_ratio
from carelens.operators.contacts import ASSESSMENT_TYPE, DID_NOT_ATTEND_CODE
from carelens.operators.discharges import RETURN_DAYS, current_discharges, first_returns
from carelens.operators.pathways import is_treatment
from carelens.operators.providers import stepped_up_counts
from carelens.operators.sequences import SEPARATOR, count_followers, event_lists, frequent_sequences
from carelens.operators.shrinkage import shrunken_rates
from carelens.plans.therapy import TherapyModel
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import Extracts

PATHWAY, PROVIDER, MONTH = "PathwayID", "OrgID_Provider", "Unique_MonthID"
#: Events of one day follow this order.
EVENTS = ("referral", "assessment", "high", "low", "other", "missed", "discharge")


def discharge_reasons_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharged pathways by therapy intensity class and end-of-care reason, with each reason's share of its class."""
    classes = TherapyModel(spark, data_dir).pathway_intensities().select(PATHWAY, "therapy_intensity").distinct()
    ended = current_discharges(Extracts(spark, data_dir).discharge_records)
    report = (ended.join(classes, PATHWAY, "left").groupBy("therapy_intensity", "EndOfCareReason")
              .agg(F.count(F.lit(1)).alias("pathways")))
    whole = F.sum("pathways").over(Window.partitionBy("therapy_intensity"))
    return report.withColumn("share", safe_ratio(F.col("pathways"), whole))


def pathway_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated event of a pathway in order: referral, contacts, missed appointments, discharge.

    Alike events of one day are one event, so a pathway's numbering sorts a few rows per day at most.
    """
    ext = Extracts(spark, data_dir)
    contact = (F.when(F.col("AppType") == ASSESSMENT_TYPE, "assessment").when(F.col("intensity") == HIGH, "high")
               .when(F.col("intensity") == LOW, "low").otherwise("other"))
    missed = ext.care_contacts.where(F.col("AttendOrDNACode") == DID_NOT_ATTEND_CODE)
    dated = [(ext.referral_records, "ReferralRequestReceivedDate", F.lit("referral")),
             (TherapyModel(spark, data_dir).care_contact_intensities(), "CareContDate", contact),
             (missed, "CareContDate", F.lit("missed")),
             (current_discharges(ext.discharge_records), "DischargeDate", F.lit("discharge"))]
    events = reduce(DataFrame.unionByName, [
        rows.select(PATHWAY, F.col(date).alias("event_date"), event.alias("event")) for rows, date, event in dated])
    place = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    in_order = Window.partitionBy(PATHWAY).orderBy("event_date", place)
    return events.where("event_date is not null").distinct().select(
        PATHWAY, F.row_number().over(in_order).alias("event_number"), "event_date", "event",
        F.datediff("event_date", F.lag("event_date").over(in_order)).alias("days_since_previous"))


def referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and referral month, how many pathways reach each stage from referral to recovery."""
    model = TherapyModel(spark, data_dir)
    referred = model.referrals.groupBy(PATHWAY).agg(
        F.trunc(F.min("ReferralRequestReceivedDate"), "month").alias("referral_month"),
        F.max("CompletedTreatment_Flag").alias("done"),
        (F.max("Caseness_Flag") & F.max("Recovery_Flag")).alias("well"))
    treated = F.when(F.col("Unique_CareContactID").isNotNull(), is_treatment(F.col("AppType")))
    contacts = (model.care_contact_intensities().groupBy(PATHWAY, "Unique_CareContactID")
                .agg(F.max(treated).alias("treated")).groupBy(PATHWAY).agg(F.count_if("treated").alias("sessions")))
    reached = {"seen": F.col("sessions").isNotNull(), "treated": F.col("sessions") >= 1, "course": F.col("sessions") >= 2}
    reached["completed"] = reached["course"] & F.col("done")
    reached["recovered"] = reached["completed"] & F.col("well")
    return (model.referrals.select(PATHWAY, PROVIDER).distinct().join(referred, PATHWAY).join(contacts, PATHWAY, "left")
            .groupBy(PROVIDER, "referral_month")
            .agg(F.count(F.lit(1)).alias("referred"), *[F.count_if(stage).alias(name) for name, stage in reached.items()]))


def return_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharged pathways whose patient is referred again within a year, by reason and recovery.

    Only discharges with a full year of referrals after them count.
    """
    ext = Extracts(spark, data_dir)
    referrals = ext.referral_records
    # one date, the end of what was observed
    last = referrals.agg(F.max("ReferralRequestReceivedDate")).first()[0]
    recovered = referrals.groupBy(PATHWAY).agg(F.coalesce(F.max("Recovery_Flag"), F.lit(False)).alias("recovered"))
    observed = F.datediff(F.lit(last).cast("date"), "DischargeDate") >= RETURN_DAYS
    discharged = current_discharges(ext.discharge_records).where(observed).join(recovered, PATHWAY)
    return (discharged.join(first_returns(discharged, referrals), PATHWAY, "left")
            .groupBy("EndOfCareReason", "recovered")
            .agg(F.count(F.lit(1)).alias("discharged"), F.count("days_to_return").alias("returned"),
                 safe_ratio(F.count("days_to_return"), F.count(F.lit(1))).alias("return_rate"),
                 F.avg("days_to_return").alias("mean_days_to_return")))


STRATUM = ["severity", "PresentingComplaint", "IndicesOfDeprivationQuartile"]


def _recovery_cases(features: DataFrame) -> DataFrame:
    """Completed treatments at caseness, each with its provider, its stratum and whether it recovered (``well``)."""
    return (features.where(F.col("Caseness_Flag") & F.col("CompletedTreatment_Flag") & F.col(PROVIDER).isNotNull())
            .withColumn("severity", F.floor(F.col("PHQ9_FirstScore") / 5))
            .groupBy(PROVIDER, PATHWAY, *STRATUM).agg(F.max("Recovery_Flag").alias("well")))


def case_mix_adjusted_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's recoveries against those expected for cases of like severity, complaint and deprivation.

    Cases are counted per provider and stratum first; a stratum's overall
    recovery rate then comes from at most one row per provider.
    """
    cases = _recovery_cases(TherapyModel(spark, data_dir).outcomes_and_predictors_with_flags())
    counts = cases.groupBy(PROVIDER, *STRATUM).agg(F.count(F.lit(1)).alias("n"), F.count_if("well").alias("r"))
    alike = Window.partitionBy(*STRATUM)
    n, p = F.col("n"), F.col("p")
    return (counts.withColumn("p", F.sum("r").over(alike) / F.sum("n").over(alike)).groupBy(PROVIDER)
            .agg(F.sum(n).alias("cases"), F.sum("r").alias("recovered"), F.sum(n * p).alias("expected"),
                 F.sqrt(F.sum(n * p * (1 - p))).alias("expected_sd"))
            .withColumn("ratio", safe_ratio(F.col("recovered"), F.col("expected"))))


def shrunken_provider_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's stepped-up and recovery rates with an estimate that doesn't mistake few cases for a difference."""
    model = TherapyModel(spark, data_dir, materialize_to=fresh_path(spark, "provider_rates_work"))
    recovered = (_recovery_cases(model.outcomes_and_predictors_with_flags())
                 .groupBy(PROVIDER, PATHWAY).agg(F.max("well").alias("well"))
                 .groupBy(PROVIDER).agg(F.count(F.lit(1)).alias("cases"), F.count_if("well").alias("events")))
    stepped = stepped_up_counts(model.pathway_intensities(), model.referrals).where("cases > 0")
    counts = recovered.withColumn("measure", F.lit("recovered")).unionByName(stepped.withColumn("measure", F.lit("stepped_up")))
    return shrunken_rates(counts, "measure", "cases", "events").select(
        PROVIDER, "measure", "cases", "events", "rate", "shrunken_rate", "standard_error")


def recovery_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and month, recoveries against those expected, with an alert once they have fallen clearly below.

    Cases are counted per provider, month and stratum before a stratum's overall
    recovery rate is taken from those counts.
    """
    model = TherapyModel(spark, data_dir, materialize_to=fresh_path(spark, "recovery_alerts_work"))
    completed = model.referrals.where("CompletedTreatment_Flag").groupBy(PATHWAY).agg(F.min(MONTH).alias(MONTH))
    counts = (_recovery_cases(model.outcomes_and_predictors_with_flags()).join(completed, PATHWAY)
              .groupBy(PROVIDER, MONTH, *STRATUM).agg(F.count(F.lit(1)).alias("n"), F.count_if("well").alias("r")))
    alike = Window.partitionBy(*STRATUM)
    return shift_alerts(monthly_evidence(counts.withColumn("p", F.sum("r").over(alike) / F.sum("n").over(alike))))


def frequent_care_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.05) -> DataFrame:
    """The event sequences that at least ``least_share`` of all pathways follow, and how many of those recovered."""
    lists = write_and_reload(event_lists(pathway_timeline(spark, data_dir)), fresh_path(spark, "event_lists"))
    found = write_and_reload(frequent_sequences(lists, least_share), fresh_path(spark, "sequences"))
    well = TherapyModel(spark, data_dir).pathway_outcomes().where("Recovery_Flag")
    recovered = count_followers(lists.join(well, PATHWAY, "left_semi"), found)
    return found.join(recovered, "events", "left").select(
        F.array_join("events", SEPARATOR).alias("sequence"), F.size("events").alias("events"), "pathways",
        (F.col("pathways") / F.lit(lists.count())).alias("share"), F.coalesce("followers", F.lit(0)).cast("long").alias("recovered"))
