"""The pathway-level feature table: intensity, demographics, scores and provider metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.codes import recode_complaint
from carelens.operators.common import left_join_spreading_nulls
from carelens.operators.pathways import PATHWAY_INTENSITY_COLUMNS
from carelens.operators.persons import PERSON_PREDICTOR_COLUMNS
from carelens.sources.schemas import OUTCOME_FLAGS, score_columns

FEATURE_COLUMNS = [
    *PATHWAY_INTENSITY_COLUMNS,
    *PERSON_PREDICTOR_COLUMNS[1:],
    "OrgID_Provider", "ReferralRequestReceivedDate", "PresentingComplaintHigherCategory",
    "PresentingComplaintLowerCategory", "ADSM", *score_columns("First"), "WSAS_FirstScore",
    *score_columns("Last"), "WSAS_LastScore",
    "PresentingComplaint",
    "sessions_per_year", "average_sessions_per_patient", "proportion_stepped_up",
    "high_intensity_sessions_per_year", "low_intensity_sessions_per_year",
]


def with_latest_baseline_month(pathways: DataFrame, initial: DataFrame) -> DataFrame:
    """Adds ``baseline_month``: the latest month up to that of the first contact with a usable record, or null.

    Records are reduced to a pathway's distinct months before the join, so a
    pathway meets at most as many rows as it has reporting months.
    """
    month = F.trunc("first_contact", "month")
    months = initial.select("PathwayID", "RecordStartDate").distinct()
    latest = (pathways.select("PathwayID", month.alias("__first")).distinct().join(months, "PathwayID")
              .where("RecordStartDate <= __first").groupBy("PathwayID", "__first").agg(F.max("RecordStartDate").alias("baseline_month")))
    return pathways.withColumn("__first", month).join(latest, ["PathwayID", "__first"], "left").drop("__first")


def pathway_scores(pathways: DataFrame, initial: DataFrame, last: DataFrame, earlier_baseline: bool = False) -> DataFrame:
    """Each classified pathway with its baseline record and last scores.

    The baseline is every usable record of the pathway whose reporting month
    is the calendar month of the first contact: none leaves the baseline null,
    two duplicate the pathway. With ``earlier_baseline`` a pathway without a
    record in that month takes those of the latest month before it.

    The month is compared as a range, so that both joins are keyed by pathway
    alone and the rows with their scores aren't shuffled between them.
    """
    month = F.trunc(pathways["first_contact"], "month")
    if earlier_baseline:
        pathways, month = with_latest_baseline_month(pathways, initial), F.col("baseline_month")
    baseline = initial.select(
        F.col("PathwayID").alias("__b_pathway"), F.col("RecordStartDate").alias("__b_start"),
        *[F.col(c) for c in [
            "OrgID_Provider", "ReferralRequestReceivedDate", "PresentingComplaintHigherCategory",
            "PresentingComplaintLowerCategory", "ADSM", *score_columns("First"), "WSAS_FirstScore"]],
        F.col("PresentingComplaint").alias("__complaint"))
    with_baseline = pathways.join(
        baseline,
        (pathways["PathwayID"] == baseline["__b_pathway"])
        & (baseline["__b_start"] >= month) & (baseline["__b_start"] <= month),
        "left")
    scored = (with_baseline.join(last, "PathwayID", "left")
              .withColumn("PresentingComplaint", recode_complaint(F.col("__complaint"))))
    return scored.select(*[c for c in FEATURE_COLUMNS if c in scored.columns])


def attach_demographics(features: DataFrame, persons: DataFrame) -> DataFrame:
    """Adds the patient's demographics; rows with a null person match nothing and are spread by pathway."""
    return left_join_spreading_nulls(features, persons, "Person_ID", F.col("PathwayID"))


def attach_provider_metrics(features: DataFrame, providers: DataFrame) -> DataFrame:
    """Adds the provider metrics through the baseline record's provider.

    A null provider (a pathway without a baseline) matches nothing; those rows
    are spread by pathway rather than gathered into one join partition.
    """
    return (left_join_spreading_nulls(features, providers, "OrgID_Provider", F.col("PathwayID"))
            .select(*FEATURE_COLUMNS))


def outcomes_and_predictors(pathways: DataFrame, persons: DataFrame, initial: DataFrame,
                            last: DataFrame, providers: DataFrame, earlier_baseline: bool = False) -> DataFrame:
    """Join the pathway classes to demographics, baseline and last scores and provider metrics."""
    # demographics first, while the rows are narrow
    scores = pathway_scores(attach_demographics(pathways, persons), initial, last, earlier_baseline)
    return attach_provider_metrics(scores, providers)


def attach_outcomes(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Adds the four outcome flags by pathway; every feature row is kept as it is."""
    return features.join(outcomes.select("PathwayID", *OUTCOME_FLAGS), "PathwayID", "left").select(
        *features.columns, *OUTCOME_FLAGS)
