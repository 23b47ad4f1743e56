"""Extracts that may leave the organisation."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.disclosure import withhold_small_counts
from carelens.operators.release import pseudonym, withhold_small_groups
from carelens.plans.therapy import TherapyModel
from carelens.session import fresh_path
from carelens.sources.schemas import OUTCOME_FLAGS
from carelens.sources.sinks import write_and_reload

GROUP = ["age_band", "Gender", "IndicesOfDeprivationQuartile"]
RELEASED = ["therapy_intensity", "contacts", "PresentingComplaint", "PHQ9_FirstScore", "GAD_FirstScore", "WSAS_FirstScore",
            "PHQ9_LastScore", "GAD_LastScore", "WSAS_LastScore", *OUTCOME_FLAGS]


def release_features(features: DataFrame, secret: bytes) -> DataFrame:
    """Feature rows with outcomes as researchers may see them: no identifier, date or provider, no group under five patients."""
    band = (F.floor(F.col("Age_ReferralRequest_ReceivedDate") / 10) * 10).cast("int")
    rows = features.withColumn("age_band", band).select("Person_ID", "PathwayID", *GROUP, *RELEASED)
    return withhold_small_groups(rows, GROUP, "Person_ID").select(
        pseudonym(F.col("Person_ID"), secret, "patient").alias("patient_ref"),
        pseudonym(F.col("PathwayID"), secret, "pathway").alias("pathway_ref"), *GROUP, *RELEASED)


def research_extract(spark: SparkSession, data_dir: str, secret: bytes | None = None, output_path: str | None = None) -> DataFrame:
    """Write and return the feature table with outcomes in the form released to researchers.

    The same ``secret`` gives the same references again, so that later extracts can
    be linked to this one. Without one, a random secret is used and forgotten.
    """
    model = TherapyModel(spark, data_dir, materialize_to=fresh_path(spark, "research_extract_work"),
                         shared=("cci", "summary", "features_flags"))
    released = release_features(model.outcomes_and_predictors_with_flags(), secret or secrets.token_bytes(32))
    return write_and_reload(released, output_path or fresh_path(spark, "research_extract"))


def publishable_completions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write and return completed treatments per provider and complaint with totals, small counts withheld for good.

    No count under five can be worked out from the published ones. A null
    complaint is counted like any other; totals are the sums of the cells.
    """
    model = TherapyModel(spark, data_dir, materialize_to=fresh_path(spark, "publishable_completions_work"))
    completed = model.outcomes_and_predictors_with_flags().where("CompletedTreatment_Flag and OrgID_Provider is not null")
    cells = write_and_reload(completed.groupBy("OrgID_Provider", "PresentingComplaint")
                             .agg(F.count_distinct("PathwayID").alias("pathways")), fresh_path(spark, "completions"))
    table = withhold_small_counts(cells, "OrgID_Provider", "PresentingComplaint", "pathways")
    named = table.replace({"row": "provider", "column": "complaint"}, subset="level")
    return write_and_reload(named, output_path or fresh_path(spark, "publishable_completions"))
