"""Patient demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON_PREDICTOR_COLUMNS = [
    "Person_ID", "Age_ReferralRequest_ReceivedDate", "Gender", "GenderIdentity",
    "GenderIdentitySameAtBirth", "IndicesOfDeprivationDecile", "IndicesOfDeprivationQuartile",
]


def person_level_predictors(persons: DataFrame) -> DataFrame:
    """One row per patient, each column reduced on its own over all the patient's records.

    The lowest age, and the greatest gender codes (code-point order) and
    deprivation values; one output row may therefore mix records.
    """
    return (persons.groupBy("Person_ID")
            .agg(F.min("Age_RP_StartDate").alias("Age_ReferralRequest_ReceivedDate"),
                 F.max("Gender").alias("Gender"),
                 F.max("GenderIdentity").alias("GenderIdentity"),
                 F.max("GenderIdentitySameAtBirth").alias("GenderIdentitySameAtBirth"),
                 F.max("IndicesOfDeprivationDecile").alias("IndicesOfDeprivationDecile"),
                 F.max("IndicesOfDeprivationQuartile").alias("IndicesOfDeprivationQuartile"))
            .select(*PERSON_PREDICTOR_COLUMNS))
