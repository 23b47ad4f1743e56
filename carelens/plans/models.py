"""Recovery models on the pathway feature table, trained with Spark ML.

Recovery is defined for pathways that reached caseness and completed
treatment, so both models train on those rows with a known recovery flag.
Only baseline information is used (intensity class, contact counts,
demographics, first scores, complaint and provider metrics); last scores
would leak the outcome. Training is distributed: the optimiser aggregates
gradients over all partitions, so no part of the table passes through the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.therapy import TherapyModel
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload

NUMERIC = ["contacts", "low_intensity_contacts", "high_intensity_contacts", "Age_ReferralRequest_ReceivedDate",
           "IndicesOfDeprivationDecile", "PHQ9_FirstScore", "GAD_FirstScore", "WSAS_FirstScore",
           "sessions_per_year", "average_sessions_per_patient", "proportion_stepped_up"]
CATEGORICAL = ["therapy_intensity", "Gender", "PresentingComplaint"]
# one pathway in five, chosen by a hash of its id, is held out for evaluation
HOLDOUT_BUCKETS, HOLDOUT_BUCKET = 5, 0


def _prepared(features: DataFrame) -> DataFrame:
    eligible = F.col("Caseness_Flag") & F.col("CompletedTreatment_Flag") & F.col("Recovery_Flag").isNotNull()
    prepared = features.select(
        "Person_ID", "PathwayID", *CATEGORICAL,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.coalesce(eligible, F.lit(False)).alias("eligible"),
        F.col("Recovery_Flag").cast("double").alias("label"),
        (F.pmod(F.xxhash64("PathwayID"), F.lit(HOLDOUT_BUCKETS)) == HOLDOUT_BUCKET).alias("held_out"))
    for c in CATEGORICAL:
        prepared = prepared.withColumn(c, F.coalesce(F.col(c), F.lit("missing")))
    return prepared


def _written_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared feature table, built and written once: every training step reads it again."""
    work = fresh_path(spark, "recovery_models_work")
    model = TherapyModel(spark, data_dir, materialize_to=work)
    return write_and_reload(_prepared(model.outcomes_and_predictors_with_flags()), f"{work}/prepared")


def _pipeline(standardize: bool, interpretable: bool) -> Pipeline:
    """Median imputation, one-hot categories and a logistic regression.

    For prediction, categories unseen in training get their own slot. For
    interpretation, the most common level of each category is the reference
    (its column is dropped), so each coefficient compares a level with it.
    """
    imputed = [f"{c}_imputed" for c in NUMERIC]
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_onehot" for c in CATEGORICAL]
    invalid = "error" if interpretable else "keep"
    stages = [
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid=invalid,
                      stringOrderType="frequencyAsc" if interpretable else "frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True, handleInvalid=invalid),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", standardization=standardize,
                           maxIter=100, regParam=0.0 if not standardize else 0.01),
    ]
    return Pipeline(stages=stages)


def recovery_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature-table row with its modelled probability of recovery.

    Trained on the eligible rows outside the held-out fifth; ``held_out``
    marks rows the model never saw, for evaluation.
    """
    features = _written_features(spark, data_dir)
    train = features.where(F.col("eligible") & ~F.col("held_out"))
    model = _pipeline(standardize=True, interpretable=False).fit(train)
    scored = model.transform(features.withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    return scored.select(
        "Person_ID", "PathwayID", "therapy_intensity", "eligible", "held_out",
        F.when(F.col("eligible"), F.col("label").cast("boolean")).alias("Recovery_Flag"),
        vector_to_array("probability")[1].alias("recovery_probability"))


def intensity_predictors_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of recovery for each intensity class and predictor, adjusted for the others.

    An unpenalised logistic regression on unstandardised features, so each
    odds ratio is per unit of its predictor, and for a categorical level it
    compares that level with the most common one.
    """
    features = _written_features(spark, data_dir)
    train = features.where(F.col("eligible"))
    model = _pipeline(standardize=False, interpretable=True).fit(train)
    lr = model.stages[-1]
    # the feature names come from the output schema; nothing is computed for them
    attrs = model.transform(train).schema["features"].metadata["ml_attr"]["attrs"]
    names = sorted([a for group in attrs.values() for a in group], key=lambda a: a["idx"])
    rows = [("intercept", float(lr.intercept))]
    rows += [(a["name"], float(c)) for a, c in zip(names, lr.coefficients.toArray())]
    # one row per model term: a few dozen numbers built from the fitted coefficients
    return spark.createDataFrame(
        [(term, coef, math.exp(coef)) for term, coef in rows],
        "term string, coefficient double, odds_ratio double")
