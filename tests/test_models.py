"""Recovery models: held-out discrimination and a consistent odds-ratio table."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelens.plans.models import intensity_predictors_model, recovery_outcome_model
from carelens.plans.therapy import TherapyModel


def test_recovery_model_beats_chance_on_held_out_pathways(spark, sf001):
    scored = recovery_outcome_model(spark, sf001).persist()
    assert scored.count() == TherapyModel(spark, sf001).outcomes_and_predictors().count()
    held = scored.where("eligible and held_out").select(
        F.col("recovery_probability").alias("rawPrediction"), F.col("Recovery_Flag").cast("double").alias("label"))
    assert held.count() > 100
    auc = BinaryClassificationEvaluator().evaluate(held)
    assert auc > 0.6
    bounds = scored.agg(F.min("recovery_probability"), F.max("recovery_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_odds_ratios_are_exponentiated_coefficients(spark, sf001):
    table = intensity_predictors_model(spark, sf001).collect()
    terms = {r["term"]: r for r in table}
    assert "intercept" in terms
    assert any(t.startswith("therapy_intensity_onehot_") for t in terms)
    for r in table:
        assert math.isclose(r["odds_ratio"], math.exp(r["coefficient"]), rel_tol=1e-12)
    # the most common intensity class is the reference level and has no term of its own
    counts = (TherapyModel(spark, sf001).outcomes_and_predictors_with_flags()
              .where(F.col("Caseness_Flag") & F.col("CompletedTreatment_Flag") & F.col("Recovery_Flag").isNotNull())
              .groupBy("therapy_intensity").count().orderBy(F.desc("count")).first())
    assert f"therapy_intensity_onehot_{counts['therapy_intensity']}" not in terms


def test_scores_start_from_the_written_features(spark, data_root):
    files = recovery_outcome_model(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all("/prepared/" in f for f in files)
