"""Build every analysis result and publish it under its fixed name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import workforce as W
from carelens.plans.therapy import TherapyModel
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import read_table


def publish_analysis_views(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the eight analysis results, publish each as a temporary view, and count them.

    Each result is written under ``output_path`` and its view reads the
    written table, replacing any earlier view of that name. The feature table
    is built from the results written before it. Returns one row per view with
    its row count.
    """
    root = output_path or fresh_path(spark, "analysis_views")
    model = TherapyModel(spark, data_dir, materialize_to=f"{root}/_work")
    # view name: how to build the result, and what the model calls it if later results use it
    results = {
        "pathways": (model.pathway_outcomes, None),
        "pathway_intensities": (model.pathway_intensities, "pi"),
        "initial_scores": (model.initial_scores, "initial"),
        "last_scores": (model.last_scores, "last"),
        "person_level_predictors": (model.person_level_predictors, "persons"),
        "org_level_predictors": (model.org_level_predictors, "org"),
        "iapt_outcomes_and_predictors": (model.outcomes_and_predictors, None),
        "flow_analytics": (lambda: W.flow_analytics(W.yearly_transitions(read_table(spark, data_dir, "staff_snapshots"))), None),
    }
    counts = []
    for name, (build, step) in results.items():
        written = write_and_reload(build(), f"{root}/{name}")
        if step:
            model.reuse(step, written)
        written.createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("view_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)
