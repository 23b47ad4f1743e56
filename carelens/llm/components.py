"""Connected components of a graph given as links, without holding any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload


def _pull_up(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its least neighbour, or to itself if that is less."""
    both = links.union(links.select("low", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("low"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("node"), F.least("node", "low").alias("low"))
        .distinct()
    )


def _pull_in(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the least of these."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    smaller = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), "least")
    return smaller.union(least).distinct().toDF("node", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; the root is the least node that it can reach.

    ``links`` has two columns of one ordered type; order, repeats, loops and nulls
    don't matter. Each step turns paths into stars, so the steps grow with the
    logarithm of the longest path. They are written to the shared folder, which
    keeps the plan short and lets a lost executor's share be read again.
    """
    spark = links.sparkSession
    one, other = links.columns
    links = links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("low")
    )
    before = None
    while True:
        links = write_and_reload(links.distinct() if before is None else links, fresh_path(spark, "components"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("low", "root")
        before = state
        links = _pull_in(_pull_up(links))
