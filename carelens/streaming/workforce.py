"""Streaming financial-year workforce series.

A year-end row's flows depend on the person's snapshots a year before and a
year after, so a snapshot arriving late can revise up to three year ends: its
own and those one year either side. Each micro-batch appends the new rows to
a table of received snapshots (partitioned by date), then recomputes only the
affected year ends from the received rows of the surrounding months and
rewrites those date partitions of the series. Received rows are deduplicated
when the transitions are built, so replaying a batch after a failure changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.periods import is_financial_year_end
from carelens.operators import workforce as W
from carelens.session import stable_path
from carelens.sources.schemas import STAFF_SNAPSHOTS
from carelens.sources.tables import table_path
from carelens.streaming.common import read_stream, run_until_caught_up

SERIES_COLUMNS = [W.DATE, "profession", *W.SERIES_SUMS]


def year_end_series(received: DataFrame, year_ends: list) -> DataFrame:
    """The series rows of the given year ends, from the received snapshots around them."""
    date = F.col(W.DATE)
    lows = [F.trunc(F.add_months(F.lit(d), -12), "month") for d in year_ends]
    highs = [F.last_day(F.add_months(F.lit(d), 12)) for d in year_ends]
    around = received.where(F.greatest(*[(date >= lo) & (date <= hi) for lo, hi in zip(lows, highs)]))
    flows = W.flow_analytics(W.yearly_transitions(around)).where(date.isin(*year_ends))
    return (flows.groupBy(W.DATE, "profession")
            .agg(*[F.sum(src).cast(W.SUM_TYPE).alias(name) for name, src in W.SERIES_SUMS.items()]))


def run_workforce_series_stream(spark: SparkSession, snapshots_path: str, state_path: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the year-end workforce series current; returns the maintained series."""
    received_path, series_path = f"{state_path}/received", f"{state_path}/series"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("append").partitionBy(W.DATE).parquet(received_path)
            date = F.col(W.DATE)
            candidates = F.array(*[F.make_date(F.year(date) + F.lit(k), F.lit(3), F.lit(31)) for k in (-1, 0, 1)])
            # a few year-end dates per batch reach the driver
            affected = [row[0] for row in
                        batch.where(F.month(date) == 3).select(F.explode(candidates).alias("d")).distinct().collect()]
            if not affected:
                return
            received = spark.read.schema(STAFF_SNAPSHOTS).parquet(received_path).select(*STAFF_SNAPSHOTS.fieldNames())
            (year_end_series(received, affected).select(*SERIES_COLUMNS)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(W.DATE).parquet(series_path))
        finally:
            batch.unpersist()

    snapshots = read_stream(spark, snapshots_path, STAFF_SNAPSHOTS, max_files_per_trigger)
    run_until_caught_up(snapshots, f"{state_path}/checkpoint", handle, output_mode="append")
    return (spark.read.parquet(series_path).select(*SERIES_COLUMNS)
            .where(is_financial_year_end(F.col(W.DATE))))


def workforce_series_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Stream the staff snapshots of a data folder into a maintained year-end series."""
    state = state_path or stable_path(spark, "workforce_series_stream", data_dir)
    return run_workforce_series_stream(spark, table_path(data_dir, "staff_snapshots"), state)
