"""Workforce-flow jobs over the staff snapshots of one data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import planning
from carelens.operators import workforce as W
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import read_table
from carelens.session import fresh_path


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_snapshots")


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.flow_analytics(W.yearly_transitions(_snapshots(spark, data_dir)))


def _march_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions of March rows, enough for year-end reports: a row is only linked to the same month of other years."""
    return W.yearly_transitions(_snapshots(spark, data_dir).where(F.month(W.DATE) == 3))


def _march_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.flow_analytics(_march_transitions(spark, data_dir))


def yearly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct snapshot row with the profession, occupation and organisation a year either side."""
    return W.yearly_transitions(_snapshots(spark, data_dir))


def flow_analytics(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write and return the flow table, partitioned by snapshot date."""
    return write_and_reload(_flows(spark, data_dir), output_path or fresh_path(spark, "flow_analytics"),
                            partition_by=[W.DATE])


def joiner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date, whether joiners' WTE equals the sum of the joiner categories."""
    return W.joiner_reconciliation(_flows(spark, data_dir))


def workforce_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial-year-end WTE and flow totals by profession."""
    return W.workforce_time_series(_march_flows(spark, data_dir))


def double_counted_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows counted both as wider-labour-market joiner and as churn joiner."""
    return W.double_counted_joiners(_flows(spark, data_dir))


def profession_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end WTE and headcount from each earlier profession to each current one."""
    return W.profession_transition_matrix(_march_transitions(spark, data_dir))


def leaver_rate_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of year-end WTE leaving within a year, per profession."""
    return W.leaver_rates(W.workforce_time_series(_march_flows(spark, data_dir)))


def joiner_retention_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end joiners per profession and the share of their WTE that leaves within a year."""
    return W.joiner_retention(_march_flows(spark, data_dir))


def workforce_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end WTE, leaver WTE and headcount by profession and age band."""
    return W.workforce_age_profile(_march_flows(spark, data_dir))


def organisation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end moves between organisations, by origin and destination."""
    return W.organisation_moves(_march_transitions(spark, data_dir))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of consecutive quarter-end snapshots per staff member."""
    return W.employment_spells(_snapshots(spark, data_dir))


def staff_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new staff still employed after each number of quarters, per profession."""
    return W.retention_curve(_snapshots(spark, data_dir))


def staff_fte_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and WTE per organisation and snapshot date."""
    return W.staff_fte_by_organisation(_snapshots(spark, data_dir))


def joiner_sources_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end joiner WTE per organisation by source."""
    return W.joiner_sources_by_organisation(_march_flows(spark, data_dir))


def turnover_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end WTE leaving the workforce or the organisation, and its share."""
    return W.turnover_by_organisation(_march_flows(spark, data_dir))


def workforce_projection(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Each profession's WTE ``years`` beyond the latest financial year end, if the last year's flows repeat."""
    columns = [W.DATE, "profession", planning.EARLIER, W.WTE]
    # Each year builds on the one before: written, every step starts from a few rows.
    kept = lambda rows: write_and_reload(rows, fresh_path(spark, "projection_work"))
    wte, rates, intake = map(kept, planning.profession_flows(kept(_march_flows(spark, data_dir).select(*columns))))
    ahead = [wte]
    for _ in range(years):
        ahead.append(kept(planning.project_year(ahead[-1], rates, intake)))
    return reduce(DataFrame.unionByName, ahead).select("year_end", "profession", "wte")


def workforce_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year end, organisation and profession: joiners, leavers, moves and changed hours that make up the change in WTE."""
    return planning.workforce_change_bridge(_snapshots(spark, data_dir))
