"""Staff snapshots: yearly transitions, flow measures and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.periods import is_financial_year_end, month_ordinal, quarter_ordinal
from carelens.functions.workforce import age_band, flow_measures
from carelens.operators.common import safe_ratio
from carelens.sources.schemas import STAFF_SNAPSHOTS

PERSON, DATE, WTE = "Fact_Unique_NHS_Identifier", "Time_Tm_End_Date", "Fact_Contracted_WTE"
SUM_TYPE = "decimal(19,5)"
TRACKED = (("profession", "profession"), ("Occ_Occupation_Code", "Occ_Occupation_Code"),
           ("Org_Ocs_Code", "Org_Ocs_Code"))
TRANSITION_COLUMNS = [
    *STAFF_SNAPSHOTS.fieldNames(),
    "profession_From_Yearly_Working", "profession_To_Yearly_Working",
    "Occ_Occupation_Code_From_Yearly_Working", "Occ_Occupation_Code_To_Yearly_Working",
    "Org_Ocs_Code_From_Yearly_Working", "Org_Ocs_Code_To_Yearly_Working",
]
FLOW_COLUMNS = [
    DATE, PERSON, WTE, "profession", "profession_From_Yearly_Working", "profession_To_Yearly_Working",
    "Occ_Occupation_Code", "Occ_Occupation_Code_From_Yearly_Working",
    "Occ_Occupation_Code_To_Yearly_Working", "Org_Ocs_Code", "Org_Ocs_Code_From_Yearly_Working",
    "Org_Ocs_Code_To_Yearly_Working", "modAgeBand",
]
MEASURES = ["joiner", "joiner_NQ", "joiner_IR", "joiner_WLM", "remainer", "stayer", "churn_joiner",
            "churn_leaver", "leaver", "leaver55andOver", "leaverUnder55"]
JOINER_CATEGORIES = ["joiner_NQ", "joiner_IR", "joiner_WLM", "churn_joiner"]
# output name of each yearly time-series total, and the flow column it sums
SERIES_SUMS = {
    "fte": WTE, "joiners": "joiner", "WLM": "joiner_WLM", "NQ": "joiner_NQ", "IR": "joiner_IR",
    "remainers": "remainer", "stayers": "stayer", "leavers": "leaver",
    "leavers55andOver": "leaver55andOver", "leaversUnder55": "leaverUnder55",
    "churn_joiners": "churn_joiner", "churn_leavers": "churn_leaver",
}


def _sum(col: str, name: str):
    return F.sum(col).cast(SUM_TYPE).alias(name)


def yearly_transitions(snapshots: DataFrame) -> DataFrame:
    """Each distinct snapshot row with the posts held a year earlier and a year later.

    The earlier (later) values are the greatest non-null profession,
    occupation and organisation over the person's rows in the same calendar
    month of the previous (next) year; a gap year breaks the link. Rather than
    a window over each person's whole history, the per-(person, month) values
    are aggregated once and joined back twice, shifted by twelve months either
    way. The join keys include the month, so one person with very many rows
    still spreads over many join keys, and adaptive execution can split any
    skewed partition that remains.
    """
    rows = snapshots.distinct().withColumn("__period", month_ordinal(F.col(DATE)))
    per_month = (rows.groupBy(PERSON, "__period")
                 .agg(*[F.max(src).alias(src) for src, _ in TRACKED]))
    earlier = per_month.select(
        PERSON, (F.col("__period") + F.lit(12)).alias("__period"),
        *[F.col(src).alias(f"{name}_From_Yearly_Working") for src, name in TRACKED])
    later = per_month.select(
        PERSON, (F.col("__period") - F.lit(12)).alias("__period"),
        *[F.col(src).alias(f"{name}_To_Yearly_Working") for src, name in TRACKED])
    return (rows.join(earlier, [PERSON, "__period"], "left")
            .join(later, [PERSON, "__period"], "left")
            .select(*TRANSITION_COLUMNS))


def flow_analytics(transitions: DataFrame) -> DataFrame:
    """Each transition row's WTE attributed to the eleven flow measures, with its age band.

    A single projection: no shuffle.
    """
    band = age_band(F.col("Derived_Age_In_Years"))
    with_band = transitions.withColumn("modAgeBand", band)
    measures = flow_measures(F.col("modAgeBand"))
    return with_band.select(*FLOW_COLUMNS, *[measures[m].alias(m) for m in MEASURES])


def financial_year_ends(df: DataFrame) -> DataFrame:
    """Rows dated on the financial year end, 31 March."""
    return df.where(is_financial_year_end(F.col(DATE)))


def joiner_reconciliation(flows: DataFrame) -> DataFrame:
    """Per snapshot date, classified joiners' WTE against the sum of the four joiner categories.

    ``check`` is false where a row is counted in two categories. Newest date first.
    """
    classified = flows.where(F.greatest(*[F.col(c) > 0 for c in JOINER_CATEGORIES]))
    category_sum = sum((F.col(c) for c in JOINER_CATEGORIES[1:]), F.col(JOINER_CATEGORIES[0]))
    report = (classified.groupBy(F.col(DATE).alias("time_tm_end_date"))
              .agg(F.sum(WTE).cast(SUM_TYPE).alias("joiner_fte"),
                   F.sum(category_sum).cast(SUM_TYPE).alias("joiner_columns_sum")))
    return (report.withColumn("check", F.coalesce(F.col("joiner_fte") == F.col("joiner_columns_sum"),
                                                  F.lit(False)))
            .orderBy(F.col("time_tm_end_date").desc()))


def workforce_time_series(flows: DataFrame) -> DataFrame:
    """Financial-year-end totals of WTE and every flow, per profession.

    Ordered by profession, then newest date first. Partial aggregation keeps a
    dominant profession from loading one task.
    """
    return (financial_year_ends(flows)
            .groupBy(DATE, "profession")
            .agg(*[_sum(src, name) for name, src in SERIES_SUMS.items()])
            .orderBy(F.col("profession").asc_nulls_first(), F.col(DATE).desc()))


def double_counted_joiners(flows: DataFrame) -> DataFrame:
    """Rows counted both as wider-labour-market joiner and as churn joiner."""
    overcount = (F.col("joiner_WLM") + F.col("joiner_NQ") + F.col("joiner_IR") + F.col("churn_joiner")
                 - F.col(WTE))
    return (flows.where((F.col("joiner_WLM") > 0) & (F.col("churn_joiner") > 0))
            .select(DATE, PERSON, WTE, "profession", "profession_From_Yearly_Working",
                    overcount.cast("decimal(12,5)").alias("overcount")))


def profession_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Year-end WTE and headcount by profession a year earlier and profession now."""
    return (financial_year_ends(transitions)
            .groupBy(DATE, "profession_From_Yearly_Working", "profession")
            .agg(_sum(WTE, "fte"), F.count_distinct(PERSON).alias("headcount")))


def leaver_rates(series: DataFrame) -> DataFrame:
    """Share of year-end WTE leaving the workforce, and moving profession, within a year."""
    fte = F.col("fte")

    def rate(col: str):
        return F.when(fte != 0, safe_ratio(F.col(col), fte))

    return series.select(DATE, "profession", "fte", "leavers",
                         rate("leavers").alias("leaver_rate"),
                         rate("churn_leavers").alias("churn_out_rate"))


def workforce_age_profile(flows: DataFrame) -> DataFrame:
    """Year-end WTE, leaver WTE and headcount by profession and age band."""
    return (financial_year_ends(flows)
            .groupBy(DATE, "profession", "modAgeBand")
            .agg(_sum(WTE, "fte"), _sum("leaver", "leavers"),
                 F.count_distinct(PERSON).alias("headcount")))


def joiner_retention(flows: DataFrame) -> DataFrame:
    """Year-end joiners per profession and how many of them leave the workforce within a year.

    A joiner had no occupation a year earlier; a leaving joiner also has none
    a year later. Headcounts are distinct staff members, WTE sums are over the
    joiners' rows. The share is null where joiner WTE is zero. At the last
    year end of the data nobody can be seen a year later, so every joiner
    there counts as leaving.
    """
    joined = F.col("joiner") > 0
    leaving = joined & (F.col("leaver") > 0)
    report = (financial_year_ends(flows)
              .groupBy(DATE, "profession")
              .agg(F.count_distinct(F.when(joined, F.col(PERSON))).alias("joiners"),
                   _sum("joiner", "joiner_fte"),
                   F.count_distinct(F.when(leaving, F.col(PERSON))).alias("leaving_joiners"),
                   F.sum(F.when(leaving, F.col("leaver")).otherwise(F.lit(0))).cast(SUM_TYPE)
                   .alias("leaving_joiner_fte")))
    fte = F.col("joiner_fte")
    return report.withColumn("leaving_share", F.when(fte != 0, safe_ratio(F.col("leaving_joiner_fte"), fte)))


def organisation_moves(transitions: DataFrame) -> DataFrame:
    """Year-end staff in a different organisation from a year earlier, by origin and destination."""
    origin, dest = F.col("Org_Ocs_Code_From_Yearly_Working"), F.col("Org_Ocs_Code")
    return (financial_year_ends(transitions)
            .where(origin.isNotNull() & dest.isNotNull() & (origin != dest))
            .groupBy(DATE, "Org_Ocs_Code_From_Yearly_Working", "Org_Ocs_Code")
            .agg(F.count_distinct(PERSON).alias("movers"), _sum(WTE, "fte")))


def employment_spells(snapshots: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive quarter-end snapshots per staff member.

    A date continues a spell when its calendar quarter equals or directly
    follows the quarter of the person's previous date. The run detection
    works on distinct (person, quarter) pairs, so a person's window holds at
    most one row per quarter of the reporting span, however many rows the
    person has.
    """
    dates = snapshots.select(PERSON, DATE).distinct().withColumn("__q", quarter_ordinal(F.col(DATE)))
    quarters = dates.select(PERSON, "__q").distinct()
    by_person = Window.partitionBy(PERSON).orderBy("__q")
    gap = F.col("__q") - F.lag("__q").over(by_person)
    numbered = (quarters
                .withColumn("__new", F.when(gap.isNull() | (gap > 1), F.lit(1)).otherwise(F.lit(0)))
                .withColumn("spell_number",
                            F.sum("__new").over(by_person.rowsBetween(Window.unboundedPreceding, 0))
                            .cast("int")))
    return (dates.join(numbered.select(PERSON, "__q", "spell_number"), [PERSON, "__q"])
            .groupBy(PERSON, "spell_number")
            .agg(F.min(DATE).alias("spell_start"), F.max(DATE).alias("spell_end"),
                 F.count(DATE).alias("snapshots")))


def retention_curve(snapshots: DataFrame) -> DataFrame:
    """Per profession, the share of new staff still employed after each number of quarters.

    The Kaplan-Meier estimate over employment spells: a spell that reaches the
    last snapshot is still running and only counts as at risk. Spells of the
    first snapshot are left out, as their start is unknown. The windows run over
    one row per profession and number of quarters.
    """
    span = snapshots.agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")).first()
    professions = snapshots.groupBy(PERSON, F.col(DATE).alias("spell_start")).agg(F.max("profession").alias("profession"))
    running = F.col("spell_end") == F.lit(span["last"])
    quarters = (quarter_ordinal(F.col("spell_end")) - quarter_ordinal(F.col("spell_start")) + 1).cast("int")
    lasted = (employment_spells(snapshots).where(F.col("spell_start") > F.lit(span["first"]))
              .join(professions, [PERSON, "spell_start"])
              .groupBy("profession", quarters.alias("quarters"))
              .agg(F.count_if(~running).alias("ended"), F.count_if(running).alias("running")))
    by_length = Window.partitionBy("profession").orderBy("quarters")
    at_risk = F.sum(F.col("ended") + F.col("running")).over(by_length.rowsBetween(0, Window.unboundedFollowing))
    return (lasted.withColumn("at_risk", at_risk)
            .withColumn("retention", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length))
            .select("profession", "quarters", "at_risk", "ended", "running", "retention"))


def staff_fte_by_organisation(snapshots: DataFrame) -> DataFrame:
    """Headcount and WTE per organisation and snapshot date, over distinct rows."""
    return (snapshots.distinct()
            .groupBy("Org_Ocs_Code", DATE)
            .agg(F.count_distinct(PERSON).alias("headcount"), _sum(WTE, "fte")))


def joiner_sources_by_organisation(flows: DataFrame) -> DataFrame:
    """Year-end joiner WTE per organisation, split by where the joiners came from."""
    return (financial_year_ends(flows)
            .groupBy("Org_Ocs_Code", DATE)
            .agg(_sum(WTE, "fte"), _sum("joiner", "joiners"), _sum("joiner_NQ", "NQ"),
                 _sum("joiner_IR", "IR"), _sum("joiner_WLM", "WLM"),
                 _sum("churn_joiner", "churn_joiners")))


def turnover_by_organisation(flows: DataFrame) -> DataFrame:
    """Year-end WTE leaving the workforce or the organisation within a year, and its share."""
    dest, org = F.col("Org_Ocs_Code_To_Yearly_Working"), F.col("Org_Ocs_Code")
    report = (financial_year_ends(flows)
              .groupBy("Org_Ocs_Code", DATE)
              .agg(_sum(WTE, "fte"), _sum("leaver", "leavers"),
                   F.sum(F.when(dest.isNotNull() & (dest != org), F.col(WTE))).cast(SUM_TYPE)
                   .alias("moved_out")))
    leaving = F.coalesce(F.col("leavers"), F.lit(0)) + F.coalesce(F.col("moved_out"), F.lit(0))
    return report.withColumn("turnover_rate", F.when(F.col("fte") != 0, safe_ratio(leaving, F.col("fte"))))
