"""Pathway-level contact counts, milestone dates and the therapy-intensity class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.contacts import ASSESSMENT_TYPE, ASSESSMENT_TYPES
from carelens.functions.codes import HIGH, LOW

PATHWAY_KEYS = ["Person_ID", "PathwayID"]
PATHWAY_INTENSITY_COLUMNS = [
    "Person_ID", "PathwayID", "therapy_intensity", "contacts", "low_intensity_contacts",
    "high_intensity_contacts", "assessment_date", "first_contact", "low_intensity_first_date",
    "high_intensity_first_date",
]
HIGH_CLASS, LOW_CLASS, STEPPED_CLASS = "high", "low", "stepped"
NOT_STARTED_CLASS, UNASSIGNED_CLASS = "did not start treatment", "unassigned"


def is_treatment(app_type: Column) -> Column:
    # a treatment contact is anything but a pure assessment; a null type is not one
    return app_type.isNotNull() & (app_type != F.lit(ASSESSMENT_TYPE))


def pathway_contact_summary(intensities: DataFrame) -> DataFrame:
    """Distinct contact counts and earliest dates per (person, pathway).

    Two exact aggregation levels instead of several distinct counts: first one
    row per (person, pathway, contact) with flags and minimum dates, then sums
    and minima per pathway. Both levels aggregate partially on the map side,
    so a pathway with very many rows never lands in one task whole.
    Also returns ``last_contact``, the latest contact date.
    """
    app, intensity, date = F.col("AppType"), F.col("intensity"), F.col("CareContDate")
    treat = is_treatment(app)
    per_contact = (intensities
                   .groupBy("Person_ID", "PathwayID", "Unique_CareContactID")
                   .agg(F.max(treat).alias("is_treatment"),
                        F.max(treat & (intensity == LOW)).alias("is_low"),
                        F.max(treat & (intensity == HIGH)).alias("is_high"),
                        F.min(F.when(app.isin(*ASSESSMENT_TYPES), date)).alias("assessment_date"),
                        F.min(F.when(intensity == LOW, date)).alias("low_intensity_first_date"),
                        F.min(F.when(intensity == HIGH, date)).alias("high_intensity_first_date"),
                        F.min(date).alias("first_contact"),
                        F.max(date).alias("last_contact")))
    has_id = F.col("Unique_CareContactID").isNotNull()
    return (per_contact
            .groupBy(*PATHWAY_KEYS)
            .agg(F.count(F.when(has_id & F.col("is_treatment"), F.lit(1))).alias("contacts"),
                 F.count(F.when(has_id & F.col("is_low"), F.lit(1))).alias("low_intensity_contacts"),
                 F.count(F.when(has_id & F.col("is_high"), F.lit(1))).alias("high_intensity_contacts"),
                 F.min("assessment_date").alias("assessment_date"),
                 F.min("first_contact").alias("first_contact"),
                 F.min("low_intensity_first_date").alias("low_intensity_first_date"),
                 F.min("high_intensity_first_date").alias("high_intensity_first_date"),
                 F.max("last_contact").alias("last_contact")))


def therapy_intensity_class(min_contacts: int = 2) -> Column:
    """The ordered classification rules; the first true rule wins.

    A course of treatment is ``min_contacts`` or more contacts. A comparison
    with a null date is not true, which leaves such pathways ``unassigned``.
    """
    high_n, low_n = F.col("high_intensity_contacts"), F.col("low_intensity_contacts")
    high_d, low_d = F.col("high_intensity_first_date"), F.col("low_intensity_first_date")
    n = F.lit(min_contacts)
    return (F.when((high_n >= n) & (low_n < n), F.lit(HIGH_CLASS))
            .when((high_n >= n) & (high_d <= low_d), F.lit(HIGH_CLASS))
            .when((low_n >= n) & (high_n < n), F.lit(LOW_CLASS))
            .when((low_n >= n) & (high_n >= n) & (high_d > low_d), F.lit(STEPPED_CLASS))
            .when(F.col("contacts") < n, F.lit(NOT_STARTED_CLASS))
            .when((high_n < n) & (low_n < n), F.lit(NOT_STARTED_CLASS))
            .otherwise(F.lit(UNASSIGNED_CLASS)))


def classify_pathways(summary: DataFrame, min_contacts: int = 2) -> DataFrame:
    """Adds ``therapy_intensity`` to a pathway contact summary."""
    return summary.withColumn("therapy_intensity", therapy_intensity_class(min_contacts))


def pathway_intensities(intensities: DataFrame, min_contacts: int = 2) -> DataFrame:
    """Each pathway with a contact: its class, three counts and four milestone dates."""
    return classify_pathways(pathway_contact_summary(intensities), min_contacts).select(
        *PATHWAY_INTENSITY_COLUMNS)


AS_OF_COLUMNS = ["as_of_month", "Person_ID", "PathwayID", "therapy_intensity", "contacts",
                 "low_intensity_contacts", "high_intensity_contacts", "first_contact"]
COUNTS = ["contacts", "low_intensity_contacts", "high_intensity_contacts"]
DATES = ["assessment_date", "first_contact", "low_intensity_first_date", "high_intensity_first_date"]


def pathway_steps(intensities: DataFrame) -> DataFrame:
    """What each reporting month adds to a pathway: newly counted contacts, and the earliest dates on its rows.

    A contact counts from the first month in which it qualifies. So the counts
    up to any month are sums of these rows, and the milestone dates are minima.
    """
    app, intensity, date, month = F.col("AppType"), F.col("intensity"), F.col("CareContDate"), F.col("Unique_MonthID")
    treat = is_treatment(app)
    cid = F.col("Unique_CareContactID")
    counted = (intensities.where(cid.isNotNull())
               .groupBy(*PATHWAY_KEYS, "Unique_CareContactID")
               .agg(F.min(F.when(treat, month)).alias("contacts"),
                    F.min(F.when(treat & (intensity == LOW), month)).alias("low_intensity_contacts"),
                    F.min(F.when(treat & (intensity == HIGH), month)).alias("high_intensity_contacts"))
               .select(*PATHWAY_KEYS, F.explode(F.array(*[
                   F.struct(F.col(c).alias("month"), *[F.lit(int(c == d)).alias(d) for d in COUNTS]) for c in COUNTS
               ])).alias("new"))
               .where(F.col("new.month").isNotNull())
               .select(*PATHWAY_KEYS, F.col("new.month").alias("Unique_MonthID"), *[f"new.{c}" for c in COUNTS]))
    dated = intensities.select(
        *PATHWAY_KEYS, "Unique_MonthID", F.when(app.isin(*ASSESSMENT_TYPES), date).alias("assessment_date"),
        date.alias("first_contact"), F.when(intensity == LOW, date).alias("low_intensity_first_date"),
        F.when(intensity == HIGH, date).alias("high_intensity_first_date"))
    return (counted.unionByName(dated, allowMissingColumns=True)
            .groupBy(*PATHWAY_KEYS, "Unique_MonthID")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS],
                 *[F.min(d).alias(d) for d in DATES]))


def pathways_from_steps(steps: DataFrame, min_contacts: int = 2) -> DataFrame:
    """:func:`pathway_intensities` of the months whose steps are given."""
    summary = steps.groupBy(*PATHWAY_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.min(d).alias(d) for d in DATES])
    return classify_pathways(summary, min_contacts).select(*PATHWAY_INTENSITY_COLUMNS)


def pathway_intensity_by_month(intensities: DataFrame, last_month: int, min_contacts: int = 2) -> DataFrame:
    """Each pathway's class at the end of every reporting month up to ``last_month``.

    The class at month M uses only contact rows of months up to M. Instead of
    reclassifying once per month, the steps of a pathway's months are summed
    up in order; each state is repeated for the months until the pathway's
    next change. The running window holds one row per month of a pathway, so
    its size is bounded by the reporting span.
    """
    by_month = Window.partitionBy(*PATHWAY_KEYS).orderBy("Unique_MonthID")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    state = pathway_steps(intensities).select(
        *PATHWAY_KEYS, "Unique_MonthID",
        *[F.sum(c).over(so_far).alias(c) for c in COUNTS], *[F.min(d).over(so_far).alias(d) for d in DATES],
        (F.lead("Unique_MonthID").over(by_month) - F.lit(1)).alias("__until"))
    months = F.sequence(F.col("Unique_MonthID"), F.coalesce(F.col("__until"), F.lit(last_month)))
    return (state.withColumn("therapy_intensity", therapy_intensity_class(min_contacts))
            .withColumn("as_of_month", F.explode(months))
            .select(*AS_OF_COLUMNS))
