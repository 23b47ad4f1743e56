"""Provider size and case-mix metrics.

Every ratio is true division returning a double, and a zero denominator gives
null. The per-year rates divide the monthly mean by 12 by default, which is
how the feature table has always defined them; ``true_yearly_rate=True``
multiplies by 12 instead, giving real yearly rates (144 times larger).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.codes import HIGH, LOW
from carelens.operators.common import safe_ratio
from carelens.operators.pathways import LOW_CLASS, STEPPED_CLASS

PROVIDER = "OrgID_Provider"
ORG_PREDICTOR_COLUMNS = [
    PROVIDER, "average_sessions_per_patient", "sessions_per_year", "proportion_stepped_up",
    "high_intensity_sessions_per_year", "low_intensity_sessions_per_year",
]


def _per_year(contacts: Column, months: Column, true_yearly_rate: bool) -> Column:
    monthly = safe_ratio(contacts, months)
    return monthly * F.lit(12.0) if true_yearly_rate else monthly / F.lit(12.0)


def appointment_metrics(contacts: DataFrame, true_yearly_rate: bool = False) -> DataFrame:
    """``average_sessions_per_patient`` and ``sessions_per_year``.

    The sum over patients of each patient's distinct appointments is the
    number of distinct (patient, appointment) pairs, a null patient being one
    more patient key. All counts are the sums of :func:`appointment_steps`,
    which shuffles each appointment once. As in :func:`org_level_predictors`,
    the null provider gets no ``sessions_per_year``.
    """
    stats = appointment_steps(contacts).groupBy(PROVIDER).agg(*[F.sum(name).alias(name) for name in APPOINTMENT_COUNTS])
    return stats.select(
        PROVIDER,
        safe_ratio(F.col("sessions"), F.col("patients")).alias("average_sessions_per_patient"),
        F.when(F.col(PROVIDER).isNotNull(),
               _per_year(F.col("appointments"), F.col("months"), true_yearly_rate)).alias("sessions_per_year"))


def stepped_up_counts(pathways: DataFrame, referrals: DataFrame) -> DataFrame:
    """Per provider, its low-or-stepped pathways (``cases``) and those stepped up (``events``).

    A pathway counts for every provider that reported it on any referral
    record. The pathway side is reduced to one row per pathway and the referral
    side to distinct (pathway, provider) pairs before the join, so the join
    cannot multiply rows and the distinct counts become plain sums.
    """
    cls = F.col("therapy_intensity")
    per_pathway = (pathways.groupBy("PathwayID")
                   .agg(F.max(cls == F.lit(STEPPED_CLASS)).alias("__stepped"),
                        F.max(cls.isin(STEPPED_CLASS, LOW_CLASS)).alias("__low_or_stepped")))
    providers = referrals.where(F.col(PROVIDER).isNotNull()).select("PathwayID", PROVIDER).distinct()
    return (per_pathway.join(providers, "PathwayID")
            .groupBy(PROVIDER)
            .agg(F.count_if("__low_or_stepped").alias("cases"), F.count_if("__stepped").alias("events")))


def proportion_stepped_up(pathways: DataFrame, referrals: DataFrame) -> DataFrame:
    """Share of a provider's low-or-stepped pathways that were stepped up; 0 for a provider without any."""
    share = F.coalesce(safe_ratio(F.col("events"), F.col("cases")), F.lit(0.0))
    return stepped_up_counts(pathways, referrals).select(PROVIDER, share.alias("proportion_stepped_up"))


def intensity_sessions_per_year(intensities: DataFrame, true_yearly_rate: bool = False) -> DataFrame:
    """High- and low-intensity contacts per reporting month of any intensity, annualised."""
    cid, intensity = F.col("Unique_CareContactID"), F.col("intensity")
    stats = (intensities.groupBy(PROVIDER)
             .agg(F.count_distinct(F.when(intensity == HIGH, cid)).alias("__high"),
                  F.count_distinct(F.when(intensity == LOW, cid)).alias("__low"),
                  F.count_distinct("Unique_MonthID").alias("__months")))
    return stats.select(
        PROVIDER,
        _per_year(F.col("__high"), F.col("__months"), true_yearly_rate).alias("high_intensity_sessions_per_year"),
        _per_year(F.col("__low"), F.col("__months"), true_yearly_rate).alias("low_intensity_sessions_per_year"))


def org_level_predictors(contacts: DataFrame, intensities: DataFrame, pathways: DataFrame,
                         referrals: DataFrame, true_yearly_rate: bool = False) -> DataFrame:
    """Five metrics for every provider named in the appointment table, null included.

    The provider tables hold one row per provider; adaptive execution
    broadcasts them at runtime once their measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise. A null provider
    matches nothing, so its row carries null in the last four columns.
    """
    return (appointment_metrics(contacts, true_yearly_rate)
            .join(proportion_stepped_up(pathways, referrals), PROVIDER, "left")
            .join(intensity_sessions_per_year(intensities, true_yearly_rate), PROVIDER, "left")
            .select(*ORG_PREDICTOR_COLUMNS))


MONTH = "Unique_MonthID"
#: Distinct counts of a provider's appointments, and of its contacts by intensity.
APPOINTMENT_COUNTS = ["months", "appointments", "patients", "sessions"]
CONTACT_COUNTS = ["intensity_months", "high_contacts", "low_contacts"]


def _first_seen(name: str, rows: DataFrame, key: str) -> DataFrame:
    """Per provider and month, how many distinct keys are there for the first time."""
    first = rows.where(F.col(key).isNotNull()).groupBy(PROVIDER, F.col(key).alias("__key")).agg(F.min(MONTH).alias(MONTH))
    return first.groupBy(PROVIDER, MONTH).agg(F.count(F.lit(1)).alias(name))


def _steps(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Counts per provider and month from several tables, as one table; 0 where a table has none."""
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(PROVIDER, MONTH)
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in names]))


def appointment_steps(contacts: DataFrame) -> DataFrame:
    """What each reporting month adds to a provider's distinct months, appointments, patients and sessions.

    Everything counts in the first month it is seen, so the distinct count up to
    any month is a sum of these rows, and a new month never recounts the old ones.
    Sessions are (patient, appointment) pairs, a null patient being one more. They
    are gathered by appointment, so the earliest of an appointment's sessions
    counts the appointment too, without another shuffle.
    """
    cid, person = "Unique_CareContactID", "Person_ID"
    sessions = (contacts.where(F.col(cid).isNotNull()).select(PROVIDER, cid, person, MONTH).repartition(PROVIDER, cid)
                .groupBy(PROVIDER, cid, person).agg(F.min(MONTH).alias(MONTH)))
    place = F.row_number().over(Window.partitionBy(PROVIDER, cid).orderBy(F.asc_nulls_last(MONTH)))
    counted = (sessions.withColumn("__place", place).groupBy(PROVIDER, MONTH)
               .agg(F.count_if(F.col("__place") == 1).alias("appointments"), F.count(F.lit(1)).alias("sessions")))
    return _steps([_first_seen("months", contacts, MONTH), _first_seen("patients", contacts, person), counted],
                  APPOINTMENT_COUNTS)


def contact_steps(intensities: DataFrame) -> DataFrame:
    """What each reporting month adds to a provider's distinct months with contacts, high and low ones.

    All three are counted in one pass over the contacts.
    """
    cid, intensity = F.col("Unique_CareContactID"), F.col("intensity")
    keys = {"intensity_months": F.col(MONTH), "high_contacts": F.when(intensity == HIGH, cid), "low_contacts": F.when(intensity == LOW, cid)}
    values = intensities.select(PROVIDER, MONTH, *[key.cast("string").alias(name) for name, key in keys.items()])
    first = (values.unpivot([PROVIDER, MONTH], list(keys), "name", "value").where(F.col("value").isNotNull())
             .groupBy(PROVIDER, "name", "value").agg(F.min(MONTH).alias(MONTH)))
    counts = first.groupBy(PROVIDER, MONTH).agg(*[F.count_if(F.col("name") == name).alias(name) for name in keys])
    return _steps([counts], CONTACT_COUNTS)


def metrics_from_steps(appointments: DataFrame, contacts: DataFrame, pathways: DataFrame, referrals: DataFrame) -> DataFrame:
    """:func:`org_level_predictors` of the months whose appointment and contact steps are given."""
    named = F.col(PROVIDER).isNotNull()
    counts, more = (steps.groupBy(PROVIDER).agg(*[F.sum(name).alias(name) for name in names])
                    for steps, names in ((appointments, APPOINTMENT_COUNTS), (contacts, CONTACT_COUNTS)))
    per_year = {"sessions_per_year": ("appointments", "months"),
                "high_intensity_sessions_per_year": ("high_contacts", "intensity_months"),
                "low_intensity_sessions_per_year": ("low_contacts", "intensity_months")}
    rates = [F.when(named, _per_year(F.col(n), F.col(months), False)).alias(rate) for rate, (n, months) in per_year.items()]
    average = safe_ratio(F.col("sessions"), F.col("patients")).alias("average_sessions_per_patient")
    return (counts.join(more, PROVIDER, "left").select(PROVIDER, average, *rates)
            .join(proportion_stepped_up(pathways, referrals), PROVIDER, "left")
            .select(*ORG_PREDICTOR_COLUMNS))


def provider_counts_to_date(steps: DataFrame) -> DataFrame:
    """Each provider's distinct months, appointments, patients and sessions up to every month that adds to them."""
    so_far = Window.partitionBy(PROVIDER).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select(PROVIDER, MONTH, *[F.sum(name).over(so_far).alias(name) for name in APPOINTMENT_COUNTS])
    return totals.withColumn("average_sessions_per_patient", safe_ratio(F.col("sessions"), F.col("patients")))
