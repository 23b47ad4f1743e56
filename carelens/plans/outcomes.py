"""Outcome, wait and case-mix analyses built on the pathway results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.contacts import ATTENDED_CODES, DID_NOT_ATTEND_CODE
from carelens.operators.common import join_null_safe, left_join_spreading_nulls, safe_ratio
from carelens.operators.pathways import PATHWAY_KEYS, STEPPED_CLASS
from carelens.operators.referrals import pathway_referral_dates
from carelens.operators.stats import exact_quantiles
from carelens.operators.waiting import waiting_list
from carelens.plans.therapy import TherapyModel
from carelens.session import fresh_path
from carelens.sources.schemas import OUTCOME_FLAGS

PATHWAY = "PathwayID"
# accuracy of the approximate percentiles: rank error at most 1/ACCURACY of the group size
PERCENTILE_ACCURACY = 10000


def _count_pathways(cond: Column | None = None, count: Callable[[Column], Column] = F.count_distinct) -> Column:
    """Pathways that meet a condition; ``F.count`` does for rows that name each pathway once."""
    return count(F.when(cond, F.col(PATHWAY)) if cond is not None else F.col(PATHWAY))


def _recovery_counts(count: Callable[[Column], Column] = F.count_distinct) -> list[Column]:
    eligible = F.col("Caseness_Flag") & F.col("CompletedTreatment_Flag")
    return [_count_pathways(count=count).alias("pathways"),
            _count_pathways(eligible, count).alias("eligible"),
            _count_pathways(eligible & F.col("Recovery_Flag"), count).alias("recovered")]


def _with_recovery_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("recovery_rate", safe_ratio(F.col("recovered"), F.col("eligible")))


def pathways_without_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathways whose first-contact month has no usable referral record.

    Usable records are first reduced to (pathway, record month) counts, so a
    pathway's join partners are bounded by its number of reporting months.
    """
    model = TherapyModel(spark, data_dir)
    months = (model.initial_scores().groupBy(PATHWAY, "RecordStartDate")
              .agg(F.count(F.lit(1)).alias("__n")))
    pi = model.pathway_intensities().select(*PATHWAY_KEYS, "first_contact")
    start, first = F.col("RecordStartDate"), F.col("first_contact")
    joined = pi.join(months, PATHWAY, "left")
    report = (joined.groupBy(*PATHWAY_KEYS, "first_contact")
              .agg(F.max(start == F.trunc(first, "month")).alias("__matched"),
                   F.coalesce(F.sum("__n"), F.lit(0)).alias("usable_records"),
                   F.max(F.when(start <= first, start)).alias("latest_before"),
                   F.min(F.when(start > first, start)).alias("earliest_after")))
    return (report.where(~F.coalesce(F.col("__matched"), F.lit(False)))
            .select(*PATHWAY_KEYS, "first_contact", "usable_records", "latest_before", "earliest_after"))


def pathway_treatment_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathway, the days from first to last contact and the treatment contacts."""
    summary = TherapyModel(spark, data_dir).pathway_summary()
    return summary.select(*PATHWAY_KEYS, "therapy_intensity", "contacts", "first_contact", "last_contact",
                          F.datediff("last_contact", "first_contact").alias("duration_days"))


def demographic_profile_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathways by intensity class, gender code and ten-year age band."""
    model = TherapyModel(spark, data_dir)
    joined = left_join_spreading_nulls(model.pathway_intensities(), model.person_level_predictors(),
                                       "Person_ID", F.col("PathwayID"))
    band = (F.floor(F.col("Age_ReferralRequest_ReceivedDate") / 10) * 10).cast("int")
    return (joined.withColumn("age_band", band)
            .groupBy("therapy_intensity", "Gender", "age_band")
            .agg(_count_pathways().alias("pathways")))


def stepped_care_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, pathways stepped up from low to high intensity and the days the step took."""
    features = TherapyModel(spark, data_dir).outcomes_and_predictors()
    steps = (features.where(F.col("therapy_intensity") == F.lit(STEPPED_CLASS))
             .select("OrgID_Provider", PATHWAY, "low_intensity_first_date", "high_intensity_first_date")
             .distinct()
             .withColumn("step_days", F.datediff("high_intensity_first_date", "low_intensity_first_date")))
    return (steps.groupBy("OrgID_Provider")
            .agg(_count_pathways().alias("stepped_pathways"),
                 F.avg("step_days").alias("mean_step_days"), F.max("step_days").alias("max_step_days")))


def recovery_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery and reliable-improvement rates per intensity class."""
    model = TherapyModel(spark, data_dir)
    joined = model.pathway_intensities().join(model.pathway_outcomes(), PATHWAY, "left")
    completed = F.col("CompletedTreatment_Flag")
    report = (joined.groupBy("therapy_intensity")
              .agg(*_recovery_counts(),
                   _count_pathways(completed & F.col("ReliableImprovement_Flag")).alias("improved"),
                   _count_pathways(completed).alias("__completed")))
    return (_with_recovery_rate(report)
            .withColumn("improvement_rate", safe_ratio(F.col("improved"), F.col("__completed")))
            .select("therapy_intensity", "pathways", "eligible", "recovered", "improved", "recovery_rate",
                    "improvement_rate"))


def recovery_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery rate by recoded presenting complaint and intensity class."""
    flagged = TherapyModel(spark, data_dir).outcomes_and_predictors_with_flags()
    return _with_recovery_rate(flagged.groupBy("PresentingComplaint", "therapy_intensity")
                               .agg(*_recovery_counts()))


def recovery_by_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery rate by the patient's deprivation decile."""
    flagged = TherapyModel(spark, data_dir).outcomes_and_predictors_with_flags()
    return _with_recovery_rate(flagged.groupBy("IndicesOfDeprivationDecile").agg(*_recovery_counts()))


def recovery_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery rate by gender code and ten-year age band at referral.

    The band is the age at referral rounded down to a multiple of ten; a
    missing age or gender stays a null group of its own. Counts are distinct
    pathways, so a pathway on several feature rows counts once per group.
    """
    flagged = TherapyModel(spark, data_dir).outcomes_and_predictors_with_flags()
    band = (F.floor(F.col("Age_ReferralRequest_ReceivedDate") / 10) * 10).cast("int")
    return _with_recovery_rate(flagged.withColumn("age_band", band)
                               .groupBy("Gender", "age_band").agg(*_recovery_counts()))


def recovery_by_internet_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery rate per intensity class, split by use of internet-enabled therapy.

    A pathway used it when any internet-therapy log row carries its PathwayID.
    The log is reduced to distinct pathway IDs before the join, so every
    feature row finds at most one partner.
    """
    model = TherapyModel(spark, data_dir)
    users = model.logs.select(PATHWAY).distinct().withColumn("__used", F.lit(True))
    joined = model.outcomes_and_predictors_with_flags().join(users, PATHWAY, "left")
    used = F.coalesce(F.col("__used"), F.lit(False)).alias("used_internet_therapy")
    return _with_recovery_rate(joined.groupBy("therapy_intensity", used).agg(*_recovery_counts()))


def score_change_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean baseline-to-last change in PHQ9, GAD and WSAS per intensity class."""
    features = TherapyModel(spark, data_dir).outcomes_and_predictors()
    aggs = []
    for short, measure in (("phq9", "PHQ9"), ("gad", "GAD"), ("wsas", "WSAS")):
        change = F.col(f"{measure}_FirstScore") - F.col(f"{measure}_LastScore")
        aggs += [F.count(change).alias(f"{short}_pairs"), F.avg(change).alias(f"mean_{short}_change")]
    return features.groupBy("therapy_intensity").agg(*aggs)


def provider_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: pathways, recovery and improvement rates, and its size metrics.

    The pathway classes feed both the feature table and the stepped-up share,
    so they are written once. The outcome flags belong to the pathway, so
    distinct rows name each of a provider's pathways once and plain counts do:
    several distinct counts would shuffle every row once for each of them.
    """
    model = TherapyModel(spark, data_dir, materialize_to=fresh_path(spark, "provider_outcomes_work"), shared=("pi",))
    flagged = model.outcomes_and_predictors_with_flags().where(F.col("OrgID_Provider").isNotNull())
    once = flagged.select("OrgID_Provider", PATHWAY, *OUTCOME_FLAGS).distinct()
    completed = F.col("CompletedTreatment_Flag")
    report = (once.groupBy("OrgID_Provider")
              .agg(*_recovery_counts(F.count),
                   _count_pathways(completed & F.col("ReliableImprovement_Flag"), F.count).alias("__improved"),
                   _count_pathways(completed, F.count).alias("__completed")))
    report = (_with_recovery_rate(report)
              .withColumn("improvement_rate", safe_ratio(F.col("__improved"), F.col("__completed"))))
    metrics = model.org_level_predictors().select("OrgID_Provider", "sessions_per_year", "proportion_stepped_up")
    return report.join(metrics, "OrgID_Provider", "left").select(
        "OrgID_Provider", "pathways", "eligible", "recovered", "recovery_rate", "improvement_rate",
        "sessions_per_year", "proportion_stepped_up")


def _waits(model: TherapyModel) -> DataFrame:
    referral = pathway_referral_dates(model.referrals)
    pi = model.pathway_intensities()
    treatment = F.least("low_intensity_first_date", "high_intensity_first_date")
    return (pi.join(referral, PATHWAY, "left")
            .select(*PATHWAY_KEYS, "referral_date",
                    F.datediff("first_contact", "referral_date").alias("days_to_first_contact"),
                    F.datediff(treatment, F.col("referral_date")).alias("days_to_treatment")))


def referral_to_treatment_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathway, days from referral to first contact and to first low- or high-intensity treatment."""
    return _waits(TherapyModel(spark, data_dir))


def provider_waits(pathways: DataFrame, baselines: DataFrame, referrals: DataFrame) -> DataFrame:
    """One row per (baseline provider, pathway) with the pathway's days from referral to its first contact.

    The baseline provider is the provider of a usable referral record in the
    calendar month of the first contact, as in the feature table; only that
    join is needed, not the whole table. A pathway recorded under several
    patient identifiers has several first contacts: each can name a provider,
    and the earliest of all gives the pathway's one wait.
    """
    baseline = (baselines.where(F.col("OrgID_Provider").isNotNull())
                .select(PATHWAY, F.col("RecordStartDate").alias("__month"), "OrgID_Provider"))
    providers = (pathways.select(PATHWAY, F.trunc("first_contact", "month").alias("__month"))
                 .join(baseline, [PATHWAY, "__month"]).select("OrgID_Provider", PATHWAY).distinct())
    wait = F.datediff("first_contact", "referral_date")
    waits = (pathways.groupBy(PATHWAY).agg(F.min("first_contact").alias("first_contact"))
             .join(pathway_referral_dates(referrals), PATHWAY)
             .select(PATHWAY, wait.alias("wait")).where(F.col("wait").isNotNull()))
    return providers.join(waits, PATHWAY).select("OrgID_Provider", PATHWAY, "wait")


def _provider_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    model = TherapyModel(spark, data_dir, materialize_to=fresh_path(spark, "provider_waits_work"), shared=("pi",))
    return provider_waits(model.pathway_intensities(), model.initial_scores(), model.referrals)


def provider_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, the exact median, 90th percentile and mean referral-to-first-contact wait."""
    pairs = _provider_waits(spark, data_dir)
    summary = exact_quantiles(pairs, "OrgID_Provider", "wait", {"median_wait": 0.5, "p90_wait": 0.9},
                              count="pathways", mean="mean_wait")
    return summary.select(
        "OrgID_Provider", "pathways", F.col("median_wait").cast("int"), F.col("p90_wait").cast("int"),
        "mean_wait")


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, approximate median and 90th percentile wait from mergeable quantile sketches."""
    pairs = _provider_waits(spark, data_dir)
    q = F.percentile_approx("wait", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (pairs.groupBy("OrgID_Provider")
            .agg(F.count(F.lit(1)).alias("pathways"), q.alias("__q"))
            .select("OrgID_Provider", "pathways", F.col("__q")[0].cast("int").alias("approx_median_wait"),
                    F.col("__q")[1].cast("int").alias("approx_p90_wait")))


def intensity_mix_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and first-contact month, pathways in each intensity class and their share."""
    features = TherapyModel(spark, data_dir).outcomes_and_predictors()
    with_month = features.withColumn("first_month", F.trunc("first_contact", "month"))
    keys = ["OrgID_Provider", "first_month"]
    per_class = with_month.groupBy(*keys, "therapy_intensity").agg(_count_pathways().alias("pathways"))
    totals = with_month.groupBy(*keys).agg(_count_pathways().alias("__total"))
    return (join_null_safe(per_class, totals, keys, "left")
            .select(*keys, "therapy_intensity", "pathways",
                    safe_ratio(F.col("pathways"), F.col("__total")).alias("share")))


def missed_appointments_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per therapy intensity class, booked, attended and missed appointments and the missed share.

    Shows whether pathways of one intensity lose more sessions to
    non-attendance. Appointments are every distinct appointment ID among a
    pathway's appointment rows, whatever their type or outcome; attended ones
    have a row coded 5 or 6, missed ones a row coded 3. Each pathway is first
    reduced to its three counts (a partial aggregation keyed by pathway and
    appointment), so the join with the pathway classes meets one row per
    pathway on each side. Pathways without any attended appointment or
    internet-therapy day have no class and form the null group.
    """
    model = TherapyModel(spark, data_dir)
    cid, code = F.col("Unique_CareContactID"), F.col("AttendOrDNACode")
    per_pathway = (model.contacts.groupBy(*PATHWAY_KEYS)
                   .agg(F.count_distinct(cid).alias("appointments"),
                        F.count_distinct(F.when(code.isin(*ATTENDED_CODES), cid)).alias("attended"),
                        F.count_distinct(F.when(code == F.lit(DID_NOT_ATTEND_CODE), cid)).alias("did_not_attend")))
    classes = model.pathway_intensities().select(*PATHWAY_KEYS, "therapy_intensity")
    rows = join_null_safe(per_pathway, classes, PATHWAY_KEYS, "left")
    report = (rows.groupBy("therapy_intensity")
              .agg(F.count(F.lit(1)).alias("pathways"), F.sum("appointments").alias("appointments"),
                   F.sum("attended").alias("attended"), F.sum("did_not_attend").alias("did_not_attend")))
    return report.withColumn("did_not_attend_rate", safe_ratio(F.col("did_not_attend"), F.col("appointments")))


def treatment_sessions_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment dose against recovery: contacts per pathway by intensity class and recovery.

    Among pathways at caseness that completed treatment before the outcome
    cutoff, per therapy intensity class and recovery flag: the number of
    pathways and the mean, exact median and exact 90th percentile of their
    treatment contacts (attended contacts other than assessments, as counted
    for the intensity class). Each side of the join holds one row per
    pathway, and the quantiles come from a per-group histogram of contact
    counts, so a large group costs no more than its distinct counts.
    """
    model = TherapyModel(spark, data_dir)
    eligible = (model.pathway_outcomes()
                .where(F.col("Caseness_Flag") & F.col("CompletedTreatment_Flag"))
                .select(PATHWAY, F.col("Recovery_Flag").alias("recovered")))
    rows = model.pathway_intensities().select(*PATHWAY_KEYS, "therapy_intensity", "contacts").join(eligible, PATHWAY)
    summary = exact_quantiles(rows, ["therapy_intensity", "recovered"], "contacts",
                              {"median_contacts": 0.5, "p90_contacts": 0.9}, count="pathways", mean="mean_contacts")
    return summary.select("therapy_intensity", "recovered", "pathways", "mean_contacts", "median_contacts",
                          "p90_contacts")


def waiting_list_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and month end, referred pathways not yet seen, and how many waited over 6 and 18 weeks."""
    model = TherapyModel(spark, data_dir)
    # two numbers, the first and last reporting month, bound the months reported
    first_month, last_month = model.referrals.agg(F.min("Unique_MonthID"), F.max("Unique_MonthID")).first()
    if first_month is None:
        # no referral records: an empty range of months
        first_month, last_month = 1, 0
    return waiting_list(model.referrals, model.care_contact_intensities(), first_month, last_month)


def recovery_rate_by_provider_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per baseline provider and month of last contact, completed pathways and their recovery rates.

    Counts pathways that completed treatment, by the calendar month of their
    last attended or internet contact: completed, eligible (also at caseness),
    recovered (eligible and recovered) and improved (reliable improvement).
    The month is joined from the pathway summary on (person, pathway), a null
    person matching a null person.
    """
    model = TherapyModel(spark, data_dir)
    completed = (model.outcomes_and_predictors_with_flags()
                 .where(F.col("OrgID_Provider").isNotNull() & F.col("CompletedTreatment_Flag"))
                 .select(*PATHWAY_KEYS, "OrgID_Provider", "Caseness_Flag", "Recovery_Flag",
                         "ReliableImprovement_Flag"))
    ends = model.pathway_summary().select(*PATHWAY_KEYS, F.trunc("last_contact", "month").alias("end_month"))
    rows = join_null_safe(completed, ends, PATHWAY_KEYS, "left")
    eligible = F.col("Caseness_Flag")
    report = (rows.groupBy("OrgID_Provider", "end_month")
              .agg(_count_pathways().alias("completed"),
                   _count_pathways(eligible).alias("eligible"),
                   _count_pathways(eligible & F.col("Recovery_Flag")).alias("recovered"),
                   _count_pathways(F.col("ReliableImprovement_Flag")).alias("improved")))
    return report.select(
        "OrgID_Provider", "end_month", "completed", "eligible", "recovered", "improved",
        safe_ratio(F.col("recovered"), F.col("eligible")).alias("recovery_rate"),
        safe_ratio(F.col("improved"), F.col("completed")).alias("improvement_rate"))
