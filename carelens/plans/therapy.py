"""Therapy-pathway jobs over the care extracts of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import contacts as C
from carelens.operators import features as FT
from carelens.operators import pathways as P
from carelens.operators import persons as PE
from carelens.operators import providers as PR
from carelens.operators import referrals as R
from carelens.functions.codes import recode_complaint
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import Extracts
from carelens.session import fresh_path


class TherapyModel:
    """The therapy results of one set of extracts, each built once per instance.

    Later results reuse the DataFrames of earlier ones. With ``materialize_to``
    the shared intermediates, by default the contact intensities ("cci"), the
    pathway summary ("summary") and the provider metrics ("org"), or those named in ``shared``, are written
    there once and read back: every later result starts from those files
    instead of repeating the appointment-to-procedure join,
    and the written files cut the lineage, so a lost executor costs a re-read
    rather than a recomputation.
    """

    SHARED = ("cci", "summary", "org")

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *, contacts=None,
                 activities=None, logs=None, referrals=None, persons=None,
                 materialize_to: str | None = None, shared: tuple[str, ...] | None = None):
        self.spark = spark
        self.materialize_to = materialize_to
        self.shared = self.SHARED if shared is None else shared
        ext = Extracts(spark, data_dir) if data_dir else None
        self.contacts = contacts if contacts is not None else ext.care_contacts
        self.activities = activities if activities is not None else ext.care_activities
        self.logs = logs if logs is not None else ext.internet_therapy_logs
        self.referrals = referrals if referrals is not None else ext.referral_records
        self._persons = persons if persons is not None else (ext.person_records if ext else None)
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            frame = build()
            if self.materialize_to and name in self.shared:
                frame = write_and_reload(frame, f"{self.materialize_to}/{name}")
            self._cache[name] = frame
        return self._cache[name]

    def reuse(self, name: str, written: DataFrame) -> None:
        """Let later results start from a written copy of the result kept under ``name``."""
        self._cache[name] = written

    @property
    def persons(self) -> DataFrame:
        return self._persons

    def care_contact_intensities(self) -> DataFrame:
        return self._memo("cci", lambda: C.care_contact_intensities(self.contacts, self.activities, self.logs))

    def pathway_summary(self) -> DataFrame:
        return self._memo("summary", lambda: P.classify_pathways(
            P.pathway_contact_summary(self.care_contact_intensities())))

    def pathway_intensities(self) -> DataFrame:
        return self._memo("pi", lambda: self.pathway_summary().select(*P.PATHWAY_INTENSITY_COLUMNS))

    def pathway_outcomes(self) -> DataFrame:
        return self._memo("outcomes", lambda: R.pathway_outcomes(self.referrals))

    def initial_scores(self) -> DataFrame:
        return self._memo("initial", lambda: R.initial_scores(self.referrals))

    def last_scores(self) -> DataFrame:
        return self._memo("last", lambda: R.last_scores(self.referrals))

    def person_level_predictors(self) -> DataFrame:
        return self._memo("persons", lambda: PE.person_level_predictors(self.persons))

    def org_level_predictors(self, true_yearly_rate: bool = False) -> DataFrame:
        return self._memo("org_true_rate" if true_yearly_rate else "org", lambda: PR.org_level_predictors(
            self.contacts, self.care_contact_intensities(), self.pathway_intensities(),
            self.referrals, true_yearly_rate))

    def outcomes_and_predictors(self, earlier_baseline: bool = False) -> DataFrame:
        return self._memo("features_earlier" if earlier_baseline else "features", lambda: FT.outcomes_and_predictors(
            self.pathway_intensities(), self.person_level_predictors(), self.initial_scores(),
            self.last_scores(), self.org_level_predictors(), earlier_baseline))

    def outcomes_and_predictors_with_flags(self) -> DataFrame:
        return self._memo("features_flags", lambda: FT.attach_outcomes(
            self.outcomes_and_predictors(), self.pathway_outcomes()))


def care_contact_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attended appointment and internet-therapy day with its therapy intensity."""
    return TherapyModel(spark, data_dir).care_contact_intensities()


def pathway_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treated pathway's intensity class, contact counts and milestone dates."""
    return TherapyModel(spark, data_dir).pathway_intensities()


def pathway_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathway, the outcome flags ever reached before July 2024 (month 1492)."""
    return TherapyModel(spark, data_dir).pathway_outcomes()


def initial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable monthly referral record with its baseline scores and complaint."""
    return TherapyModel(spark, data_dir).initial_scores()


def last_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathway, the scores of its latest usable record."""
    return TherapyModel(spark, data_dir).last_scores()


def person_level_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demographic row per patient."""
    return TherapyModel(spark, data_dir).person_level_predictors()


def org_level_predictors(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Five size and case-mix metrics per provider (per-year rates divided by 12).

    The contact intensities feed both the intensity rates and the pathway
    classes behind the stepped-up share, so they are written once under
    ``work_path`` (a new folder under the shared storage folder by default)
    rather than built twice.
    """
    work = work_path or fresh_path(spark, "org_level_predictors_work")
    return TherapyModel(spark, data_dir, materialize_to=work, shared=("cci",)).org_level_predictors()


def org_level_predictors_annualised(spark: SparkSession, data_dir: str,
                                    work_path: str | None = None) -> DataFrame:
    """The provider metrics with true yearly rates (monthly mean times 12), intermediates written once."""
    work = work_path or fresh_path(spark, "org_level_predictors_work")
    model = TherapyModel(spark, data_dir, materialize_to=work, shared=("cci",))
    return model.org_level_predictors(true_yearly_rate=True)


def presenting_complaint_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each presenting complaint of the usable records, its feature name and row count."""
    initial = TherapyModel(spark, data_dir).initial_scores()
    return (initial.groupBy("PresentingComplaint").agg(F.count(F.lit(1)).alias("rows"))
            .select("PresentingComplaint", recode_complaint(F.col("PresentingComplaint")).alias("complaint_name"),
                    "rows"))


def outcomes_and_predictors(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Build, publish and write the 45-column pathway feature table.

    Publishes the seven intermediate results as temporary views (``pathways``,
    ``pathway_intensities``, ``initial_scores``, ``last_scores``,
    ``person_level_predictors``, ``org_level_predictors`` and
    ``iapt_outcomes_and_predictors``), writes the table as Parquet to
    ``output_path`` (a new folder under the shared storage folder by default)
    and returns the written table.
    """
    target = output_path or fresh_path(spark, "outcomes_and_predictors")
    model = TherapyModel(spark, data_dir, materialize_to=f"{target}_work")
    features = model.outcomes_and_predictors()
    model.pathway_outcomes().createOrReplaceTempView("pathways")
    model.pathway_intensities().createOrReplaceTempView("pathway_intensities")
    model.initial_scores().createOrReplaceTempView("initial_scores")
    model.last_scores().createOrReplaceTempView("last_scores")
    model.person_level_predictors().createOrReplaceTempView("person_level_predictors")
    model.org_level_predictors().createOrReplaceTempView("org_level_predictors")
    written = write_and_reload(features, target)
    written.createOrReplaceTempView("iapt_outcomes_and_predictors")
    return written


def outcomes_and_predictors_with_flags(spark: SparkSession, data_dir: str,
                                       output_path: str | None = None) -> DataFrame:
    """Write and return the feature table with the four outcome flags attached."""
    target = output_path or fresh_path(spark, "outcomes_and_predictors_with_flags")
    model = TherapyModel(spark, data_dir, materialize_to=f"{target}_work")
    return write_and_reload(model.outcomes_and_predictors_with_flags(), target)


def outcomes_and_predictors_earlier_baseline(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write and return the feature table in which pathways without a record in their first month take the latest before it."""
    target = output_path or fresh_path(spark, "outcomes_and_predictors_earlier_baseline")
    model = TherapyModel(spark, data_dir, materialize_to=f"{target}_work")
    return write_and_reload(model.outcomes_and_predictors(earlier_baseline=True), target)


def pathway_intensity_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pathway's intensity class at the end of every reporting month, for trend reporting."""
    cci = TherapyModel(spark, data_dir).care_contact_intensities()
    # one number, the last reporting month, sets how far the classes run
    last_month = cci.agg(F.max("Unique_MonthID")).first()[0]
    return P.pathway_intensity_by_month(cci, last_month)
