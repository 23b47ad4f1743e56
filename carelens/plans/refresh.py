"""Monthly refresh of the pathway feature table.

The extracts arrive as monthly submissions. What a month adds is stored once, in
a folder of its own, and never touched again:

- the intensities of its appointments and internet-therapy days;
- its steps: newly counted contacts and earliest dates per pathway, newly counted
  appointments and patients per provider;
- its referral records, for baselines, last scores and provider links, and its
  patient records.

All of these combine by sums, minima, maxima or the month, so the feature
table as of any applied month is put together from the folders up to it. A
pathway or provider that a month changes takes its new state from then on; the
others keep theirs. A backlog of months is applied in one pass over its rows,
with the same folders as one month at a time.

Applied months are recorded once their folders are complete. After a stop, the
next run writes the unrecorded months again and goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import contacts as C
from carelens.operators import features as FT
from carelens.operators import pathways as P
from carelens.operators import providers as PR
from carelens.operators import referrals as R
from carelens.operators.persons import person_level_predictors
from carelens.session import fresh_path, stable_path
from carelens.sources.schemas import SCHEMAS
from carelens.sources.sinks import pending_months, read_applied_months, record_months, write_and_reload, write_months
from carelens.sources.tables import Extracts

MONTH, PATHWAY, PERSON, PROVIDER = "Unique_MonthID", "PathwayID", "Person_ID", "OrgID_Provider"
CONTACT = "Unique_CareContactID"


def month_tables(referrals: DataFrame, persons: DataFrame, contacts: DataFrame, intensities: DataFrame) -> dict[str, DataFrame]:
    """What months add, by table name. The last two inputs also hold the earlier rows that decide what is new."""
    oldest, greatest = "Age_RP_StartDate", ["Gender", "GenderIdentity", "GenderIdentitySameAtBirth",
                                            "IndicesOfDeprivationDecile", "IndicesOfDeprivationQuartile"]
    return {
        "pathway_steps": P.pathway_steps(intensities),
        "contact_steps": PR.contact_steps(intensities),
        "appointment_steps": PR.appointment_steps(contacts),
        "referrals": referrals,
        "persons": (persons.groupBy(PERSON, MONTH)
                    .agg(F.min(oldest).alias(oldest), *[F.max(c).alias(c) for c in greatest])),
    }


def apply_months(inputs: dict[str, DataFrame], months: list[int], state_path: str, first: bool) -> None:
    """Store what ``months`` add, given that all earlier months are stored; ``first`` if there are none."""
    in_months = F.col(MONTH).isin(months)
    new = {name: rows.where(in_months) for name, rows in inputs.items() if name != "activities"}

    def with_history(rows: DataFrame, *keys: str) -> DataFrame:
        """The months' rows and the earlier ones that share a key with them, which tell what is not new."""
        added = rows.where(in_months)
        earlier = [] if first else [rows.where(F.col(MONTH) < min(months))
                                    .join(added.select(key).distinct(), key, "left_semi").select(*rows.columns)
                                    for key in keys]
        return reduce(DataFrame.union, earlier, added)

    intensities = write_months(C.care_contact_intensities(new["contacts"], inputs["activities"], new["logs"]),
                               f"{state_path}/contact_intensities")
    tables = month_tables(new["referrals"], new["persons"], with_history(inputs["contacts"], CONTACT, PERSON),
                          with_history(intensities, CONTACT))
    for name, rows in tables.items():
        write_months(rows.where(in_months), f"{state_path}/{name}")


def read_feature_table(spark: SparkSession, state_path: str, as_of: int | None = None) -> DataFrame:
    """The feature table as of the last applied month, or of an earlier one."""
    applied = [m for m in read_applied_months(spark, f"{state_path}/applied_months") if as_of is None or m <= as_of]
    if not applied:
        raise ValueError("no month is applied yet")
    # a table to which no month added a row has no file to take its columns from
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    contacts = empty["care_contacts"]
    intensities = C.care_contact_intensities(contacts, empty["care_activities"], empty["internet_therapy_logs"])
    columns = month_tables(empty["referral_records"], empty["person_records"], contacts, intensities)

    def stored(name: str) -> DataFrame:
        return spark.read.schema(columns[name].schema).parquet(f"{state_path}/{name}").where(F.col(MONTH) <= max(applied))

    # written once: the features and the providers' stepped-up share both start from the classes
    pathways = write_and_reload(P.pathways_from_steps(stored("pathway_steps")), fresh_path(spark, "feature_table_work"))
    referrals = stored("referrals")
    providers = PR.metrics_from_steps(stored("appointment_steps"), stored("contact_steps"), pathways, referrals)
    return FT.outcomes_and_predictors(pathways, person_level_predictors(stored("persons")),
                                      R.initial_scores(referrals), R.last_scores(referrals), providers)


def refresh_feature_table(spark: SparkSession, inputs: dict[str, DataFrame], state_path: str,
                          through_month: int | None = None) -> DataFrame:
    """Apply every unapplied month up to ``through_month``, then return the feature table as of the last one.

    ``inputs`` holds the ``contacts``, ``activities``, ``logs``, ``referrals``
    and ``persons`` frames. Months come in order: one that is older than an
    applied month is an error, as later counts would have to change.
    """
    progress = f"{state_path}/applied_months"
    months = reduce(DataFrame.unionByName, [rows.select(MONTH) for name, rows in inputs.items() if name != "activities"])
    pending, first = pending_months(months, progress, through_month)
    if pending:
        apply_months(inputs, pending, state_path, first)
        record_months(spark, pending, progress)
    return read_feature_table(spark, state_path)


def feature_table_monthly_refresh(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Refresh the feature table month by month from a data folder's extracts."""
    ext = Extracts(spark, data_dir)
    inputs = {"contacts": ext.care_contacts, "activities": ext.care_activities, "logs": ext.internet_therapy_logs,
              "referrals": ext.referral_records, "persons": ext.person_records}
    state = state_path or stable_path(spark, "feature_table_by_month", data_dir)
    return refresh_feature_table(spark, inputs, state)
