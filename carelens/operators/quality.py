"""Data-quality checks on the raw extracts.

Distinct-row counts group on every column, so nulls compare equal, and the
partial aggregation collapses repeated rows on the map side before any
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.codes import activity_intensity
from carelens.functions.periods import date_to_month_id, month_id_to_date
from carelens.functions.scores import range_checked_columns
from carelens.operators.common import distinct_rows_with_counts
from carelens.sources.schemas import IDENTIFYING_COLUMNS


def repeated_key_groups(df: DataFrame, keys: list[str], extra_counts: dict | None = None) -> DataFrame:
    """Keys with two or more rows: the row count and the count of distinct whole rows.

    ``extra_counts`` maps an output name to a boolean column; it counts the
    rows (repeats included) for which the column is true.
    """
    extra_counts = extra_counts or {}
    counted = distinct_rows_with_counts(df)
    for name, cond in extra_counts.items():
        counted = counted.withColumn(f"__{name}", F.when(cond, F.col("__copies")).otherwise(F.lit(0)))
    return (counted.groupBy(*keys)
            .agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 *[F.sum(f"__{name}").alias(name) for name in extra_counts])
            .where(F.col("rows") >= 2))


def orphan_care_activities(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Procedure rows whose (appointment, pathway) appears on no appointment row."""
    keys = contacts.select("Unique_CareContactID", "PathwayID").distinct()
    return activities.join(keys, ["Unique_CareContactID", "PathwayID"], "left_anti")


def procedure_code_profile(activities: DataFrame) -> DataFrame:
    """Each distinct procedure code: rows, appointments, intensity, and intensity once trimmed."""
    code = F.col("CodeProcAndProcStatus")
    return (activities.groupBy("CodeProcAndProcStatus")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Unique_CareContactID").alias("contacts"))
            .select("CodeProcAndProcStatus", "rows", "contacts",
                    activity_intensity(code).alias("intensity"),
                    activity_intensity(F.trim(code)).alias("trimmed_intensity")))


def conflicting_person_records(persons: DataFrame) -> DataFrame:
    """Patients whose records disagree on gender, gender identity or deprivation decile."""
    distinct = persons.distinct()
    report = (distinct.groupBy("Person_ID")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_distinct("Gender").alias("gender_values"),
                   F.count_distinct("GenderIdentity").alias("identity_values"),
                   F.count_distinct("IndicesOfDeprivationDecile").alias("decile_values"),
                   F.min("Age_RP_StartDate").alias("age_min"),
                   F.max("Age_RP_StartDate").alias("age_max")))
    return report.where((F.col("gender_values") > 1) | (F.col("identity_values") > 1)
                        | (F.col("decile_values") > 1))


def profession_spelling_variants(snapshots: DataFrame) -> DataFrame:
    """Professions written in several ways once trimmed and lower-cased.

    ``main_spelling`` is the raw value with most rows, ties to the smallest.
    """
    normal = F.lower(F.regexp_replace(F.col("profession"), r"(?U)^\s+|\s+$", ""))
    per_spelling = (snapshots.where(F.col("profession").isNotNull())
                    .groupBy("profession").agg(F.count(F.lit(1)).alias("__rows"))
                    .withColumn("normal_profession", normal))
    best = F.min(F.struct((-F.col("__rows")).alias("n"), F.col("profession").alias("p")))
    return (per_spelling.groupBy("normal_profession")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("__rows").alias("rows"), best.alias("__best"))
            .where(F.col("spellings") >= 2)
            .select("normal_profession", "spellings", "rows", F.col("__best.p").alias("main_spelling")))


def input_profile(name: str, df: DataFrame) -> DataFrame:
    """One row for one extract: rows, distinct rows, rows with a null key, rows repeating a key.

    Rows are first collapsed to distinct rows with counts, then to key groups
    (nulls grouping together), then to one row, so every step is a partial
    aggregation.
    """
    keys = list(IDENTIFYING_COLUMNS[name])
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (distinct_rows_with_counts(df)
               .groupBy(*keys)
               .agg(F.sum("__copies").alias("__n"), F.count(F.lit(1)).alias("__d"))
               .withColumn("__null", null_key))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("__d"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("__null"), F.col("__n") - F.lit(1))), F.lit(0)).cast("long")
        .alias("repeated_key_rows"))


def out_of_range_scores(referrals: DataFrame) -> DataFrame:
    """One row per (record, out-of-range score column): which column and its value."""
    checked = range_checked_columns()
    pairs = F.array(*[F.struct(F.lit(name).alias("score_column"), F.col(name).alias("score"),
                               ((F.col(name) < lo) | (F.col(name) > hi)).alias("bad"))
                      for name, (lo, hi) in checked.items()])
    return (referrals.select("PathwayID", "Unique_MonthID", F.explode(pairs).alias("__s"))
            .where(F.col("__s.bad"))
            .select("PathwayID", "Unique_MonthID", F.col("__s.score_column").alias("score_column"),
                    F.col("__s.score").alias("score")))


def clean_referrals(referrals: DataFrame) -> DataFrame:
    """Records with no out-of-range score; a null score is valid."""
    bad = reduce(lambda a, b: a | b,
                 [F.coalesce((F.col(n) < lo) | (F.col(n) > hi), F.lit(False))
                  for n, (lo, hi) in range_checked_columns().items()])
    return referrals.where(~bad)


def month_coverage(name: str, df: DataFrame, entity: str) -> DataFrame:
    """Rows and distinct entities per reporting month of one extract."""
    return (df.groupBy("Unique_MonthID")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(entity).alias("entities"))
            .select(F.lit(name).alias("table_name"), "Unique_MonthID",
                    month_id_to_date(F.col("Unique_MonthID")).alias("month_start"), "rows", "entities"))


def late_reported_contacts(contacts: DataFrame) -> DataFrame:
    """Appointment rows reported in another month than the one they took place in."""
    late = (F.col("Unique_MonthID") - date_to_month_id(F.col("CareContDate"))).cast("int")
    return (contacts.withColumn("months_late", late)
            .where(F.col("months_late") != 0)
            .groupBy("OrgID_Provider", "months_late")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Unique_CareContactID").alias("contacts")))
