"""Extracts that lack a declared column, or hold it in another type, are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import read_table


def _store(spark, folder, change):
    rows = spark.createDataFrame([], SCHEMAS["discharge_records"])
    change(rows).write.parquet(f"{folder}/discharge_records.parquet")


def test_missing_column_is_named(spark, scratch):
    _store(spark, scratch, lambda rows: rows.drop("EndOfCareReason"))
    with pytest.raises(ValueError, match="EndOfCareReason is missing"):
        read_table(spark, scratch, "discharge_records")


def test_retyped_column_is_named(spark, scratch):
    _store(spark, scratch, lambda rows: rows.withColumn("Unique_MonthID", F.col("Unique_MonthID").cast("string")))
    with pytest.raises(ValueError, match="Unique_MonthID is string, expected int"):
        read_table(spark, scratch, "discharge_records")


def test_further_columns_are_ignored(spark, scratch):
    _store(spark, scratch, lambda rows: rows.withColumn("note", F.lit("x")))
    assert read_table(spark, scratch, "discharge_records").columns == SCHEMAS["discharge_records"].names
