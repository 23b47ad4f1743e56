"""Reading the raw extracts from a data folder.

Each extract is stored as ``<folder>/<name>.parquet`` (a file or a folder of
part files). Reads use the declared schema once the table's own has been held
against it: a missing column or another type is an error that names the column,
not a column of nulls. Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; ValueError if the stored table doesn't have it.

    Further columns are ignored. Only the table's metadata is read here.
    """
    path = table_path(data_dir, name)
    stored = {field.name.lower(): field.dataType for field in spark.read.parquet(path).schema}
    for field in SCHEMAS[name]:
        found = stored.get(field.name.lower())
        if found != field.dataType:
            what = f"is {found.simpleString()}" if found else "is missing"
            raise ValueError(f"{path}: column {field.name} {what}, expected {field.dataType.simpleString()}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Extracts:
    """The extracts of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        frame = read_table(self.spark, self.data_dir, name)
        setattr(self, name, frame)
        return frame
