"""Loading headed CSV extracts.

Three ways in, for three situations:

- ``load_csv``: any headed file, column types inferred from the contents (an
  extra pass over the data; use a declared schema for large extracts).
- ``load_csv_typed``: a declared schema, so codes keep leading zeros and
  dates and booleans are typed.
- ``load_first_csv``: the first ``*.csv`` directly in a folder, every column
  as text exactly as written.

Quoted fields may contain commas; a doubled quote inside a quoted field reads
as one quote. Empty fields are null; quoted empty fields are empty text. Fields spanning lines need
``multi_line=True``, which stops Spark from splitting a file between tasks,
so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelens.sources.sinks import file_system

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


#: Stands for null unless the caller names a text. With Spark's default, the empty text, quoted empty fields are null too.
NO_TEXT = "\0"


def _reader(spark: SparkSession, multi_line: bool, null_value: str | None):
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("nullValue", NO_TEXT if null_value is None else null_value))


def load_csv(spark: SparkSession, path: str, schema: StructType | None = None, *,
             multi_line: bool = False, null_value: str | None = None) -> DataFrame:
    """Load headed CSV; types are inferred unless a schema is given."""
    reader = _reader(spark, multi_line, null_value)
    if schema is not None:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    return reader.option("inferSchema", "true").csv(path)


def load_csv_typed(spark: SparkSession, path: str, schema: StructType, *,
                   multi_line: bool = False) -> DataFrame:
    """Load headed CSV parsed to a declared schema; a value that does not parse fails the job."""
    return load_csv(spark, path, schema, multi_line=multi_line)


def first_csv_path(spark: SparkSession, folder: str) -> str:
    """The smallest path of the ``*.csv`` files directly in a folder; subfolders are not searched.

    Hidden files, whose names start with a dot or an underscore, don't count: Spark never reads them.
    """
    files, target = file_system(spark, folder)
    if not files.exists(target):
        raise FileNotFoundError(f"no such folder: {folder}")
    found = [entry.getPath() for entry in files.listStatus(target) if entry.isFile()]
    paths = [path.toString() for path in found if path.getName().endswith(".csv") and path.getName()[0] not in "._"]
    if not paths:
        raise FileNotFoundError(f"no CSV file directly in {folder}")
    return min(paths)


def load_first_csv(spark: SparkSession, folder: str, *, multi_line: bool = False) -> DataFrame:
    """Load the first CSV file of a folder with every column as text; raise if there is none."""
    return _reader(spark, multi_line, None).csv(first_csv_path(spark, folder))
