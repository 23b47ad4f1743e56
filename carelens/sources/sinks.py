"""Writing results and merging updates into stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "overwrite") -> DataFrame:
    """Write a result as Parquet and return the written table.

    Reading the written table back cuts the lineage: later actions start from
    the files instead of recomputing the plan, and a lost executor costs only
    a re-read.
    """
    if partition_by:
        # Rows of one folder gather into few tasks of about the advisory size:
        # adaptive execution merges small partitions and splits a folder
        # holding very many rows, instead of every task writing a small file
        # into every folder.
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    else:
        writer = df.write.mode(mode)
    # static: a rerun into the same folder leaves no folder of an earlier result behind
    writer.option("partitionOverwriteMode", "static").parquet(path)
    # partition columns come back last; restore the result's own column order
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


STEP = "__step"

#: Steps after which a keyed table is written anew as one base, so that reads stay cheap.
COMPACT_AFTER = 12

#: Folders written by this process; only these are ever removed.
_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system's object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _recorded(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the completely written steps or bases of a keyed table.

    A folder counts once Spark has put its success mark there, which it does
    last. Only a missing table gives an empty list; any other failure raises.
    """
    files, marks = file_system(spark, f"{path}/{kind}-*/_SUCCESS")
    return sorted(int(m.getPath().getParent().getName().split("-")[1]) for m in files.globStatus(marks) or [])


def read_keyed_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The current rows of a table written by :func:`upsert_by_key`; None if there is none yet.

    A key's rows are those of the latest recorded step that has it.
    """
    bases, steps = _recorded(spark, path, "base"), _recorded(spark, path, "step")
    base = bases[-1:]
    folders = [(n, f"{path}/base-{n}") for n in base]
    folders += [(n, f"{path}/step-{n}") for n in steps if not base or n > base[0]]
    if not folders:
        return None
    schema = spark.read.parquet(folders[0][1]).schema
    parts = [spark.read.schema(schema).parquet(folder).withColumn(STEP, F.lit(n)) for n, folder in folders]
    if len(parts) == 1:
        return parts[0].drop(STEP)
    latest = F.max(STEP).over(Window.partitionBy(*keys))
    return reduce(DataFrame.union, parts).withColumn("__latest", latest).where(f"{STEP} = __latest").drop(STEP, "__latest")


def upsert_by_key(updates: DataFrame, path: str, keys: list[str], combine=None) -> None:
    """Merge rows into a Parquet table by key: a row replaces the stored rows with the same key.

    Keys compare null-safely. Only the changed rows are written, to a new folder
    that readers use once it is complete. A stop before that leaves the table as
    it was, and the next update overwrites the unfinished folder. ``combine``
    makes the rows to write from the stored table (None at first) and the
    updates. Every ``COMPACT_AFTER`` steps the table is written anew as a base;
    folders that it replaces are removed if this process wrote them.
    """
    spark = updates.sparkSession
    steps, bases = _recorded(spark, path, "step"), _recorded(spark, path, "base")
    number = max([0, *steps, *bases]) + 1
    changed = combine(read_keyed_table(spark, path, keys), updates) if combine else updates
    _write(changed, f"{path}/step-{number}")
    since = [n for n in steps if n > max([0, *bases])]
    if len(since) + 1 >= COMPACT_AFTER:
        _write(read_keyed_table(spark, path, keys), f"{path}/base-{number}")
        replaced = [f"{path}/step-{n}" for n in [*steps, number]] + [f"{path}/base-{n}" for n in bases]
        for folder in _written.intersection(replaced):
            files, target = file_system(spark, folder)
            files.delete(target, True)
            _written.remove(folder)


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.mode("overwrite").parquet(folder)
    _written.add(folder)


def record_months(spark: SparkSession, months: list[int], path: str) -> None:
    """Note months as applied."""
    spark.createDataFrame([(m,) for m in months], "month int").coalesce(1).write.mode("append").parquet(path)


def read_applied_months(spark: SparkSession, path: str) -> set[int]:
    """The months noted so far; a few hundred at most. Only a missing folder means none."""
    files, target = file_system(spark, path)
    return {row.month for row in spark.read.schema("month int").parquet(path).collect()} if files.exists(target) else set()


def write_months(rows: DataFrame, path: str, month: str = "Unique_MonthID") -> DataFrame:
    """Write rows to a folder per month, replacing those months only, and return the whole table."""
    (rows.hint("rebalance", month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(month).parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pending_months(rows: DataFrame, progress: str, through: int | None = None) -> tuple[list[int], bool]:
    """The months of a one-column table that aren't noted as applied, in order, and whether none is noted yet.

    A month older than an applied one is an error: what was stored since would have to change.
    """
    # the distinct reporting months (a few hundred at most) reach the driver
    months = sorted(r[0] for r in rows.distinct().collect() if r[0] is not None and (through is None or r[0] <= through))
    done = read_applied_months(rows.sparkSession, progress)
    pending = [m for m in months if m not in done]
    if pending and done and pending[0] < max(done):
        raise ValueError(f"month {pending[0]} arrived after month {max(done)} was applied")
    return pending, not done
