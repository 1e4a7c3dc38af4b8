"""Parquet tables in a folder, read with declared column types.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
part files). Writes replace or extend a table folder; a table is never
overwritten while it is being read, so merges write a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campaignkit.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (no inference)."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, or an empty one with its declared schema where there is none yet."""
    if path_exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> bool:
    """Create an empty typed table at ``path`` unless one exists; True when created."""
    if path_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``, schema included."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwritten(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, for tables that a job reads several times."""
    overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete version of the versioned table at ``path``; None without any."""
    if not path_exists(spark, path):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    complete = [int(n.removeprefix("version-")) for n in names
                if n.startswith("version-") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return max(complete, default=None)


def write_version(df: DataFrame, path: str, version: int | None = None) -> str:
    """Write ``df`` as the next (or the given) version of the table at ``path`` and return that version's folder.

    Earlier versions stay, so ``df`` may read the current one, and readers see
    the new version only once it is complete.
    """
    if version is None:
        version = (newest_version(df.sparkSession, path) or 0) + 1
    target = f"{path}/version-{version}"
    overwrite(df, target)
    return target


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` in one bulk write."""
    df.write.mode("append").parquet(path)


def overwrite_if_nonempty(df: DataFrame, path: str) -> bool:
    """Replace the table only when ``df`` has rows; otherwise keep the previous table.

    ``isEmpty`` stops at the first row, so the check costs one partial scan.
    """
    if df.isEmpty():
        return False
    overwrite(df, path)
    return True


def overwrite_catalog_table(df: DataFrame, name: str, path: str, range_columns: list[str] | None = None,
                            ranges: int | None = None) -> None:
    """Replace catalog table ``name`` (files at ``path``) with ``df``, schema included.

    With ``range_columns`` the rows are range-partitioned first, so every file
    holds one contiguous range of them and a later read scans the ranges in
    parallel tasks. Columns after the first divide the rows of a frequent key.
    """
    if range_columns:
        df = df.repartitionByRange(*([ranges] if ranges else []), *range_columns)
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)


def publish_to_catalog(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` show the finished Parquet files at ``path``, with their schema; no data moves."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
