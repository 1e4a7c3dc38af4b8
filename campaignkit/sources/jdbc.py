"""JDBC databases: partitioned reads, pushed-down queries and bulk writes.

Connection settings (url, user, password, driver) come from the caller; none
are stored here. A whole-table read is split into ranges of a numeric column
read in parallel; without a partition column JDBC reads the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.operators.cleaning import window_start


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, num_partitions: int = 64,
               lower_bound: int | None = None, upper_bound: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, in ``num_partitions`` ranges of ``partition_column`` when given.

    Missing bounds are taken from one ``min``/``max`` query run in the database.
    Rows outside the bounds are still read (the first and last ranges are open).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    reader = reader.options(**properties)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = read_query(spark, url, f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                                        f"FROM {table}", properties).collect()[0]
        lower_bound = bounds["lo"] if lower_bound is None else lower_bound
        upper_bound = bounds["hi"] if upper_bound is None else upper_bound
    if lower_bound is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", int(lower_bound))
            .option("upperBound", int(upper_bound) + 1).option("numPartitions", num_partitions).load())


def read_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Run ``query`` inside the database and return its rows."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite",
                batch_size: int = 10_000, num_partitions: int | None = None,
                column_types: str | None = None) -> None:
    """Write ``df`` to a database table in batched inserts from parallel tasks.

    ``overwrite`` replaces the table, schema included; ``append`` adds rows;
    ``ignore`` creates the table only when it is absent. ``num_partitions``
    caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size).options(**properties)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def create_table_if_absent(spark: SparkSession, url: str, table: str, schema, properties: dict) -> None:
    """Create an empty typed table unless it exists, keeping existing rows."""
    write_table(spark.createDataFrame([], schema), url, table, properties, mode="ignore")


def campaign_totals_query(table: str, as_of, days: int = 30) -> str:
    """SQL run in the database: window sums by campaign id and name, without cleaning."""
    start = window_start(as_of, days).isoformat()
    return (f"SELECT id, name, SUM(CAST(impressions AS BIGINT)) AS impressions, "
            f"SUM(CAST(clicks AS BIGINT)) AS clicks, "
            f"SUM(CAST(conversions AS DECIMAL(18,6))) AS conversions, "
            f"SUM(CAST(cost AS DECIMAL(18,6))) AS cost FROM {table} "
            f"WHERE date >= DATE '{start}' GROUP BY id, name")


def table_roundtrip(spark: SparkSession, campaigns: DataFrame, url: str, table: str, properties: dict,
                    num_partitions: int = 64) -> DataFrame:
    """Overwrite a database table with ``campaigns`` and read it back in parallel id ranges."""
    write_table(campaigns, url, table, properties)
    return read_table(spark, url, table, properties, partition_column="id", num_partitions=num_partitions)


def query_totals_in_database(spark: SparkSession, url: str, table: str, properties: dict, as_of,
                             days: int = 30) -> DataFrame:
    """The campaign-totals query executed by the database, typed like ``campaign_totals``."""
    return typed_totals(read_query(spark, url, campaign_totals_query(table, as_of, days), properties))




def typed_totals(rows: DataFrame) -> DataFrame:
    """Campaign totals as returned by a database, cast to the published types."""
    return rows.select(F.col("id").cast("bigint"), "name", F.col("impressions").cast("bigint"),
                       F.col("clicks").cast("bigint"), F.col("conversions").cast("double"),
                       F.col("cost").cast("double"))
