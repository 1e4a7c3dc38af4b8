"""CSV folders: export a table with a fixed header and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit.session import checkpointed


def write_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace the CSV folder at ``path``: every part file starts with the header.

    Values are written as given (format them first); nulls become empty fields.
    """
    (df.select(*columns).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .option("quoteAll", False).csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder with a header, every column as text (no inference)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines: (file_name, modified, line_number, line).

    Files are read line by line in parallel splits, never whole. Within a
    task the lines of one split keep their order, so a line's number is the
    lines in earlier splits of its file plus its position in its split. The
    positions are fixed by a checkpoint before they are counted, and the
    per-split counts (one row per split) are summed along each file with a
    window whose partitions hold one row per split of a file.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_pos"))
    lines = checkpointed(raw)
    blocks = lines.groupBy("file_name", "block_start").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block_start", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    numbered = lines.join(starts, ["file_name", "block_start"])
    line_number = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.select("file_name", "modified", line_number.alias("line_number"), "line")
