"""Named queries over visit statistics and the incoming visit CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.operators import visits as v
from campaignkit.schemas import VISIT_COLUMNS, VISITS
from campaignkit.session import run_dir
from campaignkit.sources.csv_files import read_csv_text, write_csv
from campaignkit.sources.tables import overwrite, read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.parse_visit_lines(read_table(spark, tables_dir, "visit_csv_lines"))


def visit_csv_scan(spark, tables_dir):
    """Typed visit rows of every accepted CSV data line, columns bound by header name."""
    return v.accepted_visits(_parsed(spark, tables_dir))


def visit_line_rejects(spark, tables_dir):
    """Data lines that cannot be loaded, written to a quarantine folder and returned from it."""
    path = f"{run_dir(spark, 'visit-rejects')}/quarantine"
    overwrite(v.rejected_lines(_parsed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def visit_latest_per_user(spark, tables_dir):
    """The winning (last accepted) CSV line per user, with its file position."""
    latest = v.latest_per_user(_parsed(spark, tables_dir))
    return latest.select(*VISIT_COLUMNS, "file_name", "line_number")


def merge_visit_files(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Merge the CSV lines into ``user_interactions`` and write the merged table to ``out_path``."""
    target = read_table(spark, tables_dir, "user_interactions")
    latest = v.latest_per_user(_parsed(spark, tables_dir)).select(*VISIT_COLUMNS)
    overwrite(v.upsert(target, latest), out_path)
    return spark.read.schema(VISITS).parquet(out_path)


def visit_csv_upsert(spark, tables_dir):
    """user_interactions after the merge: the last accepted line per user wins, new users inserted."""
    return merge_visit_files(spark, tables_dir, f"{run_dir(spark, 'visit-upsert')}/user_interactions")


def visit_upsert_changes(spark, tables_dir):
    """Per user: whether the merge inserted, replaced or kept the row, and its accepted lines."""
    target = read_table(spark, tables_dir, "user_interactions")
    return v.upsert_changes(target, v.latest_per_user(_parsed(spark, tables_dir)))


def visit_summary_by_date(spark, tables_dir):
    """Per visit date: users and average page views, bounce rate and session duration."""
    return v.summary_by_date(read_table(spark, tables_dir, "user_interactions"))


def visit_csv_export(spark, tables_dir):
    """Export user_interactions to a CSV folder; return each row's CSV text as read back."""
    path = f"{run_dir(spark, 'visit-export')}/user_interactions_csv"
    write_csv(v.csv_text(read_table(spark, tables_dir, "user_interactions")), path, VISIT_COLUMNS)
    back = read_csv_text(spark, path, VISIT_COLUMNS)
    return back.select(F.col("user_id").cast("bigint").alias("user_id"), v.csv_line(VISIT_COLUMNS).alias("line"))


def session_duration_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of session duration (rank error below 0.01%)."""
    visits = read_table(spark, tables_dir, "user_interactions").where(F.col("session_duration").isNotNull())
    q = F.percentile_approx("session_duration", [0.5, 0.9], 10000)
    return visits.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
