"""Row-level analytics job: every cleaned fact row with its cost per click and
conversion ratio, published as table ``analytics``; anomalous rows are
published as a second table, ``row_anomalies``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.operators.cleaning import drop_duplicate_rows, fill_nulls
from campaignkit.operators.metrics import row_level_metrics
from campaignkit.sources.tables import overwrite


@dataclass
class RowAnalysis:
    analytics_path: str
    anomalies_path: str


def row_anomalies(rows: DataFrame, multiplier: float = 3.0, ratio_limit: float = 1.0) -> DataFrame:
    """Rows with cpc above ``multiplier`` times the mean cpc, or a conversion ratio above ``ratio_limit``."""
    # Unrounded per-row values: the mean is a double average over all rows.
    mean_cpc = rows.agg(F.avg("cpc")).scalar()
    flag = (F.col("cpc") > F.lit(multiplier) * mean_cpc) | (F.col("conversion_rate") > F.lit(ratio_limit))
    return rows.where(F.coalesce(flag, F.lit(False)))


def run_row_analysis(spark: SparkSession, campaigns: DataFrame, out_dir: str,
                     multiplier: float = 3.0, ratio_limit: float = 1.0) -> RowAnalysis:
    path = f"{out_dir}/analytics"
    overwrite(row_level_metrics(fill_nulls(drop_duplicate_rows(campaigns))), path)
    anomalies_path = f"{out_dir}/row_anomalies"
    overwrite(row_anomalies(spark.read.parquet(path), multiplier, ratio_limit), anomalies_path)
    return RowAnalysis(path, anomalies_path)

