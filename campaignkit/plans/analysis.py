"""The campaign analysis job: publish segment metrics and anomalous segments.

One read of the campaign facts produces ``campaign_analytics``; the anomaly
table is computed from the published table, so the input is never scanned
twice and the published rows are a lineage cut that survives executor loss.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaignkit.operators.anomalies import detect
from campaignkit.operators.metrics import published_segments
from campaignkit.schemas import SEGMENT_METRICS
from campaignkit.sources.tables import overwrite, overwrite_if_nonempty


@dataclass
class AnalysisTables:
    analytics_path: str
    anomalies_path: str
    anomalies_replaced: bool


def run_campaign_analysis(spark: SparkSession, campaigns: DataFrame, out_dir: str, as_of: dt.date,
                          days: int = 30, multiplier: float = 3.0, conversion_limit: float = 100.0,
                          keep_previous_anomalies: bool = False) -> AnalysisTables:
    """Publish ``campaign_analytics`` and ``anomalous_campaigns`` under ``out_dir``.

    With ``keep_previous_anomalies`` a run that finds no anomaly leaves the
    previous anomaly table in place; otherwise the table is always replaced,
    also by an empty one.
    """
    analytics_path = f"{out_dir}/campaign_analytics"
    anomalies_path = f"{out_dir}/anomalous_campaigns"
    overwrite(published_segments(campaigns, as_of, days), analytics_path)
    published = spark.read.schema(SEGMENT_METRICS).parquet(analytics_path)
    anomalies = detect(published, multiplier, conversion_limit)
    if keep_previous_anomalies:
        replaced = overwrite_if_nonempty(anomalies, anomalies_path)
    else:
        overwrite(anomalies, anomalies_path)
        replaced = True
    return AnalysisTables(analytics_path, anomalies_path, replaced)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_METRICS).parquet(path)
