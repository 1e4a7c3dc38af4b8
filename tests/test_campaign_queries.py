"""Campaign queries against their reference SQL on the stored tables."""

import pytest

from campaignkit.plans import campaign_queries as q
from campaignkit.plans import campaign_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (q.trailing_window_rows, sql.TRAILING_WINDOW_SQL),
    (q.distinct_fact_rows, sql.DROP_DUPLICATE_ROWS_SQL),
    (q.filled_fact_rows, sql.FILL_NULLS_SQL),
    (q.all_segment_totals, sql.SEGMENT_TOTALS_SQL),
    (q.all_campaign_totals, sql.CAMPAIGN_TOTALS_SQL),
    (q.uncleaned_window_segment_totals, sql.UNCLEANED_SEGMENT_TOTALS_SQL),
    (q.fact_row_metrics, sql.ROW_METRICS_SQL),
    (q.fact_row_conversion_ratio, sql.CONVERSION_RATE_RATIO_SQL),
    (q.campaign_analysis, sql.CAMPAIGN_ANALYSIS_SQL),
    (q.anomalous_campaigns, sql.ANOMALOUS_CAMPAIGNS_SQL),
    (q.anomaly_table_refresh, sql.ANOMALOUS_CAMPAIGNS_SQL),
    (q.segment_metric_means, sql.METRIC_MEANS_SQL),
    (q.segment_anomaly_count, sql.ANOMALY_COUNT_SQL),
    (q.segment_anomaly_reasons, sql.ANOMALY_REASONS_SQL),
    (q.segment_anomaly_rate_by_country, sql.ANOMALY_RATE_BY_COUNTRY_SQL),
    (q.segment_anomaly_threshold_sweep, sql.ANOMALY_THRESHOLD_SWEEP_SQL),
    (q.avg_ctr_by_country, sql.AVG_CTR_BY_COUNTRY_SQL),
    (q.geo_drilldown, sql.GEO_DRILLDOWN_SQL),
    (q.measure_summary, sql.MEASURE_SUMMARY_SQL),
    (q.campaign_preview, sql.CAMPAIGN_PREVIEW_SQL),
    (q.weighted_metrics_by_dimension, sql.WEIGHTED_METRICS_BY_DIMENSION_SQL),
    (q.daily_measure_summary, sql.DAILY_MEASURE_SUMMARY_SQL),
    (q.top_cost_campaigns, sql.TOP_COST_CAMPAIGNS_SQL),
    (q.campaign_quality_report, sql.CAMPAIGN_QUALITY_REPORT_SQL),
    (q.campaign_report_rows, sql.CAMPAIGN_REPORT_TEXT_SQL),
    (q.row_level_analytics, sql.ROW_LEVEL_ANALYTICS_SQL),
    (q.row_anomalies, sql.ROW_ANOMALIES_SQL),
    (q.warehouse_query_totals, sql.WAREHOUSE_QUERY_TOTALS_SQL),
    (q.warehouse_table_roundtrip, sql.WAREHOUSE_TABLE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, reference):
    assert_matches_sql(query(spark, sf001), sf001, reference)


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, reference):
    assert_matches_sql(query(spark, odd_dir), odd_dir, reference)


def test_roundtrip_is_bit_exact(spark, sf001):
    back = q.warehouse_table_roundtrip(spark, sf001)
    rows = q.campaigns(spark, sf001)
    assert back.schema == rows.schema
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
