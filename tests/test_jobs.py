"""End-to-end jobs against their reference SQL, and the flagship's edge cases."""

import datetime as dt

import pytest

from campaignkit.plans import campaign_queries as q
from campaignkit.plans import jobs_sql as sql
from campaignkit.plans.analysis import read_published, run_campaign_analysis
from campaignkit.plans.nightly import control_totals, nightly_campaign_refresh, refresh_results, topic_load_reconciliation
from campaignkit.plans.warehouse import Warehouse, successive_warehouse_loads
from campaignkit.schemas import CAMPAIGNS, TABLE_SCHEMAS
from tests.oracle import assert_matches_sql

CASES = [
    (q.warehouse_load, sql.WAREHOUSE_LOAD_SQL),
    (q.ingest_and_report, sql.INGEST_AND_REPORT_SQL),
    (q.stream_then_summarize, sql.STREAM_THEN_SUMMARIZE_SQL),
    (successive_warehouse_loads, sql.SUCCESSIVE_WAREHOUSE_LOADS_SQL),
    (nightly_campaign_refresh, sql.NIGHTLY_CAMPAIGN_REFRESH_SQL),
    (topic_load_reconciliation, sql.TOPIC_LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, reference):
    assert_matches_sql(query(spark, sf001), sf001, reference)


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, reference):
    assert_matches_sql(query(spark, odd_dir), odd_dir, reference)


D = dt.date
DIMS = ("c", "r", "x", "a", "g", "d", "t", "ag", "k")


def _row(i, imp, clk, conv, cost, day):
    return (i, "n", imp, clk, conv, cost, day, *DIMS)


EDGE_ROWS = [
    _row(1, 1000, 50, 5.0, 100.0, D(2024, 1, 15)),
    _row(1, 1000, 50, 5.0, 100.0, D(2024, 1, 15)),   # whole-row copy, removed
    _row(2, 1000, 0, 0.0, 80.0, D(2024, 1, 15)),     # cost without clicks
    _row(3, 0, 0, 0.0, 0.0, D(2024, 1, 15)),         # zero over zero
    _row(4, 1000, None, None, None, D(2024, 1, 15)),  # nulls filled
    _row(5, 2000, 40, 2.0, 40.0, D(2023, 12, 31)),   # on the bound, kept
    _row(6, 2000, 40, 2.0, 40.0, D(2023, 12, 30)),   # too old
    _row(7, 2000, 40, 2.0, 40.0, D(2024, 2, 5)),     # future, kept
    _row(8, 2000, 40, 2.0, 40.0, None),              # no date
    _row(9, 1000, 10, 15.0, 10.0, D(2024, 1, 15)),   # conversion rate 150
    _row(10, 1000, 10, 10.0, 10.0, D(2024, 1, 15)),  # exactly 100, not flagged
    _row(11, 1000, 10, 1.0, 500.0, D(2024, 1, 15)),  # cpc 50
    _row(12, 1000, 600, 6.0, 600.0, D(2024, 1, 15)),  # ctr 60
    _row(13, 800, 1, 0.0, 1.005, D(2024, 1, 15)),    # ties round up
]


def test_flagship_edge_cases(spark, scratch):
    facts = spark.createDataFrame(EDGE_ROWS, CAMPAIGNS)
    out = run_campaign_analysis(spark, facts, scratch, D(2024, 1, 30))
    got = {r.id: (r.ctr, r.conversion_rate, r.cpc) for r in read_published(spark, out.analytics_path).collect()}
    assert got == {
        1: (5.0, 10.0, 2.0), 2: (0.0, 0.0, 0.0), 3: (0.0, 0.0, 0.0), 4: (0.0, 0.0, 0.0),
        5: (2.0, 5.0, 1.0), 7: (2.0, 5.0, 1.0), 9: (1.0, 150.0, 1.0), 10: (1.0, 100.0, 1.0),
        11: (1.0, 10.0, 50.0), 12: (60.0, 1.0, 1.0), 13: (0.13, 0.0, 1.01),
    }
    flagged = {r.id for r in read_published(spark, out.anomalies_path).collect()}
    assert flagged == {9, 11, 12}


def test_flagship_empty_window_gives_empty_tables(spark, scratch):
    facts = spark.createDataFrame(EDGE_ROWS, CAMPAIGNS)
    out = run_campaign_analysis(spark, facts, scratch, D(2030, 1, 1))
    assert read_published(spark, out.analytics_path).count() == 0
    assert read_published(spark, out.anomalies_path).count() == 0


def test_keep_previous_anomaly_table(spark, scratch):
    facts = spark.createDataFrame(EDGE_ROWS, CAMPAIGNS)
    run_campaign_analysis(spark, facts, scratch, D(2024, 1, 30), keep_previous_anomalies=True)
    out = run_campaign_analysis(spark, facts, scratch, D(2030, 1, 1), keep_previous_anomalies=True)
    assert not out.anomalies_replaced
    assert {r.id for r in read_published(spark, out.anomalies_path).collect()} == {9, 11, 12}
    out = run_campaign_analysis(spark, facts, scratch, D(2030, 1, 1))
    assert read_published(spark, out.anomalies_path).count() == 0


def test_sums_beyond_32_bits_are_exact(spark, scratch):
    rows = [_row(1, 2_000_000_000, 1, 0.0, 1.0, D(2024, 1, 1 + i)) for i in range(3)]
    out = run_campaign_analysis(spark, spark.createDataFrame(rows, CAMPAIGNS), scratch, D(2024, 1, 30))
    assert read_published(spark, out.analytics_path).collect()[0].impressions == 6_000_000_000


def test_rows_differing_by_null_versus_zero_are_both_summed(spark, scratch):
    rows = [_row(1, 100, 10, None, 5.0, D(2024, 1, 10)), _row(1, 100, 10, 0.0, 5.0, D(2024, 1, 10)),
            _row(1, 100, 10, 0.0, 5.0, D(2024, 1, 10))]
    out = run_campaign_analysis(spark, spark.createDataFrame(rows, CAMPAIGNS), scratch, D(2024, 1, 30))
    (row,) = read_published(spark, out.analytics_path).collect()
    assert (row.impressions, row.clicks, row.cost, row.conversions) == (200, 20, 10.0, 0.0)


def test_quality_thresholds_warn_or_fail():
    from campaignkit.operators.reports import check_quality
    row = {"rows": 100, "distinct_rows": 90, "null_impressions": 0, "null_clicks": 6, "null_conversions": 0,
           "null_cost": 0, "null_date": 1}
    breaches = check_quality(row)
    assert len(breaches) == 2 and "duplicate" in breaches[0] and "clicks" in breaches[1]
    assert check_quality(row, max_duplicate_share=0.2, max_null_share=0.1) == []
    with pytest.raises(ValueError):
        check_quality(row, fail=True)


def _visit_lines(spark, folder, *lines):
    """Store one invented visit file as incoming lines; ``folder`` holds no other table but the topics."""
    from campaignkit.schemas import TABLE_SCHEMAS
    every = ["user_id,visit_date,page_views,bounce_rate,session_duration", *lines]
    rows = [("visits.csv", dt.datetime(2025, 12, 1), i, line) for i, line in enumerate(every, 1)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["visit_csv_lines"]).write.parquet(f"{folder}/visit_csv_lines.parquet")


def test_row_analysis_publishes_its_anomalies(spark, scratch):
    from campaignkit.plans.row_analysis import run_row_analysis
    out = run_row_analysis(spark, spark.createDataFrame(EDGE_ROWS, CAMPAIGNS), scratch)
    assert {r.id for r in spark.read.parquet(out.anomalies_path).collect()} == {9, 11}


def test_a_repeated_load_replaces_what_it_had_written(spark, scratch):
    """A load that stopped before its log was written runs again under the same number."""
    at = dt.datetime(2025, 12, 1)
    # Made-up deliveries for the test.
    events = spark.createDataFrame([("t", 0, i, at, f'{{"event_id": "e{i % 3}", "user_id": {i}}}'.encode()) for i in range(5)], TABLE_SCHEMAS["event_messages"])
    campaigns = spark.createDataFrame([("t", 0, i, at, v) for i, v in enumerate([b'{"name": "a"}', b"?", None])], TABLE_SCHEMAS["campaign_messages"])
    lines = ["user_id,visit_date,page_views,bounce_rate,session_duration", "1,2025-12-01,3,0.5,10", "x", ""]
    visits = spark.createDataFrame([("v.csv", at, i, line) for i, line in enumerate(lines, 1)], TABLE_SCHEMAS["visit_csv_lines"])
    warehouse = Warehouse(spark, scratch)
    warehouse.create()
    warehouse.campaigns.handle(campaigns, 1)
    warehouse.events.handle(events, 1)
    warehouse.events.publish(spark)
    warehouse._merge_visits(visits, 1)
    assert warehouse.load(campaigns.where("offset < 0"), visits, events) == 1
    assert warehouse.load(campaigns, visits, events) == 2
    log = {(r.load_number, r.table_name): tuple(r)[2:6] for r in warehouse.log.read(spark).collect()}
    assert log == {(1, "campaigns"): (0, 0, 0, 0), (1, "user_interactions"): (1, 1, 0, 1), (1, "kafka_events"): (3, 3, 0, 0),
                   (2, "campaigns"): (1, 1, 0, 2), (2, "user_interactions"): (1, 0, 1, 1), (2, "kafka_events"): (3, 0, 0, 0)}


def test_refreshed_results_replace_earlier_ones(spark, scratch):
    facts = spark.createDataFrame(EDGE_ROWS, CAMPAIGNS)
    for _ in range(2):
        refresh_results(spark, facts, "refresh_test", scratch, D(2024, 1, 30))
        assert {r.table_name: r.row_count for r in control_totals(spark, "refresh_test").collect()} == {
            "campaign_analytics": 11, "anomalous_campaigns": 3, "analytics": 13, "row_anomalies": 2}
    refresh_results(spark, facts.where("id = 3"), "refresh_test", scratch, D(2024, 1, 30))
    assert {r.table_name for r in control_totals(spark, "refresh_test").collect()} == {"campaign_analytics", "analytics"}
