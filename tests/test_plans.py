"""Physical plans: pushdown, pruning, no Python workers, no single-partition windows over facts."""

from campaignkit.operators.metrics import published_segments
from campaignkit.plans import campaign_queries as q
from campaignkit.plans import message_queries as mq
from campaignkit.plans import visit_queries as vq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bound_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(published_segments(q.campaigns(spark, sf001), q.AS_OF))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-12-01)]" in plan


def test_campaign_totals_read_only_needed_columns(spark, sf001):
    plan = _plan(q.all_campaign_totals(spark, sf001))
    assert "ReadSchema: struct<id:bigint,name:string,impressions:int,clicks:int,conversions:double,cost:double>" in plan


def test_no_python_evaluation_in_query_plans(spark, sf001):
    frames = [q.segment_anomaly_reasons(spark, sf001), vq.visit_csv_scan(spark, sf001),
              mq.event_json_decode(spark, sf001), mq.late_event_report(spark, sf001),
              q.weighted_metrics_by_dimension(spark, sf001)]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_flagship_has_two_exchanges_and_no_unpartitioned_window(spark, sf001):
    plan = _plan(published_segments(q.campaigns(spark, sf001), q.AS_OF))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" not in plan


def test_anomaly_means_are_a_scalar_subquery_not_a_join(spark, sf001):
    df = q.segment_anomaly_reasons(spark, sf001)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in text
    assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)


def test_messages_are_parsed_once_and_deduplicated_by_hash(spark, sf001):
    from campaignkit.operators import messages as msg
    from campaignkit.schemas import MESSAGES
    topic = spark.read.schema(MESSAGES).parquet(f"{sf001}/event_messages.parquet")
    for df in (msg.decode_events(topic), msg.event_rejects(topic), msg.decode_campaigns(topic)):
        plan = _plan(df)
        assert plan.count("parseJson") == 1
        assert "SortAggregate" not in plan


def test_event_reports_shuffle_no_message_bodies(spark, sf001):
    assert _plan(mq.late_event_report(spark, sf001)).count("Exchange hashpartitioning") == 1
