"""Named queries over the campaign fact table (``campaign_rows``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
analysis date of the stored data is ``AS_OF`` with a 30-day trailing window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campaignkit.operators import anomalies, reports
from campaignkit.operators.aggregates import campaign_totals, segment_totals
from campaignkit.operators.cleaning import clean_window, drop_duplicate_rows, fill_nulls, trailing_window
from campaignkit.operators.metrics import published_segments, row_level_metrics, row_metrics, with_conversion_ratio
from campaignkit.functions.report_text import campaign_report
from campaignkit.plans.analysis import read_published, run_campaign_analysis
from campaignkit.schemas import SEGMENT_KEYS
from campaignkit.session import checkpointed, run_dir
from campaignkit.sources.tables import read_table

# Analysis date of the stored campaign data and the trailing window length.
AS_OF = dt.date(2025, 12, 31)
DAYS = 30


def campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_rows")


def published(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return published_segments(campaigns(spark, tables_dir), as_of, DAYS)


def published_once(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Published segments materialized in the checkpoint folder, for queries that read them twice
    (the rows and their global means), so the fact table is scanned once."""
    return checkpointed(published(spark, tables_dir, as_of))


# --- cleaning steps -------------------------------------------------------------

def trailing_window_rows(spark, tables_dir):
    """Fact rows dated on or after AS_OF - 30 days, future dates included."""
    return trailing_window(campaigns(spark, tables_dir), AS_OF, DAYS)


def distinct_fact_rows(spark, tables_dir):
    """Fact rows with whole-row copies removed."""
    return drop_duplicate_rows(campaigns(spark, tables_dir))


def filled_fact_rows(spark, tables_dir):
    """Fact rows with null measures replaced by 0."""
    return fill_nulls(campaigns(spark, tables_dir))


# --- totals and row metrics ---------------------------------------------------------

def all_segment_totals(spark, tables_dir):
    """Unrounded measure sums per segment over the whole table, no cleaning."""
    return segment_totals(campaigns(spark, tables_dir))


def all_campaign_totals(spark, tables_dir):
    """Unrounded measure sums per campaign id and name over the whole table."""
    return campaign_totals(campaigns(spark, tables_dir))


def uncleaned_window_segment_totals(spark, tables_dir):
    """Window sums per segment without dedup or null filling (the SQL-style totals)."""
    return segment_totals(trailing_window(campaigns(spark, tables_dir), AS_OF, DAYS))


def fact_row_metrics(spark, tables_dir):
    """Every fact row with unrounded ctr, conversion rate (percent) and cpc."""
    return row_metrics(campaigns(spark, tables_dir))


def fact_row_conversion_ratio(spark, tables_dir):
    """Every fact row with its conversions-per-click ratio."""
    return with_conversion_ratio(campaigns(spark, tables_dir))


def campaign_report_rows(spark, tables_dir):
    """Seven-line text report per campaign from its all-time totals."""
    t = campaign_totals(campaigns(spark, tables_dir))
    return t.select("id", "name", campaign_report().alias("report"))


# --- the flagship job and its outputs ---------------------------------------------------

def campaign_analysis(spark, tables_dir):
    """Run the analysis job and return the published ``campaign_analytics`` rows."""
    out = run_campaign_analysis(spark, campaigns(spark, tables_dir), run_dir(spark, "campaign-analysis"), AS_OF, DAYS)
    return read_published(spark, out.analytics_path)


def anomalous_campaigns(spark, tables_dir):
    """Run the analysis job and return the published ``anomalous_campaigns`` rows."""
    out = run_campaign_analysis(spark, campaigns(spark, tables_dir), run_dir(spark, "campaign-analysis"), AS_OF, DAYS)
    return read_published(spark, out.anomalies_path)


def anomaly_table_refresh(spark, tables_dir):
    """Keep-previous mode: a second run with an empty window leaves the anomaly table as it was."""
    out_dir = run_dir(spark, "anomaly-refresh")
    facts = campaigns(spark, tables_dir)
    run_campaign_analysis(spark, facts, out_dir, AS_OF, DAYS, keep_previous_anomalies=True)
    later = AS_OF + dt.timedelta(days=60)
    out = run_campaign_analysis(spark, facts, out_dir, later, DAYS, keep_previous_anomalies=True)
    return read_published(spark, out.anomalies_path)


def segment_metric_means(spark, tables_dir):
    """Unweighted means of the published cpc and ctr."""
    return anomalies.metric_means(published(spark, tables_dir))


def segment_anomaly_count(spark, tables_dir):
    """Counts of published segments and anomalous segments."""
    return anomalies.anomaly_count(published_once(spark, tables_dir))


def segment_anomaly_reasons(spark, tables_dir):
    """Anomalous segments with one flag per broken rule."""
    return anomalies.anomaly_reasons(published_once(spark, tables_dir), SEGMENT_KEYS)


def segment_anomaly_rate_by_country(spark, tables_dir):
    """Share of anomalous segments per country (means over all segments)."""
    return anomalies.anomaly_rate_by(published_once(spark, tables_dir), ["country"])


def segment_anomaly_threshold_sweep(spark, tables_dir):
    """Anomaly counts for multipliers 2 to 5."""
    return anomalies.threshold_sweep(published_once(spark, tables_dir))


def row_level_analytics(spark, tables_dir):
    """Publish every cleaned fact row with cpc and conversion ratio (table ``analytics``), and the anomalous ones."""
    from campaignkit.plans.row_analysis import run_row_analysis
    out = run_row_analysis(spark, campaigns(spark, tables_dir), run_dir(spark, "row-analytics"))
    return spark.read.parquet(out.analytics_path)


def row_anomalies(spark, tables_dir):
    """Cleaned fact rows whose cpc exceeds three times the mean or whose conversion ratio exceeds 1."""
    from campaignkit.plans.row_analysis import row_anomalies as detect_rows
    rows = row_level_metrics(fill_nulls(drop_duplicate_rows(campaigns(spark, tables_dir))))
    # Read twice (the rows and their mean): materialize once.
    return detect_rows(checkpointed(rows))


# --- dashboard and report tables ------------------------------------------------------

def avg_ctr_by_country(spark, tables_dir):
    """Mean of published segment ctr per country (a mean of ratios)."""
    return reports.avg_metric_by(published(spark, tables_dir), ["country"])


def geo_drilldown(spark, tables_dir):
    """Mean segment ctr along country then city, with subtotals and a grand total."""
    return reports.drilldown(published(spark, tables_dir), ["country", "city"])


def measure_summary(spark, tables_dir):
    """Sums of the seven published measures and a count of names per campaign type and device."""
    return reports.measure_summary(published(spark, tables_dir), ["campaign_type", "device_type"])


def campaign_preview(spark, tables_dir):
    """The first five published segments in key order, with their rank."""
    return reports.preview(published(spark, tables_dir), SEGMENT_KEYS, 5)


def weighted_metrics_by_dimension(spark, tables_dir):
    """Weighted ctr, conversion rate and cpc for every value of every dimension."""
    return reports.weighted_metrics_by_dimension(clean_window(campaigns(spark, tables_dir), AS_OF, DAYS))


def daily_measure_summary(spark, tables_dir):
    """Daily totals with weighted ctr and cpc over all cleaned fact rows."""
    return reports.daily_summary(fill_nulls(drop_duplicate_rows(campaigns(spark, tables_dir))))


def top_cost_campaigns(spark, tables_dir):
    """The ten campaigns with the highest cleaned 30-day cost."""
    return reports.top_by_cost(clean_window(campaigns(spark, tables_dir), AS_OF, DAYS), 10)


def campaign_quality_report(spark, tables_dir):
    """Validation counts over the fact table: copies, nulls, dates and impossible values.

    The one-row report is materialized once, checked against the default
    thresholds (breaches are logged as warnings; ``reports.check_quality`` can
    also fail a load) and returned.
    """
    import logging
    report = checkpointed(reports.quality_report(campaigns(spark, tables_dir), AS_OF, DAYS))
    for breach in reports.check_quality(report.collect()[0]):
        logging.getLogger(__name__).warning("campaign facts: %s", breach)
    return report


# --- end-to-end jobs ----------------------------------------------------------------

def warehouse_load(spark, tables_dir):
    """Row counts of campaigns, user_interactions and kafka_events after the warehouse load."""
    from campaignkit.plans import jobs
    return jobs.warehouse_load(spark, tables_dir, run_dir(spark, "warehouse-load"))


def ingest_and_report(spark, tables_dir):
    """Per campaign: uncleaned window totals and the seven-line report, after loading visits and events."""
    from campaignkit.plans import jobs
    return jobs.ingest_and_report(spark, tables_dir, run_dir(spark, "ingest-report"), AS_OF, DAYS)


def stream_then_summarize(spark, tables_dir):
    """Window segment totals of the campaigns table after streaming the campaign topic into it."""
    from campaignkit.plans import jobs
    return jobs.stream_then_summarize(spark, tables_dir, run_dir(spark, "stream-summarize"), AS_OF, DAYS)


# --- backfills, iterative and approximate analyses ----------------------------------------

BACKFILL_START = dt.date(2025, 11, 1)


def rolling_analysis_backfill(spark, tables_dir):
    """Segment and anomaly counts of the flagship analysis for every day from BACKFILL_START to AS_OF."""
    from campaignkit.operators.rolling import rolling_anomaly_counts
    return rolling_anomaly_counts(spark, campaigns(spark, tables_dir), BACKFILL_START, AS_OF, DAYS)


def iterative_anomaly_trimming(spark, tables_dir):
    """Anomalous segments flagged round by round with means recomputed over unflagged rows."""
    from campaignkit.operators.rolling import iterative_trimming
    return iterative_trimming(published(spark, tables_dir), SEGMENT_KEYS)


def approx_cpc_quantiles_by_country(spark, tables_dir):
    """Approximate median, 90th and 99th percentile of published segment cpc per country."""
    from campaignkit.operators.approx import quantiles_by
    return quantiles_by(published(spark, tables_dir), ["country"], "cpc")


def approx_segment_count_by_country(spark, tables_dir):
    """Estimated distinct segments active in the window, per country."""
    from campaignkit.operators.approx import distinct_tuples_by
    rows = trailing_window(campaigns(spark, tables_dir), AS_OF, DAYS)
    return distinct_tuples_by(rows, ["country"], [k for k in SEGMENT_KEYS if k != "country"])


def approx_heavy_campaigns(spark, tables_dir):
    """Campaign ids holding at least 1% of all fact rows, with their row counts."""
    from campaignkit.operators.approx import heavy_keys
    return heavy_keys(campaigns(spark, tables_dir), "id", 0.01)


def sampled_metric_means(spark, tables_dir):
    """Means of published cpc and ctr estimated from a 10% sample, with standard errors."""
    from campaignkit.operators.approx import key_sample, sampled_means
    sample = key_sample(campaigns(spark, tables_dir), SEGMENT_KEYS, 0.1, 42)
    return sampled_means(checkpointed(published_segments(sample, AS_OF, DAYS)), 0.1)


# --- data-quality reports ---------------------------------------------------------------

def dimension_spelling_variants(spark, tables_dir):
    """Dimension values spelled in several ways (case, spaces), with the rows of each spelling."""
    from campaignkit.schemas import DIMENSIONS
    return reports.spelling_variants(campaigns(spark, tables_dir), DIMENSIONS)


def campaign_name_variants(spark, tables_dir):
    """Campaign ids that appear under more than one name, with the rows of each name."""
    return reports.key_with_several_values(campaigns(spark, tables_dir), "id", "name")


def warehouse_query_totals(spark, tables_dir):
    """The campaign-totals SQL query executed by Spark SQL over the campaigns table in the session catalog.

    The same SQL text runs inside a JDBC database through
    ``sources.jdbc.query_totals_in_database``.
    """
    import uuid
    from campaignkit.sources.jdbc import campaign_totals_query, typed_totals
    view = f"campaigns_{uuid.uuid4().hex[:8]}"
    campaigns(spark, tables_dir).createOrReplaceTempView(view)
    try:
        return typed_totals(spark.sql(campaign_totals_query(view, AS_OF, DAYS)))
    finally:
        spark.catalog.dropTempView(view)


def warehouse_table_roundtrip(spark, tables_dir):
    """Overwrite a catalog table with the fact rows in id ranges, then read the whole table back.

    The JDBC form of the same round trip is ``sources.jdbc.table_roundtrip``.
    """
    import uuid
    from campaignkit.sources.tables import overwrite_catalog_table
    name = f"campaigns_{uuid.uuid4().hex[:8]}"
    overwrite_catalog_table(campaigns(spark, tables_dir), name, f"{run_dir(spark, 'warehouse-table')}/{name}",
                            ["id", "date", "city", "keyword"])
    return spark.read.table(name)


def segment_week_over_week(spark, tables_dir):
    """Published segment ctr, conversion rate and cpc at AS_OF and a week earlier, with the change."""
    from campaignkit.operators.rolling import compare_dates
    return compare_dates(campaigns(spark, tables_dir), AS_OF - dt.timedelta(days=7), AS_OF, DAYS)
