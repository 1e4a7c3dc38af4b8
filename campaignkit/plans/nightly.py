"""Nightly jobs: refresh all result tables, and account for every topic record."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.functions.ratios import exact
from campaignkit.operators import messages as msg
from campaignkit.plans.analysis import run_campaign_analysis
from campaignkit.plans.campaign_queries import AS_OF, DAYS
from campaignkit.plans.row_analysis import run_row_analysis
from campaignkit.plans.stream_queries import ingest_campaign_topic, ingest_event_topic
from campaignkit.schemas import COUNT_MEASURES, MONEY_MEASURES
from campaignkit.session import run_dir
from campaignkit.sources.tables import publish_to_catalog, read_or_empty, read_table

log = logging.getLogger(__name__)

RESULT_TABLES = ("campaign_analytics", "anomalous_campaigns", "analytics", "row_anomalies")


def refresh_results(spark: SparkSession, campaigns: DataFrame, database: str, folder: str, as_of: dt.date, days: int = 30) -> None:
    """Run both analyses and publish their four result tables in the catalog's ``database``.

    Results go to a new folder under ``folder``. The catalog tables change to it
    one after another once all are complete, so a failed run leaves the earlier
    results in place, and a result without rows still replaces its table.
    """
    out = f"{folder}/results-{uuid.uuid4().hex[:12]}"
    run_campaign_analysis(spark, campaigns, out, as_of, days)
    run_row_analysis(spark, campaigns, out)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in RESULT_TABLES:
        publish_to_catalog(spark, f"`{database}`.`{table}`", f"{out}/{table}")


def control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Rows and measure sums of each published result table, per country."""
    parts = [spark.read.table(f"`{database}`.`{t}`").select(F.lit(t).alias("table_name"), "country", *COUNT_MEASURES, *MONEY_MEASURES) for t in RESULT_TABLES]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table_name", "country").agg(
        F.count(F.lit(1)).alias("row_count"), *(F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNT_MEASURES),
        *(F.sum(exact(c)).cast("double").alias(c) for c in MONEY_MEASURES))


def nightly_campaign_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the campaign topic, run both analyses on the larger table, publish the results and return their control totals."""
    folder, database = run_dir(spark, "nightly"), f"nightly_{uuid.uuid4().hex[:8]}"
    campaigns = ingest_campaign_topic(spark, tables_dir, f"{folder}/campaign_load").table(spark)
    refresh_results(spark, campaigns, database, folder, AS_OF, DAYS)
    return control_totals(spark, database)


def _per_partition(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("partition").agg(F.count(F.lit(1)).alias(name))


def account(messages: DataFrame, accepted: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Per topic and partition: deliveries, records, missing offsets, and what became of the records.

    ``accepted`` are the decoded records. With ``stored_ids`` (column event_id)
    only the first record of an id that isn't among them is loaded. Records of
    one id are counted per partition before they meet.
    """
    records = messages.select("topic", "partition", "offset").groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("times"))
    result = records.groupBy("topic", "partition").agg(
        F.sum("times").alias("deliveries"), F.count(F.lit(1)).alias("records"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"))
    counts = [_per_partition(accepted, "accepted")]
    if stored_ids is None:
        counts.append(_per_partition(accepted, "loaded"))
    else:
        per_id = accepted.groupBy("event_id", "partition").agg(F.count(F.lit(1)).alias("times"))
        known = per_id.join(stored_ids, "event_id", "left_semi").groupBy("partition").agg(F.sum("times").alias("already_stored"))
        counts += [_per_partition(msg.first_events(accepted).join(stored_ids, "event_id", "left_anti"), "loaded"), known]
    for count in counts:
        result = result.join(F.broadcast(count), "partition", "left")  # one row per partition of the topic
    found = {c: F.coalesce(F.col(c), F.lit(0)) if c in result.columns else F.lit(0) for c in ("accepted", "already_stored", "loaded")}
    repeated = found["accepted"] - found["already_stored"] - found["loaded"]
    return result.select("topic", "partition", "deliveries", "records", "missing_offsets", (F.col("records") - found["accepted"]).alias("rejected"),
                         found["already_stored"].cast("bigint").alias("already_stored"), repeated.cast("bigint").alias("repeated"),
                         found["loaded"].alias("loaded"))


def topic_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both topics and account for all their records; warns where the tables grew by another number of rows."""
    folder = run_dir(spark, "reconciliation")
    campaigns, events = ingest_campaign_topic(spark, tables_dir, f"{folder}/campaigns"), ingest_event_topic(spark, tables_dir, f"{folder}/events")
    sent = {t: read_table(spark, tables_dir, t) for t in ("campaign_messages", "event_messages")}
    of_campaigns = account(sent["campaign_messages"], msg.decode_campaigns(sent["campaign_messages"]), None)
    stored = read_or_empty(spark, tables_dir, "stored_events").select("event_id")
    of_events = account(sent["event_messages"], msg.decode_events(sent["event_messages"]), stored)
    for name, table, report in (("campaigns", campaigns.campaigns, of_campaigns), ("kafka_events", events.events, of_events)):
        added, expected = table.read(spark).count(), report.agg(F.coalesce(F.sum("loaded"), F.lit(0))).first()[0]
        if added != expected:
            log.warning("%s grew by %d rows, but %d records should have been loaded", name, added, expected)
    return of_campaigns.unionByName(of_events)
