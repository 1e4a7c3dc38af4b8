"""Running aggregates over a campaign topic stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campaignkit.functions.ratios import exact, safe_ratio
from campaignkit.operators import messages as msg
from campaignkit.streaming.batch_table import BatchTable
from campaignkit.streaming.ingest import LEDGER, POSITION, fresh_records, write_ledger


SUMS = ["records", "impressions", "clicks", "conversions", "cost"]
PARTIALS = T.StructType([
    T.StructField("name", T.StringType()), *(T.StructField(c, T.LongType()) for c in SUMS[:3]),
    *(T.StructField(c, T.DecimalType(38, 6)) for c in SUMS[3:])])


def campaign_sums(records: DataFrame) -> DataFrame:
    """Accepted records and measure sums per campaign name."""
    return records.groupBy("name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("impressions").cast("bigint")).alias("impressions"),
        F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        F.sum(exact("conversions")).alias("conversions"),
        F.sum(exact("cost")).alias("cost"),
    )


def publish_totals(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``path`` equal to the latest complete totals (rewritten on every trigger).

    Each batch adds one row of partial sums per name; records delivered again
    are found by their positions. These tables lie beside ``path``.
    """
    spark = stream.sparkSession
    partials, ledger = BatchTable(f"{path}_partials", PARTIALS), BatchTable(f"{path}_ledger", LEDGER)
    positions = BatchTable(f"{path}_positions", T.StructType(POSITION))
    for table in (partials, ledger, positions):
        table.create(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = fresh_records(batch, ledger, [positions], batch_id).persist()
        partials.write(campaign_sums(msg.decode_campaigns(fresh)), batch_id)
        positions.write(fresh, batch_id)
        write_ledger(ledger, fresh, None, batch_id)
        fresh.unpersist()
        totals = partials.read(session, before=batch_id + 1).groupBy("name").agg(*(F.sum(c).alias(c) for c in SUMS))
        (totals.withColumns({c: F.col(c).cast("double") for c in SUMS[3:]})
         .write.mode("overwrite").parquet(path))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


ALERTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("cpc", T.DoubleType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("mean_cpc", T.DoubleType()),
    T.StructField("mean_ctr", T.DoubleType()),
    T.StructField("cpc_rule", T.BooleanType()),
    T.StructField("ctr_rule", T.BooleanType()),
    T.StructField("conversion_rule", T.BooleanType()),
])
RECORD_METRICS = T.StructType(ALERTS.fields[:7])
METRIC_SUMS = T.StructType([T.StructField("records", T.LongType()), T.StructField("cpc", T.DoubleType()), T.StructField("ctr", T.DoubleType())])


@dataclass
class AnomalyAlerts:
    """Flag each incoming campaign record against the running means of all records so far.

    A record is flagged when its cpc exceeds ``multiplier`` times the running
    mean cpc, its ctr exceeds ``multiplier`` times the running mean ctr, or its
    conversion rate (percent) exceeds ``conversion_limit``. The running means
    cover every record accepted up to and including the current micro-batch.
    They come from one row of sums per batch; earlier records are read only
    where a batch brings offsets again (see ``fresh_records``).
    """

    folder: str
    multiplier: float = 3.0
    conversion_limit: float = 100.0

    @property
    def seen(self) -> BatchTable:
        return BatchTable(f"{self.folder}/alert_record_metrics", RECORD_METRICS)

    @property
    def sums(self) -> BatchTable:
        return BatchTable(f"{self.folder}/alert_sums", METRIC_SUMS)

    @property
    def ledger(self) -> BatchTable:
        return BatchTable(f"{self.folder}/alert_ledger", LEDGER)

    @property
    def alerts(self) -> BatchTable:
        return BatchTable(f"{self.folder}/anomaly_alerts", ALERTS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = msg.decode_campaigns(fresh_records(batch, self.ledger, [self.seen], batch_id))
        self.seen.write(records.select(
            "partition", "offset", "broker_time", "name",
            safe_ratio("cost", "clicks").alias("cpc"),
            safe_ratio("clicks", "impressions", 100.0).alias("ctr"),
            safe_ratio("conversions", "clicks", 100.0).alias("conversion_rate")), batch_id)
        metrics = self.seen.read(spark).where(F.col("batch_id") == batch_id).drop("batch_id")
        self.sums.write(metrics.agg(F.count(F.lit(1)).alias("records"), F.sum("cpc").alias("cpc"), F.sum("ctr").alias("ctr")), batch_id)
        write_ledger(self.ledger, metrics, None, batch_id)
        mean = [F.try_divide(F.sum(c), F.sum("records")).alias(f"mean_{c}") for c in ("cpc", "ctr")]
        stats = self.sums.read(spark, before=batch_id + 1).agg(*mean).select(F.struct("*").alias("s")).scalar()
        k = F.lit(self.multiplier)
        flagged = metrics.select(
            "*", stats.getField("mean_cpc").alias("mean_cpc"), stats.getField("mean_ctr").alias("mean_ctr"),
            F.coalesce(F.col("cpc") > k * stats.getField("mean_cpc"), F.lit(False)).alias("cpc_rule"),
            F.coalesce(F.col("ctr") > k * stats.getField("mean_ctr"), F.lit(False)).alias("ctr_rule"),
            (F.col("conversion_rate") > F.lit(self.conversion_limit)).alias("conversion_rule"))
        self.alerts.write(flagged.where(F.col("cpc_rule") | F.col("ctr_rule") | F.col("conversion_rule")), batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        spark = stream.sparkSession
        for table in (self.seen, self.sums, self.ledger, self.alerts):
            table.create(spark)
        writer = stream.writeStream.foreachBatch(self.handle).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def table(self, spark: SparkSession) -> DataFrame:
        return self.alerts.read(spark)
