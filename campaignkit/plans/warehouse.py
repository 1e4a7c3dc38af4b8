"""A warehouse that starts empty and is filled load by load, with a log of what each load did."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit.operators import visits as v
from campaignkit.schemas import CAMPAIGNS, VISIT_COLUMNS, VISITS
from campaignkit.session import run_dir
from campaignkit.sources.tables import newest_version, read_table, write_version
from campaignkit.streaming.batch_table import BatchTable
from campaignkit.streaming.ingest import CampaignIngest, EventIngest

COUNTS = ["row_count", "inserted", "replaced", "rejected"]
LOG = T.StructType([T.StructField("load_number", T.IntegerType()), T.StructField("table_name", T.StringType()),
                    *[T.StructField(c, T.LongType()) for c in COUNTS]])
VISIT_REJECTS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_number", T.IntegerType()),
                              T.StructField("line", T.StringType())])


@dataclass
class Warehouse:
    """The tables campaigns, user_interactions and kafka_events in ``folder``.

    Every load has a number. Its rows and rejects go to partitions of that
    number, and the merged visits to a version of that number. The log is
    written last, so a load that failed is repeated under the same number and
    replaces what it had written.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self):
        self.campaigns = CampaignIngest(self.folder, self.spark.createDataFrame([], CAMPAIGNS))
        self.events = EventIngest(self.folder)
        self.visit_rejects = BatchTable(f"{self.folder}/visit_line_rejects", VISIT_REJECTS)
        self.log = BatchTable(f"{self.folder}/load_log", LOG)
        self.visits_path = f"{self.folder}/user_interactions"

    def create(self) -> None:
        """Create all tables that don't exist yet, with their declared types."""
        for table in (self.campaigns, self.events, self.visit_rejects, self.log):
            table.create(self.spark)
        if newest_version(self.spark, self.visits_path) is None:
            write_version(self.spark.createDataFrame([], VISITS), self.visits_path, 0)

    def visits(self, load: int) -> DataFrame:
        """user_interactions as load ``load`` left it."""
        return self.spark.read.schema(VISITS).parquet(f"{self.visits_path}/version-{load}")

    def _merge_visits(self, lines: DataFrame, number: int) -> tuple[int, int, int]:
        parsed, before = v.parse_visit_lines(lines).persist(), self.visits(number - 1)
        latest = v.latest_per_user(parsed)
        write_version(v.upsert(before, latest.select(*VISIT_COLUMNS)), self.visits_path, number)
        self.visit_rejects.write(v.rejected_lines(parsed), number)
        actions = dict(map(tuple, v.upsert_changes(before, latest).groupBy("action").count().collect()))
        parsed.unpersist()
        return sum(actions.values()), actions.get("inserted", 0), actions.get("replaced", 0)

    def load(self, campaign_messages: DataFrame, visit_lines: DataFrame, event_messages: DataFrame) -> int:
        """Add one delivery to the tables and return the number of the load."""
        self.create()
        number = (self.log.read(self.spark).agg(F.max("load_number")).first()[0] or 0) + 1
        self.campaigns.handle(campaign_messages, number)
        self.events.handle(event_messages, number)
        self.events.publish(self.spark)
        row_count, inserted, replaced = self._merge_visits(visit_lines, number)

        def rows(table: BatchTable) -> tuple[int, int]:
            """Rows after this load, and those of this load."""
            own = F.count_if(F.col("batch_id") == number)
            return tuple(table.read(self.spark, before=number + 1).agg(F.count(F.lit(1)), own).first())

        log = [(number, "campaigns", *rows(self.campaigns.campaigns), 0, rows(self.campaigns.rejects)[1]),
               (number, "user_interactions", row_count, inserted, replaced, rows(self.visit_rejects)[1]),
               (number, "kafka_events", *rows(self.events.events), 0, rows(self.events.rejects)[1])]
        self.log.write(self.spark.createDataFrame(log, LOG), number)
        return number


#: The deliveries of the stored inputs end before these days.
DELIVERED_BEFORE = (dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1), None)


def successive_warehouse_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after filling an empty warehouse with the stored topics and visit files in three deliveries."""
    warehouse, start = Warehouse(spark, run_dir(spark, "warehouse")), None

    def delivery(table: str, stamp: str) -> DataFrame:
        rows = read_table(spark, tables_dir, table)
        for bound, keeps in ((start, F.col(stamp) >= F.lit(start)), (end, F.col(stamp) < F.lit(end))):
            rows = rows if bound is None else rows.where(keeps)
        return rows

    for end in DELIVERED_BEFORE:
        warehouse.load(delivery("campaign_messages", "timestamp"), delivery("visit_csv_lines", "modified"), delivery("event_messages", "timestamp"))
        start = end
    return warehouse.log.read(spark).select("load_number", "table_name", *COUNTS)
