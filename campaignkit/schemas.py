"""Declared schemas and column groups of the campaign data model."""

from pyspark.sql import types as T

# The nine campaign dimensions, in published order.
DIMENSIONS = [
    "country", "region", "city", "age_group", "gender",
    "device_type", "campaign_type", "ad_group", "keyword",
]
# A published segment: one campaign and one value of every dimension.
SEGMENT_KEYS = ["id", "name", *DIMENSIONS]
# The additive campaign measures.
MEASURES = ["impressions", "clicks", "conversions", "cost"]
COUNT_MEASURES = ["impressions", "clicks"]
MONEY_MEASURES = ["conversions", "cost"]

CAMPAIGN_COLUMNS = ["id", "name", "impressions", "clicks", "conversions", "cost", "date", *DIMENSIONS]
# A campaign topic message carries every campaign column except the id.
CAMPAIGN_MESSAGE_FIELDS = CAMPAIGN_COLUMNS[1:]

CAMPAIGNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(d, T.StringType()) for d in DIMENSIONS],
    ]
)

# Published segment rows (campaign_analytics and anomalous_campaigns).
SEGMENT_METRICS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in SEGMENT_KEYS[1:]],
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("conversion_rate", T.DoubleType()),
        T.StructField("cpc", T.DoubleType()),
    ]
)

# A topic as delivered: one row per delivered record.
MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENTS.fields]

VISITS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("page_views", T.IntegerType()),
        T.StructField("bounce_rate", T.DoubleType()),
        T.StructField("session_duration", T.IntegerType()),
    ]
)
VISIT_COLUMNS = [f.name for f in VISITS.fields]

# Incoming CSV files, one row per line.
CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Declared schema of each stored input table, by table name.
TABLE_SCHEMAS = {
    "campaign_rows": CAMPAIGNS,
    "campaign_messages": MESSAGES,
    "event_messages": MESSAGES,
    "stored_events": EVENTS,
    "user_interactions": VISITS,
    "visit_csv_lines": CSV_LINES,
}
