"""campaignkit: advertising-campaign analytics as Spark DataFrame jobs.

The package loads campaign facts, visit statistics and click-stream events,
cleans and merges them by key, derives click-through rate, conversion rate and
cost per click, flags anomalous segments and publishes report tables.

Layout:
    functions/  column expressions (safe ratios, JSON and CSV decoding, report text)
    operators/  DataFrame -> DataFrame transformations (cleaning, totals, anomalies, reports)
    sources/    table, CSV, JDBC and topic readers and writers
    streaming/  Structured Streaming ingestion and running aggregates
    plans/      end-to-end jobs and named queries over a folder of tables
"""

__version__ = "0.1.0"
