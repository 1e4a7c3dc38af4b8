"""Ingestion gives the same tables however a topic is cut into batches and ordered."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from campaignkit.functions.json_codec import with_parsed_object
from campaignkit.operators.aggregates import campaign_totals
from campaignkit.schemas import CAMPAIGNS


def newest_first(spark, table, folder, files):
    """The topic in several files whose modification times run against arrival order."""
    rows = spark.read.parquet(table).withColumn("file", F.ntile(files).over(_by_arrival()))
    rows = rows.cache()
    for n in range(files, 0, -1):
        rows.filter(F.col("file") == n).drop("file").coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(table).schema


def _by_arrival():
    from pyspark.sql import Window
    return Window.orderBy("timestamp", "partition", "offset")


def test_exactly_one_json_object(spark):
    # Made-up messages for the test.
    good = ['{"a":1}', '\t{"a":1}', '\n {"a":[1,2]} \n', "{}"]
    bad = ['{"a":1}{"a":2}', '{"a":1} junk', '{"a":1},{"a":2}', '{"a":1}]', "[1]", "3", "", None, '{"a":']
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    assert with_parsed_object(rows, "text").filter("good != (obj IS NOT NULL)").isEmpty()


def test_large_costs_stay_in_the_sums(spark):
    rows = spark.createDataFrame([(1, "x", 1, 1, 1.0, cost, None, *[None] * 9) for cost in (2e12, 5.0)], CAMPAIGNS)
    assert float(campaign_totals(rows).first()["cost"]) == 2e12 + 5


def test_plain_session(scratch):
    """A new process without any Spark settings can build a session and checkpoint."""
    code = ("from campaignkit.session import build_session, checkpointed\n"
            "spark = build_session(master='local[1]', conf={'spark.ui.enabled': 'false'})\n"
            "assert checkpointed(spark.range(3)).count() == 3\n")
    subprocess.run([sys.executable, "-c", code], check=True, timeout=100, env={**os.environ, "SPARK_CONF_DIR": scratch})
