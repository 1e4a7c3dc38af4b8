"""Sources and sinks: CSV line numbering, CSV export round trip, topics and catalog SQL."""

import os
from campaignkit.sources.csv_files import read_csv_lines


def _write_files(folder):
    files = {
        "a.csv": "user_id,visit_date,page_views,bounce_rate,session_duration\r\n"
                 + "".join(f"{i},2025-01-{1 + i % 28:02d},{i % 9},0.{i % 90 + 10},{i}\r\n" for i in range(1, 300)),
        "b.csv": "session_duration,user_id,visit_date,page_views,bounce_rate\n"
                 + "".join(f"{i},{i % 50},2025-02-01,1,0.5\n" for i in range(1, 200))
                 + "\n" + "7,oops,2025-02-01,1,0.5\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    return files


def test_csv_lines_are_numbered_exactly_across_splits(spark, scratch):
    files = _write_files(scratch)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_csv_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_number] = r.line
    for name, text in files.items():
        expected = {i + 1: line for i, line in enumerate(text.replace("\r\n", "\n").split("\n")[:-1])}
        assert by_file[name] == expected


def test_create_if_absent_keeps_existing_rows(spark, scratch):
    from campaignkit.schemas import VISITS
    from campaignkit.sources.tables import append, create_if_absent

    path = f"{scratch}/user_interactions"
    assert create_if_absent(spark, path, VISITS)
    assert spark.read.schema(VISITS).parquet(path).count() == 0
    rows = spark.createDataFrame([(1, None, 2, 0.5, 30)], VISITS)
    append(rows, path)
    assert not create_if_absent(spark, path, VISITS)
    assert spark.read.schema(VISITS).parquet(path).collect() == rows.collect()
