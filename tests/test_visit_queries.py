"""Visit queries against their reference SQL, and merge properties."""

import pytest
from campaignkit.plans import visit_queries as q
from campaignkit.plans import visit_sql as sql
from campaignkit.schemas import CSV_LINES
from tests.oracle import assert_matches_sql

CASES = [
    (q.visit_csv_scan, sql.VISIT_CSV_SCAN_SQL),
    (q.visit_line_rejects, sql.VISIT_LINE_REJECTS_SQL),
    (q.visit_latest_per_user, sql.VISIT_LATEST_PER_USER_SQL),
    (q.visit_csv_upsert, sql.VISIT_CSV_UPSERT_SQL),
    (q.visit_upsert_changes, sql.VISIT_UPSERT_CHANGES_SQL),
    (q.visit_summary_by_date, sql.VISIT_SUMMARY_BY_DATE_SQL),
    (q.visit_csv_export, sql.VISIT_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, reference):
    assert_matches_sql(query(spark, sf001), sf001, reference)


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, reference):
    assert_matches_sql(query(spark, odd_dir), odd_dir, reference)


def _lines(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(f, t0 + dt.timedelta(minutes=m), n, text) for f, m, n, text in rows], CSV_LINES)
