"""Data-quality and activity reports against their reference SQL."""

import pytest

from campaignkit.plans import campaign_queries as q
from campaignkit.plans import campaign_sql as sql
from campaignkit.plans import message_queries as mq
from campaignkit.plans import message_sql as msql
from tests.oracle import assert_matches_sql

CASES = [
    (q.dimension_spelling_variants, sql.DIMENSION_SPELLING_VARIANTS_SQL),
    (q.campaign_name_variants, sql.CAMPAIGN_NAME_VARIANTS_SQL),
    (mq.user_visit_activity, msql.USER_VISIT_ACTIVITY_SQL),
    (q.segment_week_over_week, sql.SEGMENT_WEEK_OVER_WEEK_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, reference):
    tables = f"{data_root}/{folder}"
    n = assert_matches_sql(query(spark, tables), tables, reference)
    assert n > 0
