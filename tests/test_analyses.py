"""Backfill, iterative trimming and the approximate queries against exact answers."""

import math

import pytest

from campaignkit.plans import campaign_queries as q
from campaignkit.plans import campaign_sql as sql
from campaignkit.plans import message_queries as mq
from campaignkit.plans import message_sql as msql
from campaignkit.plans import visit_queries as vq
from tests.oracle import assert_matches_sql, duck


def test_backfill_matches_reference_sql(spark, sf001):
    assert_matches_sql(q.rolling_analysis_backfill(spark, sf001), sf001, sql.ROLLING_ANALYSIS_BACKFILL_SQL)


def test_backfill_matches_reference_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(q.rolling_analysis_backfill(spark, odd_dir), odd_dir, sql.ROLLING_ANALYSIS_BACKFILL_SQL)


def _published(tables):
    con = duck(tables)
    res = con.execute(sql.CAMPAIGN_ANALYSIS_SQL)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def _brute_force_trimming(rows):
    keys = ["id", "name", "country", "region", "city", "age_group", "gender", "device_type",
            "campaign_type", "ad_group", "keyword"]
    flagged, k = {}, 1
    while True:
        pool = [r for r in rows if tuple(r[c] for c in keys) not in flagged]
        if not pool:
            break
        mean_cpc = sum(r["cpc"] for r in pool) / len(pool)
        mean_ctr = sum(r["ctr"] for r in pool) / len(pool)
        new = [r for r in pool if r["cpc"] > 3 * mean_cpc + 1e-9 or r["ctr"] > 3 * mean_ctr + 1e-9
               or r["conversion_rate"] > 100]
        if not new:
            break
        for r in new:
            flagged[tuple(r[c] for c in keys)] = k
        k += 1
    return flagged


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_iterative_trimming_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = _brute_force_trimming(_published(tables))
    got = {tuple(r[:11]): r["round"] for r in q.iterative_anomaly_trimming(spark, tables).collect()}
    assert got == expected
    assert max(got.values()) > 1


def _rank_ok(values, estimate, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= tol for r in ranks)


def test_cpc_quantiles_meet_rank_bound(spark, sf001):
    rows = _published(sf001)
    by_country = {}
    for r in rows:
        by_country.setdefault(r["country"], []).append(r["cpc"])
    got = q.approx_cpc_quantiles_by_country(spark, sf001).collect()
    assert {r.country for r in got} == set(by_country)
    for r in got:
        vals = by_country[r.country]
        assert r.n == len(vals)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, est, p), (r.country, p, est)


def test_session_duration_quantiles_meet_rank_bound(spark, sf001):
    vals = [r[0] for r in duck(sf001).execute(
        "SELECT session_duration FROM user_interactions WHERE session_duration IS NOT NULL").fetchall()]
    r = vq.session_duration_quantiles(spark, sf001).collect()[0]
    assert r.n == len(vals) and _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_segment_count_estimates_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT country, count(*) FROM (SELECT DISTINCT id, name, country, region, city, age_group, gender, "
        "device_type, campaign_type, ad_group, keyword FROM campaign_rows WHERE date >= DATE '2025-12-01') "
        "GROUP BY country").fetchall())
    got = {r.country: r.segments_estimate for r in q.approx_segment_count_by_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_distinct_users_estimates_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(msql.EVENTS + """
        SELECT CAST("timestamp" AS DATE), count(DISTINCT user_id) FROM first_events
        WHERE "timestamp" IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.day: r.users_estimate for r in mq.approx_distinct_users_by_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_campaigns_are_the_exact_heavy_hitters(spark, sf001):
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM campaign_rows").fetchone()[0]
    exact = dict(con.execute(f"SELECT id, count(*) FROM campaign_rows GROUP BY id HAVING count(*) >= {total} * 0.01")
                 .fetchall())
    got = {r.id: r.rows_estimate for r in q.approx_heavy_campaigns(spark, sf001).collect()}
    assert got == {k: float(v) for k, v in exact.items()}


def test_sampled_means_are_close_to_full_means(spark, sf001):
    full = duck(sf001).execute(sql.METRIC_MEANS_SQL).fetchone()
    r = q.sampled_metric_means(spark, sf001).collect()[0]
    n = len(_published(sf001))
    assert 0.05 * n < r.sampled_segments < 0.2 * n
    assert abs(r.mean_cpc - full[0]) <= 5 * r.stderr_cpc
    assert abs(r.mean_ctr - full[1]) <= 5 * r.stderr_ctr


def test_backfill_sums_large_money_exactly(spark):
    import datetime as dt
    from campaignkit.operators.rolling import segment_metrics_by_date
    from campaignkit.schemas import CAMPAIGNS
    rows = [(1, "n", 1000, 10, 1.0, cost, dt.date(2025, 12, day), *"abcdefghi") for cost, day in ((2e13, 1), (5.0, 2))]
    day = dt.date(2025, 12, 3)
    (got,) = segment_metrics_by_date(spark.createDataFrame(rows, CAMPAIGNS), day, day).collect()
    assert (got.cost, got.cpc) == (20_000_000_000_005.0, 1_000_000_000_000.25)
