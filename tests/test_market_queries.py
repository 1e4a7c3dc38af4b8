"""Queries on markets and audiences against reference SQL and their own promises."""

import datetime as dt

import numpy as np
import pytest

from campaignkit.operators import audiences, daily, keywords, spellings
from campaignkit.plans import market_queries as q
from campaignkit.plans import market_sql as sql
from campaignkit.schemas import CAMPAIGNS, VISITS
from tests.oracle import assert_matches_sql

CASES = [
    (q.campaign_facts_standardized, sql.CAMPAIGN_FACTS_STANDARDIZED_SQL),
    (q.campaign_cost_spikes, sql.CAMPAIGN_COST_SPIKES_SQL),
    (q.campaign_totals_restatement, sql.CAMPAIGN_TOTALS_RESTATEMENT_SQL),
    (q.keyword_competition, sql.KEYWORD_COMPETITION_SQL),
    (q.search_phrase_performance, sql.SEARCH_PHRASE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, query, reference):
    folder = request.getfixturevalue(tables)
    assert assert_matches_sql(query(spark, folder), folder, reference) > 0


def _clustered(visits, found):
    """The scaled points, their clusters, and the share of users with another cluster's mean closer than their own."""
    labels = {r["user_id"]: r["cluster"] for r in found.collect()}
    rows = [r for r in visits.collect() if None not in (r["page_views"], r["bounce_rate"], r["session_duration"])]
    assert labels.keys() == {r["user_id"] for r in rows}
    points = np.array([[r["page_views"], r["bounce_rate"], r["session_duration"]] for r in rows], float)
    spread = points.std(axis=0)
    scaled = (points - points.mean(axis=0)) / np.where(spread > 0, spread, 1)
    own = np.array([labels[r["user_id"]] for r in rows])
    means = {c: scaled[own == c].mean(axis=0) for c in sorted(set(own))}
    distances = np.stack([((scaled - m) ** 2).sum(axis=1) for m in means.values()], axis=1)
    at = np.searchsorted(list(means), own)
    return points, own, np.mean(distances.min(axis=1) < distances[np.arange(len(own)), at] - 1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_audiences_of_stored_visits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    points, own, astray = _clustered(spark.read.parquet(f"{folder}/user_interactions.parquet"), q.audience_clusters(spark, folder))
    assert set(own) == {1, 2, 3, 4, 5} and astray <= 0.01
    assert len({(*p, c) for p, c in zip(map(tuple, points), own, strict=True)}) == len(set(map(tuple, points)))


@pytest.mark.parametrize("kinds", [0, 1, 3, 5, 6])
def test_audiences_of_few_kinds_of_visits(spark, kinds):
    day = dt.date(2025, 1, 1)
    rows = [(i, day, 30 ** (i % kinds), 0.5, 7) for i in range(40)] if kinds else []
    visits = spark.createDataFrame([*rows, (99, day, None, 0.5, 7)], VISITS)
    if not kinds:
        assert audiences.audience_clusters(visits).count() == 0
        return
    _, own, astray = _clustered(visits, audiences.audience_clusters(visits))
    assert len(set(own)) == min(kinds, 5) and astray <= 0.01


def test_standard_spellings_stay(spark, monkeypatch):
    # Made-up values: case, outer white space, ties, accents, null and blank text.
    values = ["Ab", "AB ", "ab", "ab\t", "É", "é", "E", None, " \n", "x y", "x  y", "X Y", "x y"]
    rows = spark.createDataFrame([(1, v, 1, 1, 1.0, 1.0, None, *[v] * 9) for v in values], CAMPAIGNS)
    expected = sorted(["ab"] * 4 + ["É", "É", "E", "", "x y", "x y", "x y", "x  y"])
    for limit in (spellings.BROADCAST_BYTES, 0):  # corrections broadcast, and joined by a shuffle
        monkeypatch.setattr(spellings, "BROADCAST_BYTES", limit)
        once = spellings.standardize(rows, ["name", "keyword"])
        assert sorted(r["name"] for r in once.collect() if r["name"] is not None) == expected
        again = spellings.standardize(once, ["name", "keyword"])
        assert once.exceptAll(again).isEmpty() and again.count() == len(values)


def test_cheapest_clicks_compare_exactly(spark):
    # The two ratios differ by less than a double can tell.
    big = 1_000_000_007
    rows = [(5, "a", 1, big, 0.0, float(big - 1), None, "DE", *[None] * 7, "k"), (3, "b", 1, big + 1, 0.0, float(big), None, "DE", *[None] * 7, "k"),
            (9, "c", 1, 0, 0.0, 5.0, None, "DE", *[None] * 7, "k"), (9, "c", 1, 0, 0.0, 5.0, None, "FR", *[None] * 7, "k")]
    (row,) = keywords.competition(spark.createDataFrame(rows, CAMPAIGNS)).collect()
    assert (row["campaigns"], row["cheapest_id"]) == (3, 5)


def test_a_month_without_costs_has_no_mean(spark):
    days = [(dt.date(2025, 1, 1), 1.0), (dt.date(2025, 1, 31), 3.01), (dt.date(2025, 3, 3), 99.0), (dt.date(2025, 3, 4), 297.0)]
    facts = spark.createDataFrame([(1, "n", 1, 1, 1.0, cost, day, *[None] * 9) for day, cost in days], CAMPAIGNS)
    assert [tuple(r) for r in daily.cost_spikes(facts).collect()] == [(1, dt.date(2025, 1, 31), 3.01, 1.0)]
