"""Sessions and funnels over small made-up event tables."""

import datetime as dt
import random

from campaignkit.operators import journeys, skew
from campaignkit.schemas import EVENTS

T0 = dt.datetime(1969, 12, 31, 23, 50)


def _events(spark, rows):
    return spark.createDataFrame([(f"e{i:05}", T0 + dt.timedelta(seconds=s) if s is not None else None, user, kind, url)
                                  for i, (user, s, kind, url) in enumerate(rows)], EVENTS)


def test_a_pause_of_exactly_half_an_hour_continues_a_session(spark):
    rows = [(1, 0, "click", None), (1, 1800, "Purchase", "/b"), (1, 3601, "PURCHASE", "/c"), (1, 3601, None, "/d"),
            (2, 5, None, "/x"), (None, 5, "click", "/"), (2, None, "click", "/")]
    got = {(r.user_id, r.session_start): (r.session_end, r.events, r.purchases, r.landing_url) for r in journeys.sessions(_events(spark, rows)).collect()}
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 1800, 3601, 5)]
    assert got == {(1, at[0]): (at[1], 2, 1, None), (1, at[2]): (at[2], 2, 1, "/c"), (2, at[3]): (at[3], 1, 0, "/x")}


def test_sessions_of_a_busy_user_equal_a_plain_pass(spark):
    rng = random.Random(2)
    times = sorted(rng.sample(range(400_000), 3000))
    starts = [t for t, before in zip(times, [-9999, *times], strict=False) if t - before > 600]
    got = journeys.sessions(_events(spark, [(7, t, "click", "/") for t in times]), dt.timedelta(minutes=10)).collect()
    assert sorted((r.session_start - T0).total_seconds() for r in got) == starts
    assert sum(r.events for r in got) == 3000


def test_funnel_counts_only_later_steps(spark, monkeypatch):
    rows = [(1, 0, "page_view", ""), (1, 0, "click", ""), (1, 9, "CLICK", ""), (1, 5, "purchase", ""), (1, 9, "purchase", ""),
            (2, 3, "page_view", ""), (2, 1, "page_view", ""), (2, 2, "click", ""), (2, 4, "Purchase", ""), (3, 1, "click", ""), (3, 2, "purchase", "")]
    for one_in in (1, 3, 1000):  # none, some and all users count as frequent
        monkeypatch.setattr(skew, "ONE_IN", one_in)
        (row,) = journeys.purchase_funnel(_events(spark, rows)).collect()
        assert tuple(row) == (dt.date(1969, 12, 29), 2, 2, 1)
    assert journeys.purchase_funnel(_events(spark, [])).count() == 0
