"""Dividing users into audiences with similar visit behaviour (k-means)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.session import checkpointed

BEHAVIOUR = ("page_views", "bounce_rate", "session_duration")
#: The audiences are settled when no more than one in so many users has another audience's mean closer.
OPEN_ONE_IN = 1000

Centre = tuple[float, ...]


def _distance(scaled: list[Column], centre: Centre) -> Column:
    return sum(((c - F.lit(x)) * (c - F.lit(x)) for c, x in zip(scaled, centre, strict=True)), F.lit(0.0))


def _nearest(scaled: list[Column], centres: list[Centre]) -> Column:
    """Distance and number (from 1) of the nearest centre; ties go to the first."""
    return F.array_min(F.array(*(F.struct(_distance(scaled, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres, 1))))


def _spread(points: DataFrame, scaled: list[Column], count: int) -> list[Centre]:
    """Up to ``count`` different points, each drawn in proportion to its users and squared distance from those before.

    The largest of weight / -ln(u), with u uniform, is such a draw; u comes from
    a hash, so the same users give the same audiences.
    """
    centres: list[Centre] = []
    while len(centres) < count:
        far = _nearest(scaled, centres)["distance"] if centres else F.lit(1.0)
        luck = (F.pmod(F.xxhash64(*BEHAVIOUR, F.lit(len(centres))), F.lit(1 << 40)) + 0.5) / (1 << 40)
        best = points.where(far > 0).agg(F.max_by(F.array(*scaled), F.col("users") * far / -F.log(luck))).first()[0]
        if best is None:
            break
        centres.append(tuple(best))
    return centres


def audience_clusters(visits: DataFrame, count: int = 5) -> DataFrame:
    """(user_id, cluster) for every user whose visit columns are all known; clusters are numbered from 1.

    Columns are scaled to mean 0 and standard deviation 1. Users with equal
    values are one weighted point, and each round sends the driver one row of
    sums per pair of old and new cluster. A cluster without users starts anew at
    the point farthest from its centre. With fewer different points than
    ``count``, each is a cluster.
    """
    known = visits.dropna(subset=list(BEHAVIOUR))
    points = checkpointed(known.groupBy(*BEHAVIOUR).agg(F.count(F.lit(1)).alias("users")))
    stats = known.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in BEHAVIOUR for f in (F.mean, F.stddev_pop))).first()
    scaled = [(F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"stddev_pop_{c}"]) if stats[f"stddev_pop_{c}"] else F.lit(0.0) for c in BEHAVIOUR]
    centres = _spread(points, scaled, count)
    if not centres:
        return known.select("user_id", F.lit(1).alias("cluster"))

    before = None
    while True:
        old = _nearest(scaled, before or centres)["cluster"].alias("old")
        sums = points.groupBy(old, _nearest(scaled, centres)["cluster"].alias("new")).agg(
            F.sum("users").alias("users"), *(F.sum(F.col("users") * c).alias(f"sum_{i}") for i, c in enumerate(scaled))).collect()
        moved, users = (sum(r["users"] for r in sums if keep(r)) for keep in (lambda r: r["old"] != r["new"], lambda r: True))
        if before and moved * OPEN_ONE_IN <= users and len({r["old"] for r in sums}) == len(centres):
            return known.select("user_id", _nearest(scaled, before)["cluster"].alias("cluster"))
        means = []
        for cluster in range(1, len(centres) + 1):
            own = [r for r in sums if r["new"] == cluster]
            held = sum(r["users"] for r in own)
            means.append(tuple(sum(r[f"sum_{i}"] for r in own) / held for i in range(len(scaled))) if own else None)
        for cluster in (i for i, mean in enumerate(means) if mean is None):
            means[cluster] = tuple(points.agg(F.max_by(F.array(*scaled), _nearest(scaled, [m for m in means if m])["distance"])).first()[0])
        before, centres = centres, means
