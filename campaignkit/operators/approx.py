"""Approximate and sampled statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.operators.anomalies import mean_stats

# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def quantiles_by(df: DataFrame, by: list[str], metric: str, probabilities=(0.5, 0.9, 0.99),
                 names=("p50", "p90", "p99")) -> DataFrame:
    """Exact row count and approximate quantiles of ``metric`` per group (values taken from the data).

    Uses Greenwald-Khanna summaries merged across partitions; the rank error is
    at most n / 10,000, far inside a 1% rank tolerance.
    """
    q = F.percentile_approx(metric, list(probabilities), QUANTILE_ACCURACY)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def distinct_tuples_by(df: DataFrame, by: list[str], columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tuples of ``columns`` per group (nulls equal to nulls).

    Each column enters the hashed struct with a null marker, so (null, 'a')
    and ('a', null) stay different tuples.
    """
    tup = F.struct(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])
    return df.groupBy(*by).agg(F.approx_count_distinct(tup, rsd).cast("double").alias("segments_estimate"))


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counting per key is a partial-then-final aggregate, so its shuffle holds
    one row per key and input partition even when a key holds most rows;
    the counts are therefore exact, which meets any error bound on them.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(min_share) * total).select(
        key, F.col("rows_estimate").cast("double").alias("rows_estimate"))


def key_sample(df: DataFrame, keys: list[str], fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """All rows of about ``fraction`` of the keys, chosen by a hash of the key while the rows are scanned.

    What is totalled per key afterwards is a random sample of the totals, at
    that fraction of their cost.
    """
    share = F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(1 << 20))
    return df.where(share < F.lit(int(fraction * (1 << 20))))


def sampled_means(sample: DataFrame, fraction: float, metrics=("cpc", "ctr")) -> DataFrame:
    """Means of ``metrics`` estimated from a random sample of ``fraction`` of the rows, with standard errors."""
    stats = mean_stats(sample, metrics)
    spread = sample.agg(*[F.stddev_samp(m).alias(f"sd_{m}") for m in metrics]).select(
        F.struct("*").alias("s")).scalar()
    cols = [F.lit(float(fraction)).alias("sample_fraction"), F.col("n").alias("sampled_segments")]
    for m in metrics:
        cols.append((F.col(f"sum_{m}").cast("double") / F.col("n")).alias(f"mean_{m}"))
    for m in metrics:
        cols.append((spread.getField(f"sd_{m}") / F.sqrt(F.col("n"))).alias(f"stderr_{m}"))
    return stats.select(*cols)
