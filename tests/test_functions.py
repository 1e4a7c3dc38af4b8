"""Column functions and id assignment against exact Python arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from campaignkit.functions.ratios import rounded_ratio, safe_ratio
from campaignkit.operators.keys import assign_sequential_ids


def _half_up(num: Decimal, den: int, factor: int) -> Decimal:
    if den == 0:
        return Decimal("0.00")
    value = Decimal(factor) * num / Decimal(den)
    q = abs(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if value >= 0 else -q


def test_rounded_ratio_is_exact_half_up(spark):
    rng = random.Random(7)
    rows = [(Decimal("74.71"), 62), (Decimal("19.15"), 10), (Decimal("1.005"), 1), (Decimal("-1.005"), 1),
            (Decimal("0.125"), 1), (Decimal("5"), 0), (Decimal("123456789012.345678"), 7)]
    for _ in range(400):
        cents = rng.randint(-10**9, 10**12)
        rows.append((Decimal(cents) / 100, rng.choice([1, 2, 3, 7, 8, 16, 125, rng.randint(1, 10**7)])))
    df = spark.createDataFrame(rows, "num decimal(24,6), den bigint")
    for factor in (1, 100):
        out = df.select("num", "den", rounded_ratio(F.col("num"), F.col("den"), factor).alias("r"),
                        rounded_ratio(F.col("num"), F.col("den"), factor, as_double=True).alias("d")).collect()
        for r in out:
            expected = _half_up(r.num, r.den, factor)
            assert r.r == expected, (r.num, r.den, factor, r.r, expected)
            assert r.d == float(expected)


def test_safe_ratio_turns_undefined_into_zero(spark):
    df = spark.createDataFrame([(1.0, 0), (None, 2), (3.0, None), (0.0, 0), (5.0, 2)], "a double, b int")
    got = [r[0] for r in df.select(safe_ratio("a", "b", 100.0)).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 250.0]


def test_sequential_ids_are_dense_and_follow_the_order(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10**6), 5000)
    df = spark.createDataFrame([(k, rng.randint(0, 3)) for k in keys], "k long, p int").repartition(13)
    out = assign_sequential_ids(df, ["k", "p"], F.lit(100)).collect()
    by_key = sorted(out, key=lambda r: r.k)
    assert [r.id for r in by_key] == list(range(101, 101 + len(keys)))
