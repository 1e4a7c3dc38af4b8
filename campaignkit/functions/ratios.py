"""Safe ratios, exact money sums and half-up rounding as Spark column expressions.

Money and fractional measures are summed as decimals, so totals do not depend
on how rows are partitioned, and ratios of totals are computed in decimal and
rounded half up. Every undefined ratio (zero or null divisor, null operand)
becomes 0, and no expression raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact representation of one money or fractional measure value.
VALUE_DECIMAL = "decimal(22,6)"
# Exact representation of a count used as a divisor or dividend.
COUNT_DECIMAL = "decimal(19,0)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """A double measure as an exact decimal: null for NaN and infinity, an error from 10^16 on."""
    value = col_of(c).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), col_of(c).cast(VALUE_DECIMAL))


def zero_if_undefined(r: Column) -> Column:
    """Null, NaN and infinite ratios become 0."""
    return F.when(r.isNull() | F.isnan(r) | (F.abs(r) == float("inf")), F.lit(0.0)).otherwise(r)


def safe_ratio(num, den, scale: float = 1.0) -> Column:
    """Unrounded double ratio ``scale * num / den``; 0 when undefined."""
    n = col_of(num).cast("double")
    if scale != 1.0:
        n = F.lit(float(scale)) * n
    return zero_if_undefined(F.try_divide(n, col_of(den).cast("double")))


def decimal_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """Exact decimal ratio ``scale * num / den``; 0 when the divisor is 0 or null."""
    n = num if scale == 1 else num * F.lit(scale).cast("decimal(5,0)")
    return F.coalesce(F.try_divide(n, den), F.lit(0).cast("decimal(1,0)"))


# Magnitude below which scaled numerators and divisors fit 64-bit integer arithmetic.
_LONG_SAFE = 2 * 10**18


def rounded_ratio(num: Column, den: Column, factor: int = 1, digits: int = 2, as_double: bool = False) -> Column:
    """``round(factor * num / den, digits)``, half away from zero, computed exactly.

    ``num`` is a count or an exact decimal with at most 6 fraction digits and
    ``den`` a count. Both are scaled to integers and the rounded quotient comes
    from integral division, so the result is exact for any magnitude; a zero
    or null divisor gives 0. Values whose scaled form fits 64 bits take a
    ``long`` path; larger ones use 38-digit decimals. Returns
    ``decimal(38, digits)``, or a double when ``as_double``.
    """
    scale = factor * 10**digits
    two = F.lit(2).cast("decimal(1,0)")
    # Exact integer forms: numerator in millionths times the scale, divisor in millionths.
    units = (num.cast("decimal(32,6)") * F.lit(10**6).cast("decimal(7,0)")).cast("decimal(38,0)")
    n = units * F.lit(scale).cast("decimal(12,0)")
    d = den.cast("decimal(38,0)") * F.lit(10**6).cast("decimal(7,0)")
    q_wide = F.call_function("div", two * F.abs(n) + F.abs(d), two * F.abs(d)).cast("decimal(20,0)")
    sign_wide = (F.signum(n) * F.signum(d)).cast("decimal(2,0)")
    unit = F.lit(10 ** -digits).cast(f"decimal({digits + 1},{digits})")
    wide = (sign_wide * q_wide * unit).cast(f"decimal(38,{digits})")

    num_fits = F.abs(num) < F.lit(_LONG_SAFE // (scale * 10**6))
    den_fits = F.abs(den) < F.lit(_LONG_SAFE // 10**6)
    n_l = (num * F.lit(10**6)).cast("decimal(38,0)").cast("bigint") * F.lit(scale)
    d_l = den.cast("bigint") * F.lit(10**6)
    q_l = F.call_function("div", F.abs(n_l) * 2 + F.abs(d_l), F.abs(d_l) * 2)
    signed_l = F.signum(n_l).cast("bigint") * F.signum(d_l).cast("bigint") * q_l
    if as_double:
        narrow = signed_l.cast("double") / F.lit(float(10**digits))
        wide = wide.cast("double")
        zero = F.lit(0.0)
    else:
        narrow = (signed_l.cast("decimal(20,0)") * unit).cast(f"decimal(38,{digits})")
        zero = F.lit(0).cast(f"decimal(38,{digits})")
    return (F.when(den.isNull() | (den == 0), zero)
            .when(num.isNull(), zero)
            .when(num_fits & den_fits, narrow)
            .otherwise(wide))


def round2(c) -> Column:
    """Round half up to 2 decimals and return a double.

    Decimals round on their exact value. Doubles round on their shortest
    decimal form, so 1.005 becomes 1.01.
    """
    return F.round(col_of(c), 2).cast("double")


def as_double(c) -> Column:
    return col_of(c).cast("double")
