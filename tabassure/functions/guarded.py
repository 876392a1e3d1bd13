"""Guarded arithmetic and seeded randomness as JVM-side column expressions.

ANSI mode is on in Spark 4: a division by zero raises and so does a
correlation over a constant column.  The helpers below return null instead,
which is what a statistic that is undefined should report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed in whole micro-units (a millionth of the currency unit) held
# as a decimal of at most 18 digits.  Spark adds such decimals as longs and
# widens a total only when it outgrows one, so a sum is exact and does not
# depend on the order partitions are merged in, at a fraction of the cost of
# adding wide decimals.  Values with more than six decimals are rounded to the
# nearest micro-unit before they are summed.
MICRO_UNITS = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is missing in checks and profiles, as null is."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_div(num, den) -> Column:
    return F.try_divide(col(num), col(den))


def money_units(c) -> Column:
    """A money value as whole micro-units, ``DECIMAL(18,0)``; null and NaN give null."""
    return F.rint(nan_to_null(col(c).cast("double")) * F.lit(float(MICRO_UNITS))).cast("long").cast("decimal(18,0)")


def money_value(units) -> Column:
    """A total of micro-units back in currency units, as an exact decimal."""
    return col(units) / F.lit(MICRO_UNITS)


def money_total(c) -> Column:
    """Exact, order-independent sum of a double money column, as a decimal."""
    return money_value(F.sum(money_units(c)))


def money_sum(c) -> Column:
    """Exact, order-independent sum of a double money column, returned as double."""
    return money_total(c).cast("double")


def safe_corr(x, y) -> Column:
    """Pearson correlation; null when either side is constant or fewer than two
    pairs have both values."""
    x, y = col(x), col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def adjusted_skew(c) -> Column:
    """Adjusted sample skewness g1 * sqrt(n(n-1)) / (n-2).

    Null below three values, 0 for a constant column.
    """
    c = col(c)
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (F.when(n < 3, F.lit(None))
            .when(F.coalesce(F.stddev_pop(c), F.lit(0.0)) == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def seeded_uniform(seed: int, stream: str, *keys) -> Column:
    """A uniform number in (0, 1) that is a pure function of seed, stream name
    and key columns, so it does not change with partitioning or retries.

    The first 13 hex digits of an MD5 digest give 52 random bits.
    """
    parts = [F.lit(str(seed)), F.lit(stream)] + [F.coalesce(col(k).cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def null_safe_key(*cols) -> Column:
    """A struct of key columns; Spark groups nulls in a struct as equal values."""
    return F.struct(*[col(c) for c in cols])
