"""Expected-defect checks: a known flaw must be present and within bounds.

Each check computes one number, ``observed``, in a single aggregate over the
table (or over per-key counts), and :func:`bounded` turns it into a verdict:
bounds are inclusive, either may be absent, and an undefined value (null or
NaN) fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabassure.functions.guarded import nan_to_null
from tabassure.operators.windows import flat_runs, lookup_first, null_runs


def verdict(observed: Column, min_value=None, max_value=None) -> Column:
    ok = observed.isNotNull() & ~F.isnan(observed.cast("double"))
    if min_value is not None:
        ok = ok & (observed >= F.lit(float(min_value)))
    if max_value is not None:
        ok = ok & (observed <= F.lit(float(max_value)))
    return F.coalesce(ok, F.lit(False))


def bounded(one_row: DataFrame, defect_id: str, min_value=None, max_value=None,
            extras: Sequence[str] = (), extras_after_bounds: Sequence[str] = ()) -> DataFrame:
    """Shape a one-row frame with an ``observed`` column into the defect result:
    ``defect_id, observed, extras..., min_value, max_value, extras_after..., success``."""
    obs = F.col("observed").cast("double")
    return one_row.select(
        F.lit(defect_id).alias("defect_id"), obs.alias("observed"), *extras,
        F.lit(min_value).cast("double").alias("min_value"), F.lit(max_value).cast("double").alias("max_value"),
        *extras_after_bounds, verdict(obs, min_value, max_value).alias("success"))


def null_rate(df: DataFrame, col: str) -> DataFrame:
    """Share of rows whose value is null (NaN counts as null)."""
    c = F.col(col)
    missing = c.isNull() | (F.isnan(c) if dict(df.dtypes)[col] in ("double", "float") else F.lit(False))
    return df.agg(F.try_divide(F.count_if(missing).cast("double"), F.count(F.lit(1))).alias("observed"))


def sentinel_share(df: DataFrame, col: str, sentinel: str) -> DataFrame:
    """Share of rows holding the placeholder value exactly (null is not the placeholder)."""
    return df.agg(F.try_divide(F.count_if(F.col(col) == F.lit(sentinel)).cast("double"),
                               F.count(F.lit(1))).alias("observed"))


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Mean of a boolean as 0/1 over non-null values."""
    return df.agg(F.avg(F.col(col).cast("int").cast("double")).alias("observed"))


def category_coverage(df: DataFrame, col: str, required: Sequence[str]) -> DataFrame:
    """Rows with each required value exactly; success when at least one."""
    counts = df.agg(*[F.count_if(F.col(col) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(required)])
    rows = F.array(*[F.struct(F.lit(v).alias(col), F.col(f"c{i}").cast("long").alias("rows"))
                     for i, v in enumerate(required)])
    return counts.select(F.inline(rows)).withColumn("success", F.col("rows") >= 1)


def conditional_domain(df: DataFrame, col: str, condition: Column, allowed: Sequence[str]) -> DataFrame:
    """Rows where the condition is false (a null condition is false) and the
    value is outside the allowed set (a null value is outside)."""
    exempt = F.coalesce(condition, F.lit(False))
    inside = F.coalesce(F.col(col).isin(*allowed), F.lit(False))
    return df.agg(F.count_if(~exempt & ~inside).cast("double").alias("observed"))


def out_of_range(df: DataFrame, col: str, low: float, high: float) -> DataFrame:
    """Rows strictly outside a plausible range, and the largest value."""
    c = nan_to_null(col)
    return df.agg(F.count_if((c < F.lit(low)) | (c > F.lit(high))).cast("double").alias("observed"),
                  F.max(c).alias("worst"))


def key_excess_rate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Excess rows after the first per key over all rows; 0 for an empty table.
    Null key parts compare equal."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    out = per.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"), F.count(F.lit(1)).alias("__keys"))
    return out.select(F.when(F.col("__rows") == 0, F.lit(0.0))
                      .otherwise((F.col("__rows") - F.col("__keys")).cast("double") / F.col("__rows"))
                      .alias("observed"))


def flag_asymmetry(df: DataFrame, keys: Sequence[str], flag: str, clean_value: str) -> DataFrame:
    """Duplicated key groups in which every row carries the clean flag."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"),
                                F.count_if(F.col(flag) == F.lit(clean_value)).alias("__clean"))
    dup = per.where(F.col("__n") > 1)
    return dup.agg(F.count_if(F.col("__clean") == F.col("__n")).cast("double").alias("observed"),
                   F.count(F.lit(1)).cast("long").alias("duplicate_groups"))


def longest_flat_run(df: DataFrame, col: str, partition_by: Sequence[str], order_by: Sequence[str],
                     floor: int) -> DataFrame:
    """Longest run of equal consecutive values overall, partitions reaching the
    floor, and all partitions."""
    runs = flat_runs(df, col, partition_by, order_by)
    return runs.agg(F.max("longest_run").cast("double").alias("observed"),
                    F.count_if(F.col("longest_run") >= floor).cast("long").alias("stations_at_floor"),
                    F.count(F.lit(1)).cast("long").alias("stations"))


def group_mean_spread(df: DataFrame, col: str, group: str, within: str) -> DataFrame:
    """Largest, over ``within`` groups, of highest minus lowest ``group`` mean."""
    means = df.where(F.col(col).isNotNull()).groupBy(within, group).agg(F.avg(col).alias("__m"))
    spread = means.groupBy(within).agg((F.max("__m") - F.min("__m")).alias("__s"))
    return spread.agg(F.max("__s").alias("observed"))


def null_clustering(df: DataFrame, col: str, partition_by: Sequence[str], order_col: str) -> DataFrame:
    """Longest run of consecutive nulls in any partition, 0 when there are none."""
    runs = null_runs(df, col, partition_by, order_col)
    return runs.agg(F.coalesce(F.max("run_length"), F.lit(0)).cast("double").alias("observed"))


def missingness_bias(df: DataFrame, null_col: str, other: DataFrame, left_on: Sequence[str],
                     right_on: Sequence[str], compare_col: str, order_by: Sequence[str]) -> DataFrame:
    """Signed mean of a looked-up column where ``null_col`` is present minus its
    mean where missing; rows without a lookup are dropped."""
    looked = lookup_first(df.select(*left_on, null_col), other, left_on, right_on, [compare_col], order_by)
    looked = looked.where(F.col(compare_col).isNotNull())
    present = nan_to_null(null_col).isNotNull()
    out = looked.agg(F.avg(F.when(present, F.col(compare_col))).alias("__p"),
                     F.avg(F.when(~present, F.col(compare_col))).alias("__m"))
    return out.select((F.col("__p") - F.col("__m")).alias("observed"))


def conditional_null_alignment(df: DataFrame, null_col: str, condition: Column) -> DataFrame:
    """Rows breaking "null exactly where the condition holds" (a null condition
    is false), and the rate at which the condition holds."""
    cond = F.coalesce(condition, F.lit(False))
    is_null = F.col(null_col).isNull()
    mis = (is_null & ~cond) | (~is_null & cond)
    return df.agg(F.count_if(mis).cast("double").alias("observed"),
                  F.try_divide(F.count_if(cond).cast("double"), F.count(F.lit(1))).alias("withheld_rate"))


def distribution_gap(df: DataFrame, col: str, positive: Column, hard_negative: Column) -> DataFrame:
    """Absolute gap between the means of positives and of a hard-negative group;
    undefined when either group has no value."""
    v = nan_to_null(col)
    out = df.agg(F.avg(F.when(F.coalesce(positive, F.lit(False)), v)).alias("__p"),
                 F.avg(F.when(F.coalesce(hard_negative, F.lit(False)), v)).alias("__n"))
    return out.select(F.abs(F.col("__p") - F.col("__n")).alias("observed"))


def denominator_trap(dim: DataFrame, col: str) -> DataFrame:
    """Largest over smallest denominator; undefined when the smallest is 0."""
    out = dim.agg(F.max(col).alias("__hi"), F.min(col).alias("__lo"))
    return out.select(F.try_divide(F.col("__hi").cast("double"), F.col("__lo").cast("double")).alias("observed"))


def category_rarity(df: DataFrame, col: str, value: str, min_rows: int, max_share: float,
                    prefix: str) -> DataFrame:
    """A rare category must be present (at least ``min_rows``) and rare (share
    of all rows at most ``max_share``); one result row per bound."""
    counts = df.agg(F.count_if(F.col(col) == F.lit(value)).alias("__n"), F.count(F.lit(1)).alias("__all"))
    n = counts.select(F.col("__n").cast("double").alias("observed"))
    share = counts.select(F.try_divide(F.col("__n").cast("double"), F.col("__all")).alias("observed"))
    return bounded(n, f"{prefix}_min_rows", min_rows, None).unionByName(
        bounded(share, f"{prefix}_max_share", None, max_share))
