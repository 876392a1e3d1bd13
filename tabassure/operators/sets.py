"""Set operations over distinct values and ranked keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabassure.operators.topk import top_k


def domain_diff(before: DataFrame, after: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values that vanished (before only), appeared (after
    only) or are shared."""
    b = before.select(col).where(F.col(col).isNotNull()).distinct().withColumn("__b", F.lit(True))
    a = after.select(col).where(F.col(col).isNotNull()).distinct().withColumn("__a", F.lit(True))
    both = b.join(a, col, "full")
    status = (F.when(F.col("__a").isNull(), F.lit("vanished"))
              .when(F.col("__b").isNull(), F.lit("appeared"))
              .otherwise(F.lit("shared")))
    return both.select(col, status.alias("status"))


def top_k_overlap(df: DataFrame, key: str, by_a: Sequence[Column], by_b: Sequence[Column], k: int = 50,
                  names: tuple[str, str] = ("rank_a", "rank_b")) -> DataFrame:
    """Keys among the top ``k`` under both rankings, with their two ranks."""
    a = top_k(df, by_a, k, names[0]).select(key, names[0])
    b = top_k(df, by_b, k, names[1]).select(key, names[1])
    return a.join(b, key, "inner")
