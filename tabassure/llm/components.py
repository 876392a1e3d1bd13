"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabassure.llm.tables import written


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a link to another: the smallest node it reaches.

    Each round ties every node's neighbours to the smallest of them, first the larger neighbours, then the smaller ones
    (the large-star and small-star steps).  The number of rounds grows with the logarithm of the longest chain.
    """
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        mark = tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if mark == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v")).distinct()
        before = mark
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(lowest).distinct(), "links")
