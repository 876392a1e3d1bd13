"""The rows most like each row, exactly, without comparing all pairs.

Rows are parted into cells around pivots, and cells into blocks of bounded
size.  The nearest rows within a row's own block bound how far it has to look,
so a block is compared only with the cells that come that near.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabassure.functions.guarded import nan_to_null
from tabassure.session import cut_lineage

MOST_CELLS = 256


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and of b."""
    return sum((a[:, None, j] - b[None, :, j]) ** 2 for j in range(a.shape[1]))


def _points(values) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in values])


def nearest_others(df: DataFrame, id_col: str, features: Sequence[str], k: int, decimals: int = 8,
                   block_rows: int = 1000) -> DataFrame:
    """The ``k`` other rows with the smallest sum of squared differences, rounded to ``decimals``: ``id_col, nearest``.

    ``nearest`` is an array of ids, nearest first, ties by id; it holds all others if there are fewer.  Rows that lack
    a feature (null or NaN) are left out on both sides.  Ids must be unique.
    """
    spark = df.sparkSession
    whole = reduce(lambda a, b: a & b, [nan_to_null(F.col(c).cast("double")).isNotNull() for c in features])
    rows = df.where(whole).select(F.col(id_col).alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("at"))
    wanted = min(rows.count() // block_rows + 1, MOST_CELLS)
    chosen = [r.at for r in rows.select("at").distinct().orderBy(F.xxhash64("at")).limit(wanted).collect()]
    if not chosen:
        return rows.select(F.col("id").alias(id_col), F.array("id").alias("nearest"))
    pivots, scale = _points(chosen), 10.0 ** decimals

    @F.pandas_udf("cell int, away double")
    def place(at: pd.Series) -> pd.DataFrame:
        squared = _squared(_points(at), pivots)
        return pd.DataFrame({"cell": squared.argmin(1).astype(np.int32), "away": np.sqrt(squared.min(1))})

    placed = cut_lineage(spark, rows.withColumn("place", place("at")).select("id", "at", "place.*"))
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / block_rows).alias("blocks"))
    radius = np.full(len(pivots), -np.inf)  # a cell without rows is never near
    for r in cells.collect():  # at most MOST_CELLS rows
        radius[r.cell] = r.radius
    members = F.sort_array(F.collect_list(F.struct("id", "at")))
    blocks = cut_lineage(spark, placed.join(F.broadcast(cells), "cell")
                         .groupBy("cell", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(members.alias("m"))
                         .select("cell", "block", F.col("m.id").alias("ids"), F.col("m.at").alias("points")))

    @F.pandas_udf("array<int>")
    def cells_in_reach(points: pd.Series) -> pd.Series:
        def reach(block) -> np.ndarray:
            at = _points(block)
            if len(at) <= k:
                return np.flatnonzero(radius >= 0).astype(np.int32)
            farthest = np.sqrt(np.partition(_squared(at, at), k, axis=1)[:, k])  # the row itself is one of k + 1
            gap = np.sqrt(_squared(at, pivots)) - radius
            # rounding may turn a slightly larger distance into a tie
            return np.flatnonzero((gap <= np.sqrt(farthest ** 2 + 2 / scale)[:, None] + 1e-9).any(0)).astype(np.int32)
        return points.map(reach)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                apart = np.rint(_squared(_points(r.points), _points(r.other_points)) * scale)
                if r.same:
                    np.fill_diagonal(apart, np.inf)
                first = np.argsort(apart, axis=1, kind="stable")[:, :k]  # others are sorted by id
                row = np.repeat(np.arange(len(first)), first.shape[1])
                found = pd.DataFrame({"id": np.asarray(r.ids)[row], "apart": apart[row, first.ravel()],
                                      "other": np.asarray(r.other_ids)[first.ravel()]})
                yield found[np.isfinite(found.apart)]

    others = blocks.withColumnsRenamed({c: f"other_{c}" for c in blocks.columns})
    pairs = blocks.withColumn("other_cell", F.explode(cells_in_reach("points"))).join(others, "other_cell") \
        .select("ids", "points", "other_ids", "other_points",
                ((F.col("cell") == F.col("other_cell")) & (F.col("block") == F.col("other_block"))).alias("same"))
    id_type = dict(rows.dtypes)["id"]
    found = pairs.mapInPandas(compare, f"id {id_type}, apart double, other {id_type}")
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("apart", "other"))), 1, k)
    return found.groupBy(F.col("id").alias(id_col)).agg(nearest.alias("n")).select(id_col, F.col("n.other").alias("nearest"))
