"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Anchors are compared in blocks with slices of all rows.  The anchors of a block
form a spanning tree, each tied to the closest one of the levels above it.  A
row's score with an anchor differs from its score with the anchor's parent by
at most the length of the edge times the length of the row, so most scores are
only bounded.  What is computed are the scores whose bounds reach into the
anchor's window.

Vectors are scaled and rounded down to whole numbers, and scores are exact
integer products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabassure.llm import texts
from tabassure.llm.tables import written

_EXACT = 2.0 ** 53
_SAFE = 1 + 1e-9


def _whole(scale: float):
    """Whole-number vectors as bytes, for rows that take part."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            size = lists.value_lengths().fill_null(0).to_numpy()
            for width in np.unique(size[size > 0]).tolist():
                rows = np.flatnonzero(size == width)
                x = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                good = np.isfinite(x).all(1)
                x = np.floor(x[good] * scale)
                small = np.sqrt((x * x).sum(1)) < 2.0 ** 31
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows[good][small])), batch.column("label").take(pa.array(rows[good][small])),
                     batch.column("anchor").take(pa.array(rows[good][small])),
                     pa.array(np.full(small.sum(), width, np.int32)),
                     pa.array([v.tobytes() for v in x[small].astype(np.int32)], pa.binary())], ["id", "label", "anchor", "width", "whole"])
    return whole


def _vectors(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return texts.flat_bytes(column)[0].view(np.int32).reshape(n, -1).astype(np.float64)


def _one_each(rows: pa.Table, by: str) -> pa.Table:
    """Rows sorted by a column; of rows that share an id the smallest label and vector."""
    rows = rows.combine_chunks().sort_by([("id", "ascending"), ("label", "ascending"), ("whole", "ascending")])
    ids = rows.column("id").to_numpy()
    rows = rows.take(pa.array(np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))))) if len(ids) else rows
    return rows.take(pa.array(np.argsort(rows.column(by).to_numpy(), kind="stable")))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which every parent comes right before its subtrees, and by it each depth and the edge to the parent.

    Levels grow by four.  Every vector hangs on the closest one of all levels above its own.
    """
    n = len(vectors)
    squares = (vectors * vectors).sum(1)
    parent, edge = np.full(n, -1), np.zeros(n)
    above = 1
    while above < n:
        for i in range(above, min(4 * above, n), 1024):
            end = min(i + 1024, 4 * above, n)
            parent[i:end] = (squares[:above] - 2 * vectors[i:end] @ vectors[:above].T).argmin(1)
            edge[i:end] = np.sqrt(((vectors[i:end] - vectors[parent[i:end]]) ** 2).sum(1))
        above *= 4
    children: list[list[int]] = [[] for _ in range(n)]
    for i in range(1, n):
        children[parent[i]].append(i)
    order, depth, waiting = [], np.zeros(n, np.int64), [0] if n else []
    while waiting:
        i = waiting.pop()
        order.append(i)
        for j in children[i]:
            depth[j] = depth[i] + 1
            waiting.append(j)
    at = np.array(order, np.int64)
    return at, depth[at], edge[at]


def _treed(anchors: pa.Table) -> pa.Table:
    anchors = _one_each(anchors, "id")
    order, depth, edge = spanning_tree(_vectors(anchors.column("whole"), anchors.num_rows))
    return anchors.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)))) \
        .append_column("depth", pa.array(depth)).append_column("edge", pa.array(edge))


def bounded_scores(anchors: np.ndarray, depth: np.ndarray, edge: np.ndarray, rows: np.ndarray,
                   wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor of a tree in order, the rows that ``wanted`` picks by the bounds of their scores, and the scores.

    ``wanted`` gets the anchor's place and every row's lowest and highest possible score.
    """
    length = np.sqrt((rows * rows).sum(1)) * _SAFE
    exact = length.max(initial=0) * np.sqrt((anchors * anchors).sum(1).max(initial=0)) < _EXACT
    whole = None if exact else rows.astype(np.int64)

    def product(some: np.ndarray, i: int) -> np.ndarray:
        return (rows[some] @ anchors[i]).astype(np.int64) if exact else whole[some] @ anchors[i].astype(np.int64)

    middle, slack = [np.zeros(0)] * (depth.max(initial=0) + 1), [np.zeros(0)] * (depth.max(initial=0) + 1)
    for i, d in enumerate(depth.tolist()):
        if d:
            m, s = middle[d - 1].copy(), slack[d - 1] + (edge[i] * _SAFE) * length
        else:
            m, s = product(np.arange(len(rows)), i).astype(np.float64), np.zeros(len(rows))
        around = s + np.abs(m) * 1e-12
        some = wanted(i, m - around, m + around)
        scores = product(some, i)
        m[some], s[some] = scores, 0
        middle[d], slack[d] = m, s
        yield some, scores


def _closest(most: int):
    """Each anchor's best rows of its own label in one slice."""
    def closest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.sort_by("place"), _one_each(rows, "label")
        own, label = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        begin, end = np.searchsorted(labels, label), np.searchsorted(labels, label, "right")

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = np.arange(begin[i], end[i])
            same = same[ids[same] != own[i]]
            if len(same) <= most:
                return same
            return same[high[same] >= np.partition(low[same], len(same) - most)[len(same) - most]]

        found = []
        for i, (some, scores) in enumerate(_scores(anchors, rows, wanted)):
            best = np.lexsort((ids[some], -scores))[:most]
            found.append((np.full(len(best), own[i]), ids[some[best]], scores[best]))
        anchor, positive, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else [()] * 3))
        return pa.table({"anchor_id": anchor, "positive_id": positive, "positive_score": score})
    return closest


def _within(most: int, lowest: int, highest: int):
    """Each anchor's best rows of other labels in one slice, for each of its positives' windows."""
    def within(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.sort_by("place"), _one_each(rows, "id")
        own, label = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        windows = [[(-(-lowest * p // 100), highest * p // 100) for p in set(x or ()) if p >= 0]
                   for x in anchors.column("scores").to_pylist()]

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if not windows[i]:
                return np.zeros(0, np.int64)
            return np.flatnonzero((labels != label[i]) & (high >= min(w[0] for w in windows[i])) & (low <= max(w[1] for w in windows[i])))

        found = []
        for i, (some, scores) in enumerate(_scores(anchors, rows, wanted)):
            order = np.lexsort((ids[some], -scores))
            falling, picked = -scores[order], np.zeros(len(order), bool)
            for low, high in windows[i]:
                a = np.searchsorted(falling, -high)
                picked[a:min(a + most, np.searchsorted(falling, -low, "right"))] = True
            best = order[picked]
            found.append((np.full(len(best), own[i]), ids[some[best]], scores[best]))
        anchor, negative, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else [()] * 3))
        return pa.table({"anchor_id": anchor, "negative_id": negative, "negative_score": score})
    return within


def _scores(anchors: pa.Table, rows: pa.Table, wanted) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not anchors.num_rows or not rows.num_rows:
        return iter(())
    return bounded_scores(_vectors(anchors.column("whole"), anchors.num_rows), anchors.column("depth").to_numpy(),
                          anchors.column("edge").to_numpy(), _vectors(rows.column("whole"), rows.num_rows), wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90, scale: float = 256.0, block_mb: int = 16) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  For each of them come
    the ``negatives`` best rows of other labels whose scores lie between ``lowest`` and ``highest`` percent of the
    positive's.  Ties go to the smaller id.

    Rows without an id, a label or a vector take no part, nor do vectors that are empty, hold a null or a number that is
    not finite, or are 2**31 long or longer once scaled.  Only vectors with equally many components are compared.  Rows
    that share an id count once, with the smallest label and vector.  ``is_anchor`` is a condition on the columns of
    ``vectors``.

    A task compares a block of anchors with a slice of the rows, each of about ``block_mb`` MB.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = written(given.where("id is not null and label is not null").mapInArrow(
        _whole(scale), "id long, label long, anchor boolean, width int, whole binary"), "whole_vectors")
    at_once = block_mb << 17
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy("width").agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")).select(
        "width", F.ceil(F.col("anchors") * F.col("width") / at_once).cast("int").alias("blocks"),
        F.greatest(F.ceil(F.col("n") * F.col("width") / at_once), F.least(F.lit(parallel), F.ceil(F.col("n") / 2048)))
        .cast("int").alias("slices"))
    spread = rows.join(written(sizes, "vector_counts"), "width")
    part = F.xxhash64("id")
    trees = written(spread.where("anchor").withColumn("block", F.pmod(part, "blocks").cast("int")).drop("blocks", "anchor")
                    .groupBy("width", "block", "slices").applyInArrow(
                        _treed, "id long, label long, width int, whole binary, slices int, block int, place long, depth long, edge double"),
                    "anchor_trees")
    sliced = spread.where("blocks > 0").select("id", "label", "width", "whole", F.pmod(part, "slices").cast("int").alias("slice"),
                                               F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def compared(anchors: DataFrame, how, schema: str) -> DataFrame:
        each = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        keys = ["width", "block", "slice"]
        return each.groupBy(*keys).cogroup(sliced.groupBy(*keys)).applyInArrow(how, schema)

    def first(df: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = compared(trees, _closest(positives), "anchor_id long, positive_id long, positive_score long")
    pairs = written(first(best, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    scores = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    near = compared(trees.join(scores, "id"), _within(negatives, lowest, highest), "anchor_id long, negative_id long, negative_score long")
    share, of = (F.col(c).cast("decimal(38, 0)") for c in ("negative_score", "positive_score"))  # products may pass 64 bits
    fitting = pairs.join(near, "anchor_id").where((lowest * of <= 100 * share) & (100 * share <= highest * of))
    return first(fitting, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
