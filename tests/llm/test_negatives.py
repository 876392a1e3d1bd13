"""Hard negatives against scores of all pairs, on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tabassure.llm import negatives


def all_pairs(rows):
    rows = [(i, label, np.floor(np.array(v, float) * 256).astype(np.int64)) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    rows = list({r[0]: r for r in rows}.values())
    ids, labels, vectors = (np.array(x) for x in zip(*rows))
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        score = score.astype(object)
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            near = [x for x in order if labels[x] != labels[a] and 30 * score[p] <= 100 * score[x] <= 90 * score[p]][:10]
            out += [(ids[a], ids[p], k, ids[x], score[p], score[x]) for k, x in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def mined(df):
    return sorted(map(tuple, negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, block_mb=1).collect()))


def test_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    rows = [(i, int(i % 4), (centres[i % 12] + 0.4 * rng.standard_normal(16)).tolist()) for i in range(900)]
    rows += [(2000 + i, i % 4, rows[10][2]) for i in range(30)]  # ties
    rows += [(3000, 1, None), (3010, None, rows[0][2]), (3020, 1, [None] * 16), (3030, 1, [float("inf")] * 16), (3040, 2, []),
             (3050, 1, [0.0] * 16), (None, 1, rows[0][2]), (3060, 9, rows[0][2]), rows[20], rows[20], rows[21]]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(5)
    want = all_pairs(rows)
    assert mined(df) == want and len(want) > 1000
    assert mined(df.where("vec_id < 0")) == []
    assert mined(df.where("vec_id % 10 <> 0")) == []


def test_long_vectors_have_exact_scores(spark):
    rows = [(i, i % 2, [float(2 ** 21 + i), 1.0 + i / 256]) for i in range(20)]
    assert mined(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")) == all_pairs(rows)


def test_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    anchors, rows = (np.floor(100 * rng.standard_normal((n, 8))) for n in (300, 200))
    order, depth, edge = negatives.spanning_tree(anchors)
    anchors = anchors[order]
    computed = 0

    def wanted(i, low, high):
        score = rows @ anchors[i]
        assert (low <= score).all() and (score <= high).all()
        return np.flatnonzero(high >= 60_000)

    for some, scores in negatives.bounded_scores(anchors, depth, edge, rows, wanted):
        computed += len(some)
    assert sorted(order) == list(range(300)) and 0 < computed < 300 * 200
