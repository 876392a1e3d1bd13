"""Near duplicates among embeddings by E8 lattice hashing.

In each of several tables a vector's direction is projected at random to a few
groups of eight dimensions, and each group is rounded to the nearest point of
the E8 lattice.  The points together are the vector's cell.  The vector is also
put into the neighbouring cell that it is closest to.  Vectors that meet in a
cell are compared by their exact cosine in double precision.

Cells with many vectors are compared in blocks, and what leaves a task are
counts and a few links, never all pairs.  A pair that meets in several cells
counts in the first one only.

Vectors that are null or zero, or hold null or non-finite components, link with
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tabassure.llm import texts
from tabassure.llm.components import components
from tabassure.llm.tables import written


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest point of E8 to each row, the nearest of its other half, and how much farther that one is.

    E8 is the integer points with an even sum, and the same moved by one half.  Coordinates are returned doubled.
    """
    halves = []
    for shift in (0.0, 0.5):
        near = np.round(x - shift)
        off = x - shift - near
        odd = np.flatnonzero(near.sum(-1) % 2 != 0)
        worst = np.abs(off[odd]).argmax(-1)
        near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        near += shift
        halves.append((near, ((x - near) ** 2).sum(-1)))
    (a, da), (b, db) = halves
    first = (da <= db)[:, None]
    return (2 * np.where(first, a, b)).astype(np.int64), (2 * np.where(first, b, a)).astype(np.int64), np.abs(da - db)


def cells(unit: np.ndarray, tables: int, groups: int, scale: float, seed: int = 17) -> np.ndarray:
    """Two cell numbers for each row and table: its own and the closest neighbour's."""
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 1 << 62, (tables, groups, 8), dtype=np.int64).astype(np.uint64) | np.uint64(1)
    out = np.zeros((len(unit), tables, 2), np.uint64)
    for t in range(tables):
        own, margins, moved = np.zeros(len(unit), np.uint64), [], []
        for g in range(groups):
            projected = unit @ rng.standard_normal((unit.shape[1], 8)) * scale
            near, next_near, margin = nearest_e8(projected)
            code = (near.astype(np.uint64) * weights[t, g]).sum(-1)
            moved.append((next_near.astype(np.uint64) * weights[t, g]).sum(-1) - code)
            margins.append(margin)
            own += code
        closest = np.argmin(margins, axis=0)
        out[:, t, 0] = own
        out[:, t, 1] = own + np.choose(closest, moved)
    return texts.mix(out + np.arange(tables, dtype=np.uint64)[:, None]).view(np.int64).reshape(len(unit), -1)


def _links(x: np.ndarray, y: np.ndarray, keys_x: np.ndarray, keys_y: np.ndarray, key: int,
           least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of x and y with a cosine of at least ``least``, and whether ``key`` is the first cell that both have."""
    i, j = np.nonzero(x @ y.T >= least)
    earlier = np.zeros(len(i), bool)
    here = np.minimum((keys_x == key).argmax(1)[i] // 2, (keys_y == key).argmax(1)[j] // 2)
    for t in range(keys_x.shape[1] // 2):
        a, b = keys_x[i, 2 * t:2 * t + 2], keys_y[j, 2 * t:2 * t + 2]
        both = a[:, :, None] == b[:, None, :]
        both &= (a[:, :, None] < key) | (t != here)[:, None, None]
        earlier |= (t <= here) & both.any((1, 2))
    return i, j, ~earlier


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row that it reaches by the links i, j."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(least: float):
    """Count links and tie linked vectors together within each tile of a table."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("tile", "ascending"), ("row", "ascending")])
        tile, row, block, key, copies = (table.column(c).to_numpy() for c in ("tile", "row", "block", "key", "copies"))
        vectors = texts.flat_bytes(table.column("unit"))[0].view(np.float64).reshape(len(tile), -1)
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        count, root = np.zeros(len(tile), np.int64), row.copy()
        edges = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1], [True])))
        for a, b in zip(edges[:-1], edges[1:]):
            inside, one = slice(a, b), block[a:b] == block[a:b].min()
            left = np.flatnonzero(one)
            right = left if one.all() else np.flatnonzero(~one)
            i, j, first = _links(vectors[inside][left], vectors[inside][right], keys[inside][left], keys[inside][right],
                                 key[a], least)
            i, j = left[i], right[j]
            other = i < j if one.all() else np.ones(len(i), bool)
            i, j, first = i[other], j[other], first[other]
            i1, j1 = i[first], j[first]
            np.add.at(count, a + i1, copies[a + j1])
            np.add.at(count, a + j1, copies[a + i1])
            root[inside] = row[inside][_roots(b - a, i, j)]
        some = (count > 0) | (root != row)
        return pa.table({"row": row[some], "links": count[some], "root": root[some]})
    return compare


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                    tables: int = 16, groups: int = 2, scale: float = 0.5, block_rows: int = 2000,
                    task_rows: int = 40_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    ``n_links`` counts the other vectors found with a cosine of ``least`` or more, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the vector that stands for its component.  Vectors of different lengths
    never link.  Ids must be integers.  Rows that share an id count as one vector, the smallest of theirs, and all get its
    result.

    Equal vectors are hashed and compared once.  A task compares about ``task_rows`` rows at a time.

    ``tables``, ``groups`` and ``scale`` are set for a ``least`` of 0.9: a pair at exactly that cosine meets in a table
    with a chance of about 17%, and so in one of 16 with 95%.  A lower ``least`` needs more tables or a smaller scale.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            size = lists.value_lengths().fill_null(0).to_numpy()
            for width in np.unique(size[size > 0]).tolist():
                rows = np.flatnonzero(size == width)
                x = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                largest = np.abs(x).max(1)
                good = np.isfinite(largest) & (largest > 0)
                x = x[good] / largest[good, None]
                x /= np.sqrt((x * x).sum(1))[:, None]
                keys = cells(x, tables, groups, scale) ^ width
                begins = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(rows[good])), pa.array([v.tobytes() for v in x], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(begins), pa.array(keys.ravel()))], ["row", "unit", "keys"])

    rows = vectors.select(F.col(id_col).cast("long").alias("row"), F.col(vector_col).alias("vector"))
    rows = rows.where("row is not null").groupBy("row").agg(F.min("vector").alias("vector"))
    schema = rows.select("row").schema.add("unit", "binary").add("keys", ArrayType(LongType()))
    members = written(rows.mapInArrow(hashed, schema).withColumn("same", F.xxhash64("unit")), "lattice_members")
    units = written(members.groupBy("same").agg(F.min("row").alias("row"), F.count("*").alias("copies"), F.first("unit").alias("unit"),
                                                F.first("keys").alias("keys")), "lattice_units")
    placed = units.select("row", F.explode(F.array_distinct("keys")).alias("key"))
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    shared = written(placed.groupBy("key").count().where("count > 1").select("key", "count", blocks.alias("blocks")), "lattice_cells")
    tasks = int((shared.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) // task_rows + 1)
    tiled = placed.join(shared, "key").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("tile", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))) \
        .drop("other", "blocks", "count")
    found = written(tiled.join(units.drop("same"), "row").groupBy(F.pmod("tile", F.lit(tasks)).alias("tiles"))
                    .applyInArrow(_compare(least), "row long, links long, root long"), "lattice_links")
    joined = components(found, "row", "root")
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    judged = units.select("same", "row", "copies").join(counts, "row", "left").join(joined, F.col("row") == F.col("node"), "left") \
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component_id"))
    judged = members.select(F.col("row").alias("__row"), "same").join(judged, "same").drop("same")
    out = vectors.select(F.col(id_col).alias("vec_id")).join(judged, F.col("vec_id") == F.col("__row"), "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
