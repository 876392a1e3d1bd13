"""Near-duplicate documents by an exact set-similarity join with PartEnum signatures.

A document is the set of its 5-word shingles.  Two documents link when the
Jaccard similarity of their sets is at least a threshold.

The domain of shingles is partitioned, finer for larger sets, and each
non-empty partition of a set gives one signature: a hash of what the set has
there.  Sets of one size band that are similar enough differ in few elements.
Every differing element spoils at most one partition, so some signatures
survive.  Of its signatures a set needs to give only as many as can be spoiled
and k more, if all sets choose them in the same order; similar sets then share
at least k, which rules out sets that have a single passage in common.  Rare ones come first,
so passages that many documents share gather no large groups.  Which shingles
are common is estimated from a sample; that affects speed, never the result.
A set with too few non-empty partitions gives all of its signatures and all of
its shingles: a similar set that shares none of the former also gives the latter.

Sets that share enough signatures are candidates and are compared exactly: first
with the best connected set of each group, its hub.  Sets then cluster around
the hubs.  Within a cluster, those not connected by then are compared in blocks,
so the pairs of a large group of near copies are never written out as rows.

Exact copies form one class from the start.  Null texts and texts without
words have no shingles and link with nothing.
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
from tabassure.llm.tables import temporary, written

WIDTH = 5
_BITS = 27  # of the filters that are sent to the tasks: 16 MB each


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z are lower-cased."""
    data, off = texts.flat_bytes(column)
    data = texts.LOWER[data]
    start, end, word_off = texts.word_spans(data, off)
    shingles, begins = texts.shingle_hashes(texts.PrefixHash(data).of(start, end), word_off, WIDTH)
    return [np.unique(shingles[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]


def set_key(shingles: np.ndarray) -> int:
    """One number for a set, the same for equal sets only (up to hash collisions)."""
    total = np.array([texts.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))])
    return int(texts.mix(total).view(np.int64)[0])


def signatures(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The PartEnum signatures of a set for every size band in which a similar set may lie, and how many of them it
    shares at least with a similar set that needs no more.

    Bands end at sizes 8, 32, 128 and so on.  Sets at the top of a band may be similar to larger ones of the next.
    """
    size = len(shingles)
    largest = size * 100 // percent
    out, least, top = [], max(1, -(-size * percent // 100) // 16), 8
    while top < size:
        top *= 4
    rare = np.ones(size, bool)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rare = common[at] != shingles
    mixed = texts.mix(shingles ^ np.uint64(top))
    while True:
        # 100 * both >= percent * either bounds the differing elements of the pair
        differing = (size + min(largest, top)) * (100 - percent) // (100 + percent)
        part = (shingles >> np.uint64(32)) * np.uint64(top // 2) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        found = texts.mix(np.add.reduceat(mixed, first) + np.uint64(top))
        if len(first) > differing:
            order = np.lexsort((found, ~np.logical_or.reduceat(rare, first)))
            out.append(found[order[:differing + max(1, size // 16)]])
            least = min(least, len(first) - differing)
        else:
            out += [found, texts.mix(shingles + np.uint64(top))]
            least = 1
        if largest <= top:
            return np.concatenate(out), least
        top *= 4
        mixed = texts.mix(shingles ^ np.uint64(top))


def _common_shingles(docs: DataFrame, text_col: str, rows: int = 5000, least: int = 3) -> np.ndarray:
    """Shingles found in at least ``least`` of about ``rows`` sampled documents."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.slices(batch, text_col):
                found = np.concatenate([*shingle_sets(piece.column(text_col)), np.zeros(0, np.uint64)])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    share = min(1.0, rows / max(docs.count(), 1))
    counted = docs.select(text_col).sample(share, 7).mapInArrow(each, "shingle long").groupBy("shingle").count()
    return np.sort(counted.where(F.col("count") >= least).select("shingle").toArrow()
                   .column("shingle").to_numpy().view(np.uint64))


def _filter_of(values: DataFrame, column: str) -> np.ndarray:
    """A bit set of fixed size with a bit for every value; other values seldom hit one."""
    word = F.shiftrightunsigned(column, 64 - _BITS + 6)
    bits = values.groupBy(word.alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - _BITS}) & 63 as int))")).alias("bits"))
    found = bits.toArrow()
    out = np.zeros(1 << (_BITS - 6), np.int64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out


def _maybe_in(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values.view(np.uint64) >> np.uint64(64 - _BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (at & np.uint64(63))) & np.uint64(1) == 1


def _sets(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, least, signatures``; a set's signatures stand once per task."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, text_col))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for piece in texts.slices(batch, text_col):
                sets = shingle_sets(piece.column(text_col))
                keys = [set_key(s) if len(s) else None for s in sets]
                found = []
                for key, s in zip(keys, sets):
                    new = key is not None and key not in seen
                    seen.add(key)
                    found.append(signatures(s, common.value, percent) if new else (np.zeros(0, np.uint64), None))
                found, least = zip(*found)
                begins = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
                flat = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(id_col), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(least, pa.int32()), pa.ListArray.from_arrays(pa.array(begins), flat)], ["doc_id", "n_shingles", "set_id", "least", "signatures"])

    schema = docs.select(F.col(id_col).alias("doc_id")).schema
    schema = schema.add("n_shingles", "long").add("set_id", "long") \
        .add("least", "integer").add("signatures", ArrayType(LongType()))
    return docs.select(id_col, text_col).mapInArrow(build, schema)


def _members(sets: DataFrame) -> DataFrame:
    """``sig, set_id`` of the signatures that different sets share.

    A filter of fixed size drops most of the others before the shuffle, and a join the rest.  The more texts there are,
    the more pass the filter; left in, they would make every text look like a candidate.
    """
    rows = sets.select("set_id", F.explode("signatures").alias("sig"))
    half = F.col("set_id").bitwiseAND(0x7FFFFFFF).cast("int")  # enough to tell two sets apart, and less to shuffle
    shared = written(rows.groupBy("sig").agg(F.min(half).alias("lo"), F.max(half).alias("hi")).where("lo <> hi").select("sig"),
                     "shared_signatures")
    bits = sets.sparkSession.sparkContext.broadcast(_filter_of(shared, "sig"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("signatures")
            sig = lists.flatten().to_numpy()
            owner = np.repeat(batch.column("set_id").fill_null(0).to_numpy(), lists.value_lengths().to_numpy())
            hit = _maybe_in(bits.value, sig)
            yield pa.RecordBatch.from_arrays([pa.array(sig[hit]), pa.array(owner[hit])], ["sig", "set_id"])

    passed = sets.select("set_id", "signatures").mapInArrow(keep, "sig long, set_id long")
    return passed.join(shared, "sig", "left_semi").distinct()


def _contents(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` (sorted 64-bit hashes) of the sets in ``wanted`` (``set_id, doc_id``), from one text each."""
    chosen = wanted.select(F.xxhash64("doc_id").alias("key"))
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(chosen, "key"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_maybe_in(bits.value, batch.column("key").to_numpy())))
            for piece in texts.slices(batch, text_col):
                sets = [s for s in shingle_sets(piece.column(text_col)) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["set_id", "shingles"])

    found = docs.select(F.xxhash64(id_col).alias("key"), text_col).mapInArrow(build, "set_id long, shingles binary")
    return found.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate((x, y))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sides = [contents.select(F.col("set_id").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y"))]
    near = F.least(F.length("x"), F.length("y")) * 100 >= percent * F.greatest(F.length("x"), F.length("y"))
    both = pairs.join(sides[0], "a").join(sides[1], "b").where(near)
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _linked_in_clusters(sets: DataFrame, percent: int, tile_sets: int = 500, tiles_at_once: int = 200) -> DataFrame:
    """Links ``a, b`` between the components of a cluster; of ``sets`` (``set_id, cluster, component, shingles``).

    A cluster is cut into blocks of about ``tile_sets`` sets, and each pair of blocks is compared by itself, as one
    matrix product.  Of the links between two components one is returned for each pair of blocks.
    """
    sizes = sets.groupBy("cluster").agg(F.count("set_id").alias("n"), F.min("component").alias("lo"),
                                        F.max("component").alias("hi")) \
        .where("n > 2 and lo <> hi").select("cluster", F.ceil(F.col("n") / tile_sets).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    tiled = sets.join(sizes, "cluster").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("tile", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("tile")
        tile, block, component, ids = (table.column(c).to_numpy() for c in ("tile", "block", "component", "set_id"))
        shingles, begins = texts.flat_bytes(table.column("shingles"))
        shingles, begins = shingles.view(np.uint64), begins // 8
        edges = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1], [True])))
        found = [np.zeros((0, 2), np.int64)]
        for i, j in zip(edges[:-1], edges[1:]):
            part = shingles[begins[i]:begins[j]]
            size = np.diff(begins[i:j + 1])
            shared = _shared(part, np.repeat(np.arange(j - i), size), j - i)
            near = 100 * shared >= percent * (size[:, None] + size - shared)
            near &= component[i:j, None] != component[i:j]
            if block[i:j].min() != block[i:j].max():
                near &= block[i:j, None] != block[i:j]
            x, y = np.nonzero(np.triu(near))
            _, one = np.unique(np.sort(component[i:j][np.column_stack((x, y))], axis=1), axis=0, return_index=True)
            found.append(ids[i:j][np.column_stack((x[one], y[one]))])
        both = np.concatenate(found)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    return tiled.groupBy(F.pmod("tile", F.lit(tiles_at_once)).alias("tiles")) \
        .applyInArrow(compare, "a long, b long")


def _shared(shingles: np.ndarray, owner: np.ndarray, n: int, columns: int = 4096) -> np.ndarray:
    """How many shingles each two of n sets have in common."""
    _, which, count = np.unique(shingles, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    several = count[which] > 1
    at, owner = column[which[several]], owner[several]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    out = np.zeros((n, n), np.float32)
    for first in range(0, int((count > 1).sum()), columns):
        here = slice(*np.searchsorted(at, (first, first + columns)))
        has = np.zeros((n, columns), np.float32)
        has[owner[here], at[here] - first] = 1
        out += has @ has.T
    return out.astype(np.int64)


def _pairs_between(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs of sets from different clusters that share enough signatures.

    In most groups all sets belong to the hub's cluster.  The other sets meet the whole group.
    """
    strangers = members.join(hubs.select("sig", "hub_cluster"), "sig").where("cluster <> hub_cluster") \
        .select("sig", F.col("set_id").alias("s"), F.col("cluster").alias("c"), F.col("least").alias("least_s"))
    met = strangers.join(members, "sig").where("c <> cluster")
    pairs = met.select("sig", F.least("s", "set_id").alias("a"), F.greatest("s", "set_id").alias("b"),
                       F.least("least_s", "least").alias("least")).distinct()
    return pairs.groupBy("a", "b").agg(F.count("a").alias("shared"), F.min("least").alias("least")) \
        .where("shared >= least").select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link at a Jaccard similarity of ``percent`` / 100 or more.  ``component_id`` is the smallest id reachable
    by links, the document's own included.  Rows that repeat an id are documents of their own with that id.
    """
    with temporary(_sets(docs, id_col, text_col, percent), "shingle_signatures") as signed:
        sets = written(signed.drop("signatures"), "shingle_sets")
        members = written(_members(signed), "shingle_members")
    classes = written(sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("least").alias("least")), "shingle_classes")
    degree = members.groupBy("set_id").agg(F.count("sig").alias("degree")).join(classes, "set_id") \
        .where("degree >= least")
    members = written(members.join(degree.select("set_id", "degree", "least"), "set_id"), "shingle_members")

    hubs = members.groupBy("sig").agg(F.max(F.struct("degree", "set_id", "least")).alias("hub"))
    hubs = hubs.select("sig", F.col("hub.set_id").alias("b"), F.col("hub.least").alias("least_b"))
    stars = members.join(hubs, "sig").where("set_id <> b").groupBy(F.col("set_id").alias("a"), "b").agg(
        F.count("sig").alias("shared"), F.min(F.least("least", "least_b")).alias("least"))
    stars = written(stars, "shingle_pairs")
    contents = written(_contents(docs, id_col, text_col, degree), "shingle_contents")
    links = written(_linked(stars.where("shared >= least").select("a", "b"), contents, percent), "shingle_links")

    def placed(rows: DataFrame, groups: DataFrame, name: str, key: str = "set_id") -> DataFrame:
        """Add each set's group as ``name``; a set without links is its own."""
        named = groups.select(F.col("node").alias(key), F.col("component").alias(name))
        return rows.join(named, key, "left").withColumn(name, F.coalesce(name, key))

    # sets cluster around the hub with which they share most
    nearest = stars.groupBy("a").agg(F.max(F.struct("shared", "b"))["b"].alias("b"))
    clusters = components(nearest.union(stars.where("shared >= least").select("a", "b")), "a", "b")
    more = _linked_in_clusters(placed(placed(contents, clusters, "cluster"), components(links, "a", "b"), "component"), percent)
    between = _pairs_between(placed(members, clusters, "cluster"), placed(hubs, clusters, "hub_cluster", "b"))
    links = written(links.union(more).union(_linked(between, contents, percent)), "shingle_links")
    joined = components(links, "a", "b")

    in_component = classes.join(joined, classes.set_id == joined.node, "left") \
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = in_component.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = in_component.join(smallest, "component").select("set_id", "component_id")
    return sets.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
