"""Packing tokenised documents into training sequences by hierarchical best fit.

Documents longer than a sequence are cut; all others stay whole.  The pieces
are dealt into buckets, and each bucket is packed by itself: longest first,
each into the fullest sequence that still has room.  Two of a bucket's
sequences never fit into one, or best fit would have joined them, so at most
one sequence of a bucket is half empty.  The others leave.  The half-empty ones
are merged as items in rounds, sixteen buckets into one, until one bucket is
left.  However large the input, the last round sees a few rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabassure.llm import texts
from tabassure.llm.encoding import ranked_encoder
from tabassure.llm.tables import written

PIECE_FIELDS = "piece integer, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: dict, end_id: int, capacity: int, carry: Sequence[str],
                 text_col: str = "text") -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut what is longer than ``capacity``; the first piece may be shorter.

    Returns the columns ``carry`` with ``PIECE_FIELDS``: number, position and length of the piece, and the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.  A null or empty text is one piece that holds the end alone.
    ``tokenizer`` is the parsed file of a byte-level tokenizer.
    """
    names = [f.split()[0] for f in PIECE_FIELDS.split(", ")]
    carry = [c for c in carry if c not in names]
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ranked_encoder(sent.value)
        for batch in batches:
            for part in texts.slices(batch, text_col):
                row, piece, start, length, crc = [], [], [], [], []
                for i, text in enumerate(part.column(text_col).to_pylist()):
                    ids = encode([text])[0] + end if text else end
                    n = len(ids) // 4
                    begins = [0, *range(n % capacity or capacity, n, capacity)]
                    for k, (a, b) in enumerate(zip(begins, [*begins[1:], n])):
                        row.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(ids[4 * a:4 * b]))
                taken = part.select(carry).take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(piece, pa.int32()), *[pa.array(c, pa.int64()) for c in (start, length, crc)]],
                    [*carry, *names])

    schema = docs.select(*carry).schema
    for field in PIECE_FIELDS.split(", "):
        schema = schema.add(*field.split())
    return docs.select(*dict.fromkeys([*carry, text_col])).mapInArrow(cut, schema)


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its place there: longest first, each into the fullest bin with room."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # bit r of rooms: some bin has room for exactly r more
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        need = int(lengths[i])
        enough = rooms >> need
        if enough:
            room = need + (enough & -enough).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room, n_bins = n_bins, capacity, n_bins + 1
        bins[i], places[i] = b, capacity - room
        if room > need:
            with_room[room - need].append(b)
            rooms |= 1 << (room - need)
    return bins, places


def _pack_bucket(capacity: int):
    """Merge the rows (``members``, ``used``) of one bucket into as few as best fit gives."""
    def pack(table: pa.Table) -> pa.Table:
        members, used = table.column("members").combine_chunks(), table.column("used").to_numpy()
        bins, places = best_fit(used, capacity)
        sizes = members.value_lengths().to_numpy()
        item = np.repeat(np.arange(len(used)), sizes)
        flat = members.flatten()
        offset = flat.field("offset").to_numpy() + places[item]
        order = np.lexsort((offset, bins[item]))
        moved = pa.StructArray.from_arrays(
            [pa.array(offset) if f.name == "offset" else flat.field(f.name) for f in flat.type],
            fields=list(flat.type)).take(pa.array(order))
        begins = np.concatenate(([0], np.cumsum(np.bincount(bins[item])))).astype(np.int32)
        total = np.bincount(bins, weights=used).astype(np.int64)
        return pa.table({"members": pa.ListArray.from_arrays(pa.array(begins), moved, type=members.type),
                         "used": pa.array(total)})
    return pack


def pack(pieces: DataFrame, capacity: int, bucket_rows: int = 50_000, full: float = 0.99) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` lies between 1 and ``capacity``.

    Every round packs buckets of about ``bucket_rows`` pieces or bins.  Bins filled to the share ``full`` are done; the
    others meet in new and fewer buckets, until one is left or hardly any could be merged.
    """
    member = F.struct(*[F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")],
                      F.lit(0).cast("long").alias("offset"))
    single = pieces.select(F.array(member).alias("members"), F.col("length").cast("long").alias("used"))
    done, left = [single.where(F.col("used") == capacity)], single.where(F.col("used") < capacity)
    count, turn = left.count(), 0
    while True:
        buckets, turn = max(1, -(-count // bucket_rows)), turn + 1
        dealt = left.withColumn("bucket", F.pmod(F.xxhash64("members", F.lit(turn)), F.lit(buckets)))
        packed = written(dealt.groupBy("bucket").applyInArrow(_pack_bucket(capacity), left.schema), "packing")
        left = packed.where(F.col("used") < full * capacity)
        before, count = count, left.count()
        if buckets == 1 or count > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.where(F.col("used") >= full * capacity))
    bins = reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id())
    return bins.select("sequence_id", F.explode("members").alias("m")).select("m.*", "sequence_id")
