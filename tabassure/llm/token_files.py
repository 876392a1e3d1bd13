"""Token counts by scanning flat token files for end-of-document ids.

A token file is a run of little-endian unsigned 16-bit ids without an index.
Each file is cut into blocks that separate tasks scan with vector operations.  A
document may begin in one block and end in another: a running maximum of the
last separator and a running sum of the separators over the blocks, of which
there is one row each, give every block what came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabassure.llm.tables import written

IDS = np.dtype("<u2")


def scan(files: DataFrame, separator: int, block_tokens: int = 4 << 20) -> DataFrame:
    """``path, document, start, n_tokens, ended`` of every document in the files.

    ``files`` holds ``path`` (a URI) and ``n_tokens``.  ``document`` counts from 0 within the file.  ``n_tokens``
    includes the separator.  Tokens after a file's last separator form a document with ``ended`` false.  An empty file
    has no documents.
    """
    size = F.col("n_tokens")
    blocks = files.where(size > 0).select("path", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / block_tokens)))
                                          .alias("block"), size.alias("size"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, size in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "size"))):
                system, name = fs.FileSystem.from_uri(path)
                begin = block * block_tokens
                n = min(block_tokens, size - begin)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(n * IDS.itemsize, begin * IDS.itemsize), IDS)
                ends = np.flatnonzero(ids == separator) + begin + 1
                ended = np.ones(len(ends), bool)
                if begin + n == size and (not len(ends) or ends[-1] < size):
                    ends, ended = np.append(ends, size), np.append(ended, False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends), pa.string()), pa.array(np.full(len(ends), block)), pa.array(np.arange(len(ends))),
                     pa.array(np.concatenate(([-1], ends[:-1]))[:len(ends)]), pa.array(ends), pa.array(ended)],
                    ["path", "block", "nth", "before", "end", "ended"])

    found = written(blocks.repartition("path", "block").mapInArrow(
        search, "path string, block long, nth long, before long, end long, ended boolean"), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("path", "block").agg(F.count("end").alias("n"), F.max("end").alias("last")) \
        .select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
                F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open_since"))
    start = F.when(F.col("before") < 0, F.col("open_since")).otherwise(F.col("before"))
    return found.join(carried, ["path", "block"]).select(
        "path", (F.col("documents") + F.col("nth")).alias("document"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"), "ended")
