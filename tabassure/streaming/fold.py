"""Keep a keyed table current from a stream of micro-batches.

The table is stored by partition (a month or a day of its rows).  Each
micro-batch is combined by itself and added to the partitions it touches: its
rows are written to ``<table>/v=<batch id>`` and only then recorded in
``<table>/commits`` as (version, partition, since) rows.  A partition consists of
its rows in all versions from ``since`` on, which are combined when it is read.
So a batch's work grows with the batch, not with the history.  Only a partition
that already has ``MOST_PIECES`` versions is read and written anew, as one.

A restarted query replays the batch after the last one its checkpoint
committed; the replay reads the versions before its own and overwrites its own
folder, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "__part"
# The folder Spark writes rows with a null partition value to.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
# How many tasks write a partition at most, and so how many files it has.
WRITERS = 8
# A partition that many batches have added to is written anew.
MOST_PIECES = 8


class VersionedTable:
    """A Parquet table whose partitions are each kept in the version folders of
    the batches that added to them since they were last written whole.

    ``part`` computes a row's partition; its text must be usable as a folder
    name unescaped, as dates and numbers are.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part = part.cast("string")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, part string, since long").option("recursiveFileLookup", "true") \
                .json(f"{self.path}/commits")
        except AnalysisException:
            return None

    def pieces(self, before: int | None = None) -> dict:
        """For each partition, the versions before ``before`` that hold its rows,
        in order.  One row per partition reaches the driver."""
        commits = self._commits()
        if commits is None:
            return {}
        if before is not None:
            commits = commits.where(F.col("version") < before)
        found = commits.groupBy("part").agg(F.sort_array(F.collect_set("version")).alias("all"), F.max_by("since", "version").alias("since"))
        return {r.part: r.held for r in found.select("part", F.filter("all", lambda v: v >= F.col("since")).alias("held")).collect()}

    def versions(self, before: int | None = None) -> dict:
        """For each partition, the latest version before ``before`` that wrote it."""
        return {part: held[-1] for part, held in self.pieces(before).items()}

    def latest_version(self, before: int | None = None) -> int | None:
        return max(self.versions(before).values(), default=None)

    def parts_of(self, df: DataFrame) -> list:
        """The partitions that the rows of ``df`` fall in."""
        return [r.p for r in df.select(self.part.alias("p")).distinct().collect()]

    def read(self, parts=None, before: int | None = None) -> DataFrame | None:
        """The current rows of ``parts`` (all when None) as of ``before``, as the batches wrote them."""
        by_version: dict = {}
        for p, held in self.pieces(before).items():
            if parts is None or p in parts:
                for v in held:
                    by_version.setdefault(v, []).append(p)
        frames = []
        for v, ps in sorted(by_version.items()):
            base = f"{self.path}/v={v}"
            paths = [f"{base}/{PART}={NULL_PART if p is None else p}" for p in ps]
            frames.append(self.spark.read.option("basePath", base).parquet(*paths).drop(PART))
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_latest(self) -> DataFrame | None:
        return self.read()

    def commit(self, df: DataFrame, version: int, parts, since: dict | None = None) -> None:
        """Write the rows of ``parts`` as ``version``, then record them.

        A partition in ``since`` keeps its rows from that version on; of the others ``df`` has all rows.

        Rows are gathered by partition first.  Otherwise every task would write a file to every partition."""
        gathered = df.withColumn(PART, self.part).repartition(PART, F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS)))
        gathered.write.mode("overwrite").partitionBy(PART).parquet(f"{self.path}/v={version}")
        rows = [(version, p, (since or {}).get(p, version)) for p in parts]
        self.spark.createDataFrame(rows, "version long, part string, since long").coalesce(1) \
            .write.mode("overwrite").json(f"{self.path}/commits/{version}")


def fold_stream(stream: DataFrame, table: VersionedTable, checkpoint: str,
                combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stream`` to the end of the data available now, adding each batch to
    the partitions of ``table`` it touches, and return the table's current rows,
    combined.

    ``combine`` reduces rows to fewer rows of the same meaning.  It is applied
    to each batch and to the results of several batches, so these
    must have the columns that it reads.  It must keep every row in its own
    partition and keep some row of a partition that had any."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = combine(batch).persist()
        parts = table.parts_of(fresh)
        if parts:
            held = table.pieces(before=batch_id)
            anew = {p for p in parts if len(held.get(p, ())) >= MOST_PIECES}
            rows = combine(table.read(anew, before=batch_id).unionByName(fresh)) if anew else fresh
            table.commit(rows, batch_id, parts, {p: held[p][0] for p in parts if p in held and p not in anew})
        fresh.unpersist()

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    final = table.read_latest()
    return combine(table.spark.createDataFrame([], stream.schema) if final is None else final)  # None: no row has arrived yet
