"""Bursts of flagged messages to one role, kept current from a stream.

Messages of one role in the same clock hour always belong to the same burst, as
long as a burst's longest pause is an hour or more.  The state therefore holds
one row per role and hour, whatever the number of messages, and is the same in
whatever order they arrive.  Joining consecutive hours gives the bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.session import fresh_path
from tabassure.sources.tables import table
from tabassure.streaming.fold import VersionedTable, fold_stream
from tabassure.streaming.jobs import read_table_stream

PAUSE_HOURS = 6
OFTEN = 10


def _flagged(messages: DataFrame) -> DataFrame:
    """What a flagged message adds to its role and hour."""
    return messages.where("is_flagged").select(
        "target_role", F.date_trunc("hour", "received_at").cast(messages.schema["received_at"].dataType).alias("hour"),
        F.col("received_at").alias("first"), F.col("received_at").alias("last"), F.lit(1).cast("long").alias("messages"),
        F.array_compact(F.array("channel")).alias("channels"),
        F.when(F.col("repeat_sender_count") > OFTEN, 1).otherwise(0).cast("long").alias("persistent"),
        F.when(F.col("references_named_individual"), 1).otherwise(0).cast("long").alias("naming_individual"))


def _combined(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy("target_role", *keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("channels")))).alias("channels"),
        F.sum("persistent").alias("persistent"), F.sum("naming_individual").alias("naming_individual"))


def bursts(hours: DataFrame) -> DataFrame:
    """One row per burst: messages to a role of which each arrives at most PAUSE_HOURS after the one before.

    A role's window holds no more rows than the stream has hours.
    """
    w = Window.partitionBy("target_role").orderBy("hour")
    pause = F.col("first") - F.lag("last").over(w)
    begins = F.when(pause <= F.expr(f"interval '{PAUSE_HOURS}' hour"), 0).otherwise(1)
    numbered = hours.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(w))
    return _combined(numbered, "burst").select(
        "target_role", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), "messages",
        F.size("channels").cast("long").alias("channels"), "persistent", "naming_individual")


def abuse_bursts(messages: DataFrame) -> DataFrame:
    """The bursts of a whole table at once."""
    return bursts(_combined(_flagged(messages), "hour"))


def stream_abuse_bursts_at(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """The bursts of ``messages`` read as a stream; running again with the same ``state_dir`` resumes from its checkpoint."""
    rows = _flagged(read_table_stream(spark, root, "messages"))

    hours = VersionedTable(spark, f"{state_dir}/state", F.trunc("hour", "month"))
    return bursts(fold_stream(rows, hours, f"{state_dir}/checkpoint", lambda found: _combined(found, "hour")))


def stream_abuse_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of flagged messages aimed at one role, from a stream."""
    return stream_abuse_bursts_at(spark, root, fresh_path(spark, "stream_abuse_bursts"))


def batch_abuse_bursts(spark: SparkSession, root: str) -> DataFrame:
    return abuse_bursts(table(spark, root, "messages"))
