"""Streaming jobs: tables read as streams and folded into keyed state.

The state of each job is the smallest table that still answers it exactly
(one row per period, per station-day, or per unit-month-service-workload), so
the final answer equals the batch job over the whole table whatever the
arrival order, and records however late still count.  The state is kept by
month, and a micro-batch adds its own combined rows to the months it touches.
A backlog of files is read in a few batches, however many files it has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.functions.guarded import money_units, money_value
from tabassure.plans import feed as feed_plan
from tabassure.streaming.fold import VersionedTable, fold_stream
from tabassure.session import fresh_path
from tabassure.operators.windows import month_index


def read_table_stream(spark: SparkSession, root: str, name: str, batches: int = 4) -> DataFrame:
    """A table's Parquet data read as a stream.  The files of a table stored
    as a folder are streamed in at most ``batches`` batches; a single file is
    picked out of its folder."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    whole = spark.read.parquet(path)
    schema, max_files = whole.schema, max(1, math.ceil(len(whole.inputFiles()) / batches))
    # files keep their original modification times, which may be years old
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("maxFileAge", "36500d")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


# -- feed monitor -------------------------------------------------------------

def monitor_intensity_feed_at(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Daily completeness and forecast error of the feed, read as a stream.
    The state keeps the latest fetch of every period; re-running with the
    same ``state_dir`` resumes from its checkpoint."""
    stream = read_table_stream(spark, root, "intensity_feed")
    rows = feed_plan.flatten(stream)[0]

    prepared = rows.select("fetch_id", "fetched_at", "period_start", "forecast", "actual")
    table = VersionedTable(spark, f"{state_dir}/state", F.trunc("period_start", "month"))
    latest = fold_stream(prepared, table, f"{state_dir}/checkpoint", feed_plan.latest_per_period)
    return feed_plan.daily_monitor(latest)


def monitor_intensity_feed(spark: SparkSession, root: str) -> DataFrame:
    return monitor_intensity_feed_at(spark, root, fresh_path(spark, "monitor_intensity_feed"))


# -- chargeback ----------------------------------------------------------------

STATE_KEYS = ["business_unit", "month", "service", "workload_id"]


def _chargeback_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*STATE_KEYS).agg(F.sum("cost").cast("decimal(28,0)").alias("cost"))


def chargeback_from_state(state: DataFrame) -> DataFrame:
    """The monthly chargeback from per-workload monthly sums in micro-units."""
    per = state.groupBy("business_unit", "month", "service").agg(
        F.count(F.lit(1)).cast("long").alias("workload_count"), money_value(F.sum("cost")).alias("__cost"))
    unit_month = Window.partitionBy("business_unit", "month")
    prior_w = Window.partitionBy("business_unit", "service").orderBy(month_index("month")).rangeBetween(-1, -1)
    total = F.sum("__cost").over(unit_month).cast("double")
    prior = F.first("__cost").over(prior_w).cast("double")
    c = F.col("__cost").cast("double")
    return per.select(
        "business_unit", "month", "service", "workload_count",
        F.round(F.col("__cost"), 2).cast("double").alias("allocated_cost_gbp"),
        F.round(F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * c / total), 2).alias("share_of_bu_pct"),
        F.round(F.when(prior > 0, F.lit(100.0) * (c - prior) / prior), 2).alias("variance_vs_prior_month_pct"))


def stream_chargeback_monthly_at(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Monthly chargeback kept current while usage records arrive; a record
    counts however late it arrives, because the state holds every month."""
    stream = read_table_stream(spark, root, "usage_records")
    rows = stream.where(F.col("cost_gbp").isNotNull()).select(
        "business_unit", F.trunc("usage_date", "month").alias("month"), "service", "workload_id",
        money_units("cost_gbp").alias("cost"))

    table = VersionedTable(spark, f"{state_dir}/state", F.col("month"))
    state = fold_stream(rows, table, f"{state_dir}/checkpoint", _chargeback_state)
    return chargeback_from_state(state)


def stream_chargeback_monthly(spark: SparkSession, root: str) -> DataFrame:
    return stream_chargeback_monthly_at(spark, root, fresh_path(spark, "stream_chargeback_monthly"))


# -- station quality -------------------------------------------------------------

def _station_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station_id", "observation_date").agg(
        F.sum("n").alias("n"), F.sum("suspect").alias("suspect"), F.sum("null_rainfall").alias("null_rainfall"))


def station_quality_from_state(state: DataFrame) -> DataFrame:
    """Per station and month: rows, excess duplicate rows, suspect rows, null rainfall."""
    return state.groupBy("station_id", F.trunc("observation_date", "month").alias("month")).agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("excess_duplicates"),
        F.sum("suspect").cast("long").alias("suspect"), F.sum("null_rainfall").cast("long").alias("null_rainfall"))


def stream_station_quality_at(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Station quality per month over station readings read as a stream."""
    stream = read_table_stream(spark, root, "station_readings")
    rows = stream.select("station_id", "observation_date", F.lit(1).cast("long").alias("n"),
                         (F.col("quality_flag") == "suspect").cast("long").alias("suspect"),
                         F.col("rainfall_mm").isNull().cast("long").alias("null_rainfall"))
    rows = rows.fillna(0, ["suspect"])

    table = VersionedTable(spark, f"{state_dir}/state", F.trunc("observation_date", "month"))
    state = fold_stream(rows, table, f"{state_dir}/checkpoint", _station_day)
    return station_quality_from_state(state)


def stream_station_quality(spark: SparkSession, root: str) -> DataFrame:
    return stream_station_quality_at(spark, root, fresh_path(spark, "stream_station_quality"))


def station_quality_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same per station-month quality computed over the whole table at once."""
    s = spark.read.parquet(f"{root.rstrip('/')}/station_readings.parquet")
    rows = s.select("station_id", "observation_date", F.lit(1).cast("long").alias("n"),
                    F.coalesce((F.col("quality_flag") == "suspect").cast("long"), F.lit(0)).alias("suspect"),
                    F.col("rainfall_mm").isNull().cast("long").alias("null_rainfall"))
    return station_quality_from_state(_station_day(rows))


# -- incremental merge -------------------------------------------------------------

def merge_usage_records(spark: SparkSession, root: str) -> DataFrame:
    """Upsert usage_records into a keyed target in arrival-month batches."""
    from tabassure.streaming.merge import merge_usage_records_into
    usage = spark.read.parquet(f"{root.rstrip('/')}/usage_records.parquet")
    return merge_usage_records_into(spark, usage, fresh_path(spark, "usage_target"))
