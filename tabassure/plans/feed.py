"""Carbon-intensity feed jobs over ``intensity_feed``: flattening with a
quarantine, shape checks, completeness, forecast error and hourly profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators.aggregates import forecast_error, hourly_profile, period_completeness, settlement_lag
from tabassure.session import fresh_path
from tabassure.sources.feed import check_json_shape, flatten_feed
from tabassure.sources.tables import table

KEEP = ["fetch_id", "fetched_at"]


def feed(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "intensity_feed")


def flatten(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten fetches with status 200; others are skipped."""
    return flatten_feed(df.where(F.col("http_status") == 200), "payload", KEEP)


def flatten_intensity_feed_to(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """One row per half-hour period of every successful fetch.  Payloads that
    do not parse, or have no data array, are written to ``quarantine_path``
    with their fetch id and the reason."""
    rows, bad = flatten(feed(spark, root))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return rows


def flatten_intensity_feed(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the feed, quarantining bad payloads below the shared folder."""
    return flatten_intensity_feed_to(spark, root, fresh_path(spark, "feed_quarantine"))


def _rows(spark, root):
    return flatten(feed(spark, root))[0]


def feed_json_shape(spark: SparkSession, root: str) -> DataFrame:
    """Missing keys and wrong types in every period of every fetched payload."""
    return check_json_shape(feed(spark, root), "fetch_id", "payload")


def feed_period_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Expected against returned half-hour periods, and nulls per field."""
    return period_completeness(_rows(spark, root), "period_start", "period_end", 1800,
                               {"forecast": "forecast", "actual": "actual", "index": "intensity_index"})


def feed_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Bias and mean absolute error of forecasts on rows with an actual."""
    return forecast_error(_rows(spark, root), "forecast", "actual")


def feed_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean settled intensity per UTC hour, marking the lowest and highest hours."""
    return hourly_profile(_rows(spark, root), "period_start", "actual")


def feed_settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per half-hour period, hours from its end until the first fetch that
    carried its actual intensity, with how often it was fetched."""
    return settlement_lag(_rows(spark, root), "period_start", "period_end", "fetched_at", "actual")


def latest_per_period(rows: DataFrame) -> DataFrame:
    """For each period, the values of the latest fetch (by fetched_at, then fetch_id)."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    return rows.where(F.col("period_start").isNotNull()).groupBy("period_start").agg(
        F.max_by(F.struct("forecast", "actual"), order).alias("v"), F.max(order).alias("latest")) \
        .select("period_start", "v.forecast", "v.actual", F.col("latest.fetched_at").alias("fetched_at"),
                F.col("latest.fetch_id").alias("fetch_id"))


def daily_monitor(latest: DataFrame) -> DataFrame:
    """Per UTC day: observed, missing, unsettled and settled periods, and the
    forecast error of settled periods."""
    err = F.col("forecast") - F.col("actual")
    settled = F.col("actual").isNotNull()
    scored = settled & F.col("forecast").isNotNull()
    return latest.groupBy(F.to_date("period_start").alias("day")).agg(
        F.lit(48).cast("long").alias("expected_periods"),
        F.count_distinct("period_start").cast("long").alias("observed_periods"),
        (F.lit(48) - F.count_distinct("period_start")).cast("long").alias("missing_periods"),
        F.count_if(~settled).cast("long").alias("unsettled_periods"),
        F.count_if(settled).cast("long").alias("settled_periods"),
        F.avg(F.when(scored, err)).alias("bias"),
        F.avg(F.when(scored, F.abs(err))).alias("mae"))


def monitor_intensity_feed_batch(spark: SparkSession, root: str) -> DataFrame:
    """The daily feed monitor computed over the whole table at once."""
    return daily_monitor(latest_per_period(_rows(spark, root)))

