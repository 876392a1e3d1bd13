"""When to run a day's work so that it causes the least carbon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.plans import feed
from tabassure.sources.tables import table

HALF_HOUR = 1800


def settled_intensity(periods: DataFrame) -> DataFrame:
    """The known intensity of every half-hour: its actual from the latest fetch that has one."""
    order = F.struct("fetched_at", "fetch_id", "actual")
    return periods.where("actual is not null and period_start is not null").groupBy("period_start") \
        .agg(F.max_by("actual", order).alias("intensity"))


def cleanest_windows(intensity: DataFrame, periods: int = 8) -> DataFrame:
    """Per UTC day, the mean intensity and the cleanest run of ``periods`` half-hours that are all known.

    Days without such a run are left out.  A day has at most 48 half-hours, so its window is small.
    """
    at = F.unix_seconds("period_start")
    day = F.date_from_unix_date(F.floor(at / 86_400).cast("int")).alias("day")  # in UTC whatever the session's zone
    ahead = Window.partitionBy("day").orderBy("at").rangeBetween(0, (periods - 1) * HALF_HOUR)
    runs = intensity.select("*", day, at.alias("at")).select(
        "day", "period_start", "intensity", F.count("intensity").over(ahead).alias("known"), F.sum("intensity").over(ahead).alias("total"))
    best = F.min(F.when(F.col("known") == periods, F.struct("total", F.col("period_start").alias("start"))))
    return runs.groupBy("day").agg(F.avg("intensity").alias("day_intensity"), best.alias("best")).where("best is not null").select(
        "day", "day_intensity", F.col("best.start").alias("best_window_start"), (F.col("best.total") / periods).alias("best_intensity"))


def shift_savings(usage: DataFrame, rates: DataFrame, windows: DataFrame) -> DataFrame:
    """Per day and service, the energy used, its carbon if spread evenly, and what the cleanest window would save."""
    def number(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    hours = usage.groupBy("usage_date", "service", "platform").agg(F.sum(number("vcpu_hours")).alias("hours"))
    energy = hours.join(rates.select("platform", number("kwh_per_vcpu_hour").alias("kwh")), "platform") \
        .groupBy("usage_date", "service").agg(F.sum(F.col("hours") * F.col("kwh")).alias("energy_kwh"))
    kwh, usual = F.col("energy_kwh"), F.col("day_intensity")
    return energy.join(windows, F.col("usage_date") == F.col("day"), "left").select(
        "usage_date", "service", "energy_kwh", "day_intensity", "best_window_start", "best_intensity",
        (kwh * usual / 1000).alias("carbon_kg"), (kwh * (usual - F.col("best_intensity")) / 1000).alias("saving_kg"))


def batch_shift_savings(spark: SparkSession, root: str) -> DataFrame:
    """The carbon saved if each service's daily work ran in that day's cleanest four hours."""
    windows = cleanest_windows(settled_intensity(feed.flatten_intensity_feed(spark, root)))
    return shift_savings(table(spark, root, "usage_records"), table(spark, root, "rate_cards"), windows)
