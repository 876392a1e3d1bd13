"""Why spend changed: month to month per business unit, and day to day per workload.

Costs are summed exactly and compared in whole pence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.functions.guarded import money_total, nan_to_null
from tabassure.operators.joins import rate_card_price
from tabassure.operators.windows import mark_duplicates
from tabassure.plans.finops import RESENT_KEY, usage
from tabassure.session import fresh_path
from tabassure.sources.tables import table

USUAL_DAYS = 28
LEAST_DAYS = 14


def explain_spend_change(spark: SparkSession, root: str) -> DataFrame:
    """Part each business unit's change in monthly spend into what started and
    stopped workloads, usage and unit cost contributed.

    The usage effect prices a workload's change in CPU hours at last month's
    cost per hour.  The rate effect is the rest, so the parts add up to the
    whole change.
    """
    unit = F.lower(F.regexp_replace("business_unit", r"^\s+|\s+$", ""))
    monthly = usage(spark, root).where(nan_to_null("cost_gbp").isNotNull()) \
        .groupBy(unit.alias("business_unit"), "workload_id", F.trunc("usage_date", "month").alias("month")) \
        .agg(F.struct(money_total("cost_gbp").alias("cost"),
                      F.coalesce(F.sum(nan_to_null("vcpu_hours")), F.lit(0.0)).alias("hours")).alias("figures"))
    # each month counts as itself and as the month before the next
    roles = F.array(F.struct("month", F.lit(True).alias("is_now")),
                    F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("is_now")))
    pairs = monthly.select("business_unit", "workload_id", "figures", F.inline(roles)) \
        .groupBy("business_unit", "workload_id", "month") \
        .agg(F.max(F.when(F.col("is_now"), F.col("figures"))).alias("now"),
             F.max(F.when(~F.col("is_now"), F.col("figures"))).alias("before"))
    more_hours = F.when(F.col("before.hours") > 0, (F.col("now.hours") - F.col("before.hours"))
                        * F.col("before.cost").cast("double") / F.col("before.hours"))

    def pence(total: Column) -> Column:
        return F.coalesce(F.round(total, 2), F.lit(0)).cast("decimal(20,2)")

    parts = pairs.groupBy("business_unit", "month").agg(
        pence(F.sum("before.cost")).alias("previous_cost_gbp"),
        pence(F.sum(F.when(F.col("before").isNull(), F.col("now.cost")))).alias("started_gbp"),
        pence(-F.sum(F.when(F.col("now").isNull(), F.col("before.cost")))).alias("stopped_gbp"),
        pence(F.sum(more_hours)).alias("usage_gbp"),
        pence(F.sum("now.cost")).alias("cost_gbp"),
        F.count("now").alias("now"), F.count("before").alias("before")).where("now > 0 and before > 0")
    rate = F.expr("cost_gbp - previous_cost_gbp - started_gbp - stopped_gbp - usage_gbp")
    figures = ["previous_cost_gbp", "started_gbp", "stopped_gbp", "usage_gbp", "rate_gbp", "cost_gbp"]
    return parts.withColumn("rate_gbp", rate).select(
        "business_unit", "month", *[F.col(c).cast("double").alias(c) for c in figures])


def explain_cost_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a workload cost more than twice its usual, and why.

    Usual is the median day of the four weeks before, if at least 14 of their
    days have costs.  The cause is ``resent`` if the day is no spike without
    records sent again, else ``usage`` if what was used is worth as much by the
    rate card, else ``price``.

    Only the records of spike days are looked at one by one.  The days
    themselves are found from one row per workload and day.
    """
    records = usage(spark, root)
    has_cost = nan_to_null("cost_gbp").isNotNull()
    day = ["workload_id", "usage_date"]

    def pence(c: str) -> Column:
        return (F.round(money_total(c), 2) * 100).cast("long")

    weeks_before = Window.partitionBy("workload_id").orderBy(F.unix_date("usage_date")).rangeBetween(-USUAL_DAYS, -1)
    n = F.size("earlier")
    middle_two = F.get("earlier", F.floor((n - 1) / 2).cast("int")) + F.get("earlier", F.floor(n / 2).cast("int"))
    spikes = records.where(has_cost).groupBy(*day).agg(pence("cost_gbp").alias("cost")) \
        .withColumn("earlier", F.sort_array(F.collect_list("cost").over(weeks_before))) \
        .where(n >= LEAST_DAYS).select(*day, "cost", middle_two.alias("twice_usual")).where("cost > twice_usual")
    # written, so that Spark knows how few they are when it joins them with the records
    path = fresh_path(spark, "cost_spikes")
    spikes.write.parquet(path)
    spikes = spark.read.schema(spikes.schema).parquet(path)

    of_spikes = records.join(spikes.select(*day), day, "left_semi") \
        .select("record_id", "loaded_at", "platform", "cost_gbp", *RESENT_KEY)
    once = mark_duplicates(of_spikes, RESENT_KEY, ["loaded_at", "record_id"], "record_id").where(~F.col("is_excess") & has_cost)
    worth = rate_card_price(once, table(spark, root, "rate_cards"), "left") \
        .withColumn("priced_gbp", F.round("__expected", 2)) \
        .groupBy(*day).agg(pence("cost_gbp").alias("cost_once"), pence("priced_gbp").alias("priced"))
    cause = F.when(F.coalesce("cost_once", F.lit(0)) <= F.col("twice_usual"), "resent") \
        .when(F.col("priced") > F.col("twice_usual"), "usage").otherwise("price")
    return spikes.join(worth, day, "left").select(
        *day, (F.col("cost") / 100).alias("cost_gbp"), (F.col("twice_usual") / 200).alias("usual_cost_gbp"),
        ((2 * F.col("cost") - F.col("twice_usual")) / 200).alias("excess_gbp"), cause.alias("cause"))
