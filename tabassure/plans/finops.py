"""Cost, usage and carbon jobs over ``usage_records``, ``rate_cards`` and
``daily_intensity``.

``usage_records`` is the largest table and is skewed: one shared mainframe
workload holds about a tenth of the rows.  Every job here aggregates map-side
before its first shuffle, so that workload is reduced to a few rows per task
before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.functions.guarded import money_sum, money_total, nan_to_null
from tabassure.functions.scalar import calendar_features
from tabassure.operators import aggregates as agg
from tabassure.operators import joins
from tabassure.operators.sets import domain_diff
from tabassure.operators.topk import top_k
from tabassure.operators.windows import mark_duplicates, month_index, with_totals
from tabassure.sources.tables import table

SENTINEL_OWNER = "UNALLOCATED"
# Usage records equal in these columns are one record that was sent again.
RESENT_KEY = ["workload_id", "usage_date", "vcpu_hours", "memory_gb_hours", "storage_gb"]


def usage(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "usage_records")


def usage_grain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Grain of usage by workload and day: rows, entities, periods, expected
    rows, excess duplicate rows, span and total cost."""
    out = agg.grain_summary(usage(spark, root), "workload_id", "usage_date", "cost_gbp")
    return out.withColumnRenamed("total", "total_cost_gbp")


def unallocated_share(spark: SparkSession, root: str) -> DataFrame:
    """Workloads and spend under the placeholder owner and their shares."""
    return agg.unallocated_share(usage(spark, root), "business_unit", SENTINEL_OWNER, "workload_id", "cost_gbp")


def unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: cost, vCPU hours, cost per vCPU hour, mean utilisation, share of spend."""
    return agg.unit_economics(usage(spark, root), "platform", "cost_gbp", "vcpu_hours", "utilisation_pct")


def idle_workloads(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most costly workloads with mean utilisation strictly below 5%."""
    return agg.idle_entities(usage(spark, root), "workload_id", "cost_gbp", "utilisation_pct", 5.0, 20)


def chargeback_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per business unit, month and service: workloads, cost, share of the unit's
    month and change from the previous calendar month."""
    return agg.chargeback(usage(spark, root), "business_unit", "usage_date", "service", "workload_id", "cost_gbp")


def chargeback_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Per business unit, percent change of monthly cost from the previous calendar month."""
    u = usage(spark, root).where(F.col("cost_gbp").isNotNull())
    monthly = u.groupBy("business_unit", F.trunc("usage_date", "month").alias("month")).agg(
        money_total("cost_gbp").alias("__c"))
    w = Window.partitionBy("business_unit").orderBy(month_index("month")).rangeBetween(-1, -1)
    prior = F.first("__c").over(w).cast("double")
    c = F.col("__c").cast("double")
    return monthly.select("business_unit", "month", F.round(F.col("__c"), 2).cast("double").alias("cost_gbp"),
                          F.round(F.when(prior > 0, F.lit(100.0) * (c - prior) / prior), 2).alias("change_pct"))


def service_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """The 15 services with most spend and each one's percent of all spend."""
    return agg.share_of_total(usage(spark, root), "service", "cost_gbp", 15)


def top_costly_workloads(spark: SparkSession, root: str) -> DataFrame:
    """The 25 workloads with the largest total cost."""
    per = usage(spark, root).groupBy("workload_id").agg(money_sum("cost_gbp").alias("cost_gbp"))
    return top_k(per, [F.col("cost_gbp").desc_nulls_last(), F.col("workload_id").asc()], 25) \
        .select("rank", "workload_id", "cost_gbp")


def carbon_by_workload(spark: SparkSession, root: str) -> DataFrame:
    """Energy and carbon per usage record."""
    return joins.carbon_footprint(usage(spark, root), table(spark, root, "rate_cards"),
                                  table(spark, root, "daily_intensity"))


def price_usage(spark: SparkSession, root: str) -> DataFrame:
    """Price each usage record from its platform's rate card and compare with the billed cost."""
    return joins.price_usage(usage(spark, root), table(spark, root, "rate_cards"))


def mark_usage_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Flag re-sent usage records: members of a repeated workload-day-usage
    group, and every copy after the first loaded."""
    u = usage(spark, root).select("record_id", "loaded_at", *RESENT_KEY)
    return mark_duplicates(u, RESENT_KEY, ["loaded_at", "record_id"], "record_id") \
        .select("record_id", "is_member", "is_excess")


def usage_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each distinct usage date."""
    dates = usage(spark, root).select("usage_date").where(F.col("usage_date").isNotNull()).distinct()
    return calendar_features(dates, "usage_date")


def service_domain_diff(spark: SparkSession, root: str) -> DataFrame:
    """Services that vanished, appeared or stayed between 2024 and 2025 usage."""
    u = usage(spark, root)
    before = u.where("usage_date between date'2024-01-01' and date'2024-12-31'")
    after = u.where("usage_date between date'2025-01-01' and date'2025-12-31'")
    return domain_diff(before, after, "service")


def reconcile_chargeback_totals(spark: SparkSession, root: str) -> DataFrame:
    """The chargeback roll-up must equal its usage detail, per unit and month and in total."""
    u = usage(spark, root)
    rollup = chargeback_monthly(spark, root)
    detail = u.select("business_unit", F.trunc("usage_date", "month").alias("month"), "cost_gbp")
    return joins.reconcile_totals(detail, rollup, "cost_gbp", "allocated_cost_gbp", ["business_unit", "month"])


# Lateness bands in days between the day of use and the day the record arrived.
LATENESS_BANDS = [(0, 0, "same_day"), (1, 7, "1-7"), (8, 30, "8-30"), (31, 120, "31-120")]


def usage_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How much usage arrives late: per business unit and lateness band, the
    records, their cost, their share of the unit's cost, and how many arrived
    after the usage month had closed."""
    u = usage(spark, root)
    days = F.datediff(F.to_date("loaded_at"), F.col("usage_date"))
    band = F.when(days < 0, F.lit("early"))
    for lo, hi, name in LATENESS_BANDS:
        band = band.when(days.between(lo, hi), F.lit(name))
    band = band.otherwise(F.lit("over_120"))
    per = u.groupBy("business_unit", band.alias("lateness_band")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        money_total("cost_gbp").alias("__cost"),
        F.count_if(F.to_date("loaded_at") > F.last_day("usage_date")).cast("long").alias("after_month_close"))
    unit_total = F.sum("__cost").over(Window.partitionBy("business_unit"))
    return per.select("business_unit", "lateness_band", "records",
                      F.round(F.col("__cost"), 2).cast("double").alias("cost_gbp"),
                      F.round(F.try_divide(F.lit(100.0) * F.col("__cost").cast("double"),
                                           unit_total.cast("double")), 2).alias("share_of_unit_cost_pct"),
                      "after_month_close")


# Platforms whose name starts with this are the mainframe estate.
MAINFRAME_PREFIX = "mainframe"
MAINFRAME_REDUCTION = 0.10
MONTH_END_DAYS = 3


def mainframe_reduction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Which business units a 10% cut in mainframe spend would affect, and by
    how much of each unit's spend."""
    out = agg.reduction_impact(usage(spark, root), "business_unit",
                               F.col("platform").startswith(MAINFRAME_PREFIX), "cost_gbp", MAINFRAME_REDUCTION)
    return out.withColumnsRenamed({"selected_cost_gbp": "mainframe_cost_gbp",
                                   "selected_share_pct": "mainframe_share_pct",
                                   "saving_pct_of_total": "saving_pct_of_unit_cost"})


def platform_month_end_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per platform, mean daily cost in the last three days of each month
    against other days, and what smoothing the month-end peak would be worth."""
    return agg.month_end_peaks(usage(spark, root), "platform", "usage_date", "cost_gbp", MONTH_END_DAYS)


def allocate_unowned_spend(spark: SparkSession, root: str) -> DataFrame:
    """Share each month's unowned spend on a service among the units that use
    it, in proportion to their own cost and to the penny, so that the total
    stays the same.  Unit names are compared trimmed and in lower case."""
    unit = F.lower(F.regexp_replace("business_unit", r"^\s+|\s+$", ""))
    own = usage(spark, root).where(nan_to_null("cost_gbp").isNotNull()) \
        .groupBy(F.trunc("usage_date", "month").alias("month"), "service", unit.alias("business_unit")) \
        .agg(F.round(money_total("cost_gbp") * 100).cast("decimal(18,0)").alias("own"))
    # from here on there is one row per month, service and unit, in pence
    of_service = Window.partitionBy("month", "service")
    unowned = F.col("business_unit") == SENTINEL_OWNER.lower()
    weight = F.when(~unowned & (F.col("own") > 0), F.col("own"))
    parts = own.withColumn("weight", weight).select(
        "*", F.sum("weight").over(of_service).cast("decimal(18,0)").alias("weights"),
        F.max(F.when(unowned & (F.col("own") > 0), F.col("own"))).over(of_service).alias("pool"))
    parts = parts.withColumn("share", F.expr("(pool * weight) div weights").cast("decimal(18,0)")) \
        .withColumn("remainder", F.expr("(pool * weight) % weights"))
    left_over = F.col("pool") - F.sum("share").over(of_service)
    place = F.row_number().over(of_service.orderBy(F.col("remainder").desc_nulls_last(), "business_unit"))
    received = F.when(unowned & F.col("weights").isNotNull(), -F.col("pool")) \
        .otherwise(F.col("share") + F.when(place <= left_over, 1).otherwise(0))
    pence = parts.withColumn("received", F.coalesce(received, F.lit(0)))
    return pence.select("month", "service", "business_unit", *[
        (value / 100).cast("double").alias(name) for name, value in (
            ("own_cost_gbp", F.col("own")), ("received_gbp", F.col("received")),
            ("total_cost_gbp", F.col("own") + F.col("received")))])


MAINFRAME = "mainframe_z"


def mainframe_migration_case(spark: SparkSession, root: str) -> DataFrame:
    """What each mainframe workload would cost on every other platform, if it
    did the same work there at the utilisation that platform really reaches."""
    measures = ["vcpu_hours", "memory_gb_hours", "storage_gb", "cost_gbp"]
    used = usage(spark, root).where(F.col("utilisation_pct").between(0, 100))
    for c in measures:
        used = used.where(nan_to_null(c).isNotNull())
    busy = F.sum(F.col("vcpu_hours") * F.col("utilisation_pct") / 100)
    reached = used.groupBy("platform").agg(F.try_divide(busy, F.sum("vcpu_hours")).alias("utilisation"))
    rates = table(spark, root, "rate_cards").where(F.col("platform") != MAINFRAME) \
        .select("platform", "cpu_rate_gbp", "memory_rate_gbp", "storage_rate_gbp_month")
    # one row that lists the platforms: a rate card has one row for each
    targets = rates.join(reached, "platform", "left").agg(
        F.collect_list(F.struct(*rates.columns, "utilisation")).alias("targets"))
    workloads = used.where(F.col("platform") == MAINFRAME).groupBy("workload_id").agg(
        money_sum("cost_gbp").alias("current_cost_gbp"), busy.alias("busy"),
        F.sum("memory_gb_hours").alias("memory"), F.sum("storage_gb").alias("storage"))
    options = with_totals(workloads, targets).withColumn("t", F.explode("targets"))
    hours = F.try_divide(F.col("busy"), F.col("t.utilisation"))
    cost = F.col("target_vcpu_hours") * F.col("t.cpu_rate_gbp") + F.col("memory") * F.col("t.memory_rate_gbp") \
        + F.col("storage") * F.col("t.storage_rate_gbp_month") / 30
    options = options.withColumn("target_vcpu_hours", hours).withColumn("projected_cost_gbp", cost) \
        .withColumn("saving_gbp", F.col("current_cost_gbp") - F.col("projected_cost_gbp"))
    cheapest = Window.partitionBy("workload_id").orderBy(F.col("projected_cost_gbp").asc_nulls_last(), "t.platform")
    best = (F.row_number().over(cheapest) == 1) & (F.col("saving_gbp") > 0)
    return options.select("workload_id", F.col("t.platform").alias("target_platform"), "current_cost_gbp",
                          "target_vcpu_hours", "projected_cost_gbp", "saving_gbp",
                          F.coalesce(best, F.lit(False)).alias("best_option"))
