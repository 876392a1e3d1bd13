"""Grouped statistics: grain, duplicates, spend attribution, correlations and
feed completeness.

All of these are ordinary partial/final aggregates.  Grand totals come from a
separate one-row aggregate that is broadcast back, never from an
unpartitioned window over the detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabassure.functions.guarded import money_sum, money_total, money_units, money_value, safe_corr
from tabassure.operators.ordering import exact_quantiles
from tabassure.session import cut_lineage
from tabassure.operators.windows import asc_nulls_last_key, month_index, with_totals


def grain_summary(df: DataFrame, entity: str, time: str, measure: str | None = None) -> DataFrame:
    """Rows, distinct entities and periods, their product, excess rows over the
    (entity, period) grain, time span and measure total (2 dp)."""
    pairs = df.groupBy(entity, time).agg(F.count(F.lit(1)).alias("__n"),
                                         *( [F.sum(money_units(measure)).alias("__m")]
                                            if measure else []))
    stats = pairs.agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count_distinct(entity).cast("long").alias("entities"),
        F.count_distinct(time).cast("long").alias("periods"),
        F.count(F.lit(1)).cast("long").alias("__pairs"),
        F.min(time).alias("first_date"), F.max(time).alias("last_date"),
        *([F.round(money_value(F.sum("__m")), 2).cast("double").alias("total")] if measure else []))
    return stats.select(
        "rows", "entities", "periods",
        (F.col("entities") * F.col("periods")).cast("long").alias("expected_rows"),
        (F.col("rows") - F.col("__pairs")).cast("long").alias("excess_rows"),
        "first_date", "last_date", *(["total"] if measure else []))


def dedupe_impact(df: DataFrame, keys: Sequence[str], measure: str, order_by: Sequence[str]) -> DataFrame:
    """Mean of ``measure`` before and after keeping one row per key (the first
    in ``order_by``, as ``dedupe_first`` keeps), and rows removed.

    One aggregate per key gives both: its row count and sum for the plain
    mean, and the kept row's value by ``min_by``; the input is read once."""
    x = F.col(measure)
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.sum(x).alias("__s"), F.count(x).alias("__c"),
                                F.min_by(x, asc_nulls_last_key(order_by)).alias("__first"))
    both = per.agg(F.try_divide(F.sum("__s"), F.sum("__c")).alias("naive_mean"),
                   F.avg("__first").alias("dedup_mean"),
                   F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"), F.count(F.lit(1)).alias("__kept"))
    return both.select("naive_mean", "dedup_mean",
                       (F.col("naive_mean") - F.col("dedup_mean")).alias("difference"),
                       (F.col("__rows") - F.col("__kept")).cast("long").alias("rows_removed"))


def unallocated_share(df: DataFrame, owner: str, sentinel: str, entity: str, cost: str) -> DataFrame:
    """Distinct entities and spend under a placeholder owner, and their shares."""
    is_s = F.col(owner) == F.lit(sentinel)
    per = df.groupBy(entity).agg(
        F.max(F.when(is_s, 1).otherwise(0)).alias("__u"),
        F.sum(money_units(cost)).alias("__c"),
        F.sum(money_units(F.when(is_s, F.col(cost)))).alias("__uc"))
    out = per.agg(F.sum("__u").cast("long").alias("unallocated_workloads"),
                  F.count(F.lit(1)).cast("long").alias("all_workloads"),
                  F.coalesce(money_value(F.sum("__uc")), F.lit(0)).alias("__ucost"),
                  F.coalesce(money_value(F.sum("__c")), F.lit(0)).alias("__tcost"))
    return out.select(
        "unallocated_workloads", "all_workloads",
        F.try_divide(F.col("unallocated_workloads").cast("double"), F.col("all_workloads")).alias("workload_share"),
        F.round(F.col("__ucost"), 2).cast("double").alias("unallocated_cost"),
        F.round(F.col("__tcost"), 2).cast("double").alias("total_cost"),
        F.try_divide(F.col("__ucost").cast("double"), F.col("__tcost").cast("double")).alias("cost_share"))


def _grand_total(per: DataFrame) -> DataFrame:
    """The exact total of per-group money units, as ``__total`` in currency.
    When ``per`` holds nothing but its group and ``__units``, both branches
    share one aggregate, Spark reuses its shuffle and the input is read once."""
    return per.agg(money_value(F.sum("__units")).cast("double").alias("__total"))


def unit_economics(df: DataFrame, group: str, cost: str, units: str, utilisation: str) -> DataFrame:
    """Per group: cost, units, cost per unit as a ratio of sums, unweighted mean
    utilisation and share of all spend; highest unit cost first."""
    per = df.groupBy(group).agg(F.sum(money_units(cost)).alias("__units"), F.sum(units).alias("vcpu_hours"),
                                F.avg(utilisation).alias("mean_utilisation_pct")) \
        .withColumn("cost_gbp", money_value("__units").cast("double"))
    # the total reads the cost column alone; taken from ``per`` it would add a
    # shuffle by group, since pruning leaves that branch a different aggregate
    out = with_totals(per, df.agg(money_sum(cost).alias("__total")))
    return out.select(
        group, "cost_gbp", "vcpu_hours",
        F.try_divide(F.col("cost_gbp"), F.col("vcpu_hours")).alias("cost_per_vcpu_hour"),
        "mean_utilisation_pct",
        F.try_divide(F.lit(100.0) * F.col("cost_gbp"), F.col("__total")).alias("share_of_spend_pct"),
    ).orderBy(F.col("cost_per_vcpu_hour").desc_nulls_last(), F.col(group))


def idle_entities(df: DataFrame, entity: str, cost: str, utilisation: str, below: float = 5.0,
                  k: int = 20) -> DataFrame:
    """The ``k`` most costly entities with mean utilisation strictly below the cut,
    with their share of all spend."""
    per = df.groupBy(entity).agg(F.avg(utilisation).alias("mean_utilisation_pct"),
                                 F.sum(money_units(cost)).alias("__units")) \
        .withColumn("cost_gbp", money_value("__units").cast("double"))
    idle = per.where(F.col("mean_utilisation_pct") < F.lit(below))
    top = idle.orderBy(F.col("cost_gbp").desc_nulls_last(), F.col(entity)).limit(k)
    w = Window.orderBy(F.col("cost_gbp").desc_nulls_last(), F.col(entity))
    ranked = top.withColumn("rank", F.row_number().over(w).cast("long"))
    return with_totals(ranked, df.agg(money_sum(cost).alias("__total"))).select(
        "rank", entity, "mean_utilisation_pct", "cost_gbp",
        F.try_divide(F.lit(100.0) * F.col("cost_gbp"), F.col("__total")).alias("share_of_total_pct"))


def chargeback(df: DataFrame, owner: str, date: str, service: str, entity: str, cost: str) -> DataFrame:
    """Per owner, month and service: distinct entities, cost, percent of the
    owner's month (0 when that total is 0) and percent change from the same
    owner and service one calendar month earlier.  Rounded to 2 dp at the end.

    The detail is reduced to one row per (owner, month, service) first; the
    windows then run over that small table.
    """
    month = F.trunc(F.col(date), "month")
    per = (df.where(F.col(cost).isNotNull())
           .groupBy(F.col(owner).alias("business_unit"), month.alias("month"), F.col(service).alias("service"))
           .agg(F.count_distinct(entity).cast("long").alias("workload_count"),
                money_total(cost).alias("__cost")))
    unit_month = Window.partitionBy("business_unit", "month")
    prior_w = Window.partitionBy("business_unit", "service").orderBy(month_index("month")).rangeBetween(-1, -1)
    with_context = per.select("*", F.sum("__cost").over(unit_month).alias("__total"),
                              F.first("__cost").over(prior_w).alias("__prior"))
    c = F.col("__cost").cast("double")
    total = F.col("__total").cast("double")
    prior = F.col("__prior").cast("double")
    return with_context.select(
        "business_unit", "month", "service", "workload_count",
        F.round(F.col("__cost"), 2).cast("double").alias("allocated_cost_gbp"),
        F.round(F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * c / total), 2).alias("share_of_bu_pct"),
        F.round(F.when(prior > 0, F.lit(100.0) * (c - prior) / prior), 2).alias("variance_vs_prior_month_pct"))


def frequency_table(df: DataFrame, col: str, by: str | None = None, values: Sequence[str] | None = None) -> DataFrame:
    """Counts of non-null values; with ``by``, a zero-filled cross-tabulation
    with one column per value in ``values``."""
    nonnull = df.where(F.col(col).isNotNull())
    if by is None:
        return nonnull.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    pivoted = nonnull.groupBy(by).pivot(col, list(values) if values else None).agg(F.count(F.lit(1)))
    cols = list(values) if values else [c for c in pivoted.columns if c != by]
    return pivoted.select(by, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) if v in pivoted.columns
                                else F.lit(0).cast("long").alias(v) for v in cols])


def denominator_correlation(df: DataFrame, count: str, rate: str, population: str) -> DataFrame:
    """Correlation of a count and of a rate with population; passes when the
    count tracks population (>= 0.4) and the rate does not (|r| <= 0.25)."""
    out = df.agg(F.count(F.lit(1)).cast("long").alias("areas"),
                 safe_corr(F.col(count).cast("double"), F.col(population).cast("double")).alias("count_corr"),
                 safe_corr(F.col(rate), F.col(population).cast("double")).alias("rate_corr"))
    return out.withColumn("passes", F.coalesce((F.col("count_corr") >= 0.4) & (F.abs("rate_corr") <= 0.25),
                                               F.lit(False)))


def small_area_variance(df: DataFrame, size: str, rate: str, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Sample variance of the rate strictly below the low size quantile and
    strictly above the high one (quantiles interpolated exactly).

    The input (typically one row per area, aggregated from a larger table) is
    checkpointed once, so the quantiles and the variances read that copy
    instead of recomputing it."""
    df = cut_lineage(df.sparkSession, df.select(size, rate))
    qs = exact_quantiles(df, size, [low, high]).groupBy().agg(
        F.max(F.when(F.col("q") == low, F.col("value"))).alias("low_cut"),
        F.max(F.when(F.col("q") == high, F.col("value"))).alias("high_cut"))
    both = with_totals(df.select(size, rate), qs)
    return both.groupBy("low_cut", "high_cut").agg(
        F.var_samp(F.when(F.col(size) < F.col("low_cut"), F.col(rate))).alias("var_small"),
        F.var_samp(F.when(F.col(size) > F.col("high_cut"), F.col(rate))).alias("var_large"))


def entity_summary(df: DataFrame, entity: str, value: str, order_by: str, group: str,
                   threshold: float) -> DataFrame:
    """First non-null value per entity (earliest ``order_by``), then per group:
    count, mean, sample deviation, min, quartiles, max and share above a threshold."""
    firsts = (df.where(F.col(value).isNotNull())
              .groupBy(group, entity)
              .agg(F.min_by(F.col(value), F.col(order_by)).alias("__v")))
    # one row per entity, read by the moments and the quantiles: kept once
    firsts = cut_lineage(df.sparkSession, firsts)
    stats = firsts.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("fields"), F.avg("__v").alias("mean"),
        F.stddev_samp("__v").alias("std"), F.min("__v").alias("min"), F.max("__v").alias("max"),
        F.try_divide(F.count_if(F.col("__v") > F.lit(threshold)).cast("double"), F.count(F.lit(1)))
        .alias("share_above"))
    qs = exact_quantiles(firsts, "__v", [0.25, 0.5, 0.75], [group]).groupBy(group).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"))
    return stats.join(qs, group, "left").select(group, "fields", "mean", "std", "min", "q25", "median",
                                                "q75", "max", "share_above")


def segment_summary(df: DataFrame, segments: dict, value: str) -> DataFrame:
    """Rows, min, max and mean of ``value`` (non-null) for named, possibly
    overlapping segments given as boolean columns.  One pass over the data."""
    v = F.col(value)
    aggs = []
    for i, cond in enumerate(segments.values()):
        hit = F.coalesce(cond, F.lit(False)) & v.isNotNull()
        aggs += [F.count_if(hit).alias(f"n{i}"), F.min(F.when(hit, v)).alias(f"lo{i}"),
                 F.max(F.when(hit, v)).alias(f"hi{i}"), F.avg(F.when(hit, v)).alias(f"m{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(f"n{i}").cast("long").alias("rows"),
                              F.col(f"lo{i}").alias("min_sentiment"), F.col(f"hi{i}").alias("max_sentiment"),
                              F.col(f"m{i}").alias("mean_sentiment"))
                     for i, name in enumerate(segments)])
    return wide.select(F.inline(rows))


def segment_lift(df: DataFrame, label: str, predicate) -> DataFrame:
    """Base rate, accuracy of always answering no, and a segment's size, positive
    rate and lift over the base rate."""
    y = F.coalesce(F.col(label).cast("boolean"), F.lit(False))
    seg = F.coalesce(predicate, F.lit(False))
    out = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(y).alias("__pos"),
                 F.count_if(seg).cast("long").alias("segment_rows"), F.count_if(seg & y).alias("__segpos"))
    base = F.try_divide(F.col("__pos").cast("double"), F.col("rows"))
    seg_rate = F.try_divide(F.col("__segpos").cast("double"), F.col("segment_rows"))
    return out.select("rows", base.alias("base_rate"), (F.lit(1.0) - base).alias("always_no_accuracy"),
                      "segment_rows", seg_rate.alias("segment_rate"), F.try_divide(seg_rate, base).alias("lift"))


def hourly_profile(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Mean per UTC hour of day, marking the lowest and highest hours (the
    earlier hour wins a tie).  At most 24 groups reach the final step."""
    per = df.where(F.col(value).isNotNull()).groupBy(F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg(value).alias("mean_actual"))
    ext = per.agg(F.min_by("hour", F.struct(F.col("mean_actual"), F.col("hour"))).alias("__lo"),
                  F.min_by("hour", F.struct(-F.col("mean_actual"), F.col("hour"))).alias("__hi"))
    return with_totals(per, ext).select("hour", "rows", "mean_actual",
                                        (F.col("hour") == F.col("__lo")).alias("is_lowest"),
                                        (F.col("hour") == F.col("__hi")).alias("is_highest"))


def select_rows(df: DataFrame, predicate, columns) -> DataFrame:
    """Filter and project; the predicate and columns reach the Parquet scan."""
    return df.where(predicate).select(*columns)


def category_gradient(facts: DataFrame, dim: DataFrame, key: str, category: str, count: str, population: str,
                      ordinal: DataFrame, ordinal_col: str, per: float = 1000.0, flat: float = 0.05) -> DataFrame:
    """Per category: unweighted mean of per-key rates, their correlation with an
    ordinal of the key, and a direction (falling below -flat, rising above
    flat, else flat).  Facts are summed per (category, key) before any join."""
    sums = facts.groupBy(category, key).agg(F.sum(count).alias("__n"))
    rates = (sums.join(dim.select(key, population), key, "inner").join(ordinal.select(key, ordinal_col), key, "inner")
             .withColumn("__rate", F.try_divide(F.col("__n").cast("double"), F.col(population).cast("double"))
                         * F.lit(per)))
    out = rates.groupBy(category).agg(
        F.count(F.lit(1)).cast("long").alias("areas"), F.avg("__rate").alias("mean_rate"),
        safe_corr(F.col("__rate"), F.col(ordinal_col).cast("double")).alias("decile_corr"))
    direction = (F.when(F.col("decile_corr") < -flat, F.lit("falling"))
                 .when(F.col("decile_corr") > flat, F.lit("rising")).otherwise(F.lit("flat")))
    return out.withColumn("direction", direction)


def circularity_audit(df: DataFrame, target: str, index: str, component: str, rebuilt) -> DataFrame:
    """Correlation of a target with an index, with the index's suspect
    component, and with the index rebuilt without it (a column expression)."""
    t = F.col(target)
    return df.agg(safe_corr(t, F.col(index)).alias("corr_index"),
                  safe_corr(t, F.col(component)).alias("corr_component"),
                  safe_corr(t, rebuilt).alias("corr_index_without"))


def period_completeness(df: DataFrame, start: str, end: str, step_seconds: int, columns) -> DataFrame:
    """Expected periods ``floor((max end - min start) / step)``, rows returned,
    distinct periods, missing periods and nulls per column."""
    out = df.agg(F.min(start).alias("__lo"), F.max(end).alias("__hi"),
                 F.count(F.lit(1)).cast("long").alias("returned_rows"),
                 F.count_distinct(start).cast("long").alias("distinct_periods"),
                 *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{n}") for n, c in columns.items()])
    expected = F.coalesce(F.floor((F.unix_seconds("__hi") - F.unix_seconds("__lo")) / F.lit(step_seconds)),
                          F.lit(0)).cast("long")
    return out.select(expected.alias("expected_periods"), "returned_rows", "distinct_periods",
                      (expected - F.col("distinct_periods")).alias("missing"),
                      *[f"null_{n}" for n in columns])


def forecast_error(df: DataFrame, forecast: str, actual: str) -> DataFrame:
    """On rows with both values: count, mean signed error, mean absolute error
    and the range of actuals."""
    r = df.where(F.col(forecast).isNotNull() & F.col(actual).isNotNull())
    err = F.col(forecast) - F.col(actual)
    return r.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg(err).alias("bias"),
                  F.avg(F.abs(err)).alias("mae"), F.min(actual).alias("min_actual"), F.max(actual).alias("max_actual"))


def share_of_total(df: DataFrame, group: str, measure: str, k: int) -> DataFrame:
    """The ``k`` groups with the largest sum, each with its percent of the grand
    total taken before the limit; ties by group."""
    from tabassure.operators.topk import top_k
    per = df.groupBy(group).agg(F.sum(money_units(measure)).alias("__units")) \
        .withColumn(measure, money_value("__units").cast("double"))
    top = top_k(per, [F.col(measure).desc_nulls_last(), F.col(group).asc()], k)
    return with_totals(top, _grand_total(per)).select(
        "rank", group, measure, F.try_divide(F.lit(100.0) * F.col(measure), F.col("__total")).alias("pct_of_total"))


def settlement_lag(df: DataFrame, period_start: str, period_end: str, fetched_at: str, actual: str) -> DataFrame:
    """Per period: how many fetches returned it, the first fetch, the first
    fetch that carried an actual, and the hours from the period's end to that
    fetch (null while unsettled).  One aggregate per period, combined map-side."""
    has_actual = F.col(actual).isNotNull()
    per = df.where(F.col(period_start).isNotNull()).groupBy(period_start).agg(
        F.min(period_end).alias(period_end),
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.min(fetched_at).alias("first_fetched_at"),
        F.min(F.when(has_actual, F.col(fetched_at))).alias("first_actual_at"),
        F.count_if(has_actual).cast("long").alias("fetches_with_actual"))
    def micros(c):
        return F.unix_micros(F.col(c).cast("timestamp"))
    lag = (micros("first_actual_at") - micros(period_end)) / F.lit(3600e6)
    return per.select(period_start, period_end, "fetches", "fetches_with_actual", "first_fetched_at",
                      "first_actual_at", F.col("first_actual_at").isNotNull().alias("settled"),
                      lag.alias("settlement_lag_hours"))


def reduction_impact(df: DataFrame, owner: str, selected, cost: str, reduction: float) -> DataFrame:
    """Per owner: all spend, spend on the rows ``selected`` picks, its share,
    and what cutting that spend by ``reduction`` saves, also as a share of the
    owner's spend.  One aggregate per owner, combined map-side."""
    per = df.groupBy(owner).agg(
        F.coalesce(money_total(cost), F.lit(0)).alias("__t"),
        F.coalesce(money_total(F.when(selected, F.col(cost))), F.lit(0)).alias("__s"))
    t, s = F.col("__t").cast("double"), F.col("__s").cast("double")
    return per.select(
        owner, F.round(F.col("__t"), 2).cast("double").alias("total_cost_gbp"),
        F.round(F.col("__s"), 2).cast("double").alias("selected_cost_gbp"),
        F.round(F.try_divide(F.lit(100.0) * s, t), 2).alias("selected_share_pct"),
        F.round(F.col("__s") * F.lit(reduction), 2).cast("double").alias("saving_gbp"),
        F.round(F.try_divide(F.lit(100.0 * reduction) * s, t), 2).alias("saving_pct_of_total"),
        (F.col("__s") > 0).alias("affected"))


def month_end_peaks(df: DataFrame, group: str, date: str, cost: str, days: int = 3) -> DataFrame:
    """Per group: mean daily cost on the last ``days`` calendar days of each
    month against other days with cost, their ratio, and the month-end excess
    (month-end days times the difference of the means), which is what
    smoothing month-end work to an ordinary day would be worth.

    Costs are summed per (group, day) first, so the comparison runs over one
    row per day."""
    daily = df.where(F.col(date).isNotNull() & F.col(cost).isNotNull()).groupBy(group, date).agg(
        money_total(cost).cast("double").alias("__c"))
    month_end = F.datediff(F.last_day(F.col(date)), F.col(date)) < F.lit(days)
    per = daily.groupBy(group).agg(
        F.count_if(month_end).cast("long").alias("month_end_days"),
        F.count_if(~month_end).cast("long").alias("other_days"),
        F.avg(F.when(month_end, F.col("__c"))).alias("__me"),
        F.avg(F.when(~month_end, F.col("__c"))).alias("__ot"))
    return per.select(
        group, "month_end_days", "other_days",
        F.round("__me", 2).alias("mean_daily_cost_month_end"), F.round("__ot", 2).alias("mean_daily_cost_other"),
        F.round(F.try_divide(F.col("__me"), F.col("__ot")), 4).alias("peak_ratio"),
        F.round((F.col("__me") - F.col("__ot")) * F.col("month_end_days"), 2).alias("month_end_excess_gbp"))
