"""Equi-joins, key-membership tests and reconciliations.

Dimension tables (rate cards, daily intensity, licences) are joined without a
broadcast hint: Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks the
real size at run time, so a dimension that grows falls back to a shuffle join.
Fact-to-fact questions (overlap, fan-out) aggregate each side to one row per
key before joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabassure.functions.guarded import money_sum, money_total
from tabassure.operators.windows import with_totals


def _all_not_null(cols: Sequence[str]):
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def rate_per_capita(facts: DataFrame, dim: DataFrame, key: str, count: str, population: str,
                    per: float = 1000.0) -> DataFrame:
    """Sum ``count`` per key, inner-join the denominator and return
    ``count / population * per`` (null when the population is 0).

    The facts are aggregated before the join, so only one row per key is shuffled."""
    sums = facts.groupBy(key).agg(F.sum(count).cast("long").alias(count))
    joined = sums.join(dim.select(key, population), key, "inner")
    return joined.select(key, count, F.col(population).cast("long").alias(population),
                         (F.try_divide(F.col(count).cast("double"), F.col(population).cast("double"))
                          * F.lit(per)).alias("rate_per_1000"))


def carbon_footprint(usage: DataFrame, factors: DataFrame, intensity: DataFrame) -> DataFrame:
    """Energy (kWh, 4 dp) from vCPU hours and the platform's energy factor, and
    carbon (kg, 5 dp) from the rounded energy and that day's grid intensity.
    Records whose platform or day has no factor are dropped."""
    f = factors.select("platform", "kwh_per_vcpu_hour")
    i = intensity.select(F.col("intensity_date").alias("usage_date"),
                         F.col("gco2_per_kwh").alias("grid_intensity_gco2_per_kwh"))
    joined = usage.join(f, "platform", "inner").join(i, "usage_date", "inner")
    energy = F.round(F.col("vcpu_hours") * F.col("kwh_per_vcpu_hour"), 4)
    return joined.select(
        "record_id", "workload_id", "usage_date", "business_unit", "platform",
        energy.alias("energy_kwh"), "grid_intensity_gco2_per_kwh",
        F.round(energy * F.col("grid_intensity_gco2_per_kwh") / F.lit(1000.0), 5).alias("carbon_kg"))


def rate_card_price(usage: DataFrame, rate_card: DataFrame, how: str = "inner") -> DataFrame:
    """Join each usage row to its platform's rates and add the unrounded
    ``__expected`` price: CPU hours, memory hours and a day's share of storage.
    A left join keeps rows whose platform has no rates, without a price."""
    rates = rate_card.select("platform", "cpu_rate_gbp", "memory_rate_gbp", "storage_rate_gbp_month")
    joined = usage.join(rates, "platform", how)
    expected = (F.col("vcpu_hours") * F.col("cpu_rate_gbp") + F.col("memory_gb_hours") * F.col("memory_rate_gbp")
                + F.col("storage_gb") * F.col("storage_rate_gbp_month") / F.lit(30.0))
    return joined.withColumn("__expected", expected)


def price_usage(usage: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Price each record from its platform's rate card (2 dp) and compare with
    the billed cost."""
    priced = rate_card_price(usage, rate_card)
    p = F.round(F.col("__expected"), 2)
    return priced.select("record_id", "platform", p.alias("priced_gbp"), "cost_gbp",
                         (F.col("cost_gbp") - p).alias("difference_gbp"))


def key_overlap(left: DataFrame, right: DataFrame, left_key: str, right_key: str, pair: str) -> DataFrame:
    """Distinct non-null keys on each side, in both and on one side only."""
    lk = left.select(F.col(left_key).alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("__l", F.lit(True))
    rk = right.select(F.col(right_key).alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("__r", F.lit(True))
    both = lk.join(rk, "k", "full")
    return both.agg(
        F.count_if(F.col("__l").isNotNull()).cast("long").alias("left_keys"),
        F.count_if(F.col("__r").isNotNull()).cast("long").alias("right_keys"),
        F.count_if(F.col("__l").isNotNull() & F.col("__r").isNotNull()).cast("long").alias("both_keys"),
        F.count_if(F.col("__l").isNotNull() & F.col("__r").isNull()).cast("long").alias("left_only"),
        F.count_if(F.col("__l").isNull() & F.col("__r").isNotNull()).cast("long").alias("right_only"),
    ).select(F.lit(pair).alias("pair"), "*")


def join_cardinality(child: DataFrame, parent: DataFrame, child_on: Sequence[str],
                     parent_on: Sequence[str]) -> DataFrame:
    """Whether the parent key is unique and how many rows the join adds by fan-out.

    Both sides are reduced to per-key counts first, so the join is of key
    counts, never of the rows themselves; null keys never match.
    """
    names = [f"__k{i}" for i in range(len(child_on))]
    c = child.select(*[F.col(k).alias(n) for k, n in zip(child_on, names)])
    p = parent.select(*[F.col(k).alias(n) for k, n in zip(parent_on, names)])
    c_counts = c.where(_all_not_null(names)).groupBy(*names).agg(F.count(F.lit(1)).alias("__nc"))
    p_counts = p.where(_all_not_null(names)).groupBy(*names).agg(F.count(F.lit(1)).alias("__np"))
    matched = c_counts.join(p_counts, names, "inner").agg(
        F.coalesce(F.sum(F.col("__nc") * F.col("__np")), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum("__nc"), F.lit(0)).cast("long").alias("__matched_child"))
    parent_stats = p_counts.agg(F.coalesce(F.max("__np"), F.lit(0)).cast("long").alias("max_parent_per_key"))
    sizes = with_totals(c.agg(F.count(F.lit(1)).cast("long").alias("child_rows")),
                        p.agg(F.count(F.lit(1)).cast("long").alias("parent_rows")))
    out = with_totals(with_totals(sizes, parent_stats), matched)
    return out.select("child_rows", "parent_rows", (F.col("max_parent_per_key") <= 1).alias("parent_key_unique"),
                      "max_parent_per_key", "joined_rows",
                      (F.col("joined_rows") - F.col("__matched_child")).cast("long").alias("fanout_rows"),
                      (F.col("child_rows") - F.col("__matched_child")).cast("long").alias("unmatched_child_rows"))


def reconcile_totals(detail: DataFrame, rollup: DataFrame, detail_measure: str, rollup_measure: str,
                     keys: Sequence[str], per_row_allowance: float = 0.005, tolerance: float = 0.01) -> DataFrame:
    """A roll-up must equal its detail, per key and in total.

    ``detail_total`` is the exact detail sum rounded to 2 dp, ``rollup_total``
    the sum of the roll-up measure; a missing side counts as 0 and fails.  The
    allowance is ``per_row_allowance`` per roll-up row summed plus ``tolerance``,
    which absorbs the rounding of each roll-up row.  The last row, with null
    keys, is the grand total.
    """
    keys = list(keys)
    d = detail.where(F.col(detail_measure).isNotNull()).groupBy(*keys).agg(
        money_total(detail_measure).alias("__d"))
    r = rollup.groupBy(*keys).agg(money_total(rollup_measure).alias("__r"),
                                  F.count(F.lit(1)).alias("__rows"))
    d = d.withColumn("__in_d", F.lit(True))
    r = r.withColumn("__in_r", F.lit(True))
    per_key = d.join(r, keys, "full")
    grand = with_totals(d.agg(F.sum("__d").alias("__d")),
                        r.agg(F.sum("__r").alias("__r"), F.sum("__rows").alias("__rows"))) \
        .select(*[F.lit(None).cast(dict(detail.dtypes)[k]).alias(k) for k in keys], "__d", "__r", "__rows",
                F.lit(True).alias("__in_d"), F.lit(True).alias("__in_r"))
    allrows = per_key.select(*keys, "__d", "__r", "__rows", "__in_d", "__in_r").unionByName(grand)
    dt = F.round(F.coalesce(F.col("__d"), F.lit(0)), 2).cast("double")
    rt = F.coalesce(F.col("__r"), F.lit(0)).cast("double")
    diff = rt - dt
    allowed = F.lit(per_row_allowance) * F.coalesce(F.col("__rows"), F.lit(0)) + F.lit(tolerance)
    ok = F.col("__in_d").isNotNull() & F.col("__in_r").isNotNull() & (F.abs(diff) <= allowed)
    return allrows.select(*keys, dt.alias("detail_total"), rt.alias("rollup_total"),
                          F.round(diff, 2).alias("difference"), ok.alias("success"))


# Licences under which a source's rows may be mirrored, as written in the
# licence column (SPDX-like identifiers, compared exactly).
OPEN_LICENCES = ("OGL-3.0", "CC-BY-4.0", "CC0-1.0", "ODbL-1.0", "CC-BY-SA-4.0")


def licence_gate(sources: DataFrame, open_licences: Sequence[str] = OPEN_LICENCES) -> DataFrame:
    """Per source: ``mirrored`` only if redistributable, reviewed, evidenced and
    under an open licence; otherwise ``pointer_only`` with the first failing reason."""
    redis = F.coalesce(F.col("redistributable"), F.lit(False))
    reviewed = F.coalesce(F.col("reviewed"), F.lit(False))
    evidenced = F.col("evidence_url").isNotNull()
    is_open = F.coalesce(F.col("licence").isin(*open_licences), F.lit(False))
    reason = (F.when(~redis, F.lit("not_redistributable"))
              .when(~reviewed, F.lit("not_reviewed"))
              .when(~evidenced, F.lit("no_evidence"))
              .when(~is_open, F.lit("licence_not_open")))
    return sources.select("source_id", F.when(reason.isNull(), F.lit("mirrored")).otherwise(F.lit("pointer_only"))
                          .alias("decision"), reason.alias("reason"))


def apply_licence_gate(rows: DataFrame, gate: DataFrame, source_col: str, payload_cols: Sequence[str]) -> DataFrame:
    """Remove payload columns from rows whose source is not cleared to be
    mirrored; an unknown source is not cleared."""
    g = gate.select(F.col("source_id").alias("__src"), F.col("decision").alias("__decision"))
    joined = rows.join(g, rows[source_col] == g["__src"], "left")
    mirrored = F.coalesce(F.col("__decision") == F.lit("mirrored"), F.lit(False))
    out = joined.select(*[F.when(mirrored, F.col(c)).alias(c) if c in payload_cols else F.col(c)
                          for c in rows.columns],
                        F.when(mirrored, F.lit("mirrored")).otherwise(F.lit("pointer_only")).alias("decision"))
    return out


def total_cost(df: DataFrame, cost: str) -> DataFrame:
    return df.agg(money_sum(cost).alias("__total"))
