"""Small-area deprivation and crime jobs over ``area_profiles`` and ``crime_counts``.

Crime counts are aggregated per area (or per category and area) before they
meet the area table, so the join moves one row per key, not one per month.
Ranks over all areas come from a range-partitioned sort, not a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.functions.scalar import composite_index
from tabassure.operators import defects as D
from tabassure.operators.aggregates import category_gradient
from tabassure.operators.aggregates import circularity_audit as _circularity_audit
from tabassure.operators.aggregates import denominator_correlation as _denominator_correlation
from tabassure.operators.aggregates import small_area_variance as _small_area_variance
from tabassure.operators.checks import rank_permutation_and_decile
from tabassure.operators.joins import rate_per_capita
from tabassure.operators.neighbours import nearest_others
from tabassure.operators.topk import top_k
from tabassure.operators.windows import rank_and_decile, with_totals
from tabassure.session import cut_lineage
from tabassure.sources.tables import table

# The seven domain scores of the deprivation index, in table order.
DOMAINS = ["income_score", "employment_score", "education_score", "health_score", "crime_score",
           "barriers_score", "living_environment_score"]
NON_CRIME_DOMAINS = [d for d in DOMAINS if d != "crime_score"]
# The twelve recorded-crime categories every release must cover.
CRIME_CATEGORIES = ["burglary", "criminal_damage", "drugs", "other_theft", "public_order", "robbery",
                    "shoplifting", "vehicle_crime", "violent_crime", "bicycle_theft", "weapons", "antisocial"]


def areas(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "area_profiles")


def crimes(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "crime_counts")


def crime_rate_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Recorded crimes per 1,000 residents per area over the year."""
    return rate_per_capita(crimes(spark, root), areas(spark, root), "area_code", "recorded_count",
                           "resident_population")


def denominator_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of area counts and of area rates with population."""
    return _denominator_correlation(crime_rate_per_capita(spark, root), "recorded_count", "rate_per_1000",
                                    "resident_population")


def area_deprivation_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank areas by deprivation score, most deprived first, with deciles."""
    a = areas(spark, root).select("area_code", "imd_score")
    return rank_and_decile(a, [F.col("imd_score").desc_nulls_last(), F.col("area_code").asc_nulls_last()],
                           "imd_rank", "imd_decile").select("area_code", "imd_score", "imd_rank", "imd_decile")


def check_rank_and_decile(spark: SparkSession, root: str) -> DataFrame:
    """The deprivation rank is a permutation of 1..N and the deciles follow from it."""
    return rank_permutation_and_decile(area_deprivation_rank(spark, root), "imd_rank", "imd_decile")


def crime_category_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Per crime category: mean area rate, its correlation with deprivation decile, direction."""
    ranked = area_deprivation_rank(spark, root).select("area_code", "imd_decile")
    return category_gradient(crimes(spark, root), areas(spark, root), "area_code", "crime_category",
                             "recorded_count", "resident_population", ranked, "imd_decile")


def circularity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Correlate crime rate with the deprivation score, its crime component and
    the score rebuilt without that component."""
    rates = crime_rate_per_capita(spark, root).select("area_code", "rate_per_1000")
    without, _ = composite_index(NON_CRIME_DOMAINS)
    a = areas(spark, root).select("area_code", "imd_score", "crime_score", without.alias("__without"))
    return _circularity_audit(rates.join(a, "area_code", "inner"), "rate_per_1000", "imd_score", "crime_score",
                              F.col("__without"))


def small_area_variance(spark: SparkSession, root: str) -> DataFrame:
    """Variance of crime rates among the smallest and largest tenth of areas."""
    return _small_area_variance(crime_rate_per_capita(spark, root), "resident_population", "rate_per_1000")


def area_composite_index(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise mean of the domain scores other than crime, skipping nulls."""
    composite, used = composite_index(NON_CRIME_DOMAINS)
    return areas(spark, root).select("area_code", composite.alias("composite"), used.alias("components_used"))


def area_top_k_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Areas among both the 50 most deprived and the 50 with the highest crime rate."""
    rates = crime_rate_per_capita(spark, root).select("area_code", "rate_per_1000")
    a = areas(spark, root).select("area_code", "imd_score")
    by_dep = top_k(a, [F.col("imd_score").desc_nulls_last(), F.col("area_code")], 50, "rank_deprivation")
    by_crime = top_k(rates, [F.col("rate_per_1000").desc_nulls_last(), F.col("area_code")], 50, "rank_crime")
    return by_dep.select("area_code", "rank_deprivation").join(
        by_crime.select("area_code", "rank_crime"), "area_code", "inner")


def defect_population_trap(spark: SparkSession, root: str) -> DataFrame:
    """Largest over smallest population must be at least 5."""
    return D.bounded(D.denominator_trap(areas(spark, root), "resident_population"), "defect_population_trap",
                     5, None)


def defect_category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each required crime category has at least one row."""
    return D.category_coverage(crimes(spark, root), "crime_category", CRIME_CATEGORIES)



def crime_reporting_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Areas that record clearly more or fewer crimes of a category than their
    population explains, measured in standard deviations of a Poisson count."""
    people = areas(spark, root).where("resident_population > 0").select("area_code", "resident_population")
    counted = crimes(spark, root).distinct().groupBy("area_code", "crime_category") \
        .agg(F.sum("recorded_count").alias("recorded"))
    per_category = counted.join(people.withColumn("known", F.lit(True)), "area_code", "left").groupBy("crime_category") \
        .agg(F.sum(F.when(F.col("known"), F.col("recorded"))).alias("total"))
    # one row that lists the crime categories, with the population of all areas
    totals = with_totals(per_category.agg(F.collect_list(F.struct("crime_category", "total")).alias("categories")),
                         people.agg(F.sum("resident_population").alias("population")))
    grid = with_totals(people, totals).select("*", F.inline("categories"))
    rows = grid.join(counted, ["area_code", "crime_category"], "left") \
        .withColumn("recorded_count", F.coalesce("recorded", F.lit(0))) \
        .withColumn("expected_count", F.coalesce("total", F.lit(0)) / F.col("population") * F.col("resident_population"))
    z = F.when(F.col("expected_count") > 0,
               (F.col("recorded_count") - F.col("expected_count")) / F.sqrt("expected_count"))
    finding = F.when(F.col("z_score") > 3, "more_reported").when(F.col("z_score") < -3, "fewer_reported")
    return rows.withColumn("z_score", z).select(
        "area_code", "crime_category", "recorded_count", "expected_count",
        (F.col("recorded_count") / F.col("resident_population") * 1000).alias("rate_per_1000"), "z_score",
        finding.otherwise("as_expected").alias("finding"))


def compare_similar_areas(spark: SparkSession, root: str, peers: int = 15) -> DataFrame:
    """Each area's recorded crime beside that of the 15 areas most like it in
    every domain but crime, so that differences are not just deprivation or
    population.  An area that lacks a domain score has no peers."""
    people = areas(spark, root).where("resident_population > 0")
    alike = nearest_others(people, "area_code", NON_CRIME_DOMAINS, peers)
    rates = cut_lineage(spark, crime_reporting_outliers(spark, root).join(
        people.select("area_code", "resident_population"), "area_code")
        .select("area_code", "crime_category", "recorded_count", "resident_population", "rate_per_1000"))
    of_peers = rates.withColumnsRenamed({"area_code": "peer", "recorded_count": "peer_count",
                                         "resident_population": "peer_population", "rate_per_1000": "peer_rate"})
    rows = rates.join(alike.select("area_code", F.explode("nearest").alias("peer")), "area_code", "left") \
        .join(of_peers, ["peer", "crime_category"], "left")
    n = F.count("peer_rate")
    return rows.groupBy("area_code", "crime_category").agg(
        F.max("rate_per_1000").alias("rate_per_1000"), n.alias("peers"),
        (F.sum("peer_count") / F.sum("peer_population") * 1000).alias("peer_rate_per_1000"),
        F.when(n > 0, 1 + F.count_if(F.col("peer_rate") > F.col("rate_per_1000"))).alias("rank_in_group"))
