import pytest

from tabassure.plans import areas, areas_sql
from tests.conftest import assert_matches_sql

CASES = [
    (areas.crime_rate_per_capita, areas_sql.CRIME_RATE_PER_CAPITA),
    (areas.denominator_correlation, areas_sql.DENOMINATOR_CORRELATION),
    (areas.area_deprivation_rank, areas_sql.AREA_DEPRIVATION_RANK),
    (areas.crime_category_gradient, areas_sql.CRIME_CATEGORY_GRADIENT),
    (areas.area_composite_index, areas_sql.AREA_COMPOSITE_INDEX),
    (areas.small_area_variance, areas_sql.SMALL_AREA_VARIANCE),
    (areas.area_top_k_overlap, areas_sql.AREA_TOP_K_OVERLAP),
    (areas.defect_population_trap, areas_sql.DEFECT_POPULATION_TRAP),
    (areas.defect_category_coverage, areas_sql.DEFECT_CATEGORY_COVERAGE),
    (areas.crime_reporting_outliers, areas_sql.CRIME_REPORTING_OUTLIERS),
    (areas.compare_similar_areas, areas_sql.COMPARE_SIMILAR_AREAS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql)


def test_rank_check_passes_on_own_ranks(spark, root):
    rows = {r.check_id: r for r in areas.check_rank_and_decile(spark, root).collect()}
    assert rows["rank_permutation"].success and rows["decile_matches"].success


def test_deciles_of_thirteen_ranks(spark):
    from pyspark.sql import functions as F

    from tabassure.operators.windows import rank_and_decile
    df = spark.range(13).withColumn("score", F.col("id").cast("double"))
    out = rank_and_decile(df, [F.col("score").asc()], "rank", "decile").orderBy("rank").collect()
    assert [r.decile for r in out] == [1, 2, 3, 4, 4, 5, 6, 7, 7, 8, 9, 10, 10]


def test_ranks_equal_across_partitionings(spark):
    from pyspark.sql import functions as F

    from tabassure.operators.ordering import sequence_rows
    # made-up scores with many ties, numbered under two layouts
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("score"))
    a = sequence_rows(df.repartition(3), [F.col("score").desc(), F.col("id")], partitions=5)
    b = sequence_rows(df.repartition(11), [F.col("score").desc(), F.col("id")], partitions=2)
    ra = {r.id: r.row_pos for r in a.collect()}
    rb = {r.id: r.row_pos for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 5001))


@pytest.mark.parametrize("block_rows", [40, 5, 5000])
def test_nearest_rows_equal_brute_force(spark, block_rows):
    import numpy as np

    from tabassure.operators.neighbours import nearest_others
    # made-up points: two clusters, a grid with many ties, a third of the rows in one place, and rows without a value
    rng = np.random.default_rng(5)
    at = np.concatenate([rng.normal(0, 1, (90, 2)), rng.normal(50, 3, (60, 2)), rng.integers(0, 5, (50, 2)) + 20.0, np.full((100, 2), 7.0)])
    rows = [(f"p{i:03}", float(x), float(y)) for i, (x, y) in enumerate(at)]
    df = spark.createDataFrame(rows + [("none", None, 1.0), ("nan", 1.0, float("nan"))], "id string, x double, y double").repartition(4)
    got = {r.id: r.nearest for r in nearest_others(df, "id", ["x", "y"], 6, block_rows=block_rows).collect()}
    want = {i: [o for _, o in sorted((round((x - a) ** 2 + (y - b) ** 2, 8), o) for o, a, b in rows if o != i)[:6]] for i, x, y in rows}
    assert got == want
    assert nearest_others(df.where("x is null"), "id", ["x", "y"], 6).count() == 0
