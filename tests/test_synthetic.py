from pyspark.sql import Window
from pyspark.sql import functions as F

from tabassure.operators import synth
from tabassure.plans import synthetic


def test_panel_shape_and_determinism(spark, root):
    a = synthetic.synthesize_usage_panel(spark, root)
    n_work = spark.read.parquet(f"{root}/usage_records.parquet").select("workload_id").distinct().count()
    assert a.count() == n_work * synthetic.PANEL_DAYS
    b = synthetic.synthesize_usage_panel(spark, root).repartition(5)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("utilisation_pct"), F.max("utilisation_pct"), F.min("incidents")).collect()[0]
    assert stats[0] >= 0 and stats[1] <= 100 and stats[2] >= 0


def test_duplicates_law(spark, root):
    base = spark.read.parquet(f"{root}/station_readings.parquet")
    n = base.count()
    out = synthetic.inject_duplicates(spark, root)
    assert out.count() == n + int(n * 0.015)
    cols = ["station_id", "observation_date", "temp_max_c", "quality_flag"]
    assert base.select(*cols).exceptAll(out).count() == 0


def test_outliers_law(spark, root):
    out = synthetic.inject_outliers(spark, root)
    hit = out.where("injected")
    assert hit.count() == 100
    assert hit.where("temp_max_c between 60 and 90 and quality_flag = 'suspect'").count() == 100


def test_stuck_runs_law(spark, root):
    from tabassure.operators.windows import flat_runs
    out = synthetic.inject_stuck_runs(spark, root)
    chosen = [r.station_id for r in out.where("stuck").select("station_id").distinct().collect()]
    assert len(chosen) == 4
    runs = flat_runs(out.where(F.col("station_id").isin(chosen)), "temp_max_c", ["station_id"], ["observation_date"])
    assert all(r.longest_run >= 21 for r in runs.collect())


def test_offset_law(spark, root):
    base = spark.read.parquet(f"{root}/station_readings.parquet")
    out = synthetic.inject_offset(spark, root)
    assert out.count() == base.count()
    assert out.where("offset").select("station_id").distinct().count() == 3


def test_biased_gaps_law(spark, root):
    out = synthetic.inject_biased_gaps(spark, root)
    per = out.groupBy("field_id").agg(F.avg(F.col("ndvi").isNull().cast("double")).alias("share"),
                                      F.count(F.lit(1)).alias("n"), F.max(F.col("gap").cast("int")).alias("added"))
    for r in per.collect():
        assert r.share >= 0.2
        # a field already past the target keeps its own gaps and gets none added
        if r.added:
            assert r.share < 0.2 + 13.0 / r.n + 1e-9
    w = Window.partitionBy("field_id").orderBy("observation_date")
    marked = out.withColumn("prev", F.lag("ndvi").over(w)).withColumn("nxt", F.lead("ndvi").over(w))
    lonely = marked.where("gap and prev is not null and nxt is not null")
    assert lonely.count() == 0


def test_picked_rows_are_the_lowest_by_hash_and_not_sorted(spark):
    df = spark.range(5000).withColumn("x", F.col("id") % 7)
    for n, size in ((0.1, 500), (1, 1), (123, 123), (9999, 5000)):
        picked = synth.pick_rows(df, 5, "s", n)
        assert picked.count() == 5000 and picked.where("picked").count() == size
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in plan and synth.pick_rows(df.where("id < 0"), 5, "s", 3).isEmpty()
    same = spark.range(40).select(F.lit(1).alias("x"))
    assert synth.pick_rows(same, 5, "s", 7).where("picked").count() == 7
