"""Expected-defect checks and planted defects on small tables with hand-worked answers."""

import math

import pytest
from pyspark.sql import functions as F

from tabassure.operators import defects, synth
from tabassure.operators.aggregates import circularity_audit
from tabassure.operators.windows import lookup_first
from tabassure.session import cut_lineage


def test_longest_flat_run(spark):
    rows = [("a", i, v) for i, v in enumerate([1.0, 1.0, 1.0, 2.0])] + [("b", 0, 5.0), ("b", 1, 6.0)]
    df = spark.createDataFrame(rows, "s string, d int, v double")
    r = defects.longest_flat_run(df, "v", ["s"], ["d"], 3).first()
    assert (r.observed, r.stations_at_floor, r.stations) == (3.0, 1, 2)


def test_null_clustering(spark):
    rows = [("a", i, v) for i, v in enumerate([None, None, 1.0, None])]
    rows += [("b", i, v) for i, v in enumerate([1.0, None, None, None])]
    df = spark.createDataFrame(rows, "s string, d int, v double")
    assert defects.null_clustering(df, "v", ["s"], "d").first().observed == 3.0
    assert defects.null_clustering(df.where("v is not null"), "v", ["s"], "d").first().observed == 0.0


def test_missingness_bias(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.6), (3, None), (4, float("nan")), (9, None)], "d int, v double")
    warmth = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 4.0), (3, 90.0), (4, 6.0)], "day int, t double")
    r = defects.missingness_bias(df, "v", warmth, ["d"], ["day"], "t", ["t"]).first()
    assert r.observed == pytest.approx(15.0 - 5.0)


def test_circularity(spark):
    rows = [(1.0, 2.0, 4.0, 1.0), (2.0, 4.0, 3.0, 2.0), (3.0, 6.0, 2.0, 2.0), (4.0, 8.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "rate double, score double, part double, rest double")
    r = circularity_audit(df, "rate", "score", "part", F.col("rest")).first()
    assert [r.corr_index, r.corr_component, r.corr_index_without] == pytest.approx([1.0, -1.0, 0.0], abs=1e-12)


def test_offset_is_added_to_every_reading_of_the_chosen(spark):
    rows = [(f"s{i % 5}", i, float(i), None if i % 7 == 0 else 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "s string, id int, high double, low double")
    got = synth.inject_offset(df, ["high", "low"], "s", 2, 2.8, seed=4).collect()
    assert len({r.s for r in got if r.offset}) == 2 and len(got) == len(rows)
    assert {r.s for r in got if r.offset}.isdisjoint(r.s for r in got if not r.offset)
    for r in got:
        _, _, high, low = rows[r.id]
        moved = 2.8 if r.offset else 0.0
        assert r.high == pytest.approx(high + moved)
        assert r.low == (None if low is None else pytest.approx(low + moved))


def test_gaps_favour_colder_days(spark):
    rows = [(f, d, 0.5, 15 + 10 * math.sin(2 * math.pi * d / 365)) for f in ("a", "b") for d in range(1095)]
    df = spark.createDataFrame(rows, "f string, d int, v double, t double")
    out = synth.inject_biased_gaps(df, "v", "t", "f", "d", 0.2, seed=8)
    means = {(r.f, r.gap): r.t for r in out.groupBy("f", "gap").agg(F.avg("t").alias("t")).collect()}
    assert all(means[f, True] < means[f, False] - 3 for f in ("a", "b"))


def test_gaps_hold_no_whole_table_in_each_task(spark, monkeypatch):
    plans = []

    def noted(session, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(session, df)

    monkeypatch.setattr(synth, "cut_lineage", noted)
    # Spark knows that a range is small, so it would copy it to every task
    df = spark.range(60).selectExpr("'a' AS f", "id AS d", "0.5D AS v", "double(id % 9) AS t")
    looked = lookup_first(df, df.select("f", "d", F.col("t").alias("other")), ["f", "d"], ["f", "d"], ["other"], ["other"])
    assert synth.inject_biased_gaps(looked, "v", "other", "f", "d", 0.2, seed=8).count() == 60
    assert "SortMergeJoin" in plans[0] and "SortMergeJoin" in plans[-1]
