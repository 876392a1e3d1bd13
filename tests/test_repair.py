"""Repaired weather and farm summaries against SQL and hand-worked cases."""

import random
from datetime import date, timedelta

import pytest
from tests.conftest import assert_matches_sql
from pyspark.sql import functions as F

from tabassure.operators import ordering
from tabassure.plans import repair, repair_sql

DAY = date(2025, 1, 1)


@pytest.mark.parametrize("job", ["repair_station_readings", "farm_monthly_summary"])
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_jobs_match_sql(spark, request, job, tables):
    con = request.getfixturevalue("duck" if tables == "root" else "duck_odd")
    assert_matches_sql(getattr(repair, job)(spark, request.getfixturevalue(tables)), con, getattr(repair_sql, job.upper()))


def test_each_decision_on_hand_worked_readings(spark):
    rows = []
    for day in range(12):
        temps = {"a": 10.0 + day, "b": 10.5 + day, "c": 13.0 + day, "d": 11.0 if day < 10 else 11.0 + day}
        if day == 3:
            temps["a"] = 70.0
        if day == 4:
            temps["b"] = float("nan")
        rows += [(s, DAY + timedelta(day), "K", 1.0, 2.0, t, 0.0, 0.0, "suspect" if (s, day) == ("c", 5) else "ok") for s, t in temps.items()]
    rows.append(("a", DAY, "K", 1.0, 2.0, 99.0, 0.0, 0.0, "suspect"))  # a worse copy of the first day
    readings = spark.createDataFrame(rows, "station_id string, observation_date date, county string, latitude double, "
                                           "longitude double, temp_max_c double, temp_min_c double, rainfall_mm double, quality_flag string")
    got = {(r.station_id, (r.observation_date - DAY).days): r for r in repair.repaired_readings(readings).collect()}
    assert len(got) == 48
    decisions = {k: r.decision for k, r in got.items()}
    assert decisions.pop(("a", 3)) == decisions.pop(("b", 4)) == decisions.pop(("c", 5)) == "impossible"
    assert {s: {d for (x, _), d in decisions.items() if x == s} for s in "abcd"} == {"a": {"kept"}, "b": {"kept"}, "c": {"offset"}, "d": {"stuck", "kept"}}
    assert [got["d", day].decision for day in (9, 10)] == ["stuck", "kept"] and got["d", 0].repaired_temp_max_c is None
    assert got["c", 0].repaired_temp_max_c == pytest.approx(13.0 - got["c", 0].station_deviation) and got["c", 0].station_deviation > 1.5


def scanned(rng, n, share):
    rows = [("hot" if rng.random() < share else rng.choice(["a", "b", None]), i, rng.choice([None, 1, 1, 1, 2])) for i in range(n)]
    rng.shuffle(rows)
    return rows, sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))


@pytest.mark.parametrize("n, share", [(0, 0), (1, 0), (300, 0.3), (300, 0.97)])
def test_scans_equal_one_pass_in_order(spark, n, share):
    rows, in_order = scanned(random.Random(n), n, share)
    df = spark.createDataFrame(rows, "e string, t int, v int").repartition(3)
    runs = {r[:2]: r[3:] for r in map(tuple, ordering.number_runs(df, ["e"], ["t"], "v", "run", position="place").collect())}
    places = {r[:2]: r[3] for r in map(tuple, ordering.position_in_group(df, ["e"], ["t"], "place").collect())}
    near = {(r.e, r.t): (r.earlier and tuple(r.earlier), r.later and tuple(r.later)) for r in ordering.nearest_known(df, ["e"], "t", "v").collect()}
    before, place, row, numbers = None, 0, 0, []
    for e, t, v in in_order:
        same = before is not None and before[0] == e
        row = row + 1 if same else 1
        if same and v is not None and before[2] == v:
            place += 1
        else:
            place = 1
            numbers.append(runs[e, t][0])
        assert runs[e, t] == (numbers[-1], place) and places[e, t] == row
        own = [(x[1], x[2]) for x in in_order if x[0] == e and x[2] is not None]
        assert near[e, t] == (max([x for x in own if x[0] <= t], default=None), min([x for x in own if x[0] >= t], default=None))
        before = (e, t, v)
    assert numbers == sorted(set(numbers))


def test_a_scan_shuffles_whole_rows_once(spark, root):
    readings = spark.read.parquet(f"{root}/station_readings.parquet")
    numbered = ordering.number_runs(readings, ["station_id"], ["observation_date"], "temp_max_c")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    whole = [x for x in plan.split("Exchange hashpartitioning(")[1:] if "Aggregate" not in x.split("\n")[1]]
    assert len(whole) == 1 and "ExistingRDD" not in plan and "RDDScan" not in plan
    assert numbered.where(F.col("__run").isNull()).isEmpty()
