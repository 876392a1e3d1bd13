import pytest

from tabassure.plans import cohort, cohort_sql
from tests.conftest import assert_matches_sql

CASES = [
    (cohort.cohort_risk_bands, cohort_sql.COHORT_RISK_BANDS),
    (cohort.cohort_band_calibration, cohort_sql.COHORT_BAND_CALIBRATION),
    (cohort.cohort_reliability_table, cohort_sql.COHORT_RELIABILITY_TABLE),
    (cohort.cohort_risk_auc, cohort_sql.COHORT_RISK_AUC),
    (cohort.check_group_order, cohort_sql.CHECK_GROUP_ORDER),
    (cohort.k_anonymity_cohort, cohort_sql.K_ANONYMITY_COHORT),
    (cohort.l_diversity_cohort, cohort_sql.L_DIVERSITY_COHORT),
    (cohort.assign_balanced_cells, cohort_sql.ASSIGN_BALANCED_CELLS),
    (cohort.heat_visit_list, cohort_sql.HEAT_VISIT_LIST),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql)


def test_auc_example(spark):
    from tabassure.operators.evaluate import rank_auc
    df = spark.createDataFrame([(0.1, False), (0.4, False), (0.4, True), (0.8, True)], "s double, y boolean")
    assert rank_auc(df, "s", "y").collect()[0].auc == pytest.approx(0.875)


def test_reliability_bins(spark):
    from pyspark.sql import functions as F

    from tabassure.operators.evaluate import reliability_bin
    df = spark.createDataFrame([(0.0,), (0.3,), (0.5,), (1.0,)], "s double")
    assert [r.b for r in df.select(reliability_bin(F.col("s")).alias("b")).collect()] == [1, 3, 5, 10]


def test_isotonic_example(spark):
    from tabassure.operators.evaluate import isotonic_calibrate
    train = spark.createDataFrame([("a", 0.1, 0), ("b", 0.2, 1), ("c", 0.3, 0), ("d", 0.4, 1)],
                                  "k string, s double, y int")
    test = spark.createDataFrame([("p", -1.0), ("q", 0.15), ("r", 0.25), ("t", 9.0)], "k string, s double")
    got = {r.k: r.calibrated for r in isotonic_calibrate(train, test, "s", "y", "k").collect()}
    assert got == pytest.approx({"p": 0.0, "q": 0.25, "r": 0.5, "t": 1.0})


def test_k_anonymity_small(spark):
    from tabassure.operators.privacy import anonymise, k_anonymity
    rows = [("w1", "d1"), ("w1", "d1"), ("w2", "d1"), ("w3", "d2"), (None, "d3"), (None, "d3")]
    df = spark.createDataFrame(rows, "ward string, district string")
    r = k_anonymity(df, ["ward"], 2).collect()[0]
    assert (r.k_achieved, r.classes, r.classes_below_k, r.rows_at_risk) == (1, 4, 2, 2)
    kept, rep = anonymise(df, ["ward"], 2, {"ward": ({"w1": "d1", "w2": "d1", "w3": "d2"}, None)})
    rep = rep.collect()[0]
    assert rep.cells_generalised == 4 and rep.rows_suppressed == 1 and rep.warning and rep.k_achieved == 2


def test_anonymise_writes_only_when_passing(spark, root, tmp_path):
    out = str(tmp_path / "anon")
    rep = cohort.anonymise_cohort_to(spark, root, out).collect()[0]
    import os
    assert os.path.exists(out) == bool(rep.passes)
    with pytest.raises(ValueError):
        cohort.anonymise_cohort_to(spark, root, "")


def test_calibration_defect_and_split(spark, root):
    row = cohort.defect_risk_calibration(spark, root).collect()[0]
    assert row.observed is not None and row.auc is not None
    cal = cohort.cohort_isotonic_calibration(spark, root)
    values = [r.calibrated for r in cal.collect() if r.calibrated is not None]
    assert all(0.0 <= v <= 1.0 for v in values)
    pairs = sorted((r.predicted_risk, r.calibrated) for r in cal.collect() if r.calibrated is not None)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))
