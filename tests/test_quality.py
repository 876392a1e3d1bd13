import pytest

from tabassure.plans import quality, quality_sql
from tests.conftest import assert_matches_sql

CASES = [
    (quality.check_not_null, quality_sql.CHECK_NOT_NULL),
    (quality.check_business_key_unique, quality_sql.CHECK_BUSINESS_KEY_UNIQUE),
    (quality.check_domain, quality_sql.CHECK_DOMAIN),
    (quality.check_range, quality_sql.CHECK_RANGE),
    (quality.check_pattern, quality_sql.CHECK_PATTERN),
    (quality.check_constant, quality_sql.CHECK_CONSTANT),
    (quality.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS),
    (quality.check_computed_cost, quality_sql.CHECK_COMPUTED_COST),
    (quality.key_overlap, quality_sql.KEY_OVERLAP),
    (quality.defect_unallocated_rows, quality_sql.DEFECT_UNALLOCATED_ROWS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql)


def test_failing_rows(spark, root, duck):
    got = sorted((r.check_id, r.record_id, r.offending_value) for r in quality.failing_rows_sample(spark, root).collect())
    want = sorted(duck.execute(quality_sql.FAILING_ROWS_SAMPLE).fetchall())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all((g[2] is None) == (w[2] is None) for g, w in zip(got, want))


def test_schema_checks(spark, root):
    row = quality.check_usage_columns(spark, root).collect()[0]
    assert row.success and row.element_count == 14
    types = {(r.table_name, r.column_name): r.success for r in quality.check_types(spark, root).collect()}
    assert types[("heat_days", "issued_at")] is False
    assert all(v for k, v in types.items() if k != ("heat_days", "issued_at"))
    rows = spark.read.parquet(f"{root}/messages.parquet").count()
    declared = {"usage_records": 10, "messages": rows, "station_readings": None}
    sizes = {r.table_name: r for r in quality.check_row_count(spark, root, declared).collect()}
    assert (sizes["usage_records"].low, sizes["usage_records"].high, sizes["usage_records"].success) == (8, 12, False)
    assert sizes["messages"].success and sizes["station_readings"].success and sizes["station_readings"].low is None


def test_quality_report_is_one_scan(spark, root):
    out = quality.usage_quality_report(spark, root)
    rows = {r.check_id: r for r in out.collect()}
    assert rows["overall"].success == all(r.success for k, r in rows.items() if k != "overall")
    assert rows["defect:unallocated_rows"].observed > 0
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2  # usage_records and rate_cards, each once


def test_pair_order_and_check_rules(spark):
    from tabassure.operators.checks import check_foreign_key, evaluate_rules, pair_order_rule
    df = spark.createDataFrame([(1, 2), (3, 1), (None, 1), (None, None)], "a int, b int")
    r = evaluate_rules(df, [pair_order_rule("a", "b")]).collect()[0]
    assert (r.element_count, r.unexpected_count) == (3, 2)
    child = spark.createDataFrame([(1,), (2,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    fk = check_foreign_key(child, parent, ["k"], ["k"], "c->p").collect()[0]
    assert (fk.unexpected_count, fk.orphan_keys) == (2, 2)


def test_check_unique_skips_all_null_keys_but_counts_their_rows(spark):
    from tabassure.operators.checks import check_unique
    rows = [("a", 1), ("a", 1), ("a", 1), ("b", None), ("b", None), (None, 2), (None, None), (None, None), ("c", 3)]
    df = spark.createDataFrame(rows, "k1 string, k2 int")
    r = check_unique(df, "t", ["k1", "k2"]).collect()[0]
    assert (r.element_count, r.unexpected_count, r.duplicate_keys, r.success) == (9, 5, 2, False)
    empty = check_unique(df.limit(0), "t", ["k1", "k2"]).collect()[0]
    assert (empty.element_count, empty.unexpected_count, empty.duplicate_keys, empty.success) == (0, 0, 0, True)


def test_foreign_key_with_two_columns_and_null_parts(spark):
    from tabassure.operators.checks import check_foreign_key
    child = [("a", 1)] * 4 + [("a", 2), ("b", 1), ("b", 1), (None, 1), ("a", None), (None, None), ("z", 9)]
    parent = [("a", 1), ("b", 1), ("b", 1), (None, 1)]
    c = spark.createDataFrame(child, "x string, y int").repartition(3)
    p = spark.createDataFrame(parent, "px string, py int")
    r = check_foreign_key(c, p, ["x", "y"], ["px", "py"], "c->p").collect()[0]
    parents = {k for k in parent if None not in k}
    orphans = [k for k in child if None in k or k not in parents]
    null_keys = {k for k in orphans if None in k}
    assert r.element_count == len(child)
    assert r.unexpected_count == len(orphans)
    assert r.orphan_keys == len({k for k in orphans if None not in k}) + (1 if null_keys else 0)
    assert r.success is False
