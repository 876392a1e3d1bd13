import pytest

from tabassure.plans import profiles, profiles_sql
from tests.conftest import assert_matches_sql


def test_profile_numeric_matches_sql(spark, root, duck):
    assert_matches_sql(profiles.profile_numeric(spark, root), duck, profiles_sql.PROFILE_NUMERIC)


def test_profile_numeric_odd(spark, odd_root, duck_odd):
    assert_matches_sql(profiles.profile_numeric(spark, odd_root), duck_odd, profiles_sql.PROFILE_NUMERIC)


def test_profile_categorical_matches_sql(spark, root, duck):
    out = profiles.profile_categorical(spark, root).where("column_name <> 'loaded_at'")
    assert_matches_sql(out, duck, profiles_sql.PROFILE_CATEGORICAL)


def test_profile_categorical_odd(spark, odd_root, duck_odd):
    out = profiles.profile_categorical(spark, odd_root).where("column_name <> 'loaded_at'")
    assert_matches_sql(out, duck_odd, profiles_sql.PROFILE_CATEGORICAL)


def test_profile_table(spark, root, duck):
    rows = {(r.table_name, r.column_name): r for r in profiles.profile_table(spark, root).collect()}
    n = duck.execute("SELECT count(DISTINCT workload_id), count(*) FILTER (WHERE cost_gbp IS NULL) "
                     "FROM usage_records").fetchone()
    w = rows[("usage_records", "workload_id")]
    assert w.distinct_count == n[0] and w.type_kind == "string"
    assert rows[("usage_records", "cost_gbp")].null_count == n[1]
    flag = rows[("messages", "is_flagged")]
    want = duck.execute("SELECT round(avg(is_flagged::INT), 6) FROM messages").fetchone()[0]
    assert flag.true_rate == pytest.approx(want)


def test_approximate_profiles_within_error(spark, root, duck):
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in profiles.approx_profile_distinct(spark, root).collect()}
    for (t, c), a in approx.items():
        exact = duck.execute(f"SELECT count(DISTINCT {c}) FROM {t}").fetchone()[0]
        assert abs(a - exact) <= max(0.05 * exact, 0 if exact <= 100 else 1), (t, c, a, exact)
    for r in profiles.approx_usage_quantiles(spark, root).collect():
        c = r.column_name
        n, lt, le = duck.execute(f"SELECT count({c}), count(*) FILTER (WHERE {c} < ?), "
                                 f"count(*) FILTER (WHERE {c} <= ?) FROM usage_records", [r.value, r.value]).fetchone()
        # the value's rank range must come within 1% of n of the exact rank
        assert lt <= r.q * n + 0.01 * n + 1 and le >= r.q * n - 0.01 * n - 1, (c, r.q)
