from datetime import date, datetime, timedelta

import pytest

from tabassure.plans import spend, spend_sql
from tests.conftest import assert_matches_sql

CASES = [(spend.explain_spend_change, spend_sql.EXPLAIN_SPEND_CHANGE, 1.01e-2),
         (spend.explain_cost_spikes, spend_sql.EXPLAIN_COST_SPIKES, 1e-6)]


@pytest.mark.parametrize("job,sql,tolerance", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, odd_root, duck_odd, job, sql, tolerance):
    assert_matches_sql(job(spark, root), duck, sql, abs_tol=tolerance)
    assert_matches_sql(job(spark, odd_root), duck_odd, sql, abs_tol=tolerance)


def usage_table(spark, folder, rows):
    """Made-up records (workload, day, hours, cost, unit) beside a rate of 1 pound per hour."""
    records = [(i, w, d, u, "vm", h, 0.0, 0.0, c, datetime(2025, 6, 1) + timedelta(seconds=i))
               for i, (w, d, h, c, u) in enumerate(rows)]
    spark.createDataFrame(records, "record_id long, workload_id string, usage_date date, business_unit string, platform string, "
                                   "vcpu_hours double, memory_gb_hours double, storage_gb double, cost_gbp double, "
                                   "loaded_at timestamp").write.parquet(f"{folder}/usage_records.parquet")
    spark.createDataFrame([("vm", 1.0, 0.0, 0.0)], "platform string, cpu_rate_gbp double, memory_rate_gbp double, "
                                                   "storage_rate_gbp_month double").write.parquet(f"{folder}/rate_cards.parquet")


def test_parts_of_a_spend_change(spark, tmp_path):
    jan, feb, apr = date(2025, 1, 5), date(2025, 2, 5), date(2025, 4, 5)
    usage_table(spark, tmp_path, [
        ("grows", jan, 10.0, 20.0, "Ops"), ("grows", feb, 15.0, 45.0, " ops\t"),  # 5 hours at 2 pounds; then dearer hours
        ("stops", jan, 1.0, 7.0, "OPS"), ("starts", feb, 1.0, 3.0, "ops"),
        ("unmetered", jan, float("nan"), 4.0, "ops"), ("unmetered", feb, 9.0, 5.0, "ops"),
        ("grows", apr, 1.0, 1.0, "ops"), ("free", feb, 1.0, float("nan"), "ops"), ("free", feb, 1.0, None, "new")])
    got = [tuple(r) for r in spend.explain_spend_change(spark, str(tmp_path)).collect()]
    assert got == [("ops", date(2025, 2, 1), 31.0, 3.0, -7.0, 10.0, 16.0, 53.0)]


def test_causes_of_cost_spikes(spark, tmp_path):
    start = date(2025, 1, 1)
    rows = [(w, start + timedelta(days=i), 10.0 + i / 100, 10.0, "ops")
            for w in ("resent", "usage", "price", "twice") for i in range(14)]
    rows += [("young", start + timedelta(days=i), 1.0, 1.0, "ops") for i in range(13)]
    spike = start + timedelta(days=20)
    rows += [("resent", spike, 11.0, 11.0, "ops")] * 3 + [("usage", spike, 30.0, 30.0, "ops"), ("price", spike, 10.0, 30.0, "ops"),
                                                          ("twice", spike, 30.0, 20.0, "ops"), ("young", spike, 90.0, 90.0, "ops")]
    usage_table(spark, tmp_path, rows)
    got = {tuple(r) for r in spend.explain_cost_spikes(spark, str(tmp_path)).collect()}
    assert got == {("resent", spike, 33.0, 10.0, 23.0, "resent"), ("usage", spike, 30.0, 10.0, 20.0, "usage"),
                   ("price", spike, 30.0, 10.0, 20.0, "price")}
