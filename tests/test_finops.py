import pytest

from tabassure.plans import finops, finops_sql
from tests.conftest import assert_matches_sql

CASES = [
    (finops.usage_grain_summary, finops_sql.USAGE_GRAIN_SUMMARY),
    (finops.unallocated_share, finops_sql.UNALLOCATED_SHARE),
    (finops.unit_economics, finops_sql.UNIT_ECONOMICS),
    (finops.idle_workloads, finops_sql.IDLE_WORKLOADS),
    (finops.chargeback_monthly, finops_sql.CHARGEBACK_MONTHLY),
    (finops.chargeback_month_over_month, finops_sql.CHARGEBACK_MONTH_OVER_MONTH),
    (finops.service_share_of_total, finops_sql.SERVICE_SHARE_OF_TOTAL),
    (finops.top_costly_workloads, finops_sql.TOP_COSTLY_WORKLOADS),
    (finops.carbon_by_workload, finops_sql.CARBON_BY_WORKLOAD),
    (finops.price_usage, finops_sql.PRICE_USAGE),
    (finops.mark_usage_duplicates, finops_sql.MARK_USAGE_DUPLICATES),
    (finops.usage_calendar_features, finops_sql.USAGE_CALENDAR_FEATURES),
    (finops.service_domain_diff, finops_sql.SERVICE_DOMAIN_DIFF),
    (finops.usage_late_arrivals, finops_sql.USAGE_LATE_ARRIVALS),
    (finops.mainframe_reduction_impact, finops_sql.MAINFRAME_REDUCTION_IMPACT),
    (finops.platform_month_end_peaks, finops_sql.PLATFORM_MONTH_END_PEAKS),
    (finops.allocate_unowned_spend, finops_sql.ALLOCATE_UNOWNED_SPEND),
    (finops.mainframe_migration_case, finops_sql.MAINFRAME_MIGRATION_CASE),
]

# Rounded outputs whose last digit may differ where the unrounded double lies
# within one ulp of a half.
TOLERANCE = {finops.carbon_by_workload: 1.01e-5, finops.price_usage: 1.01e-2}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql, abs_tol=TOLERANCE.get(job, 1e-6))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql, abs_tol=TOLERANCE.get(job, 1e-6))


def test_reconcile_chargeback_totals(spark, root):
    out = finops.reconcile_chargeback_totals(spark, root)
    rows = out.collect()
    assert all(r.success for r in rows)
    grand = [r for r in rows if r.business_unit is None and r.month is None]
    assert len(grand) == 1
