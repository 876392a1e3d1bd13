"""Reference SQL (DuckDB) for the jobs in :mod:`tabassure.plans.spend`."""

EXPLAIN_SPEND_CHANGE = r"""
WITH monthly AS (
  SELECT lower(regexp_replace(business_unit, '^\s+|\s+$', '', 'g')) AS business_unit, workload_id,
         date_trunc('month', usage_date)::DATE AS month, sum(cost_gbp::DECIMAL(18, 6)) AS cost,
         sum(CASE WHEN isnan(vcpu_hours) THEN 0 ELSE vcpu_hours END) AS hours
  FROM usage_records WHERE cost_gbp IS NOT NULL AND NOT isnan(cost_gbp) GROUP BY ALL),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly),
totals AS (
  SELECT business_unit, month, coalesce(round(sum(b.cost), 2), 0)::DOUBLE AS previous_cost_gbp,
         coalesce(round(sum(n.cost) FILTER (b.cost IS NULL), 2), 0)::DOUBLE AS started_gbp,
         -coalesce(round(sum(b.cost) FILTER (n.cost IS NULL), 2), 0)::DOUBLE AS stopped_gbp,
         coalesce(round(sum(CASE WHEN b.hours > 0 THEN (n.hours - b.hours) * b.cost::DOUBLE / b.hours END), 2), 0) AS usage_gbp,
         coalesce(round(sum(n.cost), 2), 0)::DOUBLE AS cost_gbp
  FROM monthly n FULL JOIN earlier b USING (business_unit, workload_id, month) GROUP BY ALL
  HAVING count(n.cost) > 0 AND count(b.cost) > 0)
SELECT *, round(cost_gbp - previous_cost_gbp - started_gbp - stopped_gbp - usage_gbp, 2) AS rate_gbp FROM totals
"""

EXPLAIN_COST_SPIKES = """
WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY workload_id, usage_date, vcpu_hours, memory_gb_hours, storage_gb
                               ORDER BY loaded_at, record_id) > 1 AS is_excess
  FROM usage_records),
priced AS (
  SELECT workload_id, usage_date, cost_gbp::DECIMAL(18, 6) AS cost, is_excess,
         coalesce(round(vcpu_hours * cpu_rate_gbp + memory_gb_hours * memory_rate_gbp
                        + storage_gb * storage_rate_gbp_month / 30.0, 2), 0)::DECIMAL(18, 2) AS priced
  FROM marked LEFT JOIN rate_cards USING (platform) WHERE cost_gbp IS NOT NULL AND NOT isnan(cost_gbp)),
days AS (
  SELECT workload_id, usage_date, round(sum(cost), 2) AS cost,
         coalesce(round(sum(cost) FILTER (NOT is_excess), 2), 0) AS cost_once,
         coalesce(sum(priced) FILTER (NOT is_excess), 0) AS priced
  FROM priced GROUP BY ALL),
compared AS (
  SELECT *, median((cost * 100)::BIGINT) OVER earlier / 100 AS usual, count(*) OVER earlier AS n FROM days
  WINDOW earlier AS (PARTITION BY workload_id ORDER BY usage_date
                     RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT workload_id, usage_date, cost::DOUBLE AS cost_gbp, usual AS usual_cost_gbp, cost::DOUBLE - usual AS excess_gbp,
       CASE WHEN cost_once * 100 <= round(usual * 200) THEN 'resent'
            WHEN priced * 100 > round(usual * 200) THEN 'usage' ELSE 'price' END AS cause
FROM compared WHERE n >= 14 AND cost * 100 > round(usual * 200)
"""
