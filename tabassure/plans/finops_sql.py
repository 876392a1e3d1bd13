"""Reference SQL for the cost jobs, written for DuckDB over the same tables
(each registered as a view under its own name).  The tests run these next to
the Spark jobs and compare the results."""

USAGE_GRAIN_SUMMARY = """
SELECT count(*) AS rows,
       count(DISTINCT workload_id) AS entities,
       count(DISTINCT usage_date) AS periods,
       count(DISTINCT workload_id) * count(DISTINCT usage_date) AS expected_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT workload_id, usage_date FROM usage_records)) AS excess_rows,
       min(usage_date) AS first_date, max(usage_date) AS last_date,
       round(sum(cost_gbp::DECIMAL(38,10)), 2)::DOUBLE AS total_cost_gbp
FROM usage_records
"""

UNALLOCATED_SHARE = """
WITH t AS (
  SELECT count(DISTINCT CASE WHEN business_unit = 'UNALLOCATED' THEN workload_id END) AS uw,
         count(DISTINCT workload_id) AS aw,
         coalesce(sum(CASE WHEN business_unit = 'UNALLOCATED' THEN cost_gbp::DECIMAL(38,10) END), 0) AS uc,
         coalesce(sum(cost_gbp::DECIMAL(38,10)), 0) AS tc
  FROM usage_records)
SELECT uw AS unallocated_workloads, aw AS all_workloads,
       CASE WHEN aw = 0 THEN NULL ELSE uw::DOUBLE / aw END AS workload_share,
       round(uc, 2)::DOUBLE AS unallocated_cost, round(tc, 2)::DOUBLE AS total_cost,
       CASE WHEN tc = 0 THEN NULL ELSE uc::DOUBLE / tc::DOUBLE END AS cost_share
FROM t
"""

UNIT_ECONOMICS = """
WITH p AS (
  SELECT platform, sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS cost_gbp, sum(vcpu_hours) AS vcpu_hours,
         avg(utilisation_pct) AS mean_utilisation_pct
  FROM usage_records GROUP BY platform),
tot AS (SELECT sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS total FROM usage_records)
SELECT platform, cost_gbp, vcpu_hours,
       CASE WHEN vcpu_hours = 0 THEN NULL ELSE cost_gbp / vcpu_hours END AS cost_per_vcpu_hour,
       mean_utilisation_pct,
       CASE WHEN total = 0 THEN NULL ELSE 100.0 * cost_gbp / total END AS share_of_spend_pct
FROM p, tot
"""

IDLE_WORKLOADS = """
WITH w AS (
  SELECT workload_id, avg(utilisation_pct) AS mean_utilisation_pct,
         sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS cost_gbp
  FROM usage_records GROUP BY workload_id),
tot AS (SELECT sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS total FROM usage_records),
r AS (SELECT row_number() OVER (ORDER BY cost_gbp DESC NULLS LAST, workload_id) AS rank, *
      FROM w WHERE mean_utilisation_pct < 5)
SELECT rank, workload_id, mean_utilisation_pct, cost_gbp, 100.0 * cost_gbp / total AS share_of_total_pct
FROM r, tot WHERE rank <= 20
"""

CHARGEBACK_MONTHLY = """
WITH g AS (
  SELECT business_unit, date_trunc('month', usage_date)::DATE AS month, service,
         count(DISTINCT workload_id) AS workload_count, sum(cost_gbp::DECIMAL(38,10)) AS cost
  FROM usage_records WHERE cost_gbp IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT g.*, sum(cost) OVER (PARTITION BY business_unit, month) AS unit_total,
         (SELECT p.cost FROM g p WHERE p.business_unit = g.business_unit AND p.service = g.service
            AND p.month = (g.month - INTERVAL 1 MONTH)::DATE) AS prior
  FROM g)
SELECT business_unit, month, service, workload_count,
       round(cost, 2)::DOUBLE AS allocated_cost_gbp,
       round(CASE WHEN unit_total = 0 THEN 0 ELSE 100.0 * cost::DOUBLE / unit_total::DOUBLE END, 2)
         AS share_of_bu_pct,
       round(CASE WHEN prior > 0 THEN 100.0 * (cost::DOUBLE - prior::DOUBLE) / prior::DOUBLE END, 2)
         AS variance_vs_prior_month_pct
FROM s
"""

CHARGEBACK_MONTH_OVER_MONTH = """
WITH g AS (
  SELECT business_unit, date_trunc('month', usage_date)::DATE AS month, sum(cost_gbp::DECIMAL(38,10)) AS cost
  FROM usage_records WHERE cost_gbp IS NOT NULL GROUP BY ALL)
SELECT g.business_unit, g.month, round(g.cost, 2)::DOUBLE AS cost_gbp,
       round(CASE WHEN p.cost > 0 THEN 100.0 * (g.cost::DOUBLE - p.cost::DOUBLE) / p.cost::DOUBLE END, 2)
         AS change_pct
FROM g LEFT JOIN g p ON p.business_unit = g.business_unit AND p.month = (g.month - INTERVAL 1 MONTH)::DATE
"""

SERVICE_SHARE_OF_TOTAL = """
WITH s AS (SELECT service, sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS cost_gbp FROM usage_records GROUP BY service),
tot AS (SELECT sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS total FROM usage_records),
r AS (SELECT row_number() OVER (ORDER BY cost_gbp DESC NULLS LAST, service) AS rank, * FROM s)
SELECT rank, service, cost_gbp, 100.0 * cost_gbp / total AS pct_of_total FROM r, tot WHERE rank <= 15
"""

TOP_COSTLY_WORKLOADS = """
WITH s AS (SELECT workload_id, sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS cost_gbp
           FROM usage_records GROUP BY workload_id),
r AS (SELECT row_number() OVER (ORDER BY cost_gbp DESC NULLS LAST, workload_id) AS rank, * FROM s)
SELECT rank, workload_id, cost_gbp FROM r WHERE rank <= 25
"""

CARBON_BY_WORKLOAD = """
SELECT u.record_id, u.workload_id, u.usage_date, u.business_unit, u.platform,
       round(u.vcpu_hours * r.kwh_per_vcpu_hour, 4) AS energy_kwh,
       i.gco2_per_kwh AS grid_intensity_gco2_per_kwh,
       round(round(u.vcpu_hours * r.kwh_per_vcpu_hour, 4) * i.gco2_per_kwh / 1000.0, 5) AS carbon_kg
FROM usage_records u JOIN rate_cards r USING (platform) JOIN daily_intensity i ON i.intensity_date = u.usage_date
"""

PRICE_USAGE = """
SELECT u.record_id, u.platform,
       round(u.vcpu_hours * r.cpu_rate_gbp + u.memory_gb_hours * r.memory_rate_gbp
             + u.storage_gb * r.storage_rate_gbp_month / 30.0, 2) AS priced_gbp,
       u.cost_gbp,
       u.cost_gbp - round(u.vcpu_hours * r.cpu_rate_gbp + u.memory_gb_hours * r.memory_rate_gbp
             + u.storage_gb * r.storage_rate_gbp_month / 30.0, 2) AS difference_gbp
FROM usage_records u JOIN rate_cards r USING (platform)
"""

MARK_USAGE_DUPLICATES = """
SELECT record_id,
       count(*) OVER (PARTITION BY workload_id, usage_date, vcpu_hours, memory_gb_hours, storage_gb) > 1 AS is_member,
       row_number() OVER (PARTITION BY workload_id, usage_date, vcpu_hours, memory_gb_hours, storage_gb
                          ORDER BY loaded_at, record_id) > 1 AS is_excess
FROM usage_records
"""

USAGE_CALENDAR_FEATURES = """
SELECT usage_date, date_trunc('month', usage_date)::DATE AS month_start,
       (isodow(usage_date) - 1)::INTEGER AS weekday,
       isodow(usage_date) >= 6 AS is_weekend,
       usage_date = last_day(usage_date) AS is_month_end,
       usage_date = last_day(usage_date) AND month(usage_date) IN (3, 6, 9, 12) AS is_quarter_end,
       dayofyear(usage_date)::INTEGER AS day_of_year,
       month(usage_date) BETWEEN 6 AND 9 AS in_season,
       strftime(usage_date, '%Y-%m-%d') AS iso_date
FROM (SELECT DISTINCT usage_date FROM usage_records WHERE usage_date IS NOT NULL)
"""

SERVICE_DOMAIN_DIFF = """
WITH b AS (SELECT DISTINCT service FROM usage_records WHERE year(usage_date) = 2024 AND service IS NOT NULL),
a AS (SELECT DISTINCT service FROM usage_records WHERE year(usage_date) = 2025 AND service IS NOT NULL)
SELECT coalesce(b.service, a.service) AS service,
       CASE WHEN a.service IS NULL THEN 'vanished' WHEN b.service IS NULL THEN 'appeared' ELSE 'shared' END AS status
FROM b FULL JOIN a ON a.service = b.service
"""

USAGE_LATE_ARRIVALS = """
WITH b AS (
  SELECT business_unit, cost_gbp, loaded_at::DATE > last_day(usage_date) AS late_close,
         CASE WHEN date_diff('day', usage_date, loaded_at::DATE) < 0 THEN 'early'
              WHEN date_diff('day', usage_date, loaded_at::DATE) = 0 THEN 'same_day'
              WHEN date_diff('day', usage_date, loaded_at::DATE) <= 7 THEN '1-7'
              WHEN date_diff('day', usage_date, loaded_at::DATE) <= 30 THEN '8-30'
              WHEN date_diff('day', usage_date, loaded_at::DATE) <= 120 THEN '31-120'
              ELSE 'over_120' END AS lateness_band
  FROM usage_records),
g AS (SELECT business_unit, lateness_band, count(*) AS records, sum(cost_gbp::DECIMAL(38,10)) AS cost,
             count(*) FILTER (WHERE late_close) AS after_month_close FROM b GROUP BY ALL)
SELECT business_unit, lateness_band, records, round(cost, 2)::DOUBLE AS cost_gbp,
       round(100.0 * cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY business_unit), 0)::DOUBLE, 2)
         AS share_of_unit_cost_pct,
       after_month_close
FROM g
"""

MAINFRAME_REDUCTION_IMPACT = """
WITH p AS (
  SELECT business_unit, coalesce(sum(cost_gbp::DECIMAL(38,10)), 0) AS t,
         coalesce(sum(CASE WHEN starts_with(platform, 'mainframe') THEN cost_gbp::DECIMAL(38,10) END), 0) AS s
  FROM usage_records GROUP BY business_unit)
SELECT business_unit, round(t, 2)::DOUBLE AS total_cost_gbp, round(s, 2)::DOUBLE AS mainframe_cost_gbp,
       round(CASE WHEN t <> 0 THEN 100.0 * s::DOUBLE / t::DOUBLE END, 2) AS mainframe_share_pct,
       round(s * 0.10, 2)::DOUBLE AS saving_gbp,
       round(CASE WHEN t <> 0 THEN 10.0 * s::DOUBLE / t::DOUBLE END, 2) AS saving_pct_of_unit_cost,
       s > 0 AS affected
FROM p
"""

PLATFORM_MONTH_END_PEAKS = """
WITH d AS (
  SELECT platform, usage_date, sum(cost_gbp::DECIMAL(38,10))::DOUBLE AS c
  FROM usage_records WHERE usage_date IS NOT NULL AND cost_gbp IS NOT NULL GROUP BY platform, usage_date),
f AS (SELECT *, (last_day(usage_date) - usage_date) < 3 AS me FROM d),
g AS (SELECT platform, count(*) FILTER (WHERE me) AS month_end_days, count(*) FILTER (WHERE NOT me) AS other_days,
             avg(c) FILTER (WHERE me) AS m, avg(c) FILTER (WHERE NOT me) AS o FROM f GROUP BY platform)
SELECT platform, month_end_days, other_days, round(m, 2) AS mean_daily_cost_month_end,
       round(o, 2) AS mean_daily_cost_other, round(CASE WHEN o <> 0 THEN m / o END, 4) AS peak_ratio,
       round((m - o) * month_end_days, 2) AS month_end_excess_gbp
FROM g
"""

ALLOCATE_UNOWNED_SPEND = r"""
WITH own AS (
  SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, service,
         lower(regexp_replace(business_unit, '^\s+|\s+$', '', 'g')) AS business_unit,
         CAST(round(sum(CAST(round(cost_gbp * 1e6) AS HUGEINT)) / 1e4) AS HUGEINT) AS own
  FROM usage_records WHERE cost_gbp IS NOT NULL AND NOT isnan(cost_gbp) GROUP BY ALL),
takers AS (
  SELECT o.*, u.own AS pool, sum(o.own) OVER s AS weights
  FROM own o JOIN own u ON o.month = u.month AND o.service = u.service
   AND u.business_unit = 'unallocated' AND u.own > 0
  WHERE o.business_unit <> 'unallocated' AND o.own > 0
  WINDOW s AS (PARTITION BY o.month, o.service)),
shares AS (
  SELECT *, pool * own // CAST(weights AS HUGEINT) AS share, pool * own % CAST(weights AS HUGEINT) AS remainder
  FROM takers),
given AS (
  SELECT month, service, business_unit, pool,
         share + CASE WHEN row_number() OVER (PARTITION BY month, service ORDER BY remainder DESC, business_unit)
                           <= pool - sum(share) OVER (PARTITION BY month, service) THEN 1 ELSE 0 END AS received
  FROM shares),
moved AS (
  SELECT month, service, business_unit, received FROM given
  UNION ALL SELECT month, service, 'unallocated', -max(pool) FROM given GROUP BY month, service)
SELECT month, service, business_unit, own / 100 AS own_cost_gbp, coalesce(received, 0) / 100 AS received_gbp,
       (own + coalesce(received, 0)) / 100 AS total_cost_gbp
FROM own LEFT JOIN moved USING (month, service, business_unit)
"""

MAINFRAME_MIGRATION_CASE = """
WITH used AS (
  SELECT *, vcpu_hours * utilisation_pct / 100 AS busy FROM usage_records
  WHERE utilisation_pct BETWEEN 0 AND 100 AND NOT isnan(vcpu_hours) AND NOT isnan(memory_gb_hours)
    AND NOT isnan(storage_gb) AND NOT isnan(cost_gbp)),
reached AS (SELECT platform, sum(busy) / nullif(sum(vcpu_hours), 0) AS utilisation FROM used GROUP BY platform),
workloads AS (
  SELECT workload_id, sum(cost_gbp) AS cost, sum(busy) AS busy, sum(memory_gb_hours) AS memory,
         sum(storage_gb) AS storage
  FROM used WHERE platform = 'mainframe_z' GROUP BY workload_id),
options AS (
  SELECT workload_id, r.platform AS target_platform, cost AS current_cost_gbp,
         busy / nullif(utilisation, 0) AS target_vcpu_hours,
         busy / nullif(utilisation, 0) * cpu_rate_gbp + memory * memory_rate_gbp
           + storage * storage_rate_gbp_month / 30 AS projected_cost_gbp
  FROM workloads, rate_cards r LEFT JOIN reached USING (platform) WHERE r.platform <> 'mainframe_z')
SELECT *, current_cost_gbp - projected_cost_gbp AS saving_gbp,
       coalesce(current_cost_gbp > projected_cost_gbp AND row_number() OVER (
         PARTITION BY workload_id ORDER BY projected_cost_gbp NULLS LAST, target_platform) = 1, false) AS best_option
FROM options
"""
