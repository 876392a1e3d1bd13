"""Reference SQL for the contract checks (DuckDB, tables as views)."""

CHECK_NOT_NULL = """
SELECT c AS column_name, (SELECT count(*) FROM usage_records) AS element_count, n AS unexpected_count,
       n = 0 AS success
FROM (SELECT 'record_id' AS c, count(*) FILTER (WHERE record_id IS NULL) AS n FROM usage_records
      UNION ALL SELECT 'workload_id', count(*) FILTER (WHERE workload_id IS NULL) FROM usage_records
      UNION ALL SELECT 'usage_date', count(*) FILTER (WHERE usage_date IS NULL) FROM usage_records
      UNION ALL SELECT 'business_unit', count(*) FILTER (WHERE business_unit IS NULL) FROM usage_records
      UNION ALL SELECT 'utilisation_pct', count(*) FILTER (WHERE utilisation_pct IS NULL OR isnan(utilisation_pct))
                FROM usage_records
      UNION ALL SELECT 'cost_gbp', count(*) FILTER (WHERE cost_gbp IS NULL OR isnan(cost_gbp)) FROM usage_records)
"""

CHECK_BUSINESS_KEY_UNIQUE = """
WITH s AS (SELECT count(*) AS n FROM station_readings WHERE station_id IS NOT NULL OR observation_date IS NOT NULL
           GROUP BY station_id, observation_date),
f AS (SELECT count(*) AS n FROM field_observations WHERE field_id IS NOT NULL OR observation_date IS NOT NULL
      GROUP BY field_id, observation_date),
h AS (SELECT count(*) AS n FROM heat_days WHERE area IS NOT NULL OR observation_date IS NOT NULL
      GROUP BY area, observation_date)
SELECT 'station_readings' AS table_name, (SELECT count(*) FROM station_readings) AS element_count,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS unexpected_count,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys, coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS success FROM s
UNION ALL
SELECT 'field_observations', (SELECT count(*) FROM field_observations), coalesce(sum(n) FILTER (WHERE n > 1), 0),
       count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 FROM f
UNION ALL
SELECT 'heat_days', (SELECT count(*) FROM heat_days), coalesce(sum(n) FILTER (WHERE n > 1), 0),
       count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 FROM h
"""

_UNITS = ("'Retail Lending', 'Payments', 'Wealth Desk', 'Group Finance', 'People Services', 'Risk Office', "
          "'Digital Channels', 'Card Services', 'Treasury Ops', 'UNALLOCATED'")

CHECK_DOMAIN = f"""
SELECT 'usage_records' AS table_name, 'environment' AS column_name, count(environment) AS element_count,
       count(*) FILTER (WHERE environment NOT IN ('prod', 'preprod', 'test', 'dev', 'dr')) AS unexpected_count,
       count(*) FILTER (WHERE environment NOT IN ('prod', 'preprod', 'test', 'dev', 'dr')) = 0 AS success
FROM usage_records
UNION ALL
SELECT 'usage_records', 'business_unit', count(business_unit),
       count(*) FILTER (WHERE business_unit NOT IN ({_UNITS})),
       count(*) FILTER (WHERE business_unit NOT IN ({_UNITS})) = 0 FROM usage_records
UNION ALL
SELECT 'heat_days', 'alert_level', count(alert_level),
       count(*) FILTER (WHERE alert_level NOT IN ('Green', 'Yellow', 'Amber', 'Red')),
       count(*) FILTER (WHERE alert_level NOT IN ('Green', 'Yellow', 'Amber', 'Red')) = 0 FROM heat_days
"""

CHECK_RANGE = """
WITH v AS (
  SELECT 'usage_records' AS t, 'utilisation_pct' AS c, CASE WHEN NOT isnan(utilisation_pct) THEN utilisation_pct END
         AS x, 0.0 AS lo, 100.0 AS hi FROM usage_records
  UNION ALL SELECT 'usage_records', 'cost_gbp', CASE WHEN NOT isnan(cost_gbp) THEN cost_gbp END, 0.0, NULL
            FROM usage_records
  UNION ALL SELECT 'field_observations', 'ndvi', CASE WHEN NOT isnan(ndvi) THEN ndvi END, -1.0, 1.0
            FROM field_observations
  UNION ALL SELECT 'area_profiles', 'income_score', CASE WHEN NOT isnan(income_score) THEN income_score END, 0.0, 1.0
            FROM area_profiles)
SELECT t AS table_name, c AS column_name, count(x) AS element_count,
       count(*) FILTER (WHERE x < lo OR x > hi) AS unexpected_count, min(x) AS min_value, max(x) AS max_value,
       count(*) FILTER (WHERE x < lo OR x > hi) = 0 AS success
FROM v GROUP BY t, c
"""

CHECK_PATTERN = """
SELECT 'usage_records' AS table_name, 'workload_id' AS column_name, count(workload_id) AS element_count,
       count(*) FILTER (WHERE NOT regexp_full_match(workload_id, 'WL-[0-9]{7}')) AS unexpected_count,
       count(*) FILTER (WHERE NOT regexp_full_match(workload_id, 'WL-[0-9]{7}')) = 0 AS success FROM usage_records
UNION ALL
SELECT 'station_readings', 'station_id', count(station_id),
       count(*) FILTER (WHERE NOT regexp_full_match(station_id, 'WS[0-9]{6}')),
       count(*) FILTER (WHERE NOT regexp_full_match(station_id, 'WS[0-9]{6}')) = 0 FROM station_readings
UNION ALL
SELECT 'declarations', 'declaration_id', count(declaration_id),
       count(*) FILTER (WHERE NOT regexp_full_match(declaration_id, 'DEC-[0-9]{10}')),
       count(*) FILTER (WHERE NOT regexp_full_match(declaration_id, 'DEC-[0-9]{10}')) = 0 FROM declarations
"""

CHECK_CONSTANT = """
WITH c AS (SELECT effective_from, count(*) AS n FROM rate_cards WHERE effective_from IS NOT NULL GROUP BY 1)
SELECT 'constant:rate_cards.effective_from' AS check_id, coalesce(sum(n), 0)::BIGINT AS element_count,
       (coalesce(sum(n), 0) - coalesce(max(n), 0))::BIGINT AS unexpected_count, count(*) AS distinct_values,
       count(*) = 1 AS success FROM c
"""

CHECK_FOREIGN_KEYS = """
WITH a AS (SELECT c.area_code AS k FROM crime_counts c
           WHERE c.area_code IS NULL OR c.area_code NOT IN (SELECT area_code FROM area_profiles
                                                           WHERE area_code IS NOT NULL)),
b AS (SELECT f.nearest_station_id AS k FROM field_observations f
      WHERE f.nearest_station_id IS NULL OR f.nearest_station_id NOT IN (SELECT station_id FROM station_readings
                                                                         WHERE station_id IS NOT NULL)),
c AS (SELECT u.platform AS k FROM usage_records u
      WHERE u.platform IS NULL OR u.platform NOT IN (SELECT platform FROM rate_cards WHERE platform IS NOT NULL))
SELECT 'crime_counts.area_code->area_profiles.area_code' AS relationship,
       (SELECT count(*) FROM crime_counts) AS element_count, (SELECT count(*) FROM a) AS unexpected_count,
       (SELECT count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM a) AS orphan_keys,
       (SELECT count(*) FROM a) = 0 AS success
UNION ALL
SELECT 'field_observations.nearest_station_id->station_readings.station_id', (SELECT count(*) FROM field_observations),
       (SELECT count(*) FROM b), (SELECT count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM b),
       (SELECT count(*) FROM b) = 0
UNION ALL
SELECT 'usage_records.platform->rate_cards.platform', (SELECT count(*) FROM usage_records),
       (SELECT count(*) FROM c), (SELECT count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM c),
       (SELECT count(*) FROM c) = 0
"""

CHECK_COMPUTED_COST = """
WITH p AS (SELECT u.cost_gbp AS v, u.vcpu_hours * r.cpu_rate_gbp + u.memory_gb_hours * r.memory_rate_gbp
                  + u.storage_gb * r.storage_rate_gbp_month / 30.0 AS e
           FROM usage_records u JOIN rate_cards r USING (platform))
SELECT 'computed:cost_gbp' AS check_id, count(*) AS element_count,
       count(*) FILTER (WHERE NOT coalesce(abs(v - e) <= 0.005 + 1e-12
                                OR abs(v - e) / CASE WHEN abs(e) <= 1e-12 THEN 1 ELSE abs(e) END <= 0.01, false))
         AS unexpected_count,
       count(*) FILTER (WHERE NOT coalesce(abs(v - e) <= 0.005 + 1e-12
                                OR abs(v - e) / CASE WHEN abs(e) <= 1e-12 THEN 1 ELSE abs(e) END <= 0.01, false)) = 0
         AS success
FROM p
"""

KEY_OVERLAP = """
WITH l1 AS (SELECT DISTINCT nearest_station_id AS k FROM field_observations WHERE nearest_station_id IS NOT NULL),
r1 AS (SELECT DISTINCT station_id AS k FROM station_readings WHERE station_id IS NOT NULL),
l2 AS (SELECT DISTINCT area_code AS k FROM crime_counts WHERE area_code IS NOT NULL),
r2 AS (SELECT DISTINCT area_code AS k FROM area_profiles WHERE area_code IS NOT NULL)
SELECT 'field_observations.nearest_station_id~station_readings.station_id' AS pair,
       (SELECT count(*) FROM l1) AS left_keys, (SELECT count(*) FROM r1) AS right_keys,
       (SELECT count(*) FROM l1 JOIN r1 USING (k)) AS both_keys,
       (SELECT count(*) FROM l1 ANTI JOIN r1 USING (k)) AS left_only,
       (SELECT count(*) FROM r1 ANTI JOIN l1 USING (k)) AS right_only
UNION ALL
SELECT 'crime_counts.area_code~area_profiles.area_code', (SELECT count(*) FROM l2), (SELECT count(*) FROM r2),
       (SELECT count(*) FROM l2 JOIN r2 USING (k)), (SELECT count(*) FROM l2 ANTI JOIN r2 USING (k)),
       (SELECT count(*) FROM r2 ANTI JOIN l2 USING (k))
"""

FAILING_ROWS_SAMPLE = f"""
WITH f AS (
  SELECT 'range:utilisation_pct' AS check_id, record_id, utilisation_pct::VARCHAR AS offending_value
  FROM usage_records WHERE utilisation_pct < 0 OR utilisation_pct > 100 OR isnan(utilisation_pct)
  UNION ALL SELECT 'not_null:cost_gbp', record_id, cost_gbp::VARCHAR FROM usage_records
            WHERE cost_gbp IS NULL OR isnan(cost_gbp)
  UNION ALL SELECT 'domain:business_unit', record_id, business_unit FROM usage_records
            WHERE business_unit NOT IN ({_UNITS}))
SELECT check_id, record_id, offending_value
FROM (SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY record_id) AS rn FROM f) WHERE rn <= 10
"""

DEFECT_UNALLOCATED_ROWS = """
SELECT 'defect_unallocated_rows' AS defect_id,
       (count(*) FILTER (WHERE business_unit = 'UNALLOCATED'))::DOUBLE / nullif(count(*), 0) AS observed,
       0.01 AS min_value, NULL::DOUBLE AS max_value,
       coalesce((count(*) FILTER (WHERE business_unit = 'UNALLOCATED'))::DOUBLE / nullif(count(*), 0) >= 0.01, false)
         AS success
FROM usage_records
"""
