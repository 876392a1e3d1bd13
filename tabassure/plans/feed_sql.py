"""Reference SQL for the feed jobs (DuckDB, tables as views)."""

_ROWS = """
f AS (SELECT fetch_id, fetched_at, payload FROM intensity_feed
      WHERE http_status = 200 AND json_valid(payload) AND json_type(payload, '$.data') = 'ARRAY'),
e AS (SELECT fetch_id, fetched_at, unnest(json_extract(payload, '$.data[*]')) AS el FROM f),
rows AS (
  SELECT fetch_id, fetched_at,
         try_strptime(json_extract_string(el, '$.from'), '%Y-%m-%dT%H:%MZ') AS period_start,
         try_strptime(json_extract_string(el, '$.to'), '%Y-%m-%dT%H:%MZ') AS period_end,
         CASE WHEN json_type(el, '$.intensity.forecast') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(el, '$.intensity.forecast')::BIGINT END AS forecast,
         CASE WHEN json_type(el, '$.intensity.actual') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(el, '$.intensity.actual')::BIGINT END AS actual,
         CASE WHEN json_type(el, '$.intensity.index') = 'VARCHAR'
              THEN json_extract_string(el, '$.intensity.index') END AS intensity_index
  FROM e)
"""

FLATTEN_INTENSITY_FEED = "WITH " + _ROWS + "SELECT * FROM rows"

FEED_PERIOD_COMPLETENESS = "WITH " + _ROWS + """
SELECT floor(epoch(max(period_end)) - epoch(min(period_start))) // 1800 AS expected_periods,
       count(*) AS returned_rows, count(DISTINCT period_start) AS distinct_periods,
       floor(epoch(max(period_end)) - epoch(min(period_start))) // 1800 - count(DISTINCT period_start) AS missing,
       count(*) FILTER (WHERE forecast IS NULL) AS null_forecast,
       count(*) FILTER (WHERE actual IS NULL) AS null_actual,
       count(*) FILTER (WHERE intensity_index IS NULL) AS null_index
FROM rows
"""

FEED_FORECAST_ERROR = "WITH " + _ROWS + """
SELECT count(*) AS rows, avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae,
       min(actual) AS min_actual, max(actual) AS max_actual
FROM rows WHERE forecast IS NOT NULL AND actual IS NOT NULL
"""

FEED_HOURLY_PROFILE = "WITH " + _ROWS + """,
h AS (SELECT hour(period_start)::INTEGER AS hour, count(*) AS rows, avg(actual) AS mean_actual
      FROM rows WHERE actual IS NOT NULL GROUP BY 1)
SELECT hour, rows, mean_actual,
       hour = (SELECT hour FROM h ORDER BY mean_actual, hour LIMIT 1) AS is_lowest,
       hour = (SELECT hour FROM h ORDER BY mean_actual DESC, hour LIMIT 1) AS is_highest
FROM h
"""

MONITOR_INTENSITY_FEED = "WITH " + _ROWS + """,
w AS (SELECT period_start, arg_max({'f': forecast, 'a': actual}, (fetched_at, fetch_id)) AS v
      FROM rows WHERE period_start IS NOT NULL GROUP BY period_start),
l AS (SELECT period_start, v.f AS forecast, v.a AS actual FROM w)
SELECT period_start::DATE AS day, 48 AS expected_periods, count(DISTINCT period_start) AS observed_periods,
       48 - count(DISTINCT period_start) AS missing_periods,
       count(*) FILTER (WHERE actual IS NULL) AS unsettled_periods,
       count(*) FILTER (WHERE actual IS NOT NULL) AS settled_periods,
       avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae
FROM l GROUP BY 1
"""

FEED_SETTLEMENT_LAG = "WITH " + _ROWS + """
SELECT period_start, min(period_end) AS period_end, count(*) AS fetches,
       count(*) FILTER (WHERE actual IS NOT NULL) AS fetches_with_actual,
       min(fetched_at) AS first_fetched_at,
       min(fetched_at) FILTER (WHERE actual IS NOT NULL) AS first_actual_at,
       min(fetched_at) FILTER (WHERE actual IS NOT NULL) IS NOT NULL AS settled,
       (epoch(min(fetched_at) FILTER (WHERE actual IS NOT NULL)) - epoch(min(period_end))) / 3600.0
         AS settlement_lag_hours
FROM rows WHERE period_start IS NOT NULL GROUP BY period_start
"""

BATCH_SHIFT_SAVINGS = "WITH " + _ROWS + """,
half_hours AS (
  SELECT period_start, arg_max(actual, {a: fetched_at, b: fetch_id, c: actual}) AS intensity
  FROM rows WHERE actual IS NOT NULL GROUP BY 1),
ahead AS (
  SELECT *, period_start::DATE AS day, count(*) OVER w AS known, avg(intensity) OVER w AS mean
  FROM half_hours
  WINDOW w AS (PARTITION BY period_start::DATE ORDER BY period_start
               RANGE BETWEEN CURRENT ROW AND INTERVAL 210 MINUTES FOLLOWING)),
best AS (
  SELECT day, mean, period_start FROM ahead WHERE known = 8
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY mean, period_start) = 1),
energy AS (
  SELECT usage_date, service, sum(CASE WHEN NOT isnan(vcpu_hours * kwh_per_vcpu_hour) THEN vcpu_hours * kwh_per_vcpu_hour END) AS kwh
  FROM usage_records JOIN rate_cards USING (platform) GROUP BY 1, 2)
SELECT usage_date, service, kwh AS energy_kwh, usual AS day_intensity, b.period_start AS best_window_start, b.mean AS best_intensity,
       kwh * usual / 1000 AS carbon_kg, kwh * (usual - b.mean) / 1000 AS saving_kg
FROM energy LEFT JOIN (best JOIN (SELECT day, avg(intensity) AS usual FROM ahead GROUP BY 1) USING (day)) b ON b.day = usage_date
"""
