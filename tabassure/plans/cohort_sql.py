"""Reference SQL for the cohort jobs (DuckDB, tables as views)."""

_BANDS = """
b AS (SELECT *, CASE WHEN predicted_risk IS NOT NULL THEN least(greatest(predicted_risk, 0), 0.99) END
                  AS clamped_risk,
             CASE WHEN predicted_risk IS NULL THEN NULL
                  WHEN least(greatest(predicted_risk, 0), 0.99) >= 0.55 THEN 'High'
                  WHEN least(greatest(predicted_risk, 0), 0.99) >= 0.28 THEN 'Medium' ELSE 'Low' END AS risk_band
      FROM cohort_members)
"""

COHORT_RISK_BANDS = "WITH " + _BANDS + "SELECT person_id, clamped_risk, risk_band FROM b"

COHORT_BAND_CALIBRATION = "WITH " + _BANDS + """
SELECT risk_band, count(*) AS people, avg(clamped_risk) AS mean_score,
       avg(heat_event_last_summer::INT::DOUBLE) AS observed_rate,
       avg(clamped_risk) / nullif(avg(heat_event_last_summer::INT::DOUBLE), 0) AS ratio
FROM b WHERE risk_band IS NOT NULL GROUP BY risk_band
"""

COHORT_RELIABILITY_TABLE = """
SELECT (1 + (predicted_risk > 0.1)::INT + (predicted_risk > 0.2)::INT + (predicted_risk > 0.3)::INT
          + (predicted_risk > 0.4)::INT + (predicted_risk > 0.5)::INT + (predicted_risk > 0.6)::INT
          + (predicted_risk > 0.7)::INT + (predicted_risk > 0.8)::INT + (predicted_risk > 0.9)::INT)::INTEGER AS bin,
       count(*) AS rows, avg(predicted_risk) AS mean_score, avg(heat_event_last_summer::INT::DOUBLE) AS observed_rate
FROM cohort_members WHERE predicted_risk BETWEEN 0 AND 1 GROUP BY bin
"""

COHORT_RISK_AUC = """
WITH r AS (SELECT heat_event_last_summer AS y, rank() OVER (ORDER BY predicted_risk) AS lo,
                  count(*) OVER (PARTITION BY predicted_risk) AS ties
           FROM cohort_members WHERE predicted_risk IS NOT NULL AND heat_event_last_summer IS NOT NULL),
s AS (SELECT sum(CASE WHEN y THEN lo + (ties - 1) / 2.0 END) AS rs, count(*) FILTER (WHERE y) AS p,
             count(*) FILTER (WHERE NOT y) AS n FROM r)
SELECT p AS positives, n AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p::DOUBLE * n) END AS auc FROM s
"""

CHECK_GROUP_ORDER = """
WITH d AS (SELECT * FROM (VALUES ('65-69', 1), ('70-74', 2), ('75-79', 3), ('80-84', 4), ('85-89', 5), ('90+', 6))
           t(age_band, band_order)),
m AS (SELECT age_band, avg(predicted_risk) AS mean_risk FROM cohort_members GROUP BY age_band),
j AS (SELECT d.age_band, d.band_order::BIGINT AS band_order, m.mean_risk,
             lag(m.mean_risk) OVER (ORDER BY d.band_order) AS prev FROM d LEFT JOIN m USING (age_band)),
v AS (SELECT bool_and(CASE WHEN band_order = 1 THEN mean_risk IS NOT NULL
                           ELSE coalesce(mean_risk > prev, false) END) AS success FROM j)
SELECT age_band, band_order, mean_risk, success FROM j, v
"""

K_ANONYMITY_COHORT = """
WITH c AS (SELECT age_band, region, care_setting, count(*) AS n FROM cohort_members GROUP BY ALL)
SELECT coalesce(min(n), 0) AS k_achieved, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS classes,
       count(*) FILTER (WHERE n < 10) AS classes_below_k,
       coalesce(sum(n) FILTER (WHERE n < 10), 0)::BIGINT AS rows_at_risk,
       ['age_band', 'region', 'care_setting'] AS qids,
       coalesce(min(n), 0) >= 10 AND coalesce(sum(n), 0) > 0 AS passes
FROM c
"""

L_DIVERSITY_COHORT = """
WITH c AS (SELECT count(DISTINCT heat_event_last_summer) AS l FROM cohort_members
           GROUP BY age_band, region, care_setting)
SELECT coalesce(min(l), 0) AS l_achieved, count(*) FILTER (WHERE l < 2) AS classes_below_2,
       coalesce(min(l), 0) < 2 AS note FROM c
"""

ASSIGN_BALANCED_CELLS = """
WITH r AS (SELECT person_id, (row_number() OVER (ORDER BY person_id) - 1) % 24 AS cell FROM cohort_members),
bands AS (SELECT * FROM (VALUES (0, '65-69'), (1, '70-74'), (2, '75-79'), (3, '80-84'), (4, '85-89'), (5, '90+'))
          t(i, b)),
settings AS (SELECT * FROM (VALUES (0, 'nursing'), (1, 'own_home'), (2, 'residential'), (3, 'sheltered')) t(j, s))
SELECT person_id, b AS assigned_age_band, s AS assigned_care_setting
FROM r JOIN bands ON bands.i = r.cell // 4 JOIN settings ON settings.j = r.cell % 4
"""

HEAT_VISIT_LIST = """
WITH days AS (
  SELECT region, observation_date AS d, bool_or(alert_level <> 'Green') AS alert,
         coalesce(bool_or(temp_min_c >= 20 AND NOT isnan(temp_min_c)), false) AS warm
  FROM heat_days JOIN heat_area_regions USING (area)
  WHERE observation_date BETWEEN DATE '2025-06-01' AND DATE '2025-09-30' GROUP BY ALL),
runs AS (
  SELECT region, count(*) AS days FROM (
    SELECT region, d - CAST(row_number() OVER (PARTITION BY region ORDER BY d) AS INTEGER) AS run FROM days WHERE alert)
  GROUP BY region, run),
weather AS (
  SELECT region, coalesce((SELECT max(days) FROM runs WHERE runs.region = days.region), 0) AS longest_alert_run,
         count(*) FILTER (warm) AS warm_nights
  FROM days GROUP BY region),
people AS (
  SELECT person_id, region, CASE WHEN isnan(predicted_risk) THEN NULL ELSE predicted_risk END AS risk,
         CASE WHEN risk >= 0.55 THEN 'High' WHEN risk >= 0.28 THEN 'Medium' WHEN risk IS NOT NULL THEN 'Low' END
           AS risk_band, lives_alone, longest_alert_run, warm_nights,
         lives_alone AND coalesce(risk_band = 'High', true) AND coalesce(warm_nights > 0, true) AS visit_first
  FROM cohort_members LEFT JOIN weather USING (region))
SELECT * EXCLUDE (risk), CASE WHEN visit_first THEN row_number() OVER (
         PARTITION BY region, visit_first ORDER BY risk DESC NULLS FIRST, person_id) END AS visit_order
FROM people
"""
