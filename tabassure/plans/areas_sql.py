"""Reference SQL for the area and crime jobs (DuckDB, tables as views)."""

_RATES = """
rates AS (
  SELECT c.area_code, c.recorded_count, a.resident_population,
         CASE WHEN a.resident_population = 0 THEN NULL
              ELSE c.recorded_count::DOUBLE / a.resident_population * 1000 END AS rate_per_1000
  FROM (SELECT area_code, sum(recorded_count) AS recorded_count FROM crime_counts GROUP BY area_code) c
  JOIN area_profiles a USING (area_code))
"""

CRIME_RATE_PER_CAPITA = "WITH " + _RATES + "SELECT * FROM rates"

DENOMINATOR_CORRELATION = "WITH " + _RATES + """
SELECT count(*) AS areas,
       CASE WHEN var_pop(recorded_count) = 0 OR var_pop(resident_population) = 0 THEN NULL
            ELSE corr(recorded_count, resident_population) END AS count_corr,
       CASE WHEN var_pop(rate_per_1000) = 0 OR var_pop(resident_population) = 0 THEN NULL
            ELSE corr(rate_per_1000, resident_population) END AS rate_corr,
       coalesce(corr(recorded_count, resident_population) >= 0.4
                AND abs(corr(rate_per_1000, resident_population)) <= 0.25, false) AS passes
FROM rates
"""

AREA_DEPRIVATION_RANK = """
SELECT area_code, imd_score, rank AS imd_rank, (10 * rank + n - 1) // n AS imd_decile
FROM (SELECT area_code, imd_score, row_number() OVER (ORDER BY imd_score DESC NULLS LAST, area_code) AS rank,
             count(*) OVER () AS n FROM area_profiles)
"""

CRIME_CATEGORY_GRADIENT = """
WITH d AS (SELECT area_code, (10 * rank + n - 1) // n AS decile
           FROM (SELECT area_code, row_number() OVER (ORDER BY imd_score DESC NULLS LAST, area_code) AS rank,
                        count(*) OVER () AS n FROM area_profiles)),
r AS (SELECT c.crime_category, c.area_code,
             CASE WHEN a.resident_population = 0 THEN NULL ELSE c.n::DOUBLE / a.resident_population * 1000 END AS rate,
             d.decile
      FROM (SELECT crime_category, area_code, sum(recorded_count) AS n FROM crime_counts GROUP BY ALL) c
      JOIN area_profiles a USING (area_code) JOIN d USING (area_code)),
g AS (SELECT crime_category, count(*) AS areas, avg(rate) AS mean_rate,
             CASE WHEN var_pop(rate) = 0 OR var_pop(decile) = 0 THEN NULL ELSE corr(rate, decile) END AS decile_corr
      FROM r GROUP BY crime_category)
SELECT *, CASE WHEN decile_corr < -0.05 THEN 'falling' WHEN decile_corr > 0.05 THEN 'rising' ELSE 'flat' END
          AS direction
FROM g
"""

AREA_COMPOSITE_INDEX = """
SELECT area_code,
       (coalesce(income_score, 0) + coalesce(employment_score, 0) + coalesce(education_score, 0)
        + coalesce(health_score, 0) + coalesce(barriers_score, 0) + coalesce(living_environment_score, 0))
       / nullif((income_score IS NOT NULL)::INT + (employment_score IS NOT NULL)::INT
                + (education_score IS NOT NULL)::INT + (health_score IS NOT NULL)::INT
                + (barriers_score IS NOT NULL)::INT + (living_environment_score IS NOT NULL)::INT, 0) AS composite,
       (income_score IS NOT NULL)::INT + (employment_score IS NOT NULL)::INT + (education_score IS NOT NULL)::INT
       + (health_score IS NOT NULL)::INT + (barriers_score IS NOT NULL)::INT
       + (living_environment_score IS NOT NULL)::INT AS components_used
FROM area_profiles
"""

SMALL_AREA_VARIANCE = "WITH " + _RATES + """,
q AS (SELECT quantile_cont(resident_population, 0.1) AS low_cut, quantile_cont(resident_population, 0.9) AS high_cut
      FROM rates)
SELECT low_cut, high_cut,
       var_samp(CASE WHEN resident_population < low_cut THEN rate_per_1000 END) AS var_small,
       var_samp(CASE WHEN resident_population > high_cut THEN rate_per_1000 END) AS var_large
FROM rates, q GROUP BY low_cut, high_cut
"""

AREA_TOP_K_OVERLAP = "WITH " + _RATES + """,
a AS (SELECT area_code, row_number() OVER (ORDER BY imd_score DESC NULLS LAST, area_code) AS rank_deprivation
      FROM area_profiles),
b AS (SELECT area_code, row_number() OVER (ORDER BY rate_per_1000 DESC NULLS LAST, area_code) AS rank_crime
      FROM rates)
SELECT area_code, rank_deprivation, rank_crime FROM a JOIN b USING (area_code)
WHERE rank_deprivation <= 50 AND rank_crime <= 50
"""

DEFECT_POPULATION_TRAP = """
SELECT 'defect_population_trap' AS defect_id,
       CASE WHEN min(resident_population) = 0 THEN NULL
            ELSE max(resident_population)::DOUBLE / min(resident_population) END AS observed,
       5.0 AS min_value, NULL::DOUBLE AS max_value,
       coalesce(max(resident_population)::DOUBLE / nullif(min(resident_population), 0) >= 5, false) AS success
FROM area_profiles
"""

DEFECT_CATEGORY_COVERAGE = """
SELECT r.c AS crime_category, count(cc.crime_category) AS rows, count(cc.crime_category) >= 1 AS success
FROM (SELECT unnest(['burglary', 'criminal_damage', 'drugs', 'other_theft', 'public_order', 'robbery',
                     'shoplifting', 'vehicle_crime', 'violent_crime', 'bicycle_theft', 'weapons',
                     'antisocial']) AS c) r
LEFT JOIN crime_counts cc ON cc.crime_category = r.c GROUP BY r.c
"""

CRIME_REPORTING_OUTLIERS = """
WITH people AS (SELECT area_code, resident_population AS n FROM area_profiles WHERE resident_population > 0),
rows AS (SELECT DISTINCT * FROM crime_counts),
grid AS (SELECT area_code, n, crime_category FROM people, (SELECT DISTINCT crime_category FROM crime_counts)),
counted AS (
  SELECT g.area_code, g.crime_category, g.n, CAST(coalesce(sum(recorded_count), 0) AS BIGINT) AS recorded_count
  FROM grid g LEFT JOIN rows r ON r.area_code = g.area_code AND r.crime_category = g.crime_category GROUP BY ALL),
expected AS (
  SELECT *, sum(recorded_count) OVER (PARTITION BY crime_category) / (SELECT sum(n) FROM people) * n AS expected_count
  FROM counted),
scored AS (
  SELECT *, CASE WHEN expected_count > 0 THEN (recorded_count - expected_count) / sqrt(expected_count) END AS z_score
  FROM expected)
SELECT area_code, crime_category, recorded_count, expected_count, recorded_count / n * 1000 AS rate_per_1000, z_score,
       CASE WHEN z_score > 3 THEN 'more_reported' WHEN z_score < -3 THEN 'fewer_reported' ELSE 'as_expected' END AS finding
FROM scored
"""

COMPARE_SIMILAR_AREAS = f"""
WITH rates AS (SELECT * FROM ({CRIME_REPORTING_OUTLIERS}) JOIN area_profiles USING (area_code)),
usable AS (
  SELECT * FROM area_profiles
  WHERE resident_population > 0 AND NOT isnan(income_score + employment_score + education_score + health_score
                                              + barriers_score + living_environment_score)),
ordered AS (
  SELECT a.area_code, b.area_code AS peer, row_number() OVER (PARTITION BY a.area_code ORDER BY round(
           (a.income_score - b.income_score) ** 2 + (a.employment_score - b.employment_score) ** 2
           + (a.education_score - b.education_score) ** 2 + (a.health_score - b.health_score) ** 2
           + (a.barriers_score - b.barriers_score) ** 2
           + (a.living_environment_score - b.living_environment_score) ** 2, 8), b.area_code) AS place
  FROM usable a JOIN usable b ON a.area_code <> b.area_code)
SELECT r.area_code, r.crime_category, any_value(r.rate_per_1000) AS rate_per_1000, count(p.area_code) AS peers,
       sum(p.recorded_count) / sum(p.resident_population) * 1000 AS peer_rate_per_1000,
       CASE WHEN count(p.area_code) > 0 THEN 1 + count(*) FILTER (p.rate_per_1000 > r.rate_per_1000) END AS rank_in_group
FROM rates r LEFT JOIN (SELECT * FROM ordered WHERE place <= 15) o ON o.area_code = r.area_code
LEFT JOIN rates p ON p.area_code = o.peer AND p.crime_category = r.crime_category
GROUP BY r.area_code, r.crime_category
"""
