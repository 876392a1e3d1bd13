"""Reference SQL for the station and field jobs (DuckDB, tables as views)."""

STATION_DEDUPE_IMPACT = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, observation_date
      ORDER BY quality_flag, temp_max_c, temp_min_c, rainfall_mm) AS rn FROM station_readings) WHERE rn = 1)
SELECT (SELECT avg(temp_max_c) FROM station_readings) AS naive_mean,
       (SELECT avg(temp_max_c) FROM d) AS dedup_mean,
       (SELECT avg(temp_max_c) FROM station_readings) - (SELECT avg(temp_max_c) FROM d) AS difference,
       (SELECT count(*) FROM station_readings) - (SELECT count(*) FROM d) AS rows_removed
"""

DEDUPE_STATION_READINGS = """
SELECT station_id, observation_date, county, latitude, longitude, temp_max_c, temp_min_c, rainfall_mm, quality_flag
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, observation_date
      ORDER BY quality_flag, temp_max_c, temp_min_c, rainfall_mm, county, latitude, longitude) AS rn
      FROM station_readings) WHERE rn = 1
"""

DEFECT_STATION_DUPLICATES = """
WITH t AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT station_id, observation_date
             FROM station_readings)) AS k FROM station_readings)
SELECT 'defect_station_duplicates' AS defect_id,
       CASE WHEN n = 0 THEN 0.0 ELSE (n - k)::DOUBLE / n END AS observed,
       0.005 AS min_value, 0.03 AS max_value,
       coalesce(CASE WHEN n = 0 THEN 0.0 ELSE (n - k)::DOUBLE / n END BETWEEN 0.005 AND 0.03, false) AS success
FROM t
"""

DEFECT_UNFLAGGED_DUPLICATES = """
WITH g AS (SELECT count(*) AS n, count(*) FILTER (WHERE quality_flag = 'ok') AS ok
           FROM station_readings GROUP BY station_id, observation_date HAVING count(*) > 1)
SELECT 'defect_unflagged_duplicates' AS defect_id,
       (count(*) FILTER (WHERE ok = n))::DOUBLE AS observed, count(*) AS duplicate_groups,
       1.0 AS min_value, NULL::DOUBLE AS max_value, count(*) FILTER (WHERE ok = n) >= 1 AS success
FROM g
"""

STATION_FLAT_RUNS = """
WITH o AS (
  SELECT station_id, observation_date, temp_max_c,
         row_number() OVER w AS rn, lag(temp_max_c) OVER w AS prev
  FROM station_readings
  WINDOW w AS (PARTITION BY station_id ORDER BY observation_date, county, latitude, longitude,
               temp_max_c, temp_min_c, rainfall_mm, quality_flag)),
c AS (SELECT *, sum(CASE WHEN rn = 1 OR temp_max_c IS NULL OR prev IS NULL OR temp_max_c <> prev
                         THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY rn) AS run FROM o),
r AS (SELECT station_id, run, count(*) AS len, min(observation_date) AS start FROM c GROUP BY station_id, run)
SELECT station_id, max(len) AS longest_run, arg_max(start, len * 1000000000 - run) AS run_start_date
FROM r GROUP BY station_id
"""

DEFECT_STATION_OFFSET_SPREAD = """
WITH m AS (SELECT county, station_id, avg(temp_max_c) AS m FROM station_readings
           WHERE quality_flag = 'ok' AND temp_max_c IS NOT NULL GROUP BY ALL),
s AS (SELECT county, max(m) - min(m) AS s FROM m GROUP BY county)
SELECT 'defect_station_offset_spread' AS defect_id, max(s) AS observed, 2.0 AS min_value,
       NULL::DOUBLE AS max_value, coalesce(max(s) >= 2.0, false) AS success FROM s
"""

DEFECT_IMPOSSIBLE_TEMPERATURES = """
SELECT 'defect_impossible_temperatures' AS defect_id,
       (count(*) FILTER (WHERE temp_max_c < -30 OR temp_max_c > 45))::DOUBLE AS observed,
       1.0 AS min_value, NULL::DOUBLE AS max_value, max(temp_max_c) AS worst,
       count(*) FILTER (WHERE temp_max_c < -30 OR temp_max_c > 45) >= 1 AS success
FROM station_readings
"""

STATION_PEER_DEVIATION = """
WITH ok AS (SELECT * FROM station_readings WHERE quality_flag = 'ok' AND temp_max_c IS NOT NULL),
cm AS (SELECT county, avg(temp_max_c) AS cmean FROM ok GROUP BY county)
SELECT station_id, ok.county, count(*) AS rows, avg(temp_max_c - cmean) AS mean_deviation
FROM ok JOIN cm USING (county) GROUP BY station_id, ok.county
"""

TOP_TEMPERATURE_EXCEEDANCES = """
WITH c AS (SELECT station_id, count(*) AS exceedances FROM station_readings WHERE temp_max_c > 30 GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY exceedances DESC, station_id) AS rank, * FROM c)
SELECT rank, station_id, exceedances FROM r WHERE rank <= 5
"""

FIELD_STATION_LOOKUP = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, observation_date
             ORDER BY quality_flag, temp_max_c, temp_min_c, rainfall_mm) AS rn FROM station_readings) WHERE rn = 1)
SELECT f.field_id, f.observation_date, f.ndvi, s.temp_max_c, s.temp_min_c, s.rainfall_mm, s.quality_flag
FROM field_observations f LEFT JOIN s
  ON s.station_id = f.nearest_station_id AND s.observation_date = f.observation_date
"""

FIELD_NDVI_SUMMARY = """
WITH f AS (SELECT crop, field_id, arg_min(ndvi, observation_date) AS v
           FROM field_observations WHERE ndvi IS NOT NULL GROUP BY crop, field_id)
SELECT crop, count(*) AS fields, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max, (count(*) FILTER (WHERE v > 0.5))::DOUBLE / count(*) AS share_above
FROM f GROUP BY crop
"""

NDVI_NULL_RUNS = """
WITH m AS (SELECT field_id, observation_date, ndvi,
                  count(ndvi) OVER (PARTITION BY field_id ORDER BY observation_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM field_observations)
SELECT field_id, min(observation_date) AS run_start, max(observation_date) AS run_end, count(*) AS run_length
FROM m WHERE ndvi IS NULL GROUP BY field_id, run
"""

DEFECT_NDVI_NULL_RATE = """
SELECT 'defect_ndvi_null_rate' AS defect_id,
       (count(*) FILTER (WHERE ndvi IS NULL OR isnan(ndvi)))::DOUBLE / count(*) AS observed,
       0.12 AS min_value, 0.30 AS max_value,
       coalesce((count(*) FILTER (WHERE ndvi IS NULL OR isnan(ndvi)))::DOUBLE / count(*) BETWEEN 0.12 AND 0.30,
                false) AS success
FROM field_observations
"""

JOIN_CARDINALITY = """
WITH c AS (SELECT nearest_station_id AS s, observation_date AS d, count(*) AS nc FROM field_observations
           WHERE nearest_station_id IS NOT NULL AND observation_date IS NOT NULL GROUP BY ALL),
p AS (SELECT station_id AS s, observation_date AS d, count(*) AS np FROM station_readings
      WHERE station_id IS NOT NULL AND observation_date IS NOT NULL GROUP BY ALL),
m AS (SELECT coalesce(sum(nc * np), 0) AS joined, coalesce(sum(nc), 0) AS mc FROM c JOIN p USING (s, d))
SELECT (SELECT count(*) FROM field_observations) AS child_rows,
       (SELECT count(*) FROM station_readings) AS parent_rows,
       coalesce((SELECT max(np) FROM p), 0) <= 1 AS parent_key_unique,
       coalesce((SELECT max(np) FROM p), 0) AS max_parent_per_key,
       joined AS joined_rows, joined - mc AS fanout_rows,
       (SELECT count(*) FROM field_observations) - mc AS unmatched_child_rows
FROM m
"""

STATION_GAP_DAYS = """
WITH d AS (SELECT DISTINCT station_id, observation_date FROM station_readings WHERE observation_date IS NOT NULL),
g AS (SELECT station_id, observation_date,
             observation_date - lag(observation_date) OVER (PARTITION BY station_id ORDER BY observation_date) - 1 AS gap
      FROM d)
SELECT station_id, min(observation_date) AS first_date, max(observation_date) AS last_date,
       count(*) AS reading_days, coalesce(sum(gap), 0) AS missing_days,
       count(*) FILTER (WHERE gap > 0) AS gap_count, coalesce(max(gap), 0) AS longest_gap_days
FROM g GROUP BY station_id
"""
