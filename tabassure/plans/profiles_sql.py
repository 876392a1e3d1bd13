"""Reference SQL for the profiling jobs (DuckDB, tables as views)."""


def _numeric(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        parts.append(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(v) AS count,
       quantile_cont(v, 0.0) AS q00, quantile_cont(v, 0.01) AS q01, quantile_cont(v, 0.05) AS q05,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       quantile_cont(v, 0.95) AS q95, quantile_cont(v, 0.99) AS q99, quantile_cont(v, 1.0) AS q100,
       avg(v) AS mean, stddev_samp(v) AS std,
       CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skew,
       (count(*) FILTER (WHERE v = 0))::DOUBLE / count(v) AS zero_rate
FROM (SELECT {v} AS v FROM {table}) WHERE v IS NOT NULL""")
    return "\nUNION ALL".join(parts)


PROFILE_NUMERIC = _numeric("usage_records", ["record_id", "vcpu_hours", "memory_gb_hours", "storage_gb",
                                             "utilisation_pct", "cost_gbp"]) + "\nUNION ALL" + _numeric(
    "station_readings", ["latitude", "longitude", "temp_max_c", "temp_min_c", "rainfall_mm"])


def _categorical(table: str, columns: list[str]) -> str:
    cells = "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CASE WHEN typeof({c}) = 'DATE' THEN strftime({c}::DATE, '%Y-%m-%d') "
        f"ELSE {c}::VARCHAR END AS value FROM {table} WHERE {c} IS NOT NULL" for c in columns)
    return f"""
SELECT '{table}' AS table_name, column_name, value, value_count, distinct_count, min_length, max_length
FROM (
  SELECT *, count(*) OVER (PARTITION BY column_name) AS distinct_count,
         min(length(value)) OVER (PARTITION BY column_name) AS min_length,
         max(length(value)) OVER (PARTITION BY column_name) AS max_length,
         row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) AS rk
  FROM (SELECT column_name, value, count(*) AS value_count FROM ({cells}) GROUP BY ALL))
WHERE distinct_count <= 30 OR rk <= 5"""


PROFILE_CATEGORICAL = _categorical("usage_records", ["workload_id", "usage_date", "business_unit", "service",
                                                     "platform", "environment", "region"]) + "\nUNION ALL" + \
    _categorical("declarations", ["declaration_id", "member_id", "authority", "register_held_by", "ward", "role",
                                  "committee", "declaration_category", "declaration_detail", "registered_date",
                                  "last_updated_date"])
