"""DuckDB SQL that states what the repair jobs return, for tests."""

REPAIR_STATION_READINGS = """
with single as (
  select * from station_readings
  qualify row_number() over (partition by station_id, observation_date
    order by quality_flag nulls last, temp_max_c nulls last, temp_min_c nulls last, rainfall_mm nulls last,
             county nulls last, latitude nulls last, longitude nulls last) = 1),
changed as (
  select *, temp_max_c is null or temp_max_c is distinct from lag(temp_max_c) over (partition by station_id order by observation_date) as new
  from single),
runs as (select *, sum(new::int) over (partition by station_id order by observation_date) as run from changed),
judged as (
  select *, case when quality_flag is distinct from 'ok' or isnan(temp_max_c) or temp_max_c not between -20 and 45 then 'impossible'
                 when count(temp_max_c) over (partition by station_id, run) >= 10 then 'stuck' end as fault
  from runs),
sound as (
  select station_id, temp_max_c - avg(temp_max_c) over (partition by county, observation_date) as apart
  from judged where fault is null and temp_max_c is not null),
deviation as (select station_id, avg(apart) as station_deviation from sound group by 1),
decided as (
  select j.*, station_deviation, coalesce(fault, case when abs(station_deviation) >= 1.5 then 'offset' end, 'kept') as decision
  from judged j left join deviation using (station_id))
select station_id, observation_date, county, temp_max_c, decision, station_deviation,
       case decision when 'offset' then temp_max_c - station_deviation when 'kept' then temp_max_c end as repaired_temp_max_c
from decided
"""

FARM_MONTHLY_SUMMARY = f"""
with repaired as ({REPAIR_STATION_READINGS}),
days as (select * replace (case when not isnan(ndvi) then ndvi end as ndvi) from field_observations),
known as (
  select *,
    last_value(case when ndvi is not null then observation_date end ignore nulls) over before_it as d0,
    last_value(ndvi ignore nulls) over before_it as v0,
    first_value(case when ndvi is not null then observation_date end ignore nulls) over after_it as d1,
    first_value(ndvi ignore nulls) over after_it as v1
  from days
  window before_it as (partition by field_id order by observation_date rows between unbounded preceding and current row),
         after_it as (partition by field_id order by observation_date rows between current row and unbounded following)),
filled as (
  select *, coalesce(ndvi, v0 + (v1 - v0) * (observation_date - d0) / (d1 - d0)) as full_ndvi from known),
joined as (
  select f.*, case when distance_to_station_km <= 15 then repaired_temp_max_c end as temp
  from filled f left join repaired r on r.station_id = nearest_station_id and r.observation_date = f.observation_date)
select farm_id, date_trunc('month', observation_date)::date as month, count(distinct field_id) as fields, count(*) as field_days,
  sum(full_ndvi * area_ha) / nullif(sum(area_ha) filter (full_ndvi is not null), 0) as ndvi_mean,
  sum(ndvi * area_ha) / nullif(sum(area_ha) filter (ndvi is not null), 0) as ndvi_measured_mean,
  count(*) filter (ndvi is null and full_ndvi is not null) as filled_days, count(*) filter (full_ndvi is null) as missing_days,
  sum(temp * area_ha) / nullif(sum(area_ha) filter (temp is not null), 0) as temp_max_mean,
  count(*) filter (distance_to_station_km > 15) as far_days
from joined group by 1, 2
"""
