"""Weather-station and field-observation jobs over ``station_readings`` and
``field_observations``.

``(station_id, observation_date)`` is not unique in the station table: exact
copies and same-day re-readings occur.  "First row per key" questions are
answered with a map-side ``min_by`` aggregate; run questions (stuck sensors,
gaps) use windows partitioned by station or field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators import defects as D
from tabassure.operators.aggregates import dedupe_impact, entity_summary
from tabassure.operators.joins import join_cardinality as _join_cardinality
from tabassure.operators.topk import top_exceedances
from tabassure.operators.windows import date_gaps, dedupe_first, flat_runs, lookup_first, null_runs, peer_deviation
from tabassure.sources.tables import table

STATION_KEY = ["station_id", "observation_date"]
# The order that picks a station's reading for a day: flagged-ok first, then by value.
READING_ORDER = ["quality_flag", "temp_max_c", "temp_min_c", "rainfall_mm"]
# Within a station's day, rows are ordered by the remaining columns in table order.
RUN_ORDER = ["observation_date", "county", "latitude", "longitude", "temp_max_c", "temp_min_c",
             "rainfall_mm", "quality_flag"]


def stations(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "station_readings")


def fields(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "field_observations")


def station_dedupe_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily maximum before and after removing duplicate station-day rows."""
    return dedupe_impact(stations(spark, root), STATION_KEY, "temp_max_c", READING_ORDER)


def dedupe_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and day, the first by flag and values."""
    return dedupe_first(stations(spark, root), STATION_KEY,
                        READING_ORDER + ["county", "latitude", "longitude"])


def defect_station_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Excess station-day rows must be 0.5% to 3% of all rows."""
    return D.bounded(D.key_excess_rate(stations(spark, root), STATION_KEY), "defect_station_duplicates",
                     0.005, 0.03)


def defect_unflagged_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated station-day groups in which every row is flagged ok."""
    obs = D.flag_asymmetry(stations(spark, root), STATION_KEY, "quality_flag", "ok")
    return D.bounded(obs, "defect_unflagged_duplicates", 1, None, extras=["duplicate_groups"])


def defect_stuck_stations(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of identical daily maxima; stations reaching 10 rows."""
    obs = D.longest_flat_run(stations(spark, root), "temp_max_c", ["station_id"], RUN_ORDER, 10)
    return D.bounded(obs, "defect_stuck_stations", 10, None, extras=["stations_at_floor", "stations"])


def station_flat_runs(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of identical daily maxima per station and where it starts."""
    return flat_runs(stations(spark, root), "temp_max_c", ["station_id"], RUN_ORDER, date_col="observation_date")


def station_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Per station, calendar days with no reading between its first and last
    reading: how many, in how many gaps, and the longest gap."""
    return date_gaps(stations(spark, root), ["station_id"], "observation_date")


def defect_station_offset_spread(spark: SparkSession, root: str) -> DataFrame:
    """Station mean maxima within a county must spread by at least 2 degrees."""
    ok = stations(spark, root).where(F.col("quality_flag") == "ok")
    return D.bounded(D.group_mean_spread(ok, "temp_max_c", "station_id", "county"),
                     "defect_station_offset_spread", 2.0, None)


def defect_impossible_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside -30..45 degrees must exist; reports the worst."""
    obs = D.out_of_range(stations(spark, root), "temp_max_c", -30.0, 45.0)
    return D.bounded(obs, "defect_impossible_temperatures", 1, None, extras_after_bounds=["worst"])


def station_peer_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Each station's mean deviation of its daily maximum from its county's mean."""
    ok = stations(spark, root).where(F.col("quality_flag") == "ok")
    return peer_deviation(ok, "temp_max_c", "station_id", "county")


def top_temperature_exceedances(spark: SparkSession, root: str) -> DataFrame:
    """The five stations with most daily maxima above 30 degrees."""
    return top_exceedances(stations(spark, root), "temp_max_c", 30.0, "station_id", 5)


def field_station_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each field day with its nearest station's reading, never multiplying rows."""
    f = fields(spark, root).select("field_id", "observation_date", "nearest_station_id", "ndvi")
    out = lookup_first(f, stations(spark, root), ["nearest_station_id", "observation_date"], STATION_KEY,
                       ["temp_max_c", "temp_min_c", "rainfall_mm", "quality_flag"], READING_ORDER)
    return out.select("field_id", "observation_date", "ndvi", "temp_max_c", "temp_min_c", "rainfall_mm",
                      "quality_flag")


def field_ndvi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crop: statistics of each field's first non-null ndvi."""
    return entity_summary(fields(spark, root), "field_id", "ndvi", "observation_date", "crop", 0.5)


def ndvi_null_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run of consecutive missing ndvi days per field."""
    return null_runs(fields(spark, root), "ndvi", ["field_id"], "observation_date")


def defect_ndvi_null_rate(spark: SparkSession, root: str) -> DataFrame:
    """ndvi must be missing in 12% to 30% of field days."""
    return D.bounded(D.null_rate(fields(spark, root), "ndvi"), "defect_ndvi_null_rate", 0.12, 0.30)


def defect_ndvi_null_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Missing ndvi must come in runs, the longest at least 5 days."""
    obs = D.null_clustering(fields(spark, root), "ndvi", ["field_id"], "observation_date")
    return D.bounded(obs, "defect_ndvi_null_clustering", 5, None)


def defect_ndvi_missingness_bias(spark: SparkSession, root: str) -> DataFrame:
    """The nearest station is at least 1 degree colder on days ndvi is missing."""
    obs = D.missingness_bias(fields(spark, root), "ndvi", stations(spark, root),
                             ["nearest_station_id", "observation_date"], STATION_KEY, "temp_max_c",
                             ["quality_flag", "temp_max_c"])
    return D.bounded(obs, "defect_ndvi_missingness_bias", 1.0, None)


def join_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Whether the station key is unique and how many rows the field-to-station join adds."""
    return _join_cardinality(fields(spark, root), stations(spark, root),
                             ["nearest_station_id", "observation_date"], STATION_KEY)
