"""Repaired station weather, and the farm summaries that build on it.

Each decision on a reading changes what the next one is compared with: copies
go first, then impossible and stuck maxima, and only what is left says how far
a station is off its county.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators.ordering import nearest_known, number_runs
from tabassure.operators.windows import dedupe_first
from tabassure.plans.sensors import READING_ORDER, STATION_KEY, fields, stations
from tabassure.session import cut_lineage, fresh_path


def repaired_readings(readings: DataFrame, lowest: float = -20.0, highest: float = 45.0, stuck_rows: int = 10,
                      offset: float = 1.5) -> DataFrame:
    """One row per station and day with a ``decision`` and the repaired maximum.

    ``impossible``: not flagged ok, not a number, or outside ``lowest..highest``.  ``stuck``: in a run of at least
    ``stuck_rows`` equal readings of the station; days without one do not end a run.  ``offset``: the station is on
    average ``offset`` degrees or more off its county's mean of the day, which is taken off.  Else ``kept``.
    """
    spark, temp = readings.sparkSession, F.col("temp_max_c")
    columns = [*STATION_KEY, "county", "temp_max_c", "quality_flag"]
    single = cut_lineage(spark, dedupe_first(readings, STATION_KEY, READING_ORDER + ["county", "latitude", "longitude"]).select(columns))
    runs = number_runs(single, ["station_id"], ["observation_date"], "temp_max_c")
    stuck = runs.groupBy(F.col("__run").alias("__stuck")).agg(F.count("temp_max_c").alias("n")).where(F.col("n") >= stuck_rows)
    impossible = ~F.col("quality_flag").eqNullSafe(F.lit("ok")) | F.isnan(temp) | ~temp.between(lowest, highest)
    judged = cut_lineage(spark, runs.join(stuck, F.col("__run") == F.col("__stuck"), "left").select(
        *columns[:-1], F.when(impossible, "impossible").when(F.col("__stuck").isNotNull(), "stuck").alias("fault")))

    sound = judged.where(F.col("fault").isNull() & temp.isNotNull())
    usual = sound.groupBy(F.col("county").alias("__county"), F.col("observation_date").alias("__date")).agg(F.avg(temp).alias("usual"))
    apart = sound.join(usual, F.col("county").eqNullSafe(F.col("__county")) & (F.col("observation_date") == F.col("__date"))) \
        .groupBy(F.col("station_id").alias("__station")).agg(F.avg(temp - F.col("usual")).alias("station_deviation"))
    off = F.abs("station_deviation") >= offset
    decision = F.coalesce("fault", F.when(off, "offset"), F.lit("kept"))
    repaired = F.when(F.col("decision") == "offset", temp - F.col("station_deviation")).when(F.col("decision") == "kept", temp)
    return judged.join(apart, F.col("station_id") == F.col("__station"), "left").withColumn("decision", decision).select(
        *STATION_KEY, "county", "temp_max_c", "decision", "station_deviation", repaired.alias("repaired_temp_max_c"))


def repair_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """The station weather without copies and faults, with the decision on every reading."""
    return repaired_readings(stations(spark, root))


def filled_field_days(days: DataFrame) -> DataFrame:
    """Field days with ``ndvi_filled`` and ``ndvi_state``: measured, filled (on the line between the field's nearest
    earlier and later values) or missing (at the ends of its history)."""
    days = days.withColumn("ndvi", F.when(~F.isnan("ndvi"), F.col("ndvi")))
    near = nearest_known(days, ["field_id"], "observation_date", "ndvi")
    span = F.datediff("later.at", "earlier.at")
    way = F.datediff("observation_date", "earlier.at") / F.nullif(span, F.lit(0))
    line = F.col("earlier.v") + (F.col("later.v") - F.col("earlier.v")) * F.coalesce(way, F.lit(0.0))
    state = F.when(F.col("ndvi").isNotNull(), "measured").when(line.isNotNull(), "filled").otherwise("missing")
    return near.withColumn("ndvi_filled", F.coalesce("ndvi", line)).withColumn("ndvi_state", state).drop("earlier", "later")


def _weighted(value: Column, weight: Column) -> Column:
    """Mean of the values that there are; null without any, or if their weights sum to 0."""
    weight = F.when(value.isNotNull(), weight)
    return F.sum(value * weight) / F.nullif(F.sum(weight), F.lit(0.0))


def farm_months(field_days: DataFrame, readings: DataFrame, farthest_km: float = 15.0) -> DataFrame:
    """Per farm and month: vegetation with and without filled gaps, and the repaired weather of stations that are at
    most ``farthest_km`` away.  Means are weighted by the fields' areas."""
    weather = readings.select(F.col("station_id").alias("__station"), F.col("observation_date").alias("__date"), "repaired_temp_max_c")
    joined = field_days.join(weather, (F.col("nearest_station_id") == F.col("__station")) & (F.col("observation_date") == F.col("__date")), "left")
    far, area = F.col("distance_to_station_km") > farthest_km, F.col("area_ha")
    return joined.groupBy("farm_id", F.trunc("observation_date", "month").alias("month")).agg(
        F.count_distinct("field_id").alias("fields"), F.count(F.lit(1)).alias("field_days"),
        _weighted(F.col("ndvi_filled"), area).alias("ndvi_mean"), _weighted(F.col("ndvi"), area).alias("ndvi_measured_mean"),
        F.count_if(F.col("ndvi_state") == "filled").alias("filled_days"), F.count_if(F.col("ndvi_state") == "missing").alias("missing_days"),
        _weighted(F.when(~far, F.col("repaired_temp_max_c")), area).alias("temp_max_mean"), F.count_if(far).alias("far_days"))


def farm_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each farm's month of vegetation and weather.  The field days, with how each ndvi came about, are written below
    the shared folder as ``field_days``."""
    path = fresh_path(spark, "field_days")
    filled_field_days(fields(spark, root)).write.parquet(path)
    return farm_months(spark.read.parquet(path), repair_station_readings(spark, root))
