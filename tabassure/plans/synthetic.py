"""Seeded test data from the tables: stand-in usage panels and planted
defects in station and field readings.  Every choice is a hash of a seed and
row content or keys, so reruns and retries give the same rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators import synth as G
from tabassure.plans.sensors import field_station_lookup
from tabassure.sources.tables import table

SEED = 20261026
PANEL_DAYS = 28
# Environments of stand-in workloads and their weights.
ENVIRONMENTS = ["prod", "preprod", "test", "dev", "dr"]
ENVIRONMENT_WEIGHTS = [0.5, 0.15, 0.15, 0.15, 0.05]


def synthesize_usage_panel(spark: SparkSession, root: str) -> DataFrame:
    """One stand-in row per workload and day for 28 days from each workload's
    first usage date: vCPU hours log-normal around the workload's own mean,
    memory with a weekly cycle, utilisation normal and clipped to 0..100,
    environment by weighted choice, incident counts Poisson."""
    u = table(spark, root, "usage_records")
    workloads = u.groupBy("workload_id").agg(
        F.min("usage_date").alias("__start"), F.min_by("business_unit", "record_id").alias("business_unit"),
        F.min_by("platform", "record_id").alias("platform"), F.avg("vcpu_hours").alias("__mean_vcpu"))
    mu = F.log(F.greatest(F.col("__mean_vcpu"), F.lit(1e-6))) - F.lit(0.5 * 0.25 ** 2)
    cols = {
        "vcpu_hours": lambda e, d: F.round(G.lognormal(SEED, "vcpu", [e, d], mu, 0.25), 4),
        "memory_gb_hours": lambda e, d: F.round(
            F.col("vcpu_hours") * F.lit(4.0) * (F.lit(1.0) + F.lit(0.2) * F.sin(F.lit(2 * math.pi / 7)
                                                                                 * F.dayofweek(d))), 4),
        "utilisation_pct": lambda e, d: F.round(F.least(F.greatest(G.normal(SEED, "util", [e, d], 45.0, 20.0),
                                                                   F.lit(0.0)), F.lit(100.0)), 2),
        "environment": lambda e, d: G.choice(SEED, "env", [e], ENVIRONMENTS, ENVIRONMENT_WEIGHTS),
        "incidents": lambda e, d: G.poisson(SEED, "incidents", [e, d], 0.3),
    }
    panel = G.synthesize_panel(workloads, "workload_id", F.col("__start"), PANEL_DAYS, cols)
    return panel.select("workload_id", "usage_date", "business_unit", "platform", "vcpu_hours", "memory_gb_hours",
                        "utilisation_pct", "environment", "incidents")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "station_readings")


def inject_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Station readings plus exact unflagged copies of 1.5% of them."""
    return G.inject_duplicates(stations(spark, root), 0.015, SEED).select(
        "station_id", "observation_date", "temp_max_c", "quality_flag")


def inject_outliers(spark: SparkSession, root: str) -> DataFrame:
    """100 station readings overwritten with maxima of 60 to 90 degrees and flagged suspect."""
    return G.inject_outliers(stations(spark, root), "temp_max_c", 100, 60.0, 90.0, "quality_flag", "suspect",
                             SEED).select("station_id", "observation_date", "temp_max_c", "quality_flag", "injected")


RUN_ORDER = ["observation_date", "county", "latitude", "longitude", "temp_max_c", "temp_min_c", "rainfall_mm",
             "quality_flag"]


def inject_stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    """Four stations frozen for 21 consecutive readings."""
    return G.inject_stuck_runs(stations(spark, root), "temp_max_c", "station_id", RUN_ORDER, 4, 21, SEED).select(
        "station_id", "observation_date", "temp_max_c", "stuck")


def inject_offset(spark: SparkSession, root: str) -> DataFrame:
    """Three stations read 2.8 degrees warm on every reading."""
    return G.inject_offset(stations(spark, root), ["temp_max_c", "temp_min_c"], "station_id", 3, 2.8, SEED) \
        .select("station_id", "observation_date", "temp_max_c", "temp_min_c", "offset")


def inject_biased_gaps(spark: SparkSession, root: str) -> DataFrame:
    """ndvi nulled in runs of 2 to 13 days until each field is 20% missing, favouring colder days."""
    looked = field_station_lookup(spark, root).select("field_id", "observation_date", "ndvi", "temp_max_c")
    out = G.inject_biased_gaps(looked, "ndvi", "temp_max_c", "field_id", "observation_date", 0.2, SEED)
    return out.select("field_id", "observation_date", "ndvi", "gap")
