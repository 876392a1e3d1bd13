"""Profiling jobs: column profiles, numeric and categorical detail, drift
between years, and sketch-based approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators import profile as P
from tabassure.sources.tables import table


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Type, nulls, exact distinct count and true rate of every column of usage_records and messages."""
    return P.profile_table(table(spark, root, "usage_records"), "usage_records").unionByName(
        P.profile_table(table(spark, root, "messages"), "messages"))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles, mean, deviation, adjusted skew and zero rate of numeric columns."""
    return P.profile_numeric(table(spark, root, "usage_records"), "usage_records").unionByName(
        P.profile_numeric(table(spark, root, "station_readings"), "station_readings"))


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Value counts and text lengths of string, date and timestamp columns."""
    return P.profile_categorical(table(spark, root, "usage_records"), "usage_records").unionByName(
        P.profile_categorical(table(spark, root, "declarations"), "declarations"))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Graded differences between the 2024 and 2025 profiles of usage_records."""
    u = table(spark, root, "usage_records")
    return P.profile_drift(u.where(F.year("usage_date") == 2024), u.where(F.year("usage_date") == 2025))


def approx_profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every column of usage_records and station_readings."""
    return P.approx_distinct(table(spark, root, "usage_records"), "usage_records").unionByName(
        P.approx_distinct(table(spark, root, "station_readings"), "station_readings"))


USAGE_MEASURES = ["vcpu_hours", "memory_gb_hours", "storage_gb", "utilisation_pct", "cost_gbp"]


def approx_usage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the numeric usage measures."""
    return P.approx_quantiles(table(spark, root, "usage_records"), USAGE_MEASURES, [0.01, 0.25, 0.5, 0.75, 0.99])
