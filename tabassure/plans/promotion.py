"""Promote a new release only if it does not break those who use the current one.

Below its folder a dataset has ``versions/<n>/<table>``, the saved profile of
every version in ``profiles/<n>``, and an empty marker ``promoted/<n>`` for each
version that became current.  The newest marker names the current release.  It
is written last, so readers never find a release that is not whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators.baseline import compare_profiles, save_profile
from tabassure.sources.release import child_names, create_marker

OFFER_SCHEMA = ("release long, table_name string, row_count long, compared_with long, structural_differences long, "
                "promoted boolean")


def current_release(spark: SparkSession, folder: str) -> int | None:
    """The version that was promoted last; null before the first."""
    return max(map(int, child_names(spark, f"{folder}/promoted")), default=None)


def read_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the current release."""
    return spark.read.parquet(f"{folder}/versions/{current_release(spark, folder)}/{name}")


def offer_release(spark: SparkSession, tables: dict[str, DataFrame], version: int, folder: str) -> DataFrame:
    """Write a release and make it current unless a table differs in structure from the current release.

    Differences come from saved profiles, so the current release is not read
    again.  A table that the new release lacks is one difference; a table that is
    new is none.  The first release has nothing to be compared with.  Versions
    must rise, and a version is never written twice.
    """
    current = current_release(spark, folder)
    if current is not None and version <= current:
        raise ValueError(f"release {version} does not follow the current release {current}")
    profiles = f"{folder}/profiles/{version}"
    before = set() if current is None else set(child_names(spark, f"{folder}/profiles/{current}"))
    sizes, differences = dict.fromkeys(before, 0), dict.fromkeys(before, 1)
    for name, df in tables.items():
        path = f"{folder}/versions/{version}/{name}"
        df.write.parquet(path)
        save_profile(spark.read.parquet(path), name, profiles, quantiles=False)
        sizes[name] = spark.read.parquet(f"{profiles}/{name}/columns").agg(F.max("row_count")).first()[0]
        differences[name] = compare_profiles(spark, name, f"{folder}/profiles/{current}", profiles) \
            .where("grade = 'structural'").count() if name in before else 0
    promoted = not any(differences.values())
    if promoted:
        create_marker(spark, f"{folder}/promoted/{version}")
    return spark.createDataFrame([(version, name, sizes[name], current, differences[name], promoted) for name in sorted(sizes)],
                                 OFFER_SCHEMA)
