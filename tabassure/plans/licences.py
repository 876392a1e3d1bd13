"""The licence gate over ``source_licences``: which sources' rows may be mirrored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabassure.operators.joins import licence_gate as _licence_gate
from tabassure.sources.tables import table


def licence_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per source: mirrored or pointer_only, with the first failing reason."""
    return _licence_gate(table(spark, root, "source_licences"))
