"""The half-hourly intensity feed: JSON payloads parsed with Spark's VARIANT type.

``try_parse_json`` keeps a payload that does not parse as null instead of
failing the job, and ``variant_get`` distinguishes an absent key (SQL null)
from a JSON null, which the shape check needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Format of the period bounds in the feed, e.g. 2024-05-01T10:00Z.
PERIOD_FORMAT = "yyyy-MM-dd'T'HH:mmX"


def _int_or_null(v: Column) -> Column:
    """A JSON integer as bigint; null when null, absent or of another type."""
    return F.when(F.schema_of_variant(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))


def parse_payload(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``__doc`` (the parsed payload, null if it is not valid JSON) and
    ``__data`` (its ``data`` array, null if absent or not an array)."""
    doc = F.try_parse_json(F.col(json_col))
    data = F.when(F.schema_of_variant(F.variant_get(doc, "$.data", "variant")).startswith("ARRAY"),
                  F.try_variant_get(doc, "$.data", "array<variant>"))
    return df.withColumn("__doc", doc).withColumn("__data", data)


def flatten_feed(df: DataFrame, json_col: str, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One row per element of each payload's ``data`` array, with period bounds
    as timestamps, forecast and actual as integers and the index text.

    Returns ``(rows, quarantine)``; the quarantine holds the ``keep`` columns of
    payloads that are not valid JSON or have no ``data`` array, with a reason.
    """
    parsed = parse_payload(df, json_col)
    bad = parsed.where(F.col("__data").isNull()).select(
        *keep, F.when(F.col("__doc").isNull(), F.lit("invalid_json")).otherwise(F.lit("no_data_array"))
        .alias("reason"))
    elems = parsed.where(F.col("__data").isNotNull()).select(*keep, F.explode("__data").alias("e"))
    rows = elems.select(
        *keep,
        F.try_to_timestamp(F.try_variant_get("e", "$.from", "string"), F.lit(PERIOD_FORMAT)).alias("period_start"),
        F.try_to_timestamp(F.try_variant_get("e", "$.to", "string"), F.lit(PERIOD_FORMAT)).alias("period_end"),
        _int_or_null(F.variant_get("e", "$.intensity.forecast", "variant")).alias("forecast"),
        _int_or_null(F.variant_get("e", "$.intensity.actual", "variant")).alias("actual"),
        F.try_variant_get("e", "$.intensity.index", "string").alias("intensity_index"))
    return rows, bad


# Expected shape of each element of ``data``: key path, allowed variant types,
# and whether JSON null is allowed.
ELEMENT_SHAPE = [
    ("$.from", ["STRING"], False),
    ("$.to", ["STRING"], False),
    ("$.intensity", ["OBJECT"], False),
    ("$.intensity.forecast", ["BIGINT"], True),
    ("$.intensity.actual", ["BIGINT"], True),
    ("$.intensity.index", ["STRING"], False),
]


def check_json_shape(df: DataFrame, id_col: str, json_col: str, shape=ELEMENT_SHAPE) -> DataFrame:
    """Missing keys and wrong types in every element of every payload:
    ``id, position, path, issue``.  A nullable key may be null but not absent.
    Keys under an object that is missing or not an object are not reported
    again.  An invalid payload gives one row with path ``$``."""
    parsed = parse_payload(df, json_col)
    # Each payload is parsed once: its elements (none for an empty array, one
    # empty row for a payload without a data array) come from the same pass.
    rows = parsed.select(id_col, "__doc", "__data", F.posexplode_outer("__data").alias("__pos", "e"))
    # A payload-level problem, if any, stands for the whole payload; it is null
    # whenever the payload has a data array.
    doc_missing = F.col("__doc").isNull()
    top_issue = (F.when(doc_missing, F.lit("invalid_json"))
                 .when(F.col("__data").isNull(),
                       F.when(F.variant_get("__doc", "$.data", "variant").isNull(), F.lit("missing_key"))
                       .otherwise(F.lit("wrong_type"))))
    issues = [F.struct(F.lit(None).cast("long").alias("position"),
                       F.when(doc_missing, F.lit("$")).otherwise(F.lit("$.data")).alias("path"),
                       top_issue.alias("issue"))]
    is_element = F.col("__pos").isNotNull()
    for path, types, nullable in shape:
        v = F.variant_get("e", path, "variant")
        kind = F.schema_of_variant(v)
        base = kind.startswith("OBJECT") if types == ["OBJECT"] else kind.isin(*types)
        ok_type = base | (F.is_variant_null(v) & F.lit(nullable))
        parent = path.rsplit(".", 1)[0]
        parent_ok = F.lit(True) if parent == "$" else F.schema_of_variant(F.variant_get("e", parent, "variant")).startswith("OBJECT")
        issue = F.when(~is_element | ~parent_ok, F.lit(None)).when(v.isNull(), F.lit("missing_key")) \
            .when(~ok_type, F.lit("wrong_type"))
        issues.append(F.struct(F.col("__pos").cast("long").alias("position"), F.lit(path).alias("path"),
                               issue.alias("issue")))
    found = rows.select(id_col, F.explode(F.array(*issues)).alias("i"))
    return found.where(F.col("i.issue").isNotNull()).select(id_col, "i.position", "i.path", "i.issue")
