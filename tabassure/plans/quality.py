"""Contract checks over the tables: columns, sizes, types, nulls, keys,
domains, ranges, patterns, references and computed values.

Rules on one table are fused so each table is scanned once per job; results
use the long layout ``check_id, element_count, unexpected_count, ..., success``
so they can be combined with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators import checks as C
from tabassure.operators import defects as D
from tabassure.operators.joins import key_overlap as _key_overlap
from tabassure.operators.joins import rate_card_price
from tabassure.operators.topk import failing_rows
from tabassure.sources.tables import table

# Declared column order and types of usage_records.
USAGE_COLUMNS = {
    "record_id": "integer", "workload_id": "string", "usage_date": "date", "business_unit": "string",
    "service": "string", "platform": "string", "environment": "string", "region": "string",
    "vcpu_hours": "double", "memory_gb_hours": "double", "storage_gb": "double", "utilisation_pct": "double",
    "cost_gbp": "double", "loaded_at": "datetime",
}
# Declared column types of heat_days; the alert issue time is declared a datetime.
HEAT_DAYS_COLUMNS = {
    "area": "string", "observation_date": "date", "temp_max_c": "double", "temp_min_c": "double",
    "relative_humidity_pct": "double", "alert_level": "string", "issued_at": "datetime",
}
# Rows that each table has when it is complete.
DECLARED_ROWS = {"usage_records": 2_800_000, "station_readings": 445_000, "messages": 90_000}
ENVIRONMENTS = ["prod", "preprod", "test", "dev", "dr"]
ALERT_LEVELS = ["Green", "Yellow", "Amber", "Red"]
# The owning business units of usage, exactly as written, with the placeholder for unowned spend.
BUSINESS_UNITS = ["Retail Lending", "Payments", "Wealth Desk", "Group Finance", "People Services", "Risk Office",
                  "Digital Channels", "Card Services", "Treasury Ops", "UNALLOCATED"]
NOT_NULL_USAGE = ["record_id", "workload_id", "usage_date", "business_unit", "utilisation_pct", "cost_gbp"]
IDENTIFIER_PATTERNS = [("usage_records", "workload_id", r"^WL-[0-9]{7}$"),
                       ("station_readings", "station_id", r"^WS[0-9]{6}$"),
                       ("declarations", "declaration_id", r"^DEC-[0-9]{10}$")]


def _usage(spark, root):
    return table(spark, root, "usage_records")


def check_usage_columns(spark: SparkSession, root: str) -> DataFrame:
    """usage_records has exactly its declared columns in declared order."""
    return C.check_columns(_usage(spark, root), list(USAGE_COLUMNS), "columns:usage_records")


def check_row_count(spark: SparkSession, root: str, declared: dict[str, int | None] = DECLARED_ROWS) -> DataFrame:
    """Each table's row count lies within 20% of its declared size; a table declared without one passes."""
    parts = [C.check_row_count(table(spark, root, name), name, rows) for name, rows in declared.items()]
    return reduce(DataFrame.unionByName, parts)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Each declared column of usage_records and heat_days is in its type family."""
    return C.check_types(_usage(spark, root), "usage_records", USAGE_COLUMNS).unionByName(
        C.check_types(table(spark, root, "heat_days"), "heat_days", HEAT_DAYS_COLUMNS))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls (and NaN) in the usage columns that must be filled."""
    u = _usage(spark, root)
    types = dict(u.dtypes)
    rules = [C.not_null_rule(c, types[c]) for c in NOT_NULL_USAGE]
    return C.evaluate_rules(u, rules, label_names=["column_name"]).select(
        "column_name", "element_count", "unexpected_count", "success")


def check_business_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Business keys that identify more than one row, per table."""
    keys = {"station_readings": ["station_id", "observation_date"],
            "field_observations": ["field_id", "observation_date"],
            "heat_days": ["area", "observation_date"]}
    parts = [C.check_unique(table(spark, root, t), t, k) for t, k in keys.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _labelled(df: DataFrame, table_name: str, rules, extras=()) -> DataFrame:
    out = C.evaluate_rules(df, rules, extra_names=extras, label_names=["column_name"])
    return out.withColumn("table_name", F.lit(table_name))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Closed-set columns hold only allowed values (exact comparison)."""
    usage = _labelled(_usage(spark, root), "usage_records",
                      [C.domain_rule("environment", ENVIRONMENTS), C.domain_rule("business_unit", BUSINESS_UNITS)])
    heat = _labelled(table(spark, root, "heat_days"), "heat_days", [C.domain_rule("alert_level", ALERT_LEVELS)])
    return usage.unionByName(heat).select("table_name", "column_name", "element_count", "unexpected_count", "success")


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive numeric ranges, with the observed minimum and maximum."""
    ex = ["min_value", "max_value"]
    usage = _labelled(_usage(spark, root), "usage_records",
                      [C.range_rule("utilisation_pct", 0, 100), C.range_rule("cost_gbp", 0, None)], ex)
    fields = _labelled(table(spark, root, "field_observations"), "field_observations",
                       [C.range_rule("ndvi", -1, 1)], ex)
    areas = _labelled(table(spark, root, "area_profiles"), "area_profiles", [C.range_rule("income_score", 0, 1)], ex)
    return usage.unionByName(fields).unionByName(areas).select(
        "table_name", "column_name", "element_count", "unexpected_count", "min_value", "max_value", "success")


def check_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Identifier formats, matched in full and case-sensitively."""
    parts = [_labelled(table(spark, root, t), t, [C.pattern_rule(c, p)]) for t, c, p in IDENTIFIER_PATTERNS]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "column_name", "element_count", "unexpected_count", "success")


def check_constant(spark: SparkSession, root: str) -> DataFrame:
    """rate_cards.effective_from holds one value throughout."""
    return C.check_constant(table(spark, root, "rate_cards"), "effective_from", "constant:rate_cards.effective_from")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child keys with no parent row, for each declared relationship."""
    rels = [("crime_counts", "area_code", "area_profiles", "area_code"),
            ("field_observations", "nearest_station_id", "station_readings", "station_id"),
            ("usage_records", "platform", "rate_cards", "platform")]
    parts = [C.check_foreign_key(table(spark, root, c), table(spark, root, p), [ck], [pk], f"{c}.{ck}->{p}.{pk}")
             for c, ck, p, pk in rels]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cost_rule(considered=None) -> C.RowRule:
    return C.computed_rule("cost_gbp", F.col("__expected"), round_to=2, rel_tol=0.01, considered=considered,
                           check_id="computed:cost_gbp")


def check_computed_cost(spark: SparkSession, root: str) -> DataFrame:
    """Billed cost against the rate-card price, within rounding or 1%."""
    priced = rate_card_price(_usage(spark, root), table(spark, root, "rate_cards"))
    return C.evaluate_rules(priced, [cost_rule()]).select("check_id", "element_count", "unexpected_count", "success")


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct join keys on each side and in both, for two joins."""
    a = _key_overlap(table(spark, root, "field_observations"), table(spark, root, "station_readings"),
                     "nearest_station_id", "station_id", "field_observations.nearest_station_id~station_readings.station_id")
    b = _key_overlap(table(spark, root, "crime_counts"), table(spark, root, "area_profiles"),
                     "area_code", "area_code", "crime_counts.area_code~area_profiles.area_code")
    return a.unionByName(b)


def failing_rows_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten offending usage rows per failed row-level check, by record id."""
    u = _usage(spark, root)
    util = F.col("utilisation_pct")
    checks = {
        "range:utilisation_pct": ((util < 0) | (util > 100) | F.isnan(util), util),
        "not_null:cost_gbp": (F.col("cost_gbp").isNull() | F.isnan("cost_gbp"), F.col("cost_gbp")),
        "domain:business_unit": (F.col("business_unit").isNotNull() & ~F.col("business_unit").isin(*BUSINESS_UNITS),
                                 F.col("business_unit")),
    }
    return failing_rows(u, checks, "record_id", 10)


def usage_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All row-level contract checks and the placeholder-owner defect on
    usage_records in one scan, with an overall verdict."""
    u = _usage(spark, root)
    rates = table(spark, root, "rate_cards").select(
        "platform", "cpu_rate_gbp", "memory_rate_gbp", "storage_rate_gbp_month").withColumn("__rated", F.lit(True))
    joined = u.join(rates, "platform", "left")
    expected = (F.col("vcpu_hours") * F.col("cpu_rate_gbp") + F.col("memory_gb_hours") * F.col("memory_rate_gbp")
                + F.col("storage_gb") * F.col("storage_rate_gbp_month") / F.lit(30.0))
    joined = joined.withColumn("__expected", expected)
    types = dict(u.dtypes)
    rules = [C.not_null_rule(c, types[c]) for c in NOT_NULL_USAGE]
    rules += [C.domain_rule("environment", ENVIRONMENTS), C.domain_rule("business_unit", BUSINESS_UNITS),
              C.range_rule("utilisation_pct", 0, 100), C.range_rule("cost_gbp", 0, None),
              C.pattern_rule("workload_id", IDENTIFIER_PATTERNS[0][2]),
              cost_rule(considered=F.col("__rated").isNotNull())]
    sentinel = C.RowRule("defect:unallocated_rows", F.lit(True), F.lit(False),
                         extras={"observed": F.try_divide(F.count_if(F.col("business_unit") == "UNALLOCATED")
                                                          .cast("double"), F.count(F.lit(1)))},
                         bounds=(0.01, None))
    return C.evaluate_rules(joined, rules + [sentinel], extra_names=["observed"], overall_id="overall")


def defect_unallocated_rows(spark: SparkSession, root: str) -> DataFrame:
    """The placeholder owner must hold at least 1% of usage rows."""
    return D.bounded(D.sentinel_share(_usage(spark, root), "business_unit", "UNALLOCATED"),
                     "defect_unallocated_rows", 0.01, None)
