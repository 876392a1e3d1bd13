"""Register-of-interests jobs over ``declarations``: date order, withheld
detail alignment, masking and publication."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators import defects as D
from tabassure.operators.checks import evaluate_rules, pair_order_rule
from tabassure.operators.privacy import mask_withheld, show_safe_detail
from tabassure.session import fresh_path
from tabassure.sources.tables import table

WITHHELD_LABEL = "Withheld"
LEAST_MEMBERS = 5
# What may tell members apart, from most to least detail.
DETAIL = [["authority", "ward", "role", "committee"], ["authority", "role", "committee"], ["authority", "role"], ["authority"]]


def declarations(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "declarations")


def check_pair_order(spark: SparkSession, root: str) -> DataFrame:
    """A declaration's last update must not be before its registration."""
    rule = pair_order_rule("registered_date", "last_updated_date",
                           check_id="pair_order:registered_date<=last_updated_date")
    return evaluate_rules(declarations(spark, root), [rule]).select(
        "check_id", "element_count", "unexpected_count", "success")


def defect_withheld_detail_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Detail must be null exactly where the declaration is withheld."""
    obs = D.conditional_null_alignment(declarations(spark, root), "declaration_detail", F.col("withheld"))
    return D.bounded(obs, "defect_withheld_detail_alignment", None, 0, extras=["withheld_rate"])


def mask_withheld_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Withheld declarations lose their detail and their category becomes Withheld."""
    d = declarations(spark, root).select("declaration_id", "member_id", "authority", "ward", "role",
                                         "declaration_category", "declaration_detail", "withheld",
                                         "registered_date", "last_updated_date")
    return mask_withheld(d, "withheld", ["declaration_detail"], {"declaration_category": WITHHELD_LABEL})


def publish_interests_register_to(declared: DataFrame, output: str, warn_above_pct: float = 10.0) -> DataFrame:
    """Write the public register to ``output/register`` and what it left out to ``output/report``.

    No combination of place, role and committee in it points to fewer than five
    members.  Ward, role and committee are given up only where that is needed.
    Rows that stay identifiable are suppressed; many of those raise a warning.
    """
    spark = declared.sparkSession
    masked = mask_withheld(declared, "withheld", ["declaration_detail"], {"declaration_category": WITHHELD_LABEL})
    columns = ["declaration_id", "authority", "ward", "role", "committee", "declaration_category", "declaration_detail", "withheld"]
    public = show_safe_detail(masked.select("member_id", *columns), "member_id", DETAIL, LEAST_MEMBERS)
    public.write.parquet(f"{output}/register")
    public = spark.read.schema(public.schema).parquet(f"{output}/register")
    rows_in = declared.count()
    suppressed = rows_in - public.count()
    pct = round(100 * suppressed / rows_in, 2) if rows_in else 0.0
    if pct > warn_above_pct:
        warnings.warn(f"{suppressed} of {rows_in} declarations ({pct}%) are suppressed", stacklevel=2)
    spark.createDataFrame([(rows_in, suppressed, pct, pct > warn_above_pct)],
                          "rows_in long, rows_suppressed long, suppressed_pct double, warning boolean") \
        .write.parquet(f"{output}/report")
    return public


def publish_interests_register(spark: SparkSession, root: str) -> DataFrame:
    """Publish the register into a new folder below the shared folder and return it."""
    return publish_interests_register_to(declarations(spark, root), fresh_path(spark, "interests_register"))
