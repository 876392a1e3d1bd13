"""Contract checks: what must be true of a table.

Row-level rules (not-null, domain, range, pattern, pair order, computed
values) are :class:`RowRule` objects.  :func:`evaluate_rules` fuses any number
of them into one aggregate, so a table is scanned once however many rules it
has, and returns one long row per rule.  Schema rules (columns, types) read
only the schema; key and reference rules aggregate per key first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabassure.functions.guarded import nan_to_null
from tabassure.operators.windows import with_totals


@dataclass
class RowRule:
    """A rule evaluated on every row.

    ``considered`` says whether a row counts (``element_count``); ``failed``
    whether a considered row breaks the rule (``unexpected_count``).  ``extras``
    are further aggregates reported beside the counts (for example the
    observed minimum and maximum).  A rule with ``bounds`` is an expected
    defect: its verdict is whether the ``observed`` extra lies within them.
    """
    check_id: str
    considered: Column
    failed: Column
    extras: dict = field(default_factory=dict)
    labels: dict = field(default_factory=dict)
    bounds: tuple | None = None


def evaluate_rules(df: DataFrame, rules: Sequence[RowRule], extra_names: Sequence[str] = (),
                   label_names: Sequence[str] = (), overall_id: str | None = None) -> DataFrame:
    """Evaluate all rules in one scan: ``labels..., check_id, element_count,
    unexpected_count, extras..., success``.  With ``overall_id``, a last row
    holds the conjunction of all verdicts, computed in the same aggregate."""
    from tabassure.operators.defects import verdict

    aggs = []
    for i, r in enumerate(rules):
        considered = F.coalesce(r.considered, F.lit(False))
        failed = considered & F.coalesce(r.failed, F.lit(True))
        aggs += [F.count_if(considered).alias(f"e{i}"), F.count_if(failed).alias(f"u{i}")]
        for name in extra_names:
            if name in r.extras:
                aggs.append(r.extras[name].alias(f"x{i}_{name}"))
    wide = df.agg(*aggs)
    structs = []
    verdicts = []
    for i, r in enumerate(rules):
        if r.bounds is not None:
            ok = verdict(F.col(f"x{i}_observed").cast("double"), *r.bounds)
            unexpected = F.lit(None).cast("long")
        else:
            ok = F.col(f"u{i}") == 0
            unexpected = F.col(f"u{i}").cast("long")
        verdicts.append(ok)
        parts = [F.lit(r.labels.get(n)).cast("string").alias(n) for n in label_names]
        parts += [F.lit(r.check_id).alias("check_id"), F.col(f"e{i}").cast("long").alias("element_count"),
                  unexpected.alias("unexpected_count")]
        for name in extra_names:
            parts.append((F.col(f"x{i}_{name}") if name in r.extras else F.lit(None)).cast("double").alias(name))
        parts.append(ok.alias("success"))
        structs.append(F.struct(*parts))
    if overall_id is not None:
        all_ok = verdicts[0]
        for v in verdicts[1:]:
            all_ok = all_ok & v
        parts = [F.lit(None).cast("string").alias(n) for n in label_names]
        parts += [F.lit(overall_id).alias("check_id"), F.lit(None).cast("long").alias("element_count"),
                  F.lit(None).cast("long").alias("unexpected_count")]
        parts += [F.lit(None).cast("double").alias(n) for n in extra_names]
        parts.append(all_ok.alias("success"))
        structs.append(F.struct(*parts))
    return wide.select(F.inline(F.array(*structs)))


# -- row rules ---------------------------------------------------------------

def not_null_rule(col: str, dtype: str | None = None, check_id: str | None = None) -> RowRule:
    """Every row must have a value (NaN counts as missing)."""
    c = F.col(col)
    missing = c.isNull() | (F.isnan(c) if dtype in ("double", "float") else F.lit(False))
    return RowRule(check_id or f"not_null:{col}", F.lit(True), missing, labels={"column_name": col})


def domain_rule(col: str, values: Sequence[str], check_id: str | None = None) -> RowRule:
    """Non-null values must belong to a closed set (exact comparison)."""
    c = F.col(col)
    return RowRule(check_id or f"domain:{col}", c.isNotNull(), ~c.isin(*values), labels={"column_name": col})


def range_rule(col: str, low=None, high=None, check_id: str | None = None) -> RowRule:
    """Non-null values must lie in an inclusive range; NaN counts as null."""
    c = nan_to_null(col)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (c < F.lit(low))
    if high is not None:
        outside = outside | (c > F.lit(high))
    return RowRule(check_id or f"range:{col}", c.isNotNull(), outside,
                   extras={"min_value": F.min(c), "max_value": F.max(c)}, labels={"column_name": col})


def pattern_rule(col: str, regex: str, check_id: str | None = None) -> RowRule:
    """Non-null values must match a regular expression (case-sensitive)."""
    c = F.col(col)
    return RowRule(check_id or f"pattern:{col}", c.isNotNull(), ~c.rlike(regex), labels={"column_name": col})


def forbidden_pattern_rule(col: str, regex: str, name: str) -> RowRule:
    """No non-null value may contain a match (searched anywhere, ignoring case)."""
    c = F.col(col)
    return RowRule(name, c.isNotNull(), c.rlike("(?i)" + regex), labels={"pattern_name": name})


def pair_order_rule(left: str, right: str, strict: bool = False, check_id: str | None = None) -> RowRule:
    """``left <= right`` (``<`` when strict).  A row is skipped only if both
    sides are null; one null side fails."""
    lc, rc = F.col(left), F.col(right)
    ok = (lc < rc) if strict else (lc <= rc)
    return RowRule(check_id or f"pair_order:{left}<={right}", lc.isNotNull() | rc.isNotNull(),
                   ~F.coalesce(ok, F.lit(False)))


def computed_rule(col: str, expected: Column, round_to: int | None = None, rel_tol: float = 0.0,
                  considered: Column | None = None, check_id: str | None = None) -> RowRule:
    """A stored value must equal a formula within rounding (``0.5 * 10^-round_to
    + 1e-12``) or within a relative tolerance; the divisor is 1 when the
    expected value is within 1e-12 of zero.  A null value fails."""
    v = F.col(col)
    resid = F.abs(v - expected)
    ok = F.lit(False)
    if round_to is not None:
        ok = ok | (resid <= F.lit(0.5 * 10 ** (-round_to) + 1e-12))
    if rel_tol:
        denom = F.when(F.abs(expected) <= F.lit(1e-12), F.lit(1.0)).otherwise(F.abs(expected))
        ok = ok | (resid / denom <= F.lit(rel_tol))
    return RowRule(check_id or f"computed:{col}", considered if considered is not None else F.lit(True),
                   ~F.coalesce(ok, F.lit(False)))


# -- schema checks -------------------------------------------------------------

def check_columns(df: DataFrame, declared: Sequence[str], check_id: str = "columns") -> DataFrame:
    """Columns are exactly those declared, in order.  Reads only the schema."""
    actual = df.columns
    diffs = sum(1 for a, d in zip(actual, declared) if a != d) + abs(len(actual) - len(declared))
    spark = df.sparkSession
    return spark.createDataFrame([(check_id, len(declared), diffs, diffs == 0)],
                                 "check_id string, element_count bigint, unexpected_count bigint, success boolean")


# Spark type names accepted for each of the six declared column types.
TYPE_FAMILIES = {
    "string": {"string", "char", "varchar"},
    "integer": {"tinyint", "smallint", "int", "bigint"},
    "double": {"float", "double"},
    "boolean": {"boolean"},
    "date": {"date", "timestamp", "timestamp_ntz"},
    "datetime": {"timestamp", "timestamp_ntz", "date"},
}


def _type_name(dt: T.DataType) -> str:
    name = dt.simpleString()
    return name.split("(")[0]


def check_types(df: DataFrame, table_name: str, declared: dict) -> DataFrame:
    """Each declared column is in its declared type family; a missing column fails."""
    actual = {f.name: _type_name(f.dataType) for f in df.schema.fields}
    rows = []
    for col, dtype in declared.items():
        a = actual.get(col)
        rows.append((table_name, col, dtype, a, a is not None and a in TYPE_FAMILIES[dtype]))
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, actual_type string, success boolean")


# -- table checks ----------------------------------------------------------------

def check_row_count(df: DataFrame, table_name: str, declared_rows: int | None, tolerance: float = 0.2) -> DataFrame:
    """Row count within ``int(n * (1 - tolerance))..int(n * (1 + tolerance))``;
    passes with null bounds when no size is declared."""
    low = int(declared_rows * (1 - tolerance)) if declared_rows is not None else None
    high = int(declared_rows * (1 + tolerance)) if declared_rows is not None else None
    n = F.count(F.lit(1)).cast("long")
    ok = (n >= F.lit(low)) & (n <= F.lit(high)) if declared_rows is not None else F.lit(True)
    return df.agg(F.lit(table_name).alias("table_name"), n.alias("row_count"),
                  F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"), ok.alias("success"))


def check_unique(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (every member counts) and how many
    keys repeat.  Rows whose key columns are all null are skipped, but counted
    among the rows checked.  One aggregate per key gives all three numbers, so
    the table is read once."""
    any_key = F.lit(False)
    for k in key:
        any_key = any_key | F.col(k).isNotNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    repeated = any_key & (F.col("__n") > 1)
    stats = counts.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("element_count"),
                       F.coalesce(F.sum(F.when(repeated, F.col("__n"))), F.lit(0)).cast("long")
                       .alias("unexpected_count"),
                       F.count_if(repeated).cast("long").alias("duplicate_keys"))
    return stats.select(F.lit(table_name).alias("table_name"), "element_count",
                        "unexpected_count", "duplicate_keys",
                        (F.col("unexpected_count") == 0).alias("success"))


def check_constant(df: DataFrame, col: str, check_id: str) -> DataFrame:
    """The column holds one value throughout (nulls skipped)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    out = counts.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("element_count"),
                     F.coalesce(F.max("__n"), F.lit(0)).cast("long").alias("__top"),
                     F.count(F.lit(1)).cast("long").alias("distinct_values"))
    return out.select(F.lit(check_id).alias("check_id"), "element_count",
                      (F.col("element_count") - F.col("__top")).cast("long").alias("unexpected_count"),
                      "distinct_values", (F.col("distinct_values") == 1).alias("success"))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_on: Sequence[str], parent_on: Sequence[str],
                      relationship: str) -> DataFrame:
    """Child rows whose key has no parent row (a null key part is an orphan),
    and distinct orphan keys (null counted once).

    The child is reduced to per-key counts and left-joined to the parent's
    distinct keys, so only keys cross the network, and one aggregate over the
    joined keys gives both the rows checked and the orphans (the child is
    scanned once).
    """
    names = [f"__k{i}" for i in range(len(child_on))]
    keys = child.groupBy(*[F.col(c).alias(n) for c, n in zip(child_on, names)]).agg(
        F.count(F.lit(1)).alias("__n"))
    parents = parent.select(*[F.col(c).alias(n) for c, n in zip(parent_on, names)]).distinct() \
        .withColumn("__found", F.lit(True))
    joined = keys.join(parents, names, "left")
    orphan = F.col("__found").isNull()
    has_null = F.lit(False)
    for n in names:
        has_null = has_null | F.col(n).isNull()
    stats = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("long").alias("unexpected_count"),
        (F.count_if(orphan & ~has_null) + F.coalesce(F.max(F.when(orphan & has_null, 1)), F.lit(0)))
        .cast("long").alias("orphan_keys"))
    return stats.select(F.lit(relationship).alias("relationship"), "element_count",
                        "unexpected_count", "orphan_keys",
                        (F.col("unexpected_count") == 0).alias("success"))


def rank_permutation_and_decile(df: DataFrame, rank: str, decile: str) -> DataFrame:
    """``rank`` is a permutation of 1..N, and ``decile`` equals
    ``clip(ceil(rank / (N / 10)), 1, 10)`` on every row."""
    n = df.agg(F.count(F.lit(1)).alias("__N"))
    with_n = with_totals(df.select(rank, decile), n)
    expected = F.least(F.greatest(F.ceil(F.col(rank) / (F.col("__N") / F.lit(10.0))), F.lit(1)), F.lit(10))
    stats = with_n.agg(
        F.first("__N").alias("__N"), F.count_if(F.col(rank).isNull()).alias("__nulls"),
        F.min(rank).alias("__min"), F.max(rank).alias("__max"), F.count_distinct(rank).alias("__distinct"),
        F.count_if(~F.coalesce(F.col(decile) == expected, F.lit(False))).alias("__bad"))
    n_all = F.coalesce(F.col("__N"), F.lit(0)).cast("long")
    perm_ok = (F.col("__nulls") == 0) & (F.col("__min") == 1) & (F.col("__max") == n_all) & \
        (F.col("__distinct") == n_all)
    rows = F.array(
        F.struct(F.lit("rank_permutation").alias("check_id"), n_all.alias("element_count"),
                 (F.col("__nulls") + n_all - F.col("__distinct")).cast("long").alias("unexpected_count"),
                 F.coalesce(perm_ok, F.lit(False)).alias("success")),
        F.struct(F.lit("decile_matches").alias("check_id"), n_all.alias("element_count"),
                 F.col("__bad").cast("long").alias("unexpected_count"), (F.col("__bad") == 0).alias("success")))
    return stats.select(F.inline(rows))


def check_group_order(df: DataFrame, group: str, measure: str, order: Sequence[str]) -> DataFrame:
    """A group statistic (mean of non-null ``measure``) rises strictly in the
    declared group order; a group with no values fails.  The verdict is
    repeated on every group row."""
    means = df.groupBy(group).agg(F.avg(measure).alias("mean_risk"))
    declared = df.sparkSession.createDataFrame([(g, i + 1) for i, g in enumerate(order)],
                                               f"{group} string, band_order bigint")
    rows = declared.join(means, group, "left")
    w = Window.orderBy("band_order")
    prev = F.lag("mean_risk").over(w)
    step_ok = F.when(F.col("band_order") == 1, F.col("mean_risk").isNotNull()).otherwise(
        F.coalesce(F.col("mean_risk") > prev, F.lit(False)))
    flagged = rows.withColumn("__ok", step_ok)
    verdict = flagged.agg(F.bool_and("__ok").alias("success"))
    return with_totals(flagged.drop("__ok"), verdict).select(group, "band_order", "mean_risk", "success")
