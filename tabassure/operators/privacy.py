"""Privacy: k-anonymity, l-diversity, generalisation, suppression and masking.

Equivalence classes are found with one ``groupBy`` over the quasi-identifiers
(null is a value, as Spark groups it).  Suppression keeps rows through a
null-safe semi-join to the classes that reach ``k``, so no class is ever
collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabassure.functions.guarded import null_safe_key
from tabassure.operators.windows import with_totals
from tabassure.session import cut_lineage


def class_sizes(df: DataFrame, qids: Sequence[str]) -> DataFrame:
    return df.groupBy(*qids).agg(F.count(F.lit(1)).alias("__size"))


def k_anonymity(df: DataFrame, qids: Sequence[str], k: int = 5) -> DataFrame:
    """Smallest class, rows, classes, classes below ``k`` and the rows in them.
    An empty table has k 0 and fails."""
    sizes = class_sizes(df, qids)
    out = sizes.agg(F.coalesce(F.min("__size"), F.lit(0)).cast("long").alias("k_achieved"),
                    F.coalesce(F.sum("__size"), F.lit(0)).cast("long").alias("rows"),
                    F.count(F.lit(1)).cast("long").alias("classes"),
                    F.count_if(F.col("__size") < k).cast("long").alias("classes_below_k"),
                    F.coalesce(F.sum(F.when(F.col("__size") < k, F.col("__size"))), F.lit(0)).cast("long")
                    .alias("rows_at_risk"))
    return out.select("*", F.array(*[F.lit(q) for q in qids]).alias("qids"),
                      ((F.col("k_achieved") >= k) & (F.col("rows") > 0)).alias("passes"))


def l_diversity(df: DataFrame, qids: Sequence[str], sensitive: str) -> DataFrame:
    """Fewest distinct non-null sensitive values in any class.  Below 2 is a note."""
    per = df.groupBy(*qids).agg(F.count_distinct(sensitive).alias("__l"))
    out = per.agg(F.coalesce(F.min("__l"), F.lit(0)).cast("long").alias("l_achieved"),
                  F.count_if(F.col("__l") < 2).cast("long").alias("classes_below_2"))
    return out.withColumn("note", F.col("l_achieved") < 2)


def mapping_expr(col: str, mapping: dict, default: str | None = None) -> Column:
    """Replace values by their coarser target; ``default`` for other non-null values."""
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for source, target in mapping.items():
        expr = expr.when(c == F.lit(source), F.lit(target))
    return expr.otherwise(F.lit(default) if default is not None else c)


def generalise(df: DataFrame, mappings: dict) -> tuple[DataFrame, DataFrame]:
    """Overwrite each mapped column, in order, on all rows.

    ``mappings`` maps a column to ``(value_map, default)``.  An unknown column
    is skipped.  Returns the generalised rows and a summary per mapped column:
    ``column_name, target_values, cells_generalised`` (non-null source cells).
    """
    out = df
    summaries = []
    for col, (value_map, default) in mappings.items():
        if col not in df.columns:
            continue
        out = out.withColumn(col, mapping_expr(col, value_map, default))
        targets = set(value_map.values()) | ({default} if default is not None else set())
        summaries.append((col, len(targets)))
    counts = df.agg(*[F.count(F.col(c)).cast("long").alias(c) for c, _ in summaries]) if summaries else None
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).cast("long").alias("target_values"),
                              F.col(c).alias("cells_generalised")) for c, t in summaries])
    summary = counts.select(F.inline(rows)) if counts is not None else None
    return out, summary


def suppress_below_k(df: DataFrame, qids: Sequence[str], k: int) -> DataFrame:
    """Remove every row whose class has fewer than ``k`` rows (null-safe classes)."""
    keep = class_sizes(df, qids).where(F.col("__size") >= k).select(*[F.col(q).alias(f"__q_{q}") for q in qids])
    cond = None
    for q in qids:
        c = df[q].eqNullSafe(keep[f"__q_{q}"])
        cond = c if cond is None else cond & c
    return df.join(keep, cond, "left_semi")


def anonymise(df: DataFrame, qids: Sequence[str], k: int, mappings: dict,
              warn_above_pct: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """Generalise, then suppress classes still below ``k``, then reassess.

    Returns ``(rows, report)``; the report has ``rows_in, cells_generalised,
    rows_suppressed, suppressed_pct, warning, k_achieved, classes, passes``.
    """
    general, summary = generalise(df, mappings)
    kept = suppress_below_k(general, qids, k)
    after = k_anonymity(kept, qids, k)
    rows_in = df.agg(F.count(F.lit(1)).cast("long").alias("rows_in"))
    cells = summary.agg(F.coalesce(F.sum("cells_generalised"), F.lit(0)).cast("long").alias("cells_generalised"))
    rep = with_totals(with_totals(rows_in, cells), after)
    suppressed = (F.col("rows_in") - F.col("rows")).cast("long")
    pct = F.round(F.when(F.col("rows_in") > 0, F.lit(100.0) * suppressed / F.col("rows_in")).otherwise(F.lit(0.0)), 2)
    report = rep.select("rows_in", "cells_generalised", suppressed.alias("rows_suppressed"),
                        pct.alias("suppressed_pct"), (pct > warn_above_pct).alias("warning"), "k_achieved",
                        "classes", "passes")
    return kept, report


def mask_withheld(df: DataFrame, flag: str, null_cols: Sequence[str], relabel: dict) -> DataFrame:
    """On flagged rows, null the detail columns and replace categories with a
    fixed label, so neither leaks.  A null flag is not flagged."""
    f = F.coalesce(F.col(flag).cast("boolean"), F.lit(False))
    cols = []
    for c in df.columns:
        if c in null_cols:
            cols.append(F.when(f, F.lit(None).cast(dict(df.dtypes)[c])).otherwise(F.col(c)).alias(c))
        elif c in relabel:
            cols.append(F.when(f, F.lit(relabel[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def detail_levels(df: DataFrame, person: str, levels: Sequence[Sequence[str]], k: int) -> DataFrame:
    """How much detail each class of rows can show without pointing to fewer than ``k`` people.

    ``levels`` lists sets of columns from most to least detail, each within the
    one before.  A class that has ``k`` people at a level is settled there; only
    what is left over is classed at the next.  Returns the columns of the first
    level with ``level``, the position in ``levels``, or null where none is safe.

    Works on distinct (class, person) pairs, so no class is held in one place.
    """
    pairs = df.select(*levels[0], person).distinct().withColumn("level", F.lit(None).cast("int"))
    for position, columns in enumerate(levels):
        pairs = cut_lineage(df.sparkSession, pairs)
        own = null_safe_key(*columns)
        safe = pairs.where("level is null").groupBy(own.alias("safe")).agg(F.count_distinct(person).alias("people")) \
            .where(F.col("people") >= k).select("safe")
        pairs = pairs.join(safe, own == F.col("safe"), "left") \
            .withColumn("level", F.coalesce("level", F.when(F.col("safe").isNotNull(), position))).drop("safe")
    return pairs.select(*levels[0], "level").distinct()


def show_safe_detail(df: DataFrame, person: str, levels: Sequence[Sequence[str]], k: int) -> DataFrame:
    """The rows that can be shown, without ``person``, and with null in the columns that their class leaves out."""
    classes = detail_levels(df, person, levels, k).where("level is not null") \
        .select(null_safe_key(*levels[0]).alias("class"), "level")
    last = {c: max(i for i, columns in enumerate(levels) if c in columns) for c in levels[0]}
    shown = [F.when(F.col("level") <= last[c], F.col(c)).alias(c) if c in last else F.col(c) for c in df.columns if c != person]
    return df.join(classes, null_safe_key(*levels[0]) == F.col("class"), "inner").select(*shown)
