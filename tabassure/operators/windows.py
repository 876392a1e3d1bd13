"""Duplicate handling, runs, ranks and period-over-period change.

Where the question is "one row per key", the operators aggregate with
``min_by`` instead of sorting each key's rows in a window: the aggregate is
combined map-side, so a key holding a third of the table costs no more than
any other.  Run detection (flat runs, null runs, positions in a run) needs the
rows of an entity in order and uses an ordered scan, which splits a long history
across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabassure.operators.ordering import drop_scan_columns, global_running, number_runs, ordered, sequence_rows, with_previous


def asc_nulls_last_key(order_cols: Sequence[str]) -> Column:
    """A struct that compares like ``ORDER BY c1, c2, ... ASC NULLS LAST``."""
    fields = []
    for i, c in enumerate(order_cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str] | None = None):
    right_keys = list(right_keys or keys)
    cond = None
    for lk, rk in zip(keys, right_keys):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` order (ascending, nulls last).

    Null key parts compare equal.  Rows tied on the whole order are
    interchangeable.  Planned as a partial-then-final aggregate, not a sort.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), asc_nulls_last_key(order_by)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def lookup_first(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                 values: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Left join that cannot multiply rows: the right side is first cut to one row
    per key (the first in ``order_by``).  Null keys never match."""
    right_on = list(right_on)
    has_key = F.lit(True)
    for k in right_on:
        has_key = has_key & F.col(k).isNotNull()
    firsts = (right.where(has_key)
              .groupBy(*right_on)
              .agg(F.min_by(F.struct(*[F.col(v) for v in values]), asc_nulls_last_key(order_by)).alias("__r")))
    firsts = firsts.select(*[F.col(k).alias(f"__rk{i}") for i, k in enumerate(right_on)],
                           *[F.col(f"__r.{v}").alias(v) for v in values])
    # there can be many keys, so each task sorts its share of them rather than hold them all
    firsts = firsts.hint("merge")
    cond = None
    for i, lk in enumerate(left_on):
        c = left[lk] == firsts[f"__rk{i}"]
        cond = c if cond is None else cond & c
    out = left.join(firsts, cond, "left")
    return out.drop(*[f"__rk{i}" for i in range(len(right_on))])


def mark_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], id_col: str) -> DataFrame:
    """Flag each row as a member of a duplicated key group and as an excess row
    after the group's first (by ``order_by``).  ``id_col`` must identify rows.

    Group sizes and first ids are aggregated map-side and joined back; adaptive
    execution splits a hot key on the row side of that join.
    """
    keys = list(keys)
    groups = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(F.col(id_col), asc_nulls_last_key(order_by)).alias("__first_id"))
    g = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys], "__n", "__first_id")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(g[f"__g_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(g, cond, "inner")
    return joined.select(*df.columns,
                         (F.col("__n") > 1).alias("is_member"),
                         (F.col(id_col) != F.col("__first_id")).alias("is_excess"))


def flat_runs(df: DataFrame, value_col: str, partition_by: Sequence[str], order_by: Sequence[str],
              date_col: str | None = None) -> DataFrame:
    """Longest run of equal consecutive values per partition (rows, not days).

    Returns ``partition_by, longest_run`` and, with ``date_col``, the start of the
    first longest run as ``run_start_date``.
    """
    runs = number_runs(df, partition_by, order_by, value_col)
    agg = [F.count(F.lit(1)).alias("__len")]
    if date_col:
        agg.append(F.min(date_col).alias("__start"))
    per_run = runs.groupBy(*partition_by, "__run").agg(*agg)
    if date_col:
        order = F.struct(F.col("__len"), -F.col("__run"))
        best = per_run.groupBy(*partition_by).agg(
            F.max("__len").cast("long").alias("longest_run"),
            F.max_by(F.col("__start"), order).alias("run_start_date"))
        return best
    return per_run.groupBy(*partition_by).agg(F.max("__len").cast("long").alias("longest_run"))


def null_runs(df: DataFrame, value_col: str, partition_by: Sequence[str], order_col: str) -> DataFrame:
    """Every maximal run of consecutive null values per partition:
    ``partition_by, run_start, run_end, run_length``.  A run is numbered by the
    count of non-null values before it in the scan, computed without putting
    an entity's whole history in one task."""
    r = global_running(ordered(df, partition_by, [order_col]),
                       F.when(F.col(value_col).isNotNull(), 1).otherwise(0), "__run")
    return (drop_scan_columns(r).where(F.col(value_col).isNull())
            .groupBy(*partition_by, "__run")
            .agg(F.min(order_col).alias("run_start"), F.max(order_col).alias("run_end"),
                 F.count(F.lit(1)).cast("long").alias("run_length"))
            .drop("__run"))


def consecutive_at_level(df: DataFrame, value_col: str, partition_by: Sequence[str],
                         order_by: Sequence[str], name: str = "consecutive_days_at_level") -> DataFrame:
    """Position of each row within its current run of equal values, restarting
    at 1 when the value changes; a null starts a new run."""
    return number_runs(df, partition_by, order_by, value_col, position=name).drop("__run")


def peer_deviation(df: DataFrame, value_col: str, entity: str, peer_group: str) -> DataFrame:
    """Each entity's mean deviation from its peer group's row-weighted mean (the
    entity itself included).  Aggregates per entity before the peer window."""
    per = df.where(F.col(value_col).isNotNull()).groupBy(peer_group, entity).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value_col).alias("__s"))
    w = Window.partitionBy(peer_group)
    peer_mean = F.sum("__s").over(w) / F.sum("rows").over(w)
    return per.select(entity, peer_group, F.col("rows").cast("long").alias("rows"),
                      (F.col("__s") / F.col("rows") - peer_mean).alias("mean_deviation"))


def rank_and_decile(df: DataFrame, order_cols: Sequence, rank_name: str = "rank",
                    decile_name: str = "decile") -> DataFrame:
    """Rank 1..N without ties in ``order_cols`` order and
    ``decile = (10 * rank + N - 1) div N``.  Ranked without a single-task window."""
    ranked = sequence_rows(df, order_cols, name=rank_name)
    n = df.agg(F.count(F.lit(1)).alias("__N"))
    out = ranked.join(F.broadcast(n), how="inner", on=F.lit(True))
    return out.withColumn(decile_name, ((F.lit(10) * F.col(rank_name) + F.col("__N") - 1)
                                        .cast("long") / F.col("__N")).cast("long")).drop("__N")


def month_index(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def month_over_month(df: DataFrame, keys: Sequence[str], month_col: str, measure: str,
                     name: str = "change_pct") -> DataFrame:
    """Percent change of ``measure`` from the previous calendar month of the same
    keys; null when that month is absent or its value is not positive."""
    w = Window.partitionBy(*keys).orderBy(month_index(month_col)).rangeBetween(-1, -1)
    prior = F.first(F.col(measure)).over(w)
    return df.withColumn(name, F.when(prior > 0, F.lit(100.0) * (F.col(measure) - prior) / prior))


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.  The one-row side
    is broadcast; its size is fixed, whatever the input size."""
    return df.join(F.broadcast(totals), how="inner", on=F.lit(True))


def date_gaps(df: DataFrame, entity_cols: Sequence[str], date_col: str) -> DataFrame:
    """Calendar days missing inside each entity's span of dates.

    Returns ``entity_cols, first_date, last_date, reading_days`` (distinct
    dates), ``missing_days`` (days in the span with no row), ``gap_count`` and
    ``longest_gap_days``.  Rows are reduced to distinct (entity, date) pairs,
    then an ordered scan finds each date's predecessor, so a long history is
    split across tasks instead of sorted in one.
    """
    entity_cols = list(entity_cols)
    days = df.select(*entity_cols, date_col).where(F.col(date_col).isNotNull()).distinct()
    r = with_previous(ordered(days, entity_cols, [date_col]), entity_cols, [date_col])
    gap = F.when(F.col("__same_entity"), F.datediff(F.col(date_col), F.col(f"__prev_{date_col}")) - 1)
    scanned = drop_scan_columns(r.withColumn("__gap", gap))
    return scanned.groupBy(*entity_cols).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("reading_days"),
        F.coalesce(F.sum("__gap"), F.lit(0)).cast("long").alias("missing_days"),
        F.count_if(F.col("__gap") > 0).cast("long").alias("gap_count"),
        F.coalesce(F.max("__gap"), F.lit(0)).cast("long").alias("longest_gap_days"))
