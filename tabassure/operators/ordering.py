"""Global order without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.  The
helpers here range-partition on the full sort key instead (Spark samples the
key, so a hot value is split across partitions by the tiebreak columns), sort
within each partition, and add per-partition offsets computed from a small
table of partition counts.  Only that table - one row per partition and group -
is ever combined in one place.

The partition a row lands in depends on Spark's sample of the key, which may
differ if the input is recomputed.  Rows that are numbered are therefore
checkpointed to the shared checkpoint folder before the per-partition tables
are derived from them, so every branch of the plan (and any retry after a lost
executor) sees the same partitions.  Ordered scans fix the bounds first and need
no checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabassure.session import cut_lineage

_PID = "__scan_pid"
_MID = "__scan_mid"
# Sketches of quantiles are off by at most one in this many ranks.
_ACCURACY = 10_000


def _ordering(order_cols: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_cols]


def _ranges(df: DataFrame, partitions: int | None) -> int:
    """How many ranges to cut the rows into; as many as any other shuffle unless stated."""
    return max(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` and on ``groups``, where a null group equals a null group."""
    own = {c: f"__right_{c}" for c in [*keys, *groups]}
    match = [F.col(k) == F.col(own[k]) for k in keys] + [F.col(g).eqNullSafe(F.col(own[g])) for g in groups]
    return left.join(right.withColumnsRenamed(own), match or F.lit(True), "inner").drop(*own.values())


def sequence_rows(df: DataFrame, order_cols: Sequence, group_cols: Sequence[str] = (),
                  name: str = "row_pos", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ``order_cols`` order within each group of
    ``group_cols`` (all rows when empty), like ``row_number()``.

    Meant for few groups (the whole table, or a handful of strata).  The order
    should be total (end with a unique column) for the numbering to be
    reproducible; rows equal in the whole key are numbered in an arbitrary order.
    """
    group_cols = list(group_cols)
    ordering = [F.col(g).asc_nulls_last() for g in group_cols] + _ordering(order_cols)
    ranged = (df.repartitionByRange(_ranges(df, partitions), *ordering)
              .sortWithinPartitions(*ordering)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    # monotonically_increasing_id holds the partition id in the upper 31 bits and
    # the position within the partition in the lower 33 bits.
    ranged = ranged.withColumn(_MID, F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33))
    ranged = cut_lineage(df.sparkSession, ranged)
    counts = ranged.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    w = Window.partitionBy(*[F.col(g) for g in group_cols]).orderBy(_PID) if group_cols \
        else Window.orderBy(_PID)
    offsets = counts.select(
        _PID, *group_cols, "__first",
        (F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("__offset"))
    # one row per range, and one more wherever a group ends within a range
    joined = _join_groups(ranged, F.broadcast(offsets), [_PID], group_cols)
    return joined.withColumn(name, (F.col("__offset") + F.col(_MID) - F.col("__first") + 1).cast("long")) \
        .drop(_PID, _MID, "__offset", "__first")


def running_totals(df: DataFrame, order_cols: Sequence, sum_cols: Sequence[str],
                   prefix: str = "cum_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` = running sum of ``c`` in global ``order_cols`` order
    (inclusive of the current row).

    Rows are first range-partitioned on the order; sums run within each range and
    a small table of range totals supplies the offsets.  Intended for tables that
    are already aggregated to one row per sort key.
    """
    ordering = _ordering(order_cols)
    ranged = cut_lineage(df.sparkSession,
                         df.repartitionByRange(_ranges(df, partitions), *ordering).withColumn(_PID, F.spark_partition_id()))
    within = Window.partitionBy(_PID).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"__local_{c}") for c in sum_cols])
    totals = ranged.groupBy(_PID).agg(*[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0)).alias(f"__off_{c}")
                                    for c in sum_cols])
    out = local.join(F.broadcast(offsets), _PID, "inner")  # one row per range
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.col(f"__off_{c}") + F.col(f"__local_{c}"))
    return out.drop(_PID, *[f"__local_{c}" for c in sum_cols], *[f"__off_{c}" for c in sum_cols])


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics at
    position ``q * (n - 1)``, per group, over non-null values.  Meant for few groups.

    The values are not sorted.  A sketch gives each quantile an interval that is
    sure to hold it.  A second pass counts the values between the intervals and
    those in them one by one, about a thousandth of all for each quantile.
    Returns ``group_cols, q, value``.
    """
    groups, probs = list(group_cols), sorted({float(q) for q in probs})
    vals = df.select(*groups, F.col(value_col).alias("__v")).where(F.col("__v").isNotNull())
    ends = [min(max(q + side * 5 / _ACCURACY, 0.0), 1.0) for q in probs for side in (-1, 1)]
    sketch = vals.groupBy(*groups).agg(F.percentile_approx("__v", ends, _ACCURACY).alias("__ends"), F.count(F.lit(1)).alias("__size"))
    # __v stays in an interval and becomes the start of the next one before it; null is past the last
    kept = F.struct(F.col("__v").alias("v"), F.lit(2).alias("within"))
    cases = [F.when(F.col("__size") <= _ACCURACY, kept)]  # too few for an interval to reach the neighbouring ranks
    for i, (low, high) in enumerate(zip(ends[::2], ends[1::2])):
        start, end = F.col("__ends")[2 * i], F.col("__ends")[2 * i + 1]
        if low > 0:
            cases.append(F.when(F.col("__v") < start, F.struct(start.alias("v"), F.lit(1).alias("within"))))
        cases.append(F.when(F.lit(True) if high == 1 else F.col("__v") <= end, kept))
    counts = _join_groups(vals, F.broadcast(sketch), [], groups).groupBy(*groups, F.coalesce(*cases).alias("__place")) \
        .agg(F.count(F.lit(1)).alias("__c"))
    in_order = Window.partitionBy(*groups).orderBy(F.col("__place").asc_nulls_last())
    counts = counts.select(*groups, "__place", F.sum("__c").over(Window.partitionBy(*groups)).alias("__n"), "__c",
                           F.sum("__c").over(in_order).alias("__upto"))

    def at(position: Column) -> Column:
        here = (F.col("__upto") - F.col("__c") < position) & (position <= F.col("__upto"))
        known = F.when(F.col("__place.within") == 2, F.col("__place.v")) \
            .otherwise(F.raise_error(F.lit("a quantile lies outside its interval")))
        return F.max(F.when(here, known))

    found = []
    for q in probs:
        h = F.lit(q) * (F.col("__n") - 1)
        low, high = at(F.floor(h) + 1), at(F.ceil(h) + 1)
        found.append(F.struct(F.lit(q).alias("q"), (low + (high - low) * F.max(h - F.floor(h))).alias("value")))
    return counts.groupBy(*groups).agg(F.array(*found).alias("found")).select(*groups, F.inline("found")).where(F.col("value").isNotNull())


# -- ordered scans within entities ------------------------------------------------
#
# Questions about consecutive rows of an entity (runs, gaps, positions in a
# run) need the rows in order.  A window partitioned by the entity would put a
# hot entity in one task.  Instead the order (entity, then the order columns) is
# cut into ranges, so a long history is split across tasks.  Each range is
# scanned where it lies, and a small table with one row per range (its first and
# last rows, its totals) stitches the ranges together.
#
# The bounds of the ranges are taken once from a sample of the keys and become
# constants of the plan.  A row's range then follows from the row alone: every
# branch of a plan and every retry sees the same ranges, nothing has to be
# checkpointed, and whole rows are shuffled once.

_POS = "__scan_pos"
_KEYS_PER_RANGE = 20
# Ranges are numbered below 2**30 and runs within a range below 2**33.
_RUNS = 33


def _scan_key(cols: Sequence) -> Column:
    """Compares like ``ORDER BY c1, c2, ... ASC NULLS LAST``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.struct(*[f for i, c in enumerate(cols) for f in (c.isNull().alias(f"n{i}"), c.alias(f"v{i}"))])


def ordered(df: DataFrame, entity_cols: Sequence[str], order_cols: Sequence, partitions: int | None = None) -> DataFrame:
    """Tag each row with its range (``__scan_pid``) and with what places it
    within the order (``__scan_pos``).

    ``order_cols`` are names or expressions, ascending with nulls last.  Rows
    that agree in them are ordered by a hash of all their columns.
    """
    key = _scan_key([*entity_cols, *order_cols])
    ranges = _ranges(df, partitions)
    sample = df.select(key.alias("k")).orderBy(F.rand(11)).limit(_KEYS_PER_RANGE * ranges)
    keys = F.sort_array(F.collect_list("k"))
    bounds = sample.agg(F.to_json(F.filter(keys, lambda k, i: (i + 1) % _KEYS_PER_RANGE == 0)).alias("b")).first().b
    known = F.from_json(F.lit(bounds), f"array<{sample.schema['k'].dataType.simpleString()}>")
    # a binary search for the number of bounds that are not above the key
    steps = F.array(*[F.lit(1 << b) for b in range(ranges.bit_length(), -1, -1)])
    place = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(known, low + step - 1) <= F.col("__scan_key"), low + step).otherwise(low))
    tagged = df.withColumn("__scan_key", key).withColumn(_PID, place)
    return tagged.withColumn(_POS, F.struct("__scan_key", F.xxhash64(*df.columns).alias("tie"))).drop("__scan_key")


def _scan_window():
    return Window.partitionBy(_PID).orderBy(_POS)


def _entity(entity_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in entity_cols])


def with_previous(r: DataFrame, entity_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Add ``__prev_<c>`` (the previous row's value in the same entity) and
    ``__same_entity`` (whether there is a previous row of the same entity)."""
    row = F.struct(_entity(entity_cols).alias("e"), *[F.col(c) for c in value_cols])
    last = r.groupBy(_PID).agg(F.max_by(row, _POS).alias("__last"))
    before = last.select(_PID, F.lag("__last").over(Window.orderBy(_PID)).alias("__before"))
    out = r.join(F.broadcast(before), _PID, "left")  # one row per range
    out = out.withColumn("__previous", F.coalesce(F.lag(row).over(_scan_window()), F.col("__before")))
    same = F.col("__previous").isNotNull() & F.col("__previous.e").eqNullSafe(_entity(entity_cols))
    return out.select(*r.columns, same.alias("__same_entity"),
                      *[F.when(same, F.col(f"__previous.{c}")).alias(f"__prev_{c}") for c in value_cols])


def global_running(r: DataFrame, value, name: str, how: str = "sum", backwards: bool = False) -> DataFrame:
    """Add ``name``, the running sum, max or min of ``value`` over all rows in
    scan order (against it with ``backwards``), up to and including the current
    row.  ``value`` is best a plain expression of the rows, not of a window."""
    v = F.col(value) if isinstance(value, str) else value
    r = r.withColumn("__value", v)
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    position, place = (F.col(_POS).desc(), F.col(_PID).desc()) if backwards else (F.col(_POS), F.col(_PID))
    local = r.withColumn("__local", agg("__value").over(
        Window.partitionBy(_PID).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)))
    totals = r.groupBy(_PID).agg(agg("__value").alias("__total"))
    before = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    out = local.join(F.broadcast(totals.select(_PID, agg("__total").over(before).alias("__before"))), _PID, "left")  # one row per range
    combined = {"sum": F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)),
                "max": F.greatest("__before", "__local"), "min": F.least("__before", "__local")}[how]
    return out.withColumn(name, combined).drop("__value", "__local", "__before")


def nearest_known(df: DataFrame, entity_cols: Sequence[str], order_col: str, value_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``earlier`` and ``later``: the closest rows of the same entity, the row itself included, that have a
    ``value_col``, each as a struct of their order (``at``) and value (``v``), or null if there is none."""
    r = ordered(df, entity_cols, [order_col], partitions)
    entity = _entity(entity_cols)
    known = F.when(F.col(value_col).isNotNull(), F.struct(_scan_key([*entity_cols, order_col]).alias("key"), entity.alias("e"),
                                                          F.col(order_col).alias("at"), F.col(value_col).alias("v")))
    r = global_running(r, known, "__earlier", "max")
    r = global_running(r, known, "__later", "min", backwards=True)
    return r.select(*df.columns, *[F.when(F.col(f"__{c}.e").eqNullSafe(entity), F.struct(f"__{c}.at", f"__{c}.v")).alias(c)
                                   for c in ("earlier", "later")])


def _stitched(ends: DataFrame) -> DataFrame:
    """For each range, whether its first group began earlier, the range where it
    began, and how many of its rows lie before this range.

    ``ends`` has one row per range: ``goes_on`` (its first group is also the last
    group of the range before), ``whole`` (it holds one group only) and ``tail``
    (the rows of its last group)."""
    w = Window.orderBy(_PID)
    ends = ends.select("*", F.lag("whole").over(w).alias("w1"), F.lag(_PID).over(w).alias("p1"),
                       F.coalesce(F.sum("tail").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("c0"),
                       F.coalesce(F.sum("tail").over(w.rowsBetween(Window.unboundedPreceding, -2)), F.lit(0)).alias("c1"))
    began = F.when(~F.col("goes_on"), F.struct(F.col(_PID).alias("at"), F.col("c0").alias("base"))) \
        .when(~F.col("w1"), F.struct(F.col("p1").alias("at"), F.col("c1").alias("base")))
    ends = ends.withColumn("__began", F.max(began).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ends.select(_PID, "goes_on", F.col("__began.at").alias("__root"), (F.col("c0") - F.col("__began.base")).alias("__earlier"))


def number_runs(df: DataFrame, entity_cols: Sequence[str], order_cols: Sequence, value_col: str, name: str = "__run",
                position: str | None = None, partitions: int | None = None) -> DataFrame:
    """Number the runs of equal consecutive values within each entity; each null
    is a run of its own.  Run numbers increase along the scan order.

    ``position`` names a column for each row's place in its run, from 1.  It
    takes one more pass over the entity, order and value columns.
    """
    r = ordered(df, entity_cols, order_cols, partitions)
    item = F.struct(_entity(entity_cols).alias("e"), F.col(value_col).alias("v"))
    w = _scan_window()
    before = F.lag(item).over(w)
    new = before.isNull() | F.col(value_col).isNull() | ~before.eqNullSafe(item)
    local = r.withColumn("__new", new.cast("long")).withColumn("__local", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("__last", F.max("__local").over(Window.partitionBy(_PID)))
    ends = r.groupBy(_PID).agg(F.min_by(item, _POS).alias("first"), F.max_by(item, _POS).alias("last"),
                               F.count(F.lit(1)).alias("n"), F.count(value_col).alias("known"), F.min(item).eqNullSafe(F.max(item)).alias("same"))
    goes_on = F.col("first.v").isNotNull() & F.lag("last").over(Window.orderBy(_PID)).eqNullSafe(F.col("first"))
    ends = ends.select(_PID, F.coalesce(goes_on, F.lit(False)).alias("goes_on"),
                       ((F.col("n") == 1) | F.col("same") & (F.col("known") == F.col("n"))).alias("whole"))
    if position:
        tails = local.where(F.col("__local") == F.col("__last")).groupBy(_PID).agg(F.count(F.lit(1)).alias("tail"))
        ends = ends.join(tails, _PID)
    else:
        ends = ends.withColumn("tail", F.lit(0))
    out = local.join(F.broadcast(_stitched(ends)), _PID, "left")  # one row per range
    earlier = (F.col("__local") == 1) & F.col("goes_on")
    at_end = F.lit((1 << _RUNS) - 1)
    run = F.when(earlier, F.shiftleft(F.col("__root").cast("long"), _RUNS) + at_end) \
        .otherwise(F.shiftleft(F.col(_PID).cast("long"), _RUNS) + F.when(F.col("__local") == F.col("__last"), at_end).otherwise(F.col("__local")))
    found = [run.alias(name)]
    if position:
        here = F.row_number().over(Window.partitionBy(_PID, "__local").orderBy(_POS))
        found.append((here + F.when(earlier, F.col("__earlier")).otherwise(0)).cast("long").alias(position))
    return out.select(*df.columns, *found)


def position_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                      name: str = "group_pos", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n within each group of ``group_cols`` in ``order_cols``
    order, like ``row_number()`` over a window partitioned by the group.

    Unlike that window, a group holding a large share of the rows is split
    across ranges: the position is the row's place among the group's rows in its
    range, plus the group's rows in earlier ranges.
    """
    r = ordered(df, group_cols, order_cols, partitions)
    group = F.struct(_scan_key(group_cols).alias("key"))
    sizes = r.groupBy(_PID, group.alias("g")).agg(F.count(F.lit(1)).alias("n"))
    ends = sizes.groupBy(_PID).agg(F.min("g").alias("first"), F.max("g").alias("last"), F.max_by("n", "g").alias("tail"))
    goes_on = F.coalesce(F.lag("last").over(Window.orderBy(_PID)) == F.col("first"), F.lit(False))
    ends = ends.select(_PID, "tail", "first", goes_on.alias("goes_on"), (F.col("first") == F.col("last")).alias("whole"))
    firsts = ends.select(F.col(_PID).alias("__p"), F.col("first").alias("__first"))
    offsets = _stitched(ends).join(firsts, F.col(_PID) == F.col("__p")).drop("__p")
    out = r.join(F.broadcast(offsets), _PID, "left")  # one row per range
    here = F.row_number().over(Window.partitionBy(_PID, *group_cols).orderBy(_POS))
    earlier = F.when(F.col("goes_on") & (F.col("__first") == group), F.col("__earlier")).otherwise(0)
    return out.select(*df.columns, (here + earlier).cast("long").alias(name))


def drop_scan_columns(df: DataFrame) -> DataFrame:
    return df.drop(_PID, _POS, "__same_entity", *[c for c in df.columns if c.startswith("__prev_")])
