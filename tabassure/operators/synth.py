"""Seeded test data: panels of synthetic rows and planted defects.

All randomness is a hash of a seed, a stream name and row content or keys
(:func:`tabassure.functions.guarded.seeded_uniform`), so a result does not
change with partitioning, retries or lost executors.  Choices of "n rows" or
"n entities" rank by that hash with a distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabassure.functions.guarded import seeded_uniform
from tabassure.operators.ordering import position_in_group, sequence_rows
from tabassure.session import cut_lineage


# -- distributions as column expressions ----------------------------------------

def uniform(seed, stream, keys, low=0.0, high=1.0) -> Column:
    return F.lit(low) + (F.lit(high) - F.lit(low)) * seeded_uniform(seed, stream, *keys)


def normal(seed, stream, keys, mean=0.0, sd=1.0) -> Column:
    """Box-Muller transform of two independent seeded uniforms."""
    u1 = seeded_uniform(seed, stream + ":a", *keys)
    u2 = seeded_uniform(seed, stream + ":b", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    mean = mean if isinstance(mean, Column) else F.lit(mean)
    sd = sd if isinstance(sd, Column) else F.lit(sd)
    return mean + sd * z


def lognormal(seed, stream, keys, mu=0.0, sigma=1.0) -> Column:
    return F.exp(normal(seed, stream, keys, mu, sigma))


def exponential(seed, stream, keys, rate=1.0) -> Column:
    return -F.log(seeded_uniform(seed, stream, *keys)) / F.lit(rate)


def bernoulli(seed, stream, keys, p) -> Column:
    p = p if isinstance(p, Column) else F.lit(p)
    return seeded_uniform(seed, stream, *keys) < p


def integer(seed, stream, keys, low: int, high: int) -> Column:
    """Uniform integer in ``low..high`` inclusive."""
    return (F.lit(low) + F.floor(seeded_uniform(seed, stream, *keys) * F.lit(high - low + 1))).cast("long")


def choice(seed, stream, keys, values: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """Weighted choice by the inverse of the cumulative weights."""
    weights = list(weights or [1.0] * len(values))
    total = sum(weights)
    u = seeded_uniform(seed, stream, *keys)
    expr = None
    acc = 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(v)) if expr is None else expr.when(u < F.lit(acc), F.lit(v)))
    return expr.otherwise(F.lit(values[-1])) if expr is not None else F.lit(values[-1])


def poisson(seed, stream, keys, lam: float) -> Column:
    """Inverse-CDF Poisson draw: the smallest k whose cumulative probability
    exceeds the uniform.  The search runs to ``lam + 12 sqrt(lam) + 20``, past
    which the remaining probability is below 1e-15."""
    upper = int(lam + 12 * math.sqrt(lam) + 20)
    u = seeded_uniform(seed, stream, *keys)
    ks = F.sequence(F.lit(0), F.lit(upper))
    init = F.struct(F.lit(math.exp(-lam)).alias("p"), F.lit(math.exp(-lam)).alias("c"), F.lit(-1).alias("k"))

    def step(acc, k):
        found = (acc["k"] >= 0)
        hit = ~found & (u <= acc["c"])
        nxt_p = acc["p"] * F.lit(lam) / (k + 1)
        return F.struct(nxt_p.alias("p"), (acc["c"] + nxt_p).alias("c"),
                        F.when(found, acc["k"]).when(hit, k).otherwise(F.lit(-1)).alias("k"))
    res = F.aggregate(ks, init, step)
    return F.when(res["k"] >= 0, res["k"]).otherwise(F.lit(upper)).cast("long")


def seasonal(day_of_year: Column, base: float, amplitude: float, peak_day: float = 196.0) -> Column:
    """A yearly sine wave peaking on ``peak_day``."""
    return F.lit(base) + F.lit(amplitude) * F.cos(F.lit(2 * math.pi / 365.25) * (day_of_year - F.lit(peak_day)))


def synthesize_panel(entities: DataFrame, entity: str, start_col: Column, periods: int,
                     columns: dict, date_name: str = "usage_date") -> DataFrame:
    """Expand each entity into ``periods`` consecutive days from ``start_col``
    and add seeded columns.  ``columns`` maps a name to a function of
    ``(entity column, date column)`` returning a Column."""
    panel = entities.select("*", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("__d")) \
        .withColumn(date_name, F.date_add(start_col, F.col("__d"))).drop("__d")
    for name, make in columns.items():
        panel = panel.withColumn(name, make(F.col(entity), F.col(date_name)))
    return panel


# -- balanced assignment -------------------------------------------------------

def assign_balanced_cells(df: DataFrame, key: str, dimensions: dict) -> DataFrame:
    """Deal rows, in ``key`` order, round-robin over every combination of the
    dimension values (in declared order): row i (from 0) gets cell ``i mod cells``."""
    names = list(dimensions)
    combos = [[]]
    for n in names:
        combos = [c + [v] for c in combos for v in dimensions[n]]
    spark = df.sparkSession
    cells = spark.createDataFrame([(i, *c) for i, c in enumerate(combos)],
                                  ", ".join(["__cell int"] + [f"assigned_{n} string" for n in names]))
    ranked = sequence_rows(df.select(key), [key], name="__pos")
    dealt = ranked.withColumn("__cell", F.pmod(F.col("__pos") - 1, F.lit(len(combos))).cast("int"))
    # the cell table has one row per combination of declared values
    return dealt.join(F.broadcast(cells), "__cell", "inner").drop("__cell", "__pos")


# -- planted defects -------------------------------------------------------------

def _content_u(df: DataFrame, seed: int, stream: str) -> Column:
    return seeded_uniform(seed, stream, *df.columns)


def pick_rows(df: DataFrame, seed: int, stream: str, n: int | float, name: str = "picked") -> DataFrame:
    """Mark ``n`` rows (a share of them if a float), chosen by a hash of the seed and the row's content.

    A histogram of the hashes tells which part of their range holds the n-th lowest.  Rows below it are chosen by their
    hash alone and only those of that part are put in order, so the table is neither sorted nor stored.
    """
    parts = 1 << 16
    part = F.floor(_content_u(df, seed, stream) * parts)
    counts = df.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    # at most 65,536 rows
    upto = counts.select("part", F.sum("n").over(Window.orderBy("part")).alias("upto"), "n", F.sum("n").over(Window.partitionBy()).alias("all"))
    wanted = F.floor(F.col("all") * F.lit(n)) if isinstance(n, float) else F.least(F.lit(n), "all")
    edge = upto.where(F.col("upto") >= wanted).orderBy("part").select("part", (wanted - F.col("upto") + F.col("n")).alias("open")).first()
    if edge is None:
        return df.withColumn(name, F.lit(False))
    at_edge = sequence_rows(df.where(part == edge.part).withColumn("__u", _content_u(df, seed, stream)), ["__u", *df.columns], name="__pos")
    return df.where(part != edge.part).withColumn(name, part < edge.part) \
        .unionByName(at_edge.select(*df.columns, (F.col("__pos") <= edge.open).alias(name)))


def inject_duplicates(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Append one exact, unflagged copy of each of ``int(N * share)`` different
    rows, chosen by a hash of the seed and the row's content."""
    return df.unionByName(pick_rows(df, seed, "dup", share, "__picked").where("__picked").select(*df.columns))


def inject_outliers(df: DataFrame, col: str, n: int, low: float, high: float, flag_col: str, flag_value: str,
                    seed: int, name: str = "injected") -> DataFrame:
    """Overwrite ``min(n, N)`` seeded rows with values uniform in ``low..high``
    and set their flag; other rows are unchanged."""
    picked = pick_rows(df, seed, "outlier", n, "__picked")
    hit = F.col("__picked")
    planted = {col: F.lit(low) + F.lit(high - low) * _content_u(df, seed, "outlier_value"), flag_col: F.lit(flag_value)}
    return picked.select(*[F.when(hit, planted[c]).otherwise(F.col(c)).alias(c) if c in planted else F.col(c) for c in df.columns],
                         hit.alias(name))


def choose_entities(df: DataFrame, entity: str, n: int, seed: int, stream: str) -> DataFrame:
    """``min(n, entities)`` distinct entities chosen by a hash of seed and entity."""
    ents = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    return ents.withColumn("__u", seeded_uniform(seed, stream, entity)).orderBy("__u", entity).limit(n) \
        .select(entity)


def inject_offset(df: DataFrame, cols: Sequence[str], entity: str, n: int, offset: float, seed: int,
                  name: str = "offset") -> DataFrame:
    """Add ``offset`` to every reading of ``min(n, entities)`` seeded entities."""
    chosen = choose_entities(df, entity, n, seed, "offset").withColumn("__hit", F.lit(True))
    # at most n entities are chosen
    joined = df.join(F.broadcast(chosen), entity, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    return joined.select(*[F.when(hit, F.col(c) + F.lit(offset)).otherwise(F.col(c)).alias(c) if c in cols
                           else F.col(c) for c in df.columns], hit.alias(name))


def inject_stuck_runs(df: DataFrame, col: str, entity: str, order_by: Sequence[str], n: int, length: int,
                      seed: int, name: str = "stuck") -> DataFrame:
    """For ``min(n, entities)`` seeded entities, freeze one run of ``length``
    consecutive rows (fewer if the entity has fewer) at the run's first value.

    Positions come from an ordered scan, so a long history is split across
    tasks; run starts and first values are tables of at most ``n`` rows.
    """
    chosen = choose_entities(df, entity, n, seed, "stuck")
    rows = cut_lineage(df.sparkSession, position_in_group(df, [entity], order_by, "__pos"))
    sizes = rows.groupBy(entity).agg(F.count(F.lit(1)).alias("__n"))
    # at most n entities are chosen
    span = F.greatest(F.col("__n") - F.lit(length) + 1, F.lit(1))
    starts = sizes.join(F.broadcast(chosen), entity, "inner").select(
        entity, (F.floor(seeded_uniform(seed, "stuck_start", entity) * span) + 1).cast("long").alias("__start"))
    firsts = rows.join(F.broadcast(starts), entity, "inner").where(F.col("__pos") == F.col("__start")) \
        .select(entity, "__start", F.col(col).alias("__first"), F.lit(True).alias("__hit"))
    out = rows.join(F.broadcast(firsts), entity, "left")
    in_run = F.coalesce(F.col("__hit"), F.lit(False)) & (F.col("__pos") >= F.col("__start")) & \
        (F.col("__pos") < F.col("__start") + F.lit(length))
    return out.select(*[F.when(in_run, F.col("__first")).otherwise(F.col(c)).alias(c) if c == col else F.col(c)
                        for c in df.columns], in_run.alias(name))


def inject_biased_gaps(df: DataFrame, col: str, driver: str, entity: str, order_col: str, share: float,
                       seed: int, min_len: int = 2, max_len: int = 13, name: str = "gap") -> DataFrame:
    """Null ``col`` in runs of ``min_len..max_len`` rows until each entity has at
    least ``share`` of its rows null, favouring rows where ``driver`` is low.

    Run starts are a weighted sample without replacement (key ``-ln(u) / w``
    with ``w = exp(-(x - mean) / max(sd, 0.5))`` within the entity); runs are
    taken in key order until coverage reaches the target.  Each row learns the
    earliest run that covers it (existing nulls count as already covered), and
    an entity keeps the runs up to the one whose coverage first meets its
    target, so the greedy process is computed with joins and aggregates only.
    Every per-entity numbering is an ordered scan, so a long history is split
    across tasks rather than sorted in one.
    """
    x = F.col(driver)
    df = cut_lineage(df.sparkSession, df)
    stats = df.groupBy(entity).agg(F.count(F.lit(1)).alias("__n"), F.avg(x).alias("__mean"),
                                   F.greatest(F.coalesce(F.stddev_samp(x), F.lit(0.5)), F.lit(0.5)).alias("__sd"))
    rows = position_in_group(df, [entity], [order_col], "__pos").join(stats, entity, "inner")
    rows = cut_lineage(df.sparkSession, rows)
    mean = F.col("__mean")
    weight = F.exp(-(F.coalesce(x, mean) - mean) / F.col("__sd"))
    u = seeded_uniform(seed, "gap_start", entity, F.col("__pos"))
    length = (F.lit(min_len) + F.floor(seeded_uniform(seed, "gap_len", entity, F.col("__pos"))
                                       * F.lit(max_len - min_len + 1))).cast("long")
    cand = rows.select(entity, "__pos", "__n", (-F.log(u) / weight).alias("__key"), length.alias("__len")) \
        .where(F.col("__pos") + F.col("__len") - 1 <= F.col("__n"))
    cand = cut_lineage(df.sparkSession, position_in_group(cand, [entity], ["__key", "__pos"], "__rank"))
    cover = cand.select(entity, "__rank", F.explode(F.sequence(F.col("__pos"), F.col("__pos") + F.col("__len") - 1))
                        .alias("__pos")).groupBy(entity, "__pos").agg(F.min("__rank").alias("__first_rank"))
    # runs cover most rows, so each task sorts its share of them rather than hold them all
    marked = rows.join(cover.hint("merge"), [entity, "__pos"], "left")
    already = F.col(col).isNull() | F.isnan(F.col(col))
    marked = marked.withColumn("__r", F.when(already, F.lit(0)).otherwise(F.col("__first_rank")))
    target = F.ceil(F.lit(share) * F.col("__n"))
    marked = cut_lineage(df.sparkSession, position_in_group(marked, [entity], ["__r", "__pos"], "__i")).withColumn("__target", target)
    cut = marked.groupBy(entity).agg(F.coalesce(F.max(F.when(F.col("__i") == F.col("__target"), F.col("__r"))),
                                                F.max("__r")).alias("__cut"))
    out = marked.join(cut, entity, "left")
    gap = ~already & F.col("__r").isNotNull() & F.col("__cut").isNotNull() & (F.col("__r") <= F.col("__cut"))
    return out.select(*[F.when(gap, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) if c == col
                        else F.col(c) for c in df.columns], gap.alias(name))

