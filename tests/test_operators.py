"""Hand-computed cases for the generic operators, with odd rows (nulls,
repeated keys, ties) built in the test."""

import pytest
from pyspark.sql import functions as F


def test_consecutive_at_level(spark):
    from tabassure.operators.windows import consecutive_at_level
    levels = ["G", "G", "Y", "Y", "Y", "G", None, None, "G"]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(levels)], "area string, d int, level string")
    out = consecutive_at_level(df, "level", ["area"], ["d"], "pos").orderBy("d").collect()
    assert [r.pos for r in out] == [1, 2, 1, 2, 3, 1, 1, 1, 1]


def test_mark_duplicates_and_excess_rate(spark):
    from tabassure.operators.defects import flag_asymmetry, key_excess_rate
    from tabassure.operators.windows import mark_duplicates
    rows = [(1, "a", "ok"), (2, "a", "ok"), (3, "a", "ok"), (4, "b", "ok"), (5, "c", "ok"), (6, "c", "suspect"),
            (7, None, "ok"), (8, None, "ok")]
    df = spark.createDataFrame(rows, "id int, k string, flag string")
    marked = {r.id: (r.is_member, r.is_excess) for r in mark_duplicates(df, ["k"], ["id"], "id").collect()}
    assert marked[1] == (True, False) and marked[3] == (True, True) and marked[4] == (False, False)
    assert marked[7] == (True, False) and marked[8] == (True, True)
    assert key_excess_rate(df, ["k"]).collect()[0].observed == pytest.approx(4 / 8)
    asym = flag_asymmetry(df, ["k"], "flag", "ok").collect()[0]
    assert (asym.observed, asym.duplicate_groups) == (2.0, 3)


def test_computed_rule_tolerances(spark):
    from tabassure.operators.checks import computed_rule, evaluate_rules
    df = spark.createDataFrame([(0.00899,), (0.00901,), (None,)], "v double")
    rule = computed_rule("v", F.lit(0.00899489), round_to=5)
    r = evaluate_rules(df, [rule]).collect()[0]
    assert (r.element_count, r.unexpected_count) == (3, 2)


def test_month_over_month_calendar_rule(spark):
    from tabassure.operators.aggregates import chargeback
    rows = [("u", "2024-01-10", "x", "w1", 100.0), ("u", "2024-01-11", "y", "w2", 300.0),
            ("u", "2024-02-01", "x", "w1", 150.0), ("u", "2024-04-01", "x", "w1", 50.0),
            ("u", "2024-04-02", "x", "w1", None)]
    df = spark.createDataFrame(rows, "o string, d string, s string, e string, c double") \
        .withColumn("d", F.to_date("d"))
    out = chargeback(df, "o", "d", "s", "e", "c").orderBy("month", "service").collect()
    assert [r.share_of_bu_pct for r in out] == [25.0, 75.0, 100.0, 100.0]
    assert [r.variance_vs_prior_month_pct for r in out] == [None, None, 50.0, None]


def test_sequence_rows_per_group_and_partition_independence(spark):
    from tabassure.operators.ordering import running_totals, sequence_rows
    df = spark.range(3000).select(F.col("id"), (F.col("id") % 3).alias("g"), (F.col("id") % 11).alias("s"))
    a = {(r.id): r.row_pos for r in sequence_rows(df, ["s", "id"], ["g"], partitions=7).collect()}
    b = {(r.id): r.row_pos for r in sequence_rows(df.repartition(2), ["s", "id"], ["g"], partitions=3).collect()}
    assert a == b and sorted(a.values()) == sorted(list(range(1, 1001)) * 3)
    per = spark.createDataFrame([(i, 1) for i in range(100)], "k int, n int")
    tot = {r.k: r.cum_n for r in running_totals(per, ["k"], ["n"], partitions=6).collect()}
    assert tot == {k: k + 1 for k in range(100)}


def test_exact_quantiles_with_nulls_and_ties(spark):
    from tabassure.operators.ordering import exact_quantiles
    vals = [1.0, 2.0, 2.0, None, 9.0, 30.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.q: r.value for r in exact_quantiles(df, "v", [0.0, 0.5, 0.95, 1.0]).collect()}
    assert got == pytest.approx({0.0: 1.0, 0.5: 2.0, 0.95: 25.8, 1.0: 30.0})


def test_exact_quantiles_of_many_values_need_no_sort_of_them_all(spark):
    from tabassure.operators.ordering import exact_quantiles
    df = spark.range(200_000, numPartitions=7).selectExpr("if(id % 3 = 0, 'a', 'b') g", "if(id % 5 = 0, 0, pow(id * 7919 % 200003, 2)) v")
    probs = [0.0, 0.01, 0.15, 0.25, 0.5, 0.999, 1.0]
    found = exact_quantiles(df, "v", probs, ["g"])
    assert "rangepartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    values = df.toPandas().groupby("g").v
    assert {(r.g, r.q): r.value for r in found.collect()} == pytest.approx({(g, q): v.quantile(q) for g, v in values for q in probs})


def test_seeded_uniform_is_stable(spark):
    from tabassure.functions.guarded import seeded_uniform
    df = spark.range(500).withColumn("u", seeded_uniform(7, "s", "id"))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(9).collect()}
    assert a == b and all(0 < v < 1 for v in a.values())


def test_text_features(spark):
    from tabassure.functions.scalar import text_features
    # made-up message texts
    rows = [("MSG-0042", "Hello, World!  again"), ("MSG-7", ""), ("MSG-8", None)]
    df = spark.createDataFrame(rows, "message_id string, text string")
    got = {r.message_id: r for r in text_features(df, "text", "message_id", 12).collect()}
    assert got["MSG-0042"].word_count == 3 and got["MSG-0042"].slug == "hello-world-again"
    assert got["MSG-0042"].first_clause == "Hello" and got["MSG-0042"].short_id == "000000000042"
    assert got["MSG-7"].word_count == 0 and got["MSG-8"].word_count is None


def test_runs_split_a_hot_entity_across_partitions(spark):
    """One entity holds most rows; runs computed by the ordered scan must equal
    a plain Python pass over the rows in order."""
    import random

    from tabassure.operators.windows import consecutive_at_level, flat_runs, null_runs
    rnd = random.Random(5)
    rows = []
    for e, n in (("hot", 4000), ("b", 30), ("c", 1)):
        v = 0.0
        for d in range(n):
            r = rnd.random()
            v = None if r < 0.05 else (v if r < 0.7 and v is not None else float(rnd.randint(0, 3)))
            rows.append((e, d, v))
    df = spark.createDataFrame(rows, "e string, d int, v double").repartition(6)

    def expected():
        longest, nulls, pos = {}, [], {}
        for e in ("hot", "b", "c"):
            seq = [(d, v) for ee, d, v in rows if ee == e]
            best = run = 0
            prev = object()
            null_len = 0
            p = 0
            for d, v in seq:
                same = v is not None and prev is not None and v == prev
                run = run + 1 if same else 1
                p = p + 1 if same else 1
                pos[(e, d)] = p
                best = max(best, run)
                if v is None:
                    null_len += 1
                elif null_len:
                    nulls.append((e, null_len))
                    null_len = 0
                prev = v
            if null_len:
                nulls.append((e, null_len))
            longest[e] = best
        return longest, sorted(nulls), pos

    longest, nulls, pos = expected()
    got = {r.e: r.longest_run for r in flat_runs(df, "v", ["e"], ["d"]).collect()}
    assert got == longest
    assert sorted((r.e, r.run_length) for r in null_runs(df, "v", ["e"], "d").collect()) == nulls
    got_pos = {(r.e, r.d): r.p for r in consecutive_at_level(df, "v", ["e"], ["d"], "p").collect()}
    assert got_pos == pos


def test_position_in_group_splits_a_hot_group(spark):
    """One key holds most rows and a null key is its own group; positions must
    equal a plain Python numbering of each group's sorted rows."""
    import random

    from tabassure.operators.ordering import position_in_group
    rnd = random.Random(11)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [("b", rnd.randint(0, 5), i) for i in range(3000, 3040)]
    rows += [(None, 1, 4000), (None, 0, 4001), ("c", 7, 4002)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(5)
    got = {r.id: r.pos for r in position_in_group(df, ["k"], ["v", "id"], "pos", partitions=6).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])), start=1):
            want[r[2]] = i
    assert got == want


def test_stuck_runs_on_a_hot_entity(spark):
    """Each chosen entity gets one run of consecutive rows frozen at the run's
    first original value; every other row is unchanged."""
    import random

    from tabassure.operators.synth import inject_stuck_runs
    rnd = random.Random(3)
    rows = [(e, d, float(rnd.randint(0, 100))) for e, n in (("hot", 3000), ("b", 3), ("c", 40)) for d in range(n)]
    df = spark.createDataFrame(rows, "e string, d int, v double").repartition(7)
    out = inject_stuck_runs(df, "v", "e", ["d"], 3, 25, seed=9).collect()
    orig = {(e, d): v for e, d, v in rows}
    assert len(out) == len(rows)
    by_entity = {}
    for r in out:
        by_entity.setdefault(r.e, []).append(r)
    for e, rs in by_entity.items():
        rs.sort(key=lambda r: r.d)
        stuck = [r.d for r in rs if r.stuck]
        assert len(stuck) == min(25, len(rs))
        assert stuck == list(range(stuck[0], stuck[0] + len(stuck)))
        assert all(r.v == orig[(e, stuck[0])] for r in rs if r.stuck)
        assert all(r.v == orig[(e, r.d)] for r in rs if not r.stuck)


def test_date_gaps_with_repeats_nulls_and_a_hot_entity(spark):
    from datetime import date, timedelta

    from tabassure.operators.windows import date_gaps
    base = date(2025, 1, 1)
    hot_days = [d for d in range(2000) if d % 97 not in (3, 4, 5) and d != 1500]
    rows = [("hot", base + timedelta(days=d)) for d in hot_days]
    rows += [("hot", base)] * 5 + [("hot", None), ("one", base), ("two", base), ("two", base + timedelta(days=3))]
    df = spark.createDataFrame(rows, "e string, d date").repartition(6)
    got = {r.e: (r.first_date, r.last_date, r.reading_days, r.missing_days, r.gap_count, r.longest_gap_days)
           for r in date_gaps(df, ["e"], "d").collect()}
    want = {}
    for e in ("hot", "one", "two"):
        ds = sorted({d for ee, d in rows if ee == e and d is not None})
        gaps = [(b - a).days - 1 for a, b in zip(ds, ds[1:])]
        want[e] = (ds[0], ds[-1], len(ds), sum(gaps), sum(1 for g in gaps if g > 0), max(gaps, default=0))
    assert got == want


def test_money_total_is_exact_and_widens_past_a_long(spark):
    from decimal import Decimal

    from tabassure.functions.guarded import money_total
    rows = [(0.1,)] * 10 + [(None,), (-0.3,), (2.675,)]
    got = spark.createDataFrame(rows, "c double").repartition(4).agg(money_total("c").alias("t")).first().t
    assert got == Decimal("3.375")
    big = [(5.0e11,)] * 3 + [(0.01,)]
    got = spark.createDataFrame(big, "c double").repartition(3).agg(money_total("c").alias("t")).first().t
    assert got == Decimal("1500000000000.01")


def test_tfidf_by_class_against_a_direct_computation(spark):
    import math

    from tabassure.operators.text import tfidf_by_class
    docs = [("a", True, "Red red, blue!"), ("b", False, "blue green"), ("c", False, ""), ("d", None, "red"),
            ("e", True, None)]
    df = spark.createDataFrame(docs, "id string, y boolean, t string")
    got = {r.term: r for r in tfidf_by_class(df, "id", "t", "y").collect()}
    n = len(docs)
    toks = {i: [w for w in (t or "").lower().replace(",", " ").replace("!", " ").split() if w] for i, _, t in docs}
    terms = {w for ws in toks.values() for w in ws}
    dfreq = {w: sum(1 for ws in toks.values() if w in ws) for w in terms}
    idf = {w: math.log((1 + n) / (1 + dfreq[w])) + 1 for w in terms}
    unit = {}
    for i, ws in toks.items():
        raw = {w: ws.count(w) * idf[w] for w in set(ws)}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        unit[i] = {w: v / norm for w, v in raw.items()}
    pos = [i for i, y, _ in docs if y is True]
    neg = [i for i, y, _ in docs if y is False]
    assert set(got) == terms
    for w in terms:
        r = got[w]
        assert r.documents == dfreq[w] and math.isclose(r.idf, idf[w])
        assert math.isclose(r.mean_tfidf_flagged, sum(unit[i].get(w, 0.0) for i in pos) / len(pos))
        assert math.isclose(r.mean_tfidf_unflagged, sum(unit[i].get(w, 0.0) for i in neg) / len(neg))


def test_dedupe_impact_against_a_direct_computation(spark):
    import random

    from tabassure.operators.aggregates import dedupe_impact
    rnd = random.Random(17)
    rows = [("hot", 1, rnd.choice([None, 1.0, 2.0, 5.0]), rnd.randint(0, 3)) for _ in range(2000)]
    rows += [("b", d, rnd.choice([None, 3.0]), rnd.randint(0, 1)) for d in range(30) for _ in range(rnd.randint(1, 3))]
    rows += [(None, 2, 7.0, 0), (None, 2, 9.0, 1), ("c", None, None, 0)]
    df = spark.createDataFrame(rows, "k string, d int, v double, o int").repartition(5)
    got = dedupe_impact(df, ["k", "d"], "v", ["o", "v"]).collect()[0]
    vals = [r[2] for r in rows if r[2] is not None]
    naive = sum(vals) / len(vals)
    first = {}
    for k, d, v, o in rows:
        order = (o, v is None, v if v is not None else 0.0)
        if (k, d) not in first or order < first[(k, d)][0]:
            first[(k, d)] = (order, v)
    kept = [v for _, v in first.values() if v is not None]
    assert abs(got.naive_mean - naive) < 1e-9
    assert abs(got.dedup_mean - sum(kept) / len(kept)) < 1e-9
    assert got.rows_removed == len(rows) - len(first)
