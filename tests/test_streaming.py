from datetime import datetime, timedelta

import pytest
from tests.conftest import assert_matches_sql

from tabassure.plans import feed, finops
from tabassure.plans.public_sql import ABUSE_BURSTS
from tabassure.streaming import bursts, jobs


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_monitor_stream_equals_batch(spark, root):
    _same(jobs.monitor_intensity_feed(spark, root), feed.monitor_intensity_feed_batch(spark, root))


def test_chargeback_stream_equals_batch(spark, root):
    _same(jobs.stream_chargeback_monthly(spark, root), finops.chargeback_monthly(spark, root))


def test_station_quality_stream_equals_batch(spark, odd_root):
    _same(jobs.stream_station_quality(spark, odd_root), jobs.station_quality_batch(spark, odd_root))


def test_restart_from_checkpoint_counts_nothing_twice(spark, root, tmp_path):
    state = str(tmp_path / "cb")
    first = jobs.stream_chargeback_monthly_at(spark, root, state)
    again = jobs.stream_chargeback_monthly_at(spark, root, state)
    _same(first, again)


def test_fold_replay_is_idempotent(spark, tmp_path):
    from pyspark.sql import functions as F

    from tabassure.streaming.fold import VersionedTable
    t = VersionedTable(spark, str(tmp_path / "t"), F.col("k"))
    assert t.latest_version() is None
    df = spark.createDataFrame([(1, 2), (2, 5), (None, 7)], "k int, v int")
    t.commit(df, 0, t.parts_of(df))
    one = df.where("k = 1")
    t.commit(one.union(one), 1, ["1"])
    t.commit(one.union(one), 1, ["1"])
    assert t.latest_version() == 1 and t.latest_version(before=1) == 0
    assert t.versions() == {"1": 1, "2": 0, None: 0}
    assert sorted(((r.k or 0), r.v) for r in t.read_latest().collect()) == [(0, 7), (1, 2), (1, 2), (2, 5)]
    assert sorted((r.k, r.v) for r in t.read({"1"}, before=1).collect()) == [(1, 2)]


def test_merge_resumes_and_equals_one_batch(spark, root, tmp_path):
    from tabassure.streaming.merge import merge_all_at_once, merge_usage_records_into
    usage = spark.read.parquet(f"{root}/usage_records.parquet")
    target = str(tmp_path / "target")
    merge_usage_records_into(spark, usage, target, max_batches=5)
    final = merge_usage_records_into(spark, usage, target)
    whole = merge_all_at_once(usage)
    _same(final, whole)
    assert final.count() == final.select("record_id").distinct().count()
    again = merge_usage_records_into(spark, usage, target)
    _same(again, whole)


def test_merge_takes_records_that_arrive_later_in_a_merged_quarter(spark, root, tmp_path):
    from pyspark.sql import functions as F

    from tabassure.streaming.merge import merge_all_at_once, merge_usage_records_into
    usage = spark.read.parquet(f"{root}/usage_records.parquet")
    middle = usage.where("loaded_at < timestamp_ntz'2024-08-10'").agg(F.max("loaded_at")).first()[0]
    target = str(tmp_path / "target")
    # of the records loaded at the last moment only some have arrived by then
    first = usage.where((F.col("loaded_at") < F.lit(middle)) | ((F.col("loaded_at") == F.lit(middle)) & (F.col("record_id") % 2 == 0)))
    merge_usage_records_into(spark, first, target)
    _same(merge_usage_records_into(spark, usage, target), merge_all_at_once(usage))


def _split_by_dates(spark, root, name, date_col, out_root, cuts):
    """Write ``name`` as several files whose date ranges overlap, one file per
    range, so a stream reads it in several batches."""
    import os

    from pyspark.sql import functions as F
    df = spark.read.parquet(f"{root}/{name}.parquet")
    folder = os.path.join(out_root, f"{name}.parquet")
    bounds = list(zip(["0001-01-01", *[c[0] for c in cuts]], [*[c[1] for c in cuts], "9999-12-31"]))
    taken = None
    for i, (lo, hi) in enumerate(bounds):
        part = df.where(F.col(date_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        if taken is not None:
            part = part.exceptAll(taken)
        taken = part if taken is None else taken.unionByName(part)
        part.coalesce(1).write.parquet(os.path.join(out_root, f"_tmp_{name}_{i}"))
        src = [f for f in os.listdir(os.path.join(out_root, f"_tmp_{name}_{i}")) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.replace(os.path.join(out_root, f"_tmp_{name}_{i}", src), os.path.join(folder, f"part-{i}.parquet"))
    return out_root


def test_streams_over_several_batches_equal_batch_jobs(spark, root, tmp_path):
    from tabassure.streaming.fold import VersionedTable
    from pyspark.sql import functions as F
    cuts = [("2024-03-01", "2024-08-31"), ("2024-06-01", "2025-02-28")]
    tables = _split_by_dates(spark, root, "station_readings", "observation_date", str(tmp_path / "tables"), cuts)
    state = str(tmp_path / "sq")
    _same(jobs.stream_station_quality_at(spark, tables, state), jobs.station_quality_batch(spark, tables))
    versions = VersionedTable(spark, f"{state}/state", F.lit(None)).versions()
    # months before the first cut were written by the first batch only
    assert len(set(versions.values())) == 3 and versions["2023-01-01"] == 0
    _split_by_dates(spark, root, "usage_records", "usage_date", str(tmp_path / "tables"), cuts)
    _same(jobs.stream_chargeback_monthly_at(spark, tables, str(tmp_path / "cb")),
          finops.chargeback_monthly(spark, tables))


@pytest.mark.parametrize("tables, con", [("root", "duck"), ("odd_root", "duck_odd")])
def test_bursts_of_the_stream_match_sql(spark, request, tables, con):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(bursts.stream_abuse_bursts(spark, folder), request.getfixturevalue(con), ABUSE_BURSTS)
    _same(bursts.stream_abuse_bursts(spark, folder), bursts.batch_abuse_bursts(spark, folder))


def test_bursts_survive_a_restart_and_late_messages(spark, tmp_path):
    """Made-up messages: pauses of just six hours and a microsecond more, and a late one that joins two bursts."""
    start = datetime(2025, 1, 1, 22)
    pause = timedelta(hours=6)
    tiny = timedelta(microseconds=1)
    times = [start, start + pause, start + 2 * pause + tiny, start + 4 * pause + tiny]

    def message(i, at, role="mayor", flagged=True, channel="email"):
        return (f"m{i}", at, channel, role, flagged, 11, i % 2 == 0)

    folder = tmp_path / "messages.parquet"
    columns = "message_id string, received_at timestamp_ntz, channel string, target_role string, is_flagged boolean, " \
              "repeat_sender_count long, references_named_individual boolean"

    def deliver(rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(str(folder))

    def found():
        rows = bursts.stream_abuse_bursts_at(spark, str(tmp_path), str(tmp_path / "state")).collect()
        return sorted(tuple(r)[1:] for r in rows if r.target_role == "mayor")

    deliver([message(i, t) for i, t in enumerate(times)] + [message(8, start, flagged=False), message(9, start, None, channel=None)])
    assert found() == [(times[0], times[1], 2, 1, 2, 1), (times[2], times[2], 1, 1, 1, 1), (times[3], times[3], 1, 1, 1, 0)]
    deliver([message(5, times[3] - pause, channel="letter")])
    assert found() == found() == [(times[0], times[1], 2, 1, 2, 1), (times[2], times[3], 3, 2, 3, 1)]


def test_a_stream_without_flagged_messages_has_no_bursts(spark, root, tmp_path):
    spark.read.parquet(f"{root}/messages.parquet").where("not is_flagged").write.parquet(str(tmp_path / "messages.parquet"))
    assert bursts.stream_abuse_bursts(spark, str(tmp_path)).isEmpty()


def test_a_backlog_of_many_files_is_folded_in_few_batches_and_files(spark, root, tmp_path):
    readings = spark.read.parquet(f"{root}/station_readings.parquet")
    readings.repartition(12).write.parquet(str(tmp_path / "station_readings.parquet"))
    state = tmp_path / "state"
    _same(jobs.stream_station_quality_at(spark, str(tmp_path), str(state)), jobs.station_quality_batch(spark, str(tmp_path)))
    assert len(list(state.glob("state/v=*"))) <= 4
    for month in state.glob("state/v=*/__part=*"):
        assert len(list(month.glob("*.parquet"))) <= 8


def test_the_merge_stores_nothing_but_the_records_and_their_month(spark, root, tmp_path):
    from tabassure.streaming.merge import MONTH, MonthlyTarget, merge_usage_records_into
    usage = spark.read.parquet(f"{root}/usage_records.parquet").where("loaded_at < timestamp_ntz'2023-06-01'")
    merge_usage_records_into(spark, usage, str(tmp_path))
    assert MonthlyTarget(spark, str(tmp_path)).read().columns == [*usage.columns, MONTH]


def test_a_batch_adds_its_own_rows_and_long_lists_of_pieces_are_written_anew(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from tabassure.streaming import fold
    monkeypatch.setattr(fold, "MOST_PIECES", 2)
    for i in range(4):
        spark.createDataFrame([("a", 1), ("b", i)] if i == 1 else [("a", 1)], "k string, n long").coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "t.parquet"))
    table = fold.VersionedTable(spark, str(tmp_path / "state"), F.col("k"))
    got = fold.fold_stream(jobs.read_table_stream(spark, str(tmp_path), "t"), table, str(tmp_path / "checkpoint"),
                           lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert {r.k: r.n for r in got.collect()} == {"a": 4, "b": 1}
    assert table.pieces(before=2)["a"] == [0, 1] and table.pieces()["a"] == [2, 3]
    written = [spark.read.parquet(str(tmp_path / f"state/v={v}")).where("k = 'a'").first().n for v in range(4)]
    assert written == [1, 1, 3, 1]


def test_each_batch_of_the_merge_reads_the_records_once(spark, root, tmp_path):
    from tabassure.streaming.merge import merge_all_at_once, merge_usage_records_into
    usage = spark.read.parquet(f"{root}/usage_records.parquet").where("loaded_at < timestamp_ntz'2023-10-01'")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    final = merge_usage_records_into(spark, usage.mapInArrow(counted, usage.schema), str(tmp_path))
    batches = len(list(tmp_path.glob("v=*")))
    assert batches > 1 and seen.value == usage.count() * (1 + batches)
    _same(final, merge_all_at_once(usage))
