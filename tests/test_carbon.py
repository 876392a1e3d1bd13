"""Savings from running work in a day's cleanest hours, against SQL and on hand-worked days."""

from datetime import date, datetime, timedelta, timezone

import pytest
from tests.conftest import assert_matches_sql

from tabassure.plans import carbon, feed_sql


@pytest.mark.parametrize("tables, con", [("root", "duck"), ("odd_root", "duck_odd")])
def test_savings_match_sql(spark, request, tables, con):
    assert_matches_sql(carbon.batch_shift_savings(spark, request.getfixturevalue(tables)), request.getfixturevalue(con),
                       feed_sql.BATCH_SHIFT_SAVINGS)


def test_windows_must_be_complete_and_ties_go_to_the_earliest(spark):
    def day(number, known):
        start = datetime(2025, 3, number, tzinfo=timezone.utc)
        return [(start + timedelta(minutes=30 * i), v) for i, v in known.items()]

    rows = day(1, {i: 100 for i in range(48)})  # all windows tie
    rows += day(2, {i: 1 if i < 7 or 8 <= i < 15 else 500 for i in range(48) if i != 7})  # a gap breaks the cleanest run
    rows += day(3, {i: 10 for i in range(48) if i % 8})  # no window is whole
    rows += day(4, {i: 50 for i in range(40, 48)}) + day(5, {0: 1})  # a window does not reach into the next day
    got = {r.day: r for r in carbon.cleanest_windows(spark.createDataFrame(rows, "period_start timestamp, intensity long")).collect()}
    start = {d.day: r.best_window_start.astimezone(timezone.utc).replace(tzinfo=None) for d, r in got.items()}
    assert start == {1: datetime(2025, 3, 1), 2: datetime(2025, 3, 2, 4), 4: datetime(2025, 3, 4, 20)}
    assert got[date(2025, 3, 2)].best_intensity == (7 + 500) / 8
