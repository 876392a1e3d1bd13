import pytest

from tabassure.plans import feed, feed_sql
from tests.conftest import assert_matches_sql

CASES = [
    (feed.flatten_intensity_feed, feed_sql.FLATTEN_INTENSITY_FEED),
    (feed.feed_period_completeness, feed_sql.FEED_PERIOD_COMPLETENESS),
    (feed.feed_forecast_error, feed_sql.FEED_FORECAST_ERROR),
    (feed.feed_hourly_profile, feed_sql.FEED_HOURLY_PROFILE),
    (feed.monitor_intensity_feed_batch, feed_sql.MONITOR_INTENSITY_FEED),
    (feed.feed_settlement_lag, feed_sql.FEED_SETTLEMENT_LAG),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql)


def test_quarantine_holds_unparsable_payloads(spark, tmp_path):
    from tabassure.sources.feed import flatten_feed
    # made-up payloads: one good, one truncated, one without a data array
    rows = [(1, '{"data":[{"from":"2024-05-01T10:00Z","to":"2024-05-01T10:30Z",'
                '"intensity":{"forecast":200,"actual":"x","index":"low"}}]}'),
            (2, '{"data":[{"from":"2024-05-01T10:00Z"'), (3, '{"other":1}')]
    df = spark.createDataFrame(rows, "fetch_id long, payload string")
    good, bad = flatten_feed(df, "payload", ["fetch_id"])
    g = good.collect()
    assert len(g) == 1 and g[0].forecast == 200 and g[0].actual is None
    assert {(r.fetch_id, r.reason) for r in bad.collect()} == {(2, "invalid_json"), (3, "no_data_array")}


def test_json_shape(spark):
    from tabassure.sources.feed import check_json_shape
    # made-up payloads exercising nullable, absent and mistyped keys
    el = '{{"from":"a","to":"b","intensity":{{{inner}}}}}'
    rows = [(1, '{"data":[' + el.format(inner='"forecast":1,"actual":2,"index":"x"') + ']}'),
            (2, '{"data":[' + el.format(inner='"forecast":null,"actual":null,"index":"x"') + ']}'),
            (3, '{"data":[' + el.format(inner='"forecast":1,"index":"x"') + ']}'),
            (4, '{"data":[' + el.format(inner='"forecast":1,"actual":"x","index":"x"') + ']}'),
            (5, '{"data":[')]
    df = spark.createDataFrame(rows, "fetch_id long, payload string")
    got = {(r.fetch_id, r.position, r.path, r.issue) for r in check_json_shape(df, "fetch_id", "payload").collect()}
    assert got == {(3, 0, "$.intensity.actual", "missing_key"), (4, 0, "$.intensity.actual", "wrong_type"),
                   (5, None, "$", "invalid_json")}


def test_feed_json_shape_runs(spark, root):
    out = feed.feed_json_shape(spark, root)
    assert set(out.columns) == {"fetch_id", "position", "path", "issue"}
    assert out.where("issue = 'invalid_json'").count() >= 0
