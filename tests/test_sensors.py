import pytest

from tabassure.plans import sensors, sensors_sql
from tests.conftest import assert_matches_sql

CASES = [
    (sensors.station_dedupe_impact, sensors_sql.STATION_DEDUPE_IMPACT),
    (sensors.dedupe_station_readings, sensors_sql.DEDUPE_STATION_READINGS),
    (sensors.defect_station_duplicates, sensors_sql.DEFECT_STATION_DUPLICATES),
    (sensors.defect_unflagged_duplicates, sensors_sql.DEFECT_UNFLAGGED_DUPLICATES),
    (sensors.station_flat_runs, sensors_sql.STATION_FLAT_RUNS),
    (sensors.defect_station_offset_spread, sensors_sql.DEFECT_STATION_OFFSET_SPREAD),
    (sensors.defect_impossible_temperatures, sensors_sql.DEFECT_IMPOSSIBLE_TEMPERATURES),
    (sensors.station_peer_deviation, sensors_sql.STATION_PEER_DEVIATION),
    (sensors.top_temperature_exceedances, sensors_sql.TOP_TEMPERATURE_EXCEEDANCES),
    (sensors.field_station_lookup, sensors_sql.FIELD_STATION_LOOKUP),
    (sensors.field_ndvi_summary, sensors_sql.FIELD_NDVI_SUMMARY),
    (sensors.ndvi_null_runs, sensors_sql.NDVI_NULL_RUNS),
    (sensors.defect_ndvi_null_rate, sensors_sql.DEFECT_NDVI_NULL_RATE),
    (sensors.join_cardinality, sensors_sql.JOIN_CARDINALITY),
    (sensors.station_gap_days, sensors_sql.STATION_GAP_DAYS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_root), duck_odd, sql)


def test_defects_hold_on_shipped_tables(spark, root):
    for job in (sensors.defect_stuck_stations, sensors.defect_ndvi_null_clustering,
                sensors.defect_ndvi_missingness_bias):
        row = job(spark, root).collect()[0]
        assert row.observed is not None


def test_flat_and_null_runs_small(spark):
    from tabassure.operators.windows import flat_runs, null_runs
    rows = [("s", i, v) for i, v in enumerate([1.0, 1.0, 1.0, 2.0, None, None, 2.0])]
    df = spark.createDataFrame(rows, "s string, d int, v double")
    assert flat_runs(df, "v", ["s"], ["d"]).collect()[0].longest_run == 3
    assert max(r.run_length for r in null_runs(df, "v", ["s"], "d").collect()) == 2
    nulls = spark.createDataFrame([("s", i, None) for i in range(3)], "s string, d int, v double")
    assert flat_runs(nulls, "v", ["s"], ["d"]).collect()[0].longest_run == 1
    assert null_runs(nulls, "v", ["s"], "d").collect()[0].run_length == 3
