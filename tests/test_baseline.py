from pyspark.sql import functions as F

from tabassure.operators.baseline import MAX_VALUES, save_profile


def test_a_saved_profile_reads_its_table_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(500).selectExpr("id", "string(id % 30) AS kind").mapInArrow(counted, "id long, kind string")
    save_profile(rows, "t", str(tmp_path), quantiles=False)
    assert seen.value == 500
    assert spark.read.parquet(f"{tmp_path}/t/values").count() == 30


def test_a_saved_profile_lists_all_values_of_short_columns_only(spark, tmp_path):
    kinds = {"few": f"string(id % {MAX_VALUES})", "many": f"string(id % {MAX_VALUES + 1})", "number": "id % 2", "none": "string(null)",
             "day": "if(id % 3 = 0, null, date_add(date'2025-01-01', int(id % 3)))", "blank": "if(id % 2 = 0, '', ' ')"}
    rows = spark.range(3000).selectExpr(*[f"{sql} AS {name}" for name, sql in kinds.items()])
    save_profile(rows, "t", str(tmp_path), quantiles=False)
    found = spark.read.parquet(f"{tmp_path}/t/values").groupBy("column_name").agg(F.sort_array(F.collect_list("value"))).collect()
    assert dict(map(tuple, found)) == {"few": sorted(map(str, range(MAX_VALUES))), "day": ["2025-01-02", "2025-01-03"], "blank": ["", " "]}
    save_profile(rows.limit(0), "empty", str(tmp_path), quantiles=False)
    assert spark.read.parquet(f"{tmp_path}/empty/values").isEmpty() and spark.read.parquet(f"{tmp_path}/empty/columns").count() == 6
