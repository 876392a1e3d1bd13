"""Saved profiles: compare a table with an earlier release without reading that release again.

A saved profile is three small tables below its folder: the type and figures of
each column, quantiles of numeric columns, and the values of columns that have
few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.operators.profile import numeric_columns, profile_numeric, profile_table
from tabassure.sources.release import path_exists

MAX_VALUES = 30
DRIFT_SCHEMA = ("table_name string, column_name string, difference string, grade string, detail string, "
                "baseline_value double, current_value double")


def save_profile(df: DataFrame, name: str, folder: str, quantiles: bool = True) -> None:
    """Write the profile of table ``name`` to a new folder below ``folder``.

    Quantiles sort every numeric column.  Without them a comparison leaves out
    minimum, median and maximum.

    The figures per column are written last: a profile that has them is whole.
    """
    path = f"{folder}/{name}"
    columns = profile_table(df, name, few=MAX_VALUES) \
        .select("column_name", "type_kind", "row_count", "null_count", "distinct_count", "few_values")
    found = df.sparkSession.createDataFrame(columns.collect(), columns.schema).coalesce(1)  # one row per column
    values = found.select("column_name", F.explode("few_values").alias("value"))
    values.write.parquet(f"{path}/values")
    if quantiles and numeric_columns(df):
        profile_numeric(df, name).select("column_name", "q00", "q25", "q50", "q75", "q100").write.parquet(f"{path}/quantiles")
    found.drop("few_values").write.parquet(f"{path}/columns")


def has_profile(spark: SparkSession, name: str, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{name}/columns/_SUCCESS")


def compare_profiles(spark: SparkSession, name: str, earlier: str, later: str) -> DataFrame:
    """One row for each difference between the profiles of a table saved in two folders.

    Structural: a column was added or removed or its kind of type changed, which
    ends its comparison, or a category appeared or disappeared in a column with
    few values in both.  Material: the row count or a column's distinct values
    changed by more than a fifth, or its null rate by more than 0.05.  Ordinary:
    minimum, median or maximum moved by more than 0.15 of the interquartile
    range, or by more than 0.15 where that range is 0.
    """
    def both(part: str, keys: list[str], how: str) -> DataFrame:
        old, new = (spark.read.parquet(f"{folder}/{name}/{part}") for folder in (earlier, later))
        figures = [c for c in old.columns if c not in keys]
        old = old.withColumnsRenamed({c: f"old_{c}" for c in figures}).withColumn("old", F.lit(True))
        return old.join(new.withColumn("new", F.lit(True)), keys, how)

    def difference(says: str, grade: str, old=None, new=None, detail=None, column=F.col("column_name")) -> Column:
        figures = [(F.lit(None) if v is None else v).cast("double") for v in (old, new)]
        return F.struct(column.alias("column_name"), F.lit(says).alias("difference"), F.lit(grade).alias("grade"),
                        (F.lit(None) if detail is None else detail).cast("string").alias("detail"),
                        figures[0].alias("baseline_value"), figures[1].alias("current_value"))

    def change(says: str, grade: str, old: Column, new: Column, limit: Column, column=F.col("column_name")) -> Column:
        return F.when(F.abs(new - old) > limit, difference(says, grade, old, new, column=column))

    def found(rows: DataFrame, *changes: Column) -> DataFrame:
        return rows.select(F.explode(F.array_compact(F.array(*changes))).alias("d")).select("d.*")

    every = both("columns", ["column_name"], "full")
    structure = found(every, F.when(F.col("old").isNull(), difference("column added", "structural")),
                      F.when(F.col("new").isNull(), difference("column removed", "structural")),
                      F.when(F.col("type_kind") != F.col("old_type_kind"), difference("type kind changed", "structural")))
    columns = every.where("type_kind = old_type_kind")
    few = columns.where(F.greatest("distinct_count", "old_distinct_count") <= MAX_VALUES).select("column_name")
    categories = found(both("values", ["column_name", "value"], "full").join(few, "column_name", "left_semi"),
                       F.when(F.col("old").isNull(), difference("category appeared", "structural", detail=F.col("value"))),
                       F.when(F.col("new").isNull(), difference("category disappeared", "structural", detail=F.col("value"))))

    rows, old_rows, old_distinct = F.col("row_count"), F.nullif(F.col("old_row_count"), F.lit(0)), F.nullif(F.col("old_distinct_count"), F.lit(0))
    sizes = found(every.agg(F.max("row_count").alias("row_count"), F.max("old_row_count").alias("old_row_count")),
                  change("row count", "material", old_rows, rows, old_rows * 0.2, F.lit(None).cast("string")))
    nulls, old_nulls = (F.coalesce(F.try_divide(n, total), F.lit(0.0)) for n, total in (("null_count", rows), ("old_null_count", old_rows)))
    of_columns = found(columns, change("distinct values", "material", old_distinct, F.col("distinct_count"), old_distinct * 0.2),
                       change("null rate", "material", old_nulls, nulls, F.lit(0.05)))
    out = structure.unionByName(categories).unionByName(sizes).unionByName(of_columns)
    if all(path_exists(spark, f"{folder}/{name}/quantiles") for folder in (earlier, later)):
        spread = F.col("old_q75") - F.col("old_q25")
        limit = F.when(spread == 0, 0.15).otherwise(spread * 0.15)
        same = both("quantiles", ["column_name"], "inner").join(columns.select("column_name"), "column_name", "left_semi")
        out = out.unionByName(found(same, *[change(figure, "ordinary", F.col(f"old_{q}"), F.col(q), limit)
                                            for figure, q in (("minimum", "q00"), ("median", "q50"), ("maximum", "q100"))]))
    return out.select(F.lit(name).alias("table_name"), "*")


def drift_from_saved(spark: SparkSession, tables: dict[str, DataFrame], saved: str, current: str) -> DataFrame:
    """Compare tables with their profiles in folder ``saved``; their own go to the new folder ``current``.

    A table without a saved profile is not compared: its profile is saved for the next release.
    """
    out = spark.createDataFrame([], DRIFT_SCHEMA)
    for name, df in tables.items():
        if has_profile(spark, name, saved):
            save_profile(df, name, current)
            out = out.unionByName(compare_profiles(spark, name, saved, current))
        else:
            save_profile(df, name, saved)
    return out
