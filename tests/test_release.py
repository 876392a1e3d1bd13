import os

import pytest

from tabassure.operators.baseline import drift_from_saved


def test_drift_from_a_saved_profile(spark, tmp_path):
    schema = "c string, v double, e int"
    old = spark.createDataFrame([("x", 1.0, None), ("y", 2.0, None), ("x", 3.0, None), ("y", 4.0, None)], schema)
    new = spark.createDataFrame([("x", None, None), ("z", float("nan"), None), ("x", 3.0, 1), ("z", 40.0, 1), ("x", 3.0, 1)], schema)
    saved = str(tmp_path / "saved")
    assert drift_from_saved(spark, {"t": old}, saved, str(tmp_path / "a")).count() == 0
    got = {(r.column_name, r.difference, r.detail, r.baseline_value, r.current_value)
           for r in drift_from_saved(spark, {"t": new}, saved, str(tmp_path / "b")).collect()}
    assert got == {("c", "category disappeared", "y", None, None), ("c", "category appeared", "z", None, None),
                   (None, "row count", None, 4, 5), ("v", "distinct values", None, 4, 2),
                   ("v", "null rate", None, 0, 0.4), ("e", "null rate", None, 1, 0.4),
                   ("v", "minimum", None, 1, 3), ("v", "median", None, 2.5, 3), ("v", "maximum", None, 4, 40)}
