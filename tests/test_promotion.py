import pytest

from tabassure.plans.promotion import current_release, offer_release, read_current


def test_only_releases_that_break_nothing_become_current(spark, tmp_path):
    good = spark.createDataFrame([(i, "ab"[i % 2], float(i)) for i in range(40)], "id long, kind string, size double")
    other = spark.range(3)
    folder = str(tmp_path)

    def offer(version, **tables):
        return {r.table_name: (r.row_count, r.compared_with, r.structural_differences, r.promoted)
                for r in offer_release(spark, tables, version, folder).collect()}

    assert current_release(spark, folder) is None
    assert offer(1, t=good, u=other) == {"t": (40, None, 0, True), "u": (3, None, 0, True)}
    assert offer(2, t=good.drop("kind"), u=other) == {"t": (40, 1, 1, False), "u": (3, 1, 0, False)}
    assert current_release(spark, folder) == 1 and read_current(spark, folder, "t").columns == good.columns
    # what release 2 dropped is still expected, and a changed kind of type or a lost table breaks users too
    assert offer(3, t=good.selectExpr("id", "kind", "string(size) AS size")) == {"t": (40, 1, 1, False), "u": (0, 1, 1, False)}
    assert offer(4, t=good.where("id < 30"), u=other, v=other) == {"t": (30, 1, 0, True), "u": (3, 1, 0, True), "v": (3, 1, 0, True)}
    assert current_release(spark, folder) == 4 and read_current(spark, folder, "t").count() == 30
    assert offer(5, t=good.where("kind = 'a'"), u=other, v=other)["t"] == (20, 4, 1, False)
    with pytest.raises(ValueError):
        offer_release(spark, {"t": good}, 4, folder)
