"""Heat alert and weather jobs over ``heat_days``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.functions.scalar import heat_index
from tabassure.operators import defects as D
from tabassure.operators.aggregates import frequency_table
from tabassure.operators.windows import consecutive_at_level
from tabassure.session import fresh_path
from tabassure.sources.tables import quarantine, table, utc_time

# Alert levels in rising order of severity.
ALERT_LEVELS = ["Green", "Yellow", "Amber", "Red"]
SEASON = (6, 9)
# How bulletins write the time of issue, in UTC.
ISSUE_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss'Z'", "dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm:ss"]


def heat_days(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "heat_days")


def alert_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Alert levels by month of year, zero-filled."""
    d = heat_days(spark, root).withColumn("month_of_year", F.month("observation_date").cast("int"))
    return frequency_table(d, "alert_level", by="month_of_year", values=ALERT_LEVELS)


def heat_index_days(spark: SparkSession, root: str) -> DataFrame:
    """Heat index per area day and whether it falls below the temperature."""
    d = heat_days(spark, root)
    hi = heat_index("temp_max_c", "relative_humidity_pct")
    return d.select("area", "observation_date", "temp_max_c", "relative_humidity_pct", hi.alias("heat_index_c"),
                    (hi < F.col("temp_max_c")).alias("below_temp"))


def alert_consecutive_days(spark: SparkSession, root: str) -> DataFrame:
    """Position of each area day within its run of the same alert level."""
    d = heat_days(spark, root).select("area", "observation_date", "issued_at", "alert_level")
    out = consecutive_at_level(d, "alert_level", ["area"], ["observation_date", "issued_at"])
    return out.select("area", "observation_date", "alert_level", "consecutive_days_at_level")


def defect_out_of_season_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Outside June to September every alert must be Green."""
    in_season = F.month("observation_date").between(*SEASON)
    obs = D.conditional_domain(heat_days(spark, root), "alert_level", in_season, ["Green"])
    return D.bounded(obs, "defect_out_of_season_alerts", None, 0)


def read_bulletins(bulletins: DataFrame, area_regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulletins delivered as text, typed and with a row for each region of their area, and those that cannot be used,
    with the ``reasons``."""
    areas = area_regions.where(F.col("area").isNotNull()).groupBy("area").agg(F.collect_set("region").alias("regions"))
    typed = bulletins.join(areas, "area", "left").select(
        *[F.col(c) for c in bulletins.columns], "regions", utc_time(F.col("issued_at"), ISSUE_FORMATS).alias("issued"),
        F.try_to_date("observation_date", "yyyy-MM-dd").alias("alert_date"))
    good, bad = quarantine(typed, {
        "unreadable issue time": F.col("issued_at").isNotNull() & ~F.col("issued_at").rlike(r"^\s*$") & F.col("issued").isNull(),
        "unreadable date": F.col("alert_date").isNull(),
        "unknown alert level": ~F.coalesce(F.col("alert_level").isin(ALERT_LEVELS), F.lit(False)),
        "unknown area": F.col("regions").isNull()})
    rows = good.select(F.explode("regions").alias("region"), "alert_date", "alert_level", F.col("issued").alias("issued_at"))
    return rows, bad.select(*bulletins.columns, "reasons")


def alert_history(rows: DataFrame) -> DataFrame:
    """One alert level per region and day: the most severe of its areas, since when it holds, and when it was first issued.

    Bulletins are reduced to one row per region and day before days are put in order, so a region's window holds no
    more rows than its history has days.
    """
    severity = F.array_position(F.array(*map(F.lit, ALERT_LEVELS)), F.col("alert_level"))
    levels = rows.groupBy("region", "alert_date", "alert_level").agg(F.min("issued_at").alias("issued_at"))
    days = levels.groupBy("region", "alert_date").agg(F.max_by(F.struct("alert_level", "issued_at"), severity).alias("top")) \
        .select("region", "alert_date", "top.*")
    w = Window.partitionBy("region").orderBy("alert_date")
    goes_on = (F.lag("alert_level").over(w) == F.col("alert_level")) & (F.datediff("alert_date", F.lag("alert_date").over(w)) == 1)
    days = days.withColumn("start", F.when(F.coalesce(goes_on, F.lit(False)), F.lit(None)).otherwise(F.col("alert_date")))
    since = F.max("start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("region", "alert_date", "alert_level", F.month("alert_date").between(*SEASON).alias("in_alert_season"),
                       (F.datediff("alert_date", since) + 1).cast("long").alias("consecutive_days_at_level"), "issued_at")


def build_alert_history(spark: SparkSession, bulletins: DataFrame, area_regions: DataFrame) -> DataFrame:
    """The regional alert history from text bulletins.  Those that cannot be used go to ``alert_quarantine`` below the
    shared folder, each with its reasons."""
    rows, bad = read_bulletins(bulletins, area_regions)
    bad.write.parquet(fresh_path(spark, "alert_quarantine"))
    return alert_history(rows)
