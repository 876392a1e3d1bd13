"""Heat-health cohort jobs over ``cohort_members``: risk bands, calibration,
rank AUC, group order, k-anonymity and remediation, balanced assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabassure.functions.guarded import nan_to_null
from tabassure.functions.scalar import band_score
from tabassure.operators import defects as D
from tabassure.operators import evaluate as M
from tabassure.operators import privacy as K
from tabassure.operators.checks import check_group_order as _check_group_order
from tabassure.operators.ordering import position_in_group
from tabassure.operators.synth import assign_balanced_cells as _assign_balanced_cells
from tabassure.operators.windows import with_totals
from tabassure.session import fresh_path
from tabassure.sources.tables import table

QIDS = ["age_band", "region", "care_setting"]
K_THRESHOLD = 10
# Age bands in their natural order, and the care settings of the cohort.
AGE_BANDS = ["65-69", "70-74", "75-79", "80-84", "85-89", "90+"]
CARE_SETTINGS = ["nursing", "own_home", "residential", "sheltered"]
# Coarser age bands used to reach k.
AGE_GENERALISATION = {"65-69": "65-79", "70-74": "65-79", "75-79": "65-79",
                      "80-84": "80+", "85-89": "80+", "90+": "80+"}
# Regions grouped as North; every other region becomes South.
NORTH_REGIONS = ["Northmoor", "Highfell", "Eastvale", "Riverside"]
OUTCOME = "heat_event_last_summer"
SEED = 20261026


def members(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "cohort_members")


def _bands(df: DataFrame) -> DataFrame:
    clamped, band = band_score("predicted_risk", [0.28, 0.55], ["Low", "Medium", "High"])
    return df.withColumn("clamped_risk", clamped).withColumn("risk_band", band)


def cohort_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Clamp predicted risk to 0..0.99 and band it Low, Medium (from 0.28) or High (from 0.55)."""
    return _bands(members(spark, root)).select("person_id", "clamped_risk", "risk_band")


def cohort_band_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per risk band: size, mean clamped risk, observed event rate, their ratio."""
    return M.band_calibration(_bands(members(spark, root)), "risk_band", "clamped_risk", OUTCOME)


def cohort_reliability_table(spark: SparkSession, root: str) -> DataFrame:
    """Reliability of predicted risk in ten equal-width bins."""
    return M.reliability_table(members(spark, root), "predicted_risk", OUTCOME)


def cohort_risk_auc(spark: SparkSession, root: str) -> DataFrame:
    """Rank AUC of predicted risk for last summer's heat events."""
    return M.rank_auc(members(spark, root), "predicted_risk", OUTCOME)


def defect_risk_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted risk must over-state the observed rate by 1.5 to 4 times; AUC attached."""
    m = members(spark, root).where(F.col("predicted_risk").isNotNull() & F.col(OUTCOME).isNotNull())
    ratio = m.agg(F.try_divide(F.avg("predicted_risk"), F.avg(F.col(OUTCOME).cast("int").cast("double")))
                  .alias("observed"))
    auc = M.rank_auc(m, "predicted_risk", OUTCOME).select("auc")
    return D.bounded(with_totals(ratio, auc), "defect_risk_calibration", 1.5, 4.0, extras=["auc"])


def check_group_order(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted risk must rise strictly with age band."""
    return _check_group_order(members(spark, root), "age_band", "predicted_risk", AGE_BANDS)


def k_anonymity_cohort(spark: SparkSession, root: str) -> DataFrame:
    """k-anonymity of the cohort on age band, region and care setting, k = 10."""
    return K.k_anonymity(members(spark, root), QIDS, K_THRESHOLD)


def l_diversity_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Fewest distinct outcomes within any class."""
    return K.l_diversity(members(spark, root), QIDS, OUTCOME)


def _mappings(include_region: bool) -> dict:
    m = {"age_band": (AGE_GENERALISATION, None)}
    if include_region:
        m["region"] = ({r: "North" for r in NORTH_REGIONS}, "South")
    return m


def generalise_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Coarsen age band and region on every row; report cells changed per column."""
    _, summary = K.generalise(members(spark, root), _mappings(include_region=True))
    return summary


def anonymise_cohort_to(spark: SparkSession, root: str, output_path: str) -> DataFrame:
    """Generalise age band, suppress classes still below k, reassess, and write
    the result to ``output_path`` only if it passes."""
    if not output_path:
        raise ValueError("an output path is required")
    rows, report = K.anonymise(members(spark, root), QIDS, K_THRESHOLD, _mappings(include_region=False))
    verdict = report.collect()[0]
    if verdict.passes:
        rows.write.mode("errorifexists").parquet(output_path)
    return report


def anonymise_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Anonymise the cohort into a new folder below the shared folder and report."""
    return anonymise_cohort_to(spark, root, fresh_path(spark, "anonymised_cohort"))


def assign_balanced_cells(spark: SparkSession, root: str) -> DataFrame:
    """Deal members round-robin over all 24 age band and care setting cells."""
    return _assign_balanced_cells(members(spark, root), "person_id",
                                  {"age_band": AGE_BANDS, "care_setting": CARE_SETTINGS}) \
        .select("person_id", "assigned_age_band", "assigned_care_setting")


def cohort_isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Fit an isotonic map from risk to outcome on a 60% split; apply it to the 40% test split."""
    m = members(spark, root)
    split = M.stratified_split(m.select("person_id", "predicted_risk", OUTCOME), OUTCOME, 0.4, SEED, "person_id")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return M.isotonic_calibrate(train, test, "predicted_risk", OUTCOME, "person_id")


SUMMER = ("2025-06-01", "2025-09-30")
WARM_NIGHT_C = 20


def heat_visit_list(spark: SparkSession, root: str) -> DataFrame:
    """Whom to visit first in hot weather: people at high risk who live alone
    where nights stay warm.  Unknown risk and regions without weather count as
    met, so missing data takes nobody off the list."""
    days = table(spark, root, "heat_days").where(F.col("observation_date").between(*[F.lit(d).cast("date") for d in SUMMER]))
    regional = days.join(table(spark, root, "heat_area_regions"), "area").groupBy("region", "observation_date").agg(
        F.bool_or(F.col("alert_level") != "Green").alias("alert"),
        F.bool_or(nan_to_null("temp_min_c") >= WARM_NIGHT_C).alias("warm"))
    # from here on a region has one row per day of the summer
    nth = F.row_number().over(Window.partitionBy("region", "alert").orderBy("observation_date"))
    runs = regional.withColumn("run", F.when(F.col("alert"), F.date_sub("observation_date", nth))) \
        .groupBy("region", "run").agg(F.count("run").alias("days"), F.count_if("warm").alias("warm"))
    weather = runs.groupBy("region").agg(F.max("days").alias("longest_alert_run"), F.sum("warm").alias("warm_nights"))

    risk = nan_to_null("predicted_risk")
    band = F.when(risk >= 0.55, "High").when(risk >= 0.28, "Medium").when(risk.isNotNull(), "Low")
    people = members(spark, root).withColumn("risk_band", band).join(weather, "region", "left")
    met = F.coalesce(F.col("risk_band") == "High", F.lit(True)) & F.coalesce(F.col("warm_nights") > 0, F.lit(True))
    people = people.withColumn("visit_first", met & F.col("lives_alone")).select(
        "person_id", "region", "risk_band", "lives_alone", "longest_alert_run", "warm_nights", "visit_first",
        risk.alias("risk"))
    listed = position_in_group(people.where("visit_first"), ["region"],
                               [F.col("risk").isNotNull(), -F.col("risk"), "person_id"], "visit_order")
    others = people.where("not visit_first").withColumn("visit_order", F.lit(None).cast("long"))
    return listed.unionByName(others).drop("risk")
