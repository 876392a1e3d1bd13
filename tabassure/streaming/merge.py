"""Incremental upsert of usage records into a keyed target table.

Records are loaded in batches by the period (a quarter by default) in which
they arrived (``loaded_at``).  The
target keeps one row per (workload, usage day) - the most recently loaded
record, ties broken by the larger record id - except for the shared
workload, whose many records per day are all kept, keyed by record id.

The target is stored per usage month.  A batch rewrites only the usage months
it touches: their current rows are merged with the batch and written to a new
version folder, and the batch is then recorded as committed together with
the months it wrote.  A run that stops part-way restarts after the last
committed batch; replaying an uncommitted batch rewrites the same folder, so
no row appears twice.  Work per batch grows with the months it touches, not
with the whole target.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_WORKLOAD = "WL-0000000"
MONTH = "__usage_month"


def latest_per_key(df: DataFrame, shared_workload: str) -> DataFrame:
    """One row per merge key: the latest loaded record, ties by larger record id.

    Every row is shuffled, so it carries each value once and nothing else."""
    own_key = F.when(F.col("workload_id") == F.lit(shared_workload), F.col("record_id"))
    order = ["loaded_at", "record_id"]
    others = [c for c in df.columns if c not in ("workload_id", "usage_date", *order)]
    latest = df.groupBy("workload_id", "usage_date", own_key.alias("__rk")).agg(F.max(F.struct(*order, *others)).alias("__row"))
    return latest.select("workload_id", "usage_date", "__row.*").select(*df.columns)


class MonthlyTarget:
    """The target table: version folders of usage months plus a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch long, month date, loaded_through long").option("recursiveFileLookup", "true") \
                .json(f"{self.path}/commits")
        except AnalysisException:
            return None

    def progress(self) -> tuple[int, int | None]:
        """The number of the last batch (-1 if none) and the latest ``loaded_at`` merged, in microseconds."""
        c = self.commits()
        last = None if c is None else c.agg(F.max("batch").alias("b"), F.max("loaded_through").alias("t")).first()
        return (-1, None) if last is None or last.b is None else (last.b, last.t)

    def month_versions(self) -> dict:
        """For each usage month, the batch that last wrote it (one row per month)."""
        c = self.commits()
        if c is None:
            return {}
        return {r.month: r.b for r in c.groupBy("month").agg(F.max("batch").alias("b")).collect()}

    def read(self, months=None) -> DataFrame | None:
        by_batch: dict = {}
        for m, b in self.month_versions().items():
            if months is None or m in months:
                by_batch.setdefault(b, []).append(f"{self.path}/v={b}/{MONTH}={m.isoformat()}")
        parts = [self.spark.read.option("basePath", f"{self.path}/v={b}").parquet(*paths)
                 for b, paths in sorted(by_batch.items())]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def commit(self, rows: DataFrame, batch: int, months, loaded_through: int) -> None:
        rows.write.mode("overwrite").partitionBy(MONTH).parquet(f"{self.path}/v={batch}")
        self.spark.createDataFrame([(batch, m, loaded_through) for m in months],
                                   "batch long, month date, loaded_through long").coalesce(1) \
            .write.mode("overwrite").json(f"{self.path}/commits/{batch}")


def merge_usage_records_into(spark: SparkSession, usage: DataFrame, target_dir: str,
                             shared_workload: str = SHARED_WORKLOAD, max_batches: int | None = None,
                             batch_unit: str = "quarter") -> DataFrame:
    """Load ``usage`` into the target at ``target_dir`` batch by batch; returns
    the target's current rows.

    Progress is the latest ``loaded_at`` merged.  A later run takes the records
    from that moment on, that moment included: another record may have arrived
    in it, and merging one twice changes nothing.  ``max_batches`` stops after
    that many batches (as a stopped run would)."""
    columns = usage.columns
    target = MonthlyTarget(spark, target_dir)
    last, since = target.progress()
    kind = usage.schema["loaded_at"].dataType
    usage_month = F.trunc("usage_date", "month")

    def moment(micros: int):
        return F.timestamp_micros(F.lit(micros)).cast(kind)

    fresh = usage if since is None else usage.where(F.col("loaded_at") >= moment(since))
    at = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    # one row per arrival period and usage month: the batch boundaries and the months that each batch touches
    touched = fresh.groupBy(F.trunc("loaded_at", batch_unit).alias("period"), usage_month.alias("month")) \
        .agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low is not null").orderBy("low").collect()
    periods: dict = {}
    for r in touched:
        periods.setdefault(r.period, []).append(r)
    for number, period in enumerate([*periods.values()][:max_batches], last + 1):
        low, high = min(r.low for r in period), max(r.high for r in period)
        batch = usage.where(F.col("loaded_at").between(moment(low), moment(high)))
        months = [r.month for r in period]
        current = target.read(set(months))
        rows = batch if current is None else batch.unionByName(current.select(*columns))
        target.commit(latest_per_key(rows, shared_workload).withColumn(MONTH, usage_month), number, months, high)
    out = target.read()
    if out is None:
        return spark.createDataFrame([], usage.schema)
    return out.select(*columns)


def merge_all_at_once(usage: DataFrame, shared_workload: str = SHARED_WORKLOAD) -> DataFrame:
    """The target that one batch over the whole table gives."""
    return latest_per_key(usage, shared_workload)
