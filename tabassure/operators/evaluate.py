"""Classifier and calibration evaluation.

Statistics that depend on a global order of scores (rank AUC, precision-recall
curve) first reduce the rows to one per distinct score and then take running
totals over a range-partitioned order, so no single task ever sees all rows.
Model fitting uses ``pyspark.ml``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabassure.functions.guarded import seeded_uniform
from tabassure.operators.ordering import running_totals, sequence_rows
from tabassure.operators.windows import with_totals


def _pos(outcome) -> Column:
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return o.cast("boolean")


def rank_auc(df: DataFrame, score, outcome) -> DataFrame:
    """Mann-Whitney AUC with tie-averaged ranks over rows with both a score and
    an outcome: ``(sum of positive ranks - P(P+1)/2) / (P * N)``; null when
    either class is empty.  Returns ``positives, negatives, auc``."""
    s = F.col(score) if isinstance(score, str) else score
    rows = df.select(s.alias("__s"), _pos(outcome).alias("__y")).where(
        F.col("__s").isNotNull() & F.col("__y").isNotNull())
    per = rows.groupBy("__s").agg(F.count(F.lit(1)).alias("__n"), F.count_if("__y").alias("__p"))
    cum = running_totals(per, ["__s"], ["__n"])
    # average rank of the tied group: rows before it plus the mean of 1..n
    ranked = cum.select((F.col("__p") * ((F.col("cum___n") - F.col("__n")) + (F.col("__n") + 1) / 2.0))
                        .alias("__rank_sum"), "__n", "__p")
    tot = ranked.agg(F.sum("__rank_sum").alias("__r"), F.sum("__p").cast("long").alias("positives"),
                     (F.sum("__n") - F.sum("__p")).cast("long").alias("negatives"))
    p = F.coalesce(F.col("positives"), F.lit(0))
    n = F.coalesce(F.col("negatives"), F.lit(0))
    auc = F.when((p > 0) & (n > 0), (F.col("__r") - p * (p + 1) / 2.0) / (p.cast("double") * n))
    return tot.select(p.cast("long").alias("positives"), n.cast("long").alias("negatives"), auc.alias("auc"))


def band_calibration(df: DataFrame, band: str, score: str, outcome: str) -> DataFrame:
    """Per band: size, mean score, observed rate and their ratio (null when the rate is 0)."""
    per = df.where(F.col(band).isNotNull()).groupBy(band).agg(
        F.count(F.lit(1)).cast("long").alias("people"), F.avg(score).alias("mean_score"),
        F.avg(_pos(outcome).cast("int").cast("double")).alias("observed_rate"))
    return per.withColumn("ratio", F.try_divide(F.col("mean_score"), F.col("observed_rate")))


def reliability_bin(score: Column, bins: int = 10) -> Column:
    """Equal-width right-closed bins on 0..1 with 0 in the first: 1 plus the number
    of inner edges strictly below the score."""
    b = F.lit(1)
    for i in range(1, bins):
        b = b + F.when(score > F.lit(i / bins), 1).otherwise(0)
    return b.cast("int")


def reliability_table(df: DataFrame, score: str, outcome: str, bins: int = 10) -> DataFrame:
    """Mean score, observed rate and size per non-empty bin; scores outside 0..1 dropped."""
    s = F.col(score)
    inside = df.where(s.isNotNull() & (s >= 0) & (s <= 1))
    return inside.groupBy(reliability_bin(s, bins).alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg(score).alias("mean_score"),
        F.avg(_pos(outcome).cast("int").cast("double")).alias("observed_rate"))


def stratified_split(df: DataFrame, stratum: str, test_size: float, seed: int, key: str,
                     name: str = "split") -> DataFrame:
    """Seeded split keeping each stratum's share: ``round(test_size * n)`` rows of
    each stratum go to test, chosen by a hash of seed and key, so the split does
    not depend on partitioning.  Numbered within stratum by a distributed sort."""
    u = df.withColumn("__u", seeded_uniform(seed, "split", key))
    ranked = sequence_rows(u, ["__u", key], [stratum], name="__pos")
    sizes = df.groupBy(stratum).agg(F.round(F.count(F.lit(1)) * F.lit(test_size)).cast("long").alias("__k"))
    out = ranked.join(sizes, ranked[stratum].eqNullSafe(sizes[stratum]), "inner").drop(sizes[stratum])
    return out.withColumn(name, F.when(F.col("__pos") <= F.col("__k"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("__u", "__pos", "__k")


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class (true, false): support, tp, fp, fn, precision (0 when never
    predicted), recall (0 when no support), F1 (0 when both are 0) and the
    overall accuracy repeated on each row."""
    y, p = F.col(label).cast("boolean"), F.col(prediction).cast("boolean")
    c = df.agg(F.count_if(y & p).alias("tt"), F.count_if(y & ~p).alias("tf"),
               F.count_if(~y & p).alias("ft"), F.count_if(~y & ~p).alias("ff"),
               F.count(F.lit(1)).alias("n"))

    def cls(value: bool, tp, fp, fn):
        prec = F.when((tp + fp) > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
        rec = F.when((tp + fn) > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
        f1 = F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        return F.struct(F.lit(value).alias("label"), (tp + fn).cast("long").alias("support"),
                        tp.cast("long").alias("tp"), fp.cast("long").alias("fp"), fn.cast("long").alias("fn"),
                        prec.cast("double").alias("precision"), rec.cast("double").alias("recall"),
                        f1.cast("double").alias("f1"),
                        F.try_divide((F.col("tt") + F.col("ff")).cast("double"), F.col("n")).alias("accuracy"))
    tt, tf, ft, ff = (F.col(x).cast("double") for x in ("tt", "tf", "ft", "ff"))
    return c.select(F.inline(F.array(cls(True, tt, ft, tf), cls(False, ff, tf, ft))))


def precision_recall_curve(df: DataFrame, score: Column, label: str) -> DataFrame:
    """Precision and recall with each distinct score as threshold (predicted
    positive when score >= threshold), from descending running totals."""
    rows = df.select(score.alias("threshold"), F.col(label).cast("boolean").alias("__y")) \
        .where(F.col("threshold").isNotNull())
    per = rows.groupBy("threshold").agg(F.count_if(F.coalesce(F.col("__y"), F.lit(False))).alias("__tp"),
                                        F.count_if(~F.coalesce(F.col("__y"), F.lit(False))).alias("__fp"))
    cum = running_totals(per, [F.col("threshold").desc()], ["__tp", "__fp"])
    pos = rows.agg(F.count_if(F.col("__y")).alias("__P"))
    out = with_totals(cum, pos)
    tp, fp = F.col("cum___tp").cast("long"), F.col("cum___fp").cast("long")
    return out.select("threshold", tp.alias("tp"), fp.alias("fp"),
                      F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
                      F.try_divide(tp.cast("double"), F.col("__P").cast("double")).alias("recall"))


def feature_overlap(df: DataFrame, label: str, text_features: Sequence[str],
                    numeric_features: Sequence[str], min_share: float = 0.25) -> DataFrame:
    """Label-leak test per feature.  Text: passes when some value occurs in both
    classes.  Numeric: the overlap ``[max of minima, min of maxima]`` must be
    non-empty and hold at least ``min_share`` of the non-null rows.

    All text features are tested in one pass over (feature, value) pairs, and
    all numeric features in two: one for the class ranges, one for the share
    of values inside each overlap."""
    y = F.col(label).cast("boolean")
    spark = df.sparkSession
    parts = []
    if text_features:
        pairs = df.where(y.isNotNull()).select(y.cast("int").alias("__y"), F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in text_features
        ])).alias("__p")).select("__p.feature", "__p.value", "__y").where(F.col("value").isNotNull())
        per = pairs.groupBy("feature", "value").agg(F.max("__y").alias("__any_pos"), F.min("__y").alias("__min"))
        shared = per.groupBy("feature").agg(
            F.count_if((F.col("__any_pos") == 1) & (F.col("__min") == 0)).alias("__shared"))
        # one row per declared feature, also for a feature with no values
        names = spark.createDataFrame([(f,) for f in text_features], "feature string")
        parts.append(names.join(shared, "feature", "left").select(
            "feature", F.lit("text").alias("kind"), F.lit(None).cast("double").alias("overlap_low"),
            F.lit(None).cast("double").alias("overlap_high"), F.lit(None).cast("double").alias("width"),
            F.lit(None).cast("double").alias("share_in_overlap"),
            (F.coalesce(F.col("__shared"), F.lit(0)) > 0).alias("passes")))
    if numeric_features:
        vals = [F.col(f).cast("double") for f in numeric_features]
        ranges = df.agg(*[a for i, v in enumerate(vals) for a in (
            F.min(F.when(y, v)).alias(f"__pmin{i}"), F.max(F.when(y, v)).alias(f"__pmax{i}"),
            F.min(F.when(~y, v)).alias(f"__nmin{i}"), F.max(F.when(~y, v)).alias(f"__nmax{i}"))])

        def both(i: int):
            """Each class has values; otherwise there is no overlap to speak of."""
            return F.col(f"__pmin{i}").isNotNull() & F.col(f"__nmin{i}").isNotNull()

        bounds = ranges.select(*[c for i in range(len(vals)) for c in (
            F.when(both(i), F.greatest(f"__pmin{i}", f"__nmin{i}")).alias(f"__lo{i}"),
            F.when(both(i), F.least(f"__pmax{i}", f"__nmax{i}")).alias(f"__hi{i}"))])
        rows = with_totals(df.select(*[v.alias(f"__v{i}") for i, v in enumerate(vals)]), bounds)
        share = rows.agg(*[a for i in range(len(vals)) for a in (
            F.max(f"__lo{i}").alias(f"__lo{i}"), F.max(f"__hi{i}").alias(f"__hi{i}"),
            F.try_divide(F.count_if((F.col(f"__v{i}") >= F.col(f"__lo{i}")) & (F.col(f"__v{i}") <= F.col(f"__hi{i}")))
                         .cast("double"), F.count(f"__v{i}")).alias(f"__s{i}"))])
        entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"__lo{i}").alias("overlap_low"),
                                     F.col(f"__hi{i}").alias("overlap_high"), F.col(f"__s{i}").alias("share_in_overlap"))
                            for i, f in enumerate(numeric_features)])
        each = share.select(F.inline(entries))
        parts.append(each.select(
            "feature", F.lit("numeric").alias("kind"), "overlap_low", "overlap_high",
            (F.col("overlap_high") - F.col("overlap_low")).alias("width"), "share_in_overlap",
            F.coalesce((F.col("overlap_low") <= F.col("overlap_high")) & (F.col("share_in_overlap") >= min_share),
                       F.lit(False)).alias("passes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_logistic(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, key: str,
                 balanced: bool, max_iter: int = 2000):
    """Fit a logistic regression (optionally with balanced class weights
    ``n / (2 * n_class)``) and score ``test``: ``key, probability, prediction``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    tr = train.withColumn("__label", F.col(label).cast("double"))
    if balanced:
        counts = tr.groupBy("__label").agg(F.count(F.lit(1)).alias("__c"))
        total = tr.agg(F.count(F.lit(1)).alias("__n"))
        weights = with_totals(counts, total).select(
            "__label", (F.col("__n") / (F.lit(2.0) * F.col("__c"))).alias("__w"))
        tr = tr.join(weights, "__label", "inner")
    else:
        tr = tr.withColumn("__w", F.lit(1.0))
    assembler = VectorAssembler(inputCols=list(features), outputCol="__raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", weightCol="__w", maxIter=max_iter,
                            regParam=0.0)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(tr)
    scored = model.transform(test)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(key, prob.alias("probability"), (prob >= 0.5).alias("prediction"))


def isotonic_calibrate(train: DataFrame, test: DataFrame, score: str, outcome: str, key: str) -> DataFrame:
    """Fit a non-decreasing map from score to outcome on ``train`` (pool adjacent
    violators, ties pooled) and apply it to ``test``: linear between fitted
    points, clipped to the end values outside the training range."""
    from pyspark.ml.regression import IsotonicRegression

    tr = train.where(F.col(score).isNotNull() & F.col(outcome).isNotNull()).select(
        F.col(score).cast("double").alias("features"), F.col(outcome).cast("double").alias("label"))
    model = IsotonicRegression(isotonic=True, featuresCol="features", labelCol="label").fit(tr)
    te = test.select(key, F.col(score).cast("double").alias("features"))
    scored = model.transform(te.where(F.col("features").isNotNull()))
    nulls = te.where(F.col("features").isNull()).withColumn("prediction", F.lit(None).cast("double"))
    return scored.unionByName(nulls).select(key, F.col("features").alias(score),
                                            F.col("prediction").alias("calibrated"))
