"""URL filters: host and path rules, and a classifier for the URLs that no rule decides.

The classifier is a logistic regression on hashed character 3-grams of host
and path, trained from a small labelled URL table.  Everything runs as
DataFrame expressions inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """Holds for ``host`` and its subdomains where the URL's path begins with ``path``."""
    host: str
    path: str
    verdict: str


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``rule_verdict`` of the longest rule that fits, null if none does.

    Columns of the same names are replaced.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return pages.withColumns({"host": host_of(url_col), "path": path_of(url_col)}) \
        .withColumns({"rule": rule, "rule_verdict": verdict})


def _grams(column: str, mark: str) -> Column:
    text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))))
    return F.coalesce(F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(3)))),
                      F.array().cast("array<string>"))


def _with_grams(pages: DataFrame) -> DataFrame:
    return pages.withColumn("url_grams", F.concat(_grams("host", "h"), _grams("path", "p")))


def fit(labelled: DataFrame, features: int = 1 << 14, most_rows: int = 20_000) -> PipelineModel:
    """Train on a table with ``host``, ``path`` and ``verdict`` (allow or block), of which the ``most_rows`` rows with
    the lowest hash are used.  A table with one verdict only gives a model that always answers with it; an empty one
    is an error."""
    rows = labelled.where(F.col("verdict").isin("allow", "block")).select("host", "path", "verdict") \
        .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most_rows)
    rows = _with_grams(rows).withColumn("label", (F.col("verdict") == "allow").cast("double"))
    hashing = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=features, binary=True)
    model = LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.01, maxIter=50,
                               rawPredictionCol="url_margin", probabilityCol="url_probability",
                               predictionCol="url_allowed").fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``verdict``: the rule's, else the model's; without a model, allow."""
    if model is None:
        return pages.withColumn("verdict", F.coalesce("rule_verdict", F.lit("allow")))
    allowed = F.when(F.col("url_allowed") == 1, "allow").otherwise("block")
    return model.transform(_with_grams(pages)).withColumn("verdict", F.coalesce("rule_verdict", allowed)) \
        .drop("url_grams", "url_features", "url_margin", "url_probability", "url_allowed")
