"""Term weights over a text column, computed with DataFrame aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabassure.operators.windows import with_totals
from tabassure.session import cut_lineage

# Tokens are runs of lower-case letters and digits.
TOKEN_SPLIT = r"[^a-z0-9]+"


def term_counts(df: DataFrame, id_col: str, text_col: str, keep=()) -> DataFrame:
    """One row per (document, term) with the term's count in the document."""
    keep = list(keep)
    tokens = df.select(id_col, *keep, F.explode(F.split(F.lower(F.col(text_col)), TOKEN_SPLIT)).alias("term")) \
        .where(F.length("term") > 0)
    return tokens.groupBy(id_col, *keep, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_by_class(df: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Per term: documents containing it (all, and with a true label), its
    smoothed inverse document frequency ``ln((1 + N) / (1 + documents)) + 1``,
    and the mean TF-IDF weight among documents with a true and a false label
    (documents without the term weigh 0).  A document's weights are its term
    counts times idf, scaled to unit length.

    Every document counts in N, including those with no text.  Text is
    tokenised once, and counts are aggregated per (document, term) before any
    join; the join on term meets a table with one row per term, and adaptive
    execution splits a term found in most documents.
    """
    docs = df.select(id_col, label_col, text_col)
    sizes = docs.agg(F.count(F.lit(1)).alias("__N"),
                     F.count_if(F.col(label_col)).alias("__Npos"),
                     F.count_if(~F.col(label_col)).alias("__Nneg"))
    # tokenising is the costly step and four branches read its result, so the
    # (document, term) counts are written once to the shared folder
    counts = cut_lineage(df.sparkSession, term_counts(docs, id_col, text_col, [label_col]))
    freq = counts.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("documents"),
                                      F.count_if(F.col(label_col)).cast("long").alias("flagged_documents"))
    freq = with_totals(freq, sizes).withColumn(
        "idf", F.log((F.lit(1.0) + F.col("__N")) / (F.lit(1.0) + F.col("documents"))) + F.lit(1.0))
    weighted = counts.join(freq.select("term", "idf"), "term", "inner") \
        .withColumn("__w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy(id_col).agg(F.sqrt(F.sum(F.col("__w") * F.col("__w"))).alias("__norm"))
    unit = weighted.join(norms, id_col, "inner").withColumn("__u", F.col("__w") / F.col("__norm"))
    per_term = unit.groupBy("term").agg(
        F.sum(F.when(F.col(label_col), F.col("__u"))).alias("__sp"),
        F.sum(F.when(~F.col(label_col), F.col("__u"))).alias("__sn"))
    out = freq.join(per_term, "term", "inner")
    mean_pos = F.try_divide(F.coalesce(F.col("__sp"), F.lit(0.0)), F.col("__Npos").cast("double"))
    mean_neg = F.try_divide(F.coalesce(F.col("__sn"), F.lit(0.0)), F.col("__Nneg").cast("double"))
    return out.select("term", "documents", "flagged_documents", "idf",
                      mean_pos.alias("mean_tfidf_flagged"), mean_neg.alias("mean_tfidf_unflagged"),
                      (mean_pos - mean_neg).alias("difference"))
