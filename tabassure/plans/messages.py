"""Jobs over ``messages``: segments, text features, forbidden contact details,
label-leak tests, classifier evaluation and fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.functions.scalar import text_features, word_count
from tabassure.operators import defects as D
from tabassure.operators import evaluate as M
from tabassure.operators.aggregates import segment_lift, segment_summary
from tabassure.operators.checks import evaluate_rules, forbidden_pattern_rule
from tabassure.operators.text import tfidf_by_class
from tabassure.sources.tables import table

LABEL = "is_flagged"
SEED = 20261026
# Contact details that must not appear in published text: an email address,
# and a phone-like number of 10 or more digits with optional single spaces or
# hyphens between them.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"[0-9](?:[ -]?[0-9]){9,}"


def messages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "messages")


def message_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max and mean sentiment in named, overlapping segments."""
    segments = {
        "all": F.lit(True),
        "flagged": F.col(LABEL),
        "complaints": F.col("category") == "complaint",
        "named": F.col("references_named_individual"),
        "long": word_count("text") > 200,
    }
    return segment_summary(messages(spark, root), segments, "sentiment_score")


def message_segment_lift(spark: SparkSession, root: str) -> DataFrame:
    """Base flag rate, accuracy of never flagging, and the named-individual segment's lift."""
    return segment_lift(messages(spark, root), LABEL, F.col("references_named_individual"))


def message_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Word count, length, slug, leading phrase and padded id of each message."""
    return text_features(messages(spark, root), "text", "message_id", 12)


def check_forbidden_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose text contains an email address or a phone-like number."""
    rules = [forbidden_pattern_rule("text", EMAIL_PATTERN, "email"),
             forbidden_pattern_rule("text", PHONE_PATTERN, "phone")]
    out = evaluate_rules(messages(spark, root), rules)
    return out.select(F.col("check_id").alias("pattern_name"), "element_count", "unexpected_count", "success")


def defect_flag_rate(spark: SparkSession, root: str) -> DataFrame:
    """The flagged share must lie between 3% and 15%."""
    return D.bounded(D.class_balance(messages(spark, root), LABEL), "defect_flag_rate", 0.03, 0.15)


def defect_hard_negative_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Flagged messages and unflagged complaints must have mean sentiment at most 0.5 apart."""
    y = F.col(LABEL)
    obs = D.distribution_gap(messages(spark, root), "sentiment_score", y,
                             (~y) & (F.col("category") == "complaint"))
    return D.bounded(obs, "defect_hard_negative_overlap", None, 0.5)


def defect_rare_categories(spark: SparkSession, root: str) -> DataFrame:
    """Threat messages must be present but rare (at most 10%)."""
    return D.category_rarity(messages(spark, root), "category", "threat", 1, 0.10, "threat")


def message_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of the naive rule "names an individual"."""
    return M.classification_report(messages(spark, root), LABEL, "references_named_individual")


def message_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of flagging at each distinct negated sentiment."""
    return M.precision_recall_curve(messages(spark, root), -F.col("sentiment_score"), LABEL)


def message_feature_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Label-leak test of each feature against the flag."""
    return M.feature_overlap(messages(spark, root), LABEL, ["channel", "urgency", "target_role"],
                             ["sentiment_score", "repeat_sender_count"])


def message_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 split keeping each flag class's share."""
    m = messages(spark, root).select("message_id", LABEL)
    return M.stratified_split(m, LABEL, 0.3, SEED, "message_id")


CHANNELS = ["email", "letter_scan", "phone_transcript", "social_dm", "web_form"]
URGENCIES = ["low", "normal", "high", "critical"]


def _features(df: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col("sentiment_score"), F.lit(0.0)).alias("f_sentiment"),
            F.col("repeat_sender_count").cast("double").alias("f_repeat"),
            F.col("references_named_individual").cast("double").alias("f_named"),
            word_count("text").cast("double").alias("f_words")]
    cols += [(F.col("channel") == c).cast("double").alias(f"f_channel_{c}") for c in CHANNELS]
    cols += [(F.col("urgency") == u).cast("double").alias(f"f_urgency_{u}") for u in URGENCIES]
    return df.select("message_id", LABEL, *cols)


def message_flag_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic classifier of the flag, with and without balanced class weights,
    trained on the train split and scored on the test split."""
    split = message_stratified_split(spark, root).select("message_id", "split")
    feats = _features(messages(spark, root)).join(split, "message_id", "inner")
    names = [c for c in feats.columns if c.startswith("f_")]
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    parts = []
    for weighting, balanced in (("balanced", True), ("unweighted", False)):
        scored = M.fit_logistic(train, test, names, LABEL, "message_id", balanced)
        parts.append(scored.select("message_id", F.lit(weighting).alias("weighting"), "probability", "prediction"))
    return parts[0].unionByName(parts[1])


def message_term_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of every term in message text, and its mean weight in flagged
    and unflagged messages.  The text is templated, so this checks the text
    pipeline rather than measuring language."""
    return tfidf_by_class(messages(spark, root), "message_id", "text", LABEL)
