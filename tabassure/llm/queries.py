"""Ready-made jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabassure.llm import collocations, encoding, lattice, licenses, main_text, negatives, packing, ppm, quality, shingle_join, urls
from tabassure.llm.tables import written
from tabassure.sources.tables import table

URL_RULES = [
    urls.UrlRule("org", "/", "allow"),
    urls.UrlRule("example.org", "/es/", "block"),
    urls.UrlRule("example.org", "/en/1", "block"),
    urls.UrlRule("com", "/fr/", "allow"),
    urls.UrlRule("com", "/de/", "block"),
]


def _fold(id_col: str, folds: int):
    """Which of ``folds`` parts a row belongs to."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def _tokenizer_file(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.  The URLs that a rule decides train the classifier for the rest."""
    pages = urls.with_rules(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    labelled = pages.where("rule is not null").select("host", "path", F.col("rule_verdict").alias("verdict"))
    model = None if labelled.isEmpty() else urls.fit(labelled)
    return urls.judge(pages, model).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    tokenizer = json.loads(_tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(written(packing.token_pieces(docs, tokenizer, end_id, capacity, ["doc_id"]), "pieces"), capacity)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score.  A fifth of the labels is held out from learning."""
    docs = table(spark, folder, "documents")
    scored = quality.score(docs, fit_quality(docs, table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.LinearModel:
    return quality.fit(docs, labels.where(_fold("doc_id", 5) != 0))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encoding.round_trip(table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"), ["doc_id"])
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a byte model of six sevenths of them."""
    return ppm.score(table(spark, folder, "documents"), _fold("doc_id", 7) != 2)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each embedding belongs to."""
    return lattice.near_duplicates(table(spark, folder, "embeddings"))


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold license texts or notices."""
    return licenses.scan(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases."""
    return collocations.collocations(table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that come close to the positives of every hundredth vector.

    A seventh of the vectors gets the next label first, as if mislabelled, so that close negatives exist.
    """
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    found = main_text.extract(pages.select("page_id", "url", "html"), main_text.fit(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
