"""A quality classifier learnt from trusted good documents and unlabelled web text.

A linear model is fitted by minimising the non-negative unbiased risk: the
loss of the trusted positives, weighted by the share of good documents in web
text (the class prior), plus the loss of the unlabelled texts taken as bad,
less what the good ones among them are expected to add to it.  That second
part is never allowed to fall below zero, which keeps the fit from driving it
negative.

Features describe a text's form, not its words: how often each kind of
character follows another, and how much of the text repeats.  Null and empty
texts have features too, and so a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabassure.llm import texts

KINDS = 13
N_FEATURES = KINDS * KINDS + 5


def _kind_table() -> np.ndarray:
    kind = np.full(256, 11, np.uint8)
    kind[ord("a"):ord("z") + 1], kind[ord("A"):ord("Z") + 1], kind[ord("0"):ord("9") + 1] = 0, 1, 2
    for i, group in enumerate((" \t", "\n\r\v\f", ".,;:", "!?", "|", "#*$%&", "<>", "'\"-()"), 3):
        kind[[ord(c) for c in group]] = i
    kind[128:] = 12
    return kind


KIND = _kind_table()


def features(column: pa.Array) -> np.ndarray:
    """One row per text: logarithms of the frequencies of pairs of character kinds, then repetition and length."""
    data, off = texts.flat_bytes(column)
    n = len(off) - 1
    length = np.diff(off)
    kinds = KIND[data].astype(np.int64)
    owner = np.repeat(np.arange(n), length)
    same = owner[1:] == owner[:-1]
    pairs = (owner[1:] * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:])[same]
    freq = np.bincount(pairs, minlength=n * KINDS * KINDS).reshape(n, -1) / np.maximum(length - 1, 1)[:, None]

    start, end, word_off = texts.word_spans(data, off)
    words = texts.PrefixHash(data).of(start, end)
    n_words = np.diff(word_off)
    word_owner = np.repeat(np.arange(n), n_words)

    def repeated(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        _, first = np.unique(texts.mix(hashes + owners.astype(np.uint64)), return_index=True)
        return 1 - np.bincount(owners[first], minlength=n) / np.maximum(np.bincount(owners, minlength=n), 1)

    shingles, shingle_off = texts.shingle_hashes(words, word_off)
    beside = (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])
    form = np.column_stack([
        repeated(shingles, np.repeat(np.arange(n), np.diff(shingle_off))),
        np.bincount(word_owner[1:][beside], minlength=n) / np.maximum(n_words, 1),
        texts.totals(end - start, word_off) / np.maximum(n_words, 1) / 10,
        np.log1p(n_words) / 10,
        n_words == 0])
    return np.hstack([np.log1p(1000 * freq) / np.log(1001), form]).astype(np.float32)


@dataclass
class LinearModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = ((x - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
           decay: float = 1e-4) -> LinearModel:
    """Minimise the non-negative unbiased risk with the logistic loss by Adam over all rows.

    Without positives or without unlabelled rows the model gives every text the prior.
    """
    width = positive.shape[1]
    if not len(positive) or not len(unlabelled):
        odds = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        return LinearModel(np.zeros(width), np.ones(width), np.zeros(width), float(odds))
    both = np.ones((len(positive) + len(unlabelled), width + 1))  # the only copy in double precision; the last column is the bias
    np.concatenate((positive, unlabelled), out=both[:, :-1])
    mean = both[:, :-1].mean(0)
    both[:, :-1] -= mean
    scale = np.sqrt(np.einsum("ij,ij->j", both[:, :-1], both[:, :-1]) / len(both)) + 1e-3
    both[:, :-1] /= scale
    p, u = both[:len(positive)], both[len(positive):]
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ w, -500, 500))) for x in (p, u))
        as_positive = prior * ((good_p - 1) @ p) / len(p)
        as_negative = good_u @ u / len(u) - prior * (good_p @ p) / len(p)
        loss = -np.log(np.maximum(1 - good_u, 1e-12)).mean() + prior * np.log(np.maximum(1 - good_p, 1e-12)).mean()
        gradient = as_positive + as_negative if loss >= 0 else -as_negative
        gradient = gradient + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return LinearModel(mean, scale, w[:-1], float(w[-1]))


def _feature_rows(docs: DataFrame, carry: Sequence[str], text_col: str) -> DataFrame:
    """The columns ``carry`` and each text's features as little-endian 32-bit floats."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.slices(batch, text_col):
                rows = pa.array([x.tobytes() for x in features(piece.column(text_col))], pa.binary())
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in carry], rows], [*carry, "features"])

    return docs.select(*carry, text_col).mapInArrow(compute, docs.select(*carry).schema.add("features", "binary"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = 20_000) -> LinearModel:
    """Fit the model on at most ``sample_rows`` trusted positives and as many unlabelled documents.

    ``labels`` holds the rows that may be learnt from.  Those with label 1 are the trusted positives, and their share
    is the class prior.  Both samples take the rows with the lowest hash of their id, so they don't change from run to
    run; the fit itself runs on the driver, whose rows that bound limits.
    """
    known = labels.where(F.col(label_col).isin(0, 1))
    prior = known.agg(F.avg(label_col)).first()[0]
    good = known.where(F.col(label_col) == 1).select(F.col(id_col).alias("sample_id"))
    every = docs.select(F.col(id_col).alias("sample_id"))
    chosen = [ids.where("sample_id is not null").orderBy(F.xxhash64("sample_id", F.lit(trusted)), "sample_id")
              .limit(sample_rows).distinct().withColumn("trusted", F.lit(trusted))
              for ids, trusted in ((good, True), (every, False))]
    text = docs.select(id_col, F.col(text_col).alias("sample_text"))
    sample = text.join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col(id_col) == F.col("sample_id"))
    rows = _feature_rows(sample, ["trusted"], "sample_text").toArrow()
    x = texts.flat_bytes(rows.column("features"))[0].view(np.float32).reshape(-1, N_FEATURES)
    trusted = rows.column("trusted").to_numpy().astype(bool)
    x = x[trusted], x[~trusted]
    del rows
    model = fit_pu(*x, 0.5 if prior is None else prior)
    del x
    texts.release_memory()
    return model


def score(docs: DataFrame, model: LinearModel, carry: Sequence[str], text_col: str = "text",
          threshold: float = 0.3) -> DataFrame:
    """The columns ``carry`` of every document, its ``score`` from 0 to 1, and ``predicted``: 1 from ``threshold`` up.

    A carried column named like a result is replaced by the result.
    """
    carry = [c for c in carry if c not in ("score", "predicted")]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.slices(batch, text_col):
                scores = sent.value.score(features(piece.column(text_col)))
                yield pa.RecordBatch.from_arrays(
                    [*[piece.column(c) for c in carry], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    [*carry, "score", "predicted"])

    schema = docs.select(*carry).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*dict.fromkeys([*carry, text_col])).mapInArrow(judge, schema)
