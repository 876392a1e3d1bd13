"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts up to a given length, counted over the
training texts.  A byte seen after its longest context gets its share of that
context's count.  Another byte first pays for an escape, estimated from how many
different bytes the context has seen, and is then predicted from the context
without its first byte; bytes that the longer context has seen are excluded
there, as they would not have needed the escape.  A text ends with the byte 255,
which UTF-8 never uses, and so many of them stand before it.

Neither the trie nor the vocabulary has a size bound, so no task holds them.
Texts are dealt into blocks of bounded size.  Each block lists the words and
contexts it holds, joins pick their values from the model, and the block is
scored from those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabassure.llm import texts
from tabassure.llm.tables import written

_END = 255
_SLICE = 1 << 19  # bytes of text worked on at once; each takes about a hundred bytes of memory


def context_codes(data: np.ndarray, off: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and for each text's end, the ``order`` bytes before it and itself as one number; and where each
    text begins."""
    n = len(off) - 1
    padded = np.full(len(data) + n * (order + 1), _END, np.uint64)
    text = np.repeat(np.arange(n), np.diff(off))
    padded[np.arange(len(data)) + text * (order + 1) + order] = data
    codes = np.zeros(max(len(padded) - order, 0), np.uint64)
    for j in range(order + 1):
        codes = (codes << np.uint64(8)) | padded[j:len(codes) + j]
    crossing = (off[1:-1] + np.arange(1, n) * (order + 1) - order)[:, None] + np.arange(order)
    inside = np.ones(len(codes), bool)
    inside[crossing.ravel()] = False
    return codes[inside], off + np.arange(n + 1)


def _words(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text begins."""
    data = texts.LOWER[data]
    start, end, word_off = texts.word_spans(data, off)
    return texts.PrefixHash(data).of(start, end), word_off


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    found, inverse = np.unique(keys, return_inverse=True)
    return found, np.bincount(inverse, weights=counts, minlength=len(found)).astype(np.int64)


def _keys_of_block(order: int):
    """All words and contexts of a block, with how often its training texts have them."""
    def collect(table: pa.Table) -> pa.Table:
        texts.release_memory()
        found = {True: [], False: []}
        for batch in table.select(["text", "learn"]).to_batches():
            for piece in texts.slices(batch, "text", _SLICE):
                learn = piece.column("learn").to_numpy(zero_copy_only=False)
                raw = texts.flat_bytes(piece.column("text"))
                for is_word, (keys, begins) in ((True, _words(*raw)), (False, context_codes(*raw, order))):
                    counted = np.repeat(learn, np.diff(begins))
                    other = np.unique(keys[~counted])
                    found[is_word] += [np.unique(keys[counted], return_counts=True), (other, np.zeros(len(other), np.int64))]
                if len(found[False]) > 16:
                    found = {k: [_merge(v)] for k, v in found.items()}
        merged = {k: _merge(v) for k, v in found.items()}
        keys = np.concatenate([merged[True][0], merged[False][0]]).view(np.int64)
        return pa.table({"block": np.full(len(keys), table.column("block")[0].as_py(), np.int32),
                         "is_word": np.arange(len(keys)) < len(merged[True][0]), "key": keys,
                         "n": np.concatenate([merged[True][1], merged[False][1]]).astype(np.int64)})
    return collect


def context_probabilities(codes: DataFrame, order: int) -> DataFrame:
    """``key, p``: the probability of the last byte of each code after the bytes before it.

    ``codes`` holds ``key, n``: all codes to judge with their counts in the training texts, which may be 0.
    Level by level, from the empty context to the longest, ``rest`` is the probability of a byte that the context has
    not seen, after the escape from it.
    """
    def shorter(k: int) -> Column:
        return F.col("key").bitwiseAND(F.lit((1 << (8 * (k + 1))) - 1))

    def escape(total: str, kinds: str) -> Column:
        return F.coalesce(F.try_divide(kinds, F.col(total) + F.col(kinds)), F.lit(1.0))

    level = None
    for k in range(order + 1):
        now = codes if k == order else codes.groupBy(shorter(k).alias("key")).agg(F.sum("n").alias("n"))
        now = now.withColumn("context", F.shiftrightunsigned("key", 8))
        same = Window.partitionBy("context")
        kinds = F.count(F.when(F.col("n") > 0, 1)).over(same)
        if level is None:
            now = now.withColumns({"total": F.sum("n").over(same), "kinds": kinds}) \
                .withColumn("rest", 1 / (256 - F.col("kinds")))
        else:
            up = level.select(F.col("key").alias("up"), F.col("n").alias("up_n"), F.col("total").alias("up_total"),
                              F.col("kinds").alias("up_kinds"), F.col("rest").alias("up_rest"))
            now = now.withColumn("up", shorter(k - 1)).join(up, "up") \
                .withColumns({"total": F.sum("n").over(same), "kinds": kinds,
                              "excluded": F.sum(F.when(F.col("n") > 0, F.col("up_n")).otherwise(0)).over(same)}) \
                .withColumns({"open": F.col("up_total") - F.col("excluded"), "open_kinds": F.col("up_kinds") - F.col("kinds")}) \
                .withColumn("rest", F.when(F.col("up_n") > 0, F.try_divide("up_n", F.col("open") + F.col("open_kinds")))
                            .otherwise(escape("open", "open_kinds") * F.col("up_rest")))
        level = now.select("key", "n", "total", "kinds", "rest")
    seen = F.try_divide("n", F.col("total") + F.col("kinds"))
    return level.select("key", F.when(F.col("n") > 0, seen).otherwise(escape("total", "kinds") * F.col("rest")).alias("p"))


class _Lookup:
    """Values of many numbers, all of which it must hold, by a hash table: much faster than binary search, which misses
    the processor's cache at every step."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self._shift = np.uint64(63 - len(keys).bit_length())
        slots = self._slots(keys)
        order = np.argsort(slots)
        self._keys = keys[order]
        self._values = [v[order] for v in values]
        counts = np.bincount(slots, minlength=1 << (64 - int(self._shift))).astype(np.int32)
        self._first = np.minimum(np.cumsum(counts, dtype=np.int32) - counts, max(len(keys) - 1, 0))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int32)

    def of(self, sought: np.ndarray) -> list[np.ndarray]:
        at = self._first[self._slots(sought)]
        unmet = np.flatnonzero(self._keys[at] != sought)
        while len(unmet):
            at[unmet] += 1
            unmet = unmet[self._keys[at[unmet]] != sought[unmet]]
        return [v[at] for v in self._values]


def _score_block(order: int, end_value: float, train_tokens: int):
    def score(docs: pa.Table, model: pa.Table) -> pa.Table:
        texts.release_memory()

        def lookup(rows: pa.ChunkedArray, *values: str) -> _Lookup:
            part = model.select(["key", *values]).filter(rows)
            return _Lookup(part.column("key").to_numpy().view(np.uint64), *[part.column(v).to_numpy() for v in values])

        is_word = model.column("is_word")
        words_of, contexts_of = lookup(is_word, "value", "known"), lookup(pc.invert(is_word), "value")
        out = []
        for batch in docs.select(["doc_id", "learn", "text"]).to_batches():
            for piece in texts.slices(batch, "text", _SLICE):
                raw = texts.flat_bytes(piece.column("text"))
                words, word_off = _words(*raw)
                value, known = words_of.of(words)
                codes, code_off = context_codes(*raw, order)
                bits, = contexts_of.of(codes)
                n = piece.num_rows
                out.append(pa.table({
                    "doc_id": piece.column("doc_id"), "held_out": pa.array(~piece.column("learn").to_numpy(zero_copy_only=False)),
                    "n_tokens": np.diff(word_off) + 1,
                    "n_known": texts.totals(known, word_off) + (train_tokens > 0),
                    "train_tokens": np.full(n, train_tokens),
                    "base_score": texts.totals(value, word_off) + end_value,
                    "score": texts.totals(bits, code_off)}))
        return pa.concat_tables(out)
    return score


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 5,
          block_bytes: int = 48 << 20) -> DataFrame:
    """log10 probabilities of every text, from a model of the texts for which ``learn`` holds.

    ``score`` is that of the byte model, the end of the text included.  ``base_score`` is that of single lower-cased
    words with add-one smoothing, for comparison; the end counts as a word.  ``n_known`` counts the words (and the end)
    that the training texts have.  Null texts count as empty; if ``learn`` is null, the text isn't learnt from.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size, n_learn = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learn")).first()
    blocks = max(1, -(-size // block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)).cast("int"))
    keys = written(rows.groupBy("block").applyInArrow(
        _keys_of_block(order), "block int, is_word boolean, key long, n long"), "ppm_keys")

    words = keys.where("is_word").groupBy("key").agg(F.sum("n").alias("n"))
    n_words, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, vocabulary = n_words + n_learn, vocabulary + (n_learn > 0)
    among = tokens + vocabulary + 1
    word_values = words.select(F.lit(True).alias("is_word"), "key", F.log10((F.col("n") + 1) / F.lit(among)).alias("value"),
                               (F.col("n") > 0).alias("known"))
    codes = written(keys.where("not is_word").groupBy("key").agg(F.sum("n").alias("n")), "ppm_codes")
    code_values = context_probabilities(codes, order).select(F.lit(False).alias("is_word"), "key", F.log10("p").alias("value"),
                                                             F.lit(True).alias("known"))
    values = keys.select("block", "is_word", "key").join(word_values.union(code_values), ["is_word", "key"])
    schema = rows.select("doc_id").schema
    for name, kind in (("held_out", "boolean"), ("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"),
                       ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    end_value = float(np.log10((n_learn + 1) / among))
    return rows.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(_score_block(order, end_value, tokens), schema)
