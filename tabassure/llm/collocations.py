"""Phrases whose words keep company far more often than chance would have it.

Phrases are counted with weighted acyclic automata.  Every task sorts the
phrases of its texts and builds one automaton for each range of beginnings.
The automata of a range are united, their weights summed, and beginnings that
stay rare are left out with all that follows them.  The counts of a phrase's
parts are read by composing the frequent phrases with the automaton of their
beginnings, and once more, back to front, with that of their ends.

A phrase is only frequent if all its parts are.  Three passes use that: words,
then pairs of frequent words, then longer runs of frequent pairs.  What is
frequent goes to the next pass as a bitmap of fixed size.  A bit that two
phrases share lets a rare one through, which its own count then rules out, so
the size affects speed and never the result.

Upper-case A-Z count as lower case.  Texts are cut into pieces at ``.,;:!?``
and line breaks, and phrases stay within a piece.  Null texts are empty, null
languages are ``und``.  Repeated rows count as often as they occur.  Words are
compared by 64-bit numbers; among a billion different words about 0.03 pairs
would share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tabassure.llm import automata, texts
from tabassure.llm.tables import temporary, written

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
BETWEEN = BREAK.copy()
BETWEEN[[9, 32]] = True

_AUTOMATON = "range int, first binary, words binary, weights binary, targets binary"
# An automaton of one slice of texts has fewer than 2**31 arcs, so only its words need 64 bits on their way.
_STORED = automata.Automaton(np.int32, np.uint64, np.int32, np.int32)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words, whether the next word is in the same piece, the text of each, their places and the bytes.

    The same word in another language has another number.
    """
    raw, off = texts.flat_bytes(batch.column("text"))
    low = texts.LOWER[raw]
    start, end, word_off = texts.word_spans(low, off, BETWEEN)
    text = np.repeat(np.arange(len(off) - 1), np.diff(word_off))
    names, at = texts.flat_bytes(batch.column("lang"))
    lang = texts.PrefixHash(names).of(at[:-1], at[1:])
    words = automata.follow(lang[text], texts.PrefixHash(low).of(start, end))
    piece = np.cumsum(BREAK[low])[start]
    joined = np.zeros(len(words), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return words, joined, text, start, end, low


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts.slices(batch, "text"):
            words, _, text, start, end, low = _tokens(part)
            numbers, one, count = np.unique(words, return_index=True, return_counts=True)
            data = low.tobytes()
            names = [data[a:b].decode() for a, b in zip(start[one].tolist(), end[one].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), part.column("lang").take(pa.array(text[one])),
                                              pa.array(names, pa.string()), pa.array(count)], ["number", "lang", "word", "f"])


def _has(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slot = numbers & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(numbers: DataFrame, bits: int) -> np.ndarray:
    """Marks the last bits of every number.  ``bits`` is a power of two and bounds what reaches Spark's driver."""
    chunk = 32768
    slots = numbers.select(F.col("number").bitwiseAND(bits - 1).alias("slot"))
    found = slots.groupBy(F.expr(f"slot div {chunk}").alias("chunk")).agg(F.bitmap_construct_agg(F.col("slot") % chunk).alias("map"))
    out = np.zeros((bits // chunk, chunk // 8), np.uint8)
    for row in found.toLocalIterator():
        out[row.chunk] = np.frombuffer(row.map, np.uint8)
    return out.ravel()


def _counted(docs: DataFrame, linked: Callable[[np.ndarray], np.ndarray], shortest: int, longest: int, ranges: int,
             least: int) -> DataFrame:
    """``number, phrase, f`` of the frequent phrases made of words that ``linked`` ties to their next one.

    ``linked`` gets the numbers of consecutive words and tells for all but the last whether a frequent phrase may hold
    it together with the next word.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "text", 8 << 20):
                words, joined = _tokens(part)[:2]
                if len(words) < 2:
                    continue
                joined[:-1] &= linked(words)
                stop = np.flatnonzero(~joined)
                length = np.minimum(stop[np.searchsorted(stop, np.arange(len(words)))] - np.arange(len(words)) + 1, longest)
                begin = np.flatnonzero(length >= shortest)
                head = np.zeros(len(begin), np.uint64)
                for j in range(shortest):
                    head = automata.follow(head, words[begin + j])
                place = head % np.uint64(ranges)
                order = np.argsort(place, kind="stable")
                place, begin = place[order], begin[order]
                edges = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1], [True]))) if len(place) else []
                for a, b in zip(edges[:-1], edges[1:]):  # the phrases of one range at a time are written out
                    at = begin[a:b]
                    phrases = np.column_stack([np.where(length[at] > j, words[np.minimum(at + j, len(words) - 1)], 0)
                                               for j in range(longest)]).astype(np.uint64)
                    built = automata.build(phrases[automata.in_order(phrases)], np.ones(b - a, np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array([int(place[a])], pa.int32()),
                                                      *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(built, _STORED))],
                                                     ["range", *automata.Automaton._fields])

    def merged(table: pa.Table) -> pa.Table:
        kinds = [(table.column(k), kind) for k, kind in zip(automata.Automaton._fields, _STORED)]
        parts = [automata.Automaton(*(np.frombuffer(column[i].as_buffer(), kind) for column, kind in kinds))
                 for i in range(len(table))]
        phrases, count = automata.union(parts, least, shortest)
        texts.release_memory()
        number = np.zeros(len(phrases), np.uint64)
        for word in phrases.T:
            number = np.where(word != 0, automata.follow(number, word), number)
        return pa.table({"number": number.view(np.int64), "phrase": _lists(phrases), "f": count})

    return docs.mapInArrow(shards, _AUTOMATON).groupBy("range").applyInArrow(merged, "number long, phrase array<long>, f long")


def _lists(phrases: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists, without the zeros at their ends."""
    used = phrases != 0
    off = np.concatenate(([0], np.cumsum(used.sum(1)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(off), pa.array(phrases[used].view(np.int64)))


def _composed(phrases: DataFrame, longest: int, ranges: int, backwards: bool) -> DataFrame:
    """Add the counts of all beginnings of each phrase, and the largest count of a phrase that adds one word.

    The columns are ``heads`` and ``after``, or ``tails`` and ``before`` where phrases are read backwards.
    """
    names = ("tails", "before") if backwards else ("heads", "after")
    columns = [*phrases.columns, *names]

    def composed(table: pa.Table) -> pa.Table:
        lists = table.column("phrase").combine_chunks()
        size, words = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().view(np.uint64)
        off = np.cumsum(size) - size
        place = np.arange(longest)[None, :]
        at = off[:, None] + (size[:, None] - 1 - place if backwards else place)
        matrix = np.where(place < size[:, None], words[np.clip(at, 0, len(words) - 1)], 0).astype(np.uint64)
        order = automata.in_order(matrix)
        built = automata.build(matrix[order], table.column("f").to_numpy()[order], np.maximum)
        weights, longer = automata.along(built, matrix)
        return table.drop_columns("range").append_column(names[0], _lists(weights)).append_column(names[1], pa.array(longer))

    a, b = (-1, -2) if backwards else (1, 2)
    place = F.pmod(F.xxhash64(F.element_at("phrase", a), F.element_at("phrase", b)), F.lit(ranges)).alias("range")
    schema = StructType([*phrases.schema, StructField(names[0], ArrayType(LongType())), StructField(names[1], LongType())])
    return phrases.select("*", place).groupBy("range").applyInArrow(composed, schema).select(columns)


def _best_cut() -> Column:
    """The cut with the lowest score, the earliest on a tie.  Decimals keep products past 64 bits exact."""
    return F.expr("""array_min(transform(sequence(1, size(phrase) - 1), k -> named_struct(
        'score', cast(a as decimal(38, 0)) * 1000 * n
                 div (cast(if(k = 1, first_f, heads[k - 1]) as decimal(38, 0))
                      * if(k = size(phrase) - 1, last_f, tails[size(phrase) - k - 1])),
        'k', k,
        'l', if(k = 1, first_f, heads[k - 1]),
        'r', if(k = size(phrase) - 1, last_f, tails[size(phrase) - k - 1]))))""")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5,
                 most: int = 2000, range_words: int = 2_000_000, filter_bits: int = 1 << 27) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` phrases with the highest scores.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``, is cut in two parts that occur
    ``l`` and ``r`` times among the language's ``n`` words; its score is floor(1000 * a * n / (l * r)) at the cut where
    that is lowest.  Phrases that occur only inside one longer phrase are left out.  Equal scores rank by ``a``, then
    by the phrase.

    A task holds the automata of about ``range_words`` words at once.
    """
    docs = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    spark = docs.sparkSession
    counts = docs.mapInArrow(_word_counts, "number long, lang string, word string, f long") \
        .groupBy("number", "lang", "word").agg(F.sum("f").alias("f"))
    with temporary(counts, "word_counts") as counts:
        totals = written(counts.groupBy("lang").agg(F.sum("f").alias("n")), "language_sizes")
        words = written(counts.where(F.col("f") >= least), "frequent_words")
    ranges = int((totals.agg(F.sum("n")).first()[0] or 0) // range_words + 1)
    known = spark.sparkContext.broadcast(_bitmap(words, filter_bits))

    def frequent_words(numbers: np.ndarray) -> np.ndarray:
        found = _has(known.value, numbers)
        return found[:-1] & found[1:]

    pairs = written(_counted(docs, frequent_words, 2, 2, ranges, least), "frequent_pairs")
    known_pairs = spark.sparkContext.broadcast(_bitmap(pairs, filter_bits))

    def frequent_pairs(numbers: np.ndarray) -> np.ndarray:
        return _has(known_pairs.value, automata.follow(automata.follow(np.zeros(1, np.uint64), numbers[:-1]), numbers[1:]))

    phrases = pairs
    if longest > 2:
        phrases = pairs.unionByName(_counted(docs, frequent_pairs, 3, longest, ranges, least))
    for backwards in (False, True):
        phrases = _composed(phrases.drop("number"), longest, ranges, backwards)
    counted = words.select("number", "lang", F.col("f").alias("first_f"))
    scored = phrases.where("f > greatest(before, after)").withColumnRenamed("f", "a") \
        .join(counted, F.element_at("phrase", 1) == F.col("number")).drop("number") \
        .join(words.select("number", F.col("f").alias("last_f")), F.element_at("phrase", -1) == F.col("number")).drop("number") \
        .join(totals, "lang").withColumn("cut", _best_cut()).select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r")
    order = [F.desc("score"), F.desc("a")]
    best = written(scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                   .where(F.col("place") <= most), "best_phrases")
    spelt = best.select("phrase", F.posexplode("phrase").alias("place", "number")) \
        .join(words.select("number", "word"), "number").groupBy("phrase") \
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x.word), " ").alias("text"))
    ranked = best.drop("place").join(spelt, "phrase") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text")).cast("long")) \
        .where(F.col("rank") <= most)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
