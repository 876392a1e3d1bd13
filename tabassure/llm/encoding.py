"""Token ids of whole texts by content-defined chunk reuse.

A rolling hash over the last bytes cuts each text into chunks whose borders
depend on the content alone, so a passage that many documents share gives the
same chunks in each of them.  A chunk is encoded once per worker and then
looked up.

A cut may run through a word, whose two parts encoded apart would not give the
tokens of the whole.  So every join is repaired: what touches it is encoded
again in one piece, which grows on both sides, over further chunks if need be,
up to white space.  From there on the tokens of either chunk agree exactly with
those of the whole text.

The pre-tokenizers served here never make a token across the start of a run
of white space.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabassure.llm import texts

_PLAIN = re.compile(rb"([A-Za-z]+)([!-/:-@\[-`{-~]*)")
_IDS = np.dtype("<u4")


def rolling_cuts(data: np.ndarray, window: int = 8, mask: int = 255) -> np.ndarray:
    """Positions after a window of bytes whose hash ends in zeros: one in ``mask`` + 1 on average."""
    if len(data) < window:
        return np.zeros(0, np.int64)
    h = np.zeros(len(data) - window + 1, np.uint32)
    for j in range(window):
        h = h * np.uint32(0x01000193) + data[j:len(h) + j]
    h ^= h >> np.uint32(15)
    return np.flatnonzero((h * np.uint32(0x2C1B3C6D) >> np.uint32(12)) & np.uint32(mask) == 0) + window


class ChunkEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    For tokenizers that drop white space, lower-case the text and keep a run of letters, or of punctuation, together.
    ``most_entries`` bounds the cache of words, and an eighth of it that of chunks; they start anew when full.
    """

    def __init__(self, tokenizer_json: str, most_entries: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._most = most_entries
        self._words: dict[bytes, bytes] = {}
        self._chunks: dict[bytes, tuple[bytes, bytes, bytes | None]] = {}

    def _encode(self, words: Sequence[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
        return [np.array(e.ids, _IDS).tobytes() for e in encoded]

    def _learn_words(self, new: set[bytes]) -> None:
        """Letters with punctuation after them go to the merges directly, which saves the general path's overhead."""
        known, other = self._words, []
        for word in new:
            parts = _PLAIN.fullmatch(word)
            if not parts:
                other.append(word)
                continue
            stem, marks = parts[1].lower(), parts[2]
            if stem not in known:
                known[stem] = array("I", [t.id for t in self._model.tokenize(stem.decode())]).tobytes()
            if marks and marks not in known:
                known[marks] = self._encode([marks])[0]
            known[word] = known[stem] + known[marks] if marks else known[stem]
        known.update(zip(other, self._encode(other)))

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode chunks that were not seen before.

        Kept are the part before the first white space, the ids of the words between, and the part after the last
        white space; the latter is None if there is no white space.
        """
        split = []
        for chunk in chunks:
            words = chunk.split()
            if len(words) < 2 and not chunk[:1].isspace() and not chunk[-1:].isspace():
                split.append((chunk, [], None))
                continue
            head = b"" if chunk[:1].isspace() else words.pop(0)
            tail = b"" if chunk[-1:].isspace() else words.pop()
            split.append((head, words, tail))
        self._learn_words(set(chain.from_iterable(words for _, words, _ in split)).difference(self._words))
        for chunk, (head, words, tail) in zip(chunks, split):
            self._chunks[chunk] = head, b"".join(map(self._words.__getitem__, words)), tail

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if len(self._words) > self._most:
            self._words.clear()
        if len(self._chunks) > self._most // 8:
            self._chunks.clear()
        data, off = texts.flat_bytes(column)
        cuts = rolling_cuts(data)
        cuts = cuts[cuts < len(data)]
        cuts = cuts[data[cuts] & 0xC0 != 0x80]  # not within a character
        first, last = np.searchsorted(cuts, off[:-1], "right"), np.searchsorted(cuts, off[1:])
        whole, chunked = data.tobytes(), []
        for i in range(len(off) - 1):
            edges = [int(off[i]), *cuts[first[i]:last[i]].tolist(), int(off[i + 1])]
            chunked.append([whole[begin:end] for begin, end in pairwise(edges)])
        self._learn(list(set(chain.from_iterable(chunked)).difference(self._chunks)))
        joined = [self._repair(chunks) for chunks in chunked]
        self._learn_words(set(chain.from_iterable(words for words, _ in joined)).difference(self._words))
        return [b"".join(chain.from_iterable(zip(map(self._words.__getitem__, words), between))) for words, between in joined]

    def _repair(self, chunks: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        """The words to encode anew, one at each end of the text and at each join, and the ids that follow each."""
        words, between, parts = [], [], []
        for head, ids, tail in map(self._chunks.__getitem__, chunks):
            parts.append(head)
            if tail is not None:
                words.append(b"".join(parts))
                between.append(ids)
                parts = [tail]
        return [*words, b"".join(parts)], [*between, b""]

    def decode(self, ids: Sequence[bytes]) -> list[str]:
        """Back to text as ``tokenizer.decode(ids, skip_special_tokens=False)`` does."""
        return self.tokenizer.decode_batch([np.frombuffer(x, _IDS).tolist() for x in ids], skip_special_tokens=False)


def ranked_encoder(spec: dict, special: bool = True) -> Callable[[Sequence[str]], list[bytes]]:
    """An encoder for a byte-level BPE tokenizer whose ids rank its merges, about five times as fast as the general one.

    Without ``special`` the names of special tokens are text like any other, and their ids never come up.

    The vocabulary writes each byte as a printable character: itself if printable, else the next free one from 256 up.
    """
    import tiktoken
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    names = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in names}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("ranked", pat_str=pattern, mergeable_ranks=ranks, special_tokens=names)

    def encode(strings: Sequence[str]) -> list[bytes]:
        return [array("I", encoding.encode(s, allowed_special="all") if special and "<|" in s else encoding.encode_ordinary(s))
                .tobytes() for s in strings]
    return encode


_encoders: dict[int, ChunkEncoder] = {}


def shared_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this Python worker, whose caches serve all tasks that it runs."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(tokenizer_json)
    return _encoders[key]


def round_trip(docs: DataFrame, tokenizer_json: str, carry: Sequence[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` of every document, the ids of its text and the text that they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text has none and decodes to an empty text.
    A carried column named like a result is replaced by the result.
    """
    carry = [c for c in carry if c not in ("ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            for piece in texts.slices(batch, text_col):
                ids = encoder.encode(piece.column(text_col))
                yield pa.RecordBatch.from_arrays(
                    [*[piece.column(c) for c in carry], pa.array(ids, pa.binary()), pa.array(encoder.decode(ids))],
                    [*carry, "ids", "decoded"])

    schema = docs.select(*carry).schema.add("ids", "binary").add("decoded", "string")
    return docs.select(*dict.fromkeys([*carry, text_col])).mapInArrow(encode, schema)
