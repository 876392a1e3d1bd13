"""Phrase mining against a plain count of all phrases, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tabassure.llm import automata, collocations


def plainly(rows, least, most):
    """Every phrase counted one by one."""
    size, found = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    found[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if p[i:j] != p and a >= f[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * size[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, size[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def found(docs, **options):
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(1)
    words = ["the", "The", "of", "a", "New", "york", "x", "é", "\x0b", ".", ",", "\n", "City", "\t", "hot", "dog"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(200)]
    rows += [(None, "en"), ("", None), (" \t\n", "fr"), ("alone", "fr"), ("same line of words", "en")] + [("same line of words", "en")] * 9
    rows.append(("very long text with one phrase " * 3000, "es"))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, rank int").repartition(4)
    want = plainly(rows, 5, 40)
    assert found(docs, least=5, most=40, range_words=500) == want and len(want) > 60
    assert found(docs, least=5, most=40, filter_bits=1 << 15) == want  # a full filter lets more through, with the same result


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert found(docs) == []


def test_a_union_of_automata_sums_counts():
    rng = np.random.default_rng(1)
    for _ in range(60):
        parts, total, longest = [], Counter(), rng.integers(2, 6)
        for _ in range(rng.integers(1, 5)):
            phrases = rng.integers(1, 4, (rng.integers(0, 60), longest)).astype(np.uint64)
            length = rng.integers(2, longest + 1, len(phrases))
            phrases[np.arange(longest) >= length[:, None]] = 0
            for p, n in zip(phrases.tolist(), length):
                total.update(tuple(p[:k]) for k in range(2, n + 1))
            parts.append(automata.build(phrases[automata.in_order(phrases)], np.ones(len(phrases), np.int64)))
        phrases, counts = automata.union(parts, 5, 2)
        assert {tuple(w for w in p if w): n for p, n in zip(phrases.tolist(), counts.tolist())} == {p: n for p, n in total.items() if n >= 5}
