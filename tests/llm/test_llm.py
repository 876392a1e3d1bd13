"""The training-data operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import itertools
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tabassure.llm import encoding, lattice, licenses, packing, ppm, quality, shingle_join, token_files, urls
from tabassure.llm.components import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "one two three four", "x" * 30_000, "é ü  日本語 テキスト\n\nsame\nsame\n", "A b C d E f"]


def prose(rng, words, vocabulary=400):
    names = ["".join(c) for c in itertools.islice(itertools.product("abdeilmnorst", repeat=3), vocabulary)]
    return " ".join(rng.choice(names) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies and odd rows, an extra column and one named like a result."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(20, 120)) for _ in range(120)]
    texts += texts[:5] * 4
    for text in texts[5:25]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "en", 1.5) for i, t in enumerate(texts + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_shingle_join_finds_the_same_groups_as_all_pairs(docs, none):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()} and linked
    assert shingle_join.near_duplicates(none).count() == 0


def test_signatures_survive_at_the_threshold():
    rng = np.random.default_rng(5)
    for size in [1, 2, 3, 4, 7, 8, 9, 30, 33, 100, 127, 140, 500]:
        for _ in range(20):
            x = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            shared = rng.choice(x, -(-size * 3 // 4), replace=False)
            larger = np.unique(np.concatenate((x, rng.integers(0, 1 << 63, size // 3, dtype=np.uint64))))
            for y in (np.sort(shared), larger):
                (a, need_a), (b, need_b) = (shingle_join.signatures(s, x[:0], 75) for s in (x, y))
                assert len(np.intersect1d(a, b)) >= min(need_a, need_b) >= 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_lattice_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 24))
    near = base[:20].repeat(6, axis=0) + 0.08 * rng.standard_normal((120, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near]))]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0, None]), (904, []), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("row", F.lit("extra"))
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    got = {r.vec_id: r for r in lattice.near_duplicates(df, block_rows=16).collect()}
    found = sum(got[i].n_links for i in range(len(x)))
    assert all(got[i].n_links <= close[i].sum() - 1 for i in range(len(x)))
    assert found >= 0.9 * (close.sum() - len(x)) > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_lattice_counts_repeated_rows_once_and_equal_vectors_each(spark):
    rng = np.random.default_rng(8)
    v = rng.standard_normal(16)
    near = v + 0.01 * rng.standard_normal(16)
    rows = [(1, v), (1, v), (2, near), (3, 2 * v), (4, 2 * v), (5, rng.standard_normal(16))]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in rows], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in lattice.near_duplicates(df).collect())
    assert got == [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (4, 3, 1, False), (5, 0, 5, True)]


def test_lattice_finds_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(6)
    a, b = rng.standard_normal((2, 600, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, 0.92, len(a))[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([a, cosine * a + np.sqrt(1 - cosine ** 2) * b]))]
    got = lattice.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where(F.col("vec_id") - F.col("component_id") == len(a)).count() >= 0.9 * len(a)


def test_e8_points_are_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 8))
    near, other, _ = lattice.nearest_e8(x)
    roots = [np.array(v) for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    halves = [np.array(v) / 2 for v in itertools.product((-1, 1), repeat=8) if sum(v) % 4 == 0]
    distance = ((x - near / 2) ** 2).sum(1)
    for step in roots + halves:
        assert (distance <= ((x - near / 2 - step) ** 2).sum(1) + 1e-9).all()


def test_byte_model_is_a_probability_and_learns(spark, docs, none):
    codes = spark.createDataFrame([(c << 8 | s, n) for c in (97, 98) for s in range(256)
                                   for n in [5 if s == c else 1 if s == 99 else 0]], "key long, n long")
    sums = ppm.context_probabilities(codes, 1).groupBy(F.shiftrightunsigned("key", 8)).agg(F.sum("p").alias("p")).collect()
    assert all(math.isclose(r.p, 1, abs_tol=1e-9) for r in sums)

    rows = {r.doc_id: r for r in ppm.score(docs, F.col("doc_id") % 7 != 2, block_bytes=4000).collect()}
    words = {r.doc_id: WORD.findall((r.text or "").lower()) + [None] for r in docs.collect() if (r.text or "").isascii()}
    count = Counter(w for r in docs.where("doc_id % 7 <> 2").collect() for w in [*WORD.findall(
        (r.text or "").translate({c: c + 32 for c in range(65, 91)})), None])
    total, kinds = sum(count.values()), len(count)
    for i, own in words.items():
        base = sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0
    held = [r for r in rows.values() if r.held_out and r.n_tokens > 15]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert ppm.score(none, F.lit(True)).count() == 0


def test_quality_classifier_separates_held_out_texts(spark, none):
    rng = random.Random(9)
    good = [prose(rng, 60) for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for _ in range(60)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)] + [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs.where("doc_id % 5 <> 0"))
    got = quality.score(docs, model, ["doc_id", "quality"]).collect()
    held = [r for r in got if r.doc_id % 5 == 0 and r.quality is not None]
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(rows)
    unfit = quality.fit(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert quality.score(docs, unfit, ["doc_id"]).count() == len(rows)


def test_url_rules_and_classifier(spark):
    rules = [urls.UrlRule("org", "/", "allow"), urls.UrlRule("example.org", "/es/", "block")]
    rows = [("http://A.Example.org/es/1?q", "a.example.org", "/es/1", "example.org/es/", "block"),
            ("http://example.org/en", "example.org", "/en", "org/", "allow"), ("http://notorg/x", "notorg", "/x", None, None),
            (None, "", "", None, None), ("no scheme", "", "", None, None), ("http://org", "org", "", None, None)]
    pages = urls.with_rules(spark.createDataFrame(rows, "url string, h string, p string, r string, v string"), rules)
    assert all((r.host, r.path, r.rule, r.rule_verdict) == (r.h, r.p, r.r, r.v) for r in pages.collect())
    labelled = [(f"{w}{i}.net", f"/{p}/{i}", v) for i in range(60) for w, p, v in (("spam", "buy", "block"), ("news", "read", "allow"))]
    train = spark.createDataFrame(labelled, "host string, path string, verdict string")
    test = pages.select("url", "rule", "rule_verdict", F.lit("spam900.net").alias("host"), F.lit("/buy/900").alias("path"))
    assert {r.verdict for r in urls.judge(test, urls.fit(train)).where("rule is null").collect()} == {"block"}
    assert urls.judge(pages, None).where("verdict is null").count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_round_trip_equals_the_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        got = encoding.round_trip(docs, file.read(), ["doc_id", "text"]).collect()
    for r in got:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_joins_are_repaired_wherever_chunks_are_cut(monkeypatch):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = encoding.ChunkEncoder(file.read(), most_entries=300)
    rng = random.Random(8)
    # made-up texts of words, odd spaces, marks, combining characters and scripts without spaces
    pieces = ["the", "Quick", "don't", "x" * 40, " ", " ", "  ", "\n", "\t", "\u3000", "\u00a0", ".", "!?", "é", "e\u0301", "日本語テキスト",
              "Привет", "ΟΔΟΣ", "12", "<|endoftext|>", "<|", "🙂", "\x1c", "\x85"]
    texts = [None, "", " "] + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(1500)]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    cuts = encoding.rolling_cuts
    for mask in (255, 7, 0):  # chunks of 256 bytes, 8 bytes and one character
        monkeypatch.setattr(encoding, "rolling_cuts", lambda data: cuts(data, window=3, mask=mask))
        for begin in range(0, len(texts), 500):
            got = encoder.encode(pa.array(texts[begin:begin + 500], pa.string()))
            assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want[begin:begin + 500]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packed_sequences_hold_every_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, json.load(file), 2, 64, ["doc_id"])
    got = packing.pack(pieces, 64, bucket_rows=40).collect()
    length = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    for i, n in length.items():
        own = sorted((r.piece, r.start, r.length) for r in got if r.doc_id == i)
        assert [s for _, s, _ in own] == [0, *itertools.accumulate(x for _, _, x in own)][:-1] and sum(x for *_, x in own) == n
        assert len(own) == -(-n // 64)
    for _, rows in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        rows = list(rows)
        assert [r.offset for r in rows] == [0, *itertools.accumulate(r.length for r in rows)][:-1]
        assert sum(r.length for r in rows) <= 64
    assert len({r.sequence_id for r in got}) <= 1.05 * sum(length.values()) / 64 + 1


def test_separators_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    files, want = [], set()
    for name, tail in (("a", 0), ("b", 3), ("empty", None)):
        sizes = [] if tail is None else rng.integers(1, 12, 50).tolist()
        ids = [t for n in sizes for t in [5] * (n - 1) + [9]] + [5] * (tail or 0)
        np.array(ids, "<u2").tofile(tmp_path / name)
        path = f"file://{tmp_path}/{name}"
        files.append((path, len(ids)))
        starts = [0, *itertools.accumulate(sizes)]
        want |= {(path, k, starts[k], n, True) for k, n in enumerate(sizes)}
        want |= {(path, len(sizes), starts[-1], tail, False)} if tail else set()
    table = spark.createDataFrame(files, "path string, n_tokens long")
    assert {tuple(r) for r in token_files.scan(table, 9, block_tokens=7).collect()} == want


def test_license_scan(spark, none):
    rng = random.Random(2)
    mit = licenses.TEMPLATES["MIT"][0]
    edited = mit.replace("sublicense, and/or sell", "sell").replace("fitness", "FITNESS")
    rows = [(1, prose(rng, 50) + "\n" + edited + "\n" + prose(rng, 30)), (2, mit + " " + prose(rng, 20) + " " + mit),
            (3, prose(rng, 200)), (4, None), (5, ""), (6, " ".join(mit.split()[:60])), (7, "released under the mit license.")]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "MIT"), (2, "MIT"), (7, "MIT notice")]
    assert next(r.first_word for r in got if r.doc_id == 1) == 50
    assert licenses.scan(none).count() == 0


def test_common_phrases_before_a_license_do_not_hide_it(spark):
    mit = licenses.TEMPLATES["MIT"][0]
    before = "The software is released under these terms: "
    rows = [(1, before + mit), (2, before + mit + " " + before + mit)]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    n = len(mit.split())
    assert sorted((r.doc_id, r.license, r.first_word, r.n_words, r.coverage) for r in got) == \
        [(1, "MIT", 7, n, 1.0), (2, "MIT", 7, n, 1.0), (2, "MIT", 14 + n, n, 1.0)]


def test_license_families_are_told_apart(spark):
    want = [(name, text) for name, several in licenses.TEMPLATES.items() for text in several]
    want += [("MIT notice", "Released under an MIT License."), ("CC-BY-4.0 notice", "This file is licensed under CC BY 4.0.")]
    rows = [(i, "Read this first. " + text) for i, (_, text) in enumerate(want)]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(want)]


def test_signatures_of_a_single_set_are_dropped_though_the_filter_lets_them_pass(spark):
    shared = 5 << 50
    sets = spark.createDataFrame([(1, [shared, 7]), (2, [shared]), (3, [shared + 1])], "set_id long, signatures array<long>")
    assert sorted(map(tuple, shingle_join._members(sets).collect())) == [(shared, 1), (shared, 2)]
