"""Each training-data operation against a brute-force version, on small rows built here.

The rows hold nulls, empty and long texts, repeated rows and extra columns.
All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from paperlens.llm import (
    byte_pairs,
    fingerprints,
    jaccard_groups,
    language_model,
    near_vectors,
    page_text,
    quality,
    repeated_passages,
    source_mixing,
    suffixes,
    web_archives,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, low string, node string, sig string"


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def shingle_set(text):
    words = words_of(text)
    return set(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else {tuple(words)} if words else set()


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(120)
    texts = [None, "", " \n\t", "one", "Two words", " ", prose(4000)]
    for _ in range(12):
        base = prose(rng.randrange(20, 200)).split(" ")
        texts.append(" ".join(base))
        for edits in (0, 1, 3, len(base) // 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(prose(30) + "\n" + passage + "\n" + prose(rng.randrange(5, 60)))
    texts.append("repeat repeat " * 400)
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b"]), len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[8], (None, texts[9], "en", "a", 1, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_jaccard_groups_equal_brute_force(docs, none, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    near = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    want = roots(sets, [(i, j) for i in sets for j in sets if i < j and near(sets[i], sets[j])])
    got = jaccard_groups.jaccard_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), want[i]) for i, s in sets.items()}
    kept = jaccard_groups.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert jaccard_groups.jaccard_groups(none).count() == 0


def test_repeated_passages_equal_brute_force(docs, none, rows, monkeypatch):
    size = 400
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    want = Counter()
    for row, t in zip(rows, data):
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        want[row[0], bytes(b for b, g in zip(t, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))] += 1
    for limit in (1 << 20, 0):  # sorted in shards, then all counted by hash
        monkeypatch.setattr(repeated_passages, "MAX_ANCHOR_BYTES", limit)
        got = repeated_passages.without_repeats(docs, size).collect()
        assert Counter((r.doc_id, bytes(r.kept), r.n_removed, len(r.spans)) for r in got) == want
    assert repeated_passages.strip_repeats(docs).columns == docs.columns
    assert repeated_passages.without_repeats(none).count() == 0


@pytest.mark.parametrize("letters", [1, 6])
def test_pipeline_cuts_passages_of_51_words(spark, letters):
    rng = random.Random(letters)
    # Made-up words; the passage's words have a fixed length, down to one letter.
    prose = lambda n, low, high: " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(rng.randint(low, high))) for _ in range(n))
    passage, short = prose(51, letters, letters), prose(30, 1, 6)
    around = [(prose(20, 3, 9), prose(30, 3, 9)) for _ in range(4)]
    texts = [f"{a} {i}\n{passage if i < 2 else short}\n{i} {b}" for i, (a, b) in enumerate(around)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t), None, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [got[i] for i in (0, 1)] == [f"{a} {i}{i} {b}" for i, (a, b) in enumerate(around[:2])]
    assert [got[i] for i in (2, 3)] == texts[2:]


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_suffix_array_is_sorted(letters):
    for seed in range(60):
        rng = random.Random(seed)
        text = bytes(rng.choice(b"abcdefghijklmnopqrstuvwxyz"[:letters]) for _ in range(rng.randrange(60)))
        s = np.append(np.frombuffer(text, np.uint8) + np.uint8(1), np.uint8(0))
        order = suffixes.suffix_array(s).tolist()
        assert order == sorted(range(len(s)), key=lambda i: bytes(s)[i:])
        shared = suffixes.common_prefixes(s, np.array(order))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([bytes(s)[a:], bytes(s)[b:]]))


def test_byte_pairs_equal_tiktoken_and_round_trip(spark, docs, none, rows):
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_pairs.Encoder(ranks)
    odd = ["a" * 5000, "  two  spaces \n\n x ", "don't 12345 ??!!", "\x1c a\x85b", "<|endoftext|>", "日本語のテキスト 一二三", "é" * 300 + " ", "tab\t end"]
    for text, ids in zip(odd, encoder.encode(odd)):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain.encode_ordinary(text)
        assert encoder.encode([text]) == [ids]
    encoded = byte_pairs.encode_texts(docs, ranks)
    decoded = byte_pairs.decode_tokens(encoded, ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded), r.n_tokens) for r in decoded) == Counter(
        (r[0], (r[1] or "").encode(), len(plain.encode_ordinary(r[1] or ""))) for r in rows
    )
    assert byte_pairs.encode_texts(none, ranks).count() == 0


def test_language_model_scores(docs, none, rows):
    train = Counter(w for r in rows for w in [*words_of(r[1]), None])
    n, v = sum(train.values()), len(train)
    got = language_model.score_texts(docs, docs).collect()
    want = Counter((r[0], len(words_of(r[1])) + 1, round(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in [*words_of(r[1]), None]), 6)) for r in rows)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == n and r.n_known == r.n_tokens and r.score <= 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens)
    blocks = language_model.score_texts(docs, docs, max_broadcast_bytes=2000).collect()
    assert [round(r.score, 6) for r in sorted(blocks, key=key)] == [round(r.score, 6) for r in sorted(got, key=key)]
    assert language_model.score_texts(none, none).count() == 0
    assert all(r.n_known == 0 for r in language_model.score_texts(docs, none).collect())


def test_language_model_counts_many_texts_together(spark):
    docs = spark.createDataFrame([("one two three " * 2000,)] * 30 + [(None,), ("",)], "text string").coalesce(1)
    parts = {r.kind: np.frombuffer(r["counts"], np.uint32).tolist() for r in language_model._counts(docs, 1).collect()}
    assert language_model._counts(docs, 1).count() == 2
    assert sorted(parts[0]) == [32, 60_000, 60_000, 60_000]
    assert sorted(parts[1]) == [2, 30, 30, 59_970, 60_000, 60_000]


@pytest.mark.parametrize("size", [1, 5, 1000])
def test_token_runs_equal_the_tokens_of_all_texts(size):
    texts = [None, "", " ", "a b", "a", None, *["b a c"] * 250, ""]
    tokens, ends = language_model._tokens(texts)
    runs = list(language_model._token_runs(pa.array(texts), size))
    assert np.concatenate([t for t, _ in runs]).tolist() == tokens.tolist()
    before = np.cumsum([0] + [len(t) for t, _ in runs])
    assert np.concatenate([e + n for (_, e), n in zip(runs, before)]).tolist() == ends.tolist()


def test_language_model_is_fetched_in_pieces(spark, docs, monkeypatch):
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens, r.score)
    want = sorted(language_model.score_texts(docs, docs).collect(), key=key)
    monkeypatch.setattr(language_model, "PIECE_BYTES", 500)
    sent = []
    plain = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value) or plain(self, value))
    assert sorted(language_model.score_texts(docs, docs).collect(), key=key) == want
    assert sum(isinstance(x, language_model.Filter) for x in sent) > 1
    assert sum(isinstance(x, tuple) for x in sent) > 1


def test_language_model_leaves_nothing_broadcast(spark, docs, monkeypatch):
    sent = []
    plain = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(plain(self, value)) or sent[-1])
    scores = language_model.score_texts(docs, docs, max_broadcast_bytes=2000)
    assert len(sent) > 2
    for piece in sent:
        with pytest.raises(Exception, match="destroyed"):
            piece.unpersist()
    assert scores.count() == docs.count()


def test_fingerprints(spark, docs, none, rows):
    made = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprints(docs, {"text": "fingerprint"}).collect()}
    assert made[0] == made[1] == made[2] == ""
    pairs = [(rows[i], rows[j]) for i in range(7, 40) for j in range(i, 40)]
    frame = spark.createDataFrame([(made[a[0]], made[b[0]]) for a, b in pairs], "a string, b string")
    for (a, b), r in zip(pairs, frame.select(fingerprints.likeness("a", "b").alias("x")).collect()):
        x, y = shingle_set(a[1]), shingle_set(b[1])
        assert abs(r.x - len(x & y) / len(x | y)) < 0.2
        assert a[1] != b[1] or r.x == 1
    assert fingerprints.with_fingerprints(none, {"text": "fingerprint"}).count() == 0


def test_few_vectors_are_compared_like_many(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=d)]) for i, d in enumerate([8] * 30 + [3])]
    rows += [(100 + i, [x * 2 + 0.001 for x in v]) for i, v in rows]
    packed = spark.createDataFrame([(i, np.array(v).tobytes(), len(v), i) for i, v in rows], "vec_id long, packed binary, dims int, place long")
    assert set(near_vectors._cells(packed, 0.95)) == {3, 8}
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id % 100 for r in got if r.vec_id >= 100 and r.n_links == 1}.items() <= {i: i - 100 for i, _ in rows if i >= 100}.items()
    assert all(r.n_links for r in got)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = [(c + rng.normal(size=32) * rng.uniform(0, 0.5)).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [math.inf] * 32, []]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links int")
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([vectors[i] for i in good])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = np.argwhere(np.triu(units @ units.T >= 0.95, 1))
    edges = [(good[a], good[b]) for a, b in near]
    degree, component = Counter(x for e in edges for x in e), roots(range(len(vectors)), edges)
    got = near_vectors.near_vectors(frame).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {(i, degree[i], component[i], component[i] == i) for i in range(len(vectors))}
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


def test_source_mixing_meets_weights(spark, none):
    rows = [(i, "word " * 10, "en" if i % 10 else "de", f"s{i % 3}", 1, None, None, None) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    levels = {"lang": docs.lang, "source": docs.source}
    mix = source_mixing.mix_sources(docs, levels, {"lang": {"en": 0.5, "de": 0.5}}, epochs=3).collect()
    tokens = Counter()
    for r in mix:
        tokens[r.lang] += r.tokens * r.copies
    # 600 German documents fill three epochs at most; the shortage goes to the other language.
    assert tokens["de"] == 18000 and abs(tokens["en"] - 42000) <= 60
    assert len({r.doc_id for r in mix}) == len(mix)
    assert source_mixing.mix_sources(none, {"lang": none.lang}).count() == 0


def test_source_mixing_gives_unnamed_groups_their_share(spark):
    langs = ["en"] * 5 + ["de"] * 3 + [None, "it"]
    docs = spark.createDataFrame([(i, "word " * 10, langs[i % 10], "a", 1, None, None, None) for i in range(3000)], DOCS)
    mix = source_mixing.mix_sources(docs, {"lang": docs.lang}, {"lang": {"en": 0.5, "de": 0.5, "fr": 1.0}}).collect()
    tokens = Counter()
    for r in mix:
        tokens[r.lang] += r.tokens * r.copies
    by_tokens = {g: n**0.7 for g, n in Counter(langs).items()}
    share = by_tokens[None] / sum(by_tokens.values())
    want = {None: share, "it": share, "en": 0.5 - share, "de": 0.5 - share}
    assert tokens.keys() == want.keys() and all(abs(tokens[g] - 30000 * w) <= 20 for g, w in want.items())


def test_pipeline_mix_meets_weights_and_keeps_all_documents(spark):
    langs = ["en"] * 12 + ["de"] * 3 + ["fr"] * 3 + ["es"] * 2
    docs = spark.createDataFrame([(i, "word " * (10 if i % 3 else 300), langs[i % 20], f"s{i % 7 // 3}", 1, None, None, None) for i in range(6000)], DOCS)
    mix = corpus_pipeline.mix_to_weights(spark, docs, "")
    got = mix.collect()
    tokens = Counter()
    for r in got:
        tokens[r.lang] += len(r.text.split())
    assert mix.columns == docs.columns
    assert all(abs(tokens[g] / tokens.total() - w) < 0.01 for g, w in corpus_pipeline.LANGUAGE_WEIGHTS.items())
    copies = Counter(r.doc_id for r in got)
    assert len(copies) == 6000 and max(copies.values()) <= 4


def test_quality_on_held_out_rows(spark, none):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "the", "of", "and", "light"]) + rng.choice(["", "", ",", "."]) for _ in range(60))
    rows = [(i, good().upper().replace(" ", "!! ") if i % 3 == 0 else good(), "en", "a", 1, None, None, None) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None, None, None)], DOCS)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) quality").filter("doc_id % 2 = 0")
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, labels).collect()}
    assert len(scores) == 901 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(1, 900, 2))
    assert quality.with_quality(none, labels).count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_page_text(spark):
    trees = page_text.trained_trees()
    rng = np.random.default_rng(1234)
    right = 0
    for _ in range(100):
        source = page_text.training_page(rng)
        page = page_text.Page(source)
        lines = page.text([True] * len(page.tags)).split("\n")
        want = "\n".join(x for x in lines if page_text._MARK in x).replace(page_text._MARK, "")
        right += page_text.main_texts([source.replace(page_text._MARK, "")], trees) == [want]
    assert right >= 95
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two\n three<p>Four &#233;</article><script>x<p>y</script><footer>end</footer>"
    frame = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.with_main_text(frame).collect()}
    assert got == {1: "A & B\nOne two three\nFour é", 2: "", 3: ""}


def test_archive_conversion(spark, scratch_dir):
    bodies = [b"HTTP/1.1 200 OK\r\n\r\n" + p for p in (b"same", b"", b"a\r\n\r\nWARC/1.1\r\nhttp://x 1 2 3 4\n\xff\x00", b"same")]
    for version, extra in ((1, ""), (2, " 200 - - 0 f")):
        block = f"{version} 0 made-up\nfields\n".encode()
        arc = f"filedesc://a 0.0.0.0 20000101000000 text/plain {len(block)}\n".encode() + block + b"\n"
        for i, body in enumerate(bodies):
            arc += f"http://example.org/a b/{i} 192.0.2.1 2001010100000{i} text/html{extra} {len(body)}\n".encode() + body + b"\n"
        frame = spark.createDataFrame([("a.arc", bytearray(arc)), ("empty.arc", None)], "path string, content binary")
        got = {r.uri[-1]: r for r in web_archives.convert(frame, f"{scratch_dir}/{version}").collect()}
        assert {k: r.record_type for k, r in got.items()} == {"0": "revisit", "1": "response", "2": "response", "3": "response"}
        assert bytes(got["2"].payload) == bodies[2].split(b"\r\n\r\n", 1)[1] and got["0"].refers_to == got["3"].record_id
        assert got["3"].payload_digest == web_archives.digest(b"same") and got["3"].captured == "2001-01-01T00:00:03Z"
        assert hashlib.sha1(b"same").digest() and got["0"].uri.endswith("a b/0")


@pytest.mark.parametrize("size", [2, 4, 12])
def test_fingerprints_of_short_texts_compare_without_bias(size):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(300):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        b = np.concatenate([a[: size // 2], rng.integers(0, 1 << 63, size - size // 2, dtype=np.uint64) * np.uint64(2)])
        x, y = (np.frombuffer(fingerprints.fingerprint(np.sort(v)).encode(), np.uint8) for v in (a, b))
        shared = size // 2
        errors.append(((x == y).mean() - 1 / 16) / (1 - 1 / 16) - shared / (2 * size - shared))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
