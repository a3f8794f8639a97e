"""Sampling towards a target corpus against a plain version, on texts made up here."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np

from mdlake.llm.target_sampling import draw_like_target, value_at
from mdlake.llm.word_features import appended


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _buckets(words):
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_checksums_of_joined_texts():
    parts = [b"", b"a", b"word", bytes(range(256)) * 5]
    for x in parts:
        crcs, sizes = np.array([zlib.crc32(y) for y in parts], np.uint32), np.array([len(y) for y in parts])
        assert appended(np.full(len(parts), zlib.crc32(x), np.uint32), crcs, sizes).tolist() == [zlib.crc32(x + y) for y in parts]


def test_draw_equals_a_plain_version(spark):
    rng = np.random.default_rng(4)
    lexicon = ["Deep", "learning", "of", "über", "naïve", "models;", "x1", "漢字", "-", "a" * 90, "the\tcat", "sat.\n"]
    texts = [" ".join(rng.choice(lexicon, rng.integers(0, 60))) for _ in range(400)] + [None, "", "...", "one"]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], "again")] * 3 + [(None, texts[5] * 3, "no id")]
    target = [("deep learning of models",), (None,), ("the cat sat",)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = draw_like_target(docs, spark.createDataFrame(target, "text string"), percent=20).collect()

    found = [(doc_id, _words(text)) for doc_id, text, _ in rows]
    corpus = collections.Counter(b for _, words in found for b in _buckets(words))
    wanted = collections.Counter(b for (text,) in target for b in _buckets(_words(text)))
    s, t = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    want = []
    for doc_id, words in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in _buckets(words))
        head = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, len(_buckets(words)), weight, weight + math.floor(-1000 * math.log(-math.log((head + 0.5) / 2**32))), None, len(words)])
    fit = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[: 20 * len(fit) // 100], 1):
        row[4] = rank
    assert sorted(map(str, map(tuple, got))) == sorted(str(tuple(r[:5])) for r in want)


def test_values_by_counting(spark):
    values = [5, 5, 5, -(10**12), 0, 7, 7, 10**15]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for place in range(1, len(values) + 1):
        value = sorted(values)[place - 1]
        assert value_at(rows, "v", place) == (value, sum(v < value for v in values))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert draw_like_target(none, some).count() == 0
    assert [r["rank"] for r in draw_like_target(some, none, percent=100).collect()] == [1]
