"""Drawing towards a target collection, against a plain count of every word run."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from campaignkit.llm import target_resampling as resampling
from tests.llm.plain import lower_words


def features(text):
    words = lower_words(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = float(s.total()), float(t.total())
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (all_s + 10000) / ((s[b] + 1.0) * (all_t + 10000)))) for b in range(10000)]
    rows = {}
    for doc, text in docs:
        found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((d for d, text in docs if len(lower_words(text)) >= 20), key=lambda d: (-rows[d][2], d))
    for rank, doc in enumerate(able[:5 * len(able) // 100], 1):
        rows[doc][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def drawn(df):
    return {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in df.collect()}


def test_stored_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert drawn(resampling.document_draw(spark, sf001)) == plain_draw(docs, target)


def test_odd_texts(spark, monkeypatch):
    # Made up for the test: empty and null texts, words beyond ASCII, a very long word, borders between texts.
    texts = [None, "", " ", "A-b", "b", "É é \x00 x", "w" * 70_000, "w" * 70_000 + " v", "a b c " * 30, "a b c " * 30, "😀 \x7f ~ 9", *(f"n{i} a b" * 20 for i in range(60))]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, rank int, id string")
    target = spark.createDataFrame([("c", "a b"), ("d", None)], "item_id string, text string")
    assert drawn(resampling.score_documents(frame, target)) == plain_draw(docs, ["a b", None])


def test_remembered_words_can_be_dropped(monkeypatch):
    monkeypatch.setattr(resampling, "REMEMBERED", 3)
    buckets, texts = resampling.FeatureBuckets(10000), ["a b c d", "", "e f a b"]
    for _ in range(3):
        words, owner, found = buckets.of([t.encode() for t in texts])
        assert words.tolist() == [4, 0, 4]
        assert sorted(zip(owner.tolist(), found.tolist(), strict=True)) == sorted((i, b) for i, t in enumerate(texts) for b in features(t))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.score_documents(none, none).count() == 0
    one = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id bigint, text string")
    assert [r["n_features"] for r in resampling.score_documents(one, none).collect()] == [3, 3]


def test_draws_what_resembles_the_target(spark):
    # Two invented vocabularies; the target uses the second.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{'xy'[i % 2]}{n}" for n in rng.integers(0, 50, 40)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    target = spark.createDataFrame([(t,) for t in texts[1:100:2]], "text string")
    chosen = [r["doc_id"] for r in resampling.score_documents(docs, target).filter("rank IS NOT NULL").collect()]
    assert len(chosen) == 20 and np.mean([d % 2 for d in chosen]) == pytest.approx(1)
