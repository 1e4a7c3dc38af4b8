"""Nearest labelled examples against comparing all of them, and accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from campaignkit.llm import toxicity


@pytest.mark.parametrize("block", [2, 16, 1024])
def test_nearest_equals_comparing_all(monkeypatch, block):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    rng = random.Random(1)
    terms = {f"t{i}".encode(): rng.randint(1, 90) for i in range(30)}

    def vector():
        return [(t, rng.randint(1, 4)) for t in sorted(rng.sample(sorted(terms), rng.randint(1, 8)))]

    index = toxicity.Examples(terms, [(f"{i:03}", rng.randint(0, 1), vector()) for i in range(150)], 150)
    dense = np.zeros((150, 30))
    columns = {t: i for i, t in enumerate(sorted(terms))}
    for (term, at), (places, weights) in index.postings.items():
        dense[at * block + places, columns[term]] = weights
    for _ in range(60):
        counts = vector()
        query = np.zeros(30)
        for term, weight in index._vector(dict(counts)).items():
            query[columns[term]] = weight
        cosines = np.round(dense @ query, 12)
        wanted = [i for i in np.lexsort((np.arange(150), -cosines))[:15] if cosines[i] > 0]
        assert index.nearest(counts)[0].tolist() == wanted


def test_held_out_documents(spark, data_root):
    """Toxic documents that weren't learnt from score higher than others."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").filter("toxic IS NOT NULL").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == label] for label in (1, 0))
    better = np.mean([(t > c) + 0.5 * (t == c) for t in toxic for c in clean])
    assert better > 0.9
    assert np.mean([c >= toxicity.THRESHOLD for c in clean]) < 0.03


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 5), (1, "a b", None)], "doc_id bigint, text string, toxicity int")
    examples = toxicity.learn(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(r["toxicity"]["score"] == pytest.approx(examples.background) for r in toxicity.score_toxicity(docs, examples).collect())
    assert toxicity.drop_toxic(docs, examples).count() == 3
