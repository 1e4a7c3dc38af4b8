"""Token files: exact round trips, random access, and the tokenizer's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campaignkit.llm import token_files
from campaignkit.llm.token_ids import TokenIds, default_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    # Pieces made up for the test: letter case, marks, contractions, special tokens, odd spaces.
    pieces = ["a", "B", "é", "É", "'s", "don't", "'", ",", ".", "...", "!", " ", "  ", "\n", "\t", " ", " ", "é", "́", "1", "23", "<|endoftext|>",
              "<|", "ENDOFTEXT", "|>", "İ", "ß", "ẞ", "ſ", "😀", "中文", "\x1c", "\x85", "\x00", "word", "Σ", "ς", "-", "_", "‍", "\r", "\x0b"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        own, tokenizer = TokenIds(file.read()), Tokenizer.from_file(path)
    assert own.by_word == name.startswith("word")
    rng = random.Random(3)
    for _ in range(60):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(50)]
        ids, ends = own.of([t.encode() for t in texts])
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [ids_of(tokenizer, t) for t in texts]


def test_stored_documents(spark, sf001, tokenizer):
    import zlib
    rows = {r["doc_id"]: r for r in token_files.document_token_files(spark, sf001).collect()}
    start = 0
    for doc, text in sorted(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())):
        ids = ids_of(tokenizer, text)
        assert tuple(rows.pop(doc)) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not rows


def test_sequences_are_views_of_the_file(spark, scratch, tokenizer, monkeypatch):
    texts = [None, "", *(f"word{i} and more, " * (i % 40) for i in range(300))]
    docs = spark.createDataFrame([(t, f"k{i:03}", i) for i, t in enumerate(texts)], "text string, doc_id string, ids int").repartition(5)
    files = token_files.write_token_files(docs, scratch, default_tokenizer(), length=8)
    stream, shards = [], files.orderBy("shard").collect()
    for shard in shards:
        file = token_files.TokenFile(shard["path"])
        held = file.sequences.num_record_batches
        rows = sum(file.sequences.get_batch(i).num_rows for i in range(held))
        assert shard["first"] == len(stream) and rows == -(-shard["n_tokens"] // 8)
        own = [file.sequence(i) for i in range(rows)]
        assert all(len(ids) == 8 and not ids.flags.owndata for ids, _ in own)
        stream += [int(i) for ids, mask in own for i, used in zip(ids, mask.to_pylist(), strict=True) if used]
    assert stream == [i for t in texts for i in ids_of(tokenizer, t)]
    monkeypatch.setattr(token_files, "READ_BYTES", 64)
    back = {r["doc_id"]: r["ids"] for r in token_files.read_token_files(files, "string").collect()}
    assert back == {f"k{i:03}": np.array(ids_of(tokenizer, t), "<u4").tobytes() for i, t in enumerate(texts)}


def test_repeated_null_and_no_ids(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(2, "b"), (None, "n"), (2, "a"), (2, "b")], "doc_id bigint, text string").coalesce(1)
    files = token_files.write_token_files(docs, scratch, default_tokenizer())
    rows = token_files.read_token_files(files).orderBy("start").collect()
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == [(k, ids_of(tokenizer, t)) for k, t in ((None, "n"), (2, "b"), (2, "a"), (2, "b"))]
    nothing = token_files.write_token_files(docs.filter(F.lit(False)), scratch, default_tokenizer())
    assert nothing.count() == 0 and token_files.read_token_files(nothing).count() == 0
