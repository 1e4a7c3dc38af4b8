"""The corpus operators against plain versions, over a stored table and over random texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from campaignkit.llm import decontamination, near_duplicates, packing, sharding
from campaignkit.llm.token_ids import TokenIds
from tests.llm import plain

# Pieces made up for the tests; glued together at random they give odd neighbours and overlaps.
PIECES = {
    "secrets": ["password", "Token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "x9Y", "AKIA", "ABCDEFGH12", "deadbeef01", "0af", "\n",
                "\n\n", "user=bob", "http://a.example/", "é", "😀", "ſecret", "-", "."],
    "personal": ["a", "b.c", "@", ".", "-", "_", "+", "1", "22", "255", "256", "4111 1111 1111 1111", "4111111111111111", "30569309025904", " ",
                 "(", ")", "\n", "é", "😀", "x@y.zz", "10.0.0.1", "+49 30 1234567", "DE89 3704 0044 0532 0130 00", "0"],
    "licenses": ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all rights reserved", " ", " ", ", ", "é", "MIT License",
                 "released under the", "nc", "İ", "K"],
    "quality": ["a", "b", "c", " ", " ", "\n", "\t", "#", "|", "é", "😀", " ", "a b c a b c ", "\r\n", "\x1c", "\x85"],
}


def texts_of(kind: str) -> list[str | None]:
    rng = random.Random(7)
    return [None, "", " ", "x" * 50_000, *("".join(rng.choices(PIECES[kind], k=rng.randint(1, 40))) for _ in range(1500))]


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture(scope="module")
def tables(tmp_path_factory, spark):
    """Writes ``documents`` with given texts to a new folder."""
    def write(texts):
        folder = str(tmp_path_factory.mktemp("tables"))
        rows_of(spark, texts).write.parquet(f"{folder}/documents.parquet")
        return folder
    return write


def stored_texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def compare(spark, folder, query, reference, columns):
    texts = stored_texts(spark, folder)
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in query(spark, folder).collect()}
    assert got.keys() == texts.keys()
    wrong = {k: (texts[k], got[k], reference(t)) for k, t in texts.items() if got[k] != reference(t)}
    assert not wrong, (len(wrong), min(wrong.values(), key=lambda x: len(x[0] or "")))


def test_fingerprints_and_components(spark, sf001):
    texts = stored_texts(spark, sf001)
    rows = near_duplicates.document_near_duplicates(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    prints = {k: plain.simhash(t) for k, t in texts.items()}
    roots = plain.components(list(prints.values()))
    smallest = {}
    for k in sorted(texts):
        smallest.setdefault(roots[prints[k]], k)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {k: (p, smallest[roots[p]]) for k, p in prints.items()}


def test_links_in_a_crowd(spark):
    """Many fingerprints that share most bits, chains among them, are linked as by comparing all pairs."""
    rng = random.Random(3)
    values = {0, 1, 3, 7, (1 << 63) - 1}
    for base in (rng.getrandbits(63) for _ in range(6)):
        values |= {base ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 5))) for _ in range(150)}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for distance in (1, 2):
        links = near_duplicates.link_fingerprints(df, distance)
        roots = {r["node"]: r["root"] for r in near_duplicates.connected_components(links, "a", "b").collect()}
        wanted = plain.components([f"{v:016x}" for v in values], distance)
        assert {v: roots.get(v, v) for v in values} == {int(v, 16): int(r, 16) for v, r in wanted.items()}


def test_benchmark_overlap(spark, sf001):
    benchmark = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    wanted = plain.overlaps(stored_texts(spark, sf001), [(str(i), t) for i, t in benchmark])
    got = {r["doc_id"]: tuple(r)[1:6] for r in decontamination.document_benchmark_overlap(spark, sf001).collect()}
    assert got == wanted
    assert any(x[4] for x in got.values())


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_overlap_of_random_words(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    items = [(f"i{n}", " ".join(rng.choices("abc", k=rng.randint(0, 16)))) for n in range(12)] + [("none", None)]
    texts = {n: " ".join(rng.choices("abcd", k=rng.randint(0, 60)) + [rng.choice(items)[1] or ""]) for n in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    df = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r["doc_id"]: (r["overlap"]["n_words"], r["overlap"]["n_hit"], len(r["overlap"]["items"])) for r in df.collect()}
    assert got == {k: v[:3] for k, v in plain.overlaps(texts, items).items()}


def test_longest_matches_are_those_of_one_item(spark):
    """Two items that overlap in a document match with their own words only; a match may go on beyond a window."""
    words = [f"w{i}" for i in range(60)]
    items = [("a", " ".join(words[:13])), ("b", " ".join(words[6:19])), ("c", " ".join(["x", *words[30:55], "y"])), ("d", "w1 w2"), (None, "w59 z")]
    texts = [" ".join(words), " ".join(words[:13] + ["-", "q"] + words[31:50] + words[33:55]), None, "", " ".join(words[:12]), "w59", "z"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, overlap int")
    df = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r["doc_id"]: [tuple(m) for m in r["overlap"]["matches"]] for r in df.collect()}
    assert got == {0: [("a", 13, 0), ("b", 13, 6), ("c", 25, 30), ("d", 2, 1)], 1: [("a", 13, 0), ("c", 22, 33), ("d", 2, 1)],
                   2: [], 3: [], 4: [("d", 2, 1)], 5: [], 6: []}
    assert decontamination.remove_benchmark_text(docs, spark.createDataFrame([], "item_id string, text string")).count() == len(texts)
    assert decontamination.remove_benchmark_text(docs.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_packing(spark, sf001):
    texts = stored_texts(spark, sf001)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    lengths = {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in texts.items()}
    rows = packing.document_sequences(spark, sf001).collect()
    found, sequences = Counter(), {}
    for r in rows:
        assert r["start"] == 4096 * r["piece"]
        assert r["length"] == min(4096, lengths[r["doc_id"]] - r["start"])
        found[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == lengths
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= math.ceil(sum(lengths.values()) / 4096) + 2


def test_token_ids_equal_the_tokenizers_own(spark, sf001):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    own, tokenizer = TokenIds(definition), Tokenizer.from_str(definition)
    texts = [*stored_texts(spark, sf001).values(), *texts_of("quality"), *texts_of("personal"), "<|endoftext|> a", "don't I'M it's 5's", "ÀÉ ß ŒUVRE"]
    ids, ends = own.of([(t or "").encode() for t in texts])
    for text, found in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert found.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], (text or "")[:200]


def test_shards(spark, sf001):
    texts = stored_texts(spark, sf001)
    rows = sharding.document_shards(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots: dict[int, list[int]] = {s: [] for s in range(sharding.SHARDS)}
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    places: dict[str, set[int]] = {}
    for r in rows:
        places.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    sizes = Counter(t or "" for t in texts.values())
    split = [t for t, s in places.items() if len(s) > 1 and sizes[t] <= min(counts)]
    assert len(split) <= 0.1 * sum(n > 1 for n in sizes.values())
