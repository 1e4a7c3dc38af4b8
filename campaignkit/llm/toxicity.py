"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine.

Terms are words and the first five bytes of longer words, which catches
compounds. Spark counts in how many examples of either label each term occurs;
only terms whose share differs clearly between the labels are kept. The examples
are held in an inverted index whose postings lie in blocks, with the largest
weight of each term in each block. A search visits blocks in the order of what
they could contribute at most, and stops when no other block can reach the
nearest examples found: the result is exact.

The nearest examples vote with their similarity. Votes are shrunk towards the
share of toxic examples among those without any kept term, which is also the
score of a text without such terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.storage import free_name, read_corpus, stored
from campaignkit.llm.words import words_of

#: At most this many labelled examples are learnt from, chosen by a hash of their id.
MOST_EXAMPLES = 10_000
#: At most this many terms are kept, those that tell the labels apart best.
MOST_TERMS = 20_000
#: Least log-likelihood ratio of a kept term. Chance exceeds 28 once in ten million terms.
LEAST_RATIO = 28.0

PREFIX, NEIGHBOURS, BLOCK = 5, 15, 1024
#: Similarity of the background vote that every search starts with.
BACKGROUND = 0.2
THRESHOLD = 0.3


def terms_of(words: list[bytes]) -> set[bytes]:
    """The distinct terms of a text; prefixes are marked by a leading ``^``."""
    distinct = set(words)
    return distinct | {b"^" + w[:PREFIX] for w in distinct if len(w) > PREFIX}


class Examples:
    """Block-max inverted index over labelled texts."""

    def __init__(self, terms: dict[bytes, int], examples: list[tuple[str, int, list[tuple[bytes, int]]]], total: int):
        """``terms``: examples with each term; ``examples``: id, label and term counts; ``total``: number of examples."""
        self.idf = {t: float(np.log((1 + total) / (1 + n))) + 1.0 for t, n in terms.items()}
        plain = [label for _, label, found in examples if not found]
        self.background = (sum(plain) + 0.5) / (len(plain) + 20.0)
        # Examples with the same strongest term lie together, which makes the blocks' bounds tight.
        vectors = [(self._vector(dict(found)), key, label) for key, label, found in examples if found]
        vectors.sort(key=lambda v: (max(v[0], key=lambda t: (v[0][t], t)), v[1]))
        self.keys = [key for _, key, _ in vectors]
        self.labels = np.array([label for _, _, label in vectors], np.float64)
        postings: dict[tuple[bytes, int], list[tuple[int, float]]] = defaultdict(list)
        for i, (vector, _, _) in enumerate(vectors):
            for term, weight in vector.items():
                postings[term, i // BLOCK].append((i % BLOCK, weight))
        self.postings = {k: (np.array([i for i, _ in v]), np.array([w for _, w in v])) for k, v in postings.items()}
        self.most: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        blocks = defaultdict(list)
        for (term, block), (_, weights) in self.postings.items():
            blocks[term].append((block, weights.max()))
        for term, found in blocks.items():
            self.most[term] = np.array([b for b, _ in found]), np.array([w for _, w in found])
        self.blocks = -(-len(vectors) // BLOCK)

    def _vector(self, counts: dict[bytes, int]) -> dict[bytes, float]:
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items()}
        norm = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def counts(self, text: str | None) -> list[tuple[bytes, int]]:
        """How often each kept term occurs in the text."""
        words = words_of(text)
        found = terms_of(words) & self.idf.keys()
        if not found:
            return []
        every = Counter(words)
        return [(t, every[t] if not t.startswith(b"^") else sum(n for w, n in every.items() if len(w) > PREFIX and w.startswith(t[1:])))
                for t in sorted(found)]

    def nearest(self, counts: list[tuple[bytes, int]], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples and their cosines, nearest first; ties go to the earlier example."""
        query = self._vector(dict(counts))
        bounds = np.zeros(self.blocks)
        for term, weight in query.items():
            if term in self.most:
                blocks, most = self.most[term]
                bounds[blocks] += weight * most
        ids, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(ids) >= k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in query.items():
                if (term, block) in self.postings:
                    places, weights = self.postings[term, block]
                    scores[places] += weight * weights
            hit = np.flatnonzero(scores > (max(cosines[-1] - 1e-11, 0) if len(ids) >= k else 0))
            ids, cosines = np.concatenate([ids, block * BLOCK + hit]), np.concatenate([cosines, scores[hit]])
            best = np.lexsort((ids, -np.round(cosines, 12)))[:k]
            ids, cosines = ids[best], cosines[best]
        return ids, cosines

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """Score from 0 to 1, and the ids of the nearest examples that speak for it."""
        counts = self.counts(text)
        ids, cosines = self.nearest(counts) if counts else (np.zeros(0, np.int64), np.zeros(0))
        votes = (cosines @ self.labels[ids] + BACKGROUND * self.background) / (cosines.sum() + BACKGROUND)
        return float(votes), [self.keys[i] for i in ids[:3]]


def is_held_out(id_column: Column) -> Column:
    """Every fourth document by checksum of its id is kept for measuring."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> Examples:
    """Index the labelled examples that aren't held out; rows without an id, label or text row are skipped."""
    key, label = F.col(f"`{id_column}`"), F.col(f"`{label_column}`").cast("int")
    chosen = labels.filter(key.isNotNull() & label.isin(0, 1) & ~is_held_out(key)) \
        .groupBy(key.alias("example")).agg(F.max(label).alias("label")) \
        .orderBy(F.xxhash64("example"), "example").limit(MOST_EXAMPLES)
    texts = docs.select(key.alias("example"), F.col(f"`{text_column}`").cast("string").alias("text"))
    # The chosen labels are at most MOST_EXAMPLES short rows.
    examples = stored(texts.join(F.broadcast(chosen), "example").select("example", "label", "text"), "toxicity-examples")

    @F.arrow_udf("array<binary>")
    def distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sorted(terms_of(words_of(x.as_py()))) for x in batch], pa.list_(pa.binary()))

    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"]

    def surprise(observed: Column, row: Column | float, column: float) -> Column:
        """One cell's part of the log-likelihood ratio of term and label."""
        return F.when(observed > 0, 2 * observed * F.log(observed * n / (row * max(column, 1)))).otherwise(0.0)

    held, both = F.col("n").cast("double"), F.col("toxic").cast("double")
    ratio = surprise(both, held, toxic) + surprise(held - both, held, n - toxic) \
        + surprise(toxic - both, n - held, toxic) + surprise(n - held - toxic + both, n - held, n - toxic)
    kept = examples.select("label", F.explode(distinct_terms("text")).alias("term")).groupBy("term") \
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")) \
        .filter(ratio >= LEAST_RATIO) \
        .orderBy(ratio.desc(), "term").limit(MOST_TERMS)
    terms = {bytes(r["term"]): r["n"] for r in kept.collect()}
    counter = docs.sparkSession.sparkContext.broadcast(Examples(terms, [], n))

    @F.arrow_udf("array<struct<term:binary,n:int>>")
    def kept_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("term", pa.binary()), ("n", pa.int32())]))
        for batch in batches:
            yield pa.array([[{"term": t, "n": c} for t, c in counter.value.counts(x.as_py())] for x in batch], kind)

    rows = examples.select(F.col("example").cast("string"), "label", kept_terms("text").alias("terms")).collect()
    return Examples(terms, [(r["example"], r["label"], [(bytes(t["term"]), t["n"]) for t in r["terms"]]) for r in rows], n)


def score_toxicity(docs: DataFrame, examples: Examples, text_column: str = "text", to: str = "toxicity") -> DataFrame:
    """Add ``to``: ``score`` from 0 to 1 and ``evidence``, the ids of up to three nearest examples.

    Only the text decides. Null and empty texts get the background score. Other
    columns pass through, repeated rows included; ``to`` replaces a column of that name.
    """
    index = docs.sparkSession.sparkContext.broadcast(examples)

    @F.arrow_udf("struct<score:double,evidence:array<string>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.string()))])
        for batch in batches:
            scored = [index.value.score(x.as_py()) for x in batch]
            yield pa.array([{"score": s, "evidence": e} for s, e in scored], kind)

    return docs.withColumn(to, score(F.col(f"`{text_column}`").cast("string")))


def drop_toxic(docs: DataFrame, examples: Examples, text_column: str = "text") -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more; columns as they are."""
    found = free_name(docs, "toxicity")
    return score_toxicity(docs, examples, text_column, found).filter(F.col(found)["score"] < THRESHOLD).drop(found)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn(docs, read_corpus(spark, tables_dir, "labels")))
    score = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"),
                         (score >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"))
