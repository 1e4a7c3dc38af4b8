"""Drawing documents that resemble a target text collection, by hashed word features.

Features are runs of one to three consecutive words, hashed into buckets. A
bucket's gain says how much more often the target uses it than the documents
do. A document's weight is the sum of its gains, and with random noise added
the highest scores are a random draw in proportion to the importance weights.

Features are counted for a whole batch of texts at once: the texts are joined
with a separator byte that no text holds, one regular expression finds all
words and separators, and a binary search over the separators tells which
document a place belongs to, so that runs over a border can be left out.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.storage import read_corpus, stored
from campaignkit.llm.words import WordNumbers, text_blocks
from campaignkit.operators.keys import assign_sequential_ids

#: Longest run of words that is one feature.
RUN = 3
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Drawn documents, in percent of those with enough words.
PERCENT = 5
SEED = 42
#: Words whose checksums a Python worker remembers, about 150 bytes each; beyond that it starts anew.
REMEMBERED = 1_000_000

# 0xFF occurs in no UTF-8 text. It matches like a word, so one pass finds words and borders.
_SEPARATOR = b"\xff"
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


class FeatureBuckets:
    """Buckets of all word runs in a batch of texts.

    A run's CRC-32 follows from those of its parts: that of the first words,
    moved on by the length of the last one, combined with the last one's own.
    Moving on by a given length is linear in the bits, so a table per length
    does it for all places at once.
    """

    def __init__(self, buckets: int):
        self.buckets = buckets
        self._forget()

    def _forget(self) -> None:
        self.numbers = WordNumbers()
        self.numbers[_SEPARATOR]
        self.numbers.fresh.clear()
        self.alone = self.after = np.zeros(1, np.uint32)  # checksums of the word, and of a space and the word
        self.shift = np.zeros(1, np.int64)  # which table moves a checksum on by the word and its space
        self.tables = np.zeros((0, 4, 256), np.uint32)
        self.table_of: dict[int, int] = {}

    def _table(self, length: int) -> int:
        """Number of the table for ``length`` further bytes."""
        if length not in self.table_of:
            self.table_of[length] = len(self.tables)
            gap = bytes(length)
            bits = np.array([zlib.crc32(gap, 1 << b) ^ zlib.crc32(gap) for b in range(32)], np.uint32).reshape(4, 8, 1)
            chosen = np.arange(256, dtype=np.uint32) >> np.arange(8, dtype=np.uint32)[:, None] & 1
            self.tables = np.concatenate([self.tables, np.bitwise_xor.reduce(bits * chosen, axis=1)[None]])
        return self.table_of[length]

    def _learn(self) -> None:
        fresh = self.numbers.fresh
        self.alone = np.concatenate([self.alone, np.array([zlib.crc32(w) for w in fresh], np.uint32)])
        self.after = np.concatenate([self.after, np.array([zlib.crc32(b" " + w) for w in fresh], np.uint32)])
        self.shift = np.concatenate([self.shift, np.array([self._table(len(w) + 1) for w in fresh], np.int64)])
        fresh.clear()

    def _followed(self, checksums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Checksums of runs that go on with a space and one of ``words``."""
        flat, base = self.tables.ravel(), self.shift[words] * 1024
        moved = self.after[words]
        for byte in range(4):
            moved = moved ^ flat[base + (256 * byte + (checksums >> np.uint32(8 * byte) & np.uint32(255)).astype(np.int64))]
        return moved

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, and the text and bucket of every feature."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        found = _WORDS(b" \xff ".join([*texts, b""]).lower())
        words = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        if self.numbers.fresh:
            self._learn()
        ends = np.flatnonzero(words == 0)
        owner = np.searchsorted(ends, np.arange(len(words)))
        checksums, owners, buckets = self.alone[words], [], []
        for run in range(1, RUN + 1):
            if run > 1:
                checksums = self._followed(checksums[:-1], words[run - 1:])
            last = len(words) - run + 1
            whole = (owner[:last] == owner[run - 1:]) & (words[run - 1:] != 0)
            owners.append(owner[:last][whole])
            buckets.append((checksums[whole] % self.buckets).astype(np.int64))
            if last <= 1:
                break
        return np.diff(ends, prepend=-1) - 1, np.concatenate(owners), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only these sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(x.as_py() for x in batch.column(0)):
                total += np.bincount(features.of(block)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    found = texts.select(F.col(f"`{text_column}`").cast("string").alias("text")).mapInArrow(count, "bucket bigint, features bigint")
    sums = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        sums[row["bucket"]] = row["features"]
    return sums


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log ratio of its shares in target and documents, rounded down."""
    all_documents, all_target, buckets = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (all_documents + buckets) / ((float(s) + 1) * (all_target + buckets))))
                     for s, t in zip(documents, target, strict=True)], np.int64)


def _weigher(gains):
    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gain = gains.value
        features = FeatureBuckets(len(gain))
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for block in text_blocks(x.as_py() for x in batch):
                words, owner, bucket = features.of(block)
                # Sums of whole numbers below 2^53 are exact as doubles.
                parts.append(np.stack([words, np.bincount(owner, minlength=len(block)),
                                       np.bincount(owner, gain[bucket], len(block)).astype(np.int64)]))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], ["n_words", "n_features", "weight"])

    return weigh


def score_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text",
                    percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: id, n_words, n_features, weight, score and rank; a rank marks the drawn ones.

    Of the documents with ``least_words`` words, ``percent`` in 100 are drawn,
    rounded down: those with the highest scores, ties to the smaller id. The
    noise depends on ``seed`` and the id alone (a null id counts as empty text),
    so a draw can be repeated. Null and empty texts have no features and weigh 0;
    texts of any length count whole. Repeated rows are scored and drawn one by
    one. Without documents the result is empty, without target text all gains
    follow from the documents alone. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, target_text_column, buckets))
    weigh = _weigher(docs.sparkSession.sparkContext.broadcast(gains))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    luck = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    weighed = docs.select(F.col(f"`{id_column}`").alias("id"), weigh(F.col(f"`{text_column}`").cast("string")).alias("w")).select("id", "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(luck))).cast("long")), "resampling-scores")
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = assign_sequential_ids(able.withColumn("down", -F.col("score")), ["down", "id"], F.lit(0), "rank").drop("down")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).withColumnRenamed("id", id_column)


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the benchmark's wording; all documents with their scores."""
    scored = score_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
