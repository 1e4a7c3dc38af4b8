"""Removing documents that contain benchmark passages, by suffix arrays of the training text.

Every batch of documents is one shard. Its words become numbers, and all its
places are sorted by the words that follow: a suffix array. Every suffix of
every benchmark item is then looked up by binary search, which yields all
places that match a window, and how far each match goes on.

A window is 13 consecutive item words; a shorter item is one window. Texts are
compared as lower-case words of letters and digits (only A-Z are lower-cased;
characters beyond ASCII count as letters).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.storage import free_name, read_corpus
from campaignkit.llm.words import WordNumbers, words_of

WINDOW = 13
#: A document is contaminated when this share of its words, or more, lies in matches: 1 in 20.
ONE_IN = 20
#: Benchmark text sent to the executors at once; a larger benchmark is matched in several blocks.
BLOCK_BYTES = 32 << 20
#: Text of one shard; a longer document is a shard of its own.
SHARD_BYTES = 4 << 20

MATCHES = ("struct<n_words:bigint,n_hit:bigint,longest:bigint,matches:array<struct<item:string,length:bigint,start:bigint>>,"
           "spans:array<struct<start:bigint,end:bigint>>>")
ARROW_MATCHES = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()),
    ("matches", pa.list_(pa.struct([("item", pa.string()), ("length", pa.int64()), ("start", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

#: Stands after every document and item, so that no match runs over a border.
_BORDER = b""


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved forward; borders follow the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


class SuffixArray:
    """All places of a shard in the order of the words that follow, next to the benchmark's places.

    Runs of 1, 2, 4 and more words are ranked by doubling, until they tell all
    places of the shard apart or are as long as the longest item. A benchmark
    run has the rank of the equal run in the shard, or -1 if there is none, so
    comparing ranks measures a match in a few steps.
    """

    def __init__(self, shard: np.ndarray, benchmark: np.ndarray, longest: int):
        self.ranks = [(shard, benchmark)]
        width = 1
        while width < longest:
            shard, benchmark = self.ranks[-1]
            runs, ranks = np.unique(shard << 32 | _ahead(shard, width), return_inverse=True)
            following = _ahead(benchmark, width)
            wanted = np.where((benchmark >= 0) & (following >= 0), benchmark << 32 | following, -1)
            at = np.minimum(np.searchsorted(runs, wanted), len(runs) - 1)
            self.ranks.append((ranks, np.where(runs[at] == wanted, at, -1)))
            width *= 2
            if len(runs) == len(shard):
                break
        self.order = np.argsort(self.ranks[-1][0], kind="stable")

    def common(self, suffixes: np.ndarray, places: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words benchmark suffixes and shard places have in common, up to ``most``."""
        length = np.zeros(len(suffixes), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            shard, benchmark = self.ranks[level]
            while True:
                a, b = np.minimum(suffixes + length, len(benchmark) - 1), np.minimum(places + length, len(shard) - 1)
                equal = (benchmark[a] == shard[b]) & (length < most)
                length += equal << level
                if level < len(self.ranks) - 1 or not equal.any():
                    break
        return np.minimum(length, most)

    def search(self, suffixes: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where places that begin with the first ``widths`` words of each suffix start and end in the order."""
        shard, benchmark = self.ranks[0]
        ends = []
        for after in (False, True):
            low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(self.order))
            while (low < high).any():
                middle = (low + high) // 2
                places = self.order[np.minimum(middle, len(self.order) - 1)]
                length = self.common(suffixes, places, widths)
                next_word = shard[np.minimum(places + length, len(shard) - 1)]
                smaller = np.where(length == widths, after, next_word < benchmark[np.minimum(suffixes + length, len(benchmark) - 1)])
                open_ = low < high
                low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
            ends.append(low)
        return ends[0], ends[1]


class Benchmark:
    """A block of benchmark items as numbered words."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers = WordNumbers()
        self.numbers[_BORDER]
        texts = [words_of(text) for _, text in items]
        self.words = np.array([self.numbers[w] for t in texts for w in (*t, _BORDER)] or [0], np.int64)
        self.items = [item for item, _ in items]
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        # Every suffix that holds a window; shorter ones can't count.
        held = np.where(lengths > 0, np.maximum(lengths - WINDOW + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), held)
        self.suffixes = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + np.repeat(ends - lengths, held)
        self.widths, self.left = np.minimum(lengths, WINDOW)[self.item], ends[self.item] - self.suffixes
        self.longest = int(max(lengths, default=0))

    def find(self, docs: list[list[bytes]]) -> list[tuple[np.ndarray, list[dict]]]:
        """For each document of a shard, which of its words are hit, and the longest match with each item."""
        numbers = WordNumbers()
        numbers.update(self.numbers)
        size = sum(map(len, docs)) + len(docs)
        words = chain.from_iterable(chain(d, (_BORDER,)) for d in docs)
        shard = np.fromiter(map(numbers.__getitem__, words), np.int64, size)
        ends = np.cumsum([len(d) + 1 for d in docs])
        array = SuffixArray(shard, self.words, self.longest)
        first, last = array.search(self.suffixes, self.widths)
        found = last - first
        which = np.repeat(np.arange(len(found)), found)
        places = array.order[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + first[which]]
        depth = np.zeros(size + 1, np.int64)
        np.add.at(depth, places, 1)
        np.add.at(depth, places + self.widths[which], -1)
        inside = np.cumsum(depth)[:size] > 0
        length, doc, item = array.common(self.suffixes[which], places, self.left[which]), np.searchsorted(ends, places, side="right"), self.item[which]
        matches: list[list[dict]] = [[] for _ in docs]
        best = np.lexsort((places, -length, item, doc))
        best = best[np.diff(doc[best] * len(self.items) + item[best], prepend=-1) != 0]
        for d, i, n, p in zip(doc[best], item[best], length[best], places[best], strict=True):
            matches[d].append({"item": self.items[i], "length": int(n), "start": int(p - ends[d] + len(docs[d]) + 1)})
        return [(inside[e - len(d) - 1:e - 1], m) for d, e, m in zip(docs, ends, matches, strict=True)]


def _shards(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        if shard and size + len(text or "") > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard.append(words_of(text))
        size += len(text or "")
    if shard:
        yield shard


def _matcher(benchmark):
    """A column function over one shared benchmark block."""

    @F.arrow_udf(MATCHES)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = benchmark.value
        for batch in batches:
            rows = []
            for docs in _shards(x.as_py() for x in batch):
                for words, (hit, matches) in zip(docs, index.find(docs), strict=True):
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    rows.append({"n_words": len(words), "n_hit": int(hit.sum()), "matches": matches, "spans": spans,
                                 "longest": max((m["length"] for m in matches), default=0)})
            yield pa.array(rows, ARROW_MATCHES)

    return match


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items in blocks of bounded size, streamed one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(f"`{item_column}`").cast("string"), F.col(f"`{text_column}`").cast("string"))
    for item, text in rows.toLocalIterator():
        if block and size + len(text or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item if item is not None else "", text))
        size += len(text or "")
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", to: str = "overlap",
                        item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Add ``to``: benchmark passages in each text.

    A struct of ``n_words``, ``n_hit`` (words inside any window that matches),
    ``longest`` (words of the longest match), ``matches`` (per item the longest
    verbatim match and its first word), ``spans`` (first word and end of each
    hit passage), ``items`` (ids as sorted text; a null id counts as "") and
    ``contaminated``. Null and
    empty texts have no words and no matches; neither have null items. Other
    columns pass through, repeated rows included; ``to`` replaces a column of that name.
    """
    context = docs.sparkSession.sparkContext
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != to.lower()]
    names, df = [], docs
    for block in _blocks(benchmark, item_column, item_text_column):
        names.append(free_name(df, f"block_{len(names)}"))
        df = df.withColumn(names[-1], _matcher(context.broadcast(Benchmark(block)))(F.col(f"`{text_column}`").cast("string")))
    if len(names) == 1:
        found = F.col(names[0])
    else:  # The words hit by several blocks are united by their spans.
        spans = F.array_sort(F.flatten(F.array(*(F.col(f"{n}.spans") for n in names))))
        merged = F.aggregate(
            spans, F.array().cast("array<struct<start:bigint,end:bigint>>"),
            lambda acc, s: F.when((F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1))["end"] >= s["start"]), F.concat(
                F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(F.struct(
                    F.try_element_at(acc, F.lit(-1))["start"].alias("start"),
                    F.greatest(F.try_element_at(acc, F.lit(-1))["end"], s["end"]).alias("end")))))
            .otherwise(F.concat(acc, F.array(s))))
        united = free_name(df, "united")
        df = df.withColumn(united, merged)
        spans = F.col(united)
        lengths = F.transform(spans, lambda s: s["end"] - s["start"])
        found = F.struct(
            F.col(f"{names[0]}.n_words").alias("n_words"),
            F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"),
            F.greatest(*(F.col(f"{n}.longest") for n in names)).alias("longest"),
            F.flatten(F.array(*(F.col(f"{n}.matches") for n in names))).alias("matches"),
            spans.alias("spans"))
    contaminated = (found["n_hit"] > 0) & (found["n_hit"] * ONE_IN >= found["n_words"])
    items = F.array_sort(F.array_distinct(F.transform(found["matches"], lambda m: m["item"])))
    return df.select(*kept, found.withField("items", items).withField("contaminated", contaminated).alias(to))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; columns as they are."""
    found = free_name(docs, "overlap")
    return find_benchmark_text(docs, benchmark, text_column, found).filter(~F.col(found)["contaminated"]).drop(found)


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and the verdict."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    df = find_benchmark_text(docs, read_corpus(spark, tables_dir, "benchmark")).select("doc_id", "overlap.*")
    return df.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                     F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest")
