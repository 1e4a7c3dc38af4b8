"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

A fingerprint has 64 bits, each the majority over the hashes of all word
shingles. Fingerprints that differ in at most ``DISTANCE`` bits link, and linked
documents form components.

Candidates come from the generalised pigeonhole principle. The bits are divided
into parts, correlated bits together, and each part i gets a threshold t_i with
sum(t_i) = distance - parts + 1; of two fingerprints within the distance, at
least one part differs in no more than its t_i bits. A dynamic program chooses
the thresholds, and the number of parts, for the fewest expected candidates.
Candidates are verified on all 64 bits.

Copies share one fingerprint and are linked once. A part value that very many
fingerprints share isn't paired up: there, each fingerprint also names all its
one-bit neighbours, and those that name the same value are at most two bits
apart, which links them exactly with work in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit.llm.components import connected_components
from campaignkit.llm.storage import free_name, read_corpus, stored

SHINGLE, DISTANCE, BITS, SEED = 3, 2, 64, 42
#: Part values shared by more fingerprints than this are linked over one-bit neighbours.
CROWDED = 40


def simhash(text: str | None) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) >= SHINGLE else [b" ".join(words)]
    count = max(1, len(words) - SHINGLE + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


@F.arrow_udf(T.LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([simhash(x.as_py()) for x in batch], pa.int64())


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many both are 1: always 64 x 64 numbers."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = np.asarray(batch.column(0)).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            total_rows[0] += len(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array(total_rows)], ["cell", "n"])

    total_rows = [0]
    cells = prints.select("fingerprint").mapInArrow(both, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = {r["cell"]: r["n"] for r in cells.collect()}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def plan_parts(n: int, both: np.ndarray, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Parts as (bits, threshold) with the least expected work; bit 0 is the highest.

    Thresholds of -1 leave a part out. The expected number of candidates of a
    part comes from how often neighbouring bits agree in two random fingerprints.
    """
    share = both / max(n, 1)
    one = np.diag(share)
    p11, p10 = share, one[:, None] - share
    p00 = 1 - one[:, None] - one[None, :] + share
    agree = one ** 2 + (1 - one) ** 2
    agree_both = p11 ** 2 + p10 ** 2 + p10.T ** 2 + p00 ** 2
    tied = agree_both / np.maximum(np.outer(agree, agree), 1e-9)
    order, rest = [0], set(range(1, BITS))
    while rest:  # each bit follows the one it agrees with most
        order.append(max(rest, key=lambda b: (tied[order[-1], b], -b)))
        rest.remove(order[-1])

    def work(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        same = agree[bits[0]] * np.prod([agree_both[a, b] / agree[a] for a, b in zip(bits, bits[1:])])
        near, flips, expected, keys = 1.0, sum((1 - agree[b]) / max(agree[b], 1e-9) for b in bits), 0.0, 0.0
        for t in range(threshold + 1):
            near = near * (flips / t if t else 1)
            expected += same * near
            keys = keys * len(bits) + 1 if t else 1.0
        return n * keys + n * n / 2 * expected

    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(1, distance + 2):
        edges = [BITS * i // count for i in range(count + 1)]
        parts = [order[a:b] for a, b in zip(edges, edges[1:])]
        # least[s]: least work of the parts so far whose thresholds sum to s, and those thresholds
        least: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            grown: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in least.items():
                for t in range(-1, min(distance, 1) + 1):
                    value = (cost + work(part, t), [*chosen, t])
                    if total + t not in grown or value < grown[total + t]:
                        grown[total + t] = value
            least = grown
        wanted = distance - count + 1
        if wanted in least and least[wanted][0] < best[0]:
            best = (least[wanted][0], list(zip(parts, least[wanted][1])))
    return [(sorted(bits), t) for bits, t in best[1] if t >= 0]


def _mask(bits: list[int]) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flipped(value: Column, bits: list[int]) -> Column:
    """``value`` and all values that differ from it in one of ``bits``."""
    return F.array(value, *(value.bitwiseXOR(F.lit(_mask([b])).cast("long")) for b in bits))


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints within ``distance`` bits of each other.

    ``prints`` has one row per distinct value of ``fingerprint``. Not every close
    pair is a link of its own, but each is connected over links. ``distance`` is at most 2.
    """
    if not 1 <= distance <= 2:
        raise ValueError("distance must be 1 or 2")
    parts = plan_parts(*_bit_statistics(prints), distance)
    value = F.col("fingerprint")
    keyed = prints.select(value, F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(_mask(bits)).cast("long")).alias("key"))
        for i, (bits, _) in enumerate(parts)))).alias("k")).select("fingerprint", "k.part", "k.key")
    sizes = keyed.groupBy("part", "key").agg(F.count("*").alias("members"))
    wide = [i for i, (_, t) in enumerate(parts) if t > 0]
    held = stored(keyed.join(sizes.filter((F.col("members") > 1) | F.col("part").isin(wide)), ["part", "key"]), "simhash-parts")

    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    left = held.filter(F.col("members") <= CROWDED)
    right = left.select("part", "key", F.col("fingerprint").alias("b"))
    probe = left.select("part", "key", F.col("fingerprint").alias("a"))
    links = probe.join(right, ["part", "key"]).filter((F.col("a") < F.col("b")) & close).select("a", "b")
    for i in wide:  # probe the part's other values within its threshold
        near = probe.filter(F.col("part") == i).select("a", F.explode(_flipped(F.col("key"), parts[i][0])).alias("key"))
        every = held.filter(F.col("part") == i).select("key", F.col("fingerprint").alias("b"))
        links = links.union(near.join(every, "key").filter((F.col("a") != F.col("b")) & close).select("a", "b"))

    crowded = held.filter(F.col("members") > CROWDED).select("fingerprint").distinct()
    # Both of a pair name a value between them; at distance 1 only their own values are looked up.
    named = crowded.select(value.alias("a"), F.explode(_flipped(value, list(range(BITS)))).alias("b"))
    if distance == 1:
        hubs = named.join(prints.select(value.alias("b")), "b", "left_semi").filter("a != b").select("a", "b")
    else:
        first = named.groupBy("b").agg(F.min("a").alias("first"), F.max("a").alias("last")).filter("first != last")
        hubs = named.join(first, "b").filter("a != first").select("a", F.col("first").alias("b"))
    return links.union(hubs).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``text_hash``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links,
    the document itself included; null only where all of them are null. Null and
    empty texts have fingerprint 0 and link like any other.
    """
    text = F.col(f"`{text_column}`").cast("string")
    rows = stored(docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_hash"),
                              fingerprint(text).alias("fingerprint")), "simhash-prints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connected_components(link_fingerprints(prints), "a", "b")
    members = prints.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_column), "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id; columns as they are.

    Among rows with equal ids (or only null ids) the text with the smallest hash
    stays, and one row of it.
    """
    groups = near_duplicate_groups(docs, id_column, text_column)
    rank = F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), F.col("text_hash").alias("hash"))
    # Groups whose ids are all null are told apart by their fingerprints.
    firsts = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))) \
        .agg(F.min(rank).alias("first")).select(F.col("first.id").alias("first_id"), F.col("first.hash").alias("first_hash"))
    text_hash = free_name(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64(F.col(f"`{text_column}`").cast("string")))
    own = hashed[id_column].eqNullSafe(firsts["first_id"]) & (hashed[text_hash] == firsts["first_hash"])
    kept = hashed.join(firsts, own, "left_semi")
    repeated = groups.groupBy(id_column, "text_hash").count().filter("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates([id_column, text_hash])
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    groups = near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
