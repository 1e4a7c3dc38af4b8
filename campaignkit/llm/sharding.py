"""Dividing documents into even shards that keep linked documents together.

Documents start in shards by hash. Then, in rounds of balanced label
propagation, each document looks for the shard where most documents linked to
it are and asks to move there. A shard admits no more than its quota leaves
room for; which links are admitted is decided by hash, so linked documents move
together. Rounds go on while the number of cut links falls. At last documents
without links, and groups too large for one shard, fill the room that is left,
so that the counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.storage import read_corpus, stored
from campaignkit.operators.keys import assign_sequential_ids

SHARDS = 40
#: Linked documents that a shard may admit, relative to an even share of all documents.
QUOTA = 0.9
#: Bytes counted for each document besides its text.
ROW_BYTES = 16


def propagate(rows: DataFrame, members: DataFrame, capacity: float, shards: int = SHARDS) -> DataFrame:
    """(row, shard) for each row with links, after label propagation over ``members`` (row, link).

    Rows are linked when they share a value of ``link``. Links among more rows
    than ``capacity`` can't be kept in one shard and are left out. The result is
    the placement with the fewest cut links.
    """
    shared = members.groupBy("link").agg(F.count("*").alias("size")).filter((F.col("size") > 1) & (F.col("size") <= capacity))
    members = stored(members.join(shared, "link").select("row", "link", "size"), "shard-links")
    placed = stored(members.select("row", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")).distinct(), "shard-places")
    before = earlier = None
    while True:
        votes = members.join(placed, "row").groupBy("link", "shard").agg(F.count("*").alias("votes"), F.max("size").alias("size"))
        strongest = stored(votes.groupBy("link").agg(
            F.max(F.struct("votes", (-F.col("shard")).alias("last"))).alias("best"), F.max("size").alias("size")).select(
            "link", F.col("best.votes").alias("votes"), (-F.col("best.last")).alias("wanted"), "size"), "shard-votes")
        cut = strongest.agg(F.sum(F.col("size") - F.col("votes"))).first()[0] or 0
        if cut == 0:
            return placed
        if before is not None and cut >= before:
            return earlier if cut > before else placed
        before, earlier = cut, placed
        asked = members.join(strongest.select("link", "votes", "wanted"), "link").groupBy("row").agg(
            F.max(F.struct("votes", "link", "wanted")).alias("best")).select("row", "best.link", "best.wanted")
        asked = placed.join(asked, "row")
        moves = F.col("wanted") != F.col("shard")
        # One row per pair of shards: what leaves a shard makes room in it.
        flows = asked.groupBy("shard", F.when(moves, F.col("wanted")).alias("wanted")).count().collect()
        staying, coming = [0] * shards, [0] * shards
        for flow in flows:
            if flow["wanted"] is None:
                staying[flow["shard"]] += flow["count"]
            else:
                coming[flow["wanted"]] += flow["count"]
        admitted = F.array(*(F.lit(max(0.0, min(1.0, (capacity - staying[s]) / max(coming[s], 1)))) for s in range(shards)))
        luck = F.pmod(F.xxhash64("link"), F.lit(1_000_003)) / 1_000_003
        moved = moves & (luck < F.get(admitted, F.col("wanted")))
        placed = stored(asked.select("row", F.when(moved, F.col("wanted")).otherwise(F.col("shard")).alias("shard")), "shard-places")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    return stored(assign_sequential_ids(rows, order, F.lit(-1), "number"), "shard-numbers")


def shard_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot; equal texts are linked.

    Shard sizes differ by one document at most, and slots count from 0 without
    gaps. A null text has no bytes and links with empty texts. Repeated rows are
    placed one by one.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(f"`{id_column}`").alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    count = rows.count()
    targets = [count // shards + (s < count % shards) for s in range(shards)]
    placed = propagate(rows, rows.select("row", "link"), QUOTA * count / shards, shards)

    def per_shard(values: list[int], shard: Column) -> Column:
        return F.get(F.array(*(F.lit(v).cast("long") for v in values)), shard)

    # Linked documents are numbered shard by shard, and stay as far as their shard has room.
    linked = _numbered(rows.join(placed, "row"), ["shard", "link", "row"])
    held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    before = [sum(held.get(i, 0) for i in range(s)) for s in range(shards)]
    slot = F.col("number") - per_shard(before, F.col("shard"))
    fits = slot < per_shard(targets, F.col("shard"))
    result = ["id", "size", "text_crc32", "shard", "slot"]
    staying = linked.filter(fits).withColumn("slot", slot).select(result)

    # All others fill the free slots in the order of their links, which keeps large groups in few shards.
    loose = rows.join(placed, "row", "left_anti").unionByName(linked.filter(~fits).select(rows.columns))
    taken = [min(held.get(s, 0), targets[s]) for s in range(shards)]
    starts = [sum(targets[:s]) - sum(taken[:s]) for s in range(shards)]
    loose = _numbered(loose, ["link", "row"])
    shard = F.size(F.filter(F.array(*(F.lit(s).cast("long") for s in starts)), lambda s: s <= F.col("number"))) - 1
    loose = loose.withColumn("shard", shard.cast("int"))
    filling = loose.withColumn("slot", F.col("number") - per_shard(starts, F.col("shard")) + per_shard(taken, F.col("shard")))
    return staying.unionByName(filling.select(result)).withColumnRenamed("id", id_column)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard; shards hold equal numbers of rows."""
    df = shard_documents(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    return df.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                     F.lit(None).cast("int").alias("grown_shard"))
