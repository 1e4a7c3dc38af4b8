"""Packing tokenized documents into training sequences of a fixed length.

Documents become token ids, closed by an end id. Longer ones are cut into full
pieces and a rest. The pieces are packed longest first: each goes where the
squared counts of open sequences per remaining gap become smallest (sum of
squares), and a new sequence starts only where none has room. Spark deals the
pieces into groups of a bounded size that are packed side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.storage import read_corpus, stored
from campaignkit.llm.token_ids import BLOCK_BYTES, default_tokenizer, worker_tokens
from campaignkit.llm.words import text_blocks

LENGTH = 4096

#: Tokens packed in one task: enough for nearly full sequences, few enough for any executor.
GROUP_TOKENS = 4096 * LENGTH


def _tokenizer_column(definition, length: int):
    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = worker_tokens(definition.value)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        for batch in batches:
            rows = []
            for block in text_blocks((x.as_py() for x in batch), BLOCK_BYTES):
                ids, ends = tokens.of(block)
                for doc in np.split(ids.astype("<u4"), ends[:-1]):
                    rows.append([{"start": at, "length": len(part := doc[at:at + length]), "ids_crc32": zlib.crc32(part)}
                                 for at in range(0, len(doc), length)])
            yield pa.array(rows, kind)

    return pieces


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; longest first, ties in the given order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1)
    counts[0] = -0.5  # filling a sequence leaves no open one behind
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        change = np.where(counts[size:] > 0, counts[:capacity + 1 - size] - counts[size:], np.inf)
        best = int(np.argmin(change))
        if change[best] < np.inf:
            gap = size + best
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """One row per piece: document id, piece, start, length, crc32 of its ids, sequence and offset.

    Null and empty texts are a single end id. Repeated rows are packed as often
    as they occur. An empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    cut = _tokenizer_column(definition, length)(F.col(f"`{text_column}`").cast("string"))
    pieces = docs.select(F.col(f"`{id_column}`").alias(id_column), F.posexplode(cut).alias("piece", "cut"))
    pieces = stored(pieces.select(id_column, "piece", "cut.*"), "token-pieces")
    groups = 1 + (pieces.agg(F.sum("length")).first()[0] or 0) // GROUP_TOKENS
    dealt = pieces.repartition(int(groups)).withColumn("sequence_id", F.spark_partition_id().cast("long"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sequence, offset = pack_lengths(table["length"].to_numpy(), length)
        numbers = (table["sequence_id"].to_numpy() << 32) + sequence
        table = table.set_column(table.schema.get_field_index("sequence_id"), "sequence_id", pa.array(numbers))
        yield from table.append_column("offset", pa.array(offset)).to_batches()

    return dealt.mapInArrow(pack, dealt.withColumn("offset", F.lit(0).cast("long")).schema)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 4096-token sequences."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"), default_tokenizer())
