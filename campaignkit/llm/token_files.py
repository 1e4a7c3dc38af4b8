"""Token ids of documents in Arrow files that are read in place.

A shard is a pair of Arrow files with a footer for random access. The first
holds sequences of equal length: fixed-size lists of ids and masks, in batches
of equal size, so the n-th sequence is found without a search and viewed
without a copy. The mask is false where a shard's last sequence is filled up.
The second lists the shard's documents with their places. Documents follow one
another in the order of their ids and may run on into the next sequence.

Every task writes its shard under a name of its own and reports it once it is
complete, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.llm.storage import read_corpus, stored
from campaignkit.llm.token_ids import BLOCK_BYTES, default_tokenizer, worker_tokens
from campaignkit.llm.words import text_blocks
from campaignkit.session import run_dir

#: Ids in one sequence.
LENGTH = 2048
#: Sequences in one record batch.
BATCH_ROWS = 256
#: Bytes of ids handed to Spark at once when documents are read back.
READ_BYTES = 8 << 20


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    store, at = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(at) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(at))


class TokenFile:
    """One shard's sequences and documents, by number.

    On a local or mounted file system the arrays are views of the file itself.
    """

    def __init__(self, path: str):
        self.sequences, self.documents = _open(f"{path}.arrow"), _open(f"{path}-documents.arrow")
        self.length = self.sequences.schema.field("ids").type.list_size
        self._last: tuple[int, pa.RecordBatch] = (-1, None)

    def _batch(self, number: int) -> pa.RecordBatch:
        if self._last[0] != number:
            self._last = number, self.sequences.get_batch(number)
        return self._last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        held, row = self._batch(number // BATCH_ROWS), number % BATCH_ROWS
        return held["ids"][row].values.to_numpy(), held["mask"][row].values

    def span(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start`` of the shard; a view where they lie in one batch."""
        size, parts = BATCH_ROWS * self.length, []
        while length > 0 or not parts:
            part = self._batch(start // size)["ids"].flatten().to_numpy()[start % size:][:length]
            parts.append(part)
            start, length = start + len(part), length - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


class _Shard:
    """Writes one shard; ids are kept back until they fill a batch."""

    def __init__(self, path: str, id_type: pa.DataType, length: int, kind: np.dtype):
        store, at = fs.FileSystem.from_uri(path)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        self.streams = [store.open_output_stream(at + end) for end in (".arrow", "-documents.arrow")]
        lists = [("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        places = [("id", id_type), ("start", pa.int64()), ("length", pa.int64())]
        self.sequences, self.documents = (pa.ipc.new_file(s, pa.schema(c)) for s, c in zip(self.streams, (lists, places), strict=True))
        self.schemas, self.length = (pa.schema(lists), pa.schema(places)), length
        self.rest = np.zeros(0, kind)
        self.n_tokens = self.n_documents = 0

    def _write(self, ids: np.ndarray) -> None:
        filled = np.zeros(-(-len(ids) // self.length) * self.length, ids.dtype)
        filled[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in (filled, np.arange(len(filled)) < len(ids))]
        self.sequences.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schemas[0]))

    def add(self, keys: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        lengths = np.diff(ends, prepend=0)
        places = [keys, pa.array(self.n_tokens + ends - lengths), pa.array(lengths)]
        self.documents.write_batch(pa.RecordBatch.from_arrays(places, schema=self.schemas[1]))
        self.n_tokens, self.n_documents = self.n_tokens + len(ids), self.n_documents + len(ends)
        waiting, size = np.concatenate([self.rest, ids.astype(self.rest.dtype)]), BATCH_ROWS * self.length
        for at in range(0, len(waiting) - size + 1, size):
            self._write(waiting[at:at + size])
        self.rest = waiting[len(waiting) // size * size:].copy()

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        for file in (self.sequences, self.documents, *self.streams):
            file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                      length: int = LENGTH) -> DataFrame:
    """Write the token ids of ``docs`` to ``folder`` in the order of their ids; one row per shard is returned.

    Its columns are shard, path (what ``TokenFile`` takes), n_documents,
    n_tokens and first, the tokens of all shards before it. Every document is
    closed by the end id, so null and empty texts are that id alone. Texts of
    any length are kept whole; documents with the same id keep their order in
    the table, null ids come first. An empty table gives no shards. ``folder``
    must be reachable from all executors; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = None, TaskContext.get().partitionId()
        path = f"{folder}/{number:06}-{uuid.uuid4().hex[:12]}"
        for batch in batches:
            tokens = worker_tokens(definition.value)
            kind = np.dtype(np.uint16 if tokens.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
            shard = shard or _Shard(path, batch.column(0).type, length, kind)
            done = 0
            for block in text_blocks((x.as_py() for x in batch.column(1)), BLOCK_BYTES):
                shard.add(batch.column(0).slice(done, len(block)), *tokens.of(block))
                done += len(block)
        if shard:
            shard.close()
            yield pa.RecordBatch.from_pylist([{"shard": number, "path": path, "n_documents": shard.n_documents, "n_tokens": shard.n_tokens}])

    # The row number lets a frequent id spread over several shards.
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    files = stored(ordered.mapInArrow(write, "shard bigint, path string, n_documents bigint, n_tokens bigint"), "token-files")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return files.withColumn("first", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, id_type: str = "bigint", id_column: str = "doc_id") -> DataFrame:
    """The documents of all shards: id, start (the ids of all documents before it) and ids, as little-endian 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(shard["path"])
            for number in range(file.documents.num_record_batches):
                places = file.documents.get_batch(number)
                starts, lengths = places["start"].to_numpy(), places["length"].to_numpy()
                cuts = np.flatnonzero(np.diff(np.cumsum(lengths) * 4 // READ_BYTES)) + 1
                for at, to in zip([0, *cuts], [*cuts, len(starts)], strict=True):
                    ids = [file.span(int(s), int(n)).astype("<u4").tobytes() for s, n in zip(starts[at:to], lengths[at:to], strict=True)]
                    yield pa.RecordBatch.from_arrays([places["id"][at:to], pa.array(shard["first"] + starts[at:to]), pa.array(ids, pa.binary())],
                                                     [id_column, "start", "ids"])

    shards = files.select("path", "first")
    return shards.repartition(max(1, files.count())).mapInArrow(read, f"`{id_column}` {id_type}, start bigint, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's place, length and checksum."""
    docs = read_corpus(spark, tables_dir, "documents")
    files = write_token_files(docs, run_dir(spark, "tokens"), default_tokenizer())
    back = read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
