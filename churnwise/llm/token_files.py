"""Token ids in Arrow files of equal-length sequences, with random access by document.

Documents in ascending id order form one stream of ids, an end id after each. Each
range partition of that order becomes one Arrow IPC file whose batches hold two
fixed-size lists per row: ``tokens`` (16-bit ids) and ``mask`` (true for ids of
documents, false for the padding of a file's last row). Uncompressed fixed-size lists
lie flat in the file, so a memory map serves any run of ids without a copy.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import encoder, text_slices

SEQUENCE_LENGTH = 2048
ROWS_PER_BATCH = 512
INDEX = "doc_id long, part int, file string, position long, n_tokens long"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a path, memory-mapped where it is a shared mount."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class SequenceWriter:
    """Cuts a stream of ids into full sequences and writes them in equal batches."""

    def __init__(self, uri: str, length: int) -> None:
        self._length, self._held, self._n_held = length, [], 0
        self._schema = pa.schema([("tokens", pa.list_(pa.uint16(), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        store, path = file_system(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self._sink = store.open_output_stream(path)
        self._file = pa.ipc.new_file(self._sink, self._schema)

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._n_held += len(ids)
        if self._n_held >= self._length * ROWS_PER_BATCH:
            self._write(self._n_held // (self._length * ROWS_PER_BATCH))

    def _write(self, batches: int) -> None:
        stream, size = np.concatenate(self._held), self._length * ROWS_PER_BATCH
        for at in range(0, batches * size, size):
            self._write_batch(stream[at:at + size])
        rest = stream[batches * size:].copy()
        self._held, self._n_held = [rest], len(rest)

    def _write_batch(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self._length) * self._length, np.uint16)
        padded[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
                   for values in (padded, np.arange(len(padded)) < len(ids))]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))

    def close(self) -> None:
        if self._n_held:
            self._write_batch(np.concatenate(self._held))
        self._file.close()
        self._sink.close()


def write_token_files(documents: DataFrame, folder: str, vocabulary: str,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into files under ``folder``; return their index.

    The index has a row per document: its file, its place in the file's ids and its
    number of ids, end id included. It is stored beside the files and names only files
    of tasks that finished. Null texts are empty, null ids come first, documents that
    share an id follow each other in any order, and other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, position = TaskContext.get().partitionId(), None, 0
        uri = f"{folder}/tokens/{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = []
            for first, last in text_slices(texts):
                for ids in encoder(vocabulary).encode(texts[first:last]):
                    writer = writer or SequenceWriter(uri, length)
                    writer.add(ids)
                    counts.append(len(ids))
            ends = position + np.cumsum(counts, dtype=np.int64)
            n = len(counts)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([part] * n, pa.int32()), pa.array([uri] * n, pa.string()),
                 pa.array(ends - counts, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "part", "file", "position", "n_tokens"])
            position = int(ends[-1]) if n else position
        if writer:
            writer.close()

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.parquet(f"{folder}/index")


@functools.lru_cache(maxsize=2)
def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    store, path = file_system(uri)
    return pa.ipc.open_file(store.open_input_file(path))


def read_ids(uri: str, position: int, n_tokens: int) -> np.ndarray:
    """Ids from ``position`` on, without touching other batches of the file."""
    reader = open_sequences(uri)
    size = reader.schema.field("tokens").type.list_size * ROWS_PER_BATCH
    runs = []
    for number in range(position // size, (position + n_tokens - 1) // size + 1):
        values = reader.get_batch(number).column("tokens").flatten().to_numpy(zero_copy_only=True)
        runs.append(values[max(0, position - number * size):position + n_tokens - number * size])
    return runs[0] if len(runs) == 1 else np.concatenate(runs)


def with_stream_start(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one.

    Only one total per file reaches the Spark driver.
    """
    totals = sorted((row.part, row.n) for row in
                    index.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = np.cumsum([0] + [n for _, n in totals]).tolist()
    starts = spark.createDataFrame([(part, first) for (part, _), first in zip(totals, before)],
                                   "part int, before long")
    return (index.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("before") + F.col("position")).drop("before"))


def id_checksums(index: DataFrame) -> DataFrame:
    """Read every document's ids back from its file and add their ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("file", "position", "n_tokens")))
            sums = [zlib.crc32(read_ids(*place).astype("<u4")) for place in places]
            yield pa.record_batch([*batch.columns, pa.array(sums, pa.int64())],
                                  names=[*batch.schema.names, "ids_crc32"])

    fields = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(read, f"{fields}, ids_crc32 long")
