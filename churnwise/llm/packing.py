"""Packing documents into training sequences by hierarchical best fit.

Documents become pieces of at most one sequence. Each task packs its own pieces by
best fit. Sequences that are nearly full are done; the others go on to a round with
fewer tasks, where each is one item to be packed again, until a round gains nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import encoder, text_slices

CAPACITY = 2048
NEARLY_FULL = 2          # free places that a finished sequence may have
ITEMS_PER_TASK = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_NAMES = [field.split()[0] for field in PIECES.split(", ")]


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of each document's ids (end id included), each alone in its own sequence.

    Only documents above ``capacity`` are cut; their first piece takes what does not
    fill a whole sequence. Null texts count as empty and make a piece of the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts, doc_ids, rows = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist(), []
            for first, last in text_slices(texts):
                for doc_id, ids in zip(doc_ids[first:last], encoder(vocabulary).encode(texts[first:last])):
                    wide, start = ids.astype("<u4"), 0
                    end = len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(wide[start:end]), number, 0))
                        start, end, number = end, end + capacity, number + 1
            columns = list(zip(*rows)) or [()] * len(_NAMES)
            yield pa.record_batch([pa.array(column, pa.int32() if name == "piece" else pa.int64())
                                   for name, column in zip(_NAMES, columns)], names=_NAMES)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item: longest first, into the fullest that has room.

    Open sequences are kept by free places; bit f of ``free`` says that one has f.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                free &= ~(1 << room)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[item], offset[item] = chosen, capacity - room
        if room > length:
            by_room[room - length].append(chosen)
            free |= 1 << (room - length)
    return sequence, offset


def pack_round(pieces: DataFrame, number: int, capacity: int) -> DataFrame:
    """Pack the sequences that lie in each partition into fewer; adds the sequence's ``filled``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        _, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        lengths = np.bincount(item, weights=table["length"].to_numpy()).astype(np.int64)
        sequence, shift = best_fit(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        first = number << 58 | TaskContext.get().partitionId() << 36
        yield from (table.set_column(5, "sequence_id", pa.array(first + sequence[item]))
                    .set_column(6, "offset", pa.array(table["offset"].to_numpy() + shift[item]))
                    .append_column("filled", pa.array(filled[sequence[item]]))).to_batches(100_000)

    def pack_any(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from pack(iter(held))

    return pieces.select(*_NAMES).mapInArrow(pack_any, f"{PIECES}, filled long")


def pack_documents(documents: DataFrame, folder: str, vocabulary: str,
                   capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences; one row per piece.

    Each round is written under ``folder``, so lost executors never change a decision
    that another task has already read. Repeated ids and texts are packed like any
    others, further columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    cut_documents(documents, vocabulary, capacity).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    open_pieces, finished, before = pieces, [], None
    for number in range(1, 32):
        pack_round(open_pieces, number, capacity).write.parquet(f"{folder}/round-{number}")
        packed = spark.read.parquet(f"{folder}/round-{number}")
        is_open = F.col("filled") < capacity - NEARLY_FULL
        open_pieces = packed.where(is_open)
        left = open_pieces.where("offset = 0").count()
        tasks = -(-left // ITEMS_PER_TASK)
        if left == 0 or before is not None and left > 0.98 * before:
            finished.append(packed)
            break
        finished.append(packed.where(~is_open))
        open_pieces, before = open_pieces.repartition(tasks, "sequence_id"), left
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select(*_NAMES)
