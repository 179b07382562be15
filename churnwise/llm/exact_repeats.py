"""Exact duplicates of a growing corpus, looked up in a minimal perfect hash of known digests.

The index holds every distinct text seen so far. It is cut into shards by digest, so
that each task builds or searches one small shard. In a shard, a minimal perfect hash
gives each known digest a slot of its own; the slot holds the whole digest, the id of the
document that stays and the number of copies. The hash also leads unknown digests to some
slot, so a lookup counts only if all bytes of the digest agree. What isn't found is new
and is grouped by digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_DIGESTS = 50_000      # expected digests in a shard, known or arriving
SPREAD = 2                  # places per digest in each level of the hash
FREQUENT = 1_000            # groups above this fraction of all rows are joined by broadcast
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
ENTRIES = "digest binary, keep_id long, copies long"
_INDEX = "shard long, sizes array<long>, marks binary, digests binary, keep_ids array<long>, copies array<long>"


def text_digest(text):
    """SHA-256 of a text whose runs of white space count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def distinct_digests(digests: DataFrame) -> DataFrame:
    """One row per digest with its smallest doc_id and its number of rows."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def as_words(digests: pa.Array) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts each digest."""
    mixed = (words[:, level % 4] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ words[:, (level + 1) % 4]) >> np.uint64(20)) % np.uint64(size)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and marked places of a minimal perfect hash over distinct digests.

    Digests alone in their place mark it; the others go on to the next level. A digest's
    slot is the number of marks before its own.
    """
    sizes, marks, level = [], [np.zeros(0, bool)], 0
    while len(words):
        size = SPREAD * len(words) + 1
        place = places(words, level, size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        marks.append(alone)
        words, level = words[~alone[place]], level + 1
    return sizes, np.concatenate(marks)


def slots(words: np.ndarray, sizes: list[int], marks: np.ndarray) -> np.ndarray:
    """Slot of each digest; unknown digests get any slot, or -1."""
    found, left, start = np.full(len(words), -1), np.arange(len(words)), 0
    before = np.cumsum(marks) - 1
    for level, size in enumerate(sizes):
        place = start + places(words[left], level, size).astype(np.int64)
        hit = marks[place]
        found[left[hit]] = before[place[hit]]
        left, start = left[~hit], start + size
    return found


def in_shards(entries: DataFrame, shards: int) -> DataFrame:
    return entries.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(known: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the hash of its digests, and what their slots hold."""
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        words = as_words(rows["digest"])
        sizes, marks = build_hash(words)
        order = np.argsort(slots(words, sizes, marks))
        return pa.table({
            "shard": pa.array([key[0].as_py()]), "sizes": pa.array([sizes], pa.list_(pa.int64())),
            "marks": [np.packbits(marks).tobytes()], "digests": [words[order].tobytes()],
            "keep_ids": pa.array([rows["keep_id"].take(order).to_pylist()], pa.list_(pa.int64())),
            "copies": pa.array([rows["copies"].take(order).to_pylist()], pa.list_(pa.int64()))})

    return in_shards(known, shards).groupBy("shard").applyInArrow(build, _INDEX)


def look_up(arriving: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """All entries once ``arriving`` has joined those of ``index``.

    Copies of known texts add to their slot, whose document stays. New digests become
    entries of their own.
    """
    def search(rows: pa.Table, shard: pa.Table) -> pa.Table:
        arrived = rows.select(["digest", "keep_id", "copies"])
        if not shard.num_rows:
            return arrived
        held, words = np.frombuffer(shard["digests"][0].as_py(), "<u8").reshape(-1, 4), as_words(rows["digest"])
        sizes = shard["sizes"][0].as_py()
        marks = np.unpackbits(np.frombuffer(shard["marks"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        slot = slots(words, sizes, marks)
        known = (slot >= 0) & (held[slot] == words).all(axis=1)
        copies = np.array(shard["copies"][0].as_py())
        copies[slot[known]] += rows["copies"].to_numpy()[known]
        stored = pa.table({"digest": [x.tobytes() for x in held],
                           "keep_id": pa.array(shard["keep_ids"][0].as_py(), pa.int64()), "copies": copies})
        return pa.concat_tables([stored, arrived.filter(pa.array(~known)).cast(stored.schema)])

    return (in_shards(arriving, shards).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(search, ENTRIES))


def add_delivery(known: DataFrame, arriving: DataFrame, folder: str) -> DataFrame:
    """Entries (digest, keep_id, copies) of a corpus after a delivery.

    ``known`` has the entries before it, ``arriving`` the delivery's (doc_id, digest).
    A text that is known keeps the document it has; of a new text the smallest id stays.
    """
    spark = known.sparkSession
    distinct_digests(arriving).write.parquet(f"{folder}/arriving")
    arrived = spark.read.parquet(f"{folder}/arriving")
    shards = max(known.count(), arrived.count()) // SHARD_DIGESTS + 1
    build_index(known, shards).write.parquet(f"{folder}/index")
    look_up(arrived, spark.read.parquet(f"{folder}/index"), shards).write.parquet(f"{folder}/entries")
    return spark.read.parquet(f"{folder}/entries")


def with_entries(digests: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each row of ``digests`` (doc_id, digest) to its text's entry.

    At most ``FREQUENT`` texts can each hold that fraction of all rows. Their entries are
    broadcast, so that no task gets all copies of one text.
    """
    frequent = F.broadcast(entries.where(F.col("copies") * FREQUENT > digests.count()))
    return (digests.join(frequent, "digest")
            .unionByName(digests.join(frequent, "digest", "left_anti").join(entries, "digest")))


def mark_repeats(documents: DataFrame, folder: str, first_delivery) -> DataFrame:
    """Every document with its text's digest, the document that stays and the number of copies.

    ``documents`` has doc_id and text; further columns are ignored. Rows for which
    ``first_delivery`` holds are indexed; the others are looked up. Null texts count as
    empty. Rows with equal id and text are copies like others, and share ``keep_id``; a null
    id is only kept where all copies have none. An empty table gives no rows.
    """
    spark = documents.sparkSession
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"),
                      F.coalesce(first_delivery, F.lit(False)).alias("first"))
     .write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    distinct_digests(digests.where("first")).write.parquet(f"{folder}/known")
    entries = add_delivery(spark.read.parquet(f"{folder}/known"), digests.where("not first"), folder)
    return with_entries(digests.drop("first"), entries)
