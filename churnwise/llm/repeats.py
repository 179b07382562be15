"""Removal of passages that an earlier document already holds, by byte-exact suffix order.

Equal strings of 50 bytes contain the same anchor: their smallest hash of 20 bytes. The
bytes that the strings of one anchor cover are a snippet. Snippets that are equal are
merged: all but those of the smallest id go. Where an anchor stands in different
snippets, one of each is put in suffix order with the others. Suffixes that share 50
bytes with their neighbours are equal strings; all but those of the smallest id go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.llm.suffix_order import sorted_suffixes, symbols_of

WINDOW, GRAM = 50, 20
STARTS = WINDOW - GRAM + 1
SEGMENT = 1 << 21
ROWS_AT_ONCE = 500_000
SYMBOL = 5                  # bytes that the suffix order takes at once; divides WINDOW
SNIPPETS_AT_ONCE = 500
SNIPPETS_PER_ANCHOR = 4096
NO_ID = (1 << 63) - 1
SHORT = -1 << 16            # hashes of 48 bits, whose zeros take no room in a shuffle
BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240102)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, np.uint64)

# A run of starts of 50-byte strings in one text. A negative count marks runs that are to go.
STRINGS = ["anchor", "snippet", "owner", "text_key", "first", "count"]
STRINGS_DDL = ", ".join(f"{name} long" for name in STRINGS)
RUNS_DDL = "owner long, text_key long, first long, count long"


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on each other."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def string_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of 20 bytes and of each run of 50, built from shorter ones."""
    hashes = {1: _BYTE_VALUE[raw]}

    def join(left: int, right: int) -> None:
        count = max(0, len(raw) - left - right + 1)
        shift = np.uint64(pow(BASE, right, 1 << 64))
        hashes[left + right] = hashes[left][:count] * shift + hashes[right][left:left + count]

    for left, right in ((1, 1), (2, 2), (4, 4), (8, 8), (16, 4), (16, 16), (32, 16), (48, 2)):
        join(left, right)
    return mixed(hashes[GRAM]), mixed(hashes[WINDOW])


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one anchor: hashes of anchor and snippet, first start, number of starts."""
    found = []
    for at in range(0, max(0, len(raw) - WINDOW + 1), SEGMENT):
        hashes, strings = string_hashes(raw[at:at + SEGMENT + WINDOW - 1])
        # The low bits hold the place, so that equal hashes yield the leftmost.
        least = (hashes & ~np.uint64(2 * SEGMENT - 1)) | np.arange(len(hashes), dtype=np.uint64)
        for size in (1, 2, 4, 8):
            least = np.minimum(least[:-size], least[size:])
        least = np.minimum(least[:-(STARTS - 16)], least[STARTS - 16:])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        place = (least[first] & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
        count = np.diff(np.append(first, len(least)))
        # The first and the last string cover the whole snippet.
        snippet = mixed(strings[first] * np.uint64(BASE) + strings[first + count - 1] + count.astype(np.uint64))
        found.append((hashes[place].view(np.int64) & SHORT, snippet.view(np.int64), first + at, count))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def merge_in_task(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Rows of STRINGS, where those that a smaller owner in the same task also has are marked and joined."""
    rows = [np.concatenate(parts) for parts in zip(*held)]
    anchor, snippet, owner, text_key, first, count = rows
    order = np.lexsort((owner, snippet))
    opens = np.diff(snippet[order], prepend=~snippet[order[:1]]) != 0
    gone = np.zeros(len(order), bool)
    gone[order] = owner[order] > owner[order][opens][np.cumsum(opens) - 1]
    rest, rows = [column[~gone] for column in rows], [column[gone] for column in rows]
    if gone.any():
        anchor, snippet, owner, text_key, first, count = rows
        opens = np.ones(len(first), bool)
        opens[1:] = (first[1:] != first[:-1] + count[:-1]) | (text_key[1:] != text_key[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(opens)
        rows = [column[starts] for column in rows[:5]] + [-np.add.reduceat(count, starts)]
    return pa.record_batch([np.concatenate(parts) for parts in zip(rest, rows)], names=STRINGS)


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(owner, text_key, text) to the runs of strings with one anchor."""
    held, size = [], 0
    for batch in batches:
        for owner, key, text in zip(batch["owner"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
            raw = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
            anchor, snippet, first, count = anchors(raw)
            held.append([anchor, snippet, np.full(len(first), owner), np.full(len(first), key), first, count])
            size += len(first)
            if size > ROWS_AT_ONCE:
                yield merge_in_task(held)
                held, size = [], 0
    if size:
        yield merge_in_task(held)


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal snippets of rows sorted by anchor, snippet and owner.

    Rows that a smaller owner also has are marked. Of the others, only those whose anchor
    stands in several snippets are passed on. No group is held, whatever its size.
    """
    held, told, known = [np.zeros(0, np.int64)] * len(STRINGS), 0, None
    for batch in batches:
        new = [column.to_numpy() for column in batch.columns]
        marked = new[-1] < 0
        yield pa.record_batch([column[marked] for column in new], names=STRINGS)
        rows = [np.concatenate([old, column[~marked]]) for old, column in zip(held, new)]
        anchor, snippet, owner = rows[:3]
        if not len(anchor):
            continue
        opens_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        opens = opens_anchor | np.concatenate([[True], snippet[1:] != snippet[:-1]])
        gone = owner > owner[opens][np.cumsum(opens) - 1]
        group = np.cumsum(opens_anchor) - 1
        several = (np.bincount(group, opens) > 1)[group]
        if known is not None:
            several |= anchor == known
        out = gone | several
        out[:told] = False
        yield pa.record_batch([column[out] for column in rows[:-1]] + [np.where(gone, -rows[-1], rows[-1])[out]],
                              names=STRINGS)
        # The last snippet may go on in the next batch, and so may its anchor.
        last = int(np.flatnonzero(opens)[-1])
        known, told = (int(anchor[-1]), 1) if several[-1] else (None, 0)
        keep = [last] if told else last + np.flatnonzero(~gone[last:])
        held = [column[keep] for column in rows]


def merged(rows: DataFrame) -> DataFrame:
    """Rows of STRINGS with equal snippets merged over all tasks."""
    return (rows.repartition("anchor").sortWithinPartitions("anchor", "snippet", "owner")
            .mapInArrow(merge_sorted, STRINGS_DDL))


def cut(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[bytes]]:
    """Anchor, owner, text_key, first and count of each hit, and its snippet."""
    rows, snippets = [], []
    for key, owner, text, hits in zip(*(batch[c] for c in ("text_key", "owner", "text", "hits"))):
        raw = text.as_py().encode("utf-8", "surrogatepass")
        anchor, first, count = (hits.values.field(name).to_numpy() for name in ("anchor", "first", "count"))
        rows.append([anchor, np.full(len(first), owner.as_py()), np.full(len(first), key.as_py()), first, count])
        snippets += [raw[a:b] for a, b in zip(first.tolist(), (first + count + WINDOW - 1).tolist())]
    return [np.concatenate(parts) for parts in zip(*rows)], snippets


def cut_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each hit cover."""
    for batch in batches:
        if batch.num_rows:
            (anchor, owner, text_key, first, _), snippets = cut(batch)
            yield pa.record_batch([anchor, owner, text_key, first, pa.array(snippets, pa.binary())],
                                  names=["anchor", "owner", "text_key", "first", "snippet"])


def cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each 50-byte string of each hit, as an anchor of its own."""
    for batch in batches:
        if batch.num_rows:
            (_, owner, text_key, first, count), snippets = cut(batch)
            _, hashes = string_hashes(np.frombuffer(b"".join(snippets), np.uint8))
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            size = count + WINDOW - 1
            string = hashes[np.repeat(np.cumsum(size) - size, count) + within].view(np.int64)
            yield merge_in_task([[string, string, np.repeat(owner, count), np.repeat(text_key, count),
                                  np.repeat(first, count) + within, np.ones(len(string), np.int64)]])


def repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that a smaller owner also has, by suffix order of the snippets.

    Rows come sorted by ``anchor``; those of one anchor are compared together.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch:
        snippets = rows["snippet"].to_pylist()
        symbols, lengths = symbols_of(snippets, SYMBOL)
        part, length, common = sorted_suffixes(symbols, lengths)
        string, start = part // SYMBOL, part % SYMBOL + SYMBOL * (lengths[part] - length)
        group = np.cumsum(common < WINDOW // SYMBOL) - 1
        owner = rows["owner"].to_numpy()
        least = np.minimum.reduceat(owner[string], np.flatnonzero(np.diff(group, prepend=-1)))[group]
        found = np.flatnonzero((length >= WINDOW // SYMBOL) & (least < owner[string]))
        found = found[np.lexsort((start[found], string[found]))]
        string, start = string[found], start[found]
        opens = np.ones(len(found), bool)
        opens[1:] = (string[1:] != string[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(opens)
        row = string[first]
        return pa.record_batch([owner[row], rows["text_key"].to_numpy()[row], rows["first"].to_numpy()[row] + start[first],
                                np.diff(np.append(first, len(found)))], names=["owner", "text_key", "first", "count"])

    held, size = [], 0
    for batch in batches:
        anchor = batch["anchor"].to_numpy()
        # The last anchor of a batch may go on in the next one.
        ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        if held and len(anchor) and anchor[0] != held[-1]["anchor"][-1].as_py():
            ends = np.append(0, ends)
        at = 0
        for end in ends.tolist():
            if size + end - at >= SNIPPETS_AT_ONCE:
                yield compare(pa.Table.from_batches([*held, batch.slice(at, end - at)]))
                held, size, at = [], 0, end
        if at < batch.num_rows:
            held.append(batch.slice(at))
            size += batch.num_rows - at
    if size:
        yield compare(pa.Table.from_batches(held))


def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its remaining bytes and the runs that were removed."""
    for batch in batches:
        rows = batch["row"]
        kept, removed = [], []
        for text, runs in zip(rows.field("text"), batch["runs"]):
            raw = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
            change = np.zeros(len(raw) + 1, np.int32)
            if runs.is_valid:
                first, count = (runs.values.field(name).to_numpy() for name in ("first", "count"))
                np.add.at(change, first, 1)
                np.add.at(change, first + count + WINDOW - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
            kept.append(raw[~gone].tobytes())
            removed.append([{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])])
        yield pa.record_batch([rows, pa.array(kept, pa.binary()), pa.array(
            removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
            names=["row", "kept", "removed"])


def remove_repeats(documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` (doc_id, text) with ``kept``, the remaining bytes, and ``removed``, runs (start, length).

    A byte goes if a 50-byte string over it also starts in a document with a smaller id.
    All strings are judged on the texts as given. Null texts are empty, rows that share
    an id never clear each other, and rows without an id count as the last ones. Other
    columns stay, except that kept and removed are replaced. Strings that several texts
    may share are written under ``folder``.
    """
    spark, keys = documents.sparkSession, ["text_key", "owner"]
    keyed = documents.drop("kept", "removed").select(F.struct("*").alias("row")).select(
        "row", F.xxhash64(F.coalesce("row.text", F.lit(""))).bitwiseAND(F.lit(SHORT)).alias("text_key"),
        F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)).alias("owner"))
    merged(keyed.select(*keys, F.col("row.text").alias("text")).mapInArrow(anchor_rows, STRINGS_DDL)).write.parquet(
        f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    marked, apart = strings.where("count < 0"), strings.where("count > 0")

    def cut_out(hits: DataFrame, function: Callable, schema: str) -> DataFrame:
        hits = hits.groupBy(*keys).agg(F.collect_list(F.struct("anchor", "first", "count")).alias("hits"))
        texts = keyed.select(*keys, F.col("row.text").alias("text")).dropDuplicates(keys)
        return texts.join(hits, keys).select(*keys, "text", "hits").mapInArrow(function, schema)

    # An anchor in very many surroundings is split into its strings, which lie in different tasks.
    busy = apart.groupBy("anchor").count().where(F.col("count") > SNIPPETS_PER_ANCHOR).select("anchor")
    ordered = (cut_out(apart.join(busy, "anchor", "left_anti"), cut_snippets,
                       "anchor long, owner long, text_key long, first long, snippet binary")
               .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated_strings, RUNS_DDL))
    split = merged(cut_out(apart.join(busy, "anchor", "left_semi"), cut_strings, STRINGS_DDL)).where("count < 0")
    runs = (marked.unionByName(split).withColumn("count", -F.col("count")).select("owner", "text_key", "first", "count")
            .unionByName(ordered).groupBy(*keys).agg(F.collect_list(F.struct("first", "count")).alias("runs")))
    result = StructType([keyed.schema["row"], *StructType.fromDDL(
        "kept binary, removed array<struct<start: bigint, length: bigint>>")])
    return keyed.join(runs, keys, "left").select("row", "runs").mapInArrow(keep_rest, result).select(
        "row.*", "kept", "removed")


def remaining_text(kept: str = "kept", removed: str = "removed") -> Column:
    """``kept`` as text; characters that a removed run cut through are left out, all others stay."""
    # Where runs were removed, as places in the kept bytes.
    cuts = F.aggregate(removed, F.struct(F.lit(0).cast("long").alias("gone"), F.array().cast("array<long>").alias("cuts")),
                       lambda done, run: F.struct((done.gone + run.length).alias("gone"), F.concat(
                           done.cuts, F.array(run.start - done.gone)).alias("cuts"))).cuts
    starts = F.concat(F.array(F.lit(0).cast("long")), cuts)
    ends = F.concat(cuts, F.array(F.octet_length(kept).cast("long")))
    # In Latin-1 each byte is one character, so that a pattern can find incomplete ones.
    part = lambda start, end: F.regexp_replace(
        F.decode(F.substring(kept, (start + 1).cast("int"), (end - start).cast("int")), "ISO-8859-1"),
        r"^[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z", "")
    whole = F.encode(F.array_join(F.zip_with(starts, ends, part), ""), "ISO-8859-1")
    return F.make_valid_utf8(F.when(F.size(removed) > 0, whole).otherwise(F.col(kept)).cast("string"))
