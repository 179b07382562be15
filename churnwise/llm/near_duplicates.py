"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

Each register of a sketch keeps, for one part of the hash space, the leading zeros and
some mantissa bits of the smallest shingle hash. Texts that agree in a band of registers
are candidates; those whose estimated likeness, corrected for chance collisions, can
reach the threshold are compared exactly.

Equal sets count as one node. First every node is compared with its likest companion and
with the smallest one that is surely alike. Then, inside each band's groups, all candidate
pairs are compared that the links found so far leave in different components; pairs
inside a component can't change the result. Sketches with more registers tell these
apart, so that few texts are compared in vain. They are made only for rows that the first
sketches leave with a companion in their group.

Texts of one template fill large groups without being alike. Alike texts also share one of
their rarest shingles, so a large group is split by these. Only texts whose rarest
shingles are still common meet within their band, in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import components

WORDS = 5
LEAST_PERCENT = 75
REGISTER_BITS, MANTISSA_BITS = 7, 10
REGISTERS, BAND = 1 << REGISTER_BITS, 4
FINE_BITS = 10              # registers of the sketches that tell later pairs apart
SURELY_ALIKE = 0.8          # an estimate that is seldom wrong about the threshold
SMALLEST = -1.0             # stands for the estimate of a row's smallest companion
ACCOMPANIED = -2.0          # marks a row (node, bucket) that may be alike to another one of its group
GROUP_ROWS = 1024           # larger groups are split
RARITY_BITS = 16            # shingles are counted by so many bits of their hash
SKETCHES = "doc_id long, text_key long, n_shingles long, node long, registers binary"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20240101)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, np.uint64)
_BASE, _NEXT_WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.full(1 << 12, _BASE), dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of five words; of all words if there are fewer.

    Words are separated by ASCII white space, with A-Z in lower case.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    turns = (2 * (place >> 12) + 1).astype(np.uint64)
    words = mixed(np.add.reduceat(_BYTE_VALUE[raw[inside]] * _POWERS[place & 4095] * turns, starts))
    run = min(WORDS, len(words))
    total = np.zeros(len(words) - run + 1, np.uint64)
    for word in range(run):
        total = total * _NEXT_WORD + words[word:len(words) - run + 1 + word]
    return np.unique(mixed(total + np.uint64(run)))


def sketch(hashes: np.ndarray, bits: int = REGISTER_BITS) -> np.ndarray:
    """HyperMinHash registers of a set: leading zeros and mantissa of each part's smallest hash."""
    registers = np.zeros(1 << bits, np.uint16)
    part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    used, first = np.unique(part, return_index=True)      # hashes are sorted
    rest = (hashes[first] << np.uint64(bits)) | np.uint64(1)
    zeros = np.minimum(53 - np.frexp((rest >> np.uint64(11)).astype(float))[1], 50).astype(np.int64)
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    registers[used] = ((zeros + 1) << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.uint16)
    return registers


def keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("cast(doc_id as long) doc_id", "text", "xxhash64(text) text_key")


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Set size, set hash (``node``) and registers of each row of ``documents`` (doc_id, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, registers = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                nodes.append(int(mixed(np.array([np.bitwise_xor.reduce(found), found.sum(dtype=np.uint64)],
                                                np.uint64)).sum(dtype=np.uint64).astype(np.int64)))
                registers.append(sketch(found).tobytes())
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                   pa.array(registers, pa.binary())],
                                  names=["doc_id", "text_key", "n_shingles", "node", "registers"])

    return keyed_texts(documents).mapInArrow(read, SKETCHES)


def fine_sketches(texts: DataFrame) -> DataFrame:
    """Set size and fine registers of each row of ``texts`` (node, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, registers = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                registers.append(sketch(found, FINE_BITS).tobytes())
            yield pa.record_batch([batch["node"], pa.array(sizes, pa.int64()), pa.array(registers, pa.binary())],
                                  names=["node", "n", "registers"])

    return texts.select("node", "text").mapInArrow(read, "node long, n long, registers binary")


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` (node, text) have each beginning of a hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount((shingles(text.as_py()) >> np.uint64(64 - RARITY_BITS)).astype(np.int64),
                                     minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.record_batch([slot, total[slot]], names=["slot", "total"])

    found = texts.select("text").mapInArrow(count, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    counts, found = np.zeros(1 << RARITY_BITS, np.int64), found.toPandas()
    counts[found["slot"].to_numpy(np.int64)] = found["total"]
    return counts


def rarest_shingles(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Rows (node, component, shingle, leads): the shingles of which alike ``texts`` (node, component, text) share at least one.

    All texts order their shingles in the same way, rare ones first. Were the first ones of
    two texts all different, too few others would be left to be alike. In the smaller
    text of a pair, the common one is among fewer shingles, those that ``leads`` marks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, text in zip(batch["node"].to_pylist(), batch["component"].to_pylist(), batch["text"]):
                found = shingles(text.as_py())
                n = len(found)
                first = n + 1 + -LEAST_PERCENT * n // 100
                leading = n + 1 + -2 * LEAST_PERCENT * n // (100 + LEAST_PERCENT)
                order = np.lexsort((found, counts[(found >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]))[:first]
                yield pa.record_batch([np.full(len(order), node), np.full(len(order), component), found[order].view(np.int64),
                                       pa.array(np.arange(len(order)) < leading)], names=["node", "component", "shingle", "leads"])

    return texts.select("node", "component", "text").mapInArrow(read, "node long, component long, shingle long, leads boolean")


def block_pairs(groups: DataFrame) -> DataFrame:
    """Deal rows (bucket, node, component, resting) into blocks that hold each pair of a bucket once.

    Pairs of two resting rows are left out. In a block, rows of equal ``apart`` have met elsewhere.
    """
    half = GROUP_ROWS // 2
    sizes = groups.groupBy("bucket").agg(F.ceil(F.count_if(~F.col("resting")) / half).alias("moving"),
                                         F.ceil(F.count_if("resting") / half).alias("still"))
    place = F.xxhash64("node", "bucket")
    parts = groups.join(sizes.where("moving > 0"), "bucket").withColumn("part", F.when(
        F.col("resting"), F.col("moving") + F.pmod(place, F.greatest("still", F.lit(1)))).otherwise(F.pmod(place, "moving")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("resting"), 0).otherwise(F.col("still")) + F.col("moving") - 1)
    return parts.withColumn("other", F.explode(others)).select(
        "bucket", "node", "component",
        (F.least("part", "other") * (F.col("moving") + F.col("still")) + F.greatest("part", "other")).alias("block"),
        F.when(F.col("part") == F.col("other"), F.col("node")).otherwise(F.col("part")).alias("apart"))


def split_groups(crowded: DataFrame, rarest: DataFrame) -> DataFrame:
    """Blocks for large groups (bucket, node, component, largest), by their texts' ``rarest`` shingles."""
    shared = (rarest.groupBy("shingle").agg(F.count("*").alias("rows"), F.max("leads").alias("led"),
                                           (F.min("component") != F.max("component")).alias("mixed"))
              .where("rows > 1 and led and mixed").select("shingle", "rows"))
    met = rarest.join(shared, "shingle")
    rare = met.where(F.col("rows") <= GROUP_ROWS).select(
        F.col("shingle").alias("bucket"), "node", "component", F.lit(-1).cast("long").alias("block"),
        F.col("node").alias("apart"))
    common = met.where(F.col("rows") > GROUP_ROWS).groupBy("node").agg(F.max("leads").alias("leads"))
    rest = crowded.join(common, "node")
    # No pair is needed inside the largest component, nor among rows that don't lead.
    inside, follows = F.col("component") == F.col("largest"), ~F.col("leads")
    sides = rest.groupBy("bucket").agg((F.count_if(inside) >= F.count_if(follows)).alias("by_component"))
    return rare.unionByName(block_pairs(rest.join(sides, "bucket").withColumn(
        "resting", F.when(F.col("by_component"), inside).otherwise(follows))))


def can_be_alike(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimated likeness of sketch pairs, and whether four deviations more reach the threshold, or five.

    Registers sample the union of both sets without replacement: the more of it they
    hold, the smaller the deviation. Two sets at the threshold have the union used here.
    """
    used = np.maximum(((left | right) != 0).sum(axis=1), 1)
    equal = ((left == right) & (left != 0)).sum(axis=1)
    ratio = n_left / n_right
    by_chance = 0.1699 * left.shape[1] / 2 ** MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    estimate = np.clip((equal - by_chance) / used, 0, 1)
    least = LEAST_PERCENT / 100
    unseen = np.maximum(1 - used * (1 + least) / (n_left + n_right), 1 / used)
    deviation = np.sqrt(least * (1 - least) / used * unseen)
    sizes = 100 * np.minimum(n_left, n_right) >= LEAST_PERCENT * np.maximum(n_left, n_right)
    return estimate, (estimate >= least - 4 * deviation) & sizes, (estimate >= least - 5 * deviation) & sizes


def pairs_in_groups(members: DataFrame, across: bool) -> DataFrame:
    """Candidate pairs among rows (bucket, block, node, n, registers, component, apart).

    With ``across``, all pairs that differ in component and ``apart``, by fine registers; else each row's likest one, and
    its smallest one that is surely alike. In a large group of copies the smallest are
    the same few for all, so that these links leave few components. Rows (node, bucket, ``ACCOMPANIED``)
    then tell which ones may be alike to any other of their block.
    """
    width = 1 << FINE_BITS if across else REGISTERS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # The last group of a batch may go on in the next one.
            bucket, block = batch["bucket"].to_numpy(), batch["block"].to_numpy()
            earlier = np.flatnonzero((bucket != bucket[-1:]) | (block != block[-1:]))
            cut = int(earlier.max(initial=-1)) + 1
            if cut:
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(pa.Table.from_batches(held))

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, block, node, n, component, apart = (
            rows[c].to_numpy() for c in ("bucket", "block", "node", "n", "component", "apart"))
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, width)
        best, companion, smallest = np.full(len(node), -1.0), node.copy(), node.copy()
        accompanied = np.zeros(len(node), bool)
        for distance in range(1, len(node)):
            left = np.flatnonzero((bucket[distance:] == bucket[:-distance]) & (block[distance:] == block[:-distance]))
            if not len(left):
                break
            right = left + distance
            if across:
                new = (component[left] != component[right]) & (apart[left] != apart[right])
                left, right = left[new], right[new]
            for at in range(0, len(left), 5000):
                a, b = left[at:at + 5000], right[at:at + 5000]
                estimate, near, possible = can_be_alike(registers[a], registers[b], n[a], n[b])
                accompanied[a[possible]] = accompanied[b[possible]] = True
                a, b, estimate = a[near], b[near], estimate[near]
                if across and len(a):
                    yield pa.record_batch([pa.array(node[a]), pa.array(node[b]), pa.array(estimate)],
                                          names=["a", "b", "estimate"])
                sure = estimate >= SURELY_ALIKE
                smallest[b[sure]] = node[a[sure]]        # rows come in order of node
                for row, other in ((a, b), (b, a)):
                    better = estimate > best[row]
                    best[row[better]], companion[row[better]] = estimate[better], node[other[better]]
        if not across:
            for other, estimate in ((companion, best), (smallest, np.full(len(node), SMALLEST))):
                found = other != node
                yield pa.record_batch([node[found], other[found], estimate[found]], names=["a", "b", "estimate"])
            yield pa.record_batch([node[accompanied], bucket[accompanied], np.full(accompanied.sum(), ACCOMPANIED)],
                                  names=["a", "b", "estimate"])

    return (members.select("bucket", "block", "node", "n", "registers", "component", "apart")
            .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "node")
            .mapInArrow(find, "a long, b long, estimate double"))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are alike enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, keep = (None, None), []
            for a, left, right in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
                last = last if last[0] == a else (a, shingles(left.as_py()))
                other = shingles(right.as_py())
                common = len(np.intersect1d(last[1], other, assume_unique=True))
                keep.append(100 * common >= LEAST_PERCENT * (len(last[1]) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, folder: str) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, component, text_key), one per row of ``documents``.

    ``component_id`` is the smallest doc_id that links reach, the row's own included;
    ``component`` numbers the component and ``text_key`` is the text's xxhash64.
    Texts without words (null and empty ones too) are linked with nothing. Rows without
    an id take part and can't name a component; other columns are ignored. Intermediate
    tables are written under ``folder``.
    """
    spark = documents.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(sketch_documents(documents), "sketches")
    nodes = (rows.where("n_shingles > 0").groupBy("node")
             .agg(F.first("n_shingles").alias("n"), F.first("registers").alias("registers"),
                  F.min(F.struct("doc_id", "text_key")).alias("example")))
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda band: F.struct(
        band.alias("band"), F.substring("registers", band * 2 * BAND + 1, F.lit(2 * BAND)).alias("part")))
    in_use = F.filter(bands, lambda band: band.part != F.lit(bytes(2 * BAND)))
    keyed = nodes.select("node", F.explode(F.transform(in_use, lambda b: F.xxhash64(b.band, b.part))).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keyed.join(shared, "bucket"), "members")
    nodes = stored(nodes.join(members.select("node").distinct(), "node"), "nodes")
    sketches = nodes.select("node", "n", "registers")
    own_block = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("size") / GROUP_ROWS))
    grouped = members.select("*", own_block.alias("block"), F.lit(0).cast("long").alias("component"),
                             F.col("node").alias("apart"))
    companions = stored(pairs_in_groups(grouped.join(sketches, "node"), across=False), "companions")
    # Other nodes are alike to none, and their texts aren't needed again.
    open_nodes = companions.select(F.col("a").alias("node")).unionByName(members.where(F.col("size") > GROUP_ROWS).select("node"))
    example = nodes.join(open_nodes.distinct(), "node", "left_semi").select("node", "example.*").alias("e")
    texts = stored(keyed_texts(documents).alias("t").join(example, F.expr("t.text_key = e.text_key and t.doc_id <=> e.doc_id"))
                   .select("node", "text"), "texts")
    likest = (companions.where(F.col("estimate") != ACCOMPANIED)
              .groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("likest"),
                                F.min(F.when(F.col("estimate") == SMALLEST, F.col("b"))).alias("smallest"))
              .select("a", F.explode(F.array_distinct(F.array("likest", "smallest"))).alias("b")).where("b is not null"))
    links = stored(confirmed(likest, texts), "first_links")

    found = components(links, f"{folder}/first_components")
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (placed.groupBy("bucket", "component").count().groupBy("bucket")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1"))
    mixed = stored(placed.join(largest, "bucket"), "mixed_groups")
    # Groups of this size have met as a whole.
    accompanied = companions.where(F.col("estimate") == ACCOMPANIED).select(F.col("a").alias("node"), F.col("b").alias("bucket"))
    dealt = mixed.where(F.col("size") <= GROUP_ROWS).join(accompanied, ["node", "bucket"], "left_semi").select(
        "bucket", "node", "component", F.lit(0).cast("long").alias("block"), F.col("node").alias("apart"))
    crowded = mixed.where(F.col("size") > GROUP_ROWS)
    if not crowded.isEmpty():
        crowd = texts.join(crowded.select("node", "component").distinct(), "node")
        rarest = stored(rarest_shingles(crowd, shingle_counts(crowd)), "rarest_shingles")
        dealt = dealt.unionByName(split_groups(crowded, rarest))
    dealt = stored(dealt, "dealt")
    fine = fine_sketches(texts.join(dealt, "node", "left_semi"))
    across = pairs_in_groups(dealt.join(fine, "node"), across=True).select("a", "b").distinct()
    more = stored(confirmed(across, texts), "more_links")

    # The later links join components of the first ones, a much smaller graph.
    part_of = lambda name: placed.select(F.col("node").alias(name), F.col("component").alias(f"{name}_part")).distinct()
    joined = components(more.join(part_of("a"), "a").join(part_of("b"), "b")
                        .select(F.col("a_part").alias("a"), F.col("b_part").alias("b")), f"{folder}/components")
    joined = joined.select(F.col("node").alias("part"), F.col("component").alias("whole"))
    named = (rows.join(found, "node", "left").withColumn("part", F.coalesce("component", "node"))
             .join(joined, "part", "left").withColumn("component", F.coalesce("whole", "part")))
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "component", "text_key")


def without_near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the smallest id.

    Every text without words stays.
    """
    groups = near_duplicate_groups(documents, folder)
    first = (groups.where("n_shingles > 0").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select("first.*"))
    kept = first.select("doc_id", "text_key").unionByName(
        groups.where("n_shingles = 0").select("doc_id", "text_key").distinct()).alias("k")
    texts = documents.select(F.struct("*").alias("row")).alias("d")
    matches = F.expr("xxhash64(d.row.text) = k.text_key and cast(d.row.doc_id as long) <=> k.doc_id")
    return texts.join(kept, matches, "left_semi").dropDuplicates(["row"]).select("row.*")
