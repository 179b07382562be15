"""Drawing documents that resemble a target collection, by hashed n-gram importance.

Runs of one to three words are counted in hash buckets, over all documents and over the
target texts. A document's weight is the log ratio of the two bucket frequencies, summed
over its n-grams. Gumbel noise on the weights makes the highest scores a sample without
replacement in proportion to importance.

Texts are scanned once, with overlapping matches: separators become single spaces, and
every match that starts at a word's first byte is one n-gram, ready to be hashed. The
buckets found are kept as two bytes each, so counting and weighing don't read texts again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import positions

BUCKETS = 10_000
LONGEST = 3                 # words in an n-gram
LEAST_WORDS = 20            # shorter documents are never drawn
PERCENT = 5
SEED = 42
_FEATURES = "doc_id long, n_words long, buckets binary"
# ASCII capitals become small letters; other ASCII bytes than letters and digits separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_NGRAMS = [regex.compile(rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * more) for more in range(LONGEST)]


def ngram_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words in a text, and the hash bucket of each of its n-grams."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    spaced = b" ".join(words)
    found = [np.fromiter(map(zlib.crc32, map(itemgetter(0), ngram.finditer(spaced, overlapped=True))), np.uint32)
             for ngram in _NGRAMS]
    return len(words), (np.concatenate(found) % BUCKETS).astype("<u2")


def with_buckets(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, buckets) of ``documents``; buckets are 16-bit little-endian numbers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, buckets = [], []
            for text in batch.column("text"):
                n, found = ngram_buckets(text.as_py())
                n_words.append(n)
                buckets.append(found.tobytes())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                   pa.array(buckets, pa.binary())], names=["doc_id", "n_words", "buckets"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _FEATURES)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column("buckets"):
                total += np.bincount(np.frombuffer(buckets.as_py(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in (features.select("buckets").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target to source frequency, per bucket."""
    of_source, of_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_source / ((s + 1) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(buckets.as_py(), "<u2") for buckets in batch.column("buckets")]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([int(gains[x].sum()) for x in found], pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id, seed: int = SEED):
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(part)))


def draw(documents: DataFrame, target: DataFrame, folder: str, percent: int = PERCENT,
         least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with enough words, those most like ``target`` preferred.

    ``documents`` has doc_id and text, ``target`` text; further columns are ignored. Every
    row comes back as (doc_id, n_features, weight, score, rank); rank is null unless drawn.
    Null and empty texts have no n-grams and weigh 0. Repeated rows are separate documents
    and share their score; ties go to the smaller id, null before all. An empty target
    leaves only the source frequencies to weigh by; no documents give no rows.
    """
    spark = documents.sparkSession
    with_buckets(documents).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    wanted = with_buckets(target.select(F.lit(0).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))
    weighed = with_weights(features, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    weighed.withColumn("eligible", F.col("n_words") >= least_words).write.parquet(f"{folder}/weights")
    weighed = spark.read.parquet(f"{folder}/weights")
    drawn = percent * weighed.where("eligible").count() // 100
    placed, _ = positions(weighed, [F.desc("eligible"), F.desc("score"), F.asc_nulls_first("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
