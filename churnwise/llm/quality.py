"""Text quality by a small convolutional network over bytes, in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover it to the end. Learned
filters slide over each chunk and the strongest response of each filter is kept. The
mean of these responses over all chunks gives one probability through a hidden layer.
"""

from __future__ import annotations

import functools
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

CHUNK, OVERLAP = 512, 64
BYTE_SIZE, FILTER_WIDTH, FILTER_STEP, FILTERS, HIDDEN = 8, 8, 2, 32, 16
TRAINING_ROWS = 6000        # labelled documents that the network is fitted on, at most
TRAINING_CHUNKS = 6         # chunks of each, evenly spaced over the text
STEPS, BATCH, RATE = 1100, 64, 0.004
ACCEPTED = 0.3


def chunks_of(text: str | None) -> np.ndarray:
    """Overlapping chunks of a text's bytes, the last filled up with zeros; one for an empty text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(raw) - OVERLAP) // step))
    padded = np.zeros(count * step + OVERLAP, np.uint8)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


class ByteNetwork:
    """The network's weights, its responses and its fitting."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        wide = BYTE_SIZE * FILTER_WIDTH
        self.weights = {
            "bytes": draw(256, BYTE_SIZE, scale=0.5), "filters": draw(wide, FILTERS, scale=wide ** -0.5),
            "shift": np.zeros(FILTERS, np.float32), "hidden": draw(FILTERS, HIDDEN, scale=FILTERS ** -0.5),
            "hidden_shift": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN, scale=HIDDEN ** -0.5),
            "out_shift": np.zeros(1, np.float32)}

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it lies."""
        w = self.weights
        embedded = w["bytes"][chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, BYTE_SIZE * FILTER_WIDTH, axis=1)[:, ::BYTE_SIZE * FILTER_STEP]
        responses = windows.reshape(-1, BYTE_SIZE * FILTER_WIDTH) @ w["filters"]
        responses = responses.reshape(len(chunks), -1, FILTERS)
        return np.maximum(responses.max(axis=1) + w["shift"], 0), responses

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_shift"], 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_shift"], -30, 30))), hidden

    def gradients(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Cross-entropy gradients for documents whose chunks are grouped by ``owner``."""
        w, counts = self.weights, np.bincount(owner)[:, None]
        strongest, responses = self.respond(chunks)
        pooled = np.add.reduceat(strongest, np.searchsorted(owner, np.arange(len(labels)))) / counts
        score, hidden = self.combine(pooled.astype(np.float32))
        error = ((score - labels) / len(labels)).astype(np.float32)
        to_hidden = error[:, None] * w["out"] * (hidden > 0)
        to_chunk = ((to_hidden @ w["hidden"].T) / counts)[owner] * (strongest > 0)
        # Only the byte window where a filter responded most takes part.
        at = responses.argmax(axis=1) * FILTER_STEP
        window = chunks[np.arange(len(chunks))[:, None, None], at[:, :, None] + np.arange(FILTER_WIDTH)]
        embedded = w["bytes"][window].reshape(len(chunks), FILTERS, -1)
        to_bytes = (to_chunk[:, :, None] * w["filters"].T).reshape(-1, BYTE_SIZE)
        by_byte = np.stack([np.bincount(window.ravel(), to_bytes[:, i], 256) for i in range(BYTE_SIZE)], axis=1)
        return {"bytes": by_byte, "filters": np.einsum("cf,cfw->wf", to_chunk, embedded),
                "shift": to_chunk.sum(axis=0), "hidden": pooled.T @ to_hidden,
                "hidden_shift": to_hidden.sum(axis=0), "out": hidden.T @ error, "out_shift": error.sum(keepdims=True)}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> ByteNetwork:
        """Fit on the chunks of labelled texts by Adam in random batches."""
        random, step = np.random.default_rng(seed), 0
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        epochs = -(-STEPS * BATCH // len(texts))
        for epoch in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                rows, step = order[at:at + BATCH], step + 1
                owner = np.repeat(np.arange(len(rows)), [len(texts[row]) for row in rows])
                found = self.gradients(np.concatenate([texts[row] for row in rows]), owner, labels[rows])
                rate = RATE * (1 - epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                for name, gradient in found.items():
                    first[name] += 0.1 * (gradient - first[name])
                    second[name] += 0.001 * (gradient ** 2 - second[name])
                    self.weights[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each whole text, 128 chunks in memory at a time."""
        pooled, counts = np.zeros((len(texts), FILTERS), np.float32), np.zeros((len(texts), 1), np.float32)
        held: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> None:
            if held:
                np.add.at(pooled, owners, self.respond(np.concatenate(held))[0])
                held.clear()
                owners.clear()

        for number, text in enumerate(texts):
            chunks = chunks_of(text)
            counts[number] = len(chunks)
            for at in range(0, len(chunks), 128):
                part = chunks[at:at + 128]
                if len(owners) + len(part) > 128:
                    flush()
                held.append(part)
                owners.extend([number] * len(part))
        flush()
        return self.combine(pooled / counts)[0] if texts else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """The fifth of the ids that is kept from training, by the checksum of their text form."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(True))


def fit_network(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | float:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels are ignored. Without
    both labels there is nothing to tell apart, and the smoothed share of good ones is
    returned as every text's score.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [chunks_of(text.as_py()) for text in batch.column("text")]
            kept = [chunks[np.unique(np.linspace(0, len(chunks) - 1, TRAINING_CHUNKS).astype(int))].tobytes()
                    for chunks in texts]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(kept, pa.binary())],
                                  names=["doc_id", "quality", "chunks"])

    found = sorted(tuple(row) for row in documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
                   .mapInArrow(sample, "doc_id long, quality int, chunks binary").limit(2 * rows).collect())
    truth = np.array([quality for _, quality, _ in found], np.float32)
    if len(set(truth.tolist())) < 2:
        return float((truth.sum() + 1) / (len(truth) + 2))
    return ByteNetwork().fit([np.frombuffer(raw, np.uint8).reshape(-1, CHUNK) for *_, raw in found], truth)


@functools.lru_cache(maxsize=2)
def _unpacked(packed: bytes) -> ByteNetwork | float:
    return pickle.loads(zlib.decompress(packed))


def with_quality(documents: DataFrame, network: ByteNetwork | float) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, to every row.

    Only the text is looked at. Null texts count as empty, and an empty text is one
    chunk of zeros. A column named score is replaced.
    """
    packed = zlib.compress(pickle.dumps(network))
    kept = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _unpacked(packed)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            scores = np.full(len(texts), model) if isinstance(model, float) else model.score(texts)
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())],
                                  names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType())]))
