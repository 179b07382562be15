"""SentencePiece ids of whole texts by a batched Viterbi search in numpy.

The pieces come from a SentencePiece model file. The search finds the likeliest pieces
of each word. Words of one length advance together: hashes of all their substrings that
end at a place are looked up in the sorted piece hashes, and the best score and its
piece are kept for each place. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
_WORD = re.compile(r" *[^ ]+| +$")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_BASE = 0x9E3779B97F4A7C15
_CACHED_WORDS = 1_000_000
_LASTING_LENGTH = 8
RANK_SHIFT = 200.0
RESULT = "doc_id long, n_tokens long, ids_crc32 long, decoded string"


def default_pieces() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Encodes and decodes texts; decoding gives back every text exactly.

    The file ranks its pieces by how common they are but has no probabilities. By the
    Zipf-Mandelbrot law these fall as one over the shifted rank, which is the score used
    here. The shift is large enough that one piece always beats two for the same text.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(number) for number in range(model.get_piece_size())]
        self.bytes_of, self.byte_ids, words = [b""] * len(names), np.zeros(256, np.int64), {}
        for number, name in enumerate(names):
            if model.is_byte(number):
                value = int(_BYTE.fullmatch(name)[1], 16)
                self.byte_ids[value], self.bytes_of[number] = number, bytes([value])
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                words[name], self.bytes_of[number] = number, name.replace(SPACE, " ").encode()
        if any(SPACE in name.lstrip(SPACE) for name in words):
            raise ValueError("this model has pieces across words")
        self.longest = max(map(len, words))
        self._powers = np.array([pow(_BASE, n, 1 << 64) for n in range(self.longest + 1)], np.uint64)
        keys = np.array([self._hashes(name)[0, -1] for name in words], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(words.values()))[order]
        ranks = np.argsort(np.argsort([-model.get_score(number) for number in self.ids]))
        self.scores = -np.log(ranks + RANK_SHIFT)
        self.byte_score = -np.log(len(names)) - 10
        self._words: dict[str, bytes] = {}

    def _hashes(self, *words: str) -> np.ndarray:
        """Prefix hashes of words of one length, a column for each number of characters."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        prefix = np.zeros((len(words), points.shape[1] + 1), np.uint64)
        for place in range(points.shape[1]):
            prefix[:, place + 1] = prefix[:, place] * np.uint64(_BASE) + points[:, place] + np.uint64(1)
        return prefix

    def search(self, words: list[str]) -> list[list[int]]:
        """The likeliest ids of each word; all words have the same length."""
        prefix, length = self._hashes(*words), len(words[0])
        best = np.full((len(words), length + 1), -np.inf)
        best[:, 0] = 0
        piece = np.full((len(words), length + 1), -1)
        step = np.ones((len(words), length + 1), np.int64)
        for end in range(1, length + 1):
            # Any character can be spelled out in bytes.
            size = np.array([len(word[end - 1].encode()) for word in words])
            best[:, end] = best[:, end - 1] + self.byte_score * size
            for taken in range(1, min(end, self.longest) + 1):
                keys = prefix[:, end] - prefix[:, end - taken] * self._powers[taken]
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                score = np.where(self.keys[at] == keys, best[:, end - taken] + self.scores[at], -np.inf)
                better = score > best[:, end]
                best[better, end] = score[better]
                piece[better, end], step[better, end] = self.ids[at[better]], taken
        found = []
        for word, pieces, steps in zip(words, piece.tolist(), step.tolist()):
            ids, end = [], length
            while end:
                ids[:0] = [pieces[end]] if pieces[end] >= 0 else self.byte_ids[list(word[end - 1].encode())].tolist()
                end -= steps[end]
            found.append(ids)
        return found

    def _learn(self, words: set[str]) -> None:
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            for at in range(0, len(group), size := max(1, 200_000 // length)):
                part = group[at:at + size]
                # A space becomes the space mark; a mark in the text itself has no piece.
                marked = [word.replace(SPACE, "\0").replace(" ", SPACE) for word in part]
                for word, shown, ids in zip(part, marked, self.search(marked)):
                    if "\0" in shown:
                        zero, mark = int(self.byte_ids[0]), self.byte_ids[list(SPACE.encode())].tolist()
                        sources = iter(char for char in word if char in ("\0", SPACE))
                        ids = [new for old in ids for new in (
                            mark if old == zero and next(sources) == SPACE else [old])]
                    self._words[word] = np.array(ids, "<u2").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a space is put before it, as the model expects. Null counts as empty."""
        cut = [_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self._words) > _CACHED_WORDS:
            self._words = {word: ids for word, ids in self._words.items() if len(word) <= _LASTING_LENGTH}
        self._learn({word for words in cut for word in words}.difference(self._words))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u2") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode()


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and model file."""
    return PieceEncoder(path)


def encode_and_decode(documents: DataFrame, model: str) -> DataFrame:
    """Encode every whole text of ``documents`` (doc_id, text) and decode its ids again.

    Each row gives the number of ids, their crc32 as little-endian unsigned 32-bit
    integers, and the text decoded from them. Null texts count as empty and have no ids;
    repeated rows are encoded one by one and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode(part["text"].to_pylist())
                yield pa.record_batch([
                    part["doc_id"], pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()),
                    pa.array([encoder.decode(x) for x in ids], pa.string())],
                    names=["doc_id", "n_tokens", "ids_crc32", "decoded"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, RESULT)
