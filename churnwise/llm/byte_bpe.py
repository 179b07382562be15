"""Byte-level BPE encoding of whole texts, one word at a time.

A byte-level BPE never merges across the start of a word that follows a space, so
a text can be cut there and each distinct word encoded once. Ids are those of
encoding the text in one call.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

# A space before a visible Latin character always starts a new piece.
_WORD_START = re.compile(r" (?=[!-~¡-ɏ])")
_CACHED_WORDS = 1_000_000
_LASTING_LENGTH = 8
END_OF_TEXT = 0


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteBpe:
    """Encodes texts to little-endian 16-bit ids; strings of special tokens are plain text."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("ids of this vocabulary do not fit into 16 bits")
        # Byte-level pieces have one character per byte.
        self._id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for piece, number in vocabulary.items():
            self._id_bytes[number] = len(piece)
        self._words: dict[str, bytes] = {}

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u2")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in runs of one call each and cut the ids at word ends."""
        for at in range(0, len(words), 200):
            run = words[at:at + 200]
            parts = [" " + word for word in run]
            ids = self._plain("".join(parts))
            word_ends = np.cumsum([len(part.encode()) for part in parts])
            cuts = np.searchsorted(np.cumsum(self._id_bytes[ids]), word_ends) + 1
            raw, start = ids.tobytes(), 0
            for word, cut in zip(run, cuts.tolist()):
                self._words[word] = raw[2 * start:2 * cut]
                start = cut

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text with the end id appended; null counts as empty."""
        cut = [_WORD_START.split(text or "") for text in texts]
        if len(self._words) > _CACHED_WORDS:
            self._words = {w: ids for w, ids in self._words.items() if len(w) <= _LASTING_LENGTH}
        self._learn(list({word for words in cut for word in words[1:]}.difference(self._words)))
        end = np.array([END_OF_TEXT], "<u2").tobytes()
        return [np.frombuffer(self._plain(words[0]).tobytes()
                              + b"".join(map(self._words.__getitem__, words[1:])) + end, "<u2")
                for words in cut]


@functools.cache
def encoder(path: str) -> ByteBpe:
    """One encoder per worker process and file, so cached words outlive a task."""
    return ByteBpe(path)


def text_slices(texts: list[str | None], characters: int = 4_000_000) -> list[tuple[int, int]]:
    """Row ranges of at most this many characters each (one longer text stands alone)."""
    slices, start, held = [], 0, 0
    for row, text in enumerate(texts):
        if held and held + len(text or "") > characters:
            slices.append((start, row))
            start, held = row, 0
        held += len(text or "") + 1
    return slices + [(start, len(texts))] if texts else slices
