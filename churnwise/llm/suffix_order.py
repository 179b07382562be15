"""Sorting the suffixes of many short strings at once, one column of symbols per round.

The collection's Burrows-Wheeler transform starts from the empty suffixes. Each round
puts the next symbol to the left of every string's newest suffix, finds where the longer
suffixes belong from symbol ranks alone, and inserts them. Common prefixes of neighbours
follow from those of the suffixes they extend.
"""

from __future__ import annotations

import numpy as np

ENDED = -1


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest value in each range, both ends included."""
    order = np.argsort(-first, kind="stable")
    # In falling order, what lies between two ranges costs nothing.
    bounds = np.stack([first[order], last[order] + 1], axis=1).ravel()
    found = np.zeros(len(first), values.dtype)
    found[order] = np.minimum.reduceat(np.append(values, values.dtype.type(0)), bounds)[::2]
    return found


def symbols_of(strings: list[bytes], width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Strings as rows of symbols, each the rank of ``width`` bytes, and their numbers of symbols.

    A string gives ``width`` rows, which begin at its first bytes, so that each place
    starts a symbol in one of them.
    """
    sizes = np.array([len(string) for string in strings])
    raw = np.frombuffer(b"".join(strings) + bytes(width), np.uint8).astype(np.int64)
    codes = np.zeros(len(raw) - width + 1, np.int64)
    for at in range(width):
        codes = codes << 8 | raw[at:at + len(codes)]
    phase = np.tile(np.arange(width), len(strings))
    lengths = np.maximum(np.repeat(sizes, width) - phase, 0) // width
    rounds = np.arange(lengths.max())
    places = (np.repeat(np.cumsum(sizes) - sizes, width) + phase)[:, None] + width * rounds
    is_held = rounds < lengths[:, None]
    values, ranks = np.unique(codes[places[is_held]], return_inverse=True)
    # Sorting is fastest for short integers.
    symbols = np.full(is_held.shape, ENDED, np.int16 if len(values) < 1 << 15 else np.int32)
    symbols[is_held] = ranks
    return symbols, lengths


def sorted_suffixes(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes in order: their row, their length, and the prefix shared with the one before."""
    count = len(lengths)
    newest = np.arange(count)
    columns = {"symbol": np.full(count, ENDED, symbols.dtype), "common": np.zeros(count, np.uint16),
               "string": np.arange(count, dtype=np.int32), "length": np.zeros(count, np.uint16)}
    for done in range(symbols.shape[1]):
        active = np.flatnonzero(lengths > done)
        columns["symbol"][newest[active]] = symbols[active, lengths[active] - done - 1]
        columns, newest[active] = insert_round(columns, newest[active], active, done + 1, count)
    return tuple(columns[name][count:] for name in ("string", "length", "common"))


def insert_round(columns: dict[str, np.ndarray], newest: np.ndarray, strings: np.ndarray, length: int,
                 count: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Insert the extension of each row in ``newest``; return the columns and the new rows' places."""
    symbol, common = columns["symbol"], columns["common"]
    # Extending keeps the order among equal symbols, so a stable sort ranks all extensions.
    extended = np.argsort(symbol, kind="stable")[np.count_nonzero(symbol == ENDED):]
    is_new = np.zeros(len(symbol), bool)
    is_new[newest] = True
    fresh = is_new[extended]
    # A new suffix changes what it shares with its neighbours on both sides.
    touched = np.flatnonzero(fresh[1:] | fresh[:-1]) + 1
    touched = touched[symbol[extended[touched]] == symbol[extended[touched - 1]]]
    shared = np.zeros(len(extended), np.uint16)
    shared[~fresh] = common[count:]
    first_of_symbol = np.flatnonzero(np.diff(symbol[extended], prepend=ENDED))
    shared[first_of_symbol] = 0
    if len(touched):
        shared[touched] = range_minima(common, extended[touched - 1] + 1, extended[touched]) + 1
    places = np.zeros(len(symbol), np.int64)
    places[extended] = np.arange(len(extended)) + count

    def merged(name: str, new: np.ndarray | int) -> np.ndarray:
        column = np.empty(count + len(extended), columns[name].dtype)
        column[:count] = columns[name][:count]
        rest = column[count:]
        rest[~fresh] = columns[name][count:]
        rest[fresh] = new
        return column

    owner = np.zeros(len(symbol), np.int32)
    owner[newest] = strings
    return {"symbol": merged("symbol", ENDED), "common": np.concatenate([common[:count], shared]),
            "string": merged("string", owner[extended[fresh]]), "length": merged("length", length)}, places[newest]
