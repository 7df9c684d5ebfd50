"""Words of a text and 64-bit hashes of words and of runs of words, for Arrow functions.

Working on UTF-8 bytes keeps lower-casing to A-Z and splitting to ASCII characters by
construction, and lets whole texts be split and hashed as arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)
# Bytes of alphanumeric words: digits, letters and every byte of a non-ASCII character.
ALNUM = ((_LOWER >= 0x30) & (_LOWER <= 0x39)) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | (_LOWER >= 0x80)
# Bytes of space-separated words: all but space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))

_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def texts_of(column: pa.Array):
    """The texts of an Arrow string column one by one as bytes, null as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first powers of the hash's base and of its inverse; kept, and doubled when a text is longer."""
    while len(_POWERS[0]) < n:
        size = len(_POWERS[0])
        for k, base in enumerate((_BASE, _INVERSE)):
            _POWERS[k] = np.concatenate([_POWERS[k], _POWERS[k] * np.uint64(pow(base, size, 1 << 64))])
    return _POWERS


def split_words(text: bytes, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, and where it starts and ends in ``text``.

    ``kind`` tells which bytes belong to words.  A word's hash is a polynomial in its bytes, read off
    running sums over the whole text.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts, ends


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return mix(out)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    hashes = split_words(text, NOT_SPACE)[0]
    found = np.sort(hash_windows(hashes, min(size, max(1, len(hashes)))))  # faster than np.unique
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
