"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its prefixes, so the
hash of any span is one subtraction.  That answers whether two spans are equal,
finds the longest common extension of two positions by binary search, and gives
the hash of every window of a text, from which its fingerprint is drawn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.llm.personal_data import bind

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 998_244_353)
WINDOW = 12
SLOTS = 128
EMPTY = 0xFFFF

# Code points hashed at a time: bounds memory, whatever the length of a text.
CHUNK = 1 << 18


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    out = np.ones(1, np.int64)
    while len(out) < count:
        step = pow(base, len(out), prime)
        out = np.concatenate((out, out * step % prime))
    return out[:count]


_UP = [_powers(b, p, CHUNK + WINDOW) for b, p in zip(BASES, PRIMES)]
_DOWN = [_powers(pow(b, -1, p), p, CHUNK + WINDOW) for b, p in zip(BASES, PRIMES)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


class PrefixHashes:
    """Prefix arrays of one text under two moduli (62 bits together)."""

    def __init__(self, text: str) -> None:
        codes = code_points(text) + 1
        self.size = len(codes)
        self._arrays = []
        for base, prime in zip(BASES, PRIMES):
            terms = codes * _powers(base, prime, max(1, self.size))[:self.size] % prime
            self._arrays.append(np.concatenate(([0], np.cumsum(terms))) % prime)

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of the code points from start to end, end exclusive, wherever they stand."""
        return tuple(int(a[end] - a[start]) % p * pow(b, -start, p) % p
                     for a, b, p in zip(self._arrays, BASES, PRIMES))

    def common_extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Length of the longest equal stretch that begins at the two positions."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def window_hashes(codes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Hash of every window of the code points (of the whole text, if shorter)."""
    window = min(window, len(codes))
    prime = PRIMES[0]
    terms = (codes + 1) * _UP[0][:len(codes)] % prime
    prefix = np.concatenate(([0], np.cumsum(terms)))
    count = len(codes) - window + 1
    return (prefix[window:] - prefix[:count]) % prime * _DOWN[0][:count] % prime


def fingerprint(text: str) -> str:
    """The smallest window hash of each of ``SLOTS`` classes, in hexadecimal."""
    codes = code_points(text)
    least = np.full(SLOTS, np.iinfo(np.int64).max)
    for start in range(0, max(1, len(codes) - WINDOW + 1), CHUNK):
        part = codes[start:start + CHUNK + WINDOW - 1]
        if len(part):
            # Spread the hashes, so that class and order do not depend on each other.
            hashes = window_hashes(part).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            np.minimum.at(least, (hashes >> np.uint64(57)).astype(np.int64),
                          (hashes >> np.uint64(9) & np.uint64((1 << 48) - 1)).astype(np.int64))
    short = np.where(least == np.iinfo(np.int64).max, EMPTY, (least ^ least >> 20) % EMPTY)
    return short.astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of windows in common (Dice): 1 for equal texts, about 0 for unrelated ones."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (one, other))
    used = (a != EMPTY) | (b != EMPTY)
    if not used.any():
        return 1.0
    same = float(((a == b) & used).sum()) / float(used.sum())
    return 2 * same / (1 + same)


@F.pandas_udf(T.StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """Fingerprint column of a text column; a null text counts as empty."""
    return pd.Series([fingerprint(t or "") for t in texts], dtype=object)


def likeness_of(one: str, other: str) -> Column:
    """Likeness of two fingerprint columns, null where either is null; needs no Python worker."""
    def slots(mark: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(mark, 2 * i + 1, F.lit(2)))

    def share(same: Column) -> Column:
        equal = F.size(F.filter(same, lambda s: s)) / F.size(same)
        return F.when(F.size(same) == 0, 1.0).otherwise(2 * equal / (1 + equal))

    empty = F.unhex(F.lit(f"{EMPTY:04x}"))
    compared = bind(F.unhex(one), lambda a: bind(F.unhex(other), lambda b: F.zip_with(
        slots(a), slots(b), lambda x, y: F.when((x != empty) | (y != empty), x == y))))
    return F.when(F.col(one).isNotNull() & F.col(other).isNotNull(), bind(F.array_compact(compared), share))
