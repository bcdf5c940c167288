"""Word hashes and hashes of word windows, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: An odd multiplier: it has an inverse modulo 2**64, which prefix sums need.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WindowHasher:
    """Rabin-Karp hashes of all windows of ``width`` words.

    The hash of words w0..wk is the sum of w_i * BASE**(k-i) modulo 2**64.
    With prefix sums of w_i * BASE**-i every window costs one subtraction and
    one product, and no Python loop runs over the words.
    """

    def __init__(self, width: int):
        self.width = width
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        n = len(words)
        if n < self.width:
            return np.empty(0, np.uint64)
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            powers = np.full((2, size), [[BASE], [pow(BASE, -1, 2 ** 64)]], np.uint64)
            powers[:, 0] = 1
            self.up, self.down = np.cumprod(powers, axis=1, dtype=np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * self.down[:n], out=sums[1:])
        return mix((sums[self.width:] - sums[:-self.width]) * self.up[self.width - 1:n])


def text_blocks(texts: Iterable, max_chars: int) -> Iterator[tuple[int, list]]:
    """Cut texts into lists of at most ``max_chars`` characters (one text may be longer).

    Gives the position of each list's first text; bounds what one NumPy step holds.
    """
    block, start, size = [], 0, 0
    for i, text in enumerate(texts):
        if block and size + len(text or "") > max_chars:
            yield start, block
            block, start, size = [], i, 0
        block.append(text)
        size += len(text or "")
    if block:
        yield start, block
