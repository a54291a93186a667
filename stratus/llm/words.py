"""Words of a text as numbers, and hashes of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

from stratus.llm.memos import droppable

#: Odd multiplier of the polynomial over a run's words.
_BASE = 0x9E3779B97F4A7C15

#: Words after which the memo starts anew, so that a worker's memory stays bounded.
_MEMO = 150_000


class _Numbers(dict):
    """A 64-bit number for each word."""

    cache_clear = dict.clear

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


_numbers = droppable(_Numbers())


def split(text: str | None, lower: bool = False) -> list[bytes]:
    """The words between ASCII white space, in UTF-8; with `lower`, A-Z become a-z."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def numbered(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_numbers.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def runs(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words from each place on; empty if there are fewer words."""
    if len(numbers) < length:
        return numbers[:0]
    done, covered, power, size = None, 0, numbers, 1
    count = len(numbers) - length + 1
    while True:  # runs of 1, 2, 4 ... words; those of the length's binary digits are strung together
        if length & size:
            part = power[covered : covered + count]
            done = part if done is None else done * np.uint64(pow(_BASE, size, 1 << 64)) + part
            covered += size
        if covered == length:
            return mixed(done)
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least value, the leftmost of equals, in each stretch of `width` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at
