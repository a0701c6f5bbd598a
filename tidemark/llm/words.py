"""Words and word shingles as 64-bit hashes, computed for a whole text at once with numpy."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
PLACES = 64


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread again, so that sums and low bits of them are usable."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


# A fixed pseudo-random number for each byte at each place in a word; a word's hash is their sum.
BYTE_AT_PLACE = mixed(mixed(np.arange(1, PLACES * 256 + 1, dtype=np.uint64) * MIX))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's words in order: A-Z lower-cased, cut at ASCII white space. Empty for NULL."""
    raw = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").lower() if text else b" ", np.uint8)
    space = IS_SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    values = BYTE_AT_PLACE[(place % PLACES) << 8 | raw[starts[0]:]]
    values[space[starts[0]:]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text has one for its whole sequence, an empty one none."""
    count = max(len(words) - size + 1, min(len(words), 1))
    value = np.full(count, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        value = mixed(value + words[i:i + count])
    return value
