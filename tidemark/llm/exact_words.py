"""A text's words exactly as written, cut at ASCII white space, and hashes of runs of them."""

from __future__ import annotations

import numpy as np
import xxhash

from tidemark.llm.words import mixed

CACHED_WORDS = 200_000  # about 40 MB in a worker
FACTOR = np.uint64(0xD1B54A32D192ED03)


class WordHashes(dict):
    """word -> 64-bit hash; cleared when full, as rare words come and go."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words between space, tab, line feed, vertical tab, form feed and carriage return; none for NULL."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def join_words(words: list[bytes]) -> str:
    """The words with one space between them."""
    return b" ".join(words).decode("utf-8", "surrogatepass")


def hash_words(words: list[bytes]) -> np.ndarray:
    """A hash for each word, the same in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; none for a shorter text."""
    if len(words) < size:
        return words[:0]
    value, length = words, 1
    for bit in f"{size:b}"[1:]:
        value, length = mixed(value[:-length] * FACTOR + value[length:]), 2 * length
        if bit == "1":
            value, length = mixed(value[:-1] * FACTOR + words[length:]), length + 1
    return value
