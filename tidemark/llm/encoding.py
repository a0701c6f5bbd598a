"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, at cached-word speed.

Pre-tokenisers of the supported kinds never join characters across a white-space boundary, so a text's
ids are the ids of its white-space pieces in order. Pieces repeat, so each worker keeps a bounded cache
of piece -> ids and asks the library only for pieces it has not met. Texts that hold an added token's
string, and tokenizer files of any other kind, go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache
from string import punctuation

# Unicode White_Space, the ``\s`` of the tokenizer files' patterns.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# One optional blank plus a run of other characters; white space that precedes such a piece stays apart.
BYTE_LEVEL_PIECES = f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
# str.split() also cuts at these, which are not White_Space.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"

CACHED_PIECES = 1_000_000  # about 200 MB
CACHED_PIECE_CHARS = 40


def _byte_alphabet() -> dict[int, str]:
    """Byte-level BPE spells each byte as one printable character: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def little_endian(ids: list[int]) -> bytes:
    """The ids as unsigned 32-bit integers in little-endian order."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class PieceIds(dict):
    """piece -> its ids as little-endian unsigned 32-bit integers; a miss is encoded and, if short, kept.

    Marks after a letter are pre-tokens of their own, so ``word,`` is put together from ``word`` and ``,``.
    """

    def __init__(self, encoder: "TextEncoder"):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(punctuation)
        if len(word) != len(piece) and word[-1:].isalpha() and word[-1] <= "\xff":
            ids = self[word] + self[piece[len(word):]]
        else:
            ids = little_endian(self.encoder.piece_ids(piece))
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with one ``tokenizers`` file, without begin, end or other special tokens added."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.kind = self._kind(spec)
        self.alphabet = _byte_alphabet()
        self.tokenize = self.tokenizer.model.tokenize
        self.cache = PieceIds(self)
        self.find_pieces = re.compile(BYTE_LEVEL_PIECES).findall

    @staticmethod
    def _kind(spec: dict) -> str:
        """``byte_level``, ``lower_words`` (white space dropped), or ``other``: encoded whole."""
        pre, normal = spec["pre_tokenizer"] or {}, spec["normalizer"] or {}
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
        if plain and spec["model"]["type"] == "BPE" and not spec["model"]["dropout"]:
            if not normal and pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]:
                return "byte_level"
            steps = [n["type"] for n in normal.get("normalizers", [])]
            cuts = [p["type"] for p in pre.get("pretokenizers", [])]
            if steps == ["NFC", "Replace", "Lowercase"] and cuts == ["Split", "ByteLevel"] and r"[^\s\p{L}\p{N}]+" in str(pre["pretokenizers"][0]["pattern"].get("Regex")):
                return "lower_words"
        return "other"

    def _word_ids(self, word: str, blank: str = "") -> list[int]:
        """Ids of one pre-token, with its leading ``blank`` if it has one, straight from the tokenizer's model."""
        spelled = word if word.isascii() else "".join(map(self.alphabet.__getitem__, word.encode()))
        return [t.id for t in self.tokenize(self.alphabet[32] + spelled if blank else spelled)]

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one white-space piece. Latin-1 words skip the library's pattern match."""
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) <= "\xff"):
            return self._word_ids(word.lower()) if self.kind == "lower_words" else self._word_ids(word, piece[:-len(word)])
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def pieces(self, text: str) -> list[str] | None:
        """The text's independent pieces, or None if only the library can cut it."""
        if self.kind == "other" or any(a in text for a in self.added):
            return None
        if self.kind == "byte_level":
            return self.find_pieces(text)
        return None if any(c in text for c in SEPARATOR_CONTROLS) else text.split()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; nothing for NULL or an empty text."""
        if not text:
            return b""
        pieces = self.pieces(text)
        if pieces is None:
            return little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.cache.__getitem__, pieces))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, so its cache outlives a task."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
