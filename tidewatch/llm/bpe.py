"""Byte-pair encoding of whole texts with per-word caches.

The vocabulary comes from a ``tokenizers`` JSON file of a byte-level model. A text
is cut before every space that a visible character follows. The model's own split
pattern always breaks there, so the parts can be encoded one by one, and most of
them have been seen before.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: Split pattern of byte-level models that use the regular expression built into their pre-tokenizer.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts up to this length are cached, and at most so many of them.
CACHED_LENGTH, CACHED_PARTS = 48, 400_000

_OPEN_SPACE = re.compile(r" (?!\S)")
_PART = re.compile(r"(?= \S)")


def byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts exactly as the ``tokenizers`` library does, without added tokens."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        split = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or split["type"] != "ByteLevel" \
                or split["add_prefix_space"] or not split.get("use_regex", True):
            raise ValueError("a byte-level BPE model without normalizer and prefix space is needed")
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        order = sorted(t for t in vocabulary if len(t) == 1) + [as_bytes("".join(m)) for m in merges]
        ranks = {t: i for i, t in enumerate(dict.fromkeys(order))}
        self.ranks = ranks
        self.ids = np.array([vocabulary[t] for t in ranks], dtype="<u4")
        self.added = added
        self._split_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        bpe = tiktoken.Encoding("texts", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.rank_list = bpe.encode_ordinary
        self.piece_ranks = bpe._core_bpe.encode_single_piece

    def segments(self, text: str) -> list[tuple[str, int | None]]:
        """Ordinary stretches of a text and the ids of the added tokens spelled out between them."""
        if not self._split_added or not any(t in text for t in self.added):
            return [(text, None)]
        return [(x, self.added.get(x)) for x in self._split_added.split(text) if x]


def parts(text: str) -> tuple[list[str], list[str]]:
    """A text's parts: those given in full, then words that a space precedes.

    Texts with spaces before other white space give full parts only.
    """
    if _OPEN_SPACE.search(text):
        return _PART.split(text), []
    first, *words = text.split(" ")
    return [first] if first else [], words


class IdBytes(dict):
    """Little-endian 32-bit ids of ``" " + word``, computed on first use."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder = encoder
        self.packed = [i.tobytes() for i in encoder.ids]
        self.marks = {m: self.full(m) for m in ".,"}

    def full(self, part: str) -> bytes:
        return b"".join([self.packed[r] for r in self.encoder.rank_list(part)]) if part else b""

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one piece of the split pattern
            out = b"".join([self.packed[r] for r in self.encoder.piece_ranks((" " + word).encode())])
        elif word[-1:] in self.marks and word[:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]
        else:
            out = self.full(" " + word)
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_PARTS:
            self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        out = []
        for segment, token in self.encoder.segments(text):
            if token is not None:
                out.append(np.array([token], dtype="<u4").tobytes())
                continue
            full, words = parts(segment)
            out += map(self.full, full)
            out += map(self.__getitem__, words)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    return Encoder(source)


@lru_cache(maxsize=2)
def id_bytes(source: str) -> IdBytes:
    """One cache per Python worker, kept from task to task."""
    return IdBytes(encoder(source))


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; tasks get it with their function, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()
