"""Byte-level BPE encoding of whole texts, fast enough for a corpus scan.

Texts go through tiktoken, loaded with the tokenizer file's own vocabulary,
which gives the same ids several times faster than the tokenizers library.
Texts that hold a special token, or characters beyond extended Latin (where
the two libraries' Unicode tables may differ), go to the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BEYOND_LATIN = re.compile("[^\x00-\u024f]")

_encoders: dict[str, TextEncoder] = {}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoder(path: str | None = None) -> TextEncoder:
    """This process's encoder for a vocabulary file."""
    path = tokenizer_path(path)
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from code point 256 on, in order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ordinary tokens by their bytes, and special tokens by their text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
            if token not in special}, special


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return flat[:0]
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class TextEncoder:
    """Encodes texts exactly as the tokenizer file does, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ranks, self.special = vocabulary(path)
        self.vocabulary_size = 1 + max([*self.ranks.values(), *self.special.values()])
        self.merger = tiktoken.Encoding("merger", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; null counts as empty."""
        if not text:
            return np.zeros(0, np.uint32)
        if any(s in text for s in self.special) or not text.isascii() and BEYOND_LATIN.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.merger.encode_to_numpy(text, disallowed_special=())
