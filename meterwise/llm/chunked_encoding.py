"""Encode and decode whole texts, reusing the ids of passages met before.

A rolling hash over the last bytes decides where a text is cut, so a passage
that several documents share is cut alike in each and encoded once per worker.
A cut may fall inside a word.  The ids around it are therefore encoded again,
from a word before the cut to a word after it, and accepted once they agree
exactly with the known ids at both ends; until then the stretch grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.hashing import mix64
from meterwise.llm.tokens import TextEncoder, encoder, ragged_take

ENCODED = "doc_id long, ids array<int>, decoded string"

# A cut every 2 KB on average, and never closer than a quarter of that.
AVERAGE_CHUNK = 2_048
HASHED_BYTES = 16

# Chunks that a worker remembers, about 8 KB each; then it starts anew.
REMEMBERED_CHUNKS = 12_000

# Bytes of text and ids handed back to Spark at once.
BYTES_OUT = 4_000_000

BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))


def cut_points(data: np.ndarray, average: int = AVERAGE_CHUNK) -> list[int]:
    """Where to cut UTF-8 bytes: after stretches whose rolling hash is small, and only between characters."""
    if len(data) <= HASHED_BYTES:
        return [0, len(data)]
    sums = np.cumsum(BYTE_HASHES[data])
    rolling = (sums[HASHED_BYTES:] - sums[:-HASHED_BYTES]) * np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(rolling < np.uint64(2**64 // average)) + HASHED_BYTES + 1
    cuts = [0]
    for cut in at.tolist():
        if average // 4 <= cut - cuts[-1] and cut < len(data) and data[cut] & 0xC0 != 0x80:
            cuts.append(cut)
    return [*cuts, len(data)]


class Chunk:
    """Encoded bytes, with the tokens that open a word after a space and their offsets."""

    __slots__ = ("data", "ids", "words", "offsets")

    def __init__(self, data: bytes, codec: ChunkCodec):
        self.data = data
        self.ids = codec.encoder.encode(data.decode())
        opens = codec.opens_word[self.ids]
        opens[1:] &= ~codec.ends_in_space[self.ids[:-1]]
        opens[:1] = False
        self.words = np.flatnonzero(opens)
        ends = np.cumsum(codec.token_lengths[self.ids])
        self.offsets = ends[self.words - 1]


class ChunkCodec:
    """Encoding by reused chunks, and decoding by token bytes."""

    def __init__(self, text_encoder: TextEncoder, average: int = AVERAGE_CHUNK, remembered: int = REMEMBERED_CHUNKS):
        self.encoder, self.average, self.remembered = text_encoder, average, remembered
        self.chunks: dict[bytes, Chunk] = {}
        tokens = [b""] * text_encoder.vocabulary_size
        for token, i in text_encoder.ranks.items():
            tokens[i] = token
        for token, i in text_encoder.special.items():
            tokens[i] = token.encode()
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.opens_word = np.array([t[:1] == b" " and t[1:2].isalpha() for t in tokens])
        self.ends_in_space = np.array([t[-1:].isspace() or t[-1:] >= b"\x80" for t in tokens])

    def _chunk(self, data: bytes) -> Chunk:
        chunk = self.chunks.get(data)
        if chunk is None:
            if len(self.chunks) >= self.remembered:
                self.chunks.clear()
            chunk = self.chunks[data] = Chunk(data, self)
        return chunk

    def _join(self, left: Chunk, used: int, right: Chunk) -> tuple[int, np.ndarray, int] | None:
        """Ids for the stretch around a cut, with the tokens it replaces: from one in ``left``, up to one in ``right``.

        Tries one more word on either side each time.  None if the chunks run
        out of words first.
        """
        first_free = np.searchsorted(left.words, used)
        for more in range(2, 1 + min(len(left.words) - first_free, len(right.words) // 2)):
            text = left.data[left.offsets[-more]:] + right.data[:right.offsets[more - 1]]
            ids = self.encoder.encode(text.decode())
            before = left.ids[left.words[-more]:left.words[1 - more]]
            after = right.ids[right.words[more - 2]:right.words[more - 1]]
            if np.array_equal(ids[:len(before)], before) and np.array_equal(ids[-len(after):], after):
                return left.words[-more], ids, right.words[more - 1]
        return None

    def encode(self, text: str | None) -> np.ndarray:
        """The ids the tokenizer gives for the whole text."""
        data = (text or "").encode()
        cuts = cut_points(np.frombuffer(data, np.uint8), self.average)
        done: list[np.ndarray] = []
        left, used = self._chunk(data[:cuts[1]]), 0
        for start, end in zip(cuts[1:], cuts[2:]):
            right = self._chunk(data[start:end])
            joined = self._join(left, used, right)
            if joined is None:
                return self.encoder.encode(text)
            to, ids, used_next = joined
            done += [left.ids[used:to], ids]
            left, used = right, used_next
        return np.concatenate([*done, left.ids[used:]])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; broken characters become replacement marks."""
        return ragged_take(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes().decode(errors="replace")


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, the ids of its whole text, and the text that those ids give back.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty: no ids, and an empty text.  Repeated rows are each encoded.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(encoder(tokenizer))

        def out() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)),
                 pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

        doc_ids, ids, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                ids.append(codec.encode(text.as_py()))
                texts.append(codec.decode(ids[-1]))
                size += 4 * len(ids[-1]) + len(texts[-1])
                if size >= BYTES_OUT:
                    yield out()
                    doc_ids, ids, texts, size = [], [], [], 0
        if doc_ids:
            yield out()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_partition, ENCODED)
