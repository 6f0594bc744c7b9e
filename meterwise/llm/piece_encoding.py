"""Encode and decode whole texts with merge-type SentencePiece vocabularies.

A text starts as single characters.  An agenda holds every two neighbours that
together form a piece, best score first and leftmost among equals; the first
entry is merged, and the new piece's neighbours join the agenda.  Pieces that
carry a word mark carry it in front, so nothing merges across the start of a
word: each word is merged by itself, once, and then remembered.

The words first met in an Arrow batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
ENCODED = "doc_id long, ids array<int>, decoded string, agrees boolean"

SPACE = "▁"  # stands for a space within pieces

# Low bits of an agenda entry, for a place in the text; greater than every entry: no piece.
PLACE = (1 << 32) - 1
NONE = 1 << 62

SHORT_WORD = 50

# Ways to cut a text into words, the finest first; the last one always holds.
LETTER = "a-zA-ZÀ-ÖØ-öø-ɏ"
CUTS = [f"\n|{SPACE}*[{LETTER}]+|{SPACE}*[^{LETTER}{SPACE}\n][^{SPACE}\n]*|{SPACE}+",
        f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)"]

# Words that a worker remembers, and the longest of them in characters.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
WORDS_PER_CHECK = 1_000

# Characters of text encoded, checked and handed back to Spark at once.
TEXT_AT_ONCE = 2_000_000


class PieceCodec(dict):
    """Encoding by an agenda of pairs; as a dictionary, the ids of the words met so far."""

    def __init__(self, library: SentencePieceProcessor):
        super().__init__()
        every = range(library.get_piece_size())
        if any(library.is_unused(i) for i in every):
            raise ValueError("vocabularies with unused pieces are not supported")
        self.library = library
        self.unchecked: list[str] = []
        self.unknown = library.unk_id()
        plain = [i for i in every if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
        self.pieces = {library.id_to_piece(i): i for i in plain}
        scores = sorted({library.get_score(i) for i in plain}, reverse=True)
        steps = {score: step * (PLACE + 1) for step, score in enumerate(scores)}
        self.order = {piece: steps[library.get_score(i)] for piece, i in self.pieces.items()}
        byte_ids = [i for i in every if library.is_byte(i)]
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in byte_ids}
        self.spelled = [b""] * len(every)
        for piece, i in self.pieces.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spelled[self.unknown] = " ⁇ ".encode()
        # Where no piece can cross, a text is cut: before spaces, around line ends, and between letters and signs.
        self.words = next(re.compile(cut) for cut in CUTS
                          if all(re.fullmatch(cut, piece) for piece in self.pieces))

    def merge(self, word: str) -> list[str]:
        """The pieces that a word ends up in; a short word's agenda is a plain list in the order of the text."""
        if len(word) > SHORT_WORD:
            return self.merge_long(word)
        order = self.order.get
        parts = list(word)
        agenda = [order(one + other, NONE) for one, other in zip(word, word[1:])]
        while agenda and (best := min(agenda)) < NONE:
            left = agenda.index(best)
            joined = parts[left] = parts[left] + parts.pop(left + 1)
            del agenda[left]
            if left:
                agenda[left - 1] = order(parts[left - 1] + joined, NONE)
            if left < len(agenda):
                agenda[left] = order(joined + parts[left + 1], NONE)
        return parts

    def merge_long(self, word: str) -> list[str]:
        """The same for a word of any length, with the agenda in a heap."""
        order, last = self.order.get, len(word) - 1
        parts = list(word)
        before, after = list(range(-1, last)), list(range(1, last + 2))
        # The agenda's entries are a joined piece's order and its left part's place; ``waiting`` has the valid ones by place.
        waiting = [order(one + other, NONE) + i for i, (one, other) in enumerate(zip(word, word[1:]))]
        agenda = [entry for entry in waiting if entry < NONE]
        heapq.heapify(agenda)
        waiting.append(NONE)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & PLACE
            if waiting[left] != entry:
                continue  # one of the two has merged with another neighbour
            right = after[left]
            parts[left] += parts[right]
            parts[right], waiting[right] = "", NONE
            following = after[left] = after[right]
            waiting[left] = NONE
            if following <= last:
                before[following] = left
                waiting[left] = entry = order(parts[left] + parts[following], NONE) + left
                if entry < NONE:
                    heapq.heappush(agenda, entry)
            previous = before[left]
            if previous >= 0:
                waiting[previous] = entry = order(parts[previous] + parts[left], NONE) + previous
                if entry < NONE:
                    heapq.heappush(agenda, entry)
        return [part for part in parts if part]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self.merge(word):
            if part in self.pieces:
                ids.append(self.pieces[part])
            elif self.bytes:
                ids += [self.bytes[value] for value in part.encode()]
            elif ids[-1:] != [self.unknown]:
                ids.append(self.unknown)
        found = np.array(ids, np.int32).tobytes()
        self.unchecked.append(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without an end id."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(self.library.normalize(text)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell, without the space put before the first word."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).removeprefix(b" ").decode(errors="replace")

    def agrees(self) -> bool:
        """Whether the library encodes and decodes the words merged since the last call alike, in texts made of them."""
        words, self.unchecked = self.unchecked, []
        texts = ["\n".join(words[i:i + WORDS_PER_CHECK]) for i in range(0, len(words), WORDS_PER_CHECK)]
        own = [self.encode(text) for text in texts]
        self.unchecked = []
        expected = self.library.encode(texts, num_threads=1)
        return (all(np.array_equal(a, b) for a, b in zip(own, expected))
                and [self.decode(ids) for ids in own] == self.library.decode(expected, num_threads=1))


def model_path(path: str | None = None) -> str:
    """``path``, or the piece vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, its whole text's ids with the end id last, the text they give back, and ``agrees``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty: only the end id, and an empty text.  Repeated rows
    are each encoded.  ``agrees`` is false where the sentencepiece library was
    found to differ; from there on, the task returns the library's results.
    """
    path = model_path(model)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(SentencePieceProcessor(model_file=path))
        end = np.array([codec.library.eos_id()], np.int32)
        agrees = True

        def out(doc_ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
            nonlocal agrees
            if agrees:
                ids = [np.concatenate([codec.encode(text), end]) for text in texts]
                decoded = [codec.decode(one) for one in ids]
                agrees = codec.agrees()
            if not agrees:
                ids = [np.array(one, np.int32) for one in codec.library.encode(texts, add_eos=True, num_threads=1)]
                decoded = codec.library.decode([one.tolist() for one in ids], num_threads=1)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids)),
                 pa.array(decoded, pa.string()), pa.array([agrees] * len(ids))], ["doc_id", "ids", "decoded", "agrees"])

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= TEXT_AT_ONCE:
                    yield out(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield out(doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_partition, ENCODED)
