"""Pack token ids into fixed training windows by best-fit decreasing.

Overlong documents are first cut into full windows.  The rest, longest first,
each go into the open window that they fill most tightly, which a segment tree
over the remaining capacities finds in a few steps.

Each task packs its own documents in groups of a few thousand windows: a group
leaves about one window part empty, tokens never cross the network, and memory
stays bounded however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.tokens import encoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

# Tokens that are packed together in one task: 16 MB of ids.
GROUP_TOKENS = 4_000_000

# Rows with ids handed back to Spark at once.
ROWS_OUT = 2_000


class CapacityTree:
    """Open windows by the tokens they still take; each node counts those below it."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, capacity: int, sequence: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            self._change(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of at least ``length``; (capacity, sequence)."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # nothing further right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    tree = CapacityTree(window)
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take_tightest(length)
        if found is None:
            found, count = (window, count), count + 1
        capacity, sequences[i] = found
        offsets[i] = window - capacity
        tree.add(capacity - length, int(sequences[i]))
    return sequences, offsets, count


def pack(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document's ids are followed by ``end_id``; a null or empty text is that id
    alone.  Repeated rows and null ids are packed like any other row.  ``ids``
    holds little-endian unsigned 32-bit integers.  Sequence ids are unique, not
    consecutive; offsets in a sequence run from 0 without gaps.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        next_sequence = TaskContext.get().partitionId() << 33
        group: list[tuple] = []
        tokens = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            lengths = np.array([len(piece[2]) for piece in group], np.int64)
            sequences, offsets, count = best_fit_decreasing(lengths, window)
            for at in range(0, len(group), ROWS_OUT):
                part = slice(at, at + ROWS_OUT)
                doc_ids, starts, ids, doc_tokens = zip(*group[part])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "length": lengths[part],
                    "ids": [x.astype("<u4").tobytes() for x in ids], "doc_tokens": doc_tokens,
                    "sequence_id": sequences[part] + next_sequence, "offset": offsets[part]})
            next_sequence += count

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), np.uint32(end_id))
                for start in range(0, len(ids), window):
                    # Sequences of full windows come out of the same packing: nothing else fits beside them.
                    group.append((doc_id, start, ids[start:start + window], len(ids)))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    yield from placed()
                    group, tokens = [], 0
        if group:
            yield from placed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, PIECES)
