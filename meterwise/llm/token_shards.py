"""Token ids on disk with constant-time access by document.

Documents are written in ascending ``doc_id`` order into shards.  A shard is
one row of a Parquet table: the raw ids of its documents one after another,
and a minimal perfect hash from document key to offset and length in them.
Being a table that Spark writes and commits, it works on any file system and
survives lost executors.

To fetch one document, the shard's first and last id lead to the row, and the
hash to the offset; fingerprints tell keys that were never written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.hashing import mix64
from meterwise.llm.perfect_hash import PerfectHash
from meterwise.llm.tokens import encoder

# Tokens after which a shard is closed.
SHARD_TOKENS = 4_000_000

INDEX_COLUMNS = ("sizes", "words", "ranks", "fingerprints")
SHARD_SCHEMA = ("part long, shard long, first_id long, last_id long, n_tokens long, id_bytes int, doc_ids binary, "
                "null_ids long, sizes binary, words binary, ranks binary, fingerprints binary, offsets binary, "
                "lengths binary, payload binary")
DOCUMENT_SCHEMA = "doc_id long, part long, shard long, shard_start long, n_tokens long, ids binary"


def document_keys(doc_ids: np.ndarray, null_ids: int) -> np.ndarray:
    """Keys of a shard's sorted ids, of which the first ``null_ids`` are null.

    Repeated ids get different keys: the n-th row with an id is its n-th occurrence.
    """
    first = np.ones(len(doc_ids), bool)
    first[1:] = doc_ids[1:] != doc_ids[:-1]
    if 0 < null_ids < len(doc_ids):
        first[null_ids] = True
    row = np.arange(len(doc_ids))
    occurrence = row - np.maximum.accumulate(np.where(first, row, 0))
    return keys_of(doc_ids, occurrence, row < null_ids)


def keys_of(doc_ids: np.ndarray, occurrence: np.ndarray | int = 0, is_null: np.ndarray | bool = False) -> np.ndarray:
    return mix64(mix64(doc_ids.view(np.uint64)) + 2 * np.asarray(occurrence, np.uint64) + np.asarray(is_null, np.uint64))


def write_shards(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into shards at ``path``.

    Each document ends with ``end_id``; a null text is that id alone.  Null
    ids come first, and repeated ids stay next to each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        raw = np.dtype("<u2" if max(encode.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        coded: list[np.ndarray] = []
        tokens = 0

        def closed() -> pa.RecordBatch:
            nulls = sum(x is None for x in doc_ids)
            ids = np.array([x or 0 for x in doc_ids], "<i8")
            lengths = np.array([len(x) for x in coded], "<u4")
            keys = document_keys(ids, nulls)
            index = PerfectHash.build(keys)
            slots = index.slots(keys)
            by_slot = np.zeros((2, len(ids)), "<u4")
            by_slot[:, slots] = np.cumsum(lengths) - lengths, lengths
            row = {"part": part, "shard": shard, "first_id": doc_ids[0], "last_id": doc_ids[-1],
                   "n_tokens": tokens, "id_bytes": raw.itemsize, "doc_ids": ids.tobytes(), "null_ids": nulls,
                   **{c: getattr(index, c).tobytes() for c in INDEX_COLUMNS},
                   "offsets": by_slot[0].tobytes(), "lengths": by_slot[1].tobytes(),
                   "payload": np.concatenate(coded).tobytes()}
            types = {"first_id": pa.int64(), "last_id": pa.int64(), "id_bytes": pa.int32()}
            return pa.RecordBatch.from_pydict({k: pa.array([v], types.get(k)) for k, v in row.items()})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                coded.append(np.append(encode.encode(text.as_py()), np.uint32(end_id)).astype(raw))
                tokens += len(coded[-1])
                if tokens >= shard_tokens:
                    yield closed()
                    doc_ids, coded, tokens, shard = [], [], 0, shard + 1
        if doc_ids:
            yield closed()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SHARD_SCHEMA).write.parquet(path))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents in the shards at ``path`` with their ids, found through each shard's index.

    ``doc_ids``: a short list of documents to fetch; by default all.  Rows that
    repeat an id are included.  Shards that cannot hold a wanted id are not read.  ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    if doc_ids is not None:
        near = [F.coalesce("first_id", F.lit(-2**63)).__le__(i) & (F.col("last_id") >= i) for i in doc_ids]
        for condition in near[1:]:
            near[0] = near[0] | condition
        shards = shards.where(near[0] if near else F.lit(False))
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from shard_documents({c: batch[c][row].as_py() for c in batch.schema.names}, wanted)

    return shards.mapInArrow(read, DOCUMENT_SCHEMA)


def stored_occurrences(index: PerfectHash, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted ids once for each row that the shard has of them, with the keys of those rows."""
    doc_ids, keys = [wanted[:0]], [keys_of(wanted[:0])]
    while len(wanted):
        tried = keys_of(wanted, len(keys) - 1)
        stored = index.find(tried) >= 0
        wanted = wanted[stored]
        doc_ids.append(wanted)
        keys.append(tried[stored])
    return np.concatenate(doc_ids), np.concatenate(keys)


def shard_documents(shard: dict, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The wanted documents of one shard, a few thousand at a time."""
    index = PerfectHash(*(np.frombuffer(shard[c], "<u8" if c == "words" else "<u4") for c in INDEX_COLUMNS))
    doc_ids, nulls = np.frombuffer(shard["doc_ids"], "<i8"), shard["null_ids"]
    keys = document_keys(doc_ids, nulls)
    if wanted is not None:
        (doc_ids, keys), nulls = stored_occurrences(index, wanted), 0
    slots = index.find(keys)
    found = np.flatnonzero(slots >= 0)
    offsets, lengths = (np.frombuffer(shard[c], "<u4").astype(np.int64) for c in ("offsets", "lengths"))
    payload = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
    for at in range(0, len(found), 1_000):
        rows = found[at:at + 1_000]
        start, length = offsets[slots[rows]], lengths[slots[rows]]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_ids[rows], pa.int64(), mask=rows < nulls),
            "part": np.full(len(rows), shard["part"]), "shard": np.full(len(rows), shard["shard"]),
            "shard_start": start, "n_tokens": length,
            "ids": [payload[s:s + n].astype("<u4").tobytes() for s, n in zip(start, length)]})


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens before each shard in the whole corpus: (part, shard, tokens_before).

    Summed within each written part first, so that the global sum has one row a part.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("part", "shard", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
             .select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (shards.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part")
            .select("part", "shard", (F.col("part_start") + F.col("inside")).alias("tokens_before")))
