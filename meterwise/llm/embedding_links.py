"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Vectors on the same side of a table's random hyperplanes share a bucket of that
table.  The bits per table and the number of tables follow from the number of
vectors, so that buckets stay small and a pair at the threshold meets in some
table almost surely.  Cosines are exact, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.llm.tables import saved

# Vectors per bucket that the number of bits aims at, and vectors compared in one block.
BUCKET = 32
BLOCK = 1024

HASHED = "class long, copies long, vector binary, codes binary"
MEETINGS = "class long, links long, root long"


def table_sizes(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """Bits per table and tables, so that a pair at ``threshold`` stays apart with probability ``missed``."""
    bits = min(31, max(4, math.ceil(math.log2(max(1, vectors) / BUCKET))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-together))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` in sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(values[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    roots = np.arange(len(linked))
    left, right = np.nonzero(linked)
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def link_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 0.002, seed: int = 1) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Two vectors link at a cosine of at least ``threshold``.  Vectors that are
    null, zero, or hold null or non-finite components link with nothing, like
    rows without an id, and vectors of different lengths do not link.  Equal
    vectors are compared once and counted each.  Rows that repeat an id count
    as further vectors of the same node, whose links add up.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    classes = saved(rows.where("embedding IS NOT NULL").groupBy("embedding")
                    .agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vector_classes")
    bits, tables = table_sizes(classes.count(), threshold, missed)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found: list[tuple[bytes, bytes]] = []
            for vector in batch["embedding"]:
                x = vector.values.to_numpy()
                x = x / np.abs(x).max()
                x /= np.linalg.norm(x)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((tables * bits, len(x)))
                sides = (planes[len(x)] @ x > 0).reshape(tables, bits)
                found.append((x.tobytes(), (sides @ (1 << np.arange(bits))).astype("<i4").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "class": batch["class"], "copies": batch["copies"],
                "vector": pa.array([v for v, _ in found], pa.binary()), "codes": pa.array([c for _, c in found], pa.binary())})

    hashed = saved(classes.mapInArrow(hash_vectors, HASHED), "vector_codes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _matrix(pa.chunked_array([batch["codes"]]), "<i4") if batch.num_rows else np.zeros((0, tables), "<i4")
            lengths = np.array([len(v) // 8 for v in batch["vector"].to_pylist()], np.int64)
            for table in range(tables):
                yield pa.RecordBatch.from_pydict({
                    "size": lengths, "spot": codes[:, table].astype(np.int64) + (table << 32), "class": batch["class"],
                    "copies": batch["copies"], "vector": batch["vector"], "codes": batch["codes"]})

    placed = hashed.mapInArrow(place, "size long, spot long, " + HASHED)
    # Large buckets are cut into blocks, and every two blocks meet in a group of their own.
    large = saved(placed.groupBy("size", "spot").count().where(F.col("count") > BLOCK)
                  .select("size", "spot", F.ceil(F.col("count") / BLOCK).cast("long").alias("blocks")), "large_buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("class", "vector"), blocks)
    meeting = (placed.join(large, ["size", "spot"], "left").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks"))
    keys = ["size", "spot", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys):
            if len(group) < 2:
                continue
            x, codes = _matrix(group["vector"], "<f8"), _matrix(group["codes"], "<i4")
            ids, copies, own = (group[c].to_numpy() for c in ("class", "copies", "own"))
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if group["low"][0].as_py() != group["high"][0].as_py():
                linked &= own[:, None] != own[None, :]
            left, right = np.nonzero(linked)
            table = group["spot"][0].as_py() >> 32
            # A pair counts in the first table where it meets.
            met = (codes[left, :table] == codes[right, :table]).any(axis=1)
            linked[left[met], right[met]] = False
            touched = np.flatnonzero(linked.any(axis=1))
            if len(touched):
                roots = local_roots(linked[np.ix_(touched, touched)])
                yield pa.RecordBatch.from_pydict({"class": ids[touched], "links": (linked[touched] @ copies).astype(np.int64),
                                                  "root": ids[touched][roots]})

    met = saved(meeting.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, MEETINGS), "vector_links")
    components = connected_components(met.select(F.col("class").alias("a"), F.col("root").alias("b")))
    known = (classes.join(met.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
             .join(components.withColumnRenamed("node", "class"), "class", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "class").alias("component_id")))
    return (rows.join(saved(known, "linked_classes"), "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
