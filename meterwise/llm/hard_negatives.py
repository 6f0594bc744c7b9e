"""Hard negatives for contrastive training: close vectors of another label.

Vectors are turned by a random rotation and kept as one bit per component, with
their alignment: the part of the vector that lies along its own code.  An
anchor's rotated components are rounded to a few bits, so its product with a
code is a weighted count of common one bits.  That product and the alignment
give an estimate of the inner product, and by Cauchy-Schwarz the parts left out
change it by no more than the product of their lengths.  Only vectors whose
interval can reach a wanted rank or range are scored, in whole numbers.

Anchors go against all vectors in blocks of fixed size.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.tables import saved

# Components are scored as whole multiples of 1/SCALE; greater ones than LARGEST would not add up exactly.
SCALE = 256
LARGEST = 2**23

# Bits kept of an anchor's rotated components.
ANCHOR_BITS = 6

# Anchors broadcast at once at most, and anchors and vectors compared at once.
ANCHORS = 32_768
ANCHOR_ROWS, VECTOR_ROWS = 256, 4_096

INDEXED = "vec_id long, label long, size int, vector binary, code binary, aligned double, residual double"
FOUND = "anchor_id long, wanted int, vec_id long, score long"


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))[0]


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of the rotated vectors, their products with the codes' unit vectors, and the lengths of what remains."""
    turned = vectors @ rotation(vectors.shape[1])
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    residual = np.sqrt(np.maximum(0, (turned * turned).sum(axis=1) - aligned**2))
    words = -(-vectors.shape[1] // 64) * 8
    bits = np.zeros((len(vectors), words), np.uint8)
    packed = np.packbits(turned > 0, axis=1)
    bits[:, :packed.shape[1]] = packed
    return bits.view(np.uint64), aligned, residual


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Whole-numbered vectors with their codes and alignment; see ``mine`` for the rows that take part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                whole = np.floor(SCALE * part["embedding"].flatten().to_numpy().reshape(-1, size))
                part, whole = part.filter(pa.array((np.abs(whole) <= LARGEST).all(axis=1))), whole[(np.abs(whole) <= LARGEST).all(axis=1)]
                codes, aligned, residual = one_bit_codes(whole)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["label"], part["size"], pa.array([v.tobytes() for v in whole.astype("<i4")], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(aligned), pa.array(residual)],
                    ["vec_id", "label", "size", "vector", "code", "aligned", "residual"])

    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("embedding").alias("size"),
                    F.col("embedding").cast("array<double>")).mapInArrow(encode, INDEXED))


def as_matrix(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


class Anchors:
    """Anchors of one vector length, with the bit planes of their rotated components."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
        self.vectors = as_matrix(rows["vector"], "<i4").astype(np.int64)
        self.lengths = np.sqrt((self.vectors.astype(float)**2).sum(axis=1))
        self.wanted = [rows[c].to_pylist() for c in ("low", "high")] if "low" in rows.column_names else None
        turned = self.vectors.astype(float) @ rotation(self.vectors.shape[1])
        self.base = turned.min(axis=1)
        self.step = np.maximum(np.ptp(turned, axis=1), 1e-9) / (2**ANCHOR_BITS - 1)
        levels = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.uint8)
        rounded = self.base[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(axis=1)
        self.rounding = np.sqrt(((turned - rounded)**2).sum(axis=1))
        words = -(-turned.shape[1] // 64) * 8
        self.planes = np.zeros((ANCHOR_BITS, len(rows), words), np.uint8)
        for bit in range(ANCHOR_BITS):
            packed = np.packbits(levels >> bit & 1, axis=1)
            self.planes[bit, :, :packed.shape[1]] = packed
        self.planes = self.planes.view(np.uint64)

    def bounds(self, some: slice, codes: np.ndarray, aligned: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner products of some anchors with coded vectors."""
        common = np.zeros((len(self.ids[some]), len(codes)), np.float32)
        for word in range(codes.shape[1]):
            for bit in range(ANCHOR_BITS):
                common += np.bitwise_count(self.planes[bit, some, word, None] & codes[None, :, word]) * np.float32(1 << bit)
        ones = np.bitwise_count(codes).sum(axis=1)
        along = (2 * (self.base[some, None] * ones + self.step[some, None] * common) - self.total[some, None]) / np.sqrt(self.vectors.shape[1])
        rounding, length = self.rounding[some, None], self.lengths[some, None]
        across = np.sqrt(np.maximum(0, length**2 - np.maximum(0, np.abs(along) - rounding)**2))
        # A little more for the rounding of floating-point sums.
        spread = aligned * rounding + across * residual + 1e-6 * length * (aligned + residual) + 1e-3
        return aligned * along - spread, aligned * along + spread


def kth_greatest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def best_in_task(broadcast: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's best ``k`` vectors for every anchor, by score and then by smaller id.

    Without ranges in the broadcast anchors they share the anchor's label; with ranges
    (``low`` and ``high``, in hundredths of a score) they have another label and a
    score in the range, for each range by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = broadcast.value
        sizes = anchors["size"].to_numpy()
        groups = {size: Anchors(anchors.filter(pa.array(sizes == size))) for size in np.unique(sizes).tolist()}
        best: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)  # heaps of score and negated id

        def meet(group: Anchors, start: int, rows: dict[str, np.ndarray]) -> None:
            some = slice(start, start + ANCHOR_ROWS)
            least, most = group.bounds(some, rows["code"], rows["aligned"], rows["residual"])
            same = group.labels[some, None] == rows["label"]
            for i, anchor in enumerate(group.ids[some].tolist()):
                ranges = [(None, None)] if group.wanted is None else zip(*(side[start + i] for side in group.wanted))
                fits = same[i] & (rows["vec_id"] != anchor) if group.wanted is None else ~same[i]
                for wanted, (low, high) in enumerate(ranges):
                    heap = best[anchor, wanted]
                    open_, sure = fits, fits
                    if low is not None:
                        open_ = fits & (100 * most[i] >= low) & (100 * least[i] <= high)
                        sure = fits & (100 * least[i] >= low) & (100 * most[i] <= high)
                    reached = max(heap[0][0] if len(heap) == k else -np.inf, kth_greatest(least[i][sure], k))
                    at = np.flatnonzero(open_ & (most[i] >= reached))
                    scores = rows["vector"][at] @ group.vectors[start + i]
                    if low is not None:
                        inside = (100 * scores >= low) & (100 * scores <= high)
                        at, scores = at[inside], scores[inside]
                    first = np.lexsort((rows["vec_id"][at], -scores))[:k]
                    for entry in zip(scores[first].tolist(), (-rows["vec_id"][at[first]]).tolist()):
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)

        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.intersect1d(lengths, list(groups)).tolist():
                part = batch.filter(pa.array(lengths == size))
                for at in range(0, part.num_rows, VECTOR_ROWS):
                    block = part.slice(at, VECTOR_ROWS)
                    rows = {name: block[name].to_numpy() for name in ("vec_id", "label", "aligned", "residual")}
                    rows |= {"code": as_matrix(block["code"], "<u8"), "vector": as_matrix(block["vector"], "<i4").astype(np.int64)}
                    for start in range(0, len(groups[size].ids), ANCHOR_ROWS):
                        meet(groups[size], start, rows)
        found = [(anchor, wanted, -vec_id, score) for (anchor, wanted), heap in best.items() for score, vec_id in heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["anchor_id", "wanted", "vec_id", "score"]).cast(
                pa.schema([("anchor_id", pa.int64()), ("wanted", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())]))

    return run


def in_blocks(rows: DataFrame) -> DataFrame:
    """One row per ``vec_id``, with the number of its block; blocks hold half of ``ANCHORS`` rows on average."""
    once = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "size", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")
    blocks = 2 * once.count() // ANCHORS + 1
    return once.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))


def best_of_all(index: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all vectors for every anchor and range, ranked from 1, block by block of anchors."""
    spark = index.sparkSession
    names = [c for c in anchors.columns if c != "block"]
    parts = []
    for (block,) in anchors.select("block").distinct().orderBy("block").toLocalIterator():
        rows = spark.sparkContext.broadcast(anchors.where(F.col("block") == block).select(names).toArrow())
        parts.append(saved(index.mapInArrow(best_in_task(rows, k), FOUND), "anchor_scores"))
        rows.unpersist()
    if not parts:
        return spark.createDataFrame([], FOUND + ", rank int")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives, ranked from 1.

    ``vectors`` needs ``vec_id`` (unique), ``label`` and ``embedding``; other
    columns are ignored.  ``is_anchor`` is a condition on ``vec_id``.  Scores
    are inner products of the components in whole 256ths, rounded down.
    Positives are the best vectors of the anchor's label; negatives are the
    best of other labels that score between ``percent`` of the positive's
    score and all of it.  Ties go to the smaller id.  Rows with a null id,
    label or vector, an empty vector, null or non-finite components, or
    components beyond 32,768 take no part, and vectors of different lengths
    never meet.  Rows that repeat an id are further vectors, but one anchor.  An anchor without positives or negatives gives no row.
    """
    index = saved(index_vectors(vectors), "coded_vectors")
    anchors = in_blocks(index.where(is_anchor))
    nearest = saved(best_of_all(index, anchors, positives), "positives")
    ranges = (nearest.groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("scores"))
              .select("vec_id", F.expr(f"transform(scores, s -> {percent} * s.score)").alias("low"),
                      F.expr("transform(scores, s -> 100 * s.score)").alias("high")))
    hardest = best_of_all(index, saved(anchors.join(ranges, "vec_id"), "anchors"), negatives)
    return (hardest.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(nearest.select("anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("vec_id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), ["anchor_id", "wanted"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
