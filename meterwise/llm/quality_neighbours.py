"""Text quality by the votes of the nearest labelled texts.

Texts are counted by hashed byte triples, weighted by rarity and projected to a
few latent dimensions fitted on a bounded labelled sample.  That sample's
vectors go to every task, where each text meets all of them in one matrix
product per block and the closest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

FEATURES = 2048
STRETCH = 1 << 20


@dataclass
class Neighbours:
    """The projection into latent space, the labelled vectors there, their labels and the mean label."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    mean: float


def count_triples(text: str | None) -> np.ndarray:
    """Dampened counts of a whole text's byte triples, by hash."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, max(0, len(data) - 2), STRETCH):
        part = data[start:start + STRETCH + 2].astype(np.uint32)
        triples = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(21)
        counts += np.bincount(triples, minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, lengths, out=np.zeros_like(matrix), where=lengths > 0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "label": batch["label"], "features": pa.array(
                [count_triples(t.as_py()).astype("<f4").tobytes() for t in batch["text"]], pa.binary())})


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, dimensions: int = 48) -> Neighbours:
    """Neighbours from the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    At most ``sample`` labelled ids are used, those with the smallest hashes;
    their vectors are what the tasks receive.  An id with several labels counts
    with its greatest, one with several texts with one of them.  Without any
    labelled text every score is one half.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
             .agg(F.min(F.struct("text", "label")).alias("one")).select("one.*"))
    rows = texts.mapInArrow(_features, "label double, features binary").collect()
    if not rows:
        return Neighbours(np.zeros((FEATURES, 1)), np.zeros((0, 1)), np.zeros(0), 0.5)
    counts = np.frombuffer(b"".join(r.features for r in rows), "<f4").reshape(len(rows), FEATURES).astype(float)
    found = np.array([r.label for r in rows])
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    weighted = unit_rows(counts * rarity)
    # Leading right singular vectors by subspace iteration.
    basis = np.random.default_rng(1).standard_normal((FEATURES, min(dimensions, FEATURES)))
    for _ in range(8):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    projection = rarity[:, None] * basis
    return Neighbours(projection, unit_rows(counts @ projection), found, float(found.mean()))


def vote(features: np.ndarray, model: Neighbours, nearest: int, sharpness: float) -> np.ndarray:
    """Similarity-weighted mean label of each row's nearest neighbours, with the overall mean as a faint extra vote."""
    if not len(model.labels):
        return np.full(len(features), model.mean)
    cosines = unit_rows(features @ model.projection) @ model.vectors.T
    nearest = min(nearest, len(model.labels))
    closest = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
    weights = np.maximum(np.take_along_axis(cosines, closest, axis=1), 0) ** sharpness
    return np.clip(((weights * model.labels[closest]).sum(axis=1) + 0.01 * model.mean) / (weights.sum(axis=1) + 0.01), 0, 1)


def score(docs: DataFrame, model: Neighbours, nearest: int = 15, sharpness: float = 8.0, block: int = 256) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a column of this name is replaced.

    Only ``text`` is looked at, as a whole.  Null and very short texts have no
    neighbours and get the mean label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")
    names = [*kept.columns, "score"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                features = np.stack([count_triples(t.as_py()) for t in part["text"]])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vote(features, shared.value, nearest, sharpness))],
                                                 names=names)

    return kept.mapInArrow(predict, StructType([*kept.schema, StructField("score", DoubleType())]))
