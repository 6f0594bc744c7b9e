"""Language identification by known words first, then ever shorter letter groups.

Each language has a log frequency for every frequent word.  A word that none
of them knows is scored by its groups of four letters, or of three, two
or one if none of the longer ones is known either.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwise.llm.tables import saved

LETTERS = regex.compile(r"\p{L}+")
LONGEST = 4
UNKNOWN = "und"

# Words whose backed-off units a task remembers.
REMEMBERED = 200_000


@dataclass
class LanguageModel:
    """Languages, the row of each word or letter group, and a log frequency per row and language."""

    languages: list[str]
    words: dict[str, int]
    groups: dict[str, int]
    weights: np.ndarray


def letter_groups(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return [padded[i:i + length] for i in range(len(padded) - length + 1)]


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (size 0) and letter groups (size 1 to 4) of the labelled texts with their counts."""
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words.update((lang, word) for word in LETTERS.findall(text.as_py().lower()))
        counts: Counter = Counter()
        for (lang, word), times in words.items():
            counts[lang, 0, word] = times
            for size in range(1, LONGEST + 1):
                for group in letter_groups(word, size):
                    counts[lang, size, group] += times
        if counts:
            langs, sizes, units = zip(*counts)
            yield pa.RecordBatch.from_pydict({"lang": langs, "size": sizes, "unit": units, "times": list(counts.values())})


def fit(labelled: DataFrame, texts_per_language: int = 250, groups_per_language: int = 20_000) -> LanguageModel:
    """A model from the non-null ``text`` and ``lang`` of ``labelled``.

    It learns from about ``texts_per_language`` different texts of each language,
    those with the smallest hashes, which bounds its size.  It keeps all their words, and
    of each length the ``groups_per_language`` most frequent letter groups of every language.
    """
    texts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("order"))
    first = Window.partitionBy("lang").orderBy("order")
    # One row per language, written first so that Spark knows its size and sends it to the texts.
    last = saved(texts.select("lang", "order").distinct().withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= texts_per_language).groupBy("lang").agg(F.max("order").alias("last")), "language_samples")
    sample = texts.join(last, "lang").where(F.col("order") <= F.col("last"))
    frequent = Window.partitionBy("size", "lang").orderBy(F.desc("times"), "unit")
    units = (sample.select("lang", "text").mapInArrow(_count_units, "lang string, size long, unit string, times long")
             .groupBy("size", "unit", "lang").agg(F.sum("times").alias("times")).withColumn("place", F.row_number().over(frequent))
             .groupBy("size", "unit").agg(F.min("place").alias("place"), F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by")))
    table = units.where((F.col("size") == 0) | (F.col("place") <= groups_per_language)).toPandas().sort_values(["size", "unit"], ignore_index=True)
    languages = sorted({lang for by in table["by"] for lang in by})
    counts = np.array([[by.get(lang, 0) for lang in languages] for by in table["by"]], float).reshape(len(table), len(languages))
    weights = np.zeros_like(counts)
    sizes = table["size"].to_numpy()
    for size in range(LONGEST + 1):
        rows = sizes == size
        smoothed = counts[rows] + 0.5
        weights[rows] = np.log(smoothed / smoothed.sum(axis=0)) / max(1, size)
    weights -= weights.max(axis=1, keepdims=True) if len(languages) else 0
    places = {unit: i for i, unit in enumerate(table["unit"]) if sizes[i] > 0}
    return LanguageModel(languages, {u: i for i, u in enumerate(table["unit"]) if sizes[i] == 0}, places, weights)


def score_text(text: str | None, model: LanguageModel, remembered: dict[str, list[int]]) -> tuple[str, float]:
    """The likeliest language and its probability among those known."""
    words = LETTERS.findall(text.lower()) if text else []
    if not words or not model.languages:
        return UNKNOWN, 0.0
    rows: list[int] = []
    for word in words:
        row = model.words.get(word)
        if row is not None:
            rows.append(row)
            continue
        backed = remembered.get(word)
        if backed is None:
            backed = []
            for size in range(min(LONGEST, len(word) + 2), 0, -1):
                backed = [model.groups[g] for g in letter_groups(word, size) if g in model.groups]
                if backed:
                    break
            if len(remembered) < REMEMBERED:
                remembered[word] = backed
        rows += backed
    totals = model.weights[np.array(rows, np.int64)].sum(axis=0)
    odds = np.exp(totals - totals.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    Only ``text`` is looked at, as a whole.  A text that is null or has no
    letter is ``und`` with score 0; one whose letters the model has never seen
    gets its first language, with even odds.  Ties go to the language first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    names = [*kept.columns, "lang_pred", "score"]
    schema = StructType([*kept.schema, *StructType.fromDDL("lang_pred string, score double")])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered: dict[str, list[int]] = {}
        for batch in batches:
            found = [score_text(text.as_py(), shared.value, remembered) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=names)

    return kept.mapInArrow(predict, schema)
