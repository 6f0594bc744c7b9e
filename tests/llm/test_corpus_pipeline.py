"""Each stage of the corpus pipeline on a few texts made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, score double, n_words string, n_replaced int"


def words(seed: int, count: int = 60) -> str:
    return " ".join("".join(random.Random(seed * 1000 + i).choices("abcdefghij", k=5)) for i in range(count))


def rows(texts: dict[int, str | None], source: str = "good.example") -> list[tuple]:
    return [(i, text, source, 0.5, "own", 7) for i, text in texts.items()]


@pytest.fixture(scope="module")
def stages(spark):
    return dict(corpus_pipeline.STAGES)


def kept(frame) -> set[int]:
    found = frame.collect()
    assert frame.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all((r.score, r.n_words, r.n_replaced) == (0.5, "own", 7) for r in found)  # the documents' own columns
    return {r.doc_id for r in found}


def test_quality_classifier_drops_what_resembles_bad_labels(spark, stages, scratch_dir):
    texts = {i: words(i) if i % 2 else "$$$ ".join(words(i).upper().split()) for i in range(80)}
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    assert kept(stages["quality_classifier"](spark, docs, scratch_dir)) == {i for i in range(80) if i % 2}


def test_quality_rules_drop_bad_hosts_and_keep_tiny_ones(spark, stages, scratch_dir):
    shouting = {i: words(i) + " ###" * 40 + "\nsame line" * 30 for i in range(100, 160)}
    docs = spark.createDataFrame(rows({i: words(i) for i in range(50)}) + rows({50: "too short"}) + rows({51: None})
                                 + rows(shouting, "bad.example") + rows({200: words(200)}, "bad.example")
                                 + rows({300: words(300)}, "tiny.example") + rows({301: words(301)}, None), SCHEMA)
    assert kept(stages["quality_rules"](spark, docs, scratch_dir)) == {*range(50), 300, 301}


def test_near_copies_leave_one_of_each_group(spark, stages, scratch_dir):
    copy = words(1, 100)
    docs = spark.createDataFrame(rows({1: copy, 2: copy + " end", 3: words(3), 4: None, 5: ""}) + rows({3: words(3)}), SCHEMA)
    found = stages["near_copies"](spark, docs, scratch_dir)
    assert kept(found) == {1, 3, 4, 5} and found.count() == 4


def test_personal_data_and_packing(spark, stages, scratch_dir):
    docs = spark.createDataFrame(rows({1: "Write to anna.berg@mail.example.com", 2: "plain"}), SCHEMA)
    replaced = stages["personal_data"](spark, docs, scratch_dir)
    assert kept(replaced) == {1, 2} and replaced.where("text LIKE '%anna.berg%'").count() == 0
    packed = stages["packing"](spark, replaced.coalesce(1), scratch_dir).collect()
    assert {r.doc_id for r in packed} == {1, 2} and len({r.sequence_id for r in packed}) == 1
