"""The dataset manifest against a tree built row by row."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from meterwise.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and every leaf's siblings from the leaf up."""
    below, seen = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    seen[leaf] += "".join(nodes[i] for i in run if i != own)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], seen


def test_rows_are_written_with_lengths_and_dashes(spark):
    rows = spark.createDataFrame([(7, "é|a", None), (None, "", "x")], "n long, text string, other string")
    assert ([r[0] for r in rows.select(merkle.row_digest(*map(F.col, rows.columns))).collect()]
            == [digest("1:74:é|a-"), digest("-0:1:x")])


def test_manifest_equals_a_tree_built_row_by_row(spark):
    sizes = {None: 1, "": 2, "Z": 16, "a": 17, "b": 300, "é": 33} | {f"s{i:02}": 1 for i in range(12)}
    rows = [(key, source, digest(f"{source} {key}"), "kept") for source, size in sizes.items() for key in range(size)]
    given = spark.createDataFrame(rows, "key long, source string, leaf string, place string").repartition(7)
    listed = merkle.manifest(given, "source", "key")
    found = {(r.source, r.key): r for r in listed.select(
        "*", merkle.proof_digest(F.col("path")).alias("proof"), merkle.folded_root("leaf", F.col("path")).alias("folded"),
        merkle.folded_root(F.lit("tampered"), F.col("path")).alias("broken")).collect()}

    trees = {source: tree([digest(f"{source} {key}") for key in range(size)]) for source, size in sizes.items()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, above = tree([trees[source][0] for source in order])
    assert len(found) == len(rows)
    for source, upper in zip(order, above):
        for key, siblings in enumerate(trees[source][1]):
            row = found[source, key]
            assert (row.subroot, row.root, row.folded, row.place) == (trees[source][0], root, root, "kept")
            assert row.proof == digest(siblings + upper) and row.broken != root


def test_single_rows_repeated_rows_and_empty_tables(spark):
    schema = "key long, source string, leaf string"
    one = merkle.manifest(spark.createDataFrame([(1, "a", "x")], schema), "source", "key").first()
    assert (one.subroot, one.root, one.path) == ("x", "x", [])
    twice = merkle.manifest(spark.createDataFrame([(1, None, "x"), (1, None, "x")], schema), "source", "key").collect()
    assert [r.root for r in twice] == [digest("xx")] * 2
    assert merkle.manifest(spark.createDataFrame([], schema), "source", "key").count() == 0
