"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written to the shared folder and read back as the next stage's documents.
Null texts count as empty.  All columns of the documents are kept as they are,
also those named like a column that a stage uses, until the last stage packs the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import packing, quality_neighbours, quality_rules, sketch_join, surrogates
from meterwise.llm.tables import beside_own_columns, in_small_batches, saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that their labelled neighbours vote to be of low quality."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality_neighbours.fit(docs, labels)
    return beside_own_columns(in_small_batches(docs), ["score"], lambda own: quality_neighbours.score(own, model).where("score >= 0.3"))


def keep_good_hosts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host mostly does."""

    def judge(own: DataFrame) -> DataFrame:
        return quality_rules.judge(saved(quality_rules.count_words_and_lines(own), "host_rules")).where("kept")

    return beside_own_columns(docs, [*quality_rules.COUNTS, "base_failed", "kept"], judge)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows that repeat it go too."""
    groups = saved(sketch_join.group_texts(in_small_batches(docs)), "near_copies")
    copies = saved(groups.where("doc_id != component_id").select("doc_id").distinct(), "near_copies")
    repeated = saved(groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "near_copies")
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return beside_own_columns(docs, ["n_replaced"], lambda own: surrogates.replace_personal_data(own, key="surrogates"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack all token ids into sequences of 2048."""
    return packing.pack(in_small_batches(docs), window=2048, end_id=1)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("quality_rules", keep_good_hosts),
    ("near_copies", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
