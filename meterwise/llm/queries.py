"""The text operators applied to the whole tables of a folder.

Each function takes (spark, base_dir), reads its table there, runs one
operator with production settings and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import (chunked_encoding, embedding_links, language_id, packing, piece_encoding, quality_neighbours,
                           quality_rules, sketch_join, surrogates, token_shards, url_filter)
from meterwise.llm.tables import saved
from meterwise.session import run_folder

URL_RULES = [url_filter.Rule(*rule) for rule in [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
    ("block", "net/fr/")]]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), window=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def indexed_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document read back from freshly written token shards, with its place in the corpus."""
    path = run_folder(spark, "token_shards")
    token_shards.write_shards(read_table(spark, base_dir, "documents"), path, end_id=2)
    found = token_shards.read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (found.join(token_shards.shard_starts(spark, path), ["part", "shard"])
            .select("doc_id", (F.col("tokens_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def encode_by_shared_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    coded = chunked_encoding.encode_and_decode(read_table(spark, base_dir, "documents"))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the host and path of its URL."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def judge_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether its own and its host's quality let it stay."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    counted = saved(quality_rules.count_words_and_lines(docs).drop("text"), "host_rules")
    return quality_rules.judge(counted).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is kept out of the training texts."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document by its labelled neighbours; a fifth of the ids is kept out of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_neighbours.score(docs, quality_neighbours.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def link_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the group it belongs to."""
    return embedding_links.link_vectors(read_table(spark, base_dir, "embeddings"))


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by its five-word shingles."""
    return sketch_join.group_texts(read_table(spark, base_dir, "documents")).drop("group_id")


def replace_personal_data(spark: SparkSession, base_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document with its personal data replaced; keep ``key`` secret where the result is shared."""
    return surrogates.replace_personal_data(read_table(spark, base_dir, "documents"), key)


def encode_by_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count in the piece vocabulary, with digests of its ids and of the text they decode to."""
    coded = piece_encoding.encode_and_decode(read_table(spark, base_dir, "documents"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
