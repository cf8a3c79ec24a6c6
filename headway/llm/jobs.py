"""Corpus jobs: one function per job, ``(spark, corpus_dir) -> DataFrame``, over whole tables.

Each job applies one operator of this package to its table and returns the
operator's result as narrow columns: counts, flags and digests of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (centroids, contamination, licenses, lines, near_copies, pages, quality, sequences, shards,
                         tokens)
from headway.session import materialize
from headway.sources.tables import read_table

#: Names of the rank file and the word tokenizer in the tokenizer folder, and the number of shards a corpus is dealt into.
RANK_FILE, WORD_FILE, SHARDS = "byte_bpe_50k.tiktoken", "word_bpe_49k.json", 24
CLUSTERS = 8


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A file of a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def rank_table(folder: str | None = None) -> bytes:
    """The BPE rank table from a tokenizer folder."""
    return tokenizer_file(RANK_FILE, folder)


def judge_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Counts, posterior quality and the keep decision of every document."""
    docs = read_table(spark, corpus_dir, "documents")
    measured = materialize(docs.select("doc_id", quality.measures(F.col("text")).alias("m")), "measures")
    return quality.judge(measured, quality.fit_label_model(measured)).select(
        "doc_id", *[F.col(f"m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "quality")


def measure_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = contamination.measure_contamination(
        read_table(spark, corpus_dir, "documents"), read_table(spark, corpus_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def remove_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's text without lines that stand, exactly or nearly, earlier in the corpus."""
    cleaned = lines.remove_repeated_lines(read_table(spark, corpus_dir, "documents"))
    return cleaned.select("row.doc_id", "clean_text", "n_lines", "n_removed", "emptied")


def encode_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Token count and digests of the token IDs and of the decoded bytes of every document."""
    return digest_tokens(read_table(spark, corpus_dir, "documents"), rank_table())


def token_rows(docs: DataFrame, table: bytes) -> DataFrame:
    """All columns of ``docs`` but the text, with its ``token_ids``."""
    rest = [c for c in docs.columns if c not in ("text", "token_ids")]
    return docs.select(*rest, tokens.encode(F.col("text"), table).alias("token_ids"))


def digest_tokens(docs: DataFrame, table: bytes) -> DataFrame:
    encoded = docs.select("doc_id", tokens.encode(F.col("text"), table).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids"), table), 256).alias("decoded_sha256"))


def assign_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shard and slot of every document, shards being of nearly equal size in bytes."""
    check = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    dealt = shards.assign_shards(read_table(spark, corpus_dir, "documents"), SHARDS, [F.col("doc_id"), check])
    return dealt.select(
        "row.doc_id", "size", "row.text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near copies it belongs to."""
    grouped = near_copies.group_near_copies(read_table(spark, corpus_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def render_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The visible text of every web page, with its layout."""
    return read_table(spark, corpus_dir, "pages").select(
        "page_id", "url", pages.visible_text(F.col("html")).alias("text"))


def find_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every paragraph of the corpus that is a licence notice, with its licence family."""
    found = licenses.find_licenses(read_table(spark, corpus_dir, "documents"))
    return found.withColumnRenamed("key_id", "doc_id").drop("key_text")


def cluster_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The nearest of eight fitted centroids for every vector, with the spread of its cluster and of all."""
    whole = centroids.whole_vectors(read_table(spark, corpus_dir, "embeddings"), carried=[F.col("vec_id")])
    start = centroids.first_centroids(whole, CLUSTERS, F.sha2(F.concat(F.lit("3:"), F.col("row.vec_id")), 256))
    fitted = centroids.fit_centroids(whole, start)
    assigned = materialize(centroids.assign_clusters(whole, fitted), "clusters")
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(fitted.tolist())],
                                    "cluster int, components string")
    # One row for each centroid.
    clusters = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    total = assigned.agg(F.sum("distance")).first()[0]
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "row.vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        F.sha2("components", 256).alias("centroid_sha256"))


def pack_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences, with a checksum of their token IDs."""
    cut = sequences.cut_documents(read_table(spark, corpus_dir, "documents"), tokenizer_file(WORD_FILE).decode(),
                                  carried=[F.col("doc_id")])
    packed = sequences.pack(cut.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("row.*", "sequence_id", "offset")
