"""The subpackage's jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm import (
    context_tree,
    exact_index,
    line_dedup,
    mixing,
    neighbours,
    ngram_join,
    personal_data,
    pieces,
    toxicity,
    training_order,
    vector_dedup,
)
from docloom.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of three folds out of four."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs, labels.where(_fold(4) != 2))
    return toxicity.score_toxicity(docs, model, "score").select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines or sentences seen earlier."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def jaccard_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.jaccard_components(_table(spark, data_dir, "documents"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("copies", "row_key")


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode back."""
    return pieces.encode_documents(_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the standard kinds."""
    standard = list(personal_data.KINDS[:4])
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in standard]
    return found.select("doc_id", *counts, F.sha2(text(of(*standard)).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def write_document_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token sequences in training order; returns where each one lies."""
    return training_order.write_training_order(_table(spark, data_dir, "documents"), fresh_dir(spark, "training_order"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that links with a cosine of at least 0.95 connect."""
    return vector_dedup.near_vector_groups(_table(spark, data_dir, "embeddings"))


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six folds out of seven."""
    scored = context_tree.score_texts(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of every group of documents that differ in white space alone."""
    entries = exact_index.write_index(_table(spark, data_dir, "documents"), fresh_dir(spark, "exact_index"))
    return exact_index.copy_groups(entries)
