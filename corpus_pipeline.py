"""Turn raw documents into token ids: drop toxic texts, repeats and near copies, mix, encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns what it keeps of ``docs``; all but the last return the columns that
they were given.  ``run`` chains them over the ``documents`` table and writes
each result to the shared checkpoint folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm.line_dedup import drop_repeated_lines
from docloom.llm.mixing import take_mix
from docloom.llm.ngram_join import jaccard_components
from docloom.llm.pieces import encode_documents
from docloom.llm.toxicity import score_toxicity, train_toxicity
from docloom.session import fresh_dir

REJECT_FROM = 0.3
SIMILAR = 0.8  # the share that two documents have in common if they count as near copies


def _rows(docs: DataFrame) -> DataFrame:
    """The rows whole beside their key, so that no column name can clash."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model learned from ``labels`` doesn't call toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(scored, model, "score").where(F.col("score") < REJECT_FROM).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop passages seen in earlier documents, and documents that consist almost wholly of them."""
    kept = drop_repeated_lines(docs, least_left=1 - SIMILAR)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_components(docs)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return _rows(docs).join(copies, F.col("key") == F.col("copy"), "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram jaccard join", drop_near_copies),
    ("mixing sources", mix_to_weights),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
