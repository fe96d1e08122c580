"""Jobs for text summaries and behavioural segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docloom.operators import approx, segments
from docloom.operators.conversations import latest_measured, user_activity_features
from docloom.operators.documents import latest_documents
from docloom.operators.users import latest_segment_label
from docloom.sources.tables import read_table


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_documents(read_table(spark, data_dir, "convo_docs"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent terms in conversation messages."""
    return approx.frequent_terms(_latest(spark, data_dir))


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message length quantiles per role."""
    return approx.message_length_quantiles(_latest(spark, data_dir))


def kmeans_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five behavioural clusters of users."""
    return segments.kmeans_segments(user_activity_features(latest_measured(read_table(spark, data_dir, "convo_docs"))))


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A segment predicted for every user by a model trained on analyst labels."""
    features = user_activity_features(latest_measured(read_table(spark, data_dir, "convo_docs")))
    labels = latest_segment_label(read_table(spark, data_dir, "segment_labels"))
    return segments.segment_classifier(features, labels)


def segment_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the segment classifier per segment."""
    features = user_activity_features(latest_measured(read_table(spark, data_dir, "convo_docs")))
    labels = latest_segment_label(read_table(spark, data_dir, "segment_labels"))
    return segments.segment_accuracy(segments.held_out_segments(features, labels))
