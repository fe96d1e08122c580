"""Jobs over the typed conversation documents and the tables around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docloom.operators import conversations as conv
from docloom.operators import documents as docs
from docloom.operators import users
from docloom.sources.tables import read_table


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.latest_documents(read_table(spark, data_dir, "convo_docs"))


def _measured(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.latest_measured(read_table(spark, data_dir, "convo_docs"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of the typed conversations, copies and versions included."""
    return docs.count_rows(read_table(spark, data_dir, "convo_docs"))


def dedupe_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per conversation id at its highest version."""
    return docs.dedupe_latest_version(read_table(spark, data_dir, "convo_docs"))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids read more than once, with exact copies told apart from versions."""
    return docs.duplicate_id_report(read_table(spark, data_dir, "convo_docs"))


def field_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, null and distinct counts for every column of the typed read."""
    return docs.field_null_profile(read_table(spark, data_dir, "convo_docs"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five documents in (_id, version) order for a quick look."""
    return docs.sample_rows(read_table(spark, data_dir, "convo_docs"))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten documents as JSON text, for logs and inspection."""
    return docs.rows_to_json(read_table(spark, data_dir, "convo_docs"))


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message of each conversation's latest version."""
    return conv.flatten_messages(_latest(spark, data_dir))


def flatten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations per tenant and normalised tag."""
    return conv.flatten_tags(_latest(spark, data_dir))


def conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message, turn, token and duration statistics per conversation."""
    return conv.conversation_stats(_measured(spark, data_dir))


def tenant_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations, messages and active users per tenant and day."""
    return conv.tenant_daily_activity(_measured(spark, data_dir))


def segment_turns_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation segments split at pauses over thirty minutes."""
    return conv.segment_turns_by_gap(_measured(spark, data_dir))


def turn_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose turn or timestamp goes backwards."""
    return conv.turn_order_violations(_measured(spark, data_dir))


def response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the assistant answers users, per tenant."""
    return conv.response_latency(_measured(spark, data_dir))


def top_users_by_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's three most active users."""
    return conv.top_users_by_messages(_measured(spark, data_dir))


def cost_by_tenant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact conversation cost per tenant and month."""
    return conv.cost_by_tenant_month(_latest(spark, data_dir))


def language_mix_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages per tenant with counts and shares."""
    return conv.language_mix_by_tenant(_latest(spark, data_dir))


def tenant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per tenant, tenants without conversations included."""
    return conv.tenant_scorecard(_latest(spark, data_dir), read_table(spark, data_dir, "tenants"))


def sample_conversations_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable one-percent sample of conversations in every tenant."""
    return conv.sample_conversations_by_tenant(_latest(spark, data_dir))


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour features from the latest conversations."""
    return conv.user_activity_features(_measured(spark, data_dir))


def enrich_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation with its user's plan and country and its tenant's tier."""
    return users.enrich_conversations(
        _latest(spark, data_dir),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "tenants"),
    )


def orphan_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations whose user has no profile."""
    return users.orphan_conversations(_latest(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest profile snapshot, cleaned."""
    return users.latest_user_profile(read_table(spark, data_dir, "user_profiles"))


def latest_segment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled user's latest segment."""
    return users.latest_segment_label(read_table(spark, data_dir, "segment_labels"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose analysts disagree on the segment."""
    return users.label_conflicts(read_table(spark, data_dir, "segment_labels"))


def user_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average behaviour of each labelled segment's users."""
    labels = users.latest_segment_label(read_table(spark, data_dir, "segment_labels"))
    features = conv.user_activity_features(_measured(spark, data_dir))
    return users.user_segment_profile(labels, features)


def tenant_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users per tenant tier and segment."""
    labels = users.latest_segment_label(read_table(spark, data_dir, "segment_labels"))
    profiles = users.latest_user_profile(read_table(spark, data_dir, "user_profiles"))
    return users.tenant_segment_mix(labels, profiles, read_table(spark, data_dir, "tenants"))


def monthly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new users who come back in later months."""
    return users.monthly_user_retention(read_table(spark, data_dir, "convo_docs"))


def segment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms that most set each segment's users apart."""
    labels = users.latest_segment_label(read_table(spark, data_dir, "segment_labels"))
    return users.segment_terms(labels, read_table(spark, data_dir, "convo_docs"))
