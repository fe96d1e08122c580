"""Per-conversation and per-tenant reports over the latest documents.

Functions that return messages or tags take the latest documents (see
``operators.documents.latest_documents``).  Reports that only need numbers
take the latest *measured* documents (``latest_measured``): every row's
messages are reduced to numbers where they are read, so the search for the
latest version never shuffles message texts.  Work inside one conversation
uses array higher-order functions (``filter``, ``transform``, ``aggregate``)
and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions.text import norm, word_count
from docloom.functions.time import seconds_between, utc_date, utc_month
from docloom.operators.documents import LATEST_DOCUMENTS_SQL, latest_documents

# Thirty minutes in microseconds: a longer pause between messages starts a
# new segment.
SEGMENT_GAP_MICROS = 30 * 60 * 1_000_000

# The same results stated in SQL, used to test the reports below; TRIM_LOWER is
# how they normalise labels.
TRIM_LOWER = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

FLATTEN_MESSAGES_SQL = f"""
SELECT _id, CAST(position AS INTEGER) AS position, m.turn AS turn,
       {TRIM_LOWER.format('m.role')} AS role, m.text AS text, m.ts AS ts,
       m.tokens AS tokens, tenant_id, user_id
FROM (SELECT _id, tenant_id, user_id, unnest(messages) AS m,
             generate_subscripts(messages, 1) AS position
      FROM ({LATEST_DOCUMENTS_SQL}))
"""

CONVERSATION_STATS_SQL = f"""
SELECT _id, tenant_id, user_id, CAST(len(messages) AS INTEGER) AS n_messages,
  CAST(len(list_filter(messages, lambda m: {TRIM_LOWER.format('m.role')} = 'user')) AS INTEGER) AS user_turns,
  CAST(len(list_filter(messages, lambda m: {TRIM_LOWER.format('m.role')} = 'assistant')) AS INTEGER) AS assistant_turns,
  CAST(list_sum(list_transform(messages, lambda m: m.tokens)) AS BIGINT) AS total_tokens,
  list_min(list_transform(messages, lambda m: m.ts)) AS first_ts,
  list_max(list_transform(messages, lambda m: m.ts)) AS last_ts,
  (epoch_us(list_max(list_transform(messages, lambda m: m.ts)))
   - epoch_us(list_min(list_transform(messages, lambda m: m.ts)))) / 1e6 AS duration_s
FROM ({LATEST_DOCUMENTS_SQL})
"""

FLATTEN_TAGS_SQL = f"""
SELECT tenant_id, tag, count(*) AS conversations FROM (
  SELECT DISTINCT _id, tenant_id, {TRIM_LOWER.format('t')} AS tag
  FROM (SELECT _id, tenant_id, unnest(tags) AS t FROM ({LATEST_DOCUMENTS_SQL})))
WHERE tag <> '' GROUP BY ALL
"""

TENANT_DAILY_ACTIVITY_SQL = f"""
SELECT tenant_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
       count(*) AS conversations, sum(len(messages))::BIGINT AS messages,
       count(DISTINCT user_id) AS active_users
FROM ({LATEST_DOCUMENTS_SQL}) GROUP BY ALL
"""

COST_BY_TENANT_MONTH_SQL = f"""
SELECT tenant_id, date_trunc('month', CAST(timezone('UTC', created_at) AS DATE))::DATE AS month,
       CAST(sum(cost_usd) AS DECIMAL(28,6)) AS total_cost,
       count(cost_usd) AS priced, count(*) AS conversations
FROM ({LATEST_DOCUMENTS_SQL}) GROUP BY ALL
"""

TOP_USERS_BY_MESSAGES_SQL = f"""
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, user_id, messages FROM (
  SELECT tenant_id, user_id, messages,
         row_number() OVER (PARTITION BY tenant_id ORDER BY messages DESC, user_id) AS rank
  FROM (SELECT tenant_id, user_id, sum(len(messages))::BIGINT AS messages
        FROM ({LATEST_DOCUMENTS_SQL}) GROUP BY ALL))
WHERE rank <= 3
"""

LANGUAGE_MIX_BY_TENANT_SQL = f"""
SELECT tenant_id, lang, conversations,
       conversations / sum(conversations) OVER (PARTITION BY tenant_id) AS share
FROM (SELECT tenant_id, {TRIM_LOWER.format('lang')} AS lang, count(*) AS conversations
      FROM ({LATEST_DOCUMENTS_SQL}) GROUP BY ALL)
"""

TENANT_SCORECARD_SQL = f"""
SELECT t.tenant_id, t.tenant_code, t.tier,
       coalesce(d.conversations, 0)::BIGINT AS conversations,
       coalesce(d.users, 0)::BIGINT AS users,
       coalesce(d.escalated, 0)::BIGINT AS escalated,
       d.mean_csat, d.total_cost
FROM tenants t LEFT JOIN (
  SELECT tenant_id, count(*) AS conversations, count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE {TRIM_LOWER.format('status')} = 'escalated') AS escalated,
         avg(csat) AS mean_csat, CAST(sum(cost_usd) AS DECIMAL(28,6)) AS total_cost
  FROM ({LATEST_DOCUMENTS_SQL}) GROUP BY tenant_id) d USING (tenant_id)
"""

def _role(m):
    return norm(m["role"])


def flatten_messages(latest: DataFrame) -> DataFrame:
    """One row per message of the latest documents, role normalised."""
    exploded = latest.select(
        "_id", "tenant_id", "user_id", F.posexplode("messages").alias("pos", "m")
    )
    return exploded.select(
        "_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.turn").alias("turn"),
        norm(F.col("m.role")).alias("role"),
        F.col("m.text").alias("text"),
        F.col("m.ts").alias("ts"),
        F.col("m.tokens").alias("tokens"),
        "tenant_id",
        "user_id",
    )


def measured(docs: DataFrame) -> DataFrame:
    """The documents with numbers about their messages in place of the messages.

    Columns that a report does not use are pruned with their computation.
    """
    msgs = F.col("messages")
    tokens = F.aggregate(
        msgs,
        F.lit(None).cast("bigint"),
        lambda acc, m: F.when(m["tokens"].isNull(), acc).otherwise(
            F.coalesce(acc, F.lit(0).cast("bigint")) + m["tokens"]
        ),
    )
    times = F.transform(msgs, lambda m: m["ts"])
    user_texts = F.filter(msgs, lambda m: (_role(m) == "user") & m["text"].isNotNull())
    return docs.select(
        *[c for c in docs.columns if c != "messages"],
        F.size(msgs).cast("int").alias("n_messages"),
        F.size(F.filter(msgs, lambda m: _role(m) == "user")).cast("int").alias("user_turns"),
        F.size(F.filter(msgs, lambda m: _role(m) == "assistant")).cast("int").alias("assistant_turns"),
        tokens.alias("total_tokens"),
        F.array_min(times).alias("first_ts"),
        F.array_max(times).alias("last_ts"),
        F.transform(msgs, lambda m: F.struct(m["ts"].alias("ts"), (_role(m) == "user").alias("by_user"))).alias("beats"),
        _order_breaks().alias("order_breaks"),
        _latencies(msgs).alias("latencies_s"),
        F.size(user_texts).alias("user_texts"),
        F.aggregate(
            user_texts, F.lit(0).cast("bigint"), lambda acc, m: acc + word_count(m["text"])
        ).alias("user_words"),
    )


def latest_measured(docs: DataFrame) -> DataFrame:
    """The latest version of every document, measured before rows are shuffled."""
    return latest_documents(measured(docs))


def _order_breaks():
    """Positions (from 2) whose turn or timestamp goes back from the message before."""
    return F.expr(
        """
        CASE WHEN size(messages) >= 2 THEN
          filter(
            transform(sequence(2, size(messages)), p -> named_struct(
              'position', p,
              'turn_back', coalesce(element_at(messages, p).turn <= element_at(messages, p - 1).turn, false),
              'ts_back', coalesce(element_at(messages, p).ts < element_at(messages, p - 1).ts, false))),
            b -> b.turn_back OR b.ts_back)
        END
        """
    )


def _latencies(msgs):
    """Seconds from each user message to an assistant message right after it."""
    return F.filter(
        F.transform(
            F.sequence(F.lit(2), F.greatest(F.size(msgs), F.lit(2))),
            lambda p: F.when(
                (F.size(msgs) >= p)
                & (norm(F.element_at(msgs, p - 1)["role"]) == "user")
                & (norm(F.element_at(msgs, p)["role"]) == "assistant"),
                seconds_between(F.element_at(msgs, p - 1)["ts"], F.element_at(msgs, p)["ts"]),
            ),
        ),
        lambda x: x.isNotNull() & (x >= 0),
    )


def conversation_stats(latest: DataFrame) -> DataFrame:
    """Message, turn, token and duration statistics per measured conversation."""
    return latest.select(
        "_id", "tenant_id", "user_id", "n_messages", "user_turns", "assistant_turns", "total_tokens",
        "first_ts", "last_ts",
        seconds_between(F.col("first_ts"), F.col("last_ts")).alias("duration_s"),
    )


def segment_turns_by_gap(latest: DataFrame, gap_micros: int = SEGMENT_GAP_MICROS) -> DataFrame:
    """Split each measured conversation at pauses longer than ``gap_micros``.

    Messages with a timestamp are ordered by time, ties by array position.
    The window is partitioned by ``_id``, the partitioning the latest-version
    step already produced, so it adds no shuffle.
    """
    timed = latest.select("_id", F.posexplode("beats").alias("pos", "m")).filter(F.col("m.ts").isNotNull())
    w = Window.partitionBy("_id").orderBy(F.col("m.ts"), F.col("pos"))
    gap = F.unix_micros(F.col("m.ts")) - F.unix_micros(F.lag(F.col("m.ts")).over(w))
    starts = timed.withColumn(
        "starts", F.when(gap.isNull() | (gap > gap_micros), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "segment_no",
        F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy("_id", "segment_no").agg(
        F.min("m.ts").alias("start_ts"),
        F.max("m.ts").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("messages"),
        F.count(F.when(F.col("m.by_user"), 1)).cast("int").alias("user_messages"),
    )


def turn_order_violations(latest: DataFrame) -> DataFrame:
    """Messages of measured conversations whose turn or timestamp goes backwards."""
    flagged = latest.select("_id", F.explode("order_breaks").alias("c"))
    kinds = F.filter(
        F.array(
            F.when(F.col("c.turn_back"), F.lit("turn")),
            F.when(F.col("c.ts_back"), F.lit("ts")),
        ),
        lambda k: k.isNotNull(),
    )
    return flagged.select(
        "_id", F.col("c.position").cast("int").alias("position"), F.explode(kinds).alias("kind")
    )


def response_latency(latest: DataFrame) -> DataFrame:
    """Per tenant, how fast assistants answer users in measured conversations."""
    pairs = latest.select("tenant_id", F.explode("latencies_s").alias("latency_s"))
    return pairs.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("latency_s").alias("mean_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
    )


def flatten_tags(latest: DataFrame) -> DataFrame:
    """Conversations per tenant and normalised tag; a tag counts once per document."""
    tags = F.array_distinct(
        F.filter(F.transform("tags", lambda t: norm(t)), lambda t: (t != "") & t.isNotNull())
    )
    return (
        latest.select("tenant_id", F.explode(tags).alias("tag"))
        .groupBy("tenant_id", "tag")
        .agg(F.count(F.lit(1)).alias("conversations"))
    )


def tenant_daily_activity(latest: DataFrame) -> DataFrame:
    """Conversations, messages and distinct active users per tenant and UTC day."""
    return (
        latest.select("tenant_id", "user_id", utc_date("created_at").alias("day"), "n_messages")
        .groupBy("tenant_id", "day")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.sum("n_messages").cast("bigint").alias("messages"),
            F.count_distinct("user_id").alias("active_users"),
        )
    )


def top_users_by_messages(latest: DataFrame, k: int = 3) -> DataFrame:
    """Each tenant's ``k`` users with the most messages, ties by smaller user_id.

    The filter on ``row_number`` lets Spark keep only ``k`` rows per tenant in
    every partition before the exchange, so a hot tenant costs little.
    """
    per_user = latest.groupBy("tenant_id", "user_id").agg(
        F.sum("n_messages").cast("bigint").alias("messages")
    )
    w = Window.partitionBy("tenant_id").orderBy(F.col("messages").desc(), F.col("user_id"))
    return (
        per_user.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("tenant_id", "rank", "user_id", "messages")
    )


def cost_by_tenant_month(latest: DataFrame) -> DataFrame:
    """Exact decimal cost per tenant and UTC month."""
    return (
        latest.groupBy("tenant_id", utc_month("created_at").alias("month"))
        .agg(
            F.sum("cost_usd").cast("decimal(28,6)").alias("total_cost"),
            F.count("cost_usd").alias("priced"),
            F.count(F.lit(1)).alias("conversations"),
        )
    )


def language_mix_by_tenant(latest: DataFrame) -> DataFrame:
    """Conversations per tenant and normalised language, with the tenant share."""
    counts = latest.groupBy("tenant_id", norm("lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("conversations")
    )
    total = F.sum("conversations").over(Window.partitionBy("tenant_id"))
    return counts.withColumn("share", F.col("conversations") / total)


def tenant_scorecard(latest: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per known tenant: volume, users, escalations, satisfaction, cost."""
    per_tenant = latest.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.when(norm("status") == "escalated", 1)).alias("escalated"),
        F.avg("csat").alias("mean_csat"),
        F.sum("cost_usd").cast("decimal(28,6)").alias("total_cost"),
    )
    joined = tenants.select("tenant_id", "tenant_code", "tier").join(per_tenant, "tenant_id", "left")
    return joined.select(
        "tenant_id",
        "tenant_code",
        "tier",
        F.coalesce("conversations", F.lit(0)).cast("bigint").alias("conversations"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("escalated", F.lit(0)).cast("bigint").alias("escalated"),
        "mean_csat",
        "total_cost",
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the sample is the
    same for the same seed however the data is partitioned or re-read.
    """
    scale = float(1 << 53)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(scale)
    return df.filter(u < F.lit(fraction))


def sample_conversations_by_tenant(latest: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of conversations; each tenant gets its share."""
    return sample_by_key(latest, "_id", fraction, seed).select("_id", "tenant_id")


def user_activity_features(latest: DataFrame) -> DataFrame:
    """Per-user behaviour features of measured conversations, the input of segmentation."""
    per_doc = latest.select(
        "user_id", "n_messages", "csat", "user_texts", "user_words",
        F.when(norm("channel") == "api", 1.0).otherwise(0.0).alias("is_api"),
        F.when(norm("status") == "escalated", 1.0).otherwise(0.0).alias("is_escalated"),
        utc_date("created_at").alias("day"),
    )
    return per_doc.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.sum("n_messages").cast("bigint").alias("messages"),
        (F.sum("n_messages") / F.count(F.lit(1))).alias("mean_messages"),
        F.avg("is_api").alias("api_share"),
        F.avg("is_escalated").alias("escalated_share"),
        F.avg("csat").alias("mean_csat"),
        F.count_distinct("day").alias("active_days"),
        (F.sum("user_words") / F.when(F.sum("user_texts") > 0, F.sum("user_texts"))).alias("mean_user_words"),
    )
