"""User profiles, analyst segment labels and how they meet the conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions.text import SPACE, norm, norm_upper
from docloom.functions.time import utc_month
from docloom.operators.documents import LATEST_DOCUMENTS_SQL, latest_documents

# The same results stated in SQL, used to test the reports below.
LATEST_USER_PROFILE_SQL = """
SELECT user_id, tenant_id, plan,
       upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country,
       lower(regexp_replace(external_ref, '^\\s+|\\s+$', '', 'g')) AS external_ref,
       updated_at, snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS snapshots
      FROM user_profiles) WHERE rn = 1
"""

LATEST_SEGMENT_LABEL_SQL = """
SELECT user_id, lower(regexp_replace(segment, '^\\s+|\\s+$', '', 'g')) AS segment,
       labeled_at, labels
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY labeled_at DESC, label_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS labels
      FROM segment_labels) WHERE rn = 1
"""

LABEL_CONFLICTS_SQL = """
SELECT user_id, list_sort(list(DISTINCT lower(regexp_replace(segment, '^\\s+|\\s+$', '', 'g')))) AS segments,
       count(*) AS labels
FROM segment_labels GROUP BY user_id
HAVING count(DISTINCT lower(regexp_replace(segment, '^\\s+|\\s+$', '', 'g'))) >= 2
"""

ORPHAN_CONVERSATIONS_SQL = """
SELECT _id, tenant_id, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY version DESC) AS rn FROM convo_docs)
WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM user_profiles)
"""

ENRICH_CONVERSATIONS_SQL = f"""
SELECT d._id, d.tenant_id, d.user_id, p.plan, p.country, t.tier
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY version DESC) AS rn FROM convo_docs) d
LEFT JOIN ({LATEST_USER_PROFILE_SQL}) p ON d.user_id = p.user_id
LEFT JOIN tenants t ON d.tenant_id = t.tenant_id
WHERE d.rn = 1
"""

MONTHLY_USER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
                FROM ({LATEST_DOCUMENTS_SQL})),
     started AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
     cohorts AS (SELECT cohort_month, count(*) AS cohort_users FROM started GROUP BY cohort_month),
     grid AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
              FROM cohorts),
     seen AS (SELECT cohort_month, month, count(*) AS n FROM active JOIN started USING (user_id) GROUP BY ALL)
SELECT cohort_month, month, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM grid LEFT JOIN seen USING (cohort_month, month)
"""


def latest_user_profile(profiles: DataFrame) -> DataFrame:
    """Each user's latest snapshot, country and reference cleaned, with its snapshot count."""
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy(F.col("updated_at").desc())
    ranked = profiles.select(
        "*",
        F.row_number().over(ordered).alias("_rn"),
        F.count(F.lit(1)).over(by_user).alias("snapshots"),
    )
    return ranked.filter(F.col("_rn") == 1).select(
        "user_id",
        "tenant_id",
        "plan",
        norm_upper("country").alias("country"),
        norm("external_ref").alias("external_ref"),
        "updated_at",
        "snapshots",
    )


def enrich_conversations(latest: DataFrame, profiles: DataFrame, tenants: DataFrame) -> DataFrame:
    """Attach plan and country of the user's latest profile and the tenant's tier.

    Both lookups are left joins on keys that are unique on the right side, so
    no document is dropped or repeated.  Spark broadcasts a side only when its
    measured size is under the broadcast threshold; otherwise it sort-merges.
    """
    prof = latest_user_profile(profiles).select("user_id", "plan", "country")
    tiers = tenants.select("tenant_id", "tier")
    return (
        latest.select("_id", "tenant_id", "user_id")
        .join(prof, "user_id", "left")
        .join(tiers, "tenant_id", "left")
        .select("_id", "tenant_id", "user_id", "plan", "country", "tier")
    )


def orphan_conversations(latest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Conversations whose user appears in no profile row (an anti join)."""
    return latest.select("_id", "tenant_id", "user_id").join(
        profiles.select("user_id"), "user_id", "left_anti"
    ).select("_id", "tenant_id", "user_id")


def latest_segment_label(labels: DataFrame) -> DataFrame:
    """Each labelled user's latest segment (ties by larger label_id), normalised."""
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy(F.col("labeled_at").desc(), F.col("label_id").desc())
    ranked = labels.select(
        "user_id",
        norm("segment").alias("segment"),
        "labeled_at",
        F.row_number().over(ordered).alias("_rn"),
        F.count(F.lit(1)).over(by_user).alias("labels"),
    )
    return ranked.filter(F.col("_rn") == 1).drop("_rn")


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Users whose labels name at least two distinct normalised segments."""
    return (
        labels.groupBy("user_id")
        .agg(
            F.array_sort(F.collect_set(norm("segment"))).alias("segments"),
            F.count(F.lit(1)).alias("labels"),
        )
        .filter(F.size("segments") >= 2)
    )


def user_segment_profile(latest_labels: DataFrame, features: DataFrame) -> DataFrame:
    """Average behaviour of the users of each labelled segment."""
    joined = latest_labels.select("user_id", "segment").join(features, "user_id", "inner")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("conversations").alias("mean_conversations"),
        F.avg("mean_messages").alias("mean_messages"),
        F.avg("api_share").alias("mean_api_share"),
        F.avg("escalated_share").alias("mean_escalated_share"),
        F.avg("mean_csat").alias("mean_csat"),
    )


def tenant_segment_mix(latest_labels: DataFrame, latest_profiles: DataFrame, tenants: DataFrame) -> DataFrame:
    """Labelled users per tenant tier and segment, with the share within the tier."""
    tiered = (
        latest_labels.select("user_id", "segment")
        .join(latest_profiles.select("user_id", "tenant_id"), "user_id", "left")
        .join(tenants.select("tenant_id", "tier"), "tenant_id", "left")
    )
    counts = tiered.groupBy("tier", "segment").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy("tier"))
    return counts.withColumn("share", F.col("users") / total)


def monthly_user_retention(docs: DataFrame) -> DataFrame:
    """Share of the users who started in a month that come back in each later month.

    ``docs`` may hold several versions per document.  A user starts in the UTC
    month of their first conversation; months without activity are listed too.
    """
    latest = latest_documents(docs.select("_id", "version", "user_id", "created_at"))
    active = latest.where(F.col("user_id").isNotNull()).select("user_id", utc_month("created_at").alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    seen = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
    # From here on there is one row per pair of months.
    last = seen.agg(F.max("month").alias("last_month"))
    started = seen.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("active_users").alias("cohort_users"))
    grid = started.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_users", F.explode(F.expr("sequence(cohort_month, last_month, interval 1 month)")).alias("month"))
    found = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return grid.join(seen, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_users", found.alias("active_users"), (found / F.col("cohort_users")).alias("retention"))


def segment_terms(latest_labels: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms that most set each segment's users apart from other labelled users.

    Terms are the lower-cased, white-space separated pieces of the users' own
    messages.  A term's lift is the share of the segment's users who used it
    less that share among all other labelled users; users without any term
    don't count.  Texts become distinct terms before versions are compared, and
    each user counts once per term, so a busy user costs no more than others.
    """
    own = F.filter("messages", lambda m: (norm(m["role"]) == "user") & m["text"].isNotNull())
    terms = F.array_distinct(F.flatten(F.transform(own, lambda m: F.split(F.lower(m["text"]), f"{SPACE}+"))))
    latest = latest_documents(docs.select("_id", "version", "user_id", terms.alias("terms")))
    used = (latest.join(latest_labels.select("user_id", "segment"), "user_id")
            .select("user_id", "segment", F.explode("terms").alias("term")).where("term <> ''").distinct())
    sizes = used.groupBy("segment").agg(F.count_distinct("user_id").alias("segment_users"))
    sizes = sizes.withColumn("all_users", F.sum("segment_users").over(Window.partitionBy()))
    counts = used.groupBy("segment", "term").agg(F.count(F.lit(1)).alias("users"))
    counts = counts.withColumn("all_with_term", F.sum("users").over(Window.partitionBy("term")))
    others = F.col("all_users") - F.col("segment_users")
    shares = counts.join(sizes, "segment").select(
        "segment", "term", "users", (F.col("users") / F.col("segment_users")).alias("share"),
        F.when(others > 0, (F.col("all_with_term") - F.col("users")) / others).otherwise(0.0).alias("other_share"),
    ).withColumn("lift", F.col("share") - F.col("other_share"))
    best = Window.partitionBy("segment").orderBy(F.col("lift").desc(), "term")
    return shares.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select(
        "segment", "rank", "term", "users", "share", "other_share", "lift")
