"""Reports over the typed conversations, compared with the same results stated in SQL."""

from __future__ import annotations

import pytest

from docloom.jobs import documents as jobs
from docloom.operators import conversations as conv
from docloom.operators import documents as docs
from docloom.operators import users
from tests.compare import assert_same

CASES = [
    (jobs.count_rows, docs.COUNT_ROWS_SQL),
    (jobs.dedupe_latest_version, docs.DEDUPE_LATEST_VERSION_SQL),
    (jobs.duplicate_id_report, docs.DUPLICATE_ID_REPORT_SQL),
    (jobs.sample_rows, docs.SAMPLE_ROWS_SQL),
    (jobs.flatten_messages, conv.FLATTEN_MESSAGES_SQL),
    (jobs.conversation_stats, conv.CONVERSATION_STATS_SQL),
    (jobs.flatten_tags, conv.FLATTEN_TAGS_SQL),
    (jobs.tenant_daily_activity, conv.TENANT_DAILY_ACTIVITY_SQL),
    (jobs.cost_by_tenant_month, conv.COST_BY_TENANT_MONTH_SQL),
    (jobs.top_users_by_messages, conv.TOP_USERS_BY_MESSAGES_SQL),
    (jobs.language_mix_by_tenant, conv.LANGUAGE_MIX_BY_TENANT_SQL),
    (jobs.tenant_scorecard, conv.TENANT_SCORECARD_SQL),
    (jobs.latest_user_profile, users.LATEST_USER_PROFILE_SQL),
    (jobs.latest_segment_label, users.LATEST_SEGMENT_LABEL_SQL),
    (jobs.label_conflicts, users.LABEL_CONFLICTS_SQL),
    (jobs.orphan_conversations, users.ORPHAN_CONVERSATIONS_SQL),
    (jobs.enrich_conversations, users.ENRICH_CONVERSATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), data_dir, sql)
