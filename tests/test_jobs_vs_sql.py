"""Every table job with a fixed result equals its DuckDB statement."""

from __future__ import annotations

import pytest

from twinflow import jobs, jobs_sql
from tests.compare import assert_same
from tests.conftest import duck_for

STATEMENTS = {name.lower(): getattr(jobs_sql, name) for name in dir(jobs_sql)
              if name.isupper() and not name.startswith("_") and name != "CHAIN"}
# Runs several batches; it has its own test.
SKIP = {"incremental_sync_batches"}


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - SKIP))
def test_job_matches_sql(spark, data_dir, name):
    assert_same(getattr(jobs, name)(spark, data_dir), duck_for(data_dir).sql(STATEMENTS[name]))


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)


ODD = ["dedupe_change_log", "quarantine_corrupt_events", "scan_ticket_events", "scan_issue_events",
       "scan_threads", "scan_target_attachments", "extract_ticket_attachments", "load_attachment_content",
       "resolve_links", "duplicate_links_report", "event_outcomes", "sync_issue_creates", "compact_backlog", "field_changes"]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_dirty_rows(spark, name):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with nulls and repeated keys")
    assert_same(getattr(jobs, name)(spark, folder), duck_for(folder).sql(STATEMENTS[name]))
