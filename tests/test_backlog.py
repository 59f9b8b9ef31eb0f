"""Sending only what still matters leaves every target as sending all does."""

from __future__ import annotations

from tests.compare import spark_rows
from twinflow.plans import flows
from twinflow.plans.backlog import BacklogPlan
from twinflow.plans.batch import SyncPlan
from twinflow.sources.tables import SyncInputs


def test_backlog_leaves_the_same_records(spark, data_dir):
    whole, due = (plan(SyncInputs.from_dir(spark, data_dir)) for plan in (SyncPlan, BacklogPlan))
    kept = {r.seq: r for r in due.backlog.collect()}
    assert len(kept) + sum(r.n_replaced for r in kept.values()) == whole.forwarded.count()
    sent = {r.seq for r in flows.outbox(due).select("seq").distinct().collect()}
    assert sent == set(kept)
    files = ["side", "record_id", "pos", "attachment_id", "written_by", "blob_key"]
    assert spark_rows(flows.next_target_attachments(due).select(files)) == spark_rows(flows.next_target_attachments(whole).select(files))
