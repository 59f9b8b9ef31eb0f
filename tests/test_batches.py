"""A sync in several batches ends with the tables of a sync in one."""

from __future__ import annotations

from twinflow import jobs


def test_a_second_call_leaves_the_first_result(spark, data_dir):
    first = jobs.collect_rejects(spark, data_dir)
    jobs.collect_rejects(spark, data_dir)
    assert first.count() > 0


def test_status_history_has_no_equal_neighbours(spark, data_dir):
    stays = jobs.status_history(spark, data_dir).orderBy("side", "record_id", "n").collect()
    assert len(stays) > 10
    for a, b in zip(stays, stays[1:]):
        if (a.side, a.record_id) == (b.side, b.record_id):
            assert b.n == a.n + 1 and a.status != b.status and a.left_at == b.entered_at
            assert a.seconds == (b.entered_at - a.entered_at).total_seconds() // 1
        else:
            assert b.n == 1 and a.left_at is None and a.seconds is None


def test_pending_creates(spark, data_dir):
    pending = jobs.create_ack_status(spark, data_dir).where("status = 'pending'").count()
    rows = jobs.pending_creates_report(spark, data_dir).collect()
    assert len(rows) == pending and all(r.age_seconds >= 0 for r in rows)
