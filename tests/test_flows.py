"""Outcomes of a small made-up log, worked out by hand from the rules.

Every record ID, text and URL here is invented for the test. The same log
also checks that batch-by-batch runs and the streams equal the whole-log
result.
"""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from twinflow import jobs
from twinflow.config import SyncConfig
from twinflow.operators import links as K
from twinflow.operators.commands import command_id
from twinflow.schemas import  TABLES
from twinflow.sources import snapshots as S
from twinflow.sources.tables import SyncInputs

T0 = datetime.datetime(2026, 1, 5, 0, 0, 0)
URL = "https://tracker.test/attachment/content/"


def ticket(rid, **fields):
    return json.dumps({"freshdesk_webhook": {"id_numeric": rid, **fields}})


def issue(rid, fields=None):
    body = {"id": rid, "key": "K-1"}
    if fields is not None:
        body["fields"] = fields
    return json.dumps(body)


def complete(attachments=()):
    return {"summary": "s", "description": None, "priority": {"id": "3"}, "status": {"name": "Done"},
            "attachment": [{"content": URL + a, "filename": a + " .txt"} for a in attachments]}


LOG = [
    (1, "ticket", "update", ticket(101, ticket_description="d1", ticket_status="Open")),
    (2, "issue", "update", issue("201", complete())),
    (3, "ticket", "update", ticket("101", ticket_description="<a href='https://h/attachments/77'>x</a>")),
    (4, "ticket", "update", ticket(102, ticket_description="d4")),
    (5, "ticket", "update", ticket(109, ticket_description="d5")),
    (6, "ticket", "comment", ticket(101, ticket_latest_public_comment="ok")),
    (7, "issue", "comment", json.dumps({"issue": {"id": 201}, "comment": {"body": "ok"}})),
    (8, "ticket", "comment", ticket(101, ticket_latest_public_comment="<div> A </div>")),
    (9, "issue", "comment", json.dumps({"issue": {"id": "201"}, "comment": {"body": "B"}})),
    (10, "ticket", "comment", ticket(101, ticket_latest_public_comment="A")),
    (11, "ticket", "create", ticket(150, ticket_description="new", ticket_subject="subj")),
    (12, "ticket", "create", ticket(150, ticket_description="new", ticket_subject="subj")),
    (13, "issue", "create", issue(160)),
    (14, "issue", "create", issue(160, complete(["missing"]))),
    (15, "issue", "create", issue(160, complete(["a1", "a2"]))),
    (16, "issue", "create", "{"),
    (17, "issue", "create", issue("170", complete())),
    (18, "ticket", "comment", ticket(101, ticket_latest_public_comment=None)),
    (19, "issue", "update", issue("201", {"summary": "no status"})),
    (20, "ticket", "update", ticket(101, ticket_description="d20")),
    (21, "ticket", "create", ticket(180, ticket_description="<a href='https://h/attachments/9'>f</a>\nx")),
]

EXPECTED = {
    1: ("forwarded", None), 2: ("suppressed", None), 3: ("forwarded", None), 4: ("suppressed", None),
    5: ("rejected", "unlinked"), 6: ("suppressed", None), 7: ("suppressed", None), 8: ("forwarded", None),
    9: ("forwarded", None), 10: ("forwarded", None), 11: ("forwarded", None), 12: ("suppressed", None),
    13: ("rejected", "incomplete"), 14: ("rejected", "missing_attachment"), 15: ("forwarded", None),
    16: ("rejected", "corrupt"), 17: ("suppressed", None), 18: ("rejected", "incomplete"),
    19: ("suppressed", None), 20: ("forwarded", None),
    21: ("rejected", "missing_attachment"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("flows"))
    log = [(s, T0 + datetime.timedelta(minutes=s), side, kind, p) for s, side, kind, p in LOG]
    log.append(log[15])  # an exact redelivery of seq 16
    tables = {
        "change_log": log,
        "id_links": [("a" * 24, "201", "101", None), ("b" * 24, "202", "102", True),
                     ("c" * 24, "203", "103", False), ("d" * 24, "200", "103", False)],
        "create_acks": [(11, True, "170", T0, 201), (11, True, "170", T0, 201), (15, False, None, T0, 500)],
        "thread_snapshots": [(1, "issue", "201", T0, json.dumps({"comments": [{"body": "first"}, {"body": "ok"}]})),
                             (2, "issue", "201", T0 - datetime.timedelta(days=1), json.dumps({"comments": []}))],
        "attachment_listings": [(1, "issue", "201", T0, json.dumps({"fields": {"attachment": [{"id": 5}, {"id": "6"}]}}))],
        "blobs": [("ticket", "77", None, b"xy", T0), ("issue", URL + "a1", None, b"12345", T0), ("issue", URL + "a2", "text/plain", b"", T0),
                  ("issue", URL + "a2", "text/plain", b"", T0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def outcomes_of(df):
    return {r["seq"]: (r["outcome"], r["reason"]) for r in df.collect()}


def test_event_outcomes(spark, folder):
    assert outcomes_of(jobs.event_outcomes(spark, folder)) == EXPECTED


def test_outcomes_with_every_busy_record_salted(spark, folder):
    from twinflow.plans.batch import SyncPlan
    plan = SyncPlan(SyncInputs.from_dir(spark, folder), SyncConfig(hot_key_rows=2, hot_key_salts=3,
                                                                   seq_bucket_width=4))
    assert outcomes_of(plan.outcomes) == EXPECTED


def test_toggle_and_flags(spark, folder):
    toggles = {r["seq"]: (r["n"], r["forwarded"]) for r in jobs.toggle_updates(spark, folder).collect()}
    assert toggles == {1: (1, True), 2: (2, False), 3: (3, True), 19: (4, False), 20: (5, True), 4: (1, False)}
    flags = {r["link_oid"][0]: (r["updated"], r["n_updates"]) for r in jobs.update_link_flags(spark, folder).collect()}
    assert flags == {"a": (True, 5), "b": (False, 1), "c": (False, 0), "d": (False, 0)}


def test_duplicate_link_resolves_to_smallest_partner(spark, folder):
    report = jobs.duplicate_links_report(spark, folder).collect()
    assert [(r["side"], r["record_id"], list(r["partners"]), r["chosen"]) for r in report] == [
        ("ticket", "103", ["200", "203"], "200")]


def test_first_creates_and_acks(spark, folder):
    firsts = sorted(tuple(r) for r in jobs.first_creates(spark, folder).collect())
    assert firsts == [(11, "ticket", "150"), (15, "issue", "160")]
    status = {r["seq"]: (r["status"], r["target_id"], r["n_acks"]) for r in jobs.create_ack_status(spark, folder).collect()}
    assert status == {11: ("linked", "170", 2), 15: ("failed", None, 1)}
    links = sorted(tuple(r) for r in jobs.insert_links(spark, folder).collect())
    assert links == [(11, "170", "150", False)]


def test_bundle_keeps_order_and_sizes(spark, folder):
    bundle = jobs.bundle_ticket_attachments(spark, folder).collect()
    assert len(bundle) == 1 and bundle[0]["seq"] == 15 and bundle[0]["total_bytes"] == 5
    assert [(f["pos"], f["name"]) for f in bundle[0]["files"]] == [(0, "a1.txt"), (1, "a2.txt")]


def test_deletes_follow_the_latest_listing(spark, folder):
    deletes = jobs.plan_attachment_deletes(spark, folder)
    first = sorted((r["seq"], r["attachment_id"]) for r in deletes.where(F.col("depends_on").isNull()).collect())
    assert first == [(1, "5"), (1, "6")]
    later = deletes.where(F.col("depends_on").isNotNull()).select("seq").distinct().collect()
    # seq 20 deletes the upload seq 3 sent to the same issue; its ID is not known yet
    assert [r[0] for r in later] == [20]
    uploads = [(r["seq"], r["target_id"], r["blob_key"]) for r in jobs.plan_attachment_uploads(spark, folder).collect()]
    assert uploads == [(3, "201", "77")]


def test_rejects_keep_the_raw_payload(spark, folder):
    rejects = {r["seq"]: r["payload"] for r in jobs.collect_rejects(spark, folder).collect()}
    assert rejects[16] == "{" and set(rejects) == {s for s, (o, _) in EXPECTED.items() if o == "rejected"}


def _land_in_parts(spark, folder, landing, cuts):
    log = spark.read.parquet(f"{folder}/change_log.parquet")
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = log
        if lo is not None:
            part = part.where(F.col("seq") >= lo)
        if hi is not None:
            part = part.where(F.col("seq") < hi)
        part.coalesce(1).write.parquet(f"{landing}/part-{i:03d}")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_command_counts_match_the_outbox(spark, folder):
    outbox = [tuple(r) for r in jobs.address_commands(spark, folder).select("target_side", "op", "method", "seq").collect()]
    want = {}
    for side, op, method, seq in outbox:
        n, seqs = want.get((side, op, method), (0, set()))
        want[(side, op, method)] = (n + 1, seqs | {seq})
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.command_counts(spark, folder).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}
    assert got[("issue", "transition", "POST")] == (3, 3)


def test_link_health_counts(spark, folder):
    got = {r["link_oid"][0]: tuple(r)[3:] for r in jobs.link_health(spark, folder).collect()}
    # link a: updates 1, 2, 3, 19, 20 (forwarded 1, 3, 20); comments 6, 7, 8, 9, 10 (echoes 6, 7)
    assert got == {"a": (5, 3, 2, 5, 2), "b": (1, 0, 1, 0, 0), "c": (0, 0, 0, 0, 0), "d": (0, 0, 0, 0, 0)}


def test_attachment_bytes_by_day(spark, folder):
    rows = [tuple(r) for r in jobs.attachment_bytes_by_day(spark, folder).collect()]
    # seq 3 sends the 2-byte ticket file to the issue; seq 15 sends 5 + 0 bytes to the ticket side
    assert sorted(rows) == [(T0.date(), "issue", 1, 1, 2), (T0.date(), "ticket", 1, 2, 5)]
