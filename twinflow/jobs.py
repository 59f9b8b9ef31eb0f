"""Table-level jobs: each reads the input tables in a folder and returns one result.

Every job takes ``(spark, base)``, where ``base`` holds ``change_log``,
``id_links``, ``create_acks``, ``thread_snapshots``, ``attachment_listings``
and ``blobs`` as Parquet, and returns a DataFrame. Jobs whose purpose is to
store a table (rejects, outbox, link versions) write it below
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinflow.config import SyncConfig
from twinflow.functions import codes
from twinflow.operators import attachments as A
from twinflow.operators import builders as B
from twinflow.operators import commands as C
from twinflow.operators import links as K
from twinflow.operators import reconcile, repair
from twinflow.operators import reports as R
from twinflow.operators import text as X
from twinflow.plans import flows
from twinflow.plans.backlog import BacklogPlan
from twinflow.plans.batch import SyncPlan
from twinflow.plans.retry import RetryPlan, retried_events
from twinflow.sources import log as L
from twinflow.sources import sinks
from twinflow.sources import snapshots as S
from twinflow.sources.tables import SyncInputs, read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, f"{base.rstrip('/')}/change_log.parquet", "change_log")


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, f"{base.rstrip('/')}/{name}.parquet", name)


def _plan(spark: SparkSession, base: str, cfg: SyncConfig | None = None) -> SyncPlan:
    return SyncPlan(SyncInputs.from_dir(spark, base), cfg)


def _ticket_records(spark: SparkSession, base: str, kinds=("create", "update")) -> DataFrame:
    return L.scan_ticket_events(_log(spark, base)).where(F.col("kind").isin(*kinds))


def _complete_issues(spark: SparkSession, base: str) -> DataFrame:
    return L.valid_events(_log(spark, base)).where(
        (F.col("side") == "issue") & F.col("kind").isin(*L.RECORD_KINDS) & F.col("complete"))


# ------------------------------------------------------------------ scans
def dedupe_change_log(spark: SparkSession, base: str) -> DataFrame:
    return L.dedupe_change_log(_log(spark, base))


def route_events(spark: SparkSession, base: str) -> DataFrame:
    return L.route_events(_log(spark, base))


def quarantine_corrupt_events(spark: SparkSession, base: str) -> DataFrame:
    quarantined = L.quarantine_corrupt_events(_log(spark, base))
    return sinks.write_batch(quarantined, f"{sinks.default_output_root(spark, base)}/rejects_quarantine", 0)


def scan_ticket_events(spark: SparkSession, base: str) -> DataFrame:
    return L.scan_ticket_events(_log(spark, base))


def scan_issue_events(spark: SparkSession, base: str) -> DataFrame:
    return L.scan_issue_events(_log(spark, base))


def scan_issue_comments(spark: SparkSession, base: str) -> DataFrame:
    return L.scan_issue_comments(_log(spark, base))


def scan_links(spark: SparkSession, base: str) -> DataFrame:
    return K.scan_links(_table(spark, base, "id_links"))


def scan_threads(spark: SparkSession, base: str) -> DataFrame:
    return S.scan_threads(_table(spark, base, "thread_snapshots"))


def scan_target_attachments(spark: SparkSession, base: str) -> DataFrame:
    return S.scan_target_attachments(_table(spark, base, "attachment_listings"))


def last_comments(spark: SparkSession, base: str) -> DataFrame:
    return S.last_comments(S.scan_threads(_table(spark, base, "thread_snapshots")))


# ------------------------------------------------------------ translation
def extract_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_descriptions(L.scan_ticket_events(_log(spark, base)))


def extract_comment_text(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_comment_text(L.scan_ticket_events(_log(spark, base)))


def filter_complete_issues(spark: SparkSession, base: str) -> DataFrame:
    return _complete_issues(spark, base).select("seq", "kind", "record_id")


def map_status_to_ticket(spark: SparkSession, base: str) -> DataFrame:
    return _complete_issues(spark, base).select(
        "seq", "status_name", codes.ticket_status_code(F.col("status_name")).alias("ticket_status"))


def map_priority_to_ticket(spark: SparkSession, base: str) -> DataFrame:
    return _complete_issues(spark, base).select(
        "seq", "priority_id", codes.ticket_priority_code(F.col("priority_id")).alias("ticket_priority"))


def map_status_to_transition(spark: SparkSession, base: str) -> DataFrame:
    return _ticket_records(spark, base).select(
        "seq", "status", codes.transition_code(F.col("status")).alias("transition_id"))


def map_priority_to_issue(spark: SparkSession, base: str) -> DataFrame:
    return _ticket_records(spark, base).select(
        "seq", "priority", codes.issue_priority_code(F.col("priority")).alias("priority_code"))


def build_issue_creates(spark: SparkSession, base: str) -> DataFrame:
    return B.build_issue_creates(_ticket_records(spark, base, ("create",)))


def build_issue_updates(spark: SparkSession, base: str) -> DataFrame:
    return B.build_issue_updates(_ticket_records(spark, base, ("update",)))


def build_ticket_creates(spark: SparkSession, base: str) -> DataFrame:
    return B.build_ticket_creates(_complete_issues(spark, base).where(F.col("kind") == "create"))


def build_ticket_updates(spark: SparkSession, base: str) -> DataFrame:
    return B.build_ticket_updates(_complete_issues(spark, base).where(F.col("kind") == "update"))


def build_ticket_notes(spark: SparkSession, base: str) -> DataFrame:
    return B.build_ticket_notes(L.scan_issue_comments(_log(spark, base)))


def build_issue_comments(spark: SparkSession, base: str) -> DataFrame:
    return B.build_issue_comments(_ticket_records(spark, base, ("comment",)))


def build_issue_transitions(spark: SparkSession, base: str) -> DataFrame:
    return flows.sync_ticket_updates(_plan(spark, base)).select("seq", "target_id", "transition_id")


# ------------------------------------------------------------ attachments
def extract_ticket_attachments(spark: SparkSession, base: str) -> DataFrame:
    return A.extract_ticket_attachments(_ticket_records(spark, base))


def plain_hyperlinks_report(spark: SparkSession, base: str) -> DataFrame:
    return A.plain_hyperlinks_report(A.extract_ticket_attachments(_ticket_records(spark, base)))


def explode_issue_attachments(spark: SparkSession, base: str) -> DataFrame:
    return A.explode_issue_attachments(L.scan_issue_events(_log(spark, base)))


def normalize_file_names(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return A.normalize_file_names(
        A.extract_ticket_attachments(L.scan_ticket_events(log).where(F.col("kind").isin(*L.RECORD_KINDS))),
        A.explode_issue_attachments(L.scan_issue_events(log)))


def _lookup_plan(spark: SparkSession, base: str) -> SyncPlan:
    # The ticket and issue references read disjoint rows of the log, so one
    # pipelined job parses every payload once; nothing is worth storing.
    return SyncPlan(SyncInputs.from_dir(spark, base), materialize=False)


def load_attachment_content(spark: SparkSession, base: str) -> DataFrame:
    plan = _lookup_plan(spark, base)
    return A.load_sizes(plan.refs, plan.inputs.blobs)


def missing_blobs_report(spark: SparkSession, base: str) -> DataFrame:
    return A.missing_blobs_report(_lookup_plan(spark, base).loaded)


def gate_on_attachments(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).gate


def bundle_ticket_attachments(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    passing = plan.gate.where(F.col("ok") & (F.col("n_refs") > 0))
    return A.bundle_ticket_attachments(
        plan.loaded_with_sizes.where(F.col("side") == "issue"), passing)


def plan_attachment_deletes(spark: SparkSession, base: str) -> DataFrame:
    return flows.plan_attachment_deletes(_plan(spark, base))


def next_target_attachments(spark: SparkSession, base: str) -> DataFrame:
    """The files each record holds after a sync run, so that the next run deletes each of them once."""
    files = flows.next_target_attachments(_plan(spark, base))
    return sinks.write_version(files, f"{sinks.default_output_root(spark, base)}/target_attachments", 1)


def plan_attachment_uploads(spark: SparkSession, base: str) -> DataFrame:
    return flows.plan_attachment_uploads(_plan(spark, base))


# ------------------------------------------------------------------ links
def resolve_links(spark: SparkSession, base: str) -> DataFrame:
    return K.resolve_log_links(_log(spark, base), _table(spark, base, "id_links"))


def duplicate_links_report(spark: SparkSession, base: str) -> DataFrame:
    return K.duplicate_links_report(_table(spark, base, "id_links"))


def toggle_updates(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).toggles.select("seq", "link_oid", "n", "forwarded")


def update_link_flags(spark: SparkSession, base: str) -> DataFrame:
    flags = _plan(spark, base).link_flags
    return sinks.write_version(flags, f"{sinks.default_output_root(spark, base)}/link_flags", 1)


def insert_links(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).inserted_links


def next_id_links(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    links = K.next_id_links(plan.link_flags, plan.inserted_links)
    return sinks.write_version(links, f"{sinks.default_output_root(spark, base)}/id_links", 1)


def repair_links(spark: SparkSession, base: str) -> DataFrame:
    """Which links stay if every record may have one partner; the kept ones are stored as the next link table."""
    repaired = repair.repair_links(scan_links(spark, base))
    root = f"{sinks.default_output_root(spark, base)}/repaired_links"
    repaired = sinks.write_version(repaired, f"{root}/all", 1)
    sinks.write_version(repaired.where("kept").select("link_oid", "issue_id", "ticket_id", "updated"), f"{root}/id_links", 1)
    return repaired


def reconcile_records(spark: SparkSession, base: str) -> DataFrame:
    """Linked records whose two sides disagree, and which side is newer."""
    plan = _plan(spark, base)
    pairs = K.next_id_links(plan.link_flags, plan.inserted_links)
    return reconcile.reconcile_records(pairs, plan.ticket_records, plan.issue_records.where("complete"))


# ---------------------------------------------------------------- creates
def filter_unlinked_creates(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).unlinked_creates.select("seq", "side", "record_id")


def first_creates(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).first_creates


def create_ack_status(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    return R.create_ack_status(plan.first_creates, plan.inputs.create_acks)


# --------------------------------------------------------------- comments
def filter_comment_echoes(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).linked_comments.select(
        "seq", "text", "last_body", (~F.col("text").eqNullSafe(F.col("last_body"))).alias("forwarded"))


def replay_comments(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).replay.select("seq", "link_oid", "text", "previous", "forwarded")


def backfill_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comments that only one of two linked records has; stored as commands in thread order."""
    missing = reconcile.backfill_comments(scan_links(spark, base), _table(spark, base, "thread_snapshots"))
    root = f"{sinks.default_output_root(spark, base)}/backfill"
    missing = sinks.write_batch(missing, f"{root}/comments", 0)
    sinks.write_batch(C.backfill_commands(missing), f"{root}/outbox", 0)
    return missing


# ----------------------------------------------------------------- flows
def event_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).outcomes


def collect_rejects(spark: SparkSession, base: str) -> DataFrame:
    rejects = _plan(spark, base).rejects
    return sinks.write_batch(rejects, f"{sinks.default_output_root(spark, base)}/rejects", 0)


def retry_undelivered(spark: SparkSession, base: str) -> DataFrame:
    """Events that a finished run left behind, decided again with the links it made.

    Commands of those that can go now are stored in an outbox, the others in a table of rejects.
    """
    plan = RetryPlan(_plan(spark, base))
    root = f"{sinks.default_output_root(spark, base)}/retry"
    retried = sinks.write_batch(retried_events(plan), f"{root}/events", 0)
    sinks.write_batch(flows.outbox(plan), f"{root}/outbox", 0)
    sinks.write_batch(plan.rejects, f"{root}/rejects", 0)
    return retried


def compact_backlog(spark: SparkSession, base: str) -> DataFrame:
    """The events that still matter after an outage; their commands, and no others, are stored in an outbox."""
    plan = BacklogPlan(SyncInputs.from_dir(spark, base))
    sinks.write_batch(flows.outbox(plan), f"{sinks.default_output_root(spark, base)}/backlog/outbox", 0)
    return plan.backlog


def outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.outcome_summary(_plan(spark, base).outcomes)


def _write_flow(spark: SparkSession, base: str, plan: SyncPlan, side: str, kind: str) -> None:
    """Store the flow's commands, rejects and link changes (see
    :func:`twinflow.plans.sync.write_flow`)."""
    from twinflow.plans.sync import write_flow
    write_flow(plan, side, kind, f"{sinks.default_output_root(spark, base)}/flows/{side}_{kind}")


def sync_ticket_creates(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    _write_flow(spark, base, plan, "ticket", "create")
    return flows.sync_ticket_creates(plan)


def sync_ticket_updates(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    _write_flow(spark, base, plan, "ticket", "update")
    return flows.sync_ticket_updates(plan)


def sync_ticket_comments(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    _write_flow(spark, base, plan, "ticket", "comment")
    return flows.sync_ticket_comments(plan)


def sync_issue_creates(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    _write_flow(spark, base, plan, "issue", "create")
    return flows.sync_issue_creates(plan)


def sync_issue_updates(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    _write_flow(spark, base, plan, "issue", "update")
    return flows.sync_issue_updates(plan)


def sync_issue_comments(spark: SparkSession, base: str) -> DataFrame:
    plan = _plan(spark, base)
    _write_flow(spark, base, plan, "issue", "comment")
    return flows.sync_issue_comments(plan)


def planned_commands(spark: SparkSession, base: str) -> DataFrame:
    cmds = C.order_commands(flows.commands(_plan(spark, base)))
    return cmds.select("command_id", "seq", "step", "pos", "ordinal", "source_side", "source_id",
                       "target_side", "target_id", "op", "attachment_id", "depends_on")


def order_commands(spark: SparkSession, base: str) -> DataFrame:
    return C.order_commands(flows.commands(_plan(spark, base))).drop("payload")


def address_commands(spark: SparkSession, base: str) -> DataFrame:
    return flows.outbox(_plan(spark, base))


def write_outbox(spark: SparkSession, base: str) -> DataFrame:
    out = flows.outbox(_plan(spark, base))
    return sinks.write_batch(out, f"{sinks.default_output_root(spark, base)}/outbox", 0)


def sync_all(spark: SparkSession, base: str) -> DataFrame:
    """The whole log as one batch: writes the outbox, the next link table and
    the rejects, and returns the outbox."""
    from twinflow.plans.sync import run_batch
    plan = _plan(spark, base)
    written = run_batch(plan, sinks.default_output_root(spark, base) + "/sync_all", 0)
    return written.outbox


# ---------------------------------------------------------------- reports
def pending_creates_report(spark: SparkSession, base: str) -> DataFrame:
    """Forwarded creates without an acknowledgement, with their age, to spot stuck remote writes."""
    return R.pending_creates_report(create_ack_status(spark, base), _log(spark, base))


def replication_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per day and flow: forwarded events, those the other side confirmed, and how long that took."""
    plan = _plan(spark, base)
    acks = (plan.inputs.create_acks.where("ok and target_id is not null").groupBy("seq").agg(F.min("acked_at").alias("confirmed_at"))
            .join(plan.first_creates.select("seq"), "seq", "left_semi"))
    width = plan.cfg.seq_bucket_width
    confirmed = acks.unionByName(R.confirmations(plan.toggles, width)).unionByName(R.confirmations(plan.replay, width))
    return R.replication_lag(plan.facts.select("seq", "ts").join(plan.forwarded, "seq"), confirmed)


def status_history(spark: SparkSession, base: str) -> DataFrame:
    """Each record's stays in a status, with the time spent in each."""
    return R.status_history(_log(spark, base))


def field_changes(spark: SparkSession, base: str) -> DataFrame:
    """Audit trail: what each edit changed, field by field."""
    return R.field_changes(_log(spark, base))


def event_volume_by_day(spark: SparkSession, base: str) -> DataFrame:
    return R.event_volume_by_day(_log(spark, base))


def busiest_records(spark: SparkSession, base: str) -> DataFrame:
    return R.busiest_records(_log(spark, base))


def late_events_report(spark: SparkSession, base: str) -> DataFrame:
    return R.late_events_report(_log(spark, base))


def active_records_by_day_approx(spark: SparkSession, base: str) -> DataFrame:
    return R.active_records_by_day_approx(_log(spark, base))


def command_counts(spark: SparkSession, base: str) -> DataFrame:
    """Remote writes one sync run sends, per target side, operation and method."""
    return R.command_counts(flows.outbox(_plan(spark, base)))


def link_health(spark: SparkSession, base: str) -> DataFrame:
    """Per link: updates forwarded or suppressed, comments forwarded or dropped as echoes."""
    plan = _plan(spark, base)
    return R.link_health(plan.state.links, plan.toggles, plan.replay)


def attachment_bytes_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes each side receives per day from forwarded events."""
    plan = _plan(spark, base)
    return R.attachment_bytes_by_day(plan.forwarded, plan.facts, plan.loaded_with_sizes)


def incremental_sync_batches(spark: SparkSession, base: str, cuts: list[int] | None = None) -> DataFrame:
    """The sync run batch by batch over ``seq`` ranges split at ``cuts``.

    Without cuts, the log is split at its approximate thirds of ``seq``.
    """
    from twinflow.plans.sync import incremental_sync
    inputs = SyncInputs.from_dir(spark, base)
    if cuts is None:
        cuts = [int(x) for x in inputs.change_log.approxQuantile("seq", [1 / 3, 2 / 3], 0.001)]
    root = f"{sinks.default_output_root(spark, base)}/incremental"
    return incremental_sync(inputs, cuts, root)
