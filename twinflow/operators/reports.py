"""Health and capacity views over the log and one run's outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinflow.functions import html as H
from twinflow.operators.sequencing import previous_within, rank_within, running_max_before
from twinflow.sources import log as L

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def event_volume_by_day(log: DataFrame) -> DataFrame:
    """Per (day, side, kind): rows delivered, distinct offsets, corrupt offsets.

    The payload is typed only to flag corrupt offsets and is never shuffled;
    one aggregation counts the copies of each offset.
    """
    typed = (L.type_payloads(log).groupBy("seq", "ts", "side", "kind", "corrupt")
             .agg(F.count(F.lit(1)).alias("copies")))
    return (typed.groupBy(utc_day(F.col("ts")).alias("day"), "side", "kind")
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_events"),
                 F.count_if("corrupt").cast("long").alias("n_corrupt")))


def _records(log: DataFrame) -> DataFrame:
    # Typed before repeats are dropped, so that no payload is shuffled.
    return (L.type_payloads(log).where(~F.col("corrupt"))
            .select("seq", "ts", "side", "kind", "record_id").distinct())


def busiest_records(log: DataFrame, k: int = 20) -> DataFrame:
    """The k (side, record_id) pairs with the most events, ranked.

    Counting aggregates map-side; the top k are taken per partition and
    merged, so no task sees more than k candidates from another.
    """
    counts = (_records(log).groupBy("side", "record_id")
              .agg(F.count(F.lit(1)).cast("long").alias("n_events"),
                   F.count_if(F.col("kind") == "create").cast("long").alias("n_creates"),
                   F.count_if(F.col("kind") == "update").cast("long").alias("n_updates"),
                   F.count_if(F.col("kind") == "comment").cast("long").alias("n_comments")))
    order = [F.col("n_events").desc(), F.col("side").asc(), F.col("record_id").asc()]
    top = counts.orderBy(*order).limit(k)
    # The window runs over the k rows that are left.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "side", "record_id", "n_events", "n_creates", "n_updates", "n_comments")


def late_events_report(log: DataFrame, threshold_seconds: int = 3600,
                       seq_bucket_width: int = 1 << 20) -> DataFrame:
    """Offsets whose ``ts`` is more than the threshold behind the largest
    ``ts`` of all earlier offsets; arrival (``seq``) order decides."""
    rows = log.select("seq", "ts", "side", "kind").distinct()
    with_high = running_max_before(rows, "seq", "ts", seq_bucket_width, out="high")
    lag_us = F.unix_micros("high") - F.unix_micros("ts")
    return (with_high.where(lag_us > F.lit(threshold_seconds * 1_000_000))
            .select("seq", "ts", "side", "kind",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds")))


def active_records_by_day_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct records per (day, side), by HyperLogLog++.

    Sketches merge map-side, so the cost does not depend on how many events
    one record has.
    """
    return (_records(log).groupBy(utc_day(F.col("ts")).alias("day"), "side")
            .agg(F.approx_count_distinct("record_id", rsd).cast("long").alias("n_records")))


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Events per (side, kind, outcome, reason)."""
    return (outcomes.groupBy("side", "kind", "outcome", "reason")
            .agg(F.count(F.lit(1)).cast("long").alias("n_events")))


def create_ack_status(first_creates: DataFrame, acks: DataFrame) -> DataFrame:
    """Whether each admitted create is linked, failed or still pending."""
    per_seq = acks.groupBy("seq").agg(
        F.count(F.lit(1)).cast("long").alias("n_acks"),
        F.min(F.when(F.col("ok") & F.col("target_id").isNotNull(), F.col("target_id"))).alias("good"))
    joined = first_creates.join(per_seq, "seq", "left")
    status = (F.when(F.col("good").isNotNull(), "linked")
              .when(F.col("n_acks").isNotNull(), "failed").otherwise("pending"))
    return joined.select("seq", "side", "record_id", status.alias("status"),
                         F.col("good").alias("target_id"),
                         F.coalesce("n_acks", F.lit(0)).cast("long").alias("n_acks"))


def pending_creates_report(ack_status: DataFrame, log: DataFrame) -> DataFrame:
    """Pending creates with their time stamp and age against the log's latest one."""
    latest = log.agg(F.max("ts").alias("latest"))  # one row
    sent = log.select("seq", "ts").distinct()
    age = F.floor((F.unix_micros("latest") - F.unix_micros("ts")) / 1_000_000).cast("long")
    return (ack_status.where(F.col("status") == "pending").select("seq", "side", "record_id").join(sent, "seq")
            .join(F.broadcast(latest), F.lit(True)).select("seq", "side", "record_id", "ts", age.alias("age_seconds")))


def confirmations(events: DataFrame, width: int) -> DataFrame:
    """``seq, confirmed_at`` of events whose link's next event is the other side's echo of them.

    ``events`` are one kind's linked events with ``link_oid, seq, side, ts, forwarded``.
    """
    prior = previous_within(events.withColumn("_e", F.struct("seq", "side")), ["link_oid"], "seq", "_e", width, out="sent")
    return (prior.where(F.col("has_previous") & ~F.col("forwarded") & (F.col("sent.side") != F.col("side")))
            .select(F.col("sent.seq").alias("seq"), F.col("ts").alias("confirmed_at")))


def replication_lag(forwarded: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Per (day, side, kind) of forwarded events: how many the other side confirmed, and how fast.

    ``forwarded`` has ``seq, ts, side, kind``; ``confirmed`` at most one ``seq, confirmed_at`` each.
    Percentiles are exact: lags are ranked in ranges of a minute, so no group is sorted in one task.
    """
    lag = F.unix_micros("confirmed_at") - F.unix_micros("ts")
    group = ["day", "side", "kind"]
    events = (forwarded.join(confirmed, "seq", "left")
              .select(utc_day(F.col("ts")).alias("day"), "side", "kind", "seq", lag.alias("lag")))
    counts = events.groupBy(*group).agg(F.count("*").alias("n_forwarded"), F.count("lag").alias("n_confirmed"))
    ranked = rank_within(events.where("lag is not null"), group, ["lag", "seq"], 60_000_000)
    seconds = F.col("lag") / 1_000_000

    def percentile(percent: int) -> Column:
        # The smallest rank that holds at least this share of the lags.
        return F.max(F.when(F.col("n") == F.ceil(F.col("n_confirmed") * percent / 100), seconds))

    lags = (ranked.join(counts, group).groupBy(*group)
            .agg(percentile(50).alias("p50_seconds"), percentile(95).alias("p95_seconds"), F.max(seconds).alias("max_seconds")))
    return counts.join(lags, group, "left").select(*group, "n_forwarded", "n_confirmed", "p50_seconds", "p95_seconds", "max_seconds")


def status_history(log: DataFrame) -> DataFrame:
    """One row per stay of a record in a status, numbered by time.

    Events go by ``ts``, then ``seq``, so late arrivals take their place. Equal
    neighbours form one stay; the last stay has no end. Only changes of status
    are numbered, and neighbours are found in ranges of time, so a record with
    much of the log is not one task.
    """
    status = F.when(F.col("side") == "ticket", F.col("status")).otherwise(F.col("status_name"))
    events = (L.type_payloads(log).where(~F.col("corrupt") & F.col("kind").isin(*L.RECORD_KINDS))
              .select("side", "record_id", "seq", F.struct(F.unix_micros("ts").alias("at"), "seq").alias("place"), "ts", status.alias("status"))
              .where(F.col("status").isNotNull()).distinct())
    day = F.floor(F.col("place.at") / 86_400_000_000)
    own = Window.partitionBy("side", "record_id", "day").orderBy("place")
    ranges = events.withColumn("day", day)
    ends = ranges.groupBy("side", "record_id", "day").agg(F.max_by("status", "place").alias("final"))
    earlier = ends.select("side", "record_id", "day", F.lag("final").over(Window.partitionBy("side", "record_id").orderBy("day")).alias("carried"))
    changes = (ranges.join(earlier, ["side", "record_id", "day"])
               .withColumn("previous", F.coalesce(F.lag("status").over(own), "carried"))
               .where(F.col("previous").isNull() | (F.col("previous") != F.col("status"))))
    record = Window.partitionBy("side", "record_id").orderBy("place")
    left = F.lead("ts").over(record)
    seconds = F.floor((F.unix_micros(left) - F.unix_micros("ts")) / 1_000_000).cast("long")
    return changes.select("side", "record_id", F.row_number().over(record).cast("int").alias("n"), "status",
                          F.col("ts").alias("entered_at"), left.alias("left_at"), seconds.alias("seconds"))


def field_changes(log: DataFrame) -> DataFrame:
    """What each edit of a record changed: one row per event and field that differs from the event before.

    Columns: ``seq, field, side, record_id, previous_seq, old_value, new_value``.
    Attached files are one field, their distinct IDs or addresses in order. Each
    day of a record is compared by itself, and its last state carried to
    the next day with events, so a busy record is spread over tasks.
    """
    def listed(ids: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))), "\n"), F.lit(""))

    ticket = F.col("side") == "ticket"
    files = F.when(ticket, listed(F.transform(H.anchors(F.col("description")), lambda a: H.attachment_id(H.href(a))))).otherwise(
        listed(F.transform("attachments", lambda a: a["content"])))
    state = F.struct(F.when(ticket, F.col("subject")).otherwise(F.col("summary")).alias("title"), "description",
                     F.when(ticket, F.col("status")).otherwise(F.col("status_name")).alias("status"),
                     F.when(ticket, F.col("priority")).otherwise(F.col("priority_id")).alias("priority"), files.alias("attachments"))
    edits = (L.valid_events(log).where(F.col("kind").isin(*L.RECORD_KINDS) & (ticket | F.col("complete")))
             .select("side", "record_id", utc_day(F.col("ts")).alias("day"), F.struct("ts", "seq").alias("place"),
                     F.struct("seq", state.alias("state")).alias("edit")))
    ends = edits.groupBy("side", "record_id", "day").agg(F.max_by("edit", "place").alias("final"))
    earlier = ends.select("side", "record_id", "day", F.lag("final").over(Window.partitionBy("side", "record_id").orderBy("day")).alias("carried"))
    before = F.coalesce(F.lag("edit").over(Window.partitionBy("side", "record_id", "day").orderBy("place")), F.col("carried"))
    pairs = edits.join(earlier, ["side", "record_id", "day"]).withColumn("before", before).where("before is not null")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"before.state.{f}").alias("old_value"), F.col(f"edit.state.{f}").alias("new_value"))
                       for f in ("title", "description", "status", "priority", "attachments")])
    return (pairs.select(F.col("edit.seq").alias("seq"), "side", "record_id", F.col("before.seq").alias("previous_seq"), F.inline(fields))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("seq", "field", "side", "record_id", "previous_seq", "old_value", "new_value"))


def command_counts(outbox: DataFrame) -> DataFrame:
    """Remote writes per (target_side, op, method): the calls one run makes,
    and how many events they serve."""
    return (outbox.groupBy("target_side", "op", "method")
            .agg(F.count(F.lit(1)).cast("long").alias("n_commands"),
                 F.count_distinct("seq").cast("long").alias("n_events")))


def link_health(links: DataFrame, toggles: DataFrame, replay: DataFrame) -> DataFrame:
    """Per link: updates forwarded and suppressed by the shared flag, and
    comments forwarded and dropped as echoes, in one run.

    A link with many suppressed updates but few comments is one where the
    shared flag is likely dropping real edits rather than echoes.
    """
    updates = toggles.groupBy("link_oid").agg(
        F.count(F.lit(1)).cast("long").alias("n_updates"),
        F.count_if("forwarded").cast("long").alias("n_updates_forwarded"))
    comments = replay.groupBy("link_oid").agg(
        F.count(F.lit(1)).cast("long").alias("n_comments"),
        F.count_if(~F.col("forwarded")).cast("long").alias("n_comment_echoes"))
    zero = F.lit(0).cast("long")
    return (links.select("link_oid", "ticket_id", "issue_id")
            .join(updates, "link_oid", "left").join(comments, "link_oid", "left")
            .select("link_oid", "ticket_id", "issue_id",
                    F.coalesce("n_updates", zero).alias("n_updates"),
                    F.coalesce("n_updates_forwarded", zero).alias("n_updates_forwarded"),
                    (F.coalesce("n_updates", zero) - F.coalesce("n_updates_forwarded", zero))
                    .alias("n_updates_suppressed"),
                    F.coalesce("n_comments", zero).alias("n_comments"),
                    F.coalesce("n_comment_echoes", zero).alias("n_comment_echoes")))


def attachment_bytes_by_day(forwarded: DataFrame, facts: DataFrame, sized_refs: DataFrame) -> DataFrame:
    """Files and bytes each side receives per UTC day from forwarded creates
    and updates: ``day, target_side, n_events, n_files, n_bytes``."""
    refs = (sized_refs.select("seq", "size")
            .join(forwarded.where(F.col("kind").isin("create", "update")).select("seq", "side"), "seq")
            .join(facts.select("seq", "ts"), "seq"))
    return (refs.groupBy(utc_day(F.col("ts")).alias("day"),
                         F.when(F.col("side") == "ticket", "issue").otherwise("ticket").alias("target_side"))
            .agg(F.count_distinct("seq").cast("long").alias("n_events"),
                 F.count(F.lit(1)).cast("long").alias("n_files"),
                 F.sum("size").cast("long").alias("n_bytes")))
