"""The link table: loading, resolving events to links, and its next version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.operators.skew import salted_join
from twinflow.sources import log as L


def scan_links(id_links: DataFrame) -> DataFrame:
    """Links with both IDs present; the update flag defaults to false.

    IDs are kept byte for byte and duplicates stay: this resolves nothing.
    """
    return (id_links.where(F.col("issue_id").isNotNull() & F.col("ticket_id").isNotNull())
            .select("link_oid", "issue_id", "ticket_id",
                    F.coalesce("updated", F.lit(False)).alias("updated")))


def link_keys(links: DataFrame) -> DataFrame:
    """One chosen link per (side, record_id).

    A record linked several times resolves to the partner with the smallest
    ID in binary order, then the smallest ``link_oid``. Both sides come out
    of one table so that events of both sides resolve in one join.
    """
    by_ticket = (links.groupBy(F.col("ticket_id").alias("record_id"))
                 .agg(F.min(F.struct(F.col("issue_id").alias("target_id"), "link_oid", "updated")).alias("c"))
                 .select(F.lit("ticket").alias("side"), "record_id", "c.*"))
    by_issue = (links.groupBy(F.col("issue_id").alias("record_id"))
                .agg(F.min(F.struct(F.col("ticket_id").alias("target_id"), "link_oid", "updated")).alias("c"))
                .select(F.lit("issue").alias("side"), "record_id", "c.*"))
    return by_ticket.unionByName(by_issue)


def resolve_links(events: DataFrame, links: DataFrame, hot_rows: int = 1 << 20, salts: int = 64) -> DataFrame:
    """Add ``link_oid``, ``target_id`` and ``updated`` to update and comment
    events; all three are NULL when the record has no link.

    One record may carry a large share of the events, so the join is salted
    for hot records (see :func:`twinflow.operators.skew.salted_join`).
    """
    return salted_join(events, link_keys(links), ["side", "record_id"], "left", salts=salts, min_rows=hot_rows)


def resolve_log_links(log: DataFrame, id_links: DataFrame) -> DataFrame:
    """Non-corrupt update and comment events of both sides with their link."""
    events = (L.valid_events(log).where(F.col("kind").isin("update", "comment"))
              .select("seq", "side", "kind", "record_id"))
    return resolve_links(events, scan_links(id_links)).select(
        "seq", "side", "kind", "record_id", "link_oid", "target_id", "updated")


def duplicate_links_report(id_links: DataFrame) -> DataFrame:
    """Record IDs the link table ties to more than one row, with their
    partners and the partner that resolution picks."""
    links = scan_links(id_links)

    def side(name: str, key: str, partner: str) -> DataFrame:
        return (links.groupBy(F.col(key).alias("record_id"))
                .agg(F.count(F.lit(1)).alias("n_links"),
                     F.array_sort(F.collect_set(partner)).alias("partners"),
                     F.min(partner).alias("chosen"))
                .where(F.col("n_links") >= 2)
                .select(F.lit(name).alias("side"), "record_id", "n_links", "partners", "chosen"))

    return side("ticket", "ticket_id", "issue_id").unionByName(side("issue", "issue_id", "ticket_id"))


def update_link_flags(links: DataFrame, toggles: DataFrame) -> DataFrame:
    """Each link's flag after a batch: flipped once per update assigned to it."""
    counts = toggles.groupBy("link_oid").agg(F.count(F.lit(1)).alias("n_updates"))
    return (links.join(counts, "link_oid", "left")
            .select("link_oid", "issue_id", "ticket_id",
                    (F.col("updated") != (F.coalesce("n_updates", F.lit(0)) % 2 == 1)).alias("updated"),
                    F.coalesce("n_updates", F.lit(0)).cast("long").alias("n_updates")))


def acknowledged_creates(creates: DataFrame, acks: DataFrame) -> DataFrame:
    """Creates the remote accepted, with the new record's ID.

    ``creates`` has ``seq, side, record_id``. When several successful acks
    disagree, the smallest ``target_id`` wins.
    """
    good = (acks.where(F.col("ok") & F.col("target_id").isNotNull())
            .groupBy("seq").agg(F.min("target_id").alias("target_id")))
    return creates.join(good, "seq")


def insert_links(creates: DataFrame, acks: DataFrame, links: DataFrame) -> DataFrame:
    """One new link (flag false) per acknowledged create whose source record
    is not linked yet on its side."""
    acked = acknowledged_creates(creates, acks)
    linked = link_keys(links).select("side", "record_id")
    return (acked.join(linked, ["side", "record_id"], "left_anti")
            .select("seq",
                    F.when(F.col("side") == "issue", F.col("record_id")).otherwise(F.col("target_id")).alias("issue_id"),
                    F.when(F.col("side") == "ticket", F.col("record_id")).otherwise(F.col("target_id")).alias("ticket_id"),
                    F.lit(False).alias("updated")))


def next_id_links(flags: DataFrame, inserted: DataFrame) -> DataFrame:
    """Old links with their new flags plus the links of successful creates."""
    return (flags.select("link_oid", "issue_id", "ticket_id", "updated")
            .unionByName(inserted.select(F.lit(None).cast("string").alias("link_oid"),
                                         "issue_id", "ticket_id", "updated")))
