"""One partner per record: which rows of the link table can stay together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinflow.functions.text import ws_trim
from twinflow.session import ensure_checkpoint_dir

# Once this few contested links are left, one task goes through them in order.
FEW_LINKS = 100_000


def _settle_in_order(links):
    """Contested links one after another, oldest first: rows that stay."""
    import pyarrow as pa
    rows = pa.Table.from_batches(list(links)).sort_by("link_oid").to_pydict()
    issues, tickets, kept = set(), set(), []
    for oid, issue, ticket in zip(rows["link_oid"], rows["issue_id"], rows["ticket_id"]):
        if issue not in issues and ticket not in tickets:
            issues.add(issue)
            tickets.add(ticket)
            kept.append((oid, issue, ticket))
    columns = list(zip(*kept)) or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["link_oid", "issue_id", "ticket_id"])


def kept_links(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """The links that stay when each, oldest first, is kept unless a kept one shares an ID.

    All rows work at once: a link that is the oldest left on both its IDs stays,
    whatever the others do, and those that share an ID with it go. Almost all links
    are settled in the first rounds. What a few long chains of conflicts leave is
    small, and one task settles it in order.
    """
    ensure_checkpoint_dir(links.sparkSession)
    on_issue, on_ticket = Window.partitionBy("issue_id"), Window.partitionBy("ticket_id")
    left, kept = links.select("link_oid", "issue_id", "ticket_id"), None
    while True:
        marked = (left.withColumn("first", F.min("link_oid").over(on_issue))
                  .withColumn("stays", (F.col("first") == F.col("link_oid")) & (F.min("link_oid").over(on_ticket) == F.col("link_oid")))
                  .withColumn("met", F.max("stays").over(on_ticket))
                  .withColumn("met", F.col("met") | F.max("stays").over(on_issue))
                  .select("link_oid", "issue_id", "ticket_id", "stays", "met").checkpoint())
        stays = marked.where("stays").select("link_oid", "issue_id", "ticket_id")
        kept = stays if kept is None else kept.unionByName(stays)
        left = marked.where("not met").select("link_oid", "issue_id", "ticket_id")
        rest = left.count()
        if not rest:
            return kept
        if rest <= few:
            return kept.unionByName(left.coalesce(1).mapInArrow(_settle_in_order, "link_oid string, issue_id string, ticket_id string"))


def repair_links(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """Every link with trimmed IDs, whether it stays (``kept``) and the oldest
    kept link in its way (``blocked_by``). Links with an empty ID never stay."""
    trimmed = links.select("link_oid", ws_trim(F.col("issue_id")).alias("issue_id"), ws_trim(F.col("ticket_id")).alias("ticket_id"), "updated")
    named = (F.col("issue_id") != "") & (F.col("ticket_id") != "")
    kept = kept_links(trimmed.where(named), few).checkpoint()
    by_issue = kept.select("issue_id", F.col("link_oid").alias("_i"))
    by_ticket = kept.select("ticket_id", F.col("link_oid").alias("_t"))
    stays = F.col("link_oid").eqNullSafe(F.col("_i")) & F.col("link_oid").eqNullSafe(F.col("_t"))
    return (trimmed.join(by_issue, "issue_id", "left").join(by_ticket, "ticket_id", "left")
            .select("link_oid", "issue_id", "ticket_id", "updated", (named & stays).alias("kept"),
                    F.when(named & ~stays, F.least("_i", "_t")).alias("blocked_by")))
