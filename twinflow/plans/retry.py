"""What a finished sync run left behind, decided again.

Two kinds of events get a second chance: creates that the remote refused, and
updates and comments that came before their record's link was known. The retry
is a batch plan of its own over these events alone, so its commands, rejects and
files come out of the same flows as those of any batch.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.operators import reports as R
from twinflow.operators.skew import salted_join
from twinflow.plans.batch import SyncPlan
from twinflow.sources.state import apply_changes


class RetryPlan(SyncPlan):
    """The events of ``done`` that can be sent again."""

    def __init__(self, done: SyncPlan):
        self.done = done
        inserted = done.inserted_links
        links = inserted.select(F.concat(F.lit("create:"), F.col("seq").cast("string")).alias("link_oid"), "issue_id", "ticket_id", "updated")
        none = done.state.last_texts.limit(0)
        files = apply_changes(done.state.files, done.file_changes, ["side", "record_id"])
        super().__init__(done.inputs, done.cfg, replace(done.state, links=links, last_texts=none, files=files), done.log)

    @cached_property
    def refused_creates(self) -> DataFrame:
        """The last valid create of each record whose create the remote refused and that is still unlinked."""
        status = R.create_ack_status(self.done.first_creates, self.done.inputs.create_acks)
        links = self.done.state.links.select("issue_id", "ticket_id").unionByName(self.done.inserted_links.select("issue_id", "ticket_id"))
        linked = (links.select(F.lit("issue").alias("side"), F.col("issue_id").alias("record_id"))
                  .unionByName(links.select(F.lit("ticket").alias("side"), F.col("ticket_id").alias("record_id"))))
        failed = status.where("status = 'failed'").select("side", "record_id").join(linked, ["side", "record_id"], "left_anti")
        return (self.done.create_decisions.where(F.col("content_ok") & F.col("gate_ok"))
                .join(failed, ["side", "record_id"], "left_semi").groupBy("side", "record_id").agg(F.max("seq").alias("seq")))

    @cached_property
    def events(self) -> DataFrame:
        unlinked = self.done.outcomes.where("reason = 'unlinked'").select("seq")
        return self._stage(self.done.events.join(unlinked.unionByName(self.refused_creates.select("seq")), "seq", "left_semi"), "events")

    # References were looked up by the run itself.
    @cached_property
    def loaded(self) -> DataFrame:
        return self.done.loaded.join(self.events.select("seq"), "seq", "left_semi")

    @cached_property
    def create_decisions(self) -> DataFrame:
        return self._stage(self.creates.select("*", F.lit(True).alias("is_unlinked"), F.lit(None).cast("boolean").alias("was_admitted"),
                                               F.col("seq").alias("first_seq")), "create_decisions")

    @cached_property
    def resolved(self) -> DataFrame:
        """Each event with the first link that was made for its record, if that came before it."""
        links = self.done.inserted_links
        first = [links.groupBy(F.col(f"{side}_id").alias("record_id")).agg(F.min(F.struct(F.col("seq").alias("since"), F.col(f"{partner}_id").alias("target_id"))).alias("l"))
                 .select(F.lit(side).alias("side"), "record_id", "l.*") for side, partner in (("ticket", "issue"), ("issue", "ticket"))]
        events = self.valid_facts.where(F.col("kind").isin("update", "comment"))
        met = salted_join(events, first[0].unionByName(first[1]), ["side", "record_id"], "left",
                          salts=self.cfg.hot_key_salts, min_rows=self.cfg.hot_key_rows)
        known = F.col("since") < F.col("seq")
        return self._stage(met.withColumn("link_oid", F.when(known, F.concat(F.lit("create:"), F.col("since").cast("string"))))
                           .withColumn("target_id", F.when(known, F.col("target_id")))
                           .withColumn("updated", F.when(known, F.lit(False))).drop("since"), "resolved")


def retried_events(plan: RetryPlan) -> DataFrame:
    """``seq, side, kind, record_id, target_id, outcome, reason`` of every event tried again."""
    return (plan.outcomes.join(plan.facts.select("seq", "record_id"), "seq")
            .join(plan.resolved.select("seq", "target_id"), "seq", "left")
            .select("seq", "side", "kind", "record_id", "target_id", "outcome", "reason"))
