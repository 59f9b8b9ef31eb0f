"""What still has to be sent after an outage: updates that a later one replaces are left out.

An update carries the whole record and replaces all files of its target. Sending
only the last one from each side therefore leaves the target as sending all would.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.plans.batch import SyncPlan


class BacklogPlan(SyncPlan):
    """A batch that forwards only the events that are not outdated."""

    @cached_property
    def backlog(self) -> DataFrame:
        """``seq, side, kind, target_id, n_replaced``: the events to send, and the updates each makes needless.

        Counts and last updates are combined before the shuffle, so a record
        with a large share of the updates needs no task of its own.
        """
        due = self.outcomes.where("outcome = 'forwarded'").select("seq", "side", "kind")
        updates = due.where("kind = 'update'").join(self.resolved.select("seq", "target_id"), "seq")
        last = updates.groupBy("side", "target_id").agg(F.max("seq").alias("seq"), (F.count("*") - 1).alias("n_replaced"))
        comments = due.where("kind = 'comment'").join(self.resolved.select("seq", "target_id"), "seq")
        creates = due.where("kind = 'create'").withColumn("target_id", F.lit(None).cast("string"))
        kept = (last.withColumn("kind", F.lit("update"))
                .unionByName(comments.unionByName(creates).withColumn("n_replaced", F.lit(0).cast("long"))))
        return self._stage(kept.select("seq", "side", "kind", "target_id", "n_replaced"), "backlog")

    @cached_property
    def forwarded(self) -> DataFrame:
        return self.backlog.select("seq", "side", "kind")
