"""The outbox of one side, and how much a batch may broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from twinflow.plans import flows
from twinflow.plans.batch import SyncPlan
from twinflow.session import small_broadcasts
from twinflow.sources.tables import SyncInputs


def test_commands_of_one_side_keep_their_order(spark, data_dir):
    plan = SyncPlan(SyncInputs.from_dir(spark, data_dir))
    whole = flows.outbox(plan).where("source_side = 'issue'").select("command_id", "ordinal").collect()
    assert whole and sorted(flows.outbox(plan, "issue").select("command_id", "ordinal").collect()) == sorted(whole)


def test_small_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before, ids = spark.conf.get(name), spark.range(300_000)

    def joins() -> str:
        return ids.join(ids.select(F.col("id").alias("other")), F.col("id") == F.col("other"))._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in joins()
    with small_broadcasts(spark, spark):
        assert "BroadcastHashJoin" not in joins()
    assert spark.conf.get(name) == before


def test_stored_tables_are_never_broadcast(spark, scratch):
    """Compressed, these rows are a small fraction of what a broadcast of them would send."""
    spark.range(100_000).selectExpr("id div 1000 AS id", "repeat('x', 50) AS text").coalesce(1).write.parquet(f"{scratch}/t")
    with small_broadcasts(spark):
        plan = spark.range(10 ** 7).join(spark.read.parquet(f"{scratch}/t"), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
