"""Plan shape: batch jobs stay inside the JVM, with no Cartesian product."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from twinflow import jobs
from twinflow.sources.log import type_payloads

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ["event_outcomes", "order_commands", "late_events_report",
                                  "busiest_records", "extract_ticket_attachments"])
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", ["scan_ticket_events", "busiest_records", "scan_threads", "resolve_links"])
def test_no_filter_parses_payloads(spark, data_dir, name):
    """Filters on parsed fields stay above the parse, which runs once a row."""
    plan = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and line.count("parseJson")]


def test_typing_payloads_gets_compiled(spark, data_dir, capsys):
    """Java only interprets methods of over 8,000 bytes, however often they run."""
    type_payloads(spark.read.parquet(f"{data_dir}/change_log.parquet")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_scan_prunes_columns(spark, data_dir):
    plan = jobs.route_events(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,side:string,kind:string>" in plan


def test_gating_reads_no_attachment_bytes(spark, data_dir):
    from twinflow.plans.batch import SyncPlan
    from twinflow.sources.tables import SyncInputs
    plan = SyncPlan(SyncInputs.from_dir(spark, data_dir), materialize=False)
    text = plan.gate._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<side:string,blob_key:string>" in text
    assert "content:binary" not in text


def test_commands_read_stored_tables_few_times(spark, data_dir):
    """One read of the events per kind of command that needs them, and one of what the targets hold."""
    from twinflow.plans import flows
    from twinflow.plans.batch import SyncPlan
    from twinflow.sources.tables import SyncInputs
    plan = flows.commands(SyncPlan(SyncInputs.from_dir(spark, data_dir)))._jdf.queryExecution().optimizedPlan()
    leaves = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    reads = Counter(leaf.relation().location().rootPaths().head().getName() for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    assert reads["attachment_listings.parquet"] == 1
    assert reads["events"] == 5


def test_salted_join_equals_plain_join(spark):
    from tests.compare import spark_rows
    from twinflow.operators.skew import salted_join
    # A made-up hot key "h" with many rows, a cold key, and a key with no partner.
    big = spark.createDataFrame([(i, "h" if i % 3 else "c") for i in range(300)] + [(1000, "x"), (1001, None)],
                                "seq long, k string")
    small = spark.createDataFrame([("h", 1), ("c", 2), ("z", 3)], "k string, v int")
    for how in ("left", "inner", "left_semi", "left_anti"):
        want = spark_rows(big.join(small, ["k"], how))
        got = spark_rows(salted_join(big, small, ["k"], how, salts=8, min_rows=50))
        assert got == want, how
