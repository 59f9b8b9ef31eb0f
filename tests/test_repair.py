"""The repaired link table against a loop over its rows, on made-up links."""

import random

import pytest

from twinflow.operators.repair import repair_links
from twinflow.schemas import ID_LINKS


def one_by_one(rows):
    issues, tickets, out = {}, {}, {}
    for oid, issue, ticket, _ in sorted(rows):
        issue, ticket = issue.strip("  "), ticket.strip("  ")
        if not issue or not ticket:
            out[oid] = (issue, ticket, False, None)
        elif issue in issues or ticket in tickets:
            out[oid] = (issue, ticket, False, (issue, ticket))
        else:
            issues[issue] = tickets[ticket] = oid
            out[oid] = (issue, ticket, True, None)
    return {oid: (i, t, kept, min(o for o in (issues.get(i), tickets.get(t)) if o) if met else None) for oid, (i, t, kept, met) in out.items()}


@pytest.mark.parametrize("few", [0, 10])
def test_equals_a_loop(spark, few):
    """``few`` 0 settles everything in rounds, 10 leaves the end of the chain to one task."""
    rng = random.Random(11)
    rows = [(f"{rng.random():.12f}", rng.choice(["", " ", " "]) + str(rng.randint(1, 60)), str(rng.randint(100, 160)) + rng.choice(["", " "]), None) for _ in range(90)]
    chain = [(f"2{n:03d}", f"i{(n + 1) // 2}", f"t{n // 2}", True) for n in range(14)]  # each link meets the one before it
    rows += chain + [("3", " ", "7", False), ("4", "8", "", False)]
    want = one_by_one(rows)
    got = repair_links(spark.createDataFrame(rows, ID_LINKS), few).collect()
    assert len(got) == len(rows)
    assert {r["link_oid"]: (r["issue_id"], r["ticket_id"], r["kept"], r["blocked_by"]) for r in got} == want


def test_no_links(spark):
    assert repair_links(spark.createDataFrame([], ID_LINKS)).count() == 0
