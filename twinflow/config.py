"""Settings of a sync run: remote constants, addresses and skew handling."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SyncConfig:
    """Constants every flow needs.

    The record constants are those the remote systems expect on writes: the
    tracker project and issue type for new issues, the workspace and requester
    for new tickets, and the source code sent with ticket updates.

    ``seq_bucket_width`` splits each link's events into ranges of ``seq`` so
    that per-link ordering (update toggle, comment replay, command numbering)
    never puts all of one hot link's events into a single task: a link's
    events are ranked inside each range in parallel, and only one row per
    (link, range) is combined afterwards. Pick it so that a range holds a few
    hundred thousand log rows at most.
    """

    project_key: str = "IN2"
    issuetype_id: str = "10004"
    workspace_id: int = 2
    requester_id: int = 23000998869
    ticket_source: int = 2
    # The help desk's base URL is a template whose first "domain" is replaced
    # by the tenant prefix; the tracker's base URL is used as given.
    ticket_url_template: str = "https://domain.desk.example.test/api/v2"
    ticket_domain_prefix: str = "acme"
    issue_base_url: str = "https://tracker.example.test/rest/api/2"
    seq_bucket_width: int = 1 << 20
    # Records with at least this many events in a join are salted over
    # hot_key_salts buckets (see twinflow.operators.skew).
    hot_key_rows: int = 1 << 20
    hot_key_salts: int = 64

    @property
    def ticket_base_url(self) -> str:
        return self.ticket_url_template.replace("domain", self.ticket_domain_prefix, 1)
