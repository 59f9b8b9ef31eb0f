"""twinflow: two-way ticket/issue synchronisation as Spark jobs.

A help desk (side ``ticket``) and an issue tracker (side ``issue``) post
create, update and comment events. twinflow turns a log of those events,
the table of linked record IDs and snapshots of remote state into an ordered
table of write commands, the next link table and the rejected events, in
batch or with Structured Streaming.
"""

from twinflow.config import SyncConfig
from twinflow.sources.tables import SyncInputs

__all__ = ["SyncConfig", "SyncInputs"]
