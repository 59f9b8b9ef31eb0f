"""Code maps between the two systems' status and priority vocabularies.

Labels match exactly and case-sensitively; anything else takes the default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ticket_status_code(status_name: Column) -> Column:
    """Issue status name to ticket status code: To Do 2, In Progress 3,
    Done 5, anything else 4."""
    return (F.when(status_name == "To Do", 2).when(status_name == "In Progress", 3)
            .when(status_name == "Done", 5).otherwise(4).cast("int"))


def ticket_priority_code(priority_id: Column) -> Column:
    """Issue priority ID to ticket priority: 1 stays 1, any other integer p
    gives p - 1 with no clamping; a NULL or non-integer ID, or a result beyond
    INT, gives NULL."""
    # \z, not $: a trailing line break does not make an integer.
    p = F.when(priority_id.rlike(r"^[+-]?[0-9]+\z"), priority_id.try_cast("decimal(38,0)"))
    return F.when(p == 1, F.lit(1)).otherwise((p - 1).try_cast("int"))


def transition_code(status: Column) -> Column:
    """Ticket status label to issue transition: Pending '21', Resolved or
    Closed '31', anything else '11'."""
    return (F.when(status == "Pending", "21")
            .when(status.isin("Resolved", "Closed"), "31").otherwise("11"))


def issue_priority_code(priority: Column) -> Column:
    """Ticket priority label to issue priority: Low 1, Medium 3, High 4,
    Urgent 5, anything else 2."""
    return (F.when(priority == "Low", 1).when(priority == "Medium", 3)
            .when(priority == "High", 4).when(priority == "Urgent", 5)
            .otherwise(2).cast("int"))
