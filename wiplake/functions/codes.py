"""Normalised codes of the work-in-progress tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Move types: M move, C completion, R return, S scrap.
MOVE_TYPES = ("M", "C", "R", "S")
# Job status codes that mean a job is still open: unreleased, released, on hold.
OPEN_STATUSES = ("1", "3", "6")
# Job status codes that mean a job finished: complete, complete without charges, closed.
COMPLETE_STATUSES = ("4", "5", "12")


def move_type(c: Column | str = "move_trx_type") -> Column:
    """The move type trimmed and upper-cased, so 'm' and ' M' read as 'M'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
