"""Current versions of landed rows.

Landed tables hold exact repeats and newer versions of a row under the same
key. The current version of a key is its row with the greatest
``last_update_date``; rows equal in key and timestamp are identical copies, so
any one of them stands for all.

The rule is a ``row_number`` window filtered to the first row. Spark plans it
as one shuffle on the key, and its group-limit optimisation drops superseded
rows before the shuffle, so repeats cost map-side work only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMN = "last_update_date"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = VERSION_COLUMN) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def current_moves(moves: DataFrame) -> DataFrame:
    """Current move transactions: one row per ``move_trx_id``."""
    return latest_per_key(moves, ["move_trx_id"])


def current_jobs(jobs: DataFrame) -> DataFrame:
    """Current job snapshots: one row per ``job_id``."""
    return latest_per_key(jobs, ["job_id"])


def current_steps(operations: DataFrame) -> DataFrame:
    """Current routing steps: one row per ``(job_id, operation_seq_no)``."""
    return latest_per_key(operations, ["job_id", "operation_seq_no"])
