"""SQL fragments for the reference queries that state what the reports return.

Each reporting module keeps, beside its DataFrame code, a DuckDB SQL constant
over the landed tables (registered as views under their names). Tests run
both and compare. These fragments spell the shared rules once: the accepted
date text and the current version of a key.
"""

from __future__ import annotations

# The accepted date text, as a full-match regular expression.
DATE_TEXT_REGEX = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?"


def ts_sql(col: str) -> str:
    """Date text to a timestamp, NULL unless it reads as accepted date text."""
    return f"(CASE WHEN regexp_full_match({col}, '{DATE_TEXT_REGEX}') THEN TRY_CAST({col} AS TIMESTAMP) END)"


def day_sql(col: str) -> str:
    return f"CAST({ts_sql(col)} AS DATE)"


def month_sql(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def year_sql(expr: str) -> str:
    return f"CAST(date_trunc('year', {expr}) AS DATE)"


def latest_sql(table: str, keys: str) -> str:
    """The rows of ``table`` with the greatest last_update_date per ``keys``."""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY last_update_date DESC) = 1)"
    )


CURRENT_MOVES = latest_sql("wip_move_transactions", "move_trx_id")
CURRENT_JOBS = latest_sql("wip_job_entities", "job_id")
CURRENT_STEPS = latest_sql("wip_operations", "job_id, operation_seq_no")
MOVE_TYPE = "upper(trim(move_trx_type))"
