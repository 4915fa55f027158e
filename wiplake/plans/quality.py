"""Quality of landed date text, and the cleaned item master."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.operators.current import latest_per_key
from wiplake.plans.common import load, ts
from wiplake.plans.sql_text import ts_sql

# The date text columns of the four fact tables.
DATE_TEXT_COLUMNS = {
    "wip_move_transactions": ("move_trx_date", "extend_date", "extend_date_06"),
    "wip_move_trx_eqp": ("run_end_date",),
    "wip_operations": ("run_start_date", "run_end_date", "tomove_date"),
    "wip_job_entities": ("job_release_date", "wip_complete_extend_date_06"),
}


def date_text_profile(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Missing, unparseable and parsed counts of each date text column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        parsed = ts(df, c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__bad"),
            F.count_if(parsed.isNotNull()).alias(f"{c}__ok"),
        ]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_text"),
                    F.col(f"{c}__bad").alias("unparseable"),
                    F.col(f"{c}__ok").alias("parsed"),
                )
                for c in columns
            ]
        )
    ).alias("p")
    return wide.select(F.lit(table).alias("table_name"), "rows", per_column).select(
        "table_name", "p.column_name", "rows", "p.null_text", "p.unparseable", "p.parsed"
    )


def date_text_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact table and date column: rows, NULL text, unparseable text and parsed values."""
    parts = [
        date_text_profile(load(spark, tables_dir, table), table, cols)
        for table, cols in DATE_TEXT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def item_master_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per item and organisation, with a trimmed upper-case item code."""
    items = latest_per_key(load(spark, tables_dir, "inv_item_master"), ["inventory_item_id", "org_id"])
    return items.select(
        "inventory_item_id",
        "org_id",
        F.upper(F.regexp_replace("segment1", r"^\s+|\s+$", "")).alias("item_code"),
        "item_type",
        "primary_uom_code",
        F.upper("item_status").alias("item_status"),
        "description",
        ts(items, "creation_date").alias("created"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

DATE_TEXT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_text, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {ts_sql(col)} IS NULL) AS unparseable, "
    f"count(*) FILTER (WHERE {ts_sql(col)} IS NOT NULL) AS parsed FROM {table}"
    for table, cols in DATE_TEXT_COLUMNS.items()
    for col in cols
)

ITEM_MASTER_CURRENT_SQL = f"""
SELECT inventory_item_id, org_id, upper(regexp_replace(segment1, '^\\s+|\\s+$', '', 'g')) AS item_code,
       item_type, primary_uom_code, upper(item_status) AS item_status, description,
       {ts_sql('creation_date')} AS created
FROM inv_item_master
QUALIFY row_number() OVER (PARTITION BY inventory_item_id, org_id ORDER BY last_update_date DESC) = 1
"""
