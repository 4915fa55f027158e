"""Bill-of-material queries: explosion, where-used, low-level codes, cycles, material needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.functions.codes import OPEN_STATUSES
from wiplake.operators.bom import active_lines, exploded, strongly_connected
from wiplake.operators.current import current_jobs
from wiplake.plans.common import load, ts
from wiplake.plans.sql_text import CURRENT_JOBS, month_sql, ts_sql

STRUCTURE = "sdm_item_structure"


def explode_bills(lines: DataFrame) -> DataFrame:
    """Per (root, component) reached by a path: fewest lines and total quantity over paths."""
    return exploded(lines).select(
        "root_item_id", "component_item_id", F.col("min_level").cast("int").alias("min_level"), F.col("qty").alias("extended_qty")
    )


def bom_explosion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bill exploded through all levels into total component quantity per assembly."""
    return explode_bills(active_lines(load(spark, tables_dir, STRUCTURE)))


def where_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every component, every assembly using it directly or through sub-assemblies."""
    bills = explode_bills(active_lines(load(spark, tables_dir, STRUCTURE)))
    return bills.select("component_item_id", F.col("root_item_id").alias("used_in_item_id"), "min_level")


def bom_low_level_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's low-level code: the most lines on any path ending at it (0 for tops)."""
    lines = active_lines(load(spark, tables_dir, STRUCTURE))
    deepest = exploded(lines).groupBy(F.col("component_item_id").alias("item_id")).agg(F.max("max_level").alias("deepest"))
    items = (
        lines.select(F.col("assembly_item_id").alias("item_id"))
        .union(lines.select(F.col("component_item_id").alias("item_id")))
        .distinct()
    )
    return items.join(deepest, "item_id", "left").select(
        "item_id", F.coalesce("deepest", F.lit(0)).cast("int").alias("low_level_code")
    )


def bom_cycle_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items caught in circular bills, with their cycle's smallest item id and size."""
    return strongly_connected(load(spark, tables_dir, STRUCTURE))


def material_requirements_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-material needs per release month of the open jobs, from their exploded bills.

    Jobs are summed per (month, root item) before the join, so an item that is
    the root of a large share of jobs joins as one row per month.
    """
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities"))
    release = ts(jobs, "job_release_date")
    demand = (
        jobs.where(F.col("job_status_code").isin(*OPEN_STATUSES) & release.isNotNull())
        .groupBy(
            F.trunc(release.cast("date"), "month").alias("month"),
            F.coalesce("bom_item_id", "inventory_item_id").alias("root_item_id"),
        )
        .agg(F.sum("release_qty").alias("release_qty"))
    )
    lines = active_lines(load(spark, tables_dir, STRUCTURE))
    assemblies = lines.select(F.col("assembly_item_id").alias("component_item_id")).distinct()
    leaves = explode_bills(lines).join(assemblies, "component_item_id", "left_anti")
    return (
        demand.join(leaves, "root_item_id")
        .groupBy("month", "component_item_id")
        .agg(F.sum(F.col("release_qty") * F.col("extended_qty")).alias("required_qty"))
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.

_PATHS_SQL = """
WITH RECURSIVE lines AS (
  SELECT assembly_item_id AS a, component_item_id AS c, component_quantity AS q
  FROM (SELECT DISTINCT * FROM sdm_item_structure)
  WHERE disable_date IS NULL AND component_quantity IS NOT NULL),
paths(root, item, path, lvl, qty) AS (
  SELECT a, c, [a, c], 1, q FROM lines WHERE a <> c
  UNION ALL
  SELECT p.root, l.c, list_append(p.path, l.c), p.lvl + 1, p.qty * l.q
  FROM paths p JOIN lines l ON l.a = p.item WHERE NOT list_contains(p.path, l.c))
"""

BOM_EXPLOSION_SQL = _PATHS_SQL + """
SELECT root AS root_item_id, item AS component_item_id, CAST(min(lvl) AS INTEGER) AS min_level,
       sum(qty) AS extended_qty
FROM paths GROUP BY 1, 2
"""

WHERE_USED_SQL = _PATHS_SQL + """
SELECT item AS component_item_id, root AS used_in_item_id, CAST(min(lvl) AS INTEGER) AS min_level
FROM paths GROUP BY 1, 2
"""

BOM_LOW_LEVEL_CODE_SQL = _PATHS_SQL + """,
items AS (SELECT a AS item_id FROM lines UNION SELECT c FROM lines)
SELECT i.item_id, CAST(coalesce(max(p.lvl), 0) AS INTEGER) AS low_level_code
FROM items i LEFT JOIN paths p ON p.item = i.item_id GROUP BY 1
"""

BOM_CYCLE_DETECTION_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT assembly_item_id AS s, component_item_id AS d FROM sdm_item_structure WHERE disable_date IS NULL),
r(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM r JOIN e ON e.s = r.d),
m AS (SELECT a.s AS item, a.d AS other FROM r a JOIN r b ON a.s = b.d AND a.d = b.s)
SELECT item AS item_id, min(other) AS cycle_id, count(DISTINCT other) AS cycle_size FROM m GROUP BY 1
"""

MATERIAL_REQUIREMENTS_MONTHLY_SQL = _PATHS_SQL + f""",
x AS (SELECT root, item, sum(qty) AS ext FROM paths WHERE item NOT IN (SELECT a FROM lines) GROUP BY 1, 2),
j AS (SELECT {month_sql(ts_sql('job_release_date'))} AS month, coalesce(bom_item_id, inventory_item_id) AS root,
             release_qty FROM {CURRENT_JOBS}
      WHERE job_status_code IN ('1', '3', '6') AND {ts_sql('job_release_date')} IS NOT NULL)
SELECT j.month, x.item AS component_item_id, sum(j.release_qty * x.ext) AS required_qty
FROM j JOIN x ON x.root = j.root GROUP BY 1, 2
"""
