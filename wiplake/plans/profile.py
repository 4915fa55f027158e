"""What the columns of the landed tables hold: a profile of each, and the values that they share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiplake.plans.common import load

# The tables that the plant's system lands.
LANDED_TABLES = (
    "wip_move_transactions",
    "wip_move_trx_eqp",
    "wip_operations",
    "wip_job_entities",
    "inv_item_master",
    "sdm_item_structure",
    "sdm_standard_workcenter",
    "sdm_standard_operation",
    "sdm_standard_resource",
    "sdm_standard_equipment",
    "eapp_user",
    "eapp_lookup_entry",
)
# A sketch of 2**14 registers is off by 0.8 % in two of three cases and exact for small counts.
SKETCH_SIZE = 14


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, blank texts, the longest text and distinct values.

    All columns are read in one scan. Distinct values are estimated from sketches that each task fills
    and that are merged afterwards, so no value is shuffled. Repeated rows count as often as they stand.
    """
    figures = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(SKETCH_SIZE))
        figures.append(
            F.struct(
                F.lit(field.name.lower()).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                (F.count_if(F.trim(value) == "") if text else F.lit(None).cast("long")).alias("blank_count"),
                (F.max(F.length(value)) if text else F.lit(None).cast("int")).alias("max_length"),
                F.hll_sketch_estimate(sketch).alias("distinct_count"),
            )
        )
    return df.agg(F.array(*figures).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def landed_table_profile(spark: SparkSession, tables_dir: str, names: Sequence[str] = LANDED_TABLES) -> DataFrame:
    """The profile of every column of the landed tables ``names``."""
    return reduce(DataFrame.union, [column_profile(load(spark, tables_dir, name), name) for name in names])


# Columns that one long has bits for.
MASK_BITS = 63


def shared_values(columns: dict[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns that share a value, with the first one's distinct values and how many are shared.

    ``columns`` maps table names to tables. Whole numbers are compared with whole numbers and texts with
    texts, exactly as they stand; other columns take no part. Each value is marked with the columns that
    hold it, in one shuffle of distinct values. Values held by the same columns are then counted together,
    so pairs are made of a few sets of columns and not of values.
    """
    kinds = ((T.IntegralType, "long"), (T.StringType, "string"))
    found = [_shared_of_kind(columns, kind, cast) for kind, cast in kinds]
    return found[0].union(found[1])


def _shared_of_kind(columns: dict[str, DataFrame], kind: type[T.DataType], cast: str) -> DataFrame:
    names: list[tuple[str, str]] = []
    values = []
    for table, df in columns.items():
        marked = []
        for field in df.schema:
            if isinstance(field.dataType, kind):
                mask, bit = divmod(len(names), MASK_BITS)
                names.append((table.lower(), field.name.lower()))
                marked.append(
                    F.struct(
                        F.col(f"`{field.name}`").cast(cast).alias("value"),
                        F.lit(mask).alias("mask"),
                        F.lit(1 << bit).cast("long").alias("bit"),
                    )
                )
        if marked:
            values.append(df.select(F.inline(F.array(*marked))).where("value is not null"))
    if not values:
        raise ValueError(f"no column of type {cast} to compare")
    masks = [f"mask_{i}" for i in range((len(names) - 1) // MASK_BITS + 1)]
    holders = (
        reduce(DataFrame.union, values)
        .groupBy("value")
        .agg(*[F.coalesce(F.bit_or(F.when(F.col("mask") == i, F.col("bit"))), F.lit(0)).alias(m) for i, m in enumerate(masks)])
        .groupBy(*masks)
        .agg(F.count("*").alias("n"))
    )
    held = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(masks[i // MASK_BITS]).bitwiseAND(F.lit(1 << i % MASK_BITS).cast("long")) != 0,
                    F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name")),
                )
                for i, (table, column) in enumerate(names)
            ]
        )
    )
    pairs = (
        holders.select("n", held.alias("held"))
        .select("n", "held", F.explode("held").alias("one"))
        .select("n", "one", F.explode("held").alias("other"))
        .groupBy("one", "other")
        .agg(F.sum("n").alias("shared_values"))
    )
    own = F.max(F.when(F.col("one") == F.col("other"), F.col("shared_values"))).over(Window.partitionBy("one"))
    return (
        pairs.withColumn("distinct_values", own)
        .where("one <> other")
        .select(
            "one.*",
            F.col("other.table_name").alias("other_table"),
            F.col("other.column_name").alias("other_column"),
            "distinct_values",
            "shared_values",
        )
    )


def join_column_discovery(spark: SparkSession, tables_dir: str, names: Sequence[str] = LANDED_TABLES) -> DataFrame:
    """Columns of the landed tables ``names`` that share values, and so may be joined."""
    return shared_values({name: load(spark, tables_dir, name) for name in names})
