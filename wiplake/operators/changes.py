"""Rows that differ between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of either state whose ``key`` the other lacks or whose values differ.

    Both states have the same columns and one row per ``key``, which is never NULL. Returns ``key``,
    ``change`` ('added', 'removed' or 'changed'), ``changed_columns`` (for 'changed' the names of the
    differing columns in order, else NULL) and the other columns as they are after the change, for
    removed rows as they were before it. NULL equals only NULL.
    """
    values = [c for c in after.columns if c != key]
    old, new = F.col("_old"), F.col("_new")
    both = before.select(key, F.struct(*values).alias("_old")).join(
        after.select(key, F.struct(*values).alias("_new")), key, "full"
    )
    differing = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in sorted(values)]))
    kept = F.coalesce(new, old)
    return (
        both.where(~old.eqNullSafe(new))
        .withColumn("change", F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed"))
        .select(
            key,
            "change",
            F.when(F.col("change") == "changed", differing).alias("changed_columns"),
            *[kept[c].alias(c) for c in values],
        )
    )
