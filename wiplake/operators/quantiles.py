"""Exact lower quantiles per group: the smallest value v with at least q of the values <= v.

A group may hold a large share of all rows, with nearly every value distinct
(run minutes from microsecond timestamps), so no window may see a whole group.
The exact answer is found in three steps:

1. A ``percentile_approx`` sketch per group (a partial aggregate, merged
   across tasks) brackets the target rank: with rank error at most
   ``1/accuracy`` the answer lies between the sketch's values at
   ``q - 2/accuracy`` and ``q + 2/accuracy``.
2. Each row is joined to its group's small bracket row. Values inside the
   bracket are counted per ``(group, q, value)``; values below it collapse
   into one count per ``(group, q)``, summed map-side before the shuffle.
3. One window per ``(group, q)`` ranks the below-count row and the distinct
   values inside the bracket, about ``4/accuracy`` of a group.

The sketch's rank bound is a guarantee of ``percentile_approx``; the answer is
still checked, and a bracket that misses raises an error rather than return
an inexact quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 1_000_000


def _scaled(q: float) -> int:
    return int(round(q * _SCALE))


def _reached(cum: Column, total: Column, scaled: Column) -> Column:
    # Integer arithmetic: cum / total >= q without floating-point rounding.
    return cum * F.lit(_SCALE) >= total * scaled


def lower_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group with a column per entry of ``qs`` (name -> fraction in (0, 1]).

    NULL values are ignored; groups whose values are all NULL get no row.
    ``accuracy`` sets the sketch that narrows the search; the result is exact
    whatever its value, a larger one only ranks fewer values per group.
    """
    keys = list(keys)
    names = list(qs)
    present = df.where(F.col(value).isNotNull())

    # Bracket ends; a fraction clamped at 0 or 1 takes the exact min or max instead.
    fractions, ends = [], []
    for i, name in enumerate(names):
        lo, hi = qs[name] - 2.0 / accuracy, qs[name] + 2.0 / accuracy
        ends.append((lo, hi))
        fractions += [min(max(lo, 0.0), 1.0), min(max(hi, 0.0), 1.0)]
    sketch = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_total"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.percentile_approx(value, fractions, accuracy).alias("_b"),
    )
    bounds = sketch.select(
        *keys,
        "_total",
        *[(F.col("_min") if lo <= 0 else F.col("_b")[2 * i]).alias(f"_lo{i}") for i, (lo, _) in enumerate(ends)],
        *[(F.col("_max") if hi >= 1 else F.col("_b")[2 * i + 1]).alias(f"_hi{i}") for i, (_, hi) in enumerate(ends)],
    )

    # Per quantile, every value up to the bracket's top; values below the
    # bracket become one NULL-valued row per group, summed map-side.
    legs = F.array(
        *[
            F.when(
                F.col(value) <= F.col(f"_hi{i}"),
                F.struct(
                    F.lit(i).alias("q"),
                    F.when(F.col(value) >= F.col(f"_lo{i}"), F.col(value)).alias("v"),
                ),
            )
            for i in range(len(names))
        ]
    )
    counted = (
        present.select(*keys, value)
        .join(bounds, keys)
        .select(*keys, "_total", F.explode(legs).alias("_leg"))
        .where(F.col("_leg").isNotNull())
        .groupBy(*keys, F.col("_leg.q").alias("_q"), F.col("_leg.v").alias("_v"))
        .agg(F.first("_total").alias("_total"), F.count(F.lit(1)).alias("_n"))
    )
    scaled_of_q = F.array(*[F.lit(_scaled(qs[n])) for n in names])
    w = Window.partitionBy(*keys, "_q").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    reached = _reached(F.sum("_n").over(w), F.col("_total"), F.element_at(scaled_of_q, F.col("_q") + 1))
    per_q = (
        counted.withColumn("_reached", reached)
        .where(F.col("_reached"))
        .groupBy(*keys, "_q")
        .agg(F.min("_v").alias("_v"), F.bool_or(F.col("_v").isNull()).alias("_early"))
    )
    # Settled when the target rank is reached inside the bracket, not already
    # below it; every (group, q) reaches it by the bracket's top or has no row.
    checked = F.when(~F.col("_early") & F.col("_v").isNotNull(), F.col("_v")).otherwise(
        F.raise_error(F.lit("quantile sketch bracket missed the target rank; raise accuracy"))
    )
    found = per_q.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_found"),
        *[F.min(F.when(F.col("_q") == i, checked)).alias(name) for i, name in enumerate(names)],
    )
    complete = F.when(F.col("_found") == len(names), F.lit(True)).otherwise(
        F.raise_error(F.lit("quantile sketch bracket missed the target rank; raise accuracy"))
    )
    return found.where(complete).select(*keys, *names)
