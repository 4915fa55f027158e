"""Mix sources to target weights, taking some documents once more and leaving others out.

Every document has a place on its source's line by a hash of its id. A target of 1.3 times a source's
size takes all documents once and those below a threshold on the line once more; a target of 0.4
times its size takes the ones below a threshold once. Thresholds come from histograms: sizes are
summed by stretches of the line, the stretch in which the budget runs out is found, and only that
stretch is cut finer. Documents are then filtered by their own hash, without sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiplake.llm.links import stored
from wiplake.session import configure

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
# The line has 2**60 places, cut into 2**12 stretches at each of five levels.
LEVELS, LEVEL_BITS = 5, 12


def size_of(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size``.

    Sources in the order of their code points, null last, weigh 5, 2, 1 and so on. Together they share
    one and a half times all sizes by weight, but none more than twice its own size; what is over
    goes to the others by weight. So each target is the smaller of ``weight * level`` and twice the
    source's size, for the one level at which the targets add up. Windows run over one row for each
    source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(
        F.array(*map(F.lit, WEIGHTS)),
        (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS) + 1,
    )
    # Sources reach their caps in this order as the level rises.
    full_at = MOST_REPEATS * F.col("source_size") / F.col("weight")
    before = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # If a source is the first one below its cap, all before it are full and it and the rest share by
    # weight. Taking a later one for the first gives a lower level, so the right level is the highest.
    level = (
        SHARE_OF_ALL * F.sum("source_size").over(everything)
        - F.coalesce(F.sum(MOST_REPEATS * F.col("source_size")).over(before), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("full_at", full_at)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("weight") * F.col("level"), (MOST_REPEATS * F.col("source_size")).cast("double")).alias("target"),
        )
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, repeats`` for each row.

    ``repeats`` is how often the mix takes the document: 0, 1 or 2 times. Size is in words; null texts
    have none, and documents without words are taken as if they had some. Null is a source of its
    own. Rows with equal ids share a place on the line and are taken alike. Reruns agree, and no rows
    give no rows.
    """
    configure(docs.sparkSession)
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            size_of(F.col("text")).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - LEVELS * LEVEL_BITS).alias("place"),
        ),
        "sizes",
    )
    # Whole rounds take every document; the rest of the target is a budget for one more round.
    plan = targets(sizes).withColumn(
        "rounds",
        F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_REPEATS))).otherwise(1),
    )
    plan = stored(
        plan.withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")),
        "mix-plan-0",
    )
    for done in range(1, LEVELS + 1):
        plan = stored(_refined(sizes, plan, (LEVELS - done) * LEVEL_BITS), f"mix-plan-{done}")
    own = plan.select(F.col("source").alias("of"), "source_size", "target", "rounds", "threshold")
    return sizes.join(own, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("rounds") + (F.col("place") < F.col("threshold")).cast("int")).cast("int").alias("repeats"),
    )


def _refined(sizes: DataFrame, plan: DataFrame, bits: int) -> DataFrame:
    """Move each source's threshold to the start of the stretch of ``2**bits`` places where its budget ends.

    Only documents in the stretch found before, which begins at the threshold, are read again. At the
    last level a stretch is a single place, and its documents are taken if that brings the source
    nearer to its target.
    """
    old = plan.select(F.col("source").alias("of"), "threshold", "budget")
    stretch = F.shiftright(F.col("place") - F.col("threshold"), bits)
    used = (
        sizes.join(old, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("place") >= F.col("threshold")) & (stretch < 2**LEVEL_BITS))
        .groupBy("of", "budget", stretch.alias("stretch"))
        .agg(F.sum("size").alias("size"))
        # At most 2**12 rows of each source.
        .withColumn("up_to", F.sum("size").over(Window.partitionBy("of").orderBy("stretch")))
    )
    fits = F.col("up_to") <= F.col("budget")
    if not bits:
        fits = F.col("up_to") - F.col("size") / 2 <= F.col("budget")
    found = used.groupBy("of").agg(
        F.coalesce(F.min(F.when(~fits, F.col("stretch"))), F.lit(2**LEVEL_BITS - (1 if bits else 0))).alias("stretch"),
        F.coalesce(F.max(F.when(fits, F.col("up_to"))), F.lit(0)).alias("used"),
    )
    found = found.withColumnRenamed("of", "source_found")
    return plan.join(found, F.col("source").eqNullSafe(F.col("source_found")), "left").select(
        "source",
        "source_size",
        "target",
        "rounds",
        (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
        (F.col("threshold") + F.shiftleft(F.coalesce("stretch", F.lit(0)).cast("long"), bits)).alias("threshold"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, with its source's target."""
    return mixed_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them: some not at all, some twice."""
    # Equal ids are taken alike, so the lower bound over a repeated id is its common value.
    taken = mixed_sizes(docs).groupBy("doc_id", "source").agg(F.min("repeats").alias("repeats"))
    # As one column each, the two sides cannot have names in common.
    rows = docs.select(F.struct("*").alias("doc")).join(
        taken.select(F.struct("*").alias("mix")), F.expr("doc.doc_id <=> mix.doc_id and doc.source <=> mix.source")
    )
    return rows.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("mix.repeats")))).select("doc.*")
