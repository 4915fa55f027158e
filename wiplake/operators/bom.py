"""Bills of material as a graph: multi-level explosion and strongly connected parts.

Both algorithms are fixed-point loops of DataFrame joins. The loop runs on the
driver, one Spark job per level, and each level's result is checkpointed to
the shared checkpoint folder so lineage stays short and a lost executor only
recomputes one level. No step collects rows to the driver; only the row
count of the new frontier is read to decide whether to stop.

Paths never hold an item twice, which stops at cycles. Parallel lines between the
same two items are added up first: the sum over paths of products of line
quantities equals the product of those sums, so each (assembly, component) pair is
one edge. Paths are listed one by one only inside cycles. Between cycles the graph
cannot return to an item, so all paths from a root to an item are kept as one row
and continue together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def active_lines(structure: DataFrame) -> DataFrame:
    """Active bill lines: not disabled and with a quantity; repeated lines count once."""
    return (
        structure.where(F.col("disable_date").isNull() & F.col("component_quantity").isNotNull())
        .dropDuplicates(["component_sequence_id"])
        .select("assembly_item_id", "component_item_id", "component_quantity")
    )


def pair_edges(lines: DataFrame) -> DataFrame:
    """One edge per (assembly, component) with the summed line quantity."""
    return lines.groupBy("assembly_item_id", "component_item_id").agg(
        F.sum("component_quantity").alias("qty")
    )


def simple_paths(lines: DataFrame) -> DataFrame:
    """Every simple path of the bill graph from every assembly.

    Returns ``root_item_id, component_item_id, level, qty``: one row per path,
    ``level`` being its number of lines and ``qty`` the product of its line
    quantities (parallel lines summed). No item repeats on a path, so paths end by themselves.
    """
    edges = pair_edges(lines).select(
        F.col("assembly_item_id").alias("_from"),
        F.col("component_item_id").alias("_to"),
        F.col("qty").alias("_line_qty"),
    ).checkpoint()
    frontier = (
        edges.where(F.col("_from") != F.col("_to"))
        .select(
            F.col("_from").alias("root_item_id"),
            F.col("_to").alias("component_item_id"),
            F.array("_from", "_to").alias("path"),
            F.lit(1).alias("level"),
            F.col("_line_qty").alias("qty"),
        )
        .checkpoint()
    )
    levels = [frontier.drop("path")]
    while True:
        step = frontier.join(edges, F.col("component_item_id") == F.col("_from")).where(
            ~F.array_contains(F.col("path"), F.col("_to"))
        )
        frontier = step.select(
            "root_item_id",
            F.col("_to").alias("component_item_id"),
            F.concat(F.col("path"), F.array("_to")).alias("path"),
            (F.col("level") + 1).alias("level"),
            (F.col("qty") * F.col("_line_qty")).alias("qty"),
        ).checkpoint()
        if frontier.isEmpty():
            break
        levels.append(frontier.drop("path"))
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def _summed(paths: DataFrame) -> DataFrame:
    """One row per root and component for all its paths."""
    return paths.groupBy("root_item_id", "component_item_id").agg(
        F.min("min_level").alias("min_level"), F.max("max_level").alias("max_level"), F.sum("qty").alias("qty")
    )


def _continued(paths: DataFrame, by: DataFrame) -> DataFrame:
    """Every path of ``paths`` followed by every path of ``by`` that starts where it ends, summed."""
    then = by.select(
        F.col("root_item_id").alias("component_item_id"),
        F.col("component_item_id").alias("_to"),
        F.col("min_level").alias("_min"),
        F.col("max_level").alias("_max"),
        F.col("qty").alias("_qty"),
    )
    return _summed(
        paths.join(then, "component_item_id").select(
            "root_item_id",
            F.col("_to").alias("component_item_id"),
            (F.col("min_level") + F.col("_min")).alias("min_level"),
            (F.col("max_level") + F.col("_max")).alias("max_level"),
            (F.col("qty") * F.col("_qty")).alias("qty"),
        )
    )


def exploded(lines: DataFrame) -> DataFrame:
    """Fewest and most lines and the total quantity of all simple paths between two items.

    Returns ``root_item_id, component_item_id, min_level, max_level, qty``. A path that left a cycle never
    comes back to it, so it is a path inside a cycle, a line to another part of the graph, a path inside
    a cycle there, and so on. Each round adds one line between parts and one row per pair of items,
    however many paths lead from one to the other.
    """
    cycles = strongly_connected(lines.withColumn("disable_date", F.lit(None).cast(T.StringType()))).select("item_id", "cycle_id").checkpoint()
    ends = [cycles.select(F.col("item_id").alias(f"{end}_item_id"), F.col("cycle_id").alias(f"_{end}")) for end in ("assembly", "component")]
    edges = (
        pair_edges(lines)
        .where("assembly_item_id <> component_item_id")
        .join(ends[0], "assembly_item_id", "left")
        .join(ends[1], "component_item_id", "left")
        .withColumn("inside", F.coalesce(F.col("_assembly") == F.col("_component"), F.lit(False)))
        .checkpoint()
    )
    inside = edges.where("inside").select("assembly_item_id", "component_item_id", F.col("qty").alias("component_quantity"))
    level = F.col("level")
    within = _summed(simple_paths(inside).withColumns({"min_level": level, "max_level": level})).checkpoint()
    between = edges.where("not inside").select(
        F.col("assembly_item_id").alias("root_item_id"), "component_item_id", F.lit(1).alias("min_level"), F.lit(1).alias("max_level"), "qty"
    )
    step = between.unionByName(_continued(between, within))
    step = _summed(step).checkpoint()
    frontier = _summed(step.unionByName(_continued(within, step))).checkpoint()
    found = within
    while not frontier.isEmpty():
        found = found.unionByName(frontier)
        frontier = _continued(frontier, step).checkpoint()
    return _summed(found)


def _distinct_edges(structure: DataFrame) -> DataFrame:
    return (
        structure.where(F.col("disable_date").isNull())
        .select(F.col("assembly_item_id").alias("src"), F.col("component_item_id").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def _trim(edges: DataFrame) -> DataFrame:
    """Drop edges touching items with no incoming or no outgoing edge, until stable.

    Such items cannot lie on a cycle.
    """
    current = edges.checkpoint()
    n = current.count()
    while n:
        has_out = current.select(F.col("src").alias("item")).distinct()
        has_in = current.select(F.col("dst").alias("item")).distinct()
        both = has_out.join(has_in, "item")
        kept = (
            current.join(both.withColumnRenamed("item", "src"), "src", "left_semi")
            .join(both.withColumnRenamed("item", "dst"), "dst", "left_semi")
            .select("src", "dst")
            .checkpoint()
        )
        m = kept.count()
        current = kept
        if m == n:
            break
        n = m
    return current


def strongly_connected(structure: DataFrame) -> DataFrame:
    """Items on cycles of the bill graph, grouped into strongly connected parts.

    Returns ``item_id, cycle_id, cycle_size`` for every part of two or more
    items and for single items with an edge to themselves; ``cycle_id`` is the
    part's smallest item id. Uses forward min-label propagation, then a
    backward sweep from each label's root inside its label, repeated on what
    is left.
    """
    edges = _trim(_distinct_edges(structure))
    found = []
    while not edges.isEmpty():
        nodes = edges.select(F.col("src").alias("item")).union(edges.select(F.col("dst").alias("item"))).distinct()
        labels = nodes.select("item", F.col("item").alias("label")).checkpoint()
        while True:
            pushed = (
                edges.join(labels.withColumnRenamed("item", "src"), "src")
                .groupBy(F.col("dst").alias("item"))
                .agg(F.min("label").alias("pushed"))
            )
            nxt = (
                labels.join(pushed, "item", "left")
                .select("item", F.least("label", F.coalesce("pushed", "label")).alias("label"))
                .checkpoint()
            )
            changed = nxt.join(labels.withColumnRenamed("label", "old"), "item").where(
                F.col("label") != F.col("old")
            )
            done = changed.isEmpty()
            labels = nxt
            if done:
                break
        # Backward sweep: members of a root's part are the items of its label that reach it.
        same_label = (
            edges.join(labels.withColumnRenamed("item", "src").withColumnRenamed("label", "ls"), "src")
            .join(labels.withColumnRenamed("item", "dst").withColumnRenamed("label", "ld"), "dst")
            .where(F.col("ls") == F.col("ld"))
            .select("src", "dst", F.col("ls").alias("label"))
            .checkpoint()
        )
        members = labels.where(F.col("item") == F.col("label")).checkpoint()
        while True:
            reached = (
                same_label.join(members.withColumnRenamed("item", "dst"), ["dst", "label"], "left_semi")
                .select(F.col("src").alias("item"), "label")
            )
            nxt = members.unionByName(reached).distinct().checkpoint()
            grown = nxt.join(members, ["item", "label"], "left_anti")
            done = grown.isEmpty()
            members = nxt
            if done:
                break
        found.append(members)
        edges = _trim(
            edges.join(members.select(F.col("item").alias("src")), "src", "left_anti")
            .join(members.select(F.col("item").alias("dst")), "dst", "left_anti")
            .select("src", "dst")
        )
    parts = found[0] if found else None
    for m in found[1:]:
        parts = parts.unionByName(m)
    if parts is None:
        spark = structure.sparkSession
        return spark.createDataFrame([], "item_id bigint, cycle_id bigint, cycle_size bigint")
    sizes = parts.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_size"))
    self_loops = _distinct_edges(structure).where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("item"), F.lit(True).alias("self_loop")
    )
    return (
        parts.join(sizes, "label")
        .join(self_loops, "item", "left")
        .where((F.col("cycle_size") >= 2) | F.col("self_loop").isNotNull())
        .select(
            F.col("item").alias("item_id"),
            F.col("label").alias("cycle_id"),
            F.col("cycle_size").cast("bigint"),
        )
    )
