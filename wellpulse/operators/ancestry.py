"""Hierarchy traversal to any depth, for graphs that may contain missing parents or cycles.

Both operators take nodes with a unique ``id`` and a nullable ``parent``. They use pointer jumping:
each iteration links every node to its ancestor's ancestor, so a million-edge chain takes twenty
joins. Each iteration is materialised to keep query plans short and to provide a recovery point
after executor loss.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.operators.rows import union_by_name
from wellpulse.operators.sequences import with_window_columns
from wellpulse.session import materialize_as_parquet

SIBLING_BLOCKS = 1_024
POSITIONS_PER_BLOCK = 2**16


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``depth`` and ``root``, the last existing node on its parent path.

    ``status`` is 'rooted' if the root has no parent and 'broken' if its parent does not exist.
    It is 'cyclic', with null root and depth, if the path enters a cycle.
    """
    parents = nodes.selectExpr("id AS parent", "true AS has_parent")
    paths = materialize_as_parquet(
        nodes.join(parents, "parent", "left").selectExpr(
            "id",
            "if(has_parent, parent, id) AS reached",
            "if(has_parent, 1L, 0L) AS depth",
            "if(has_parent, NULL, if(parent IS NULL, 'rooted', 'broken')) AS status",
        )
    )
    is_unresolved = F.col("status").isNull()
    prev_count = None
    unresolved_count = paths.filter(is_unresolved).count()
    # Each iteration resolves at least one acyclic path, so a stable count means the rest are cyclic.
    while unresolved_count not in (0, prev_count):
        next_hops = paths.selectExpr(
            "id AS reached", "reached AS next", "depth AS more", "status"
        )
        extended_paths = (
            paths.filter(is_unresolved)
            .drop("status")
            .join(next_hops, "reached")
            .selectExpr("id", "next AS reached", "depth + more AS depth", "status")
        )
        paths = materialize_as_parquet(
            paths.filter(~is_unresolved).unionByName(extended_paths)
        )
        prev_count = unresolved_count
        unresolved_count = paths.filter(is_unresolved).count()
    return paths.select(
        "id",
        F.coalesce("status", F.lit("cyclic")).alias("status"),
        F.when(~is_unresolved, F.col("reached")).alias("root"),
        F.when(~is_unresolved, F.col("depth")).cast("int").alias("depth"),
    )


def aggregate_inherited_tags(nodes: DataFrame) -> DataFrame:
    """Return count ``n`` and max ``latest`` of nodes that have or inherit each ``tag``, by ``kind``.

    To avoid joining nodes to all their ancestors' tags, each subtree is aggregated once per kind.
    Each tag then combines the subtrees of its outermost nodes. A cycle is treated as one node.
    """
    forest = materialize_as_parquet(_break_cycles(nodes))
    edges = forest.filter("parent IS NOT NULL").select("id", "parent")
    agg_exprs = [F.sum("n").alias("n"), F.max("latest").alias("latest")]
    subtrees = forest.withColumn("n", F.lit(1)).groupBy("id", "kind").agg(*agg_exprs)
    jump_tables = []
    while not edges.isEmpty():
        jump_tables.append(edges)
        propagated = (
            subtrees.join(edges, "id").drop("id").withColumnRenamed("parent", "id")
        )
        subtrees = materialize_as_parquet(
            union_by_name([subtrees, propagated]).groupBy("id", "kind").agg(*agg_exprs)
        )
        next_hops = edges.selectExpr("id AS parent", "parent AS next")
        edges = materialize_as_parquet(
            edges.join(next_hops, "parent").selectExpr("id", "next AS parent")
        )

    subtree_sizes = subtrees.groupBy("id").agg(F.sum("n").alias("size"))
    positions = _with_preorder_position(
        forest.select("id", "parent").distinct().join(subtree_sizes, "id"), jump_tables
    )
    tagged_nodes = (
        forest.filter("tag IS NOT NULL")
        .select("id", "tag")
        .distinct()
        .join(positions, "id")
    )
    return (
        _find_outermost_nodes(materialize_as_parquet(tagged_nodes))
        .join(subtrees, "id")
        .groupBy("tag", "kind")
        .agg(*agg_exprs)
    )


def _break_cycles(nodes: DataFrame) -> DataFrame:
    """Relabel each cycle with its minimum id, and null out missing or self-referencing parents."""
    parents = nodes.selectExpr("id AS parent")
    paths = nodes.join(parents, "parent").selectExpr(
        "id", "parent AS reached", "id AS least"
    )
    convergence_aggs = [
        F.count("*"),
        F.count_distinct("reached"),
        F.sum(F.col("least").cast("decimal(38)")),
    ]
    prev_stats = None
    stats = paths.agg(*convergence_aggs).first()
    # Acyclic paths drop out, and the set of reached nodes shrinks until only cycle nodes remain.
    while stats[0] and stats != prev_stats:
        next_hops = paths.selectExpr(
            "id AS reached", "reached AS next", "least AS later"
        )
        extended_paths = paths.join(next_hops, "reached")
        paths = materialize_as_parquet(
            extended_paths.selectExpr(
                "id", "next AS reached", "least(least, later) least"
            )
        )
        prev_stats = stats
        stats = paths.agg(*convergence_aggs).first()
    cycle_nodes = paths.join(paths.selectExpr("reached AS id").distinct(), "id").select(
        "id", "least"
    )
    relabelled = nodes.join(cycle_nodes, "id", "left").withColumn(
        "name", F.coalesce("least", "id")
    )
    parents = relabelled.selectExpr("id AS parent", "name AS above")
    return relabelled.join(parents, "parent", "left").selectExpr(
        "name AS id", "nullif(above, name) AS parent", "tag", "kind", "latest"
    )


def _with_preorder_position(
    nodes: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Compute preorder position ``place`` from subtree ``size``, so each subtree is contiguous."""
    block = F.pmod(F.xxhash64("id"), F.lit(SIBLING_BLOCKS))
    siblings = with_window_columns(
        nodes, ["parent"], block, ["id"], totals={"passed": F.col("size")}
    )
    positions = materialize_as_parquet(
        siblings.selectExpr("id", "size", "passed - size + 1 AS place")
    )
    for edges in jump_tables:
        ancestor_offsets = edges.join(
            positions.selectExpr("id AS parent", "place AS base"), "parent"
        )
        with_offsets = positions.join(ancestor_offsets, "id", "left")
        positions = materialize_as_parquet(
            with_offsets.selectExpr("id", "size", "place + coalesce(base, 0) AS place")
        )
    return positions


def _find_outermost_nodes(tagged_nodes: DataFrame) -> DataFrame:
    """Return the nodes that have no ancestor with the same tag, using preorder ranges."""
    subtree_end = F.col("place") + F.col("size")
    with_blocks = tagged_nodes.withColumn(
        "block", F.floor(F.col("place") / POSITIONS_PER_BLOCK)
    )
    preceding_frame = Window.unboundedPreceding, -1
    preceding_blocks = (
        Window.partitionBy("tag").orderBy("block").rowsBetween(*preceding_frame)
    )
    preceding_nodes = (
        Window.partitionBy("tag", "block")
        .orderBy("place")
        .rowsBetween(*preceding_frame)
    )
    max_preceding_end = F.max(F.max(subtree_end)).over(preceding_blocks)
    block_prefix_max = with_blocks.groupBy("tag", "block").agg(
        max_preceding_end.alias("to")
    )
    return (
        with_blocks.join(block_prefix_max, ["tag", "block"])
        .withColumn(
            "covered", F.greatest(F.max(subtree_end).over(preceding_nodes), "to")
        )
        .filter("covered IS NULL OR covered <= place")
        .select("id", "tag")
    )
