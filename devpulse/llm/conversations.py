"""Prefix trie of conversations, so that shared openings are stored and computed once.

A node stands for one sequence of first turns; its members are the conversations that begin with
it. Turns are grouped in fixed blocks: conversations that share a block's digest, which covers all
turns so far, share every turn in it. Only where the next blocks of a group differ are they taken
apart turn by turn, to find where the conversations part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.steps import stored
from devpulse.session import work_dir

# Rows that share a key are dealt over this many tasks when facts about the key are joined to them.
SPREAD = 64


def _digest(salt: int, *values: Column) -> Column:
    """A 64-bit hash; two of them with different salts name a node."""
    return F.xxhash64(F.lit(salt), *values)


def _with_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join of ``facts``, one row a key, to rows of which any share may have one key."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)))
    met = rows.select(key, "_part").distinct().join(facts, key)
    return rows.join(met, [key, "_part"], "left").drop("_part")


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation's path from the root: depth, node, and the bytes of the node's last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("said"), "turn", _digest(1, role, text).alias("a"), _digest(2, role, text).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    root = ids.where("conv_id is not null").select("conv_id").distinct().selectExpr(
        "conv_id", "0 as said", "null as turn", "0L as a", "0L as b", "0L as n_bytes")
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.unionByName(root).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda salt: F.bit_xor(_digest(salt, F.col("depth"), F.col("a"), F.col("b"))).over(to_here)
    return placed.select("conv_id", "depth", F.struct(so_far(3).alias("a"), so_far(4).alias("b")).alias("node"), "n_bytes")


def _blocks(paths: DataFrame, block_turns: int) -> DataFrame:
    """Each conversation's path in blocks; ``block`` names the block with all turns before it."""
    step = F.sort_array(F.collect_list(F.struct("depth", "node", "n_bytes")))
    cut = paths.groupBy("conv_id", F.expr(f"depth div {block_turns}").alias("level")).agg(step.alias("steps"))
    order = Window.partitionBy("conv_id").orderBy("level")
    last = F.element_at("steps", -1).node
    return cut.select(
        "conv_id", last.alias("block"), F.lag(last).over(order).alias("before"), "steps",
        F.lead("level").over(order).isNull().cast("long").alias("n_ends"),
    )


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row a node, from distinct blocks with their totals; ``alone`` marks those without siblings."""
    steps = blocks.select("*", F.posexplode("steps").alias("at", "step")).select(
        "step.*", F.when(F.col("at") > 0, F.col("steps")[F.col("at") - 1].node).otherwise(F.col("before")).alias("parent"),
        "conv_id", "n_convs", F.when(F.col("at") == F.size("steps") - 1, F.col("n_ends")).otherwise(0).alias("n_ends"),
        "n_leaves", "saved", "alone",
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_ends", "n_leaves", "saved")]
    parted = steps.where("not alone").groupBy("depth", "node", "n_bytes", "parent").agg(F.min("conv_id").alias("conv_id"), *sums)
    return steps.where("alone").drop("alone").unionByName(parted)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block_turns: int = 4) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each.

    ``turns`` has conv_id, turn, role and text. ``ids`` lists all conversations, those without
    turns included; by default they are the ids in ``turns``. A null role or text is an empty one,
    and rows without id are left out. Turns are ordered by ``turn``, null first, and those with
    the same by a digest of role and text; repeated rows are turns of their own. Other columns
    aren't read, and empty tables have no nodes, not even a root.

    Nodes have the columns node (its name), depth (turns so far, 0 for the root), conv_id (the
    smallest member), parent_conv_id (that of the parent), n_convs (members), n_children,
    n_leaves (childless nodes below it, or itself) and saved_tokens: bytes that need not be
    stored or computed again, being shared by the members below it. Ends have node and conv_id.
    """
    folder = work_dir(turns.sparkSession, "conversations")
    blocks = stored(_blocks(_paths(turns, turns if ids is None else ids), block_turns), f"{folder}/blocks")

    totals = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("n_ends").alias("n_ends")]
    distinct = blocks.groupBy("block", "before", "steps").agg(*totals)
    siblings = distinct.groupBy("before").agg((F.count("*") == 1).alias("alone"))
    distinct = _with_facts(distinct, siblings, "before").withColumn("alone", F.coalesce("alone", F.lit(False)))
    distinct = stored(distinct, f"{folder}/distinct")
    nodes = _nodes(distinct.withColumns({"n_leaves": F.lit(0), "saved": F.lit(0)}))

    # Each node counts for its smallest member alone. A subtree's sum is then that of its members,
    # but for what its own smallest member has above it.
    worth = (F.col("n_convs") - 1) * F.col("n_bytes")
    owned = nodes.groupBy("conv_id").agg(F.sum(worth).alias("saved"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("n_leaves"))
    # Copies of a smaller conversation own no node.
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("saved", "n_leaves")]
    below = blocks.join(owned, "conv_id", "left").groupBy("block").agg(*sums)
    nodes = stored(_nodes(distinct.join(below, "block")), f"{folder}/nodes")

    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = F.col("saved") - F.coalesce(F.sum(worth).over(above), F.lit(0))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = _with_facts(nodes.withColumn("saved_tokens", saved), parents, "parent").join(children, "node", "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens",
    )
    return whole, blocks.where("n_ends = 1").select(F.col("block").alias("node"), "conv_id")
