"""The prefix tree of conversations: which beginnings do many share, and what does sharing them save?

A node stands for a distinct sequence of first turns. Its key comes from hashes
of these turns, so the tree is built without following links. Totals over
subtrees are summed by bands of depth: each node adds to its ancestors within
its band only, then the complete totals of the bands' top nodes add to the band
above. In tall trees the bands form bands themselves, so the number of steps
grows with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.sources.workspace import shared_dir

#: A word is what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTree:
    """The nodes of a tree, and the node at which each conversation ends (conv_id, node)."""

    nodes: DataFrame
    endings: DataFrame


def _running(turns: DataFrame, values: dict[str, Column], total: Callable, add: Callable[[Column, Column], Column]) -> DataFrame:
    """Add running totals over the turns of each conversation, however many tasks its turns lie in.

    Only a conversation that the border of a partition cuts brings totals along
    into the next one, so the table sent to all tasks has a row per partition at most.
    """
    turns = turns.withColumns(values)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "part").orderBy("place")
    parts = turns.groupBy("conv_id", "part").agg(*[total(name).alias(name) for name in values])
    before = parts.select("conv_id", "part", F.row_number().over(Window.partitionBy("conv_id").orderBy("part")).alias("nth"), *[total(name).over(earlier).alias(f"{name}_before") for name in values])
    turns = turns.join(F.broadcast(before.where("nth > 1").drop("nth")), ["conv_id", "part"], "left")
    reached = {name: add(total(name).over(within), F.coalesce(f"{name}_before", F.lit(0))) for name in values}
    return turns.withColumns(reached).drop(*[f"{name}_before" for name in values])


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and depth: the key of its first turns, and the words of the last of these."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "one"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    turns = turns.withColumn("part", F.shiftright("place", 33))
    turns = _running(turns, {"depth": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b)
    turns = _running(turns, {"one": F.xxhash64("one", "depth"), "two": F.xxhash64("two", "depth")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    starts = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id").dropna())
    root = starts.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("node"), F.lit(0).cast("long").alias("words"))
    return root.unionByName(turns.select("conv_id", "depth", F.concat_ws(" ", "one", "two").alias("node"), "words")).checkpoint()


def _subtree_totals(values: DataFrame, prefixes: DataFrame, names: list[str], deepest: int, band: int, step: int = 1) -> DataFrame:
    """Sum columns over the subtrees of nodes whose depths are multiples of step.

    A node is looked up by its smallest conversation, which also passes through
    all of its ancestors.
    """

    def lift(rows: DataFrame, first: str, last: str) -> DataFrame:
        above = rows.withColumn("depth", F.expr(f"explode(sequence({first}, {last}, {step}L))")).drop("node").join(prefixes.select("conv_id", "depth", "node"), ["conv_id", "depth"])
        return total(above)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in names])

    height = step * band
    within = lift(values, f"depth - depth % {height}", "depth")
    if deepest < height:
        return within
    within = within.checkpoint()
    tops = _subtree_totals(within.where(F.col("depth") % height == 0), prefixes, names, deepest, band, height)
    return total(within.unionByName(lift(tops.where("depth > 0"), f"depth - {height}", f"depth - {step}")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int = 16) -> PrefixTree:
    """Build the tree of all conversation beginnings from turns (conv_id, turn, role, text).

    Turns are ordered by turn, null first; ties by role, then by a hash of role
    and text. A null role or text counts as empty, repeated rows are turns of
    their own, turns without a conv_id are left out and other columns ignored.
    conversations lists more conv_ids, for conversations without turns.

    A node is named by conv_id, the smallest conversation that passes through
    it, and its depth: it stands for the first depth turns of that conversation.
    Nodes hold parent_conv_id, n_convs (conversations passing through), n_children,
    n_leaves (childless nodes of the subtree) and saved_tokens (words that need
    no second processing if each beginning is processed once, over the subtree).
    No conversations give no nodes.
    """
    shared_dir(turns.sparkSession)
    prefixes = _prefixes(turns, conversations)
    nodes = prefixes.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")).checkpoint()
    upward = nodes.where("depth > 0").select(F.col("node").alias("child"), "conv_id", (F.col("depth") - 1).alias("depth"))
    links = upward.join(prefixes, ["conv_id", "depth"]).select("child", "node").checkpoint()
    nodes = nodes.join(links.groupBy("node").agg(F.count("*").alias("n_children")), "node", "left").fillna(0, ["n_children"])
    own = nodes.select("node", "depth", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(own, prefixes, ["n_leaves", "saved_tokens"], deepest, band).drop("depth", "conv_id")
    parents = links.join(nodes.select("node", F.col("conv_id").alias("parent_conv_id")), "node").select(F.col("child").alias("node"), "parent_conv_id")
    found = nodes.join(totals, "node").join(parents, "node", "left")
    endings = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTree(found.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), endings)
