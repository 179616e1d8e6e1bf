"""Merkle manifest of a dataset: a hash tree per group, and one over the groups.

A leaf is the hash of a row. Runs of three neighbouring nodes are hashed into the
next level until one node remains. Leaves are cut into superblocks of whole
subtrees. First every superblock is reduced to its top, and the tops form a tree of
the same kind, however many there are. Then the nodes that a superblock needs from
outside are sent back to it: leaves and outer nodes are cogrouped by superblock,
where proofs are completed and copies of the rows checked against them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.workers import ship_package

RUN = 3
DEPTH = 7
"""Levels of a superblock, which holds RUN ** DEPTH nodes at most; it does not change the result."""

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: list[Column]) -> Column:
    """Hash of a row: its values in a row, each behind its length in bytes, NULL as a dash."""
    written = [F.when(v.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string"))) for v in values]
    return F.sha2(F.concat(*written), 256)


def levels_above(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """The nodes of a superblock, level by level up to its top, in a tree of ``size`` nodes."""
    levels = [nodes]
    # a tree of several superblocks goes on above this one, so even a single node is hashed up to the full depth
    while len(levels) <= depth if size > RUN ** depth else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i:i + RUN])) for i in range(0, len(last), RUN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """(siblings to the left, siblings to the right) of a node on every level below the top."""
    left, right = [], []
    for level in levels[:-1]:
        first = place - place % RUN
        left.append("".join(level[first:place]))
        right.append("".join(level[place + 1:first + RUN]))
        place //= RUN
    return left, right


def fold(node: str, left: list[str], right: list[str]) -> str:
    """The root that follows from a node and its siblings."""
    for before, after in zip(left, right):
        node = _hash(before + node + after)
    return node


def _numbered(nodes: DataFrame, work: Workspace, order: list[str], depth: int) -> DataFrame:
    """Add each node's ``place`` in its tree (from 0, by ``order``), its ``block`` and the tree's ``size``."""
    rows = work.save("sorted", nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")  # a tree's partitions, not its nodes
    shifts = parts.select("tree", "part", F.sum("rows").over(tree).alias("size"), (
        F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return (rows.withColumn("part", part).join(shifts, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift", *order)
            .withColumn("block", F.floor(F.col("place") / RUN ** depth)))


def _climb(nodes: DataFrame, work: Workspace, depth: int) -> list[DataFrame]:
    """``nodes`` (tree, place, block, size, node) and the tops above them, up to one node per tree."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        return pd.DataFrame({"tree": rows.tree[:1], "place": rows.block[:1], "size": -(-rows["size"][:1] // RUN ** depth),
                             "node": levels_above(rows.node.tolist(), int(rows["size"].iloc[0]), depth)[-1]})

    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        tops = (levels[-1].select("tree", "place", "block", "size", "node").groupBy("tree", "block")
                .applyInPandas(top, "tree string, place long, size long, node string"))
        levels.append(work.save("tops", tops.withColumn("block", F.floor(F.col("place") / RUN ** depth))))
    return levels


def _descend(levels: list[DataFrame], outer: DataFrame, depth: int) -> DataFrame:
    """Siblings of the nodes of ``levels[0]`` up to the root, given those of each tree's last node in ``outer``."""

    def joined(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = levels_above(rows.node.tolist(), int(rows["size"].iloc[0]), depth)
        found = [siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows.tree, "block": rows.place, "subroot": above.subroot.iloc[0],
                             "left": [[*a, *above.left.iloc[0]] for a, _ in found],
                             "right": [[*b, *above.right.iloc[0]] for _, b in found]})

    for nodes in reversed(levels):
        outer = (nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(joined, _OUTER))
    return outer


_OUTER = "tree string, block long, subroot string, left array<string>, right array<string>"


def manifest(docs: DataFrame, received: str | None = None, depth: int = DEPTH) -> DataFrame:
    """Leaf, subroot, root and digest of the proof for every row of ``docs`` (the columns of ``FIELDS``).

    Rows with the same source form a tree in ascending order of doc_id, ties by leaf;
    the sources' roots, in bytewise order of source, form the tree of the dataset. NULL
    comes first in both orders. ``received`` may name a column with the text as another
    copy of the dataset has it: folded_root is what that text and the row's siblings
    lead to, and verified whether it is the root. Without it the row's own text is
    checked. Repeated rows are leaves of their own; other columns are left out; an empty
    table has no manifest. Texts are hashed where they are read and never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "manifest")
    values = {name: F.col(name) for name in FIELDS}
    copy = values | {"text": F.col(received or "text")}
    # a group's name behind a letter, so that NULL has a key of its own, before all others
    leaves = work.save("leaves", docs.select(
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        leaf(list(values.values())).alias("node"), leaf(list(copy.values())).alias("copy"),
        F.monotonically_increasing_id().alias("tie")))
    # pandas has no NULL among whole numbers, so ids pass through it as text
    rows = leaves.select("tree", "node", "copy", "tie", F.col("doc_id").cast("string"),
                         F.col("doc_id").alias("order_id"), F.col("node").alias("order_node"))
    numbered = work.save("numbered", _numbered(rows, work, ["order_id", "order_node", "tie"], depth))
    levels = _climb(numbered, work, depth)
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    groups = work.save("groups", _numbered(groups.withColumn("order_name", F.col("name")), work, ["order_name"], depth))
    group_levels = _climb(groups, work, depth)
    top = group_levels[-1].first()
    root = top.node if top else ""
    none = F.array().cast("array<string>")
    above = _descend(group_levels[:-1], group_levels[-1].select(
        "tree", F.col("place").alias("block"), F.lit("").alias("subroot"), none.alias("left"), none.alias("right")), depth)
    tops = (groups.join(above.select(F.col("block").alias("place"), "left", "right"), "place")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("node").alias("subroot"), "left", "right"))
    outer = _descend(levels[1:-1], tops, depth)

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = levels_above(rows.node.tolist(), int(rows["size"].iloc[0]), depth)
        outer_left, outer_right = list(above.left.iloc[0]), list(above.right.iloc[0])
        proofs, folded = [], []
        for place, copy in enumerate(rows["copy"]):
            left, right = siblings(levels, place)
            left, right = left + outer_left, right + outer_right
            proofs.append(_hash("".join(a + b for a, b in zip(left, right))))
            folded.append(fold(copy, left, right))
        return pd.DataFrame({"doc_id": rows.doc_id, "leaf": rows.node, "subroot": above.subroot.iloc[0], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return (numbered.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(finish, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
                                   "folded_root string, verified boolean")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
