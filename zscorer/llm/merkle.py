"""A manifest of a dataset: one hash that commits to every row, and a proof for each row.

Rows are leaves. Within each group (a document's source), ordered by key, every
16 consecutive nodes are hashed into one until a single node is left; the
groups' nodes then form a last tree in the same way. Whoever knows the root can
check one row by the hashes beside its path, without the other rows.

A block of aligned nodes keeps each of its levels as one string of hex digits.
Parents are hashes of fixed-width pieces of that string, and a node's siblings
are the two pieces beside it. The blocks' own nodes are the rows of the next,
256 times smaller turn, so no task ever holds more than a block of a tree.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zscorer.llm.tables import written
from zscorer.operators.joins import broadcast_if_small

#: Nodes hashed into one.
RUN = 16
#: Nodes of a block: two levels of runs.
BLOCK = RUN * RUN
_HEX = 64
_SIBLINGS = "array<struct<before: string, after: string>>"


def record_hash(*values: Column) -> Column:
    """The SHA-256 of a row, in lowercase hex: each value's length in bytes, a colon and the value; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The next level's string: a hash of each run of a level."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * _HEX))
    return F.array_join(F.transform(starts, lambda s: F.sha2(F.substring(level, s, F.lit(RUN * _HEX)), 256)), "")


def _beside(level: str, at: Column) -> Column:
    """The siblings of node ``at`` of a level: what its run has before and after it."""
    run = F.substring(level, F.floor(at / RUN).cast("int") * (RUN * _HEX) + 1, F.lit(RUN * _HEX))
    own = (at % RUN).cast("int") * _HEX
    return F.struct(F.substring(run, F.lit(1), own).alias("before"), F.substring(run, own + _HEX + 1, F.lit(RUN * _HEX)).alias("after"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, each row's place in its tree by ``order`` (null first), and ``size``, the number of the tree's rows.

    Rows are sorted into ranges, so a very large tree is spread over many
    tasks; a row's place is its number in its range plus the rows of the ranges before.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(ranges.withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("row", 33).alias("part")
    runs = placed.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    joined = placed.withColumn("part", part).join(broadcast_if_small(runs, 200), ["tree", "part"])
    return joined.withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _proofs(nodes: DataFrame, keep: list[str], finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, at, node, *keep, roots, siblings) for nodes (tree, at, size, node, *keep).

    ``finish`` gets each tree's last node, as (tree, node), and returns with it what lies
    above: (tree, roots, siblings).
    """
    members = F.sort_array(F.collect_list(F.struct("at", "node", *keep)))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("leaves", F.array_join("members.node", ""))
    blocks = blocks.withColumn("parents", F.when(F.col("size") > 1, _parents(F.col("leaves"))))
    top = F.when(F.col("size") == 1, F.col("leaves")).when(F.col("size") <= RUN, F.col("parents"))
    blocks = written(blocks.withColumn("top", top.otherwise(F.sha2("parents", 256))), "tree-blocks")

    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
    if tops.where("size > 1").isEmpty():
        above = finish(tops.select("tree", "node")).withColumn("block", F.lit(0).cast("long"))
    else:
        above = _proofs(tops, [], finish).withColumnRenamed("at", "block")
    at = (F.col("member.at") % BLOCK).cast("int")
    own = F.when(F.col("size") > 1, F.array(_beside("leaves", at))).otherwise(F.array())
    parent = F.when(F.col("size") > RUN, F.array(_beside("parents", F.floor(at / RUN)))).otherwise(F.array())
    joined = blocks.join(above.select("tree", "block", "roots", "siblings"), ["tree", "block"])
    return joined.withColumn("member", F.explode("members")).select(
        "tree", *[f"member.{c}" for c in ("at", "node", *keep)], "roots", F.concat(own, parent, "siblings").alias("siblings")
    )


def row_proofs(rows: DataFrame, leaf: Column, group: str, key: str, **keep: Column) -> DataFrame:
    """For each row of a dataset its place in the dataset's hash tree, and the proof of it.

    Returns ``key``, leaf, subroot (the last node of the row's group), root
    (the same for every row), siblings and the columns given as ``keep``.
    ``siblings`` lists, from the leaf up, the hashes that lie before and after
    the row's node in each run, joined to one string each.

    ``leaf`` is the hash of a row (see ``record_hash``), ``group`` and ``key``
    are columns. Leaves are ordered by key, null first; rows that repeat a key
    are each a leaf, ordered by hash. Groups are ordered bytewise, null first.
    An empty table has no root and gives no rows.
    """
    leaves = written(rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"), leaf.alias("node"), *[v.alias(k) for k, v in keep.items()]), "leaves")

    def last_tree(subroots: DataFrame) -> DataFrame:
        """Joins the groups' trees under one root."""
        groups = _numbered(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "node"), ["group"])
        above = _proofs(groups, ["group"], lambda top: top.select("tree", F.array("node").alias("roots"), F.array().cast(_SIBLINGS).alias("siblings")))
        return above.select(F.col("group").alias("tree"), F.concat(F.array("node"), "roots").alias("roots"), "siblings")

    proofs = _proofs(_numbered(leaves, ["key", "node"]), ["key", *keep], last_tree)
    return proofs.select(
        F.col("key").alias(key), F.col("node").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "siblings", *keep
    )


def root_from(leaf: Column, siblings: Column) -> Column:
    """The root that a row's hash leads to beside these siblings; it is the dataset's root only if the row is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
