"""Merkle trees over the rows of a dataset.

Each group of rows is a tree: its rows' digests are the leaves, and every run
of 16 neighbouring nodes is hashed into one node of the level above, until one
is left.  Only every second level is stored.  To prove that a row belongs to the
dataset, the nodes between two stored levels are hashed again from the stored
ones below them, subtree by subtree, give their siblings and are dropped.

A subtree has at most 256 leaves, however large its tree is, so a group that
holds most rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import small_side, stored

RUN = 16  # nodes hashed into one
STEP = 2  # levels from one stored level to the next
SUBTREE = RUN**STEP


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: ``-`` per null, else the value behind its byte count and a colon."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(path: Column | str) -> Column:
    """Digest of all siblings on a path, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _joined(nodes: Column, start: Column, count: Column) -> Column:
    return F.array_join(F.slice(nodes, start + 1, count), "")


def _parents(nodes: Column) -> Column:
    last = F.ceil(F.size(nodes) / RUN).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_joined(nodes, i * RUN, F.lit(RUN)), 256))


def _placed(items: DataFrame, tree: str, order: str, node: str) -> DataFrame:
    """``tree``, ``place`` (from 0 in its tree), ``size`` (of the tree), ``node``
    and the row itself as ``item``.  Ranges of rows are numbered on their own
    and then moved by the number of rows before them."""
    keys = ["tree", "rank", "node"]
    rows = items.select(F.col(tree).alias("tree"), F.col(order).alias("rank"), F.col(node).alias("node"), F.struct("*").alias("item"))
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = stored(dealt.drop("rank").withColumn("range", F.shiftright("at", 33)))
    by_tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(by_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = stored(
        dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(F.col("tree").alias("of"), F.col("range").alias("in"), (before - F.col("first")).alias("move"), F.sum("n").over(by_tree).alias("size"))
    )
    return dealt.join(small_side(ranges), F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))).select(
        "tree", (F.col("at") + F.col("move")).alias("place"), "size", "node", "item"
    )


def _subtrees(level: DataFrame) -> DataFrame:
    """One row per subtree: ``members`` in order and the levels ``inner0`` (their
    nodes), ``inner1`` and so on up to the next stored level."""
    members = F.array_sort(F.collect_list(F.struct("place", *(c for c in level.columns if c not in ("tree", "place", "size")))))
    grouped = level.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("subtree")).agg(
        F.first("size").alias("size"), members.alias("members")
    ).withColumn("inner0", F.col("members.node"))
    for i in range(STEP):  # the level of a tree's single node is its last
        grows = F.col("size") > RUN**i
        grouped = grouped.withColumn(f"inner{i + 1}", F.when(grows, _parents(F.col(f"inner{i}"))).otherwise(F.col(f"inner{i}")))
    return grouped


def with_paths(items: DataFrame, tree: str, order: str, node: str) -> DataFrame:
    """``items`` with ``top``, the root of their tree, and ``path``, the joined
    siblings ``before`` and ``after`` them on each level from the leaf up.

    Leaves stand in ``order`` (null first), ties by ``node``; repeated rows are
    leaves of their own and null names a tree like any other value.  A tree of one
    leaf is its own root and has an empty path.  Columns named ``top`` or ``path``
    are replaced."""
    items = items.drop("top", "path")
    leaves = stored(_placed(items, tree, order, node))
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        climbed = _subtrees(levels[-1].drop("item"))
        size = F.ceil(F.col("size") / SUBTREE).cast("bigint").alias("size")
        levels.append(stored(climbed.select("tree", F.col("subtree").alias("place"), size, F.col(f"inner{STEP}")[0].alias("node"))))
        most = -(-most // SUBTREE)

    none = F.expr("array_remove(array(named_struct('before', '', 'after', '')), named_struct('before', '', 'after', ''))")
    above = levels.pop().withColumn("path", none).withColumn("top", F.col("node"))
    while levels:
        own = _subtrees(levels.pop())
        upper = stored(above.select(F.col("tree").alias("of"), F.col("place").alias("in"), F.col("path").alias("upper"), "top"))

        def proved(member: Column, index: Column) -> Column:
            siblings = []
            for i in range(STEP):
                at = F.floor(index / RUN**i).cast("int")
                left = at % RUN
                inner = F.col(f"inner{i}")
                found = F.struct(_joined(inner, at - left, left).alias("before"), _joined(inner, at + 1, RUN - 1 - left).alias("after"))
                siblings.append(F.when(F.col("size") > RUN**i, found))
            path = F.concat(F.array_compact(F.array(*siblings)), F.col("upper"))
            return F.struct(member.alias("member"), path.alias("path"))

        joined = own.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("subtree") == F.col("in")))
        above = joined.select("tree", "top", F.inline(F.transform("members", proved))).select("tree", "top", "member.*", "path")
    return above.select("item.*", "top", "path")


def dataset_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all groups) and
    the ``path`` from the leaf to the root.  Groups stand in order of their
    names, null first.  An empty table has no root and gives no row."""
    own = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    proved = with_paths(rows.select(*own), group, order, leaf).withColumnRenamed("top", "subroot")
    groups = stored(proved.select(F.col(group).alias("group"), F.col("subroot").alias("node")).distinct().withColumn("all", F.lit(0)))
    roots = stored(with_paths(groups, "all", "group", "node").select("group", "top", F.col("path").alias("upper")))
    return proved.join(small_side(roots), F.col(group).eqNullSafe(F.col("group"))).select(
        *own, "subroot", F.col("top").alias("root"), F.concat("path", "upper").alias("path")
    )
