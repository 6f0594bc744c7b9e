"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a tree, in order.  Every ``FANOUT``
consecutive nodes have one parent, whose row holds their digests in as many
columns, put there by conditional aggregates.  The columns joined in order hash
to the parent; without a node's own column they are its siblings.  The groups'
roots are the leaves of one more tree.

Places within a group come from a sort by ranges and the sizes of the sorted
parts, so a group of any size is spread over many tasks.  Only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.tables import saved

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]

# Bits of a row number below those for the partition.
ROW_BITS = 33


def row_digest(*values: Column) -> Column:
    """SHA-256 over columns, each written as its length in bytes, a colon and its text; null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def placed(nodes: DataFrame, group: str, *order: str) -> DataFrame:
    """``nodes`` with ``tree`` (a number for the group, ascending with it), ``size`` of the group and ``place`` in it."""
    ranged = saved(nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("row", F.monotonically_increasing_id()), "merkle_order")
    part = F.shiftright("row", ROW_BITS)
    whole = Window.partitionBy("in_group")
    runs = (ranged.groupBy(F.col(group).alias("in_group"), part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
            .select("in_group", "part", "first", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                    (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before")))
    return (ranged.join(runs, F.col(group).eqNullSafe(F.col("in_group")) & (part == F.col("part")))
            .withColumn("place", F.col("row") - F.col("first") + F.col("before"))
            .drop("row", "in_group", "part", "first", "before"))


def parents(nodes: DataFrame) -> DataFrame:
    """The parents of all nodes that have others in their tree, with the children's digests in slot columns."""
    slot = F.col("place") % FANOUT
    runs = (nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.ceil(F.first("size") / FANOUT).alias("size"),
                 *[F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(SLOTS)]))
    return runs.withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256))


def siblings(place: Column) -> Column:
    """The digests before and after a node's own slot in its parent's columns."""
    slot = place % FANOUT
    return F.struct(F.concat_ws("", *[F.when(slot > i, F.col(f"parent.{name}")) for i, name in enumerate(SLOTS)]).alias("left"),
                    F.concat_ws("", *[F.when(slot < i, F.col(f"parent.{name}")) for i, name in enumerate(SLOTS)]).alias("right"))


class Forest:
    """The levels above ``nodes``, which have ``tree``, ``place``, ``size`` and ``digest``."""

    def __init__(self, nodes: DataFrame):
        self.levels = [nodes]
        most = nodes.agg(F.max("size")).first()[0] or 0
        while most > 1:
            self.levels.append(saved(parents(self.levels[-1]), "merkle_level"))
            most = -(-most // FANOUT)

    def roots(self) -> DataFrame:
        """``tree`` and ``digest`` of every root."""
        tops = [level.where("size = 1").select("tree", "digest") for level in self.levels]
        found = tops[0]
        for top in tops[1:]:
            found = found.unionByName(top)
        return found

    def paths(self, above: DataFrame) -> DataFrame:
        """The leaves with ``path``, their siblings from level to level, followed by the path of their tree in ``above``.

        The ``subroot`` and ``root`` of ``above`` come along.
        """
        upper = None
        for level in reversed(self.levels):
            found = level.where("size = 1").join(above, "tree")
            if upper is not None:
                own, parent = level.where("size > 1").alias("own"), upper.alias("parent")
                inner = own.join(parent, (F.col("own.tree") == F.col("parent.tree"))
                                 & (F.floor(F.col("own.place") / FANOUT) == F.col("parent.place")))
                path = F.concat(F.array(siblings(F.col("own.place"))), F.col("parent.path"))
                found = found.unionByName(inner.select("own.*", path.alias("path"), "parent.subroot", "parent.root"))
            upper = found
        return upper


def manifest(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``rows``, each of which brings its ``leaf`` digest.

    Leaves of a group ascend by ``key``, then by digest, null first; groups
    ascend in the same way.  A group of one row has its leaf as root.  Repeated
    rows are leaves of their own.  An empty table gives an empty manifest.  All
    columns of ``rows`` are shuffled, so leave long ones out; those named like a new column are replaced.
    """
    leaves = placed(rows.select(F.struct("*").alias("given"), F.col(group).alias("group"), F.col(key).alias("key"),
                                F.col("leaf").alias("digest")), "group", "key", "digest")
    trees = Forest(leaves)
    subroots = saved(trees.roots(), "merkle_roots")
    top = Forest(placed(subroots.select(F.lit(0).alias("group"), F.col("tree").alias("member"), "digest"), "group", "member"))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    whole = top.roots().select("tree", no_path.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = saved(top.paths(whole).select(F.col("member").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "merkle_roots")
    kept = [F.col("given")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "path")]
    return trees.paths(above).select(*kept, "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings hash to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
