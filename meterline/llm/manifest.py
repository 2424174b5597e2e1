"""Merkle manifests: one root digest for a dataset, and a proof for every row.

Rows are leaves, a tree for each group. Runs of ``FANOUT`` neighbours become a node
until one is left, the group's subroot; the subroots make the root the same way. A
proof lists the digests beside a row's way to the root. Nodes start with the
siblings under their parent and a pointer to it. Joining the nodes with themselves
then appends the segment of the node pointed at and takes over its pointer, which
doubles the distance, until every pointer has passed the root. All rows under a
node share its segment; each row joins once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import in_order, stored

FANOUT = 8


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows give the same text; NULL is ``-``."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*(part(v.cast("string")) for v in values)), 256)


def _grow(nodes: DataFrame) -> DataFrame:
    """All inner nodes above ``nodes`` (``tree``, ``at``, ``width`` nodes at the lowest level, ``digest``).

    A node has ``below`` (its run of digests) and ``size``, the number of lowest nodes a full one covers.
    """
    size, levels = 1, []
    while True:
        above = nodes.filter(F.col("width") > size).groupBy("tree", "width", F.floor(F.col("at") / FANOUT).alias("at")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"]).alias("below"))
        size *= FANOUT
        nodes = stored(above.select("tree", "width", "at", F.lit(size).cast("long").alias("size"), "below", F.sha2(F.array_join("below", ""), 256).alias("digest")), "manifest-level")
        levels.append(nodes)
        if nodes.filter(F.col("width") > size).isEmpty():
            return reduce(DataFrame.union, levels)


def _name(tree: Column, size: Column, at: Column) -> Column:
    return F.concat_ws("/", tree, size.cast("string"), at.cast("string"))


def _upwards(trees: int) -> tuple[Column, Column]:
    """The parent's name and the place under it of a node of a group's tree, NULL for the root.

    ``top`` is the place of the group's subroot among all ``trees`` subroots.
    """
    inside, among = F.col("width") > F.col("size"), F.lit(trees) > 1
    up = lambda at: F.floor(at / FANOUT)
    parent = F.when(inside, _name(F.col("tree"), F.col("size") * FANOUT, up(F.col("at")))).when(among, _name(F.lit(""), F.lit(FANOUT), up(F.col("top"))))
    return parent.alias("parent"), F.when(inside, F.col("at") % FANOUT).when(among, F.col("top") % FANOUT).cast("int").alias("place")


def _beside(below: Column, place: Column) -> Column:
    """The digests to the left and right of ``place`` in a run."""
    return F.struct(F.array_join(F.slice(below, F.lit(1), place), "").alias("left"), F.array_join(F.slice(below, place + 2, F.lit(FANOUT)), "").alias("right"))


def prove(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a ``leaf`` digest.

    Leaves of one ``group`` stand in ascending order of ``key``, then of their digest; groups are
    in the order of their bytes. NULLs are a group and come first in both. ``proof`` has the joined
    digests to the ``left`` and ``right`` at each step up, where there are others. Other columns stay,
    but for names beginning with an underscore.
    """
    kept = leaves.columns
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    rows = in_order(leaves.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest")), "tree", "key", "digest", name="leaves")
    trees = stored(rows.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("width"), F.min("digest").alias("only")), "trees")
    rows = rows.join(trees.drop("only"), "tree").withColumn("at", F.col("position") - F.col("first"))

    inner = _grow(rows.select("tree", "at", "width", "digest"))
    tops = inner.filter("width <= size").select("tree", F.col("digest").alias("subroot")).union(trees.filter("width = 1").select("tree", "only"))
    tops = stored(in_order(tops, "tree", name="subroots").withColumnRenamed("position", "top"), "subroot-places")
    count = tops.count()
    over = _grow(tops.select(F.lit("").alias("tree"), F.col("top").alias("at"), F.lit(count).cast("long").alias("width"), F.col("subroot").alias("digest")))
    root = (over.filter("width <= size").select("digest") if count > 1 else tops.select("subroot")).first()

    name = _name(F.col("tree"), F.col("size"), F.col("at")).alias("node")
    nodes = stored(inner.join(tops, "tree").select(name, "below", *_upwards(count)).union(over.withColumn("top", F.lit(0)).select(name, "below", *_upwards(1))), "nodes")
    up = nodes.select(F.col("node").alias("parent"), F.col("below").alias("run"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    ways = nodes.join(up, "parent", "left").select("node", "below", F.col("parent").alias("to"), F.when(F.col("parent").isNotNull(), F.array(_beside(F.col("run"), F.col("place")))).otherwise(none).alias("way"))
    ways = stored(ways, "ways")
    while not ways.filter("to is not null").isEmpty():
        ahead = ways.select(F.col("node").alias("to"), F.col("to").alias("next"), F.col("way").alias("more"))
        ways = stored(ways.join(ahead, "to", "left").select("node", "below", F.col("next").alias("to"), F.concat("way", F.coalesce("more", none)).alias("way")), "ways")

    rows = rows.withColumn("size", F.lit(1)).join(tops, "tree").select("row", "subroot", *_upwards(count))
    proof = F.when(F.col("parent").isNull(), none).otherwise(F.concat(F.array(_beside(F.col("below"), F.col("place"))), "way"))
    rows = rows.join(ways.select(F.col("node").alias("parent"), "below", "way"), "parent", "left")
    return rows.select("row.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), proof.alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
