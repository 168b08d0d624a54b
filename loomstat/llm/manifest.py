"""A Merkle manifest of a table: one root digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per group (a source, say), and the groups' roots are the leaves of a last tree, whose
root stands for the whole table.  Whoever knows that root can check a single row with the digests beside its path.

Proofs are made for blocks of neighbouring rows at once, as a multiproof: a block asks for the smallest set of nodes
that it can't derive from its own rows, gets them in one join, works out all nodes in between, and writes out each
row's own proof from them.  So a node near the root travels once for each block and not once for each row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.storage import stored
from loomstat.operators.positional import row_index

FAN_OUT = 16
BLOCK_ROWS = FAN_OUT ** 2


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row, in hexadecimal: each field as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def missing_nodes(leaves: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest (level, place) whose digests lead from these leaves to the root of a tree of ``size`` leaves."""
    known, level, missing = set(leaves), 0, []
    while size > 1:
        parents = {place // FAN_OUT for place in known}
        missing += [(level, place) for parent in sorted(parents)
                    for place in range(parent * FAN_OUT, min(size, (parent + 1) * FAN_OUT)) if place not in known]
        known, size, level = parents, -(-size // FAN_OUT), level + 1
    return missing


class PartialTree:
    """The part of a tree that some leaves and their missing nodes make up."""

    def __init__(self, leaves: Mapping[int, str], fetched: Iterable[tuple[int, int, str]], size: int):
        self.levels = [dict(leaves)]
        given: dict[int, dict[int, str]] = {}
        for level, place, value in fetched:
            given.setdefault(level, {})[place] = value
        self.beside: list[dict[int, tuple[str, str]]] = []  # for each node, the digests left and right of it in its run
        while size > 1:
            nodes = self.levels[-1]
            own = {place // FAN_OUT for place in nodes}
            nodes.update(given.get(len(self.beside), {}))
            beside, above = {}, {}
            for parent in own:
                run = range(parent * FAN_OUT, min(size, (parent + 1) * FAN_OUT))
                values = [nodes[place] for place in run]
                above[parent] = digest(values)
                for i, place in enumerate(run):
                    beside[place] = "".join(values[:i]), "".join(values[i + 1:])
            self.beside.append(beside)
            self.levels.append(above)
            size = -(-size // FAN_OUT)
        self.root = next(iter(self.levels[-1].values()))

    def path(self, leaf: int) -> list[tuple[str, str]]:
        """What stands left and right of the leaf and of each node above it, from the bottom."""
        steps = []
        for beside in self.beside:
            steps.append(beside[leaf])
            leaf //= FAN_OUT
        return steps


def fold(leaf: str, path: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in path:
        leaf = digest((left, leaf, right))
    return leaf


def tree_nodes(leaves: DataFrame, most: int) -> DataFrame:
    """All nodes (tree, level, place, digest, nodes) over leaves (tree, place, digest, nodes), which are level 0.

    ``nodes`` counts a tree's nodes on that level, and ``most`` is the largest number of leaves of one tree.
    """
    level, levels = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "nodes"), []
    while most > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node["digest"])
        level = stored(level.where("nodes > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"), "nodes", "level").agg(
            F.sha2(F.array_join(run, ""), 256).alias("digest")).select(
            "tree", (F.col("level") + 1).alias("level"), "place", "digest", F.ceil(F.col("nodes") / FAN_OUT).alias("nodes")),
            "manifest-level")
        levels.append(level)
        most = -(-most // FAN_OUT)
    return reduce(DataFrame.unionByName, levels, leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "nodes"))


def prove_rows(df: DataFrame, fields: Sequence[str], received: Mapping[str, str] | None = None,
               group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Build the manifest of a table and check each row, as received, against it.

    A leaf is the digest of the row's ``fields``.  In a group (null ones are a group too) leaves follow the id;
    every 16 neighbours, the last ones perhaps fewer, make a node, until one is left.  The groups' roots, by group,
    are joined likewise.  ``received`` names, for some fields, the columns that hold them as they came back from
    elsewhere; without it rows are checked against themselves.

    Returns (id, leaf, subroot, root, proof, folded_root, verified), one row for each input row.  ``proof`` is the
    text of all digests beside the row's path, from the bottom and from left to right; ``folded_root`` is where the
    received row and that proof lead, and ``verified`` says whether this is the root.

    Rows with equal or null ids stand in the order of their leaves, nulls first.  Other columns are not read, a text
    may have any length, and an empty table gives no rows.
    """
    now = [F.col((received or {}).get(field, field)) for field in fields]
    leaf = row_digest([F.col(field) for field in fields])
    rows = stored(df.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf.alias("leaf"),
                            (row_digest(now) if received else leaf).alias("held")), "manifest-leaves")
    placed = row_index(rows, [F.col("id"), F.col("leaf"), F.col("held")], "place", group=["group"])
    groups = stored(placed.groupBy("group").agg(F.count("*").alias("nodes")), "manifest-groups")
    trees = stored(row_index(groups, [F.col("group")], "tree"), "manifest-trees")
    count, most = trees.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()
    placed = stored(placed.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "place", "nodes", "id", "leaf", "held"), "manifest-places")

    lower = tree_nodes(placed.withColumnRenamed("leaf", "digest"), most)
    tops = lower.where("nodes = 1").select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                           F.lit(count).cast("long").alias("nodes"))
    nodes = lower.unionByName(tree_nodes(stored(tops, "manifest-subroots"), count))

    @F.arrow_udf("array<struct<tree:long,level:int,place:long>>")
    def wanted(tree: pa.Array, block: pa.Array, size: pa.Array) -> pa.Array:
        found = []
        for t, b, n in zip(tree.to_pylist(), block.to_pylist(), size.to_pylist()):
            own = range(b * BLOCK_ROWS, min(n, (b + 1) * BLOCK_ROWS))
            found.append([(t, *node) for node in missing_nodes(own, n)] + [(-1, *node) for node in missing_nodes([t], count)])
        return pa.array([[dict(zip(("tree", "level", "place"), node)) for node in of_block] for of_block in found],
                        pa.list_(pa.struct([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())])))

    blocks = trees.select("tree", "nodes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("nodes") - 1) / BLOCK_ROWS))).alias("block"))
    asked = blocks.select(F.col("tree").alias("for"), "block", F.explode(wanted("tree", "block", "nodes")).alias("node"))
    # Stored, so that the join knows how many these are and doesn't take them for as few as the trees.
    fetched = stored(asked.select("for", "block", "node.*"), "manifest-asked").join(nodes.drop("nodes"), ["tree", "level", "place"])

    def prove(own: pa.Table, nodes: pa.Table) -> pa.Table:
        places, leaves = own["place"].to_pylist(), own["leaf"].to_pylist()
        tree, size = own["tree"][0].as_py(), own["nodes"][0].as_py()
        given = list(zip(*(nodes[name].to_pylist() for name in ("tree", "level", "place", "digest"))))
        part = PartialTree(dict(zip(places, leaves)), [node[1:] for node in given if node[0] == tree], size)
        top = PartialTree({tree: part.root}, [node[1:] for node in given if node[0] == -1], count)
        upper = top.path(tree)
        proofs, roots = [], []
        for place, held in zip(places, own["held"].to_pylist()):
            path = part.path(place) + upper
            proofs.append("".join(left + right for left, right in path))
            roots.append(fold(held, path))
        return pa.table({"id": own["id"], "leaf": own["leaf"], "subroot": [part.root] * len(places),
                         "root": [top.root] * len(places), "proof": proofs, "folded_root": roots,
                         "verified": [root == top.root for root in roots]})

    kind = rows.schema["id"].dataType.simpleString()
    own = placed.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)).groupBy("tree", "block")
    return own.cogroup(fetched.groupBy("for", "block")).applyInArrow(
        prove, f"id {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean") \
        .withColumnRenamed("id", id_col)
