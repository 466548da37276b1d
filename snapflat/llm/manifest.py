"""Merkle manifest of a dataset: one hash for all documents, and proof of each against it.

Documents of a language are the leaves of a tree in which every run of eight
nodes has one parent; the roots of the languages are joined by another such
tree.  The tree is persistent: a document found with another content makes a
new version of it that copies only the nodes between the document and the root
and shares all others.  Blocks of ``8 ** LEVELS`` neighbouring nodes are climbed
in one task each; their tops are the nodes of the next tier, where they are
dealt to tasks again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflat.llm.links import saved
from snapflat.llm.ranking import numbered

RUN = 8
#: Levels that a task climbs at a time.
LEVELS = 3
BLOCK = RUN**LEVELS

_NODE = "tree string, position long, size long, hash string"
_RUNS = "array<struct<before: string, after: string>>"
_PATH = f"tree string, position long, subroot string, root string, above {_RUNS}"
_ARROW_PATH = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("subroot", pa.string()), ("root", pa.string()),
                         ("above", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])


def parent(children: str) -> str:
    """The hash of a node from the joined hashes of its children."""
    return sha256(children.encode()).hexdigest()


def leaf_hash(text: Column) -> Column:
    """The hash of a document's columns with this ``text``; every value goes in with its length in bytes."""
    values = [F.col("doc_id").cast("string"), F.col("source"), F.col("lang"), F.col("n_chars").cast("string"), text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def climb(hashes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block by level, from its lowest to its top, in a tree with ``size`` nodes on the lowest."""
    levels = [hashes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([parent("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands before and after a node, and then each node above it, in their runs, up to the block's top."""
    found = []
    for level in levels[:-1]:
        start = place - place % RUN
        found.append(("".join(level[start:place]), "".join(level[place + 1:start + RUN])))
        place //= RUN
    return found


def copy_path(changed: str, above: list[tuple[str, str]]) -> list[str]:
    """The nodes of a new version in which a leaf has the hash ``changed``, up to the new root."""
    nodes = [changed]
    for before, after in above:
        nodes.append(parent(before + nodes[-1] + after))
    return nodes


def _sorted(block: pa.Table) -> pa.Table:
    return block.sort_by("position").combine_chunks()


def _top(block: pa.Table) -> pa.Table:
    """The top node of one block, a node of the next tier."""
    block = _sorted(block)
    size = block["size"][0].as_py()
    top = climb(block["hash"].to_pylist(), size)[-1][0]
    return pa.table({"tree": block["tree"][:1], "position": pa.array([block["position"][0].as_py() // BLOCK]),
                     "size": pa.array([-(-size // BLOCK)]), "hash": pa.array([top])})


def _path(block: pa.Table, upper: pa.Table) -> pa.Table:
    """What stands beside the way up of every node of a block, from that of its top."""
    block = _sorted(block)
    levels, top = climb(block["hash"].to_pylist(), block["size"][0].as_py()), upper.to_pylist()[0]
    rows = [{"tree": top["tree"], "position": position, "subroot": top["subroot"], "root": top["root"],
             "above": [{"before": b, "after": a} for b, a in siblings(levels, i)] + top["above"]}
            for i, position in enumerate(block["position"].to_pylist())]
    return pa.Table.from_pylist(rows, schema=_ARROW_PATH)


_PROVEN = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
           "verified boolean, new_nodes array<string>")
_ARROW_PROVEN = pa.schema([("doc_id", pa.int64()), *[(c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
                           ("verified", pa.bool_()), ("new_nodes", pa.list_(pa.string()))])


def _proven(block: pa.Table, upper: pa.Table) -> pa.Table:
    """Proof and version of every document of a block."""
    block = _sorted(block)
    hashes, top = block["hash"].to_pylist(), upper.to_pylist()[0]
    levels, higher = climb(hashes, block["size"][0].as_py()), [(r["before"], r["after"]) for r in top["above"]]
    rows = []
    for i, (doc_id, leaf, found) in enumerate(zip(block["doc_id"].to_pylist(), hashes, block["found"].to_pylist(), strict=True)):
        above = siblings(levels, i) + higher
        version = copy_path(found, above)
        rows.append({"doc_id": doc_id, "leaf": leaf, "subroot": top["subroot"], "root": top["root"],
                     "proof_sha256": parent("".join(b + a for b, a in above)), "folded_root": version[-1],
                     "verified": version[-1] == top["root"], "new_nodes": version if found != leaf else []})
    return pa.Table.from_pylist(rows, schema=_ARROW_PROVEN)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, tier by tier, until every tree has one node left."""
    tiers = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tiers.append(saved(_blocks(tiers[-1].select("tree", "position", "size", "hash")).applyInArrow(_top, _NODE)))
        largest = -(-largest // BLOCK)
    return tiers


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def _descend(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the lowest of ``tiers``, from the ``paths`` of the nodes above the highest."""
    for nodes in reversed(tiers):
        paths = _blocks(nodes).cogroup(paths.groupBy("tree", "position")).applyInArrow(_path, _PATH)
    return paths


def prove_documents(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """The manifest of ``docs``, and whether the text found for each document still belongs to it.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns are ignored and any
    may be null.  ``found_text`` is the text to check, for example that of a copy (default: ``text`` itself).
    Returns per row ``doc_id``; its ``leaf`` hash; the ``subroot`` of its language and the ``root`` of all;
    ``proof_sha256``, the hash of everything that stands beside its way to the root; ``folded_root``, the root
    that follows from the found text; ``verified``, whether both roots are equal; and ``new_nodes``, the nodes
    that a version with the found text adds to the tree, from leaf to root (empty where nothing changed).
    Rows of equal ``doc_id`` are leaves of their own, in the order of their hashes.
    """
    leaf = leaf_hash(F.col("text"))
    found = F.col("text") if found_text is None else found_text
    leaves = docs.select(
        # Sorts like the language itself, with null first.
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf.alias("hash"), F.when(~found.eqNullSafe(F.col("text")), leaf_hash(found)).alias("changed"))
    leaves = saved(leaves.withColumn("found", F.coalesce("changed", "hash")).drop("changed"))
    leaves = numbered(leaves, ["tree"], ["doc_id", "hash"])
    # Joined by another name of the tree, or the blocks of a large tree would stay in the task that the join put them in.
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size")).select(F.md5("tree").alias("turned"), "size")
    leaves = leaves.withColumn("turned", F.md5("tree")).join(sizes, "turned").drop("turned")

    tiers = _tiers(leaves)
    languages = tiers[-1].select("tree", F.col("hash").alias("subroot"))
    joint = numbered(languages, [], ["tree"]).select(
        F.lit("").alias("tree"), "position", F.lit(languages.count()).cast("long").alias("size"), F.col("subroot").alias("hash"),
        F.col("tree").alias("language"))
    upper = _tiers(joint)
    nothing = F.array().cast(_RUNS).alias("above")
    root = upper[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), nothing)
    by_place = _descend(upper[:-1], root).select("position", "root", "above")
    paths = joint.join(by_place, "position").select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("hash").alias("subroot"), "root", "above")
    paths = _descend(tiers[1:-1], paths)
    return _blocks(leaves).cogroup(paths.groupBy("tree", "position")).applyInArrow(_proven, _PROVEN)
