"""A manifest of digests by which anyone can check one document without the others.

Each group of documents is a tree whose leaves are the documents' digests. Every
16 neighbours become one parent, level by level, and the groups' roots are the
leaves of a last tree. A document's proof holds its siblings on each level up to
the root. Whoever knows the root can recompute it from a document and its proof.

On each level, every node sends its digest to the indices of its siblings, which
are its own slot shifted by 1, 2, ... within the run of 16. A join on the index
gives each node its siblings, and the nodes in slot 0 emit the parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosswork.operators.labels import dense_index
from glosswork.session import materialize

FANOUT = 16
#: Positions in one block, by which the rows of a large group are spread.
BLOCK = 1 << 16

PROOF = "array<struct<slot: int, siblings: array<binary>>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values; each is ``-`` if null, else its bytes as text, with their number before it."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(digests: str | Column) -> Column:
    """Binary digests as hexadecimal text, one after the other."""
    return F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), "")


def _parent(own: Column, slot: Column, siblings: Column) -> Column:
    return F.sha2(joined(F.array_insert(siblings, slot + 1, F.unhex(own))), 256)


def fold(proof: str | Column, leaf: str | Column) -> Column:
    """The root that follows from a document's digest and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, step: _parent(own, step["slot"], step["siblings"]))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from leaf to root, left to right."""
    return F.sha2(joined(F.flatten(F.transform(proof, lambda step: step["siblings"]))), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``slot`` and ``siblings``, the digests of the other nodes of the run in order."""
    slot = F.pmod("j", F.lit(FANOUT)).cast("int")
    placed = nodes.withColumn("slot", slot)
    start, held = F.col("j") - F.col("slot"), F.least(F.lit(FANOUT), F.col("size") - F.col("j") + F.col("slot"))
    shifts = F.slice(F.sequence(F.lit(0), held.cast("int") - 1), 2, FANOUT)
    indices = F.transform(shifts, lambda by: start + (F.col("slot") + by) % held)
    sent = placed.select("tree", F.explode(indices).alias("j"), F.struct("slot", F.unhex("digest").alias("digest")).alias("sent"))
    received = sent.groupBy("tree", "j").agg(F.array_sort(F.collect_list("sent")).alias("sent"))
    siblings = F.coalesce(F.transform("sent", lambda s: s["digest"]), F.array().cast("array<binary>"))
    return placed.join(received, ["tree", "j"], "left").withColumn("siblings", siblings).drop("sent")


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels that have siblings, and the root of each tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", "j", "size", "digest")
    levels, roots = [], [nodes.where("size = 1")]
    while largest > 1:
        # The leaves keep their other columns.
        level = materialize(_with_siblings((nodes if levels else leaves).where("size > 1")), "merkle-level")
        levels.append(level)
        nodes = level.where("slot = 0").select("tree", F.floor(F.col("j") / FANOUT).alias("j"), F.ceil(F.col("size") / FANOUT).alias("size"),
                                               _parent(F.col("digest"), F.col("slot"), F.col("siblings")).alias("digest"))
        roots.append(nodes.where("size = 1"))
        largest = -(-largest // FANOUT)
    return levels, reduce(DataFrame.union, roots).select("tree", "digest")


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with the proof from their tree's root on, and the other columns of ``tops``, by tree."""
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    step = F.array(F.struct("slot", "siblings"))
    above = None
    for i, level in reversed(list(enumerate(levels))):
        # Parents are the roots of the trees that end here, and the nodes of the next level.
        parents = level.where(f"j = 0 AND size <= {FANOUT}").select("tree").join(tops, "tree").withColumn("up", F.lit(0).cast("long"))
        if above is not None:
            parents = parents.unionByName(above.select("tree", "proof", *carried, F.col("j").alias("up")))
        joined_up = level.withColumn("up", F.floor(F.col("j") / FANOUT)).join(parents, ["tree", "up"])
        above = joined_up.withColumn("proof", F.concat(step, "proof")).drop("up", "slot", "siblings")
    alone = leaves.where("size = 1").join(tops, "tree")
    return alone if above is None else above.unionByName(alone)


def manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             key: str = "doc_id", group: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """Digests and proof of each document.

    Returns a row per input row: ``doc_id`` and ``source`` (the key and the group),
    the columns of ``keep``, ``leaf``, ``subroot`` (of its group), ``root`` (of all)
    and ``proof``, from leaf to root. ``columns`` are those a leaf covers.

    Documents of a group are ordered by key, and groups by name as bytes; a null
    group comes first and is a group like any other. Null keys come first, and rows
    of one key are ordered by their digests, so repeated rows give one result in any
    order. Other columns are not looked at. An empty table gives no rows.
    """
    kept = {f"_kept_{i}": c for i, c in enumerate(keep)}
    leaves = materialize(docs.select(F.col(key).alias("doc_id"), F.col(group).alias("source"), digest(*columns).alias("digest"),
                                     *(F.col(c).alias(k) for k, c in kept.items())), "leaves")
    indexed = dense_index(leaves, ["source", "doc_id", "digest"], "at")
    groups = indexed.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    groups = groups.withColumn("block", F.explode(F.sequence(F.floor(F.col("tree") / BLOCK), F.floor((F.col("tree") + F.col("size") - 1) / BLOCK))))
    groups = groups.withColumnRenamed("source", "_source")
    of_group = F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("at") / BLOCK) == F.col("block"))
    placed = materialize(indexed.join(groups, of_group).withColumn("j", F.col("at") - F.col("tree")).drop("_source", "block", "at"), "leaves")
    levels, subroots = _climb(placed)

    ranked = dense_index(subroots.withColumnRenamed("tree", "group"), ["group"], "j")
    trees = materialize(ranked.withColumn("tree", F.lit(0).cast("long")).withColumn("size", F.lit(subroots.count())), "subroots")
    top_levels, top = _climb(trees)
    root = top.withColumnRenamed("digest", "root").withColumn("proof", F.array().cast(PROOF))
    tops = _descend(trees, top_levels, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = _descend(placed, levels, materialize(tops, "subroots"))
    return found.select("doc_id", "source", *(F.col(k).alias(c) for k, c in kept.items()), F.col("digest").alias("leaf"),
                        "subroot", "root", "proof")
