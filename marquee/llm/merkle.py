"""A manifest of a dataset as a hash tree, in which any record can be checked by itself.

Records are the leaves of a tree per group (a source, say), and the groups' roots
those of a tree above. Every ``FAN`` neighbours have one parent, the digest of
theirs. A parent keeps a copy of its hash state before each child's place. To
check a record, its digest is folded upwards: each parent resumes the state before
that child with the new digest and the children to its right alone.

Trees are cut into blocks of neighbours, which tasks build by themselves; the
blocks' roots are the nodes of the next, far smaller round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import saved
from marquee.operators.ranking import positions_within_groups
from marquee.session import ship_package

FAN = 3
#: Levels of a tree that one task builds at once, over some 20,000 neighbours.
LEVELS = 9


class Parent:
    """A node with its children's digests and the hash states before each of them."""

    __slots__ = ("children", "digest", "states")

    def __init__(self, children: list[str]) -> None:
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def folded(self, slot: int, digest: str) -> str:
        """This node's digest if the child at ``slot`` had another one."""
        return resumed(self.states[slot], digest, "".join(self.children[slot + 1:]))

    def siblings(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])


def resumed(state, digest: str, right: str) -> str:
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def height(count: int) -> int:
    """Levels above ``count`` nodes, up to the single root."""
    levels = 0
    while count > 1:
        count, levels = -(-count // FAN), levels + 1
    return levels


def grow(digests: list[str], levels: int) -> list[list[Parent]]:
    """The parents of some neighbours, level by level."""
    grown = []
    for _ in range(levels):
        grown.append([Parent(digests[i:i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [parent.digest for parent in grown[-1]]
    return grown


def _way_up(grown: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    for parents in grown:
        place, slot = divmod(place, FAN)
        yield parents[place], slot


def _blocks(nodes: pd.DataFrame, levels: int) -> Iterator[tuple[tuple[str, int], pd.DataFrame, list[list[Parent]]]]:
    """Each block among ``tree, place, digest, n``: its key, its rows in order, and its parents."""
    for key, block in nodes.groupby(["tree", nodes["place"] // FAN**levels]):
        block = block.sort_values("place")
        yield key, block, grow(block["digest"].tolist(), min(height(int(block["n"].iloc[0])), levels))


def _dealt(nodes: DataFrame, span: int, tasks: int) -> DataFrame:
    """Nodes by the task of their block of ``span`` neighbours. Small blocks share a task."""
    return nodes.withColumn("task", F.pmod(F.xxhash64("tree", F.floor(F.col("place") / span).cast("long")), F.lit(tasks)))


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``tree, place, digest, n`` of the given nodes, then of the roots of their blocks, until each tree has one node."""
    span = FAN**levels

    def build(nodes: pd.DataFrame) -> pd.DataFrame:
        found = [(*key, grown[-1][0].digest if grown else block["digest"].iloc[0], -(-int(block["n"].iloc[0]) // span))
                 for key, block, grown in _blocks(nodes, levels)]
        return pd.DataFrame(found, columns=["tree", "place", "digest", "n"])

    rounds = [nodes]
    while True:
        most, count = rounds[-1].agg(F.max("n"), F.count("*")).first()
        if (most or 1) == 1:
            return rounds
        rounds.append(saved(_dealt(rounds[-1], span, count // span + 1).groupBy("task").applyInPandas(
            build, "tree string, place long, digest string, n long"), "merkle"))


_WAY = "array<struct<left: string, right: string>>"


def _ways(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """``tree, place, way``: the siblings on the way up from each node of the first round; ``tops`` has those above each tree's root."""
    def extend(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        ways = {(tree, place): list(way) for tree, place, way in zip(above["tree"], above["place"], above["way"], strict=True)}
        found = [(tree, place, [dict(zip(("left", "right"), parent.siblings(slot), strict=True)) for parent, slot in _way_up(grown, i)]
                  + ways[tree, number]) for (tree, number), block, grown in _blocks(nodes, levels) for i, place in enumerate(block["place"])]
        return pd.DataFrame(found, columns=["tree", "place", "way"])

    def down(above: DataFrame, nodes: DataFrame) -> DataFrame:
        tasks = nodes.count() // FAN**levels + 1
        return saved(_dealt(nodes, FAN**levels, tasks).groupBy("task").cogroup(_dealt(above, 1, tasks).groupBy("task")).applyInPandas(
            extend, f"tree string, place long, way {_WAY}"), "merkle")

    return reduce(down, reversed(rounds[:-1]), tops)


def record_digest(*columns: str) -> Column:
    """sha256 of a record: each column as ``-`` if null, else its length in bytes, a colon and its value as text."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def verified_records(records: DataFrame, order: str = "doc_id", group: str = "source", leaf: str = "leaf", claimed: str = "claimed",
                     levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``leaf`` digests and check each ``claimed`` digest against it.

    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``:
    ``subroot`` is the root of the record's group, ``proof_sha256`` the digest of
    all siblings on the way to ``root``, from left to right and from the leaf
    up, and ``folded_root`` what the root would be with the claimed digest. A task
    builds ``levels`` levels of a tree at once.

    Groups stand in the byte order of their names, a null one first, their
    records in ascending ``order``, nulls first, repeated ids by digest. A
    group of one record has its leaf as root. No records give no rows.
    """
    ship_package(records.sparkSession)
    named = records.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                           F.col(order).cast("long").alias("doc_id"), F.col(leaf).alias("digest"), F.col(claimed).alias("claimed"))
    # Saved first, so that ranking doesn't hash all records again.
    placed = saved(positions_within_groups(saved(named, "merkle"), ["tree"], ["doc_id", "digest", "claimed"], "place", "n")
                   .withColumn("place", F.col("place") - 1), "merkle")
    rounds = _rounds(placed.select("tree", "place", "digest", "n"), levels)
    groups = rounds[-1].select(F.col("tree").alias("name"), F.col("digest").alias("subroot"))
    ordered = saved(positions_within_groups(groups, [], ["name"], "place", "n").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.col("subroot").alias("digest"), "n", "name"), "merkle")
    above = _rounds(ordered, levels)
    top = above[-1].first()
    root = top["digest"] if top else None
    ended = records.sparkSession.createDataFrame([("", 0, [])], f"tree string, place long, way {_WAY}")
    to_root = _ways(above, ended, levels).join(ordered.select("place", "name", F.col("digest").alias("subroot")), "place")
    tops = to_root.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "way")
    blocks = _ways(rounds[1:], tops, levels).join(groups.withColumnRenamed("name", "tree"), "tree")
    tasks = placed.count() // FAN**levels + 1

    def fold(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        ways = {(tree, place): (list(way), subroot) for tree, place, way, subroot in zip(*(above[c] for c in ("tree", "place", "way", "subroot")), strict=True)}
        found = []
        for key, block, grown in _blocks(nodes, levels):
            way, subroot = ways[key]
            states = [(sha256(step["left"].encode()), step["right"]) for step in way]
            rest = "".join(step["left"] + step["right"] for step in way).encode()
            for i, (doc_id, leaf, digest) in enumerate(zip(block["doc_id"], block["digest"], block["claimed"], strict=True)):
                proof = sha256()
                for parent, slot in _way_up(grown, i):
                    proof.update("".join(parent.siblings(slot)).encode())
                    digest = parent.folded(slot, digest)
                proof.update(rest)
                for state, right in states:
                    digest = resumed(state, digest, right)
                found.append((doc_id, leaf, subroot, root, proof.hexdigest(), digest, digest == root))
        out = pd.DataFrame(found, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
        return out.astype({"doc_id": "Int64"})

    return _dealt(placed, FAN**levels, tasks).groupBy("task").cogroup(_dealt(blocks, 1, tasks).groupBy("task")).applyInPandas(
        fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
