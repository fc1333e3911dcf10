"""The trie of all beginnings that conversations share, to see what a prefix cache would save.

A conversation is a path of turns, and each of its beginnings has a key: a hash of all
turns so far. Tasks insert their conversations in batches into a z-fast trie. Its nodes
are compacted: one stands for a whole stretch of depths without a branch, and is found
by the key at the stretch's handle, the depth that the highest power of two divides.
A binary search over depths that tries such handles first leads a conversation to the
node where it leaves the trie, in as many steps as its length has binary digits.

When a batch is complete, the stretches are expanded to one row per beginning. Grouping
by key joins the batches, so a beginning that all conversations share is counted once
per batch before it meets the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from starload.llm.storage import written
from starload.llm.text import map_table

#: Turns of the conversations that one trie takes.
BATCH_TURNS = 200_000
#: Characters of ids that are joined before they are sent on.
JOINED = 1 << 16
ROOT = b""


def handle_depth(above: int, depth: int) -> int:
    """The number after `above`, up to `depth`, that the highest power of two divides."""
    return depth & (-1 << ((above ^ depth).bit_length() - 1))


class Node:
    """The depths after `above`, up to `depth`, on the path of one conversation."""

    __slots__ = ("path", "sizes", "above", "depth", "parent", "below", "convs", "ends", "least")

    def __init__(self, path: list, sizes: list, above: int, depth: int, parent: "Node | None"):
        self.path, self.sizes, self.above, self.depth, self.parent = path, sizes, above, depth, parent
        self.below: dict[bytes, Node] = {}
        self.convs, self.ends, self.least = 0, 0, None

    @property
    def handle(self) -> bytes:
        return self.path[handle_depth(self.above, self.depth)]


class ZFastTrie:
    """A compacted trie of paths; a path lists the keys of all its beginnings, the empty one first."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, path: list) -> Node:
        """The node on whose stretch the path ends or leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = handle_depth(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node, low = found, found.depth
            else:
                return found
        return node.below.get(path[node.depth + 1], node) if node.depth + 1 < len(path) else node

    def insert(self, path: list, sizes: list, conv) -> None:
        """Add a conversation; `sizes` has the size of the last turn of every beginning."""
        node, end = self.exit_node(path), len(path) - 1
        shared, most = max(node.above, 0), min(node.depth, end)
        while shared < most:
            middle = (shared + most + 1) // 2
            shared, most = (middle, most) if node.path[middle] == path[middle] else (shared, middle - 1)
        if shared < node.depth:
            node = self._split(node, shared)
        if shared < end:
            leaf = node.below[path[shared + 1]] = Node(path, sizes, shared, end, node)
            self.handles[leaf.handle] = node = leaf
        node.ends += 1
        node.least = conv if node.least is None else min(node.least, conv)

    def _split(self, node: Node, depth: int) -> Node:
        """A node for the upper part of a stretch; the old one keeps the rest."""
        del self.handles[node.handle]
        upper = Node(node.path, node.sizes, node.above, depth, node.parent)
        node.parent.below[node.path[node.above + 1]] = upper
        upper.below[node.path[depth + 1]] = node
        node.above, node.parent = depth, upper
        self.handles[upper.handle], self.handles[node.handle] = upper, node
        return upper

    def expand(self) -> Iterator[tuple]:
        """(key, parent key, depth, size, conversations, ends, smallest id) of every beginning."""
        order = [self.root]
        for node in order:
            order += node.below.values()
        for node in reversed(order):
            node.convs += node.ends
            if node.parent:
                node.parent.convs += node.convs
                node.parent.least = node.least if node.parent.least is None else min(node.least, node.parent.least)
            for d in range(node.depth, node.above, -1):
                ends = node.ends if d == node.depth else 0
                yield node.path[d], node.path[d - 1] if d else None, d, node.sizes[d], node.convs, ends, node.least


def _paths(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(id, keys, sizes) of every conversation, from (id, turn digest, size) in order."""
    for conv, turns in groupby(rows, lambda r: r[0]):
        keys, sizes = [ROOT], [0]
        for _, digest, size in turns:
            if digest is not None:
                keys.append(hashlib.blake2b(keys[-1] + digest, digest_size=16).digest())
                sizes.append(size)
        yield conv, keys, sizes


def _beginnings(rows: Iterator[tuple], batch_turns: int) -> Iterator[tuple]:
    trie, turns = ZFastTrie(), 0
    for conv, path, sizes in rows:
        trie.insert(path, sizes, conv)
        turns += len(path)
        if turns >= batch_turns:
            yield from trie.expand()
            trie, turns = ZFastTrie(), 0
    if turns:
        yield from trie.expand()


def _joined_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(key, first id, ids) with runs of ids joined by commas, from (key, id) in order."""
    for key, group in groupby(rows, lambda r: r[0]):
        first, ids, size = None, [], 0
        for _, conv in group:
            first = conv if first is None else first
            ids.append(str(conv))
            size += len(ids[-1])
            if size >= JOINED:
                yield key, first, ",".join(ids)
                first, ids, size = None, [], 0
        if ids:
            yield key, first, ",".join(ids)


def _checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, group in groupby(rows, lambda r: r[0]):
        checksum, comma = hashlib.sha256(), b""
        for _, _, ids in group:
            checksum.update(comma + ids.encode())
            comma = b","
        yield key, checksum.hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, keys, sizes) of every conversation. Texts are hashed before the shuffle and stay where they are."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    schema = StructType().add("conv_id", turns.schema["conv_id"].dataType).add("keys", ArrayType(BinaryType())).add("sizes", ArrayType(LongType()))
    return map_table(ordered.select("conv_id", "digest", "size"), _paths, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    `turns` has conv_id, turn, role and text; other columns are not read. Turns are
    ordered by `turn`, null first; null roles and texts count as empty, and turns that
    share a place are ordered by content. Rows without conv_id are left out.
    `conversations` (conv_id) adds conversations that may have no turns. Without any
    conversation there are no rows. A task holds the keys of a whole conversation, 16
    bytes a turn, but never its texts.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (beginnings below, or this one, that nothing continues),
    saved_tokens (bytes of turns that a cache would not read again, here and below) and
    ends_sha256 (checksum of the ids of members that end here).
    """
    id_type = turns.schema["conv_id"].dataType
    paths = written(conversation_paths(turns, conversations), "paths")
    schema = StructType().add("key", "binary").add("parent", "binary").add("depth", "long").add("size", "long")
    schema.add("convs", "long").add("ends", "long").add("conv_id", id_type)
    nodes = written(map_table(paths, partial(_beginnings, batch_turns=batch_turns), schema).groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.sum("convs").alias("convs"), F.sum("ends").alias("ends"), F.min("conv_id").alias("conv_id"),
    ), "beginnings")

    # The smallest member of a beginning passes its worth up along its own path, so each counts once.
    worth = nodes.select("conv_id", "depth", ((F.col("convs") - 1) * F.col("size")).alias("saved"), (F.col("convs") == F.col("ends")).cast("bigint").alias("leaves"))
    steps = paths.select("conv_id", F.posexplode("keys").alias("depth", "key")).withColumn("depth", F.col("depth").cast("bigint"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    passed_up = steps.join(worth, ["conv_id", "depth"], "left").select("key", *(F.sum(c).over(upwards).alias(c) for c in ("saved", "leaves")))

    ends = paths.select(F.element_at("keys", -1).alias("key"), "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    joined = map_table(ends, _joined_ids, StructType().add("key", "binary").add("first", id_type).add("ids", "string"))
    checksums = map_table(joined.repartition("key").sortWithinPartitions("key", "first"), _checksums, StructType().add("key", "binary").add("ends_sha256", "string"))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    totals = passed_up.groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(totals, "key", "left").join(children, "key", "left").join(checksums, "key", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", F.col("convs").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
