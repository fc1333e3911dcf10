"""Find texts that are the same but for white space, and the row that stays of each.

Texts are kept in radix tries: common beginnings are stored once, and the node where a
text ends knows its owner, the smallest id seen there. Every task first puts its own
texts into a trie, so that a text copied into a third of all rows leaves each task
once. The tries' texts are then dealt out by length and content hash, and equal ones
meet in a second trie, which settles the owner. Rows find it by the node they ended at.

A trie never outgrows memory. The first ones pass on whole subtrees when they hold
`TRIE_BYTES`, which only means that a text may be passed on twice. The second ones get
their texts sorted by length and hash, and are emptied when the next hash begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starload.llm.storage import written
from starload.llm.text import encode, map_table

TRIE_BYTES = 64 << 20


class Node:
    """A piece of text below its parent's; `rows`, `owner` and `handles` belong to the text that ends here."""

    __slots__ = ("label", "below", "rows", "owner", "handles")

    def __init__(self, label: bytes):
        self.label, self.below, self.rows, self.owner, self.handles = label, {}, 0, None, []

    def add(self, rows: int, owner: tuple, handle: int) -> None:
        self.rows += rows
        self.owner = owner if self.owner is None else min(self.owner, owner)
        self.handles.append(handle)


class RadixTrie:
    def __init__(self) -> None:
        self.top, self.size = Node(b""), 0

    def insert(self, text: bytes) -> Node:
        """The node where the text ends, made if it is new."""
        node, at = self.top, 0
        while at < len(text):
            below = node.below.get(text[at])
            if below is None:
                below = node.below[text[at]] = Node(text[at:])
                self.size += len(text) - at
                return below
            if not text.startswith(below.label, at):
                below = node.below[text[at]] = self._split(below, text, at)
            node, at = below, at + len(below.label)
        return node

    @staticmethod
    def _split(node: Node, text: bytes, at: int) -> Node:
        """A new node for what the label and the text have in common, above the old one."""
        shared, most = 1, min(len(node.label), len(text) - at)
        while shared < most:
            middle = (shared + most + 1) // 2
            shared, most = (middle, most) if text.startswith(node.label[:middle], at) else (shared, middle - 1)
        upper = Node(node.label[:shared])
        node.label = node.label[shared:]
        upper.below[node.label[0]] = node
        return upper

    def take(self, most: int = 0) -> Iterator[tuple[bytes, Node]]:
        """Remove subtrees until `most` bytes are left, and give their texts with the nodes where they end."""
        if not most and self.top.rows:
            yield b"", self.top
            self.top = self.top if self.top.below else Node(b"")
        for first in list(self.top.below):
            if self.size <= most and most:
                break
            todo = [(b"", self.top.below.pop(first))]
            while todo:
                before, node = todo.pop()
                text = before + node.label
                self.size -= len(node.label)
                if node.rows:
                    yield text, node
                todo += ((text, n) for n in node.below.values())


def single_spaces(text: str | None) -> bytes:
    """The text in UTF-8 with every run of white space as one space, also at its ends."""
    data = encode(text)
    words = data.split()
    if not words:
        return data and b" "
    return b" " * data[:1].isspace() + b" ".join(words) + b" " * data[-1:].isspace()


def _local_owners(id_type: DataType, limit: int) -> tuple[Callable, StructType]:
    """One row for each document with the node it ended at, and one for each node with its text."""
    schema = StructType().add("node", "long").add("row", "long").add("id", id_type)
    schema.add("rows", "long").add("length", "long").add("hash", "long").add("text", "binary")

    def owners(rows):
        trie = RadixTrie()

        def passed_on(most=0):
            for text, node in trie.take(most):
                (_, key, row), hashed = node.owner, xxhash.xxh3_64_intdigest(text)
                yield node.handles[0], row, key, node.rows, len(text), hashed - (hashed >> 63 << 64), text

        for row, key, text in rows:
            node = trie.insert(single_spaces(text))
            if not node.rows:
                node.add(1, (key is None, key, row), row)
            else:
                node.rows, node.owner = node.rows + 1, min(node.owner, (key is None, key, row))
            yield node.handles[0], row, key, None, None, None, None
            if trie.size > limit:
                yield from passed_on(limit // 2)
        yield from passed_on()

    return owners, schema


def _global_owners(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(node, row and id that stay, group size, checksum) from texts sorted by length and hash."""
    trie, bucket = RadixTrie(), None

    def settled():
        for text, node in trie.take():
            (_, key, row), checksum = node.owner, hashlib.sha256(text).hexdigest()
            yield from ((handle, row, key, node.rows, checksum) for handle in node.handles)

    for length, hashed, text, handle, row, key, count in rows:
        if (length, hashed) != bucket:
            yield from settled()
            trie, bucket = RadixTrie(), (length, hashed)
        trie.insert(text).add(count, (key is None, key, row), handle)
    yield from settled()


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are the same after every run of white space is made one
    space; null counts as empty. Of equal texts the row with the smallest id stays, and
    `keep_id` names it in all of them. Rows without an id come last. Of rows that share
    both id and text one stays. An empty table gives an empty result. Very long texts
    are compared whole; a task holds a few of them at a time.
    """
    id_type = docs.schema[id_column].dataType
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = written(map_table(rows, *_local_owners(id_type, trie_bytes)), "texts")

    dealt = found.where("text is not null").select("length", "hash", "text", "node", "row", "id", "rows")
    dealt = dealt.repartition("length", "hash").sortWithinPartitions("length", "hash")
    schema = StructType().add("node", "long").add("keep_row", "long").add("keep_id", id_type).add("group_size", "long").add("text_sha256", "string")
    owners = map_table(dealt, _global_owners, schema)
    return found.where("text is null").select("node", "row", F.col("id").alias(id_column)).join(owners, "node").select(
        id_column, "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
