"""A trie of conversations: which beginnings they share, and how many tokens sharing them saves.

Turns become 64-bit ids.  Conversations are sorted by their ids and cut into blocks of neighbours.
Each block is put into a ternary search tree, from the middle outwards, so that it is balanced.  A walk from
the last node to the first adds up members, leaves and savings.

Only nodes at the edge of a block can also lie in the next one.  How many turns neighbouring blocks share at
their edge is known before, so each block counts a common node's children, leaves and words just where they
appear first; the parts of a common node are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A block holds two to this power of conversations.
BLOCK_BITS = 12
#: So many common nodes at most are sent to every task; more are joined by a shuffle.
FEW_NODES = 100_000
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").digest()
NODES = "key binary, parent_key binary, block long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")


class TurnTree:
    """A ternary search tree over turn ids; node 0 is the beginning of all conversations.

    ``low`` and ``high`` lead to other turns after the same beginning, ``then`` to the turns that follow.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.then = [-1], [0], [0], [0]
        self.up, self.depth, self.words = [0], [0], [0]
        self.members, self.least = [0], [None]

    def _child(self, at: int, turn: int, words: int) -> int:
        """The node of ``turn`` after node ``at``, made if it is new."""
        links, k = self.then, at
        while links[k]:
            k = links[k]
            if self.turn[k] == turn:
                return k
            links = self.low if turn < self.turn[k] else self.high
        links[k] = new = len(self.turn)
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.then, 0), (self.up, at), (self.depth, self.depth[at] + 1), (self.words, words), (self.members, 0), (self.least, None)):
            column.append(value)
        return new

    def insert(self, turns: list[int], words: list[int], members: int, least: int) -> int:
        """Add conversations with these turns; the node at which they end."""
        at = 0
        for k in range(len(turns) + 1):
            at = self._child(at, turns[k - 1], words[k - 1]) if k else 0
            self.members[at] += members
            self.least[at] = least if self.least[at] is None else min(self.least[at], least)
        return at


def middle_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, each before those of the halves that it parts."""
    ranges = [(0, n)]
    for a, b in ranges:
        if a < b:
            yield (a + b) // 2
            ranges += [(a, (a + b) // 2), ((a + b) // 2 + 1, b)]


def block_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one block.  Common nodes have a key and as ``ends`` the ids of conversations that end
    there, the others the digest of these ids."""
    table = table.sort_by("at").combine_chunks()
    block, before, after = (table[c][0].as_py() for c in ("block", "before", "after"))
    ids = table["ids"].combine_chunks()
    names, coded = np.unique(ids.flatten().to_numpy(), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).tolist()
    coded, words, convs = coded.tolist(), table["words"].combine_chunks().flatten().to_pylist(), table["conv_id"].to_pylist()

    # Equal conversations follow each other: (first row, row after the last, turns, words).
    alike: list[tuple[int, int, list[int], list[int]]] = []
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        if alike and alike[-1][2] == coded[a:b]:
            alike[-1] = (alike[-1][0], k + 1, *alike[-1][2:])
        else:
            alike.append((k, k + 1, coded[a:b], words[a:b]))
    tree, ends, end_of = TurnTree(), {}, {}
    for k in middle_first(len(alike)):
        first, last, turns, own = alike[k]
        end_of[k] = tree.insert(turns, own, last - first, convs[first])
        ends[end_of[k]] = ",".join(map(str, convs[first:last])).encode()

    def path(k: int) -> list[int]:
        nodes = [end_of[k]]
        while nodes[-1]:
            nodes.append(tree.up[nodes[-1]])
        return nodes[::-1]

    # Nodes that earlier blocks hold too, those that later ones hold too, and the keys of both.
    earlier, later, key = set(path(0)[: before + 1]), path(len(alike) - 1)[: after + 1], {0: b""}
    for node in [*sorted(earlier), *later]:
        if node:
            key[node] = hashlib.blake2b(key[tree.up[node]] + int(names[tree.turn[node]]).to_bytes(8, "little", signed=True), digest_size=16).digest()
    goes_on = later[-1] if later else None

    n = len(tree.turn)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # a node comes after the one above it
        new = node not in earlier
        leaves[node] += not tree.then[node] and node != goes_on
        saved[node] += (tree.members[node] - new) * tree.words[node]
        if node:
            up = tree.up[node]
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    up = [None, *tree.up[1:]]
    columns = [
        [key.get(k) for k in range(n)],
        [key.get(u) for u in up],
        [block] * n,
        tree.least,
        tree.depth,
        [None if u is None or u in key else tree.least[u] for u in up],
        tree.members,
        children,
        leaves,
        saved,
        [ends.get(k) if k in key or k not in ends else hashlib.sha256(ends[k]).digest() for k in range(n)],
    ]
    kinds = [pa.binary()] * 2 + [pa.int64()] * 8 + [pa.binary()]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in NODES.split(", ")])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ``ends``, joined by commas; rows come sorted by key and block."""
    key = state = None
    for batch in batches:
        done = []
        for own, text in zip(batch.column(0), batch.column(1), strict=True):
            if own.as_py() != key:
                done += [(key, state.digest())] if state else []
                key, state = own.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(text.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.binary()) for k in (0, 1)], ["key", "ends"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.digest()], pa.binary())], ["key", "ends"])


def _agreeing(a: Column, b: Column) -> Column:
    """How many first elements two arrays share; -1 if one of them is null."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    return F.coalesce(F.when(differs == 0, F.size(same)).otherwise(differs - 1), F.lit(-1)).cast("int")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns; ``parent_conv_id`` names the
    node one turn shorter.  ``n_convs`` counts members, ``n_children`` nodes one turn longer and ``n_leaves`` the
    childless nodes at or below it.  ``saved_tokens`` is what is saved at or below it if the words of a shared
    turn are read once and not once for each member.  ``ends`` is the SHA-256 digest of the conv_ids that end
    there, in ascending order and joined by commas.

    Turns are sorted by ``turn``, null first, then by role and a hash of role and text.  A null role or text is
    empty.  Repeated rows are further turns.  ``conversations`` may list conv_ids, so that those without
    turns count too.  Rows without a conv_id are ignored, as are other columns; an empty table has no nodes.
    The ids of one conversation must fit in a task, at 12 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    ordered = ordered.select("conv_id", F.col("t.id").alias("ids"), F.col("t.words").alias("words")).checkpoint()

    place = F.monotonically_increasing_id()
    ranged = ordered.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id").withColumn("at", place).checkpoint()
    ranged = ranged.withColumn("block", F.shiftright("at", BLOCK_BITS))
    # One row for each block.
    edges = ranged.groupBy("block").agg(F.min_by("ids", "at").alias("first"), F.max_by("ids", "at").alias("last"))
    order = Window.orderBy("block")
    before, after = _agreeing(F.lag("last").over(order), F.col("first")), _agreeing(F.col("last"), F.lead("first").over(order))
    edges = edges.select("block", before.alias("before"), after.alias("after"))
    found = ranged.join(edges, "block").groupBy("block").applyInArrow(block_nodes, NODES).checkpoint()

    parts = found.where("key is not null")
    digests = parts.where("ends is not null").select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    digests = digests.select("key", "ends").mapInArrow(_digests, "key binary, ends binary")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    common = parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *added)
    common = common.join(digests, "key", "left").withColumn("parent_conv_id", F.lit(None).cast("long")).checkpoint()

    nodes = found.where("key is null").select("parent_key", *COLUMNS).union(common.select("parent_key", *COLUMNS))
    parents = common.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("common_parent"))
    if parents.count() <= FEW_NODES:
        parents = F.broadcast(parents)
    below = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("common_parent"))
    whole = nodes.where("parent_key is null").select(*COLUMNS).union(below.select(*COLUMNS))
    return whole.withColumn("ends", F.coalesce("ends", F.lit(NOTHING)))
