"""The tree of shared conversation beginnings: which turns many conversations start with, and what storing them once saves.

A turn (role and text) gets an id of 16 bytes, the start of a SHA-256, and a conversation is the string of its turns' ids.  Conversations
are sorted by it over the cluster, equal ones are counted, and every slice of at most 65,536 distinct ones goes into an adaptive radix tree.
Only where a whole number of turns ends does the tree give a node.  Neighbouring slices share no more than the nodes on the border between
them; those are added up, and all others are final at once.

Null roles and texts count as empty.  A null turn comes first, rows with equal turns follow by content, and repeated rows are all kept.  Rows
without a conversation id take no part.  Texts of any length count whole.  A conversation's ids must fit in memory: 20 bytes a turn.
The ids of equal conversations pass one task in order, as their digest needs, but never lie there together.  Columns that are not named are
dropped.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmfold.llm.radix_tree import Node, insert
from filmfold.llm.tables import saved
from filmfold.session import checkpoint_dir

WIDTH = 16  # bytes of a turn's id
SLICE = 1 << 16  # distinct conversations in one tree
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = "path binary, above binary, depth bigint, ends_sha256 string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn, in hexadecimal digits."""
    return F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * WIDTH))


def _sequences(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """``id, key, sizes`` of every conversation: its turns' ids in order, and their texts' lengths."""
    step = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("turn_id"), F.length("text").alias("size"))
    rows = turns.select("id", step.alias("step"))
    if others is not None:
        rows = rows.union(others.select("id", F.lit(None).cast(rows.schema["step"].dataType)))
    steps = F.sort_array(F.collect_list("step"))  # without nulls
    return rows.groupBy("id").agg(steps.alias("steps")).select(
        "id",
        F.unhex(F.array_join(F.transform("steps", lambda s: s["turn_id"]), "")).alias("key"),
        F.transform("steps", lambda s: s["size"]).alias("sizes"),
    )


def _count_equal(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted conversations to distinct ones, with the number of equal ones, the least id and the digest of all ids, in numbered slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_done = TaskContext.get().partitionId() << 32, 0
        key = sizes = least = None
        n, digest = 0, hashlib.sha256()
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column("key"), run_end_type=pa.int64())
            out, start = [], 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                ids = batch.column("id")[start:end]
                if n and value != key:
                    out.append((part + n_done // most, key, sizes, n, least, digest.hexdigest()))
                    n, n_done, digest = 0, n_done + 1, hashlib.sha256()
                if not n:
                    key, sizes, least = value, batch.column("sizes")[start].as_py(), ids[0].as_py()
                digest.update(("," * (n > 0) + ",".join(map(str, ids.to_pylist()))).encode())
                n, start = n + end - start, end
            if out:
                yield _distinct(out, batch)
        if n:
            yield _distinct([(part + n_done // most, key, sizes, n, least, digest.hexdigest())], batch)

    return run


def _distinct(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    names = ["slice", "key", "sizes", "n", "least", "ends"]
    types = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64(), like.column("id").type, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)


def _shared(a: str, b: str) -> Column:
    """How many turns two keys have in common at the start."""
    n = (F.least(F.length(a), F.length(b)) / WIDTH).cast("int")
    part = lambda key, i: F.substring(F.col(key), (i - 1) * WIDTH + 1, F.lit(WIDTH))
    same = F.transform(F.sequence(F.lit(1), n), lambda i: part(a, i) == part(b, i))
    return F.when(n == 0, 0).otherwise(F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, n)).cast("int")


def _borders(distinct: DataFrame) -> DataFrame:
    """Per slice, how many turns its first conversation shares with the one before, and its last with the one after; -1 without one."""
    ends = distinct.groupBy("slice").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("slice")  # one row for each slice
    near = ends.select("*", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    told = lambda a, b: F.when(F.col(a).isNull(), -1).otherwise(_shared(a, b))
    return near.select("slice", told("before", "first").alias("before"), told("after", "last").alias("after"))


def _prefix_ids(key: bytes, n: int) -> list[bytes]:
    """An id for each of the first 0 to ``n`` turns."""
    state, out = hashlib.sha256(), []
    for depth in range(n + 1):
        out.append(state.digest()[:WIDTH])
        state.update(key[depth * WIDTH : (depth + 1) * WIDTH])
    return out


def tree_nodes(members: list[tuple], before: int, after: int) -> dict[str, list]:
    """The nodes of one slice: ``(key, sizes, n, least, ends)`` of distinct conversations in order of key.

    Nodes that a neighbouring slice has too are named by ``path``, and ``above`` names such a parent.
    """
    root = Node(b"")
    for member in members:
        insert(root, member[0], member)
    depth, parent, found = [0], [-1], [root.value]
    stack = [(child, 1, 0) for child in root.children]
    while stack:
        node, at, up = stack.pop()
        end = at + len(node.prefix)
        for turns in range((at - 1) // WIDTH + 1, end // WIDTH + 1):
            depth.append(turns)
            parent.append(up)
            found.append(None)
            up = len(depth) - 1
        if node.value:
            found[up] = node.value
        stack += [(child, end + 1, up) for child in node.children]

    rows = range(len(depth))
    path: list[bytes | None] = [None for _ in rows]
    earlier = [False for _ in rows]  # the slice before has this node too
    ends_at = {member[0]: row for row, member in enumerate(found) if member and member in (members[0], members[-1])}
    for key, shared in ((members[0][0], before), (members[-1][0], after)):
        ids, row = _prefix_ids(key, shared), ends_at[key]
        while row >= 0:
            if depth[row] <= shared:
                path[row] = ids[depth[row]]
                earlier[row] |= key == members[0][0] and depth[row] <= before
            row = parent[row]
    goes_on = ends_at[members[-1][0]] if after == len(members[-1][1]) else -1  # its children lie in the next slice

    n, children, leaves, saving = ([0 for _ in rows] for _ in COUNTS)
    least: list = [None for _ in rows]
    sizes: list = [None for _ in rows]
    for row in reversed(rows):  # children before parents
        if not n[row] and row != goes_on:
            leaves[row] = 1
        if member := found[row]:
            n[row] += member[2]
            least[row] = member[3] if least[row] is None else min(least[row], member[3])
            sizes[row] = member[1]
        if row:
            saving[row] += sizes[row][depth[row] - 1] * (n[row] - (not earlier[row]))
            up = parent[row]
            n[up] += n[row]
            children[up] += not earlier[row]
            leaves[up] += leaves[row]
            saving[up] += saving[row]
            least[up] = least[row] if least[up] is None else min(least[up], least[row])
            sizes[up] = sizes[row]
    above = [path[up] if up >= 0 else None for up in parent]
    over = [least[up] if up >= 0 and path[up] is None else None for up in parent]
    ends = [member[4] if member else None for member in found]
    return dict(zip(["path", "above", "depth", "ends_sha256", *COUNTS], [path, above, depth, ends, n, children, leaves, saving])) | {
        "id": least,
        "parent": over,
    }


def _nodes(schema: T.StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The nodes of every slice."""
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[tuple] = []
        now = None

        def made(like: pa.RecordBatch) -> pa.RecordBatch:
            types = {"path": pa.binary(), "above": pa.binary(), "ends_sha256": pa.string()}
            types |= dict.fromkeys(["id", "parent"], like.column("least").type)
            columns = tree_nodes(members, *now[1:])
            return pa.RecordBatch.from_arrays([pa.array(columns[c], types.get(c, pa.int64())) for c in names], names=names)

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("slice", "before", "after", "key", "sizes", "n", "least", "ends")]
            for slice_, before, after, *member in zip(*columns, strict=True):
                if now and now[0] != slice_:
                    yield made(batch)
                    members = []
                now = slice_, before, after
                members.append(tuple(member))
        if members:
            yield made(batch)

    return run


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    most: int = SLICE,
) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``key`` is the least id of the conversations that start so and ``parent_<key>`` that of the beginning one turn shorter; ``depth``
    counts turns.  ``n_convs`` start so, ``n_children`` longer beginnings follow at once and ``n_leaves`` below have none.
    ``saved_tokens`` are the code points that storing each turn of this subtree once saves.  ``ends_sha256`` is the SHA-256 of the ids, in
    order and comma-joined, of conversations that end here.  ``conversations`` may add ids of conversations without a turn.
    ``most`` bounds the distinct conversations that one tree in memory holds.
    """
    full = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(key).alias("id"), F.col(turn).alias("turn"), full(role).alias("role"), full(text).alias("text"))
    rows = rows.filter("id is not null")
    others = None if conversations is None else conversations.select(F.col(key).alias("id")).filter("id is not null")
    sequences = saved(_sequences(rows, others), "trie-sequences")
    id_type = rows.schema["id"].dataType.simpleString()

    checkpoint_dir(turns.sparkSession)
    distinct = (
        sequences.repartitionByRange("key")
        .sortWithinPartitions("key", "id")
        .mapInArrow(_count_equal(most), f"slice bigint, key binary, sizes array<int>, n bigint, least {id_type}, ends string")
        .checkpoint()  # keeps rows in order
    )
    placed = distinct.join(F.broadcast(_borders(distinct)), "slice")  # a row for 65,536 distinct conversations
    schema = T.StructType.fromDDL(f"id {id_type}, parent {id_type}, {NODES}")
    nodes = saved(placed.mapInArrow(_nodes(schema), schema), "trie-nodes")

    joined = [F.min("id").alias("id"), F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in COUNTS]]
    split = saved(nodes.filter("path is not null").groupBy("path", "above", "depth").agg(*joined), "trie-borders")
    parents = split.select(F.col("path").alias("above"), F.col("id").alias("parent"))
    open_ = nodes.filter("path is null and above is not null").select(*split.columns).union(split)
    final = nodes.filter("path is null and above is null").unionByName(open_.join(parents, "above", "left").select(*nodes.columns))
    return final.select(
        F.col("id").alias(key),
        "depth",
        F.col("parent").alias(f"parent_{key}"),
        *COUNTS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
