"""The prefix tree of conversations: which openings they share, how often, and what sharing saves.

Conversations are dealt into ranges of similar ones. In each range, turn ids
form padded matrices that are sorted turn by turn; a column's changes, OR-ed
from left to right, show how many turns a conversation shares with the one
before it, and so where nodes start. Sums over runs of rows give every depth's
nodes. Nodes at the edges of a range may go on in the next one and are put
together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.llm.text import columns_of
from tradeshare.session import materialize

TURN = 16  # bytes of a turn's id
BAND = 32  # turns that one matrix compares
SHARD_TURNS = 400_000  # turns in a range, about; ranges are also cut after this many
PIECE = 8192  # bytes of a list of ids that travel as one row
SHARDS = "shard long, ids array<long>, sizes array<long>, shared array<long>, bytes array<long>, first binary, last binary"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
OPEN = "key binary, parent binary, depth long, shard long, side int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<string>"
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def turn_id(turn: Column) -> Column:
    """A digest of a turn's role and text, in hexadecimal; null counts as empty."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))


def sort_turns(turns: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by their turn ids, then by ``ids``, and count the turns that each shares with the row before.

    ``turns`` holds all rows' turns one after another. Rows that still agree
    after a band of turns, and go on, are compared in the next one; so a long
    row costs no more than its own turns.
    """
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    order, shared = np.argsort(ids, kind="stable"), np.zeros(len(sizes), np.int64)
    at, group = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)  # places whose rows are still tied, and their ties
    depth = 0
    while len(at) > 1:
        rows = order[at]
        width = int(min(BAND, max(1, sizes[rows].max() - depth)))
        column = depth + np.arange(width)
        real = column < sizes[rows][:, None]
        matrix = np.where(real, turns[np.where(real, starts[rows][:, None] + column, 0)] + 1, 0) if len(turns) else np.zeros(real.shape, np.int64)
        moved = np.lexsort([ids[rows], *matrix.T[::-1], group])
        order[at], matrix, real = rows[moved], matrix[moved], real[moved]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        tied = group[1:] == group[:-1]
        shared[at[1:][tied]] += (~changed & real[1:])[tied].sum(axis=1)
        longer = sizes[order[at]] > depth + width
        on = tied & ~changed[:, -1] & longer[1:] & longer[:-1]
        keep = np.concatenate([on, [False]]) | np.concatenate([[False], on])
        group = np.cumsum(np.concatenate([[True], ~on]))[keep]
        at, depth = at[keep], depth + width
    return order, shared


def _common_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // TURN
    same = np.frombuffer(a, f"V{TURN}", n) == np.frombuffer(b, f"V{TURN}", n)
    return int(n if same.all() else same.argmin())


def _shards(shard_turns: int):
    """Sort a range of conversations and pack them into rows of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(columns_of(batches, "range", "conv_id", "path", "bytes"))
        if not parts:
            return
        ranges, ids, paths, lengths = (pa.chunked_array(c).combine_chunks() for c in zip(*parts, strict=True))
        raw = np.frombuffer(b"".join(paths.to_pylist()), f"S{TURN}")
        sizes = np.diff(lengths.offsets.to_numpy()).astype(np.int64)
        offsets = np.cumsum(sizes) - sizes
        ids, lengths = ids.to_numpy(), lengths.flatten().to_numpy(zero_copy_only=False)
        order, shared = sort_turns(np.unique(raw, return_inverse=True)[1], sizes, ids)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes[order] + 1) // shard_turns)) + 1
        for number, (rows, common) in enumerate(zip(np.split(order, cuts), np.split(shared, cuts), strict=True)):
            own = sizes[rows]
            turns = np.repeat(offsets[rows] - np.cumsum(own) + own, own) + np.arange(own.sum())
            packed = [(ranges[0].as_py() << 32) + number, ids[rows], own, common, lengths[turns], paths[int(rows[0])], paths[int(rows[-1])]]
            yield _one_row(SHARDS, packed)

    return run


def _one_row(schema: str, values: list) -> pa.RecordBatch:
    """A batch of one row; arrays are its lists."""
    columns = [pa.array([v]) if not isinstance(v, pa.Scalar) else pa.array([v.as_py()], v.type) for v in values]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each shard's ends share with their neighbours in other shards; -1 without a neighbour."""
    names = ["shard", "before", "after"]
    waiting, last, before = None, None, -1
    for columns in columns_of(batches, "shard", "first", "last"):
        for shard, first, end in zip(*(c.to_pylist() for c in columns), strict=True):
            if waiting is not None:
                common = _common_turns(last, first)
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (waiting, before, common)], names)
                before = common
            waiting, last = shard, end
    if waiting is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (waiting, before, -1)], names)


def shard_nodes(ids: np.ndarray, sizes: np.ndarray, shared: np.ndarray, lengths: np.ndarray, before: int, after: int) -> Iterator[dict]:
    """The nodes of a shard, one depth after another, as columns.

    ``shared`` counts the turns that each row shares with the row before. A row
    that shares ``s`` turns repeats the text of these turns, and a row that the
    next one doesn't continue ends in a leaf; so every figure of a node is a
    sum over its rows. ``side`` tells whether a node has rows in the shard
    before (0) or only in the one after (1), or is complete (-1).
    """
    shared = np.concatenate([[before], shared[1:]])
    leaf = np.append(shared[1:], after) < sizes
    total, starts = np.concatenate([[0], np.cumsum(lengths)]), np.cumsum(sizes) - sizes
    text_before = lambda at, depth: total[starts[at] + depth] - total[starts[at]]
    repeated = text_before(np.arange(len(ids)), np.maximum(shared, 0))
    rows, depth, parent_of = np.arange(len(ids)), 0, np.zeros(len(ids), np.int64)
    while len(rows):
        common, again = shared[rows], shared[rows] >= depth
        new = ~again
        new[0] = True
        first = np.flatnonzero(new)
        add = lambda x, first=first: np.add.reduceat(x.astype(np.int64), first)
        side = np.full(len(first), -1)
        if rows[-1] == len(ids) - 1 and after >= depth:
            side[-1] = 1
        if rows[0] == 0 and before >= depth:
            side[0] = 0
        ended = sizes[rows] == depth
        yield {
            "depth": depth,
            "side": side,
            "parent": parent_of[rows[first]],
            "conv_id": np.minimum.reduceat(ids[rows], first),
            "n_convs": np.diff(np.append(first, len(rows))),
            "n_children": add(~ended & (common <= depth)),
            "n_leaves": add(leaf[rows]),
            "saved_tokens": add(np.where(again, repeated[rows] - text_before(rows, max(depth - 1, 0)), 0)),
            "ends": [ids[rows[a : a + n]] for a, n in zip(first.tolist(), add(ended).tolist(), strict=True)],
        }
        parent_of[rows] = np.cumsum(new) - 1
        rows, depth = rows[~ended], depth + 1


def _shard_columns(batches: Iterator[pa.RecordBatch], *more: str) -> Iterator[tuple]:
    """The arrays of each shard as numpy, then the values of the other columns."""
    for columns in columns_of(batches, "ids", "sizes", "shared", "bytes", "before", "after", *more):
        for ids, sizes, shared, lengths, *rest in zip(*columns, strict=True):
            yield *(x.values.to_numpy() for x in (ids, sizes, shared, lengths)), *(x.as_py() for x in rest)


def _open_nodes(piece: int):
    """The parts of nodes that go on in other shards, under a digest of the turns that lead to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in OPEN.split(", ")]
        for *shard, number, first, last in _shard_columns(batches, "shard", "first", "last"):
            keys = [(hashlib.sha256(), None), (hashlib.sha256(), None)]
            for level in shard_nodes(*shard):
                depth = level["depth"]
                found = np.flatnonzero(level["side"] >= 0).tolist()
                if not found:
                    break  # deeper nodes are complete too
                if depth:
                    for (digest, _), path, i in zip(keys, (first, last), (0, 1), strict=True):
                        parent = digest.digest()
                        digest.update(path[(depth - 1) * TURN : depth * TURN])
                        keys[i] = digest, parent
                for node in found:
                    side = int(level["side"][node])
                    digest, parent = keys[side]
                    text = ",".join(map(str, level["ends"][node].tolist()))
                    pieces = [text[k : k + piece] for k in range(0, len(text), piece)]
                    values = [digest.digest(), parent, depth, number, side, *(int(level[c][node]) for c in ("conv_id", *SUMS)), pieces]
                    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.string())]
                    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    return run


def _complete_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that lie in one shard; ``opened`` gives the smallest member of each node that doesn't."""
    for *shard, opened in _shard_columns(batches, "opened"):
        known = {(o["depth"], o["side"]): o["conv_id"] for o in opened or []}
        parents, columns = None, {c.split()[0]: [] for c in NODES.split(", ")}
        for level in shard_nodes(*shard):
            whole = level["side"] < 0
            columns["depth"].append(np.full(whole.sum(), level["depth"]))
            columns["parent_conv_id"].append(np.full(whole.sum(), -1) if parents is None else parents[level["parent"]][whole])
            for name in ("conv_id", *SUMS):
                columns[name].append(level[name][whole])
            ends = [e for e, w in zip(level["ends"], whole.tolist(), strict=True) if w]
            columns["ends_sha256"].extend([hashlib.sha256(",".join(map(str, e.tolist())).encode()).hexdigest() if len(e) else NO_ENDS for e in ends])
            parents = level["conv_id"].copy()
            for node in np.flatnonzero(~whole).tolist():
                parents[node] = known[level["depth"], int(level["side"][node])]
        arrays = {c: pa.array(v, pa.string()) if c == "ends_sha256" else pa.array(np.concatenate(v)) for c, v in columns.items()}
        root = pa.array(np.concatenate(columns["depth"]) == 0)
        arrays["parent_conv_id"] = pc.if_else(root, None, arrays["parent_conv_id"])
        yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key over its sorted pieces, which pass by one after another."""
    row = lambda key, digest: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    current, digest = None, None
    for keys, pieces, later in columns_of(batches, "key", "piece", "later"):
        for key, piece, more in zip(keys.to_pylist(), pieces.to_pylist(), later.to_pylist(), strict=True):
            if key != current:
                if current is not None:
                    yield row(current, digest)
                current, digest, more = key, hashlib.sha256(), False
            digest.update((b"," if more else b"") + piece.encode())
    if current is not None:
        yield row(current, digest)


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The prefix tree of ``conversations``, which has ``conv_id`` and ``turns``, an array of structs ``role, text``.

    Each distinct sequence of first turns is a node, from the root without
    turns; the conversations that start with it are its members. Returns one
    row for each node:

    * ``conv_id``: its smallest member; ``depth``: its number of turns
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root
    * ``n_convs``, ``n_children``: its members, and its nodes one turn deeper
    * ``n_leaves``: the nodes without children at or below it
    * ``saved_tokens``: what storing each node's last text once saves at or
      below it, in UTF-8 bytes
    * ``ends_sha256``: SHA-256 of the ids of the members that end at it,
      ascending and joined by commas

    A null role or text is empty, and null turns are none. Rows that repeat an
    id are conversations of their own; rows without one take no part. Without
    conversations there is no root. A group of equal conversations may hold any
    share of the rows: ranges are cut by turns and id.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    sized = F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long"))
    path = F.unhex(F.array_join(F.transform(turns, turn_id), ""))
    read = materialize(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), path.alias("path"), sized.alias("bytes")), "conversation-paths")
    size = read.agg(F.coalesce(F.sum(F.size("bytes") + 1), F.lit(0))).first()[0]
    near = read.repartitionByRange(1 + size // SHARD_TURNS, "path", "conv_id").withColumn("range", F.spark_partition_id().cast("long"))
    shards = materialize(near.mapInArrow(_shards(SHARD_TURNS), SHARDS), "conversation-shards")

    # One short row for each shard.
    edges = materialize(shards.select("shard", "first", "last").repartition(1).sortWithinPartitions("shard").mapInArrow(_edges, "shard long, before long, after long"), "conversation-edges")
    placed = shards.join(edges, "shard")
    parts = materialize(placed.mapInArrow(_open_nodes(PIECE), OPEN), "open-nodes")
    pieces = parts.select("key", "shard", F.posexplode("ends").alias("part", "piece"))
    pieces = pieces.withColumn("later", F.col("part") == 0).repartition("key").sortWithinPartitions("key", "shard", "part")
    sums = parts.groupBy("key").agg(F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    joined = materialize(sums.join(pieces.mapInArrow(_digests, "key binary, ends_sha256 string"), "key", "left"), "joined-nodes")

    smallest = joined.select("key", "conv_id")
    opened = parts.select("key", "shard", "depth", "side").join(smallest, "key").groupBy("shard").agg(F.collect_list(F.struct("depth", "side", "conv_id")).alias("opened"))
    complete = placed.join(opened, "shard", "left").mapInArrow(_complete_nodes, NODES)
    above = smallest.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    names = [c.split()[0] for c in NODES.split(", ")]
    return complete.unionByName(joined.join(above, "parent", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*names))
