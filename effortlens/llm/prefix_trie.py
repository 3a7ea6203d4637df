"""The trie of conversation openings: which prefixes are shared, and how much text that saves.

Conversations are sorted by their turns, so all that begin with the same
turns, the members of a prefix, stand side by side.  Between neighbours only
the length of their longest common prefix (LCP) matters: members of a prefix of
``d`` turns reach as far as no LCP falls below ``d``.  A sparse table of range
minima over the LCPs lets every prefix find both ends of its interval by
binary search, on its own.  All figures of a node are then sums or minima over its interval.

The sorted table is cut into parts.  A prefix that crosses an edge between
parts gets partial figures from each, which are added up by its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from effortlens.llm.frames import stored

# Ids of members that end at one node travel in lists of this size at most.
IDS_AT_ONCE = 1000


def gather_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id`` and its ``turns`` (role and text), from one row per turn.

    Turns are ordered by ``turn``, null first, and equal ones by role and text.
    Null roles and texts become empty.  Conversations without id are one.
    """
    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit("")).alias(name)

    said = F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text"))))
    return messages.groupBy("conv_id").agg(F.transform(said, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class RangeMinimum:
    """Least value of any range of an array, from the minima of all ranges as long as a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of ranges that include both ends."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, place: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far from ``place`` to the right (step 1) or left (-1) no value between neighbours is below ``least``.

        The value at place i lies between items i - 1 and i.
        """
        place = place.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            start = place + 1 if step > 0 else place - (1 << k) + 1
            inside = (start > 0) & (start < len(values))
            inside[inside] = values[start[inside]] >= least[inside]
            place[inside] += step << k
        return place


def shared_turns(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of leading turns that each conversation shares with the one before; 0 for the first."""
    size = np.diff(offsets)
    shared = np.zeros(len(size), np.int64)
    alive, depth = np.arange(1, len(size)), 0
    while len(alive):
        alive = alive[(size[alive] > depth) & (size[alive - 1] > depth)]
        alive = alive[(keys[offsets[alive] + depth] == keys[offsets[alive - 1] + depth]).all(axis=1)]
        depth += 1
        shared[alive] = depth
    return shared


def prefix_digests(keys: np.ndarray) -> list[str]:
    """A digest of the first 0, 1, 2... turns of one conversation."""
    state = hashlib.sha256()
    digests = [state.hexdigest()]
    for turn in keys:
        state.update(turn.tobytes())
        digests.append(state.hexdigest())
    return digests


def part_nodes(part: pa.Table) -> pa.Table:
    """Trie nodes of one part of the sorted conversations.

    ``shared_before`` and ``shared_after`` are the turns shared with the
    neighbours outside of the part, -1 where there is none.
    """
    part = part.sort_by("place").combine_chunks()
    ids = part["conv_id"].to_numpy()
    lists = [part[c].combine_chunks() for c in ("keys", "chars")]
    count = len(ids)
    offsets = np.append(0, np.cumsum([len(x) for x in lists[1]]))
    flat = lists[0].flatten()
    keys = np.stack([flat.field(c).to_numpy() for c in ("a", "b")], axis=1) if len(flat) else np.zeros((0, 2), np.int64)
    chars = np.append(0, np.cumsum(lists[1].flatten().to_numpy()))
    before, after = part["shared_before"][0].as_py(), part["shared_after"][0].as_py()

    size = np.diff(offsets)
    lcp = np.append(shared_turns(keys, offsets), after)
    inner = RangeMinimum(lcp[:-1].copy())
    lcp[0] = before
    least_id = RangeMinimum(ids)

    # A conversation proposes each prefix that the one before it doesn't have; the first of a part proposes all.
    known = np.append(-1, lcp[1:-1])
    node = np.repeat(np.arange(count), size - known)
    depth = np.arange(len(node)) - np.repeat(np.cumsum(size - known) - size - 1, size - known)
    first, last = inner.reach(node, depth, -1), inner.reach(node, depth, 1)
    up = np.maximum(depth - 1, 0)
    parent_first, parent_last = inner.reach(node, up, -1), inner.reach(node, up, 1)

    def crosses(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return ((first == 0) & (depth <= before)) | ((last == count - 1) & (depth <= after))

    digests = [prefix_digests(keys[offsets[i]:offsets[i + 1]]) for i in (0, count - 1)]

    def names(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> list[str | None]:
        """Digests of prefixes that cross an edge."""
        out = [None] * len(depth)
        for i in np.flatnonzero(crosses(first, last, depth)):
            out[i] = digests[0 if first[i] == 0 else 1][depth[i]]
        return out

    # Children begin where neighbours share just the prefix, and at the first member if it goes on.
    goes_on = np.flatnonzero(size > lcp[:-1])
    forks = np.sort((lcp[goes_on] + 1) * (count + 1) + goes_on)
    children = np.diff(np.searchsorted(forks, np.stack([(depth + 1) * (count + 1) + first, (depth + 1) * (count + 1) + last + 1])), axis=0)[0]
    children += (depth > lcp[first]) & (size[first] > depth)
    leaves = np.append(0, np.cumsum(lcp[1:] < size))

    # Text from the prefix's last turn on: once per member, less once per node.
    fresh = np.append(0, np.cumsum(chars[offsets[1:]] - chars[offsets[:-1] + np.maximum(lcp[:-1], 0)]))
    members = last - first + 1
    every = chars[offsets[last + 1]] - chars[offsets[first]] - members * (chars[offsets[first] + up] - chars[offsets[first]])
    once = fresh[last + 1] - fresh[first + 1] + chars[offsets[first + 1]] - chars[offsets[first] + np.maximum(up, np.maximum(lcp[first], 0))]

    # Members without further turns come first among all members.
    other = np.append(np.flatnonzero((lcp[:-1] < size) | (np.append(-1, size[:-1]) != size)), count)
    ending = np.where(size[first] == depth, other[np.searchsorted(other, first, side="right")] - first, 0)
    name, nothing = names(first, last, depth), hashlib.sha256().hexdigest()
    ends, lists_of_ends = [nothing] * len(depth), [None] * len(depth)
    for i in np.flatnonzero(ending):
        ended = [",".join(map(str, ids[k:min(k + IDS_AT_ONCE, first[i] + ending[i])].tolist()))
                 for k in range(first[i], first[i] + ending[i], IDS_AT_ONCE)]
        if name[i] is None:
            ends[i] = hashlib.sha256(",".join(ended).encode()).hexdigest()
        else:
            lists_of_ends[i] = ended

    parent_id = least_id.between(parent_first, parent_last)
    return pa.table({
        "name": pa.array(name, pa.string()), "part": np.full(len(depth), part["part"][0].as_py()), "depth": depth,
        "conv_id": least_id.between(first, last), "parent": pa.array(names(parent_first, parent_last, up), pa.string()),
        "parent_conv_id": pa.array(parent_id, mask=depth == 0), "n_convs": members, "n_children": children,
        "n_leaves": leaves[last + 1] - leaves[first], "saved_tokens": every - once,
        "ends_sha256": pa.array(ends, pa.string()), "ends": pa.array(lists_of_ends, pa.list_(pa.string()))})


NODE = ("name string, part long, depth long, conv_id long, parent string, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<string>")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined lists of each name; rows of a name follow each other in order."""
    name, state = None, None
    done = []
    for rows in batches:
        for current, ids in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            if current != name:
                if name is not None:
                    done.append((name, state.hexdigest()))
                name, state = current, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
    if name is not None:
        done.append((name, state.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], pa.string()) for k in range(2)], names=["name", "digest"])


def common_turns(a: Column, b: Column) -> Column:
    """Number of leading turns that two conversations share; -1 if one of them is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    return F.when(a.isNull() | b.isNull(), -1).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("long")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations (``conv_id``, ``turns`` of role and text), the empty one included.

    ``conv_id`` is the least id among its members, the conversations that begin
    with it, and ``parent_conv_id`` that of the prefix one turn shorter.
    ``n_convs`` counts members, ``n_children`` prefixes one turn longer,
    ``n_leaves`` those below that nothing continues, and ``saved_tokens`` the
    code points saved below if every shared turn is stored once.
    ``ends_sha256`` is the digest of the ids of members that end there.

    Null turns, roles and texts count as empty, repeated conversations as
    members each, and conversations without id are left out.  No conversations
    give no rows.  A conversation common to many is spread over several parts;
    a single conversation's turns are held by one task, in 24 bytes each.
    """
    def turn(t: Column) -> Column:
        said = [F.coalesce(t[c], F.lit("")) for c in ("role", "text")]
        return F.struct(F.xxhash64(F.lit(0), *said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"))

    turns = F.coalesce("turns", F.expr("cast(array() as array<struct<role: string, text: string>>)"))
    hashed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, turn).alias("keys"),
        F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0))).alias("chars"))
    place = F.monotonically_increasing_id()
    ordered = stored(hashed.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
                     .withColumns({"part": F.shiftright(place, 33), "place": place}), "sorted-conversations")

    edges = ordered.groupBy("part").agg(F.min_by("keys", "place").alias("first"), F.max_by("keys", "place").alias("last"))
    along = Window.orderBy("part")
    edges = edges.select("part", common_turns(F.lag("last").over(along), F.col("first")).alias("shared_before"),
                         common_turns(F.col("last"), F.lead("first").over(along)).alias("shared_after"))
    nodes = stored(ordered.join(edges, "part").groupBy("part").applyInArrow(part_nodes, NODE), "trie-nodes")

    crossing = nodes.where("name is not null")
    digests = (crossing.select("name", "part", F.posexplode("ends").alias("piece", "ids"))
               .repartition("name").sortWithinPartitions("name", "part", "piece").select("name", "ids")
               .mapInArrow(joined_digests, "name string, digest string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = stored(crossing.groupBy("name").agg(F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                                   F.first("parent").alias("parent"), *sums,
                                                   F.first("ends_sha256").alias("ends_sha256"))
                      .join(digests, "name", "left").withColumn("ends_sha256", F.coalesce("digest", "ends_sha256")), "crossing-nodes")
    inside = nodes.where("name is null")
    parents = crossing.select(F.col("name").alias("parent"), F.col("conv_id").alias("crossing_parent"))
    every = inside.unionByName(crossing.withColumn("parent_conv_id", F.lit(None).cast("long")), allowMissingColumns=True)
    return (every.join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("crossing_parent", "parent_conv_id"))).select(*COLUMNS))
