"""Prefix trie of conversations: what they share from their first turn on, and what sharing saves.

Every conversation becomes a path of turn digests. Equal paths are merged and
sorted, which puts the trie's nodes in preorder, and cut into shards of bounded
size. A shard writes its part of the trie as balanced parentheses and gets
subtree ends, leaves and savings from them. Nodes on the border between shards
(their spines) are open in several shards; each shard gives its part of their
numbers, and the parts are added up.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cargolens.llm.parentheses import Parentheses, range_minima
from cargolens.llm.tokens import ragged_places
from cargolens.llm.turns import plain_turns, turn_digest
from cargolens.sources.locations import materialize

STEP = 32  # characters of a path for each turn
SHARD_TURNS = 1 << 17
IDS_TOGETHER = 1 << 16
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, node string, parent string")
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (STEP characters a turn) and the UTF-8 bytes of each turn's text."""
    small = plain_turns(turns).where("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn"), F.col("role"), turn_digest().alias("text"), F.octet_length("text").cast("bigint").alias("size")).alias("t"))
    if conversations is not None:
        small = small.unionByName(conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null"), allowMissingColumns=True)
    turns_of = F.sort_array(F.collect_list("t"))
    return (small.groupBy("conv_id").agg(turns_of.alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t.text), "").alias("path"),
                    F.transform("turns", lambda t: t.size).alias("sizes")))


def _sharded(paths: DataFrame) -> DataFrame:
    """Distinct paths in order, with their shard, number of conversations, smallest one and digest of all.

    Conversations of one path meet in groups of at most IDS_TOGETHER ids, so
    that copies by the million do not land in one task; only the digest, which
    has to run over all ids in order, takes the groups one after another.
    """
    some = F.sort_array(F.collect_list("conv_id"))
    groups = materialize(
        paths.groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("ids_from"))
        .agg(F.first("sizes").alias("sizes"), some.alias("ids"))
        .select("path", "ids_from", "sizes", F.size("ids").cast("bigint").alias("n"), F.col("ids")[0].alias("first"),
                F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, done, last, digest = TaskContext.get().partitionId(), 0, 0, [], None, None

        def ready(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["shard", "path", "sizes", "n", "first", "ends_sha256"])
        for batch in batches:
            for path, sizes, n, first, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "n", "first", "ids"))):
                if last is not None and path == last[1]:
                    last[3] += n
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append([*last, digest.hexdigest()])
                if held > SHARD_TURNS:
                    block, held = block + 1, 0
                held += len(sizes) + 1
                last, digest = [part << 32 | block, path, sizes, n, first], hashlib.sha256(ids.encode())
            yield ready(done)
            done = []
        yield ready([[*last, digest.hexdigest()]] if last is not None else [])
    return materialize(groups.repartitionByRange("path").sortWithinPartitions("path", "ids_from").mapInArrow(
        run, "shard bigint, path string, sizes array<bigint>, n bigint, first bigint, ends_sha256 string"))


def shared_turns(a: str, b: str) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b)) // STEP
    low, high = 0, n
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * STEP] == b[:middle * STEP] else (low, middle - 1)
    return low


def _borders(shards: DataFrame) -> DataFrame:
    """Depth down to which each shard shares its first path with the shard before, and its last with the next; -1 without one."""
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")
    near = edges.select("shard", "low", "high", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high, before, after = (batch.column(c).to_pylist() for c in ("low", "high", "before", "after"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"),
                 pa.array([-1 if b is None else shared_turns(b, a) for a, b in zip(low, before)], pa.int64()),
                 pa.array([-1 if b is None else shared_turns(a, b) for a, b in zip(high, after)], pa.int64())],
                ["shard", "open_before", "open_after"])
    return materialize(near.mapInArrow(run, "shard bigint, open_before bigint, open_after bigint"))


def _spine_names(path: str, depth: int) -> list[str]:
    """A name for each node from the root down to `depth` turns of a path."""
    digest = hashlib.md5()
    names = [digest.hexdigest()]
    for at in range(0, depth * STEP, STEP):
        digest.update(path[at:at + STEP].encode())
        names.append(digest.hexdigest())
    return names


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard. Those on its borders carry a name and this shard's part of their numbers."""
    shard = shard.sort_by("path").combine_chunks()
    paths = shard.column("path").to_pylist()
    open_before, open_after = (shard.column(c)[0].as_py() for c in ("open_before", "open_after"))
    depth = np.array([len(p) // STEP for p in paths], np.int64)
    first = np.concatenate([[0], np.cumsum(depth)])
    turns = np.frombuffer("".join(paths).encode(), f"S{STEP}")
    sizes = shard.column("sizes").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)

    # Turns that each path shares with the one before it.
    both = np.minimum(depth[1:], depth[:-1])
    differs = turns[ragged_places(first[1:-1], both)] != turns[ragged_places(first[:-2], both)]
    ends = np.cumsum(both)
    where = np.append(np.flatnonzero(differs), len(differs))
    next_difference = where[np.searchsorted(where, ends - both)]
    shared = np.concatenate([[0], np.minimum(next_difference - (ends - both), both)]).astype(np.int64)

    new = depth - shared
    closes = np.concatenate([[0], depth[:-1] - shared[1:]])
    marks = np.repeat(np.tile([False, True], len(paths)), np.stack([closes, new], 1).ravel())
    tree = Parentheses(np.concatenate([[True], marks, np.zeros(depth[-1] + 1, bool)]))
    closed = tree.find_close(tree.at)
    n = len(tree.at)
    node, level = np.arange(n), tree.excess[tree.at].astype(np.int64) - 1
    after = node + (closed - tree.at + 1) // 2
    end_node = np.cumsum(new)

    by_level = np.sort(level * n + node)
    parent = by_level[np.searchsorted(by_level, (level[1:] - 1) * n + node[1:]) - 1] % n
    parent = np.concatenate([[0], parent])
    owned = node > open_before
    members, weight = np.zeros(n, np.int64), np.concatenate([[0], sizes[ragged_places(first[:-1] + shared, new)]])
    members[end_node] = shard.column("n").to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[after] - total[node]
    n_convs = below(members)
    leaves = tree.leaves(tree.at, closed)
    if open_after == depth[-1]:
        leaves -= after == n  # the last path goes on in the next shard
    least = range_minima(shard.column("first").to_numpy(), np.searchsorted(end_node, node), np.searchsorted(end_node, after))
    children = np.bincount(parent[1:][owned[1:]], minlength=n)
    digests = np.full(n, None, object)
    digests[end_node] = shard.column("ends_sha256").to_pylist()

    names = np.full(n, None, object)
    names[:open_before + 1] = _spine_names(paths[0], open_before) if open_before >= 0 else []
    if open_after >= 0:
        names[np.flatnonzero(after == n)[:open_after + 1]] = _spine_names(paths[-1], open_after)
    parents = names[parent]
    parents[0] = None
    known = np.equal(parents, None)
    known[0] = False
    return pa.table([pa.array(least), pa.array(level), pa.array(least[parent], mask=~known), pa.array(n_convs), pa.array(children),
                     pa.array(leaves), pa.array(below(n_convs * weight - weight * owned)), pa.array(digests, pa.string()),
                     pa.array(names, pa.string()), pa.array(parents, pa.string())],
                    ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256", "node", "parent"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    turns: conv_id, turn, role, text; extra columns are ignored. `conversations`
    adds conv_ids that may have no turns. A conversation's turns stand by turn
    (NULL first), then role and text's digest; a NULL role or text is empty; rows
    with a NULL conv_id are left out; repeated rows are turns of their own. No
    conversation gives no rows.

    conv_id: the smallest conversation that opens so; depth: its turns;
    n_convs, n_children, n_leaves: conversations, longer openings by one turn,
    and openings nothing goes on from; saved_tokens: bytes of text that need
    not be stored again, in the whole subtree; ends_sha256: digest of the ids
    of conversations that end here.
    """
    shards = _sharded(conversation_paths(turns, conversations))
    nodes = materialize(shards.join(_borders(shards), "shard").groupBy("shard").applyInArrow(shard_nodes, NODES))
    spine = materialize(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in _COUNTS),
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent")))
    heads = spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("head"))
    whole = nodes.where("node is null").drop("node").unionByName(spine.drop("node"), allowMissingColumns=True)
    return whole.join(heads, "parent", "left").select(
        "conv_id", "depth", F.coalesce("head", "parent_conv_id").alias("parent_conv_id"), *_COUNTS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
