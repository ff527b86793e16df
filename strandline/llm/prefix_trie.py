"""The trie of conversations: which openings they share, and what caching those saves.

Conversations become sequences of turn digests and are dealt into shards by range, so that
those with a long opening in common lie together. In a shard, the turns form a matrix of
numbers, padded with zeros. ``numpy.lexsort`` orders its rows, the places where a column or
one before it changes mark the first conversation of every node, and ``reduceat`` sums over
the conversations of each node, depth by depth.

Only the nodes on the way to a shard's first and last conversation can go on in another
shard. They carry a key, and their sums are added up afterwards. A conversation that comes a
million times is dealt to as many shards as its copies fill.

For a node, most figures follow from its conversations in order: the turns that each shares
with the one before are what is saved, and each is a leaf of its own unless the next one
repeats or continues it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.storage import written

SHARD_CONVERSATIONS = 20_000
BAND = 32  # turns that the matrix holds at a time
BATCH_NODES = 10_000
NO_ENDS = sha256(b"").hexdigest()

NODES = ("conv_id long, depth long, parent_conv_id long, key binary, parent_key binary, shard long, n_convs long, "
         "n_children long, n_repeats long, shared long, before long, ends string, "
         "first_path array<struct<key: binary, text: long>>, last_path array<binary>")
SUMS = ["n_convs", "n_children", "n_repeats", "shared"]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` of the rows ``conv_id, turn, role, text``; each turn is a digest and a length.

    Turns come in the order of ``turn``, null first, then of role and text. A null role or
    text is an empty one. Rows without a ``conv_id`` belong to no conversation. Other
    columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = (turns.where(F.col("conv_id").isNotNull())
               .select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role, text).alias("said"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))
    return ordered.select("conv_id", F.transform("said", lambda s: F.struct(
        F.unhex(F.md5(F.concat(F.length(s["role"]).cast("string"), F.lit(":"), s["role"], s["text"]))).alias("digest"),
        F.length(s["text"]).alias("length"))).alias("turns"))


def sort_sequences(numbers: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences of numbers from 1, then of ids, and how much each shares with the one before.

    ``numbers`` holds all sequences on end. A zero ends every sequence, so one that another
    continues comes before it. The matrix is made anew for every ``BAND`` turns, of the
    sequences that go on. The first one shares -1 turns: not even the root.
    """
    starts = np.cumsum(lengths) - lengths
    order, group, common = np.arange(len(ids)), np.zeros(len(ids), "i8"), np.zeros(len(ids), "i8")
    for low in range(0, int(lengths.max()) + 1, BAND):
        # Those of a group have all turns so far in common, so they go on together.
        at = np.flatnonzero(lengths[order] >= low)
        rows, columns = order[at], low + np.arange(BAND)
        matrix = np.zeros((len(rows), BAND), "i8")
        inside = columns < lengths[rows, None]
        matrix[inside] = numbers[(starts[rows, None] + columns)[inside]]
        by = np.lexsort((ids[rows], *matrix.T[::-1], group[at]))
        order[at], matrix, groups = rows[by], matrix[by], group[at][by]
        changed = np.c_[groups[1:] != groups[:-1], matrix[1:] != matrix[:-1]]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        common[at[1:]] += (~changed[:, 1:]).sum(axis=1)
        group[at] = at[0] + np.cumsum(np.r_[0, changed[:, -1]])
    common = np.minimum(common, lengths[order])
    common[0] = -1
    return order, common


def path_keys(digests: list[bytes]) -> list[bytes]:
    """A key for every node on the way of one conversation, the root first."""
    keys = [b""]
    for digest in digests:
        keys.append(md5(keys[-1] + digest).digest())
    return keys


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, digests: np.ndarray, text: np.ndarray,
                shard: int) -> Iterator[dict[str, list]]:
    """Columns of ``NODES`` for the conversations of a shard; nodes that go on in others have a key."""
    numbers = np.unique(digests, return_inverse=True)[1] + 1
    starts = np.cumsum(lengths) - lengths
    order, common = sort_sequences(numbers, lengths, ids)
    ids, lengths, starts = ids[order], lengths[order], starts[order]
    text = np.r_[0, np.cumsum(text)]  # code points before each turn

    def text_of(rows: np.ndarray | int, depth: np.ndarray | int) -> np.ndarray:
        return text[starts[rows] + depth] - text[starts[rows]]

    everyone = np.arange(len(ids))
    shared = np.where(common > 0, text_of(everyone, np.maximum(common, 0)), 0)
    repeats = np.r_[False, lengths[:-1] == common[1:]]
    first, last = (path_keys([d.ljust(16, b"\0") for d in digests[order_start:order_start + n].tolist()])
                   for order_start, n in ((starts[0], lengths[0]), (starts[-1], lengths[-1])))
    node_of, conv_above, keys_above = np.zeros(len(ids), "i8"), np.zeros(0, "i8"), {}
    out: dict[str, list] = {}
    for depth in range(int(lengths.max()) + 1):
        rows = np.flatnonzero(lengths >= depth)
        begins = common[rows] < depth
        at = np.flatnonzero(begins)
        top = rows[at]
        conv_id = np.minimum.reduceat(ids[rows], at)
        keys = {}
        if lengths[-1] >= depth:
            keys[len(at) - 1] = last[depth]
        if lengths[0] >= depth:
            keys[0] = first[depth]
        above = node_of[top].tolist()
        n_ends = np.add.reduceat((lengths[rows] == depth).astype("i8"), at)
        ends = [",".join(map(str, ids[s:s + n].tolist())) if n else "" for s, n in zip(top.tolist(), n_ends.tolist())]
        columns = {
            "conv_id": conv_id.tolist(), "depth": [depth] * len(at),
            "parent_conv_id": [None if not depth or a in keys_above else int(conv_above[a]) for a in above],
            "key": [keys.get(i) for i in range(len(at))], "parent_key": [keys_above.get(a) for a in above],
            "shard": [shard] * len(at), "n_convs": np.diff(np.r_[at, len(rows)]).tolist(),
            "n_children": np.add.reduceat(((common[rows] <= depth) & (lengths[rows] > depth)).astype("i8"), at).tolist(),
            "n_repeats": np.add.reduceat((repeats[rows] & ~begins).astype("i8"), at).tolist(),
            "shared": np.add.reduceat(np.where(begins, 0, shared[rows]), at).tolist(),
            "before": text_of(top, max(0, depth - 1)).tolist(),
            "ends": [e if i in keys else sha256(e.encode()).hexdigest() if e else NO_ENDS for i, e in enumerate(ends)],
            "first_path": [None] * len(at), "last_path": [None] * len(at)}
        if not depth:
            columns["first_path"] = [[{"key": k, "text": int(text_of(0, d))} for d, k in enumerate(first)]]
            columns["last_path"] = [last]
        for name, values in columns.items():
            out.setdefault(name, []).extend(values)
        if len(out["depth"]) >= BATCH_NODES:
            yield out
            out = {}
        node_of[rows], conv_above, keys_above = np.cumsum(begins) - 1, conv_id, keys
    yield out


def _shards(sequences: DataFrame) -> DataFrame:
    """The nodes of every shard."""
    schema = pa.schema([
        (f, pa.int64()) for f in ("conv_id", "depth", "parent_conv_id")] + [
        ("key", pa.binary()), ("parent_key", pa.binary())] + [
        (f, pa.int64()) for f in ("shard", *SUMS, "before")] + [
        ("ends", pa.string()), ("first_path", pa.list_(pa.struct([("key", pa.binary()), ("text", pa.int64())]))),
        ("last_path", pa.list_(pa.binary()))])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table)
        digests = table["digests"].combine_chunks()
        columns = shard_nodes(
            table["conv_id"].to_numpy(), pa.compute.list_value_length(digests).to_numpy(zero_copy_only=False).astype("i8"),
            np.frombuffer(b"".join(digests.flatten().to_pylist()), "S16"),
            table["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("i8"),
            TaskContext.get().partitionId())
        for found in columns:
            yield pa.RecordBatch.from_pydict(found, schema)

    shards = sequences.count() // SHARD_CONVERSATIONS + 1
    return (sequences.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.length").alias("lengths"))
            .repartitionByRange(shards, "digests", "conv_id").mapInArrow(nodes, NODES))


def _seams(nodes: DataFrame) -> DataFrame:
    """What the sums of two neighbouring shards count too much or too little, by node.

    The first conversation of a shard shares turns with the last one of the shard before.
    """
    edges = nodes.where("depth = 0").select("shard", "first_path", "last_path")
    neighbours = edges.select("shard", F.lag("shard").over(Window.orderBy("shard")).alias("previous"))  # two numbers a shard
    before = edges.select(F.col("shard").alias("previous"), F.col("last_path").alias("path"))
    met = (edges.drop("last_path").join(neighbours, "shard").join(before, "previous")
           .withColumn("common", F.size(F.array_intersect("path", "first_path.key")) - 1))
    return met.select(
        "common", (F.size("path") - 1 == F.col("common")).cast("long").alias("n_repeats"),
        F.col("first_path")[F.col("common")]["text"].alias("shared"),
        F.posexplode(F.slice("first_path", F.lit(1), F.col("common") + 1)).alias("depth", "node"),
    ).select(F.col("node.key").alias("key"), F.lit(0).cast("long").alias("n_convs"),
             (-(F.col("depth") < F.col("common")).cast("long")).alias("n_children"), "n_repeats", "shared")


def _ends(keyed: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of nodes that several shards may hold.

    A digest of ordered ids takes them one after another, so each node's pass through one
    task, a batch at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])],
                                              ["key", "ends_sha256"])
        key, state = None, None
        for batch in batches:
            for k, ends in zip(batch.column("key"), batch.column("ends")):
                if k.as_py() != key:
                    if state:
                        yield row()
                    key, state = k.as_py(), sha256()
                else:
                    state.update(b",")
                state.update(ends.as_py().encode())
        if state:
            yield row()

    return (keyed.where("ends != ''").select("key", "shard", "ends").repartition("key")
            .sortWithinPartitions("key", "shard").drop("shard").mapInArrow(digest, "key binary, ends_sha256 string"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie of ``sequences`` (``conv_id, turns``, see ``turn_sequences``).

    A node at depth d stands for the first d turns of its members, the conversations that
    start with them; the root, at depth 0, for all. ``conv_id`` is the smallest member and
    ``parent_conv_id`` that of the node above. ``n_convs``, ``n_children`` and ``n_leaves``
    count members, nodes right below, and nodes without any below in the subtree.
    ``saved_tokens`` sums (members - 1) times the code points of the last text over the
    subtree. ``ends_sha256`` is the digest of the comma-joined ids, ascending, of members that
    end here. Ids are distinct and not null, conversations without turns end at the root, and
    an empty table gives no rows.

    A conversation lies in one row, with 20 bytes a turn.
    """
    nodes = written(_shards(written(sequences, "sequences")), "nodes")
    keyed = nodes.where(F.col("key").isNotNull())
    sums = (keyed.unionByName(_seams(nodes), allowMissingColumns=True).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        F.max("before").alias("before"), *(F.sum(c).alias(c) for c in SUMS)))
    joined = written(sums.join(_ends(keyed), "key", "left").withColumn(
        "ends", F.coalesce("ends_sha256", F.lit(NO_ENDS))).drop("ends_sha256"), "joined-nodes")
    above = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return (nodes.where(F.col("key").isNull()).drop("key").unionByName(joined.drop("key"), allowMissingColumns=True)
            .join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("n_convs") - F.col("n_repeats")).alias("n_leaves"),
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.col("ends").alias("ends_sha256")))
