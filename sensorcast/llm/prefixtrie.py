"""The trie of conversation beginnings: which conversations share their first turns, and how much.

Conversations are sorted by their turns, so those that begin alike lie next to each other, and the
length of the common beginning of two neighbours (LCP) tells where a shared beginning ends. A sparse
table of minima over these lengths answers how far a beginning reaches: each candidate searches its
left and its right end by itself, in steps of halved width, without a stack.

The order is cut into parts of bounded size that are worked on alone. All figures of a node are sums
or minima over its conversations, so a beginning that goes on in another part is put together from
the figures of both. A part only needs to know the LCP with its neighbours.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.llm.textscan import GRAM_CODES, mix
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

# A part of the sorted conversations holds about so many turns.
PART_TURNS = 250_000
# Conversations of one hundred share an opening of up to five turns.
FAMILY, OPENINGS = 100, 6

NODE = ("low long, high long, depth int, up_low long, up_high long, members long, first long,"
        " parent_first long, children long, leaves long, saved long, open boolean, ends string, part long")


def sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: two hashes of role and text, and the text's code points, of each turn.

    Turns are ordered by ``turn`` (null first), then role and text; a null role or text is empty.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turn = F.struct("place", F.xxhash64("role", "text").alias("low"),
                    F.xxhash64("text", F.lit(1), "role").alias("high"), F.char_length("text").alias("chars"))
    return (conversations.where("conv_id is not null")
            .select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("place", F.row_number().over(by_turn))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t.low.alias("low"), t.high.alias("high"),
                                                                         t.chars.alias("chars")))))


def with_family_opening(found: DataFrame) -> DataFrame:
    """Replace each conversation's first turns by those of the first conversation of its hundred.

    How many, 0 to 5, follows from the conversation's id. The first conversation may be shorter or
    absent, which gives fewer turns or none.
    """
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    count = (F.crc32(F.col("conv_id").cast("string")) % OPENINGS).cast("int")
    heads = (found.where(F.col("conv_id") % FAMILY == 0)
             .select(F.col("conv_id").alias("family"), F.slice("turns", 1, OPENINGS - 1).alias("head")))
    opening = F.when(F.col("head").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("head", F.lit(1), count))
    return (found.withColumn("family", family).join(heads, "family", "left")
            .select("conv_id", F.concat(opening, F.slice("turns", count + 1, F.size("turns"))).alias("turns")))


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the minimum of every 2**k consecutive values."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _reach(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
    """The last row to the right (``step`` 1) or left (-1) of ``at`` that shares its first ``depth`` turns."""
    at = at.copy()
    for k in range(len(table) - 1, -1, -1):
        first = at if step > 0 else at - (1 << k)
        inside = (first >= 0) & (first < len(table[k]))
        inside[inside] = table[k][first[inside]] >= depth[inside]
        at[inside] += step * (1 << k)
    return at


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of the values from ``first`` to ``last``."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), np.int64)
    for k in np.unique(level):
        i = level == k
        out[i] = np.minimum(table[k][first[i]], table[k][last[i] - (1 << int(k)) + 1])
    return out


def part_nodes(part: pa.Table) -> pa.Table:
    """The nodes (``NODE``) of one part of the sorted conversations, with what this part adds to each."""
    part = part.sort_by("at").combine_chunks()
    before, after = part["before"][0].as_py(), part["after"][0].as_py()
    convs, count = part["conv_id"].to_numpy(), part.num_rows
    turns = part["turns"].combine_chunks()
    starts = turns.offsets.to_numpy().astype(np.int64)
    sizes, starts = np.diff(starts), starts[:-1] - starts[0]
    low, high, chars = (turns.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))

    lcp = np.zeros(count - 1, np.int64)
    live, depth = np.arange(count - 1), 0
    while len(live):
        live = live[(sizes[live] > depth) & (sizes[live + 1] > depth)]
        a, b = starts[live] + depth, starts[live + 1] + depth
        live = live[(low[a] == low[b]) & (high[a] == high[b])]
        depth += 1
        lcp[live] = depth

    # A row is the first one of every beginning that it does not share with the row before.
    shared = np.append(-1, lcp)
    new = sizes - shared
    node_at = np.concatenate([[0], np.cumsum(new)])
    rows = np.repeat(np.arange(count), new)
    depth = np.arange(len(rows)) - node_at[rows] + shared[rows] + 1
    table = _minima(lcp)
    last = _reach(table, rows, depth, 1)
    parent_row = _reach(table, rows, depth - 1, -1)
    parent = node_at[parent_row] + depth - 1 - (shared[parent_row] + 1)
    root = depth == 0
    parent[root] = 0

    # A beginning's id adds up a hash of each turn and its place.
    place = np.arange(len(low)) - np.repeat(starts, sizes)
    turn = starts[rows] + depth
    ids = []
    for k, hashes in enumerate((low, high)):
        sums = np.append(np.uint64(0), np.cumsum(mix(
            hashes.view(np.uint64) + place.astype(np.uint64) * GRAM_CODES[40 + k]), dtype=np.uint64))
        ids.append((sums[turn] - sums[starts[rows]]).view(np.int64))

    length = np.where(root, 0, np.append(chars, 0)[np.maximum(turn - 1, 0)]).astype(np.int64)
    members = last - rows + 1
    started = (rows > 0) | (depth > before)
    saved = np.append(0, np.cumsum(members * length - np.where(started, length, 0)))
    following = np.append(lcp, after)
    leaves = np.append(0, np.cumsum(following < sizes))
    children = np.bincount(parent[started & ~root], minlength=len(rows))
    is_open = ((rows == 0) & (depth <= before)) | ((last == count - 1) & (depth <= after))
    first = _least(_minima(convs), rows, last)

    # Equal conversations follow each other, in the order of their ids.
    ends, names = [None] * len(rows), convs.astype(str)
    new_run = np.flatnonzero(np.append(True, (lcp < sizes[1:]) | (lcp < sizes[:-1])))
    runs = zip(new_run.tolist(), [*new_run[1:].tolist(), count], strict=True)
    head = _reach(table, new_run, sizes[new_run], -1)
    node = node_at[head] + sizes[new_run] - (shared[head] + 1)
    for k, (a, b) in zip(node.tolist(), runs, strict=True):
        ends[k] = ",".join(names[a:b])
    for k in np.flatnonzero(~is_open).tolist():
        ends[k] = hashlib.sha256((ends[k] or "").encode()).hexdigest()
    return pa.Table.from_arrays(
        [pa.array(ids[0]), pa.array(ids[1]), pa.array(depth, pa.int32()), pa.array(ids[0][parent]),
         pa.array(ids[1][parent]), pa.array(members), pa.array(first),
         pa.array(first[parent], mask=root | is_open[parent]), pa.array(children), pa.array(np.diff(
             leaves[np.stack([rows, last + 1])], axis=0)[0]),
         pa.array(saved[node_at[last + 1]] - saved[:-1]), pa.array(is_open), pa.array(ends, pa.string()), part["part"].take(pa.array(np.zeros(len(rows), np.int64)))],
        [x.split()[0] for x in NODE.split(", ")])


def _digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ``ends`` of each open node (low, high), joined by commas in the order of ``part``.

    The pieces stream through the hash one by one, so their number does not matter.
    """
    def run(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for low, high, ends in zip(*(batch.column(c).to_pylist() for c in ("low", "high", "ends")), strict=True):
                if (low, high) != node:
                    out += [(*node, state.hexdigest())] if node else []
                    node, state = (low, high), hashlib.sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest()), strict=True))], schema)

    names = ["low", "high", "digest"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string()], strict=True)))
    return (pieces.repartition("low", "high").sortWithinPartitions("low", "high", "part")
            .select("low", "high", "ends").mapInArrow(run, "low long, high long, digest string"))


def prefix_trie(found: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations ``found`` (conv_id, turns).

    ``conv_id`` is the smallest member's, ``parent_conv_id`` that of the beginning one turn shorter
    (null for the empty one). ``saved_tokens`` adds up, over a node and all below it, the code points of
    the last turn for every member but one. ``ends_sha256`` covers the ids of the conversations that
    are this beginning and no more. Without conversations there are no rows.
    """
    found = materialize(found, "conversations")
    turns = found.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ordered = materialize(found.repartitionByRange(1 + turns // part_turns, "turns", "conv_id")
                          .sortWithinPartitions("turns", "conv_id")
                          .withColumn("at", F.monotonically_increasing_id())
                          .withColumn("part", F.shiftright("at", 33)), "ordered")
    # One row for each part: how many turns its first conversation shares with the one before.
    by_part = Window.orderBy("part")
    edges = (ordered.groupBy("part").agg(F.min_by("turns", "at").alias("first"), F.max_by("turns", "at").alias("last"))
             .withColumn("previous", F.lag("last").over(by_part)))
    differs = F.array_position(F.zip_with("first", "previous", lambda x, y: x.eqNullSafe(y)), False)
    edges = (edges.select("part", F.when(F.col("previous").isNull(), -1).when(differs == 0, F.size("first"))
                          .otherwise(differs - 1).cast("int").alias("before"))
             .withColumn("after", F.coalesce(F.lead("before").over(by_part), F.lit(-1))))
    nodes = materialize(ordered.join(edges, "part").groupBy("part").applyInArrow(part_nodes, NODE), "nodes")

    opened = nodes.where("open")
    digests = _digests(opened.where("ends is not null"))
    opened = materialize(
        opened.groupBy("low", "high", "depth", "up_low", "up_high")
        .agg(*(F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")), F.min("first").alias("first"))
        .join(digests, ["low", "high"], "left")
        .withColumn("ends", F.coalesce("digest", F.sha2(F.lit(""), 256)))
        .withColumn("parent_first", F.lit(None).cast("long")), "open-nodes")
    columns = ["depth", "up_low", "up_high", "members", "first", "parent_first", "children", "leaves", "saved", "ends"]
    parents = opened.select(F.col("low").alias("up_low"), F.col("high").alias("up_high"),
                            (F.col("depth") + 1).alias("depth"), F.col("first").alias("joined"))
    return (nodes.where("not open").select(*columns).union(opened.select(*columns))
            .join(parents, ["up_low", "up_high", "depth"], "left")
            .select(F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                    F.coalesce("parent_first", "joined").alias("parent_conv_id"), F.col("members").alias("n_convs"),
                    F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256")))


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, each with the opening of its hundred."""
    conversations = spark.read.parquet(table_path(base_dir, "conversations"))
    return prefix_trie(with_family_opening(sequences(conversations)))
