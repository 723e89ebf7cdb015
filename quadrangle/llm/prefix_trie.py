"""The trie of conversation openings: what many conversations share, turn by turn.

A conversation becomes a path of turn digests. Sorted, all conversations that begin alike lie
side by side, so every node of the trie is an interval. How many turns each path shares with the
one before it (its LCP) is kept in a sparse table of minima, in which every prefix finds both ends
of its own interval by binary search, and all that a node adds up is a difference of running sums.

Tasks do this for one block of sorted paths at a time. Only nodes that reach the edge of a block,
a path's length for each, are put together afterwards; so an opening that a third of all
conversations share is spread over as many tasks as its conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.session import checkpointed, staged

#: Bytes of a turn's digest in a path.
CELL = 16
#: Conversation ids in one row on their way to the digest of a node's ends.
END_IDS = 1000

NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string")
#: ``node`` and ``parent`` name nodes at the edge of a block, ``ends`` holds ids of such a node's last turns.
PARTS = f"{NODES}, node binary, parent binary, block bigint, ends string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (turn digests, joined) and ``chars`` (code points of each turn's text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # the role's length keeps role and text apart
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        F.col("turn"), F.substring(digest, 1, 2 * CELL).alias("cell"),
        F.char_length(text).cast("bigint").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(
            "conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    # sorted by turn, NULL first
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select(F.col("conv_id").cast("bigint"), F.unhex(F.array_join("t.cell", "")).alias("path"),
                        F.col("t.chars").alias("chars"))


def sorted_paths(paths: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, bool]]]:
    """The paths in order over all partitions, and how each partition's first path goes on from the last one.

    That is the number of turns shared, and whether it has all turns of the last one and more; a
    few bytes per partition. Equal paths are ordered by id, so that many copies still spread.
    """
    rows = checkpointed(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .withColumn("part", F.spark_partition_id()))
    ends = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = ends.select(F.lead("part").over(_by_part()).alias("part"), F.lead("first").over(_by_part()).alias("first"),
                         "last").where("part IS NOT NULL")
    # prefixes of fixed width: the longest common one ends before the first cell that differs
    cells = F.expr(f"least(length(first), length(last)) DIV {CELL}")
    unlike = F.filter(F.sequence(F.lit(1), cells), lambda i: F.substring("first", (i - 1) * CELL + 1, F.lit(CELL))
                      != F.substring("last", (i - 1) * CELL + 1, F.lit(CELL)))
    shared = F.when(cells == 0, 0).otherwise(F.coalesce(F.try_element_at(unlike, F.lit(1)) - 1, cells))
    found = before.select("part", shared.alias("shared"), F.length("first"), F.length("last")).collect()
    return rows, {part: (n, n * CELL == last < first) for part, n, first, last in found}


def _by_part():
    from pyspark.sql import Window
    return Window.orderBy("part")


def minima(values: np.ndarray) -> list[np.ndarray]:
    """A sparse table: row k holds the least of every 2**k values in a row."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(lcp: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last path that share ``depth`` turns with the path ``at``, for many prefixes at once."""
    left, right, n = at.copy(), at.copy(), len(lcp[0])
    for k in reversed(range(len(lcp))):
        step, least = 1 << k, lcp[k]
        start = right + 1
        right += step * ((start + step <= n) & (least[np.minimum(start, len(least) - 1)] >= depth))
        start = left - step + 1
        left -= step * ((start >= 1) & (least[np.maximum(start, 0)] >= depth))
    return left, right


def least_between(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value from ``left`` to ``right``, both included."""
    out, level = np.empty(len(left), np.int64), np.frexp(right - left + 1)[1] - 1
    for k in range(len(table)):
        mine = level == k
        out[mine] = np.minimum(table[k][left[mine]], table[k][right[mine] - (1 << k) + 1])
    return out


def _sha256(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


NO_ENDS = _sha256(np.zeros(0, np.int64))


def block_nodes(conv: np.ndarray, paths: list[bytes], chars: np.ndarray, shared: int, extends: bool,
                block: int) -> pa.RecordBatch:
    """The nodes of some sorted paths, as rows of ``PARTS``.

    The first path shares ``shared`` turns with the one before the block (-1: there is none) and
    may extend it. Sums leave out what earlier blocks count already, so parts of a node add up.
    """
    n = len(conv)
    length = np.array([len(p) // CELL for p in paths])
    offset = np.append(0, np.cumsum(length))
    cells = np.frombuffer(b"".join(paths), f"V{CELL}").view(np.uint64).reshape(-1, CELL // 8)
    # how many turns each path shares with the one before: its cells up to the first that differs
    both = np.append(0, np.minimum(length[1:], length[:-1]))
    row = np.repeat(np.arange(n), both)
    place = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    unlike = (cells[offset[row] + place] != cells[offset[row - 1] + place]).any(1)
    lcp = both.copy()
    np.minimum.at(lcp, row[unlike], place[unlike])
    table = minima(lcp)

    # one prefix for every node, where it occurs first; the first path starts at the root
    start = np.append(0, lcp[1:] + 1)
    count = length - start + 1
    first = np.append(0, np.cumsum(count))
    at = np.repeat(np.arange(n), count)
    depth = np.arange(first[-1]) - first[at] + start[at]
    _, right = extents(table, at, depth)

    def node_of(path: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node that the first ``turns`` of a path lead to."""
        left, _ = extents(table, path, turns)
        return first[left] + turns - start[left]

    held = np.where(at == 0, shared, -1)
    new = depth > held
    parent = np.arange(first[-1]) - 1
    branches = (depth == start[at]) & (at > 0)
    parent[branches] = node_of(at[branches], depth[branches] - 1)
    parent[0] = 0

    # running sums over paths: all characters, those of turns that no earlier path shares, and leaves
    total = np.append(0, np.cumsum(chars))
    of_path, before = total[offset[1:]] - total[offset[:-1]], total[offset[:-1]]
    seen = lcp.copy()
    seen[0] = max(shared, 0)
    fresh = of_path - (total[offset[:-1] + seen] - before)
    known = np.append(shared, lcp[1:])
    is_end = (known < length).astype(np.int64)
    goes_on = np.append(extends, (lcp[1:] == length[:-1]) & (length[1:] > lcp[1:])).astype(np.int64)
    sums = {k: np.append(0, np.cumsum(v)) for k, v in
            {"chars": of_path, "fresh": fresh, "leaves": is_end - goes_on}.items()}
    over = {k: v[right + 1] - v[at] for k, v in sums.items()}
    n_convs = right - at + 1
    above = total[offset[at] + np.maximum(depth - 1, 0)] - before[at]
    # where a node begins, its path's turns above it and the leaf before it are not its own
    over["fresh"] += np.where(new, of_path[at] - above - fresh[at], 0)
    over["leaves"] += np.where(new, goes_on[at], 0)
    saved = over["chars"] - n_convs * above - over["fresh"]

    # ids of the conversations that end at a node: the equal paths from its first one on
    equal = np.append(False, lcp[1:] == length[1:]) & np.append(False, length[1:] == length[:-1])
    runs = np.append(np.flatnonzero(~equal), n)
    ends_at = first[runs[:-1] + 1] - 1

    # nodes at an edge: the prefixes shared with the block before, and all of the last path
    edge = np.unique(np.concatenate([np.arange(max(shared + 1, 0)), node_of(
        np.full(length[-1] + 1, n - 1), np.arange(length[-1] + 1))]))
    size = first[-1]
    names, closed = np.full(size, None, object), np.ones(size, bool)
    closed[edge] = False
    for path, deep in ((0, shared), (n - 1, length[-1])):
        digest, own = hashlib.sha256(), node_of(np.full(deep + 1, path), np.arange(deep + 1)) if deep >= 0 else []
        for d, node in enumerate(own):
            if d:
                digest.update(paths[path][(d - 1) * CELL:d * CELL])
            names[node] = digest.digest()
    parents = names[parent]
    parents[0] = None
    conv_id = least_between(minima(conv), at, right)
    ends, extra = np.where(closed, NO_ENDS, None).astype(object), []
    for node, a, b in zip(ends_at, runs[:-1], runs[1:]):
        if closed[node]:
            ends[node] = _sha256(conv[a:b])
        else:
            extra += [(names[node], ",".join(map(str, conv[i:min(i + END_IDS, b)].tolist()))) for i in range(a, b, END_IDS)]
    children = np.bincount(parent[new & (depth > 0)], minlength=size)
    parent_conv = pa.array(conv_id[parent], mask=~closed[parent] | (depth == 0))
    columns = [pa.array(conv_id), pa.array(depth), parent_conv, pa.array(n_convs), pa.array(children),
               pa.array(over["leaves"]), pa.array(saved), pa.array(ends, pa.string()), pa.array(names, pa.binary()),
               pa.array(parents, pa.binary()), pa.array(np.full(size, block)), pa.nulls(size, pa.string())]
    fields = [f.strip().split()[0] for f in PARTS.split(",")]
    found = pa.RecordBatch.from_arrays(columns, names=fields)
    if not extra:
        return found
    blank = {f: pa.nulls(len(extra), found.schema.field(f).type) for f in fields}
    blank |= {"node": pa.array([e[0] for e in extra], pa.binary()), "ends": pa.array([e[1] for e in extra]),
              "block": pa.array([block + i for i in range(len(extra))])}
    return pa.concat_batches([found, pa.RecordBatch.from_pydict(blank)])


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of ids that come in several rows per node, in order, read one after another."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = name, hashlib.sha256()
                digest.update(text.as_py().encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()),
                                              "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    rows = ends.repartition("node").sortWithinPartitions("node", "block").select("node", "ends")
    return rows.mapInArrow(digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node of depth d is a sequence of d turns (role and text) with which conversations begin, its
    members; the root has depth 0 and all of them. Returns ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's; NULL for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children below it, itself included), ``saved_tokens`` (characters
    that its part of the trie stores once instead of for each member) and ``ends_sha256`` (of the ids,
    ascending and joined by commas, of members that have no further turn).

    Turns are ordered by ``turn``, NULL first; turns with one number keep a fixed order, and repeated
    rows are turns of their own. A NULL role or text is empty. Rows without ``conv_id`` are ignored.
    ``conversations`` may list ids (``conv_id``) that count even if they have no turns. An empty table
    has no nodes. Other columns are ignored. The digests of one conversation's turns must fit in a task.
    """
    spark = turns.sparkSession
    rows, edges = sorted_paths(conversation_paths(turns, conversations))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number = None, 0
        for batch in batches:
            conv, paths, chars, part = (batch.column(i) for i in range(4))
            paths, part = paths.to_pylist(), part[0].as_py()
            if last is None:
                shared, extends = edges.get(part, (-1, False))
            else:
                shared = next((i for i in range(min(len(last), len(paths[0])) // CELL)
                               if last[i * CELL:(i + 1) * CELL] != paths[0][i * CELL:(i + 1) * CELL]),
                              min(len(last), len(paths[0])) // CELL)
                extends = shared * CELL == len(last) < len(paths[0])
            yield block_nodes(conv.to_numpy(), paths, chars.flatten().to_numpy(zero_copy_only=False), shared, extends,
                              (part << 40) + number)
            last, number = paths[-1], number + len(paths)

    parts = staged(rows.select("conv_id", "path", "chars", "part").mapInArrow(nodes, PARTS), "trie-parts")
    ends = _ends_digests(parts.where("ends IS NOT NULL"))
    at_edges = parts.where("node IS NOT NULL AND ends IS NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    at_edges = staged(at_edges.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))), "edge-nodes")
    within = parts.where("node IS NULL")
    all_nodes = within.select(*at_edges.drop("node").columns, "parent_conv_id").unionByName(
        at_edges.drop("node").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    # only children of nodes at an edge have yet to learn their parent's id
    names = at_edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    known = all_nodes.where("parent IS NULL")
    asked = all_nodes.where("parent IS NOT NULL").join(names, "parent").withColumn("parent_conv_id", F.col("found"))
    fields = [f.strip().split()[0] for f in NODES.split(",")]
    return known.select(fields).unionByName(asked.select(fields))
