"""Packing of tokenized documents into as few training sequences as possible.

Piece lengths are whole numbers up to the sequence length, so a histogram of at most that
many rows describes any corpus. The packing is planned on it by linear grouping: large
lengths fall into groups of equal cardinality and count as their group's largest; a few
configurations of such lengths are chosen and repeated; the actual pieces then take their
places, and small pieces go where they fit best. Spark applies the plan to every piece.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.llm.tokenizing import encode, tokenizer_file
from quadrangle.session import staged

SEQUENCE_TOKENS = 2048
END_ID = 0


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
               end_id: int = END_ID) -> DataFrame:
    """The pieces of each tokenized text of ``docs`` (``doc_id``, ``text``), ended by ``end_id``.

    A text of up to ``capacity`` tokens is one piece. A longer one is cut so that every piece
    but the first is full. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(tokenizer, text.as_py()), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for k, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start:start + (capacity if k else first)]
                    rows.append((doc, k, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


class _Supply:
    """Pieces of some lengths, handed out longest first as runs of (length, first index, count)."""

    def __init__(self, runs: list[tuple[int, int, int]]):
        self.runs, self.left = list(reversed(runs)), sum(r[2] for r in runs)

    def take(self, n: int) -> list[tuple[int, int, int]]:
        out, self.left = [], self.left - n
        while n:
            length, first, count = self.runs.pop()
            out.append((length, first, min(n, count)))
            if count > n:
                self.runs.append((length, first + n, count - n))
            n -= out[-1][2]
        return out


def _groups(large: list[tuple[int, int]], n_groups: int) -> list[tuple[int, _Supply]]:
    """``large`` (length, count; longest first) in groups of equal cardinality, with their largest length."""
    supply, out = _Supply([(length, 0, count) for length, count in large]), []
    size = -(-supply.left // n_groups)
    while supply.left:
        runs = supply.take(min(size, supply.left))
        out.append((runs[0][0], _Supply(runs)))
    return out


def _fullest(sizes: list[int], limits: list[int], room: int) -> list[int]:
    """How many of each size (at most its limit) fill ``room`` best; larger sizes are preferred."""
    best = np.full(room + 1, -1)  # the size by which a fill level is first reached
    best[0] = len(sizes)
    for k, (size, limit) in enumerate(zip(sizes, limits)):
        for _ in range(min(limit, room // size)):
            reached = np.flatnonzero(best[:room + 1 - size] >= 0) + size
            new = reached[best[reached] < 0]
            if not len(new):
                break
            best[new] = k
    level, counts = int(np.flatnonzero(best >= 0)[-1]), [0] * len(sizes)
    while level:
        k = int(best[level])
        counts[k] += 1
        level -= sizes[k]
    return counts


def _plan(counts: dict[int, int], capacity: int, n_groups: int, small: int) -> tuple[int, list[tuple]]:
    """Number of sequences, and runs (length, first index, count, first sequence, offset)."""
    lengths = sorted(counts, reverse=True)
    groups = _groups([(n, counts[n]) for n in lengths if n > small], n_groups)
    runs: list[tuple[int, int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, count)
    n_sequences = 0
    for k in range(len(groups)):
        while groups[k][1].left:
            rest = groups[k:]
            limits = [g.left - (i == 0) for i, (_, g) in enumerate(rest)]
            pattern = _fullest([size for size, _ in rest], limits, capacity - rest[0][0])
            pattern[0] += 1
            times = min(g.left // n for (_, g), n in zip(rest, pattern) if n)
            # the actual pieces: sequences whose slots hold the same lengths form one segment
            segments = [(n_sequences, times, 0)]
            for (_, supply), n in zip(rest, pattern):
                for _ in range(n):
                    taken, cut = _Supply(supply.take(times)), []
                    for first, count, used in segments:
                        for length, index, m in taken.take(count):
                            runs.append((length, index, m, first, used))
                            cut.append((first, m, used + length))
                            first += m
                    segments = cut
            for first, count, used in segments:
                rooms[capacity - used].append((first, count))
            n_sequences += times
    for length in (n for n in lengths if n <= small):
        index, left = 0, counts[length]
        while left:
            room = min((r for r, s in rooms.items() if r >= length and s), default=None)
            if room is None:
                room, count = capacity, -(-left // (capacity // length))
                rooms[room].append((n_sequences, count))
                n_sequences += count
            first, count = rooms[room].pop()
            n = min(count, left)
            runs.append((length, index, n, first, capacity - room))
            rooms[room - length].append((first, n))
            if count > n:
                rooms[room].append((first + n, count - n))
            index, left = index + n, left - n
    return n_sequences, runs


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple]:
    """The plan with the fewest sequences over several group counts and limits of "small".

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    least, best = -(-sum(n * c for n, c in counts.items()) // capacity), None
    for groups, part in ((64, 2), (256, 3), (capacity, 4)):
        plan = _plan(counts, capacity, groups, capacity // part)
        best = plan if best is None or plan[0] < best[0] else best
        if best[0] == least:
            break
    return best[1]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that the plan gives them.

    ``pieces`` has a ``length`` from 1 to ``capacity``, and no columns named ``part``, ``index``.
    """
    # Pieces of one length are numbered by input part, so that no length meets in one task.
    rows = staged(pieces.withColumn("part", F.spark_partition_id())
                  .withColumn("row", F.monotonically_increasing_id()), "pieces")
    per_part = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = per_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = (rows.withColumn("within", within).join(before, ["length", "part"])
                .withColumn("index", F.col("before") + F.col("within")).drop("before", "within", "part", "row"))

    plan = np.array(sorted(plan_packing(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)  # bounded by the lengths, not the pieces

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = shared.value.T
        base = np.searchsorted(length, np.arange(capacity + 2))  # where each length's runs begin
        for batch in batches:
            n, i = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "index"))
            at = np.empty(len(n), np.int64)
            for value in np.unique(n):
                own = n == value
                lo, hi = base[value], base[value + 1]
                at[own] = lo + np.searchsorted(first[lo:hi], i[own], side="right") - 1
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "index"]
            names = [name for name in batch.schema.names if name != "index"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[at] + i - first[at]), pa.array(offset[at])],
                names=[*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.drop("index").schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every text of ``docs`` with its place in a sequence of ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; sequences are filled without gaps from offset 0. A NULL text is empty and
    still has its end token. Rows that repeat a ``doc_id`` are packed separately. Other
    columns are ignored. ``tokenizer`` defaults to ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    return pack_pieces(cut_pieces(docs, tokenizer, capacity), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
