"""Passages of benchmark items in training documents.

Every run of ten words of a benchmark item is a window. Tasks get a hash set of all windows and
scan the words of whole documents against it, so documents are neither shuffled nor joined. Words
are numbered through a shared table, and a hit counts only if all numbers of its window agree.

The set is bounded: a benchmark of more than ``PART_WORDS`` words is taken in parts, and each
further part costs one more pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quadrangle.session import staged

WINDOW = 10
#: Words of benchmark items that a task holds at once, and those of one row on the way there.
PART_WORDS, PIECE_WORDS = 2_000_000, 10_000
#: A text is cut into words this many bytes at a time.
RUN_BYTES = 1 << 20

#: Lower-case letters, digits and all bytes of other scripts make words; other bytes become blanks.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))

FOUND = "n_words bigint, spans array<struct<first:int, end:int>>, items array<string>"


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    plain, start = text.translate(_PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + RUN_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def benchmark_pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """``item``, ``n`` and ``words``: items in pieces of a bounded size that hold each window once."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = [w for run in _words(text.as_py() or b"") for w in run]
                cuts = [words[i:i + PIECE_WORDS + window - 1]
                        for i in range(0, max(1, len(words) - window + 1), PIECE_WORDS)] if words else []
                yield pa.RecordBatch.from_pydict(
                    {"item": pa.array([item] * len(cuts), pa.string()), "n": pa.array(map(len, cuts), pa.int64()),
                     "words": pa.array(map(b" ".join, cuts), pa.binary())})

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text"))
    return rows.mapInArrow(pieces, "item string, n bigint, words binary").distinct()


class Passages:
    """The distinct windows of some benchmark pieces, with the items that each occurs in."""

    def __init__(self, pieces: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, tuple[list, list]] = {}
        for item, words in pieces:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words.split()], np.uint64)
            length = min(window, len(ids))
            rows, items = by_length.setdefault(length, ([], []))
            rows.append(np.lib.stride_tricks.sliding_window_view(ids, length).astype(np.uint32))
            items.extend([item] * len(rows[-1]))
        self.longest, self.factor, self.sets = max(by_length, default=0), np.uint64(0x9E3779B97F4A7C15), {}
        while not self.sets and by_length:  # another factor in the rare case that unlike windows share a hash
            self.sets = {k: self._indexed(np.concatenate(rows), items) for k, (rows, items) in by_length.items()}
            if None in self.sets.values():
                self.sets, self.factor = {}, self.factor * np.uint64(5) + np.uint64(4)

    def _indexed(self, rows: np.ndarray, items: list) -> tuple | None:
        """Sorted hashes, a window for each, where its items lie, the items, and a table of hash heads."""
        h = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            h = h * self.factor + column
        order = np.argsort(h, kind="stable")
        hashes, first, count = np.unique(h[order], return_index=True, return_counts=True)
        windows = rows[order[first]]
        if (np.repeat(windows, count, axis=0) != rows[order]).any():
            return None
        shift = np.uint64(64 - max(10, int(len(hashes)).bit_length() + 4))
        heads = np.zeros(1 << (64 - int(shift)), bool)
        heads[hashes >> shift] = True
        return hashes, windows, np.append(first, len(rows)), np.array(items, object)[order], shift, heads

    def numbered(self, text: bytes) -> np.ndarray:
        """A number for each word of ``text``: 0 for words that no item has."""
        runs = [np.fromiter(map(self.numbers.get, run, repeat(0)), np.uint64, len(run)) for run in _words(text)]
        return np.concatenate(runs) if runs else np.zeros(0, np.uint64)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, set]:
        """How many windows begin less end at each word, and the items that they occur in."""
        change, items, h = np.zeros(len(ids) + 1, np.int64), set(), np.zeros(len(ids), np.uint64)
        for k in range(1, min(self.longest, len(ids)) + 1):
            h = h[:len(ids) - k + 1] * self.factor + ids[k - 1:]
            if k not in self.sets:
                continue
            hashes, windows, bounds, names, shift, heads = self.sets[k]
            at = np.flatnonzero(heads[h >> shift])
            slot = np.minimum(np.searchsorted(hashes, h[at]), len(hashes) - 1)
            same = (hashes[slot] == h[at]) & (ids[at[:, None] + np.arange(k)] == windows[slot]).all(1)
            at, slot = at[same], slot[same]
            change[at] += 1
            change[at + k] -= 1
            for s in np.unique(slot):
                items.update(names[bounds[s]:bounds[s + 1]])
        return change, items


def _searched(docs: DataFrame, passages: Passages) -> DataFrame:
    """``docs`` (``doc`` and the columns of ``FOUND``) with what ``passages`` has in common with them."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            doc, sizes, spans, items = batch.column(0), [], [], []
            for text, old_spans, old_items in zip(doc.field("text").cast(pa.binary()), *map(
                    pa.Array.to_pylist, batch.columns[2:])):
                ids = shared.value.numbered(text.as_py() or b"")
                change, names = shared.value.find(ids)
                for span in old_spans:
                    change[span["first"]] += 1
                    change[span["end"]] -= 1
                sizes.append(len(ids))
                hit = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)) if change.any() else change[:0]
                spans.append([{"first": a, "end": b} for a, b in hit.reshape(-1, 2).tolist()])
                items.append(sorted(names.union(old_items) - {None}))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(sizes, pa.int64()), pa.array(spans, spans_type),
                 pa.array(items, pa.list_(pa.string()))], names=["doc", "n_words", "spans", "items"])

    return docs.mapInArrow(search, docs.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  part_words: int = PART_WORDS) -> DataFrame:
    """Where the texts of ``docs`` repeat passages of ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters a to z in either case, and characters beyond ASCII. A
    window is ``window`` words in a row of an item; an item of fewer words is one window, and one
    without words has none. Returns one row for each row of ``docs``: ``doc`` (all its columns,
    whatever their names), ``n_words``, ``spans`` (word positions of the passages, ``end`` not
    included, in order and apart) and ``items`` (ids of the items whose windows occur, as sorted
    distinct strings). A NULL text has no words. Passages of items without an id are in ``spans``
    but not in ``items``; rows that repeat an id are one item with the windows of all of them.
    """
    pieces = staged(benchmark_pieces(benchmark, window), "benchmark-pieces")
    n_parts = -(-(pieces.agg(F.sum("n")).first()[0] or 1) // part_words)
    schema = StructType([StructField("doc", docs.schema), *StructType.fromDDL(FOUND).fields])
    found = docs.select(F.struct("*").alias("doc"), F.lit(0).cast("bigint").alias("n_words"),
                        *[F.array().cast(schema[name].dataType).alias(name) for name in ("spans", "items")])
    for part in range(n_parts):
        if part:
            found = staged(found, "searched-documents")
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(n_parts)) == part).select("item", "words")
        found = _searched(found, Passages([(r["item"], bytes(r["words"])) for r in rows.collect()], window))
    return found


def n_hit(spans: str = "spans") -> Column:
    """The number of words in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, most: float = 0.5, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: cut out of the text, or with the whole document.

    A document goes if more than ``most`` of its words lie in passages. From others each
    passage is cut, first to last word. Texts without passages stay as they are, NULL too.
    """
    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list) -> str | None:
        if not spans:
            return text
        data = text.encode()
        places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_PLAIN))]
        for span in reversed(spans):
            data = data[:places[span["first"]][0]] + data[places[span["end"] - 1][1]:]
        return data.decode()

    found = find_passages(docs, benchmark, window).where(n_hit() <= most * F.col("n_words"))
    return found.select(*[cut("doc.text", "spans").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of ``documents`` repeats items of ``benchmark``, and a digest of their ids."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    return found.select("doc.doc_id", "n_words", n_hit().alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
