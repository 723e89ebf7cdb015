"""Token ids in compressed binary files with access to single documents.

A file is a row of zstandard frames in ascending order of ``doc_id``, so any zstandard tool
can decompress it to the plain id arrays. Each document has a frame of its own; one
dictionary, trained on serialized id arrays, makes short frames small. The last frame is
skippable and holds the index: document ids, frame offsets, token counts, and the hash of
the dictionary needed. An empty skippable frame separates the frames.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.llm.files import read_files, write_records
from quadrangle.llm.tokenizing import encode, tokenizer_file
from quadrangle.session import staged, work_dir

END_ID = 0
FILE_TEXT_BYTES = 32 << 20
# Skippable frames: an empty one between records, and the magic number of the index.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
INDEX_MAGIC = b"Q*M\x18"
# The dictionary is fitted on at most so many documents, each of at most so many tokens.
TRAINING_DOCS, TRAINING_TOKENS, DICTIONARY_BYTES = 2000, 4096, 64 << 10


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> bytes:
    """A dictionary for id arrays, from a sample bounded by ``TRAINING_DOCS`` and ``TRAINING_TOKENS``.

    The sample is the texts whose hashes are lowest. Too small a table gives an empty
    dictionary, which leaves the frames valid.
    """
    texts = docs.select("text").where(F.octet_length("text").between(1, 8 * TRAINING_TOKENS))
    # hashes are even, so a share of their range gives about that share of the texts
    share = min(1.0, 2 * TRAINING_DOCS / max(1, texts.count()))
    sample = texts.withColumn("order", F.xxhash64("text")).where(
        F.expr("order / 18446744073709551616D + 0.5D") <= share).distinct().collect()
    sample = sorted(sample, key=lambda r: r["order"])[:TRAINING_DOCS]
    arrays = [np.append(encode(tokenizer, r["text"]), np.uint32(end_id))[:TRAINING_TOKENS]
              .astype("<u4").tobytes() for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _options(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, dictionary: bytes, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``), each ended by ``end_id``, in order of ``doc_id``.

    Files cover ranges of ids and follow each other in the order of their names.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    digest = hashlib.sha256(dictionary).digest()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True, **_options(dictionary))
        names, offsets, counts, at = [], [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # few at a time: texts can be long
                part, out = batch.slice(start, 256), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.append(encode(tokenizer, text.as_py()), np.uint32(end_id)).astype("<u4")
                    out.append(pack.compress(ids.tobytes()))
                    names.append(doc)
                    offsets.append(at)
                    counts.append(len(ids))
                    at += len(out[-1]) + len(SEPARATOR)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])
        if names:
            index = b"".join([digest, struct.pack("<q", len(names)),
                              np.array([d is None for d in names], np.uint8).tobytes(),
                              np.array([d or 0 for d in names], "<i8").tobytes(),
                              np.array(offsets, "<i8").tobytes(), np.array(counts, "<i8").tobytes(),
                              struct.pack("<q", at)])
            frame = INDEX_MAGIC + struct.pack("<I", len(index)) + index
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    rows = (docs.repartitionByRange(max(1, -(-size // FILE_TEXT_BYTES)), "doc_id")
            .sortWithinPartitions("doc_id"))
    write_records(rows.mapInArrow(frames, "frame binary"), path, SEPARATOR)


class TokenFile:
    """One file of ids: ``doc_ids``, ``counts``, and ``ids(k)`` of its k-th document."""

    def __init__(self, content: bytes | memoryview, dictionary: bytes):
        self.content = content
        end = len(content) - len(SEPARATOR)
        at = struct.unpack_from("<q", content, end - 8)[0]
        if bytes(content[at:at + 4]) != INDEX_MAGIC:
            raise ValueError("no index at the end of the file")
        if bytes(content[at + 8:at + 40]) != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        n = struct.unpack_from("<q", content, at + 40)[0]
        missing = np.frombuffer(content, np.uint8, n, at + 48)
        ids, self.offsets, self.counts = (np.frombuffer(content, "<i8", n, at + 48 + n + 8 * n * k) for k in range(3))
        self.doc_ids = [None if gone else int(i) for gone, i in zip(missing, ids)]
        self.ends = np.append(self.offsets[1:], at) - len(SEPARATOR)
        self._unpack = zstandard.ZstdDecompressor(**_options(dictionary))

    def ids(self, k: int) -> np.ndarray:
        """The ids of the k-th document; only its own frame is decompressed."""
        return np.frombuffer(self._unpack.decompress(self.content[self.offsets[k]:self.ends[k]]), "<u4")


def read_tokens(spark: SparkSession, path: str, dictionary: bytes) -> DataFrame:
    """One row per document of the files under ``path``: ``file_no``, ``place`` in it, ``doc_id``, ``ids``."""
    schema = pa.schema([("file_no", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()),
                        ("ids", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not len(data := content.as_buffer()):
                    continue
                tokens = TokenFile(memoryview(data), dictionary)
                for start in range(0, len(tokens.counts), 256):
                    part = range(start, min(start + 256, len(tokens.counts)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(part), pa.int32()), pa.array(part, pa.int64()),
                         pa.array([tokens.doc_ids[k] for k in part], pa.int64()),
                         pa.array([tokens.ids(k).tobytes() for k in part], pa.binary())], schema=schema)

    files = read_files(spark, path).select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("file_no"), "content")
    return files.mapInArrow(rows, "file_no int, place bigint, doc_id bigint, ids binary")


def store_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to files, read them back, and describe each document from them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (end token
    included) and ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers. A NULL
    text has only its end token. A NULL ``doc_id`` comes first; rows that repeat one follow
    each other in no set order. Other columns are ignored. ``tokenizer`` defaults to
    ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    path, dictionary = work_dir(docs.sparkSession, "tokens"), train_dictionary(docs, tokenizer)
    write_tokens(docs, path, tokenizer, dictionary)
    rows = read_tokens(docs.sparkSession, path, dictionary).select(
        "file_no", "place", "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    rows = staged(rows, "token-index")
    in_file = Window.partitionBy("file_no").orderBy("place")
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("before"))
    return (rows.withColumn("own", F.sum("n_tokens").over(in_file) - F.col("n_tokens")).join(files, "file_no")
            .select("doc_id", (F.col("before") + F.col("own")).alias("start"), "n_tokens", "ids_crc32"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe what they hold."""
    return store_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
