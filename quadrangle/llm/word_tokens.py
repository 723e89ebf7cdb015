"""BPE ids of whole texts by way of a table of distinct words.

For vocabularies that drop white space, a text's ids are those of its words in order. Spark
counts the words of all texts and encodes the most frequent ones once; the table of these
has a fixed size, so every task holds it and joins ids to word positions without a shuffle.
Words outside it are rare by construction, and are encoded where they occur, once for each
run of texts. Decoding joins every id with its piece of the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.tokenizing import library_tokenizer, tokenizer_file
from quadrangle.session import staged

TABLE_WORDS = 200_000
LONGEST_WORD = 64
#: Distinct words that a task holds besides the table, while counting or encoding.
HELD_WORDS = 300_000


def count_words(docs: DataFrame, size: int = TABLE_WORDS) -> DataFrame:
    """How often the most frequent blank-separated words occur in ``text``: ``word`` and ``n``.

    Every task counts all words of its texts, of at most ``LONGEST_WORD`` characters, and reports
    the ``size`` most frequent ones of each run, so that what is shuffled doesn't grow with rare words.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows():
            own = [w for w, _ in held.most_common(size) if 0 < len(w) <= LONGEST_WORD]
            return pa.RecordBatch.from_arrays([pa.array(own, pa.string()),
                                               pa.array([held[w] for w in own], pa.int64())], schema=schema)
        for batch in batches:
            for text in batch.column(0):
                held.update((text.as_py() or "").split(" "))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return (docs.select("text").mapInArrow(counts, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(docs: DataFrame, size: int) -> DataFrame:
    """About the ``size`` most frequent words, with their counts ``n``, chosen by a least count."""
    counts = staged(count_words(docs, size), "word-counts")
    total = counts.count()
    if total <= size:
        return counts
    least = counts.agg(F.percentile_approx("n", 1 - size / total, 10_000)).first()[0]
    return counts.where(F.col("n") > least)


def encode_words(tokenizer: str, words: list[str]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    found = library_tokenizer(tokenizer).encode_batch_fast(words, add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


def word_table(docs: DataFrame, tokenizer: str, size: int = TABLE_WORDS) -> dict[str, bytes]:
    """The ids of the ``size`` most frequent words of ``docs``, encoded in Spark tasks."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encode_words(tokenizer, batch.column(0).to_pylist()), pa.binary())],
                names=["word", "ids"])

    top = frequent_words(docs, size).select("word")
    return dict(zip(*(c.to_pylist() for c in top.mapInArrow(encoded, "word string, ids binary")
                      .toArrow().columns)))


def encode_texts(docs: DataFrame, tokenizer: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of each text; NULL counts as empty.

    ``tokenizer`` must drop white space. Other columns are ignored, and rows that repeat a
    ``doc_id`` are encoded separately.
    """
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, tokenizer, table_words))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, rare = table.value, {"": b""}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [(t.as_py() or "").split(" ") for t in part.column(1)]
                if len(rare) > HELD_WORDS:
                    rare = {"": b""}
                new = list({w for words in texts for w in words if w not in ids_of and w not in rare})
                rare.update(zip(new, encode_words(tokenizer, new)))
                out = [b"".join([ids_of[w] if w in ids_of else rare[w] for w in words]) for words in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(out, pa.binary())],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(joined, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``: the vocabulary's piece for every id, separated by blanks.

    That is how the library decodes with a vocabulary that names no decoder of its own.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = library_tokenizer(tokenizer)
        pieces = np.array([own.id_to_token(i) for i in range(own.get_vocab_size())], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [" ".join(pieces[np.frombuffer(ids.as_py(), "<u4")]) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, "doc_id bigint, ids binary, decoded string")


def run_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; returns counts and digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    tokenizer = tokenizer_file("word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
