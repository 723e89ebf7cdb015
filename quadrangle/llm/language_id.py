"""Language identification by cross-parsing against labelled text.

For every language, a suffix automaton of sample text finds the longest match at a position
of an unseen text. Cutting the text into such matches takes few phrases in its own language
and many in others; the language with the fewest, normalised by the size of its sample, wins.
All texts of a batch step through all automata together, as arrays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
# Bounds of the training sample: documents per language, and the length of the passage taken from
# each at a place that its hash chooses.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 200
#: Symbols for letters. The most frequent letters of every language get one each; all others share them.
LETTERS = 60
SEGMENT = 1024


def held_out(doc_id: Column | str) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class LanguageModel:
    """Automata as one table: ``steps[language, state * symbols + symbol]``, -1 without a match."""

    languages: list[str]
    symbol_of: np.ndarray  # by code point; 0: not a letter
    steps: np.ndarray
    sizes: np.ndarray

    @property
    def n_symbols(self) -> int:
        return LETTERS + 1


def _symbols(text: str, symbol_of: np.ndarray) -> np.ndarray:
    """Letters in lower case as symbols, with one 0 for each run of anything else."""
    codes = symbol_of[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
    return codes[(codes != 0) | np.append(True, codes[:-1] != 0)] if len(codes) else codes


def suffix_automaton(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``symbols``; -1 for none.

    Row 0 is the start; the last row is a state that nothing follows.
    """
    steps, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols.tolist():
        new, p = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] != length[p] + 1:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    table = np.full((len(steps) + 1, n_symbols), -1, np.int32)
    for state, own in enumerate(steps):
        table[state, list(own)] = list(own.values())
    return table


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit automata on a sample of ``docs``, bounded by the constants above.

    Rows without a language or text are left out. The sample has the texts whose hashes are
    lowest, so it doesn't depend on how the rows are spread.
    """
    rows = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("order"))
    # copies of a text are one text, however many there are
    counts = {r["language"]: r["count"] for r in
              rows.select("language", "order").distinct().groupBy("language").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0x110000, np.uint8), np.zeros((0, 1), np.int32), np.zeros(0))
    # hashes are even, so a share of their range is a share of a language's texts
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, 2 * SAMPLE_DOCS / n))])
    place = F.pmod("order", F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)).cast("int") + 1
    sample = (rows.where(F.expr("(order / 18446744073709551616D) + 0.5D") <= share[F.col("language")])
              .select("language", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"), "order")
              .distinct().orderBy("order").collect())
    texts = {k: [r["text"] for r in sample if r["language"] == k][:SAMPLE_DOCS] for k in sorted(counts)}
    ranked = [(rank, c) for own in texts.values() for rank, (c, _) in enumerate(sorted(
        Counter(c for t in own for c in t.lower() if c.isalpha()).items(), key=lambda x: (-x[1], x[0])))]
    symbol_of = np.fromiter((chr(i).isalpha() * (i % LETTERS + 1) for i in range(0x110000)), np.uint8, 0x110000)
    for k, c in enumerate(list(dict.fromkeys(c for _, c in sorted(ranked)))[:LETTERS]):
        symbol_of[ord(c)] = k + 1
    tables = {}
    for k, own in texts.items():
        parts = [_symbols(t + " ", symbol_of) for t in own]
        symbols = np.concatenate([*parts, np.zeros(1, np.uint8)])
        if symbols.any():
            tables[k] = (suffix_automaton(symbols, LETTERS + 1), len(symbols))
    steps = np.full((len(tables), max([len(t) for t, _ in tables.values()] or [1]) * (LETTERS + 1)), -1, np.int32)
    for row, (table, _) in zip(steps, tables.values()):
        row[:table.size] = table.ravel()
    return LanguageModel(list(tables), symbol_of, steps, np.array([n for _, n in tables.values()], float))


def count_phrases(model: LanguageModel, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text's symbols need in each language; whole texts, cut every ``SEGMENT``."""
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // SEGMENT) for t in texts])
    parts = [t[i:i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)]
    lengths = np.array([len(p) for p in parts], int)
    order = np.argsort(-lengths, kind="stable")
    grid = np.zeros((SEGMENT, len(parts)), np.uint8)
    for k, i in enumerate(order):
        grid[:lengths[i], k] = parts[i]
    n_symbols, languages = model.n_symbols, len(model.languages)
    phrases = np.ones((languages, len(parts)), np.int64)
    active = np.searchsorted(-lengths[order], -np.arange(SEGMENT), side="left")
    steps = [model.steps[k] for k in range(languages)]
    for k in range(languages):
        # a symbol that never occurs is a phrase itself
        start = np.where(steps[k][:n_symbols] < 0, steps[k].size // n_symbols - 1, steps[k][:n_symbols])
        state = start[grid[0]]
        for j in range(1, SEGMENT):
            if not (n := active[j]):
                break
            symbols = grid[j, :n]
            following = steps[k].take(state[:n] * n_symbols + symbols)
            ended = following < 0
            phrases[k, :n] += ended
            state = np.where(ended, start[symbols], following)
    out = np.zeros((len(texts), languages))
    np.add.at(out, owner[order], phrases.T)
    return out


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from each row's whole ``text`` alone.

    ``score`` is 0 when the best two languages need equally many phrases, and nears 1 the fewer
    the best one needs. A text that is NULL or has no letter is ``und`` with score 0, and so is
    everything if the model has no language. Of languages that need equally many, the first by name is
    taken. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        weight = np.log2(np.maximum(own.sizes, 2))
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = [_symbols(t.as_py() or "", own.symbol_of) for t in part.column("text")]
                known = np.array([bool(t.any()) for t in texts]) & bool(own.languages)
                best, score = np.full(len(texts), len(own.languages)), np.zeros(len(texts))
                if known.any():
                    cost = count_phrases(own, [t for t, k in zip(texts, known) if k]) * weight
                    best[known] = cost.argmin(1)
                    ranked = np.sort(cost, 1)
                    score[known] = 1 - ranked[:, 0] / ranked[:, 1] if cost.shape[1] > 1 else 1.0
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                    names=[*part.schema.names, "lang_pred", "score"])

    fields = [StructField(f.name, f.dataType) for f in docs.schema]
    return docs.mapInArrow(predicted, StructType(
        [*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def keep_identified(docs: DataFrame, language: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text is in no language: those that are NULL or have no letter.

    Languages are learned from the labels in ``docs`` itself. If those teach none, texts with
    letters are in a language that nobody has named, and stay.
    """
    model = train(docs.where(~held_out("doc_id")), language=language)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return with_language(docs, model).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from four fifths of ``documents`` and predict them for the whole table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out("doc_id")))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
