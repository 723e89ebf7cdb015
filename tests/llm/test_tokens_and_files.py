"""Encoding, packing, files, archives, shards and languages: round trips and exact checks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quadrangle.llm import archives, language_id, packing, sharding, token_store, word_tokens
from quadrangle.llm.tokenizing import encode, tokenizer_file


@pytest.fixture(scope="module")
def byte_ids(odd_texts):
    """Each text's ids as the tokenizers library gives them, with the end id."""
    own = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return {i: np.array(own.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in odd_texts}


def test_encoder_gives_the_library_ids():
    path = tokenizer_file("byte_bpe_50k.json")
    own, rng = Tokenizer.from_file(path), random.Random(1)
    parts = ["a", " ", "  ", "\n", "'s", "'re", "'S", "é", "é", "中", "²", "!", "<|endoftext|>", "\x1c", " ", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encode(path, text).tolist() == own.encode(text, add_special_tokens=False).ids
    assert len(encode(path, " " * 2_000_000)) > 0


def test_words_round_trip(odd_docs, odd_texts, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    encoded = word_tokens.decode_ids(word_tokens.encode_texts(odd_docs, path, table_words=20), path)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encoded.collect()}
    for i, text in odd_texts:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, own.decode(ids, skip_special_tokens=False))
    assert word_tokens.encode_texts(no_docs, path).count() == 0


def test_packing(odd_docs, odd_texts, byte_ids, no_docs):
    placed = packing.pack_documents(odd_docs).toPandas()
    assert sorted(placed.doc_id.unique()) == [i for i, _ in odd_texts]
    for p in placed.itertuples():
        part = byte_ids[p.doc_id][p.start:p.start + p.length]
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        assert p.length == 2048 or p.piece == 0
    assert placed.length.sum() == sum(map(len, byte_ids.values()))
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 2048 and own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    assert packing.pack_documents(no_docs).count() == 0


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(4)
    lengths, counts = np.unique((np.exp(rng.normal(6.4, 1, 20_000)).astype(int) % 2048) + 1, return_counts=True)
    counts = dict(zip(lengths.tolist(), counts.tolist()))
    runs = packing.plan_packing(counts)
    used = {}
    for length, first, n, sequence, offset in runs:
        for k in range(n):
            used.setdefault(sequence + k, []).append((offset, length))
    assert all(o + n == (own + [(None, None)])[k + 1][0] or k == len(own) - 1
               for own in map(sorted, used.values()) for k, (o, n) in enumerate(own))
    assert max(sum(n for _, n in own) for own in used.values()) <= 2048
    assert sum(r[2] for r in runs) == sum(counts.values())
    assert len(used) <= 1.002 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_token_files(spark, odd_docs, byte_ids, no_docs):
    start, want = 0, []
    for i, ids in sorted(byte_ids.items()):
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.store_tokens(odd_docs).collect())) == want
    assert token_store.store_tokens(no_docs).count() == 0


def test_token_file_needs_its_dictionary(spark, odd_docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(odd_docs, path, tokenizer_file("byte_bpe_50k.json"), b"")
    content = bytes(token_store.read_files(spark, path).first().content)
    assert token_store.TokenFile(content, b"").ids(0).tolist() == [0]
    with pytest.raises(ValueError, match="dictionary"):
        token_store.TokenFile(content, b"another")


def test_page_archives(spark):
    # Made-up pages, with payloads that look like record ends and headers.
    html = ["<p>a</p>", "<p>a</p>", None, "", "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n", "é\n" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(9 - i, f"http://x.example/a b?{i}\n" if i else None, h, "x")
                                   for i, h in enumerate(html)], "page_id bigint, url string, html string, name string")
    first, want = {}, []
    for i, h in sorted((9 - i, (h or "").encode()) for i, h in enumerate(html)):
        one = first.setdefault(h, i)
        digest = base64.b32encode(hashlib.sha1(h).digest()).decode()
        want.append((i, len(h), digest, "response" if one == i else "revisit", None if one == i else one))
    assert sorted(map(tuple, archives.archive_pages(pages).collect())) == want
    assert archives.archive_pages(pages.limit(0)).count() == 0


def test_conversion_of_records_without_names(spark, tmp_path):
    """Version 1 archives name no records, so equal payloads are told apart by where they lie."""
    pages = spark.createDataFrame([(i, "http://x.example/", f"<p>{i % 2}</p>") for i in range(6)],
                                  "page_id bigint, url string, html string").coalesce(1)
    archives.write_arc(pages, str(tmp_path / "arc"), version=1)
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).toPandas()
    assert sorted(got["record_type"]) == ["response"] * 2 + ["revisit"] * 4 and got["record_id"].nunique() == 6
    assert set(got["refers_to"].dropna()) == set(got[got["record_type"] == "response"]["name"])


@pytest.mark.parametrize("version", [1, 2])
def test_arc_headers_of_both_versions(version):
    body = b"HTTP/1.1 200 OK\r\n\r\nhello\n\nhttp://not.a.header 1"
    data = archives.arc_version_block(version) + b"\n" + (
        archives.arc_header(version, "http://x.example/", "7", len(body), "19990102") + body + b"\n") * 2
    records = list(archives.parse_arc(io.BytesIO(gzip.decompress(gzip.compress(data)))))
    assert [r[1] for r in records] == [body, body]
    assert archives.warc_timestamp(records[0][0]["Archive-date"]) == "1999-01-02T00:00:00Z"


def test_shards_fit(spark, odd_docs, odd_texts, no_docs):
    limit = 9_000
    docs = odd_docs.unionByName(odd_docs)  # repeated ids spread as well
    got = sharding.assign_shards(docs, limit).toPandas()
    assert len(got) == 2 * len(odd_texts)
    for shard, own in got.groupby("shard"):
        assert own.doc_bytes.sum() == own.shard_bytes.iloc[0] and len(own) == own.shard_rows.iloc[0]
        assert own.doc_bytes.sum() <= limit or (len(own) == 1 and shard[0] == "+")
    assert sharding.assign_shards(no_docs, limit).count() == 0
    written = spark.read.parquet(sharding.write_shards(odd_docs, shard_bytes=limit))
    assert written.count() == len(odd_texts)


def test_written_shards_hold_every_row_once(spark, odd_docs, odd_texts, no_docs):
    """Also rows that repeat an id, and within the limit."""
    docs = odd_docs.unionByName(odd_docs).unionByName(odd_docs)
    for limit in (9_000, 1 << 30):
        written = sharding.read_shards(spark, sharding.write_shards(docs, shard_bytes=limit), docs.schema)
        assert sorted(map(tuple, written.drop("shard").collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
        for shard, own in written.toPandas().groupby("shard"):
            assert sum(len((t or "").encode()) for t in own.text) <= limit or (len(own) == 1 and shard[0] == "+")
    assert sharding.read_shards(spark, sharding.write_shards(no_docs), no_docs.schema).count() == 0


def test_languages_of_unseen_texts(spark, small, no_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language_id.train(docs.where(~language_id.held_out("doc_id")))
    unseen = language_id.with_language(docs.where(language_id.held_out("doc_id")), model).toPandas()
    assert (unseen.lang == unseen.lang_pred).mean() > 0.97 and unseen.score.between(0, 1).all()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!\n"), (4, "the")], "doc_id bigint, text string")
    assert [r.lang_pred for r in language_id.with_language(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language_id.keep_identified(no_docs).count() == 0


@pytest.mark.parametrize("labelled", [False, True])
def test_texts_stay_when_no_language_is_learned(spark, odd_docs, odd_texts, labelled):
    """Also when only held-out rows have a label."""
    lang = F.when(language_id.held_out("doc_id"), "en") if labelled else F.lit(None).cast("string")
    kept = language_id.keep_identified(odd_docs.withColumn("lang", lang))
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in odd_texts if any(map(str.isalpha, t or ""))]


def test_pipeline_packs_texts_without_labels(spark, odd_docs, odd_texts, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i for i, t in odd_texts if t in ("one", "one two", "é è 中文 ²3", "x" * 30_000)} <= packed
    assert packed <= {i for i, t in odd_texts if any(map(str.isalpha, t or ""))}


def test_copies_leave_the_sample_as_it_is(spark):
    rng = random.Random(6)
    texts = [(k, " ".join("".join(rng.choices(letters, k=4)) for _ in range(30)))
             for k, letters in (("x", "abcde"), ("y", "defgh")) for _ in range(20)]
    one, copied = (language_id.train(spark.createDataFrame(texts + texts[:1] * n, "lang string, text string"))
                   for n in (0, 20_000))
    assert copied.languages == one.languages == ["x", "y"]
    assert copied.sizes.tolist() == one.sizes.tolist() and (copied.steps == one.steps).all()


def test_automaton_counts_longest_matches():
    rng = np.random.default_rng(8)
    sample, text = rng.integers(0, 4, 300).astype(np.uint8), rng.integers(0, 5, 2500).astype(np.uint8)
    table = language_id.suffix_automaton(sample, language_id.LETTERS + 1)
    model = language_id.LanguageModel(["x"], np.zeros(1), table.reshape(1, -1), np.array([300.0]))
    want = 0
    for start in range(0, len(text), language_id.SEGMENT):
        part, at = text[start:start + language_id.SEGMENT].tobytes(), 0
        while at < len(part):
            n = 1
            while at + n < len(part) and part[at:at + n + 1] in sample.tobytes():
                n += 1
            at, want = at + n, want + 1
    assert language_id.count_phrases(model, [text])[0, 0] == want


def test_texts_that_share_an_opening(spark):
    """Passages come from all over a text, so a common opening (made up here) doesn't stand for a language."""
    rng = random.Random(9)
    opening = "this made up notice stands at the start of every text in both collections " * 6

    def text(letters):
        return opening + " ".join("".join(rng.choices(letters, k=5)) for _ in range(900))

    rows = [(i, text(letters), lang) for i, (letters, lang) in enumerate([("aeioulmn", "x"), ("krtzvgdu", "y")] * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 80"))
    got = language_id.with_language(docs.where("doc_id >= 80"), model)
    assert got.where("lang_pred = lang").count() == 40
