"""Each operator on small tables built here, with odd rows, against a plain version of its rule."""

from __future__ import annotations

import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import exact_dedup, language_id, packing, piece_encoding, quality, substring_dedup
from tickerlake.llm import token_store, topk_search, warc
from tickerlake.session import lake_root, new_workspace

COLUMNS = "doc_id long, text string, lang string, doc long, window string"  # the last two clash with inner names


def _words(n: int, seed: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


# Invented texts: nulls, blanks, copies, near copies, a shared passage, a long word and a long text.
_BASE, _PASSAGE = _words(60, 1), _words(20, 2)
TEXTS = [
    None, "", " \n\t", "one", "One two", " ".join(_BASE), "  ".join(_BASE), " ".join([*_BASE[:59], "end"]),
    " ".join(_words(30, 3) + _PASSAGE), " ".join(_PASSAGE + _words(30, 4)), "x" * 5000, " ".join(_words(9000, 5)),
    "Größe é 日本 <|endoftext|> don't 12", "the the the the",
]
ROWS = [(i, t, "en", i, "x") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_copies_and_digests_that_clash(docs, empty):
    plain: dict[str, list] = {}
    for i, t in enumerate(TEXTS):
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1]) for g in plain.values() for _, i in g)
    for digest in (exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)):
        assert sorted(tuple(r)[:4] for r in exact_dedup.find_copies(docs, digest=digest).collect()) == want
    assert exact_dedup.find_copies(empty).count() == 0
    kept = exact_dedup.drop_copies(docs.union(docs.sparkSession.createDataFrame([(None, "one", "en", 1, "x")], COLUMNS)))
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1


def test_repeated_passages_are_cut(docs, empty):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen: set = set()
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
    cut = substring_dedup.cut_repeats(docs)
    want = {i: got[i].kept if got[i].n_removed else t for i, t in enumerate(TEXTS) if got[i].kept or not got[i].n_removed}
    assert cut.columns == docs.columns and {r.doc_id: r.text for r in cut.collect()} == want != dict(enumerate(TEXTS))
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert substring_dedup.cut_repeats(empty).count() == 0


def test_tokens_are_stored_and_packed_whole(spark, docs, empty):
    from tokenizers import Tokenizer

    from tickerlake.llm.tokens import tokenizer_file

    tokenizer = Tokenizer.from_str(tokenizer_file())
    ids = [_tokens(tokenizer, t) for t in TEXTS]
    path = new_workspace(spark, "tokens") + "/ids"
    token_store.write_tokens(docs, path)
    back = sorted(tuple(r) for r in token_store.read_tokens(spark, path).collect())
    assert back == [(i, sum(map(len, ids[:i])), own) for i, own in enumerate(ids)]
    pieces = packing.pack_documents(docs, 512).collect()
    for i, own in enumerate(ids):
        parts = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == i)
        assert sum(n for _, n, _ in parts) == len(own)
        assert all(zlib.crc32(np.array(own[s:s + n], "<u4").tobytes()) == crc for s, n, crc in parts)
    ends: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(empty).count() == 0


def test_search_equals_all_products(spark):
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(0, 0.2, (90, 40)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [None] * 40), (102, [float("nan")] * 40), (None, [0.1] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float))
    want = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(90) if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = topk_search.search(topk_search.whole_vectors(table), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == want


def test_search_repeats_queries_for_each_block_without_a_broadcast(spark):
    table = spark.range(9000).selectExpr("id as vec_id", "array(cast(id % 97 as double), 1D) as vector")
    found = topk_search.search(table, F.col("vec_id") % 100 == 0)
    assert found.count() == 900
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_search_takes_vectors_of_any_length_and_size(spark):
    large, small = 3.0e15, [0.25, -0.5, 0.125]
    vectors = [small, [], [large, 1.0, 0.0], [large, 1.0, 0.001], [-large], [1e300, 1e300], [0.25, -0.5], small, [1.0] * 5]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    limits = (-(2**63), 2**63 - 1)
    whole = [[min(2**63, int(1024 * x // 1)) for x in v] for v in vectors]
    want = []
    for q, query in enumerate(whole):
        scores = [(max(limits[0], min(limits[1], sum(x * y for x, y in zip(query, v)))), i) for i, v in enumerate(whole) if i != q]
        want += [(q, k + 1, i, s) for k, (s, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:4])]
    found = topk_search.search(topk_search.whole_vectors(table), F.lit(True), 4)
    assert sorted(map(tuple, found.collect())) == want
    assert topk_search.search(topk_search.whole_vectors(table.where("false")), F.lit(True)).count() == 0


def test_search_drops_candidates_early():
    random = np.random.default_rng(4)
    vectors = np.floor(200 * random.normal(size=(64, 3000)) * np.where(np.arange(64) % 4, 0.2, 1.0)[:, None])
    left, scores = topk_search.promising(vectors[:, 0], vectors, vectors**2, np.arange(1, 3000), 10)
    products = vectors[:, 0] @ vectors[:, 1:]
    assert len(left) < 300 and set(np.argsort(-products)[:10] + 1) <= set(left)
    assert (scores == products[left - 1]).all()


def test_archives_return_every_page(spark):
    long = "<p>" + "invented page " * 100
    html = [None, "", "é", long, long, long + "!", *(f"<html>{i} {long[:300]}" for i in range(60))]
    pages = spark.createDataFrame([(i, f"http://a.invalid/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = new_workspace(spark, "archives") + "/warc"
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(html) and (got[3].record_type, got[3].refers_to) == ("revisit", 4)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert i == 3 or bytes(got[i].payload) == data


def test_archives_keep_both_payloads_of_a_repeated_page(spark):
    first, second = "<p>" + "invented page " * 100, "<p>" + "another page " * 100
    pages = spark.createDataFrame([(1, "", first), (1, "", second), (2, "", first)], "page_id long, url string, html string")
    path = new_workspace(spark, "archives") + "/warc"
    warc.write_archives(pages, path)
    got = sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect())
    assert got == [(1, "response", 0, second), (1, "revisit", 2, ""), (2, "response", 0, first)]


def test_pieces_vary_and_decode_to_the_text(docs):
    blocks = ["▁", "a▁b ▁ c", "▁▂▃ ▁▁"]  # the character that stands for spaces in pieces
    more = docs.sparkSession.createDataFrame([(100 + i, t, "en", i, "x") for i, t in enumerate(blocks)], COLUMNS)
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs.union(more), dropout=0.3))
    want = {i: t or "" for i, t in enumerate(TEXTS)} | {100 + i: t for i, t in enumerate(blocks)}
    assert {r.doc_id: r.text for r in decoded.collect()} == want
    model = piece_encoding.shared_model(docs.sparkSession).value
    plain, varied = (piece_encoding.PieceEncoder(model, rate, 1) for rate in (0.0, 0.3))
    from sentencepiece import SentencePieceProcessor

    text = "A sentence that was written for this test, 日本."
    assert np.frombuffer(plain.encode(" " + text, 0), "<u2").tolist() == SentencePieceProcessor(model_proto=model).encode(text)
    assert len({varied.encode(text, k) for k in range(4)}) > 1


def test_a_frequent_word_is_cut_anew_at_every_place(spark):
    model = piece_encoding.shared_model(spark).value
    encoder = piece_encoding.PieceEncoder(model, 0.1, 1)
    ids = np.frombuffer(encoder.encode(" considerable\n" * 2000, 0), "<u2")
    ways = [tuple(way) for way in np.split(ids, np.flatnonzero(ids == ids[-1]) + 1)[:-1]]
    assert len(ways) == 2000 and len(set(ways)) > 10
    assert encoder.decode(ids).decode() == " considerable\n" * 2000


def test_words_of_any_length_are_merged_alike(spark):
    from sentencepiece import SentencePieceProcessor

    model = piece_encoding.shared_model(spark).value
    encoder, random = piece_encoding.PieceEncoder(model, 0.2, 1), np.random.default_rng(3)
    for word in (" considerable", "internationalisation", "aaaaaaaaaaaa", "日本語のé"):
        for _ in range(20):
            skips = (random.random(3 * len(word)) < 0.3).tobytes()
            assert encoder._merge(word, skips)[0] == encoder._merge_long(word, skips)
    long = "considerations" * 500
    plain = piece_encoding.PieceEncoder(model, 0.0, 1).encode(" " + long, 0)
    assert np.frombuffer(plain, "<u2").tolist() == SentencePieceProcessor(model_proto=model).encode(long)
    other = piece_encoding.PieceEncoder(model, 0.2, 2)
    assert encoder.encode(long, 5) == encoder.encode(long, 5) != other.encode(long, 5)
    assert encoder.decode(np.frombuffer(other.encode(long, 5), "<u2")).decode() == long


def test_rows_without_an_id_of_their_own_are_packed_once(spark):
    import corpus_pipeline

    other = " ".join(_words(60, 6))
    near = " ".join([*_BASE[:59], "end"])
    rows = [(7, TEXTS[5]), (7, TEXTS[5]), (None, TEXTS[5]), (None, near), (7, other), (None, other), (3, "one")]
    folder = new_workspace(spark, "repeated_ids")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed) == [3, 7, 7]
    assert len({r.ids_crc32 for r in packed}) == 3


def test_the_pipeline_leaves_its_result_only(spark):
    import corpus_pipeline

    folder = new_workspace(spark, "clashing_names")
    rows = [(i, " ".join(_words(40, i)), f"r{i}", i) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, mark int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    def tables():
        return {p.parent for p in Path(lake_root(spark).removeprefix("file:")).rglob("*.parquet") if p.is_file()}

    before = tables()
    packed = corpus_pipeline.run(spark, folder)
    assert {p.name for p in tables() - before} == {"packing"} and packed.count() == 4
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    for stage in (corpus_pipeline.keep_distinct, corpus_pipeline.keep_dissimilar, corpus_pipeline.keep_first_passages):
        kept = stage(spark, kept, folder)
    assert sorted(kept.select("row", "mark").collect()) == [(r, m) for _, _, r, m in rows]


def test_models_learn_from_labels(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}  # two invented languages
    random = np.random.default_rng(2)
    rows = []
    for i in range(200):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(random.choice(list(letters[lang]), 5)) for _ in range(60)]
        rows.append((i, (" " if i % 5 else " $$$ ").join(words), lang))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "aa"), (902, "12 !", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_languages(docs.where("doc_id < 150"))).collect()}
    assert sum(found[i].lang_pred == rows[i][2] for i in range(150, 200)) >= 48
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)], "doc_id long, quality int")
    scores = {r.doc_id: r.predicted for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert sum(scores[i] == int(i % 5 > 0) for i in range(150, 200)) >= 48
    assert quality.score_quality(docs, None).where("predicted = 1").count() == 0
    assert quality.drop_poor(docs, labels).count() < docs.count()
    for unusable in (labels.where("false"), labels.withColumn("doc_id", F.col("doc_id") + 5000)):
        assert quality.drop_poor(docs, unusable).count() == docs.count()


def test_models_learn_from_rows_that_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE", 60)
    monkeypatch.setattr(quality, "SAMPLE", 60)
    rows = [(7, "abc cab bca " * 100, "aa"), (7, "xyz zyx yxz " * 100, "bb")] * 150  # two invented languages
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.learn_languages(docs))
    assert found.where("score > 0").count() == 300 and {r[0] for r in found.select("lang_pred").distinct().collect()} <= {"aa", "bb"}
    labels = spark.createDataFrame([(7, 1)] * 90, "doc_id long, quality int")
    assert 0 < len(quality.learn_quality(docs, labels).labels) <= 120


def test_the_dictionary_has_what_records_share(spark):
    pages = spark.createDataFrame(
        [(i, f"http://a.invalid/{i}", f"<p>page {i} " + " ".join(_words(40, i))) for i in range(300)], "page_id long, url string, html string")
    assert b"WARC-Payload-Digest" in warc.build_dictionary(pages)
    assert warc.build_dictionary(pages.where("false")) == b""


def test_archive_records_of_any_length_are_read_and_a_cut_archive_is_an_error():
    import random

    import zstandard

    records = [random.Random(size).randbytes(size) for size in (0, 1, warc.READ_BYTES, 5 * warc.READ_BYTES, 7)]
    data = b"".join(zstandard.compress(record) for record in records)
    assert list(warc.read_archive(data)) == records
    with pytest.raises(EOFError):
        list(warc.read_archive(data[:-3]))


def test_words_have_the_ids_that_the_tokenizer_gives_the_whole_text():
    from tokenizers import Tokenizer

    from tickerlake.llm.tokens import END_ID, WordEncoder, tokenizer_file

    whole, encoder = Tokenizer.from_str(tokenizer_file()), WordEncoder(tokenizer_file())
    learnt = "*** . it's 3.5% <|endoftext|>.. été İΣ. “A”. 日本。"
    # Letters and marks that have been met need no more normalising and splitting.
    for text, splitter in ((learnt, encoder._tokenizer), ("Étés*** Müller. Straße", None)):
        encoder._tokenizer = splitter
        [ids] = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, END_ID]
