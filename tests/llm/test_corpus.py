"""Corpus operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import bisect
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carelane.llm import fingerprints, hosts, langid, licenses, mixing, packing, pivots, quality, queries, sharding
from carelane.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, syllables="ka lo mi tu re sa"):
    syllables = syllables.split()
    return ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, equal texts, very short, blank, missing and very long ones."""
    rng = np.random.default_rng(5)
    found = []
    for _ in range(25):
        words = _words(rng, int(rng.integers(4, 300)))
        found.append(" ".join(words))
        for share in (0.01, 0.05, 0.3):
            changed = list(words)
            for at in rng.choice(len(words), int(len(words) * share), replace=False):
                changed[at] = "changed" + str(rng.integers(1000))
            found.append(" ".join(changed))
    return [*found, found[0], found[0].upper(), "one", "one two", "ONE  two\n", "", " \n", None, " ".join(_words(rng, 30000)), "The MIT License. été"]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_top_k_equals_full_scan(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-300, 300, 8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)] + [(400, None), (401, [1, None]), (None, [1] * 8), (402, [5])]
    found = pivots.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") % 50 == 0, k=4)
    vectors = {i: np.array(v + [0] * (8 - len(v))) for i, v in rows if i is not None and v is not None and None not in v}
    expected = []
    for q in (q for q in vectors if q % 50 == 0):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:4]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_top_k_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 32)
    # Small partitions stay apart, as those of large tables do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        vectors = np.random.default_rng(8).integers(-300, 300, (400, 8))
        rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
        found = pivots.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") % 5 == 0, k=3).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = []
    for q in range(0, 400, 5):
        best = sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:3]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("scale", [1, 10_000_000])
def test_pivots_rule_out_most_candidates_and_no_match(scale):
    vectors = np.random.default_rng(4).normal(0, 30, (5000, 32)).astype(np.int64) * scale
    vectors[-20:] = vectors[:20]
    table = pivots.PivotTable(vectors[:25], float((vectors.astype(float) ** 2).sum(1).max()))
    far = table.distances(vectors)
    bounds, scores = table.bounds(vectors[:100], far[:, 0], table.places(far)), vectors[:100] @ vectors.T
    assert (bounds >= scores).all()
    assert (bounds >= np.sort(scores, 1)[:, -5:-4]).mean() < 0.5  # most are ruled out


def test_fingerprints_survive_shifts():
    rng = np.random.default_rng(2)
    text, other = (" ".join(_words(rng, 400)) for _ in range(2))
    own, shifted, far, empty, missing, again = fingerprints.fingerprints(pa.array([text, "new words " + text, other, "", None, text]))
    assert own == again and empty == missing == ""
    assert fingerprints.containment(own, shifted) > 0.95
    assert fingerprints.containment(own, far) < 0.1
    assert fingerprints.containment(own, "") == 0 and fingerprints.containment("", "") == 1


def test_shards_are_even_with_a_hot_key(spark):
    rows = [(i, 5 if i % 3 == 0 else i * 7919 % 100003, 1 + i % 50) for i in range(6000)]
    found = sharding.shard_by_size(spark.createDataFrame(rows, "id long, key long, size long"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 6000 and sizes.max() < 1.05 * sizes.mean() and sizes.min() > 0.95 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert sharding.shard_by_size(spark.createDataFrame([], "id long, key long, size long"), 8).count() == 0
    more = spark.createDataFrame([(i, i, 5, "own", "own") for i in range(50)], "id long, key long, size long, first string, piece string")
    assert {(r.first, r.piece) for r in sharding.shard_by_size(more, 4).collect()} == {("own", "own")}


def test_licence_templates(spark):
    templates = (licenses.Template("a", "under the [ very open ] license {2} now"), licenses.Template("b", "license"))
    texts = ["Under the LICENSE now", "under the very open license of old now", "under the very license now", "under the license one two three now", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(m.label, m.first_word, m.words) for m in r.matches] for r in licenses.find_licenses(docs, templates).collect()}
    assert found == {0: [("a", 0, 4), ("b", 2, 1)], 1: [("a", 0, 8), ("b", 4, 1)], 2: [("b", 3, 1)], 3: [("b", 2, 1)], 4: [], 5: []}
    with pytest.raises(ValueError):
        licenses.find_licenses(docs, (licenses.Template("c", "[ all optional ]"),))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), ("a", "b", "c", None)[0 if i % 2 else i % 4]) for i in range(400)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), (3, 1, 2), 1.5, 2.0).toPandas()
    assert found["size"].tolist() and len(found) == 400 and (found.taken <= 2 * found["size"]).all()
    by_target = found.groupby("target").agg({"taken": "sum", "source_size": "first"})
    assert (abs(by_target.taken - by_target.index) <= 0.5).all() and (by_target.index <= 2 * by_target.source_size).all()
    assert abs(by_target.index.values.sum() - 1.5 * found["size"].sum()) < 1e-6


def test_packing_round_trip(spark, texts):
    docs = spark.createDataFrame(list(enumerate([*texts, "it's 12½ <|endoftext|> ÉTÉ á 你好 x y"])), "doc_id long, text string")
    pieces = packing.token_pieces(docs, capacity=512, with_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids: dict = {}
    for row in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids.setdefault(row.doc_id, [])) and row.ids_crc32 == zlib.crc32(row.ids)
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    packed = packing.pack(pieces.drop("ids"), capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in packed.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 512
    assert len(packed) == pieces.count() and packed.sequence_id.nunique() <= 1.1 * packed.length.sum() / 512 + 1


def test_token_ids_equal_the_tokenizers(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found: dict = {}
    for row in packing.token_pieces(docs, with_ids=True).orderBy("doc_id", "piece").collect():
        found.setdefault(row.doc_id, []).append(row.ids)
    for row in docs.collect():
        assert np.frombuffer(b"".join(found[row.doc_id]), "<u4").tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]


def test_packing_needs_no_more_sequences_than_piece_by_piece(spark):
    lengths = np.random.default_rng(6).integers(1, 101, 3000).tolist()
    pieces = spark.createDataFrame([(i, n, "own") for i, n in enumerate(lengths)], "id long, length long, salt string")
    packed = packing.pack(pieces, capacity=100)
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 100) - length)
    assert packed.select("sequence_id").distinct().count() == len(gaps)
    assert packed.columns == ["id", "length", "salt", "sequence_id", "offset"] and {r.salt for r in packed.collect()} == {"own"}


def test_language_models_separate_made_up_languages(spark):
    rng = np.random.default_rng(9)
    kinds = {"aa": "ka lo mi tu", "bb": "ster ung sch ein"}
    rows = [(i, " ".join(_words(rng, 40, kinds[lang])), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "12 %%", None), (1002, "\U0001f600", None)], docs.schema)
    found = docs.unionByName(odd).select("doc_id", "lang", langid.language(model, "text").alias("x")).select("doc_id", "lang", "x.*").collect()
    assert all(r.language == (r.lang or "und") and 0 <= r.score <= 1 and r.accepted == (r.lang is not None) for r in found)
    assert {r[0] for r in docs.select(langid.language(langid.train(docs.limit(0)), "text")["language"]).collect()} == {"und"}


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and n_chars >= 200")
    for left_out in ("en", "de"):
        model = langid.train(docs.where(F.col("lang") != left_out))
        accepted = langid.language(model, "text")["accepted"].cast("int")
        share = {r[0]: r[1] for r in docs.groupBy(F.col("lang") == left_out).agg(F.avg(accepted)).collect()}
        assert share[True] < 0.1 and share[False] > 0.99, share


@pytest.mark.parametrize("few", [1, 2, 10])
def test_a_language_with_few_texts_follows_the_same_rule(spark, few):
    """Texts of made-up words: a rare language is recognised, and does not let in what nobody has learned."""
    rng = np.random.default_rng(few)
    kinds = {"aa": "ka lo mi tu", "bb": "ster ung sch ein"}
    rows = [(i, " ".join(_words(rng, 60, kinds[lang])), lang) for i, lang in enumerate(["aa"] * 200 + ["bb"] * few)]
    model = langid.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(lang, " ".join(_words(rng, 60, kinds[lang]))) for lang in ("aa", "bb") for _ in range(20)]
    new += [("other", " ".join(_words(rng, 60, "qyx vwz pfj hgd"))) for _ in range(20)] + [("other", "\u4f60\u597d" * 50)]
    found = spark.createDataFrame(new, "lang string, text string").select("lang", langid.language(model, "text").alias("x")).select("lang", "x.*").collect()
    assert all(r.language == r.lang for r in found if r.lang != "other")
    assert all(r.accepted == (r.lang != "other") for r in found if r.lang != "bb" or few == 10)


def test_quality_finds_held_out_junk(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(w + ("%%" if i % 4 == 0 else "") for w in _words(rng, 60)), "en", f"s{i % 5}", 1) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None, None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    found = docs.select("doc_id", quality.quality(quality.train(docs, labels), "text", "source", "lang").alias("x")).select("doc_id", "x.*").collect()
    assert all(r.accepted == (r.doc_id % 4 != 0) for r in found)
    for one_kind in (labels.limit(0), labels.where("quality = 1")):
        nothing = quality.train(docs, one_kind)
        assert docs.where(quality.quality(nothing, "text", "source", "lang")["accepted"]).count() == 601
    few = quality.train(docs, labels.where("doc_id < 16"))
    found = docs.where("doc_id < 600").select("doc_id", quality.quality(few, "text", "source", "lang").alias("x"))
    assert found.where("(doc_id % 4 != 0) = x.accepted").count() > 550


def test_few_labels_count_in_a_large_table(spark):
    """Made-up texts, every fourth of them junk; only 120 of 800,000 have a label."""
    word = F.concat(F.lit("kalo"), F.col("id") % 97, F.when(F.col("id") % 4 == 0, "%%").otherwise(""))
    docs = spark.range(800_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", word, F.lit("mitu resa"), word).alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)], "doc_id long, quality int")
    found = docs.where("doc_id >= 799000").select("doc_id", quality.quality(quality.train(docs, labels), "text", "source", "lang").alias("x"))
    assert all(r.x.accepted == (r.doc_id % 4 != 0) for r in found.collect())


def test_hosts_spread_trust_and_distrust(spark):
    urls = ["http://good.org/a", "HTTP://News.net/x?q=://", "http://bad.com/", "http://spam.net/", "http://alone.net", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("good.org", "news.net"), ("spam.net", "bad.com"), ("spam.net", "spam.net")], "source string, target string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("com", "/", "block"), ("good.org", "/b", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, links, rules).collect()}
    assert found == {
        0: ("good.org", "/a", "org/", "allow"),
        1: ("news.net", "/x", None, "allow"),
        2: ("bad.com", "/", "com/", "block"),
        3: ("spam.net", "/", None, "block"),
        4: ("alone.net", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_pipeline_stages_keep_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= before
        docs, before = kept, kept.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_packed_sequences_hold_their_tokens(spark, texts):
    docs = spark.createDataFrame([(i, text, "en", "s", 1) for i, text in enumerate(texts)], DOCUMENTS)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {i: np.frombuffer(b"".join(own.ids), "<u4").tolist() for i, own in packed.groupby("doc_id")}
    assert found == {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in enumerate(texts)}
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 4096


def test_rows_without_an_id_of_their_own_stay(spark):
    """Made-up documents: two without an id, two that share one, an exact copy, and a near copy without an id."""
    rng = np.random.default_rng(8)
    a, b, c, d, e = (" ".join(_words(rng, 80)) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (1, e), (None, e + " more")]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [r.text.removesuffix(" more") for r in kept.collect()]
    assert sorted(found) == sorted([a, b, c, d, e])
    assert {r.text for r in corpus_pipeline.mix_sources(spark, docs.limit(4), "").collect()} == {a, b, c, d}


def test_stages_keep_columns_of_any_name(spark):
    rng = np.random.default_rng(12)
    rows = [(i, " ".join(_words(rng, 60)), "en", "s", 1, "own", "own", "own") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCUMENTS + ", key string, copy string, row string")
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {(r.key, r.copy, r.row) for r in kept.collect()} == {("own", "own", "own")}


def test_held_out_languages(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
