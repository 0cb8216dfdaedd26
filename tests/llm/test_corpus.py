"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from liftlog.llm import bpe, line_dedup, main_text, merkle, nearest, packing, simhash, suffix_dedup, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCUMENTS = "doc_id long, text string, line string, hash string"
LINES = [f"line number {i} of the made up text" for i in range(12)]
ODD = ["", None, " \n\n ", "ΑΣ İstanbul 漢字 é 😀", "<|endoftext|> it's", "a\x1cb", "x" * 5000]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCUMENTS)


def test_tokens_match_the_library():
    from tokenizers import Tokenizer
    library, texts = Tokenizer.from_file(VOCABULARY), [t or "" for t in ODD] + LINES
    ours = bpe.TrieEncoder(VOCABULARY).encode_batch(texts)
    for text, ids in zip(texts, ours):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_that_keep_coming_are_encoded_once(monkeypatch):
    texts = [f"again x{i}yz " + "ab" * 150 * (i == 3) for i in range(20)]  # made up, one with a very long word
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 4)
    monkeypatch.setattr(bpe, "TRIE_CHARS", 1)
    ours, learned = bpe.TrieEncoder(VOCABULARY), []
    monkeypatch.setattr(ours, "learn", lambda words, learn=ours.learn: learned.extend(words := list(words)) or learn(words))
    found = [np.frombuffer(x, "<i4").tolist() for x in ours.encode_batch(texts)]
    assert found == [ours.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert learned.count("again") == 1


def test_every_latin_letter_matches_the_library():
    from tokenizers import Tokenizer
    library, letters = Tokenizer.from_file(VOCABULARY), [chr(c) for c in range(0x250)]
    texts = [text for c in letters for text in (c, f"a{c}b", f"{c}bc 1{c}")]
    for text, ids in zip(texts, bpe.TrieEncoder(VOCABULARY).encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_decoding_matches_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    ids = spark.createDataFrame([(t,) for t in ODD + LINES], "text string").select("text", bpe.encode(F.col("text"), VOCABULARY).alias("ids"))
    for row in ids.withColumn("decoded", bpe.decode(F.col("ids"), VOCABULARY)).collect():
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_packing_places_every_piece_without_gaps(spark):
    docs = _documents(spark, ODD + LINES * 3)
    rows = packing.pack(packing.token_pieces(docs, VOCABULARY, 64), 64).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD) + 36))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), VOCABULARY)).count() == 0


def test_two_smaller_pieces_replace_one():
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_repeated_lines(spark):
    docs = _documents(spark, ["\n".join(LINES[:5]), "new\n" + "\n".join(LINES[1:5]) + "\nend", None, "", "\n".join(LINES[:2])])
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(5)] == ["\n".join(LINES[:5]), "new\nend", None, "", "\n".join(LINES[:2])]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_near_duplicate_groups(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = base + [b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (1, 3, 4)] + base[:3] + [0, 0]
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                groups = [new if g == old else g for g in groups]
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups))


def test_repeated_strings(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdé ") for _ in range(90))
    texts = ["head " + passage, passage[:70] + " other", passage + passage, "short", None, "aé" * 60, "aé" * 40]
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(_documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_a_phrase_in_many_texts_is_dealt_in_small_parts(spark, monkeypatch):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase, passage = noise(40), noise(80)
    texts = [noise(60) + phrase + noise(60) + passage * (i % 9 == 0) for i in range(90)]
    docs = _documents(spark, texts)
    whole = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1500)
    parts = suffix_dedup.shared_stretches(docs.select("doc_id", "text")).select("key", "stretch").distinct()
    assert parts.groupBy("key").agg(F.sum(F.octet_length("stretch")).alias("size")).agg(F.max("size")).first()[0] <= 1500
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_strings(docs).collect()} == whole
    assert [i for i, text in enumerate(texts) if whole[i] != text.encode()] == list(range(9, 90, 9))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 8))
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [None] * 8)]
    found = nearest.nearest(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 50 == 0).collect()
    units, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for query in range(0, 300, 50):
        best = [i for i in np.argsort(-(units @ units[query]), kind="stable") if i != query][:5]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 30 and hits >= 27


def test_searches_reach_groups_without_an_entry_vector(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ENTRIES", 8)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((30, 16)), 40, axis=0) + 0.01 * rng.standard_normal((1200, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = nearest.nearest(table, F.col("id") % 40 == 0).collect()
    assert len(found) == 150 and all(r.vec_id // 40 == r.query_id // 40 for r in found)


def test_fingerprints_tell_edits_from_other_texts():
    text = "\n".join(LINES)
    same, edited, other = map(merkle.fingerprint_of, (text, text.replace("number 4", "number four"), "something else entirely"))
    assert merkle.likeness_of(same, merkle.fingerprint_of(text)) == 1
    assert 0.5 < merkle.likeness_of(same, edited) < 1 and merkle.likeness_of(same, other) < 0.1
    assert merkle.edited_paragraphs_of(same, edited) == [4]


def test_main_text():
    page = ('<html><nav><a>menu</a></nav><div class="ad">buy this now</div><div><h2>Title &amp; more</h2><p>One  <b>two</b>\nthree.'
            '<script>var x = "</p>"</script></p><ul><li>four</li></ul></div><div class="comments">first</div><footer>foot</footer>')
    assert main_text.extract(page, main_text.Weights({}, {})) == "Title & more\n\nOne two three.\n\nfour"
    assert main_text.extract("", main_text.Weights({}, {})) == ""


def test_names_of_whole_pages_forbid_no_article():
    text, rest = "<p>One two three.</p><p>Four five.</p>", '<div class="comments"><article class="comment">first</article></div>'
    for page in (f'<body class="has-sidebar">{text}{rest}</body>', f'<article class="post category-social">{text}</article>{rest}',
                 f'<main class="single comments-open">{text}{rest}</main>', f"<form><nav>menu</nav><article>{text}</article></form>{rest}"):
        assert main_text.extract(page, main_text.Weights({}, {})) == "One two three.\n\nFour five.", page


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(2)  # "grubnak" stands in for an insult, made up for the test
    texts = [" ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat"], k=30) + ["grubnak"] * (i % 4 == 0)) for i in range(200)]
    docs = _documents(spark, texts)
    model = toxicity.fit(docs, docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(docs, F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(120, 200))


def test_unlabelled_documents_teach_how_common_a_word_is(spark):
    # "zorvex" stands in for a name and "grubnak" for an insult, both made up for the test
    texts = ["the cat sat on a mat " * 3 + ("grubnak zorvex" if i % 4 == 0 else "") for i in range(80)]
    labelled, more = _documents(spark, texts), _documents(spark, texts + ["zorvex sat on the mat"] * 400)
    labels = labelled.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    few, many = (toxicity.WordRatios(toxicity.fit(docs, labels).letters) for docs in (labelled, more))
    assert many["zorvex"] < few["zorvex"] - 1
    assert many["grubnak"] >= few["grubnak"]


def test_texts_are_cut_once_when_results_are_filtered(spark):
    passage = " a made up passage of more than fifty bytes that all of the documents have"
    docs = spark.createDataFrame([(1, "ĩ" + passage), (2, "x é" + passage + " end"), (3, passage)], "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_strings(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    # The first letters share their second byte, which goes with the passage; so what is left of the é goes too.
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "ĩ" + passage, 2: "x  end"}
