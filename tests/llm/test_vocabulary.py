"""Spelling variants, similar documents and source divergence against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from liftlog.llm import divergence, shingle_join, spelling

ODD = ["", None, " \n\t ", "one", "One TWO", "ÀÉ ß×÷ Ångström漢字naïve", "a\x1cb\x00c", "word " * 3000, "😀 emoji 😀"]


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [8192, 20])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "SHARD_WORDS", 100)
    rng = random.Random(block)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice((1, 1, 2, 5, 25, 125, 700)) for _ in range(300)}
    rows = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if w != word and _one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 5 * n else None
        assert (rows[word].n_near, rows[word].form, rows[word].form_n) == (len(near), forms[word], counts.get(forms[word]))
    for word in counts:
        last = word
        while forms[last]:
            last = forms[last]
        assert rows[word].root == last
    assert len(rows) == len(counts)


def test_vocabulary_of_whole_texts(spark):
    texts = [*ODD, "Straße straße, STRASSE", "x" * 300 + " Zürich"] * 2
    found = dict(map(tuple, spelling.vocabulary(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), 1, 1).collect()))
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    assert found == Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    empty = spelling.vocabulary(spark.createDataFrame([], "text string"))
    assert spelling.spelling_variants(empty).count() == 0


def _shingles(text: str | None) -> frozenset:
    words = re.sub("[A-Z]", lambda c: c[0].lower(), text or "").encode().split()
    return frozenset(zip(words, words[1:], words[2:])) if len(words) > 2 else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("frequent, list_block, family_block", [(64, 1 << 14, 1 << 20), (0, 7, 900)])
def test_similar_documents(spark, monkeypatch, frequent, list_block, family_block):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "FREQUENT_MEANS", 0)
    monkeypatch.setattr(shingle_join, "LIST_BLOCK", list_block)
    monkeypatch.setattr(shingle_join, "SKETCH_BLOCK", family_block)
    monkeypatch.setattr(shingle_join, "FAMILY_BLOCK", family_block)
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice((9, 60, 200)))]
        for _ in range(12):  # near copies with changed, added and dropped words
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "w1 w2", ""])
            texts += [" ".join(copy)] * rng.choice((1, 1, 3))
    sets = [_shingles(t) for t in texts]
    groups = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and groups[i] != groups[j]:
                groups = [min(groups[i], groups[j]) if g in (groups[i], groups[j]) else g for g in groups]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[-1])], "doc_id long, text string")
    docs = docs.withColumns({"list": F.lit("x"), "component_id": F.lit("y"), "family": F.lit(1)})
    rows = {r.doc_id: r for r in shingle_join.similar_documents(docs).collect()}
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, groups)]
    assert rows[None].component_id is None
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def _expected_divergence(rows, least, top):
    counts, having = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in having[lang].items() if n >= least]
        own = {s: [c[t] for t in kept] for (of, s), c in counts.items() if of == lang}

        def shares(found):
            return [1 + 10 ** 9 * (n + 5) // (sum(found) + 5 * len(kept)) for n in found]

        usual = shares([sum(n) for n in zip(*own.values())])
        for source, found in own.items():
            pairs = [(-sum(abs(p - q) for p, q in zip(shares(found), shares(own[s]))), s.encode()) for s in own if s != source]
            terms = [(q - p, t.encode()) for t, n, p, q in zip(kept, found, shares(found), usual) if n and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked))


@pytest.mark.parametrize("shard", [1 << 21, 16])
def test_source_divergence(spark, monkeypatch, shard):
    monkeypatch.setattr(divergence, "SHARD_COUNTS", shard)
    rng = random.Random(2)
    words = ["the", "The", "naïve", "漢字", "Zürich", "a-b", "x1y", "q_q", "É"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "É", None]), " ".join(rng.choices(words, k=rng.randrange(12)))) for _ in range(200)]
    rows += [("en", "only odd", t) for t in ODD] + [("xx", "alone", "rare"), ("yy", "c", None), ("yy", "d", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = divergence.source_divergence(docs, 5, 3).collect()
    assert sorted(map(tuple, got)) == sorted(_expected_divergence(rows, 5, 3))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np

    counts = [0, 7, 10 ** 12 + 3]
    assert divergence.shares(np.array(counts), 3 * 10 ** 12, 1000).tolist() == [1 + 10 ** 9 * (c + 5) // (3 * 10 ** 12 + 5000) for c in counts]
