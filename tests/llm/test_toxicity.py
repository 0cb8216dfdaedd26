"""Toxicity models against a plain Kneser-Ney model, and what labels may teach. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftlog.llm import jobs, toxicity

DISCOUNT, ORDER = toxicity.DISCOUNT, toxicity.ORDER


def _strings(text):
    for word in text.split():
        spelled = "^" * (ORDER - 1) + word + "$"
        yield from (spelled[i:i + ORDER] for i in range(len(word) + 1))


def _probability(counts: Counter, string: str, shorter) -> float:
    """Textbook interpolated Kneser-Ney for one string of letters."""
    same = {s: n for s, n in counts.items() if s[:-1] == string[:-1]}
    if not same:
        return shorter(string)
    return (max(same.get(string, 0) - DISCOUNT, 0) + DISCOUNT * len(same) * shorter(string)) / sum(same.values())


def _plain_ratio(toxic, ordinary, every, word):
    levels = [Counter(s for t in every for s in _strings(t))]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(s[1:] for s in levels[-1]))

    def shared(string):
        counts = levels[ORDER - len(string)]
        return counts[string] / sum(counts.values()) if len(string) == 1 else _probability(counts, string, lambda s: shared(s[1:]))

    sides = [Counter(s for t in texts for s in _strings(t)) for texts in (toxic, ordinary)]
    return sum(math.log(_probability(sides[0], s, shared) / _probability(sides[1], s, shared)) for s in _strings(word))


def test_word_ratios_equal_a_plain_model(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(90, None), (91, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 30 or doc_id >= 90").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = toxicity.WordRatios(toxicity.fit(docs, labels).letters)
    toxic, ordinary = [[t for i, t in enumerate(texts[:30]) if (i % 3 == 0) == kind] for kind in (True, False)]
    for word in words:
        assert found[word] == pytest.approx(_plain_ratio(toxic, ordinary, texts, word), abs=1e-4), word


def test_labels_of_held_out_documents_change_no_score(spark, scratch_dir):
    texts = ["the cat sat on a mat " * (i % 5) + "grubnak" * (i % 3 == 0) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    toxic = (F.col("doc_id") % 3 == 0).cast("int")
    scores = []
    for name, label in (("true", toxic), ("turned", F.when(held_out, 1 - toxic).otherwise(toxic))):
        docs.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        docs.select("doc_id", label.alias("toxic")).write.parquet(f"{scratch_dir}/{name}/labels.parquet")
        scores.append({r.doc_id: round(r.score, 9) for r in jobs.toxicity_scores(spark, f"{scratch_dir}/{name}").collect()})
    assert scores[0] == scores[1] and len(scores[0]) == 120


def test_one_class_alone_condemns_nothing(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (3, "")], "doc_id long, text string")
    for labels in (docs.limit(0), docs):
        model = toxicity.fit(docs, labels.select("doc_id", F.lit(1).alias("toxic")))
        assert all(r[0] < 0.5 for r in docs.select(toxicity.score(docs, F.col("text"), model)).collect())


def test_repeated_labels_teach_once(spark):
    docs = spark.createDataFrame([(i, "grubnak cat" if i % 2 else "a cat") for i in range(12)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    once, twice = (toxicity.WordRatios(toxicity.fit(docs, x).letters) for x in (labels, labels.union(labels)))
    assert once["grubnak"] == twice["grubnak"]


def test_scores_do_not_depend_on_what_is_remembered(monkeypatch):
    texts = ["grubnak cat " * i + "mat" * (i % 4) for i in range(12)] + ["", "cat"]
    words = sorted({w for t in texts for w in t.split()})
    strings = sorted({s for w in words for s in toxicity._strings(w)})
    keys = toxicity._hashes(strings)
    order = keys.argsort()
    letters = toxicity.LetterRatios(keys[order], (keys[order] % 7 - 3).astype("float32"))
    whole = toxicity.WordRatios(letters).of(texts)
    monkeypatch.setattr(toxicity, "REMEMBERED_WORDS", 2)
    monkeypatch.setattr(toxicity, "GROUP_CHARS", 10)
    worked_out = []
    monkeypatch.setattr(toxicity, "_strings", lambda word, split=toxicity._strings: worked_out.append(word) or split(word))
    assert (toxicity.WordRatios(letters).of(texts) == whole).all()
    assert worked_out.count("cat") == 1  # a word that keeps coming is not forgotten
