"""Toxicity scores from class-conditional Kneser-Ney models of how words are spelled.

Two letter models, one learned from toxic and one from ordinary documents,
give each word two likelihoods. Both back off to the counts of all documents
together, so an expression that either class has rarely seen counts for
neither. A toxic document is mostly ordinary words: each of its words is taken
to come from the toxic model with a small probability and from the ordinary
one otherwise. A document's score compares its log-likelihood under that
mixture with the one under the ordinary model alone, for each of its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.staging import returning_memory, staged

WORDS = re.compile(r"\w+")
ORDER = 6
DISCOUNT = 0.75
#: At most so many labelled documents are learned from, chosen by a hash of their id.
MOST_LABELLED = 100_000
#: How likely a word of a toxic document is to come from the toxic model.
TOXIC_SHARE = 0.01
#: Added to every length, so that one doubtful word does not condemn a very short text.
NEUTRAL_WORDS = 20
REMEMBERED_WORDS = 200_000
#: Characters of text whose new words are worked out together.
GROUP_CHARS = 500_000
CLASSES = ("toxic_0", "toxic_1", "ordinary_0", "ordinary_1")  # in two halves, each to test what the other taught
COUNTS = "n long, " + ", ".join(f"{k} long" for k in CLASSES)


def _strings(word: str) -> list[str]:
    """Each letter of a word and its end, after the ORDER - 1 letters before it."""
    spelled = "^" * (ORDER - 1) + word + "$"
    return [spelled[i:i + ORDER] for i in range(len(word) + 1)]


@returning_memory
def _word_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count words in all texts and in those of each class and half."""
    def table() -> pd.DataFrame:
        parts = [pd.DataFrame({"word": pd.Series(list(c), dtype="str"), "n": list(c.values())}).assign(
            **{k: list(c.values()) if i in kinds else 0 for i, k in enumerate(CLASSES)}) for kinds, c in counts.items()]
        return pd.concat(parts) if parts else pd.DataFrame({"word": pd.Series([], dtype="str"), **{k: [] for k in ("n", *CLASSES)}})

    counts = defaultdict(Counter)  # by the classes that a text is labelled with, mostly one or none
    for frame in frames:
        for text, kinds in zip(frame.text, frame.kinds):
            counts[tuple(kinds)].update(WORDS.findall(text.lower()))
        if sum(map(len, counts.values())) > REMEMBERED_WORDS:
            yield table()
            counts.clear()
    yield table()


@returning_memory
def _letter_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split counted words into counted strings of letters."""
    for frame in frames:
        places: dict[str, int] = {}
        split = [[places.setdefault(s, len(places)) for s in _strings(word)] for word in frame.word]
        at, sizes = np.array([i for word in split for i in word], dtype=np.int64), [len(word) for word in split]
        sums = {k: np.bincount(at, np.repeat(frame[k].to_numpy(), sizes), len(places)).astype(np.int64) for k in ("n", *CLASSES)}
        yield pd.DataFrame({"letters": pd.Series(list(places), dtype="str"), **sums})


def _shared_counts(letters: DataFrame) -> DataFrame:
    """The counts behind the shared likelihood of those ``letters`` (letters, n, taught) that a class taught.

    Returns these strings and all their endings as hashes: key, and ending for
    the string without its first letter. n is how often a string was
    seen or, for an ending, how many different letters were seen before it;
    total and kinds are the sum and number of n over all strings that differ
    in the last letter only.
    """
    shorter = F.expr("substring(letters, 2)")
    endings = (letters.select("taught", "n", F.expr(f"explode(transform(sequence(1, {ORDER}), i -> substring(letters, i)))").alias("letters"))
               .groupBy("letters").agg(F.max("taught").alias("taught"), F.sum("n").alias("n")))
    seen = F.when(F.length("letters") == ORDER, F.col("n")).otherwise(0)
    counted = (endings.select(F.explode(F.array(F.struct("letters", "taught", seen.alias("n")),
                                                F.struct(shorter.alias("letters"), F.lit(False).alias("taught"), F.lit(1).cast("long").alias("n")))))
               .select("col.*").where("letters != ''").groupBy("letters").agg(F.max("taught").alias("taught"), F.sum("n").alias("n")))
    context = Window.partitionBy(F.expr("substring(letters, 1, length(letters) - 1)"))
    return (counted.withColumn("total", F.sum("n").over(context)).withColumn("kinds", F.count("*").over(context)).where("taught")
            .select(F.length("letters").alias("size"), F.xxhash64("letters").alias("key"), F.xxhash64(shorter).alias("ending"), "n", "total", "kinds"))


def _smoothed(counts: pd.DataFrame) -> pd.Series:
    """Interpolated Kneser-Ney probability of the last letter of the longest strings of ``_shared_counts``, by key."""
    shorter = None
    for _, level in counts.groupby("size"):
        if shorter is None:
            likely = level.n / level.total
        else:
            likely = (np.maximum(level.n - DISCOUNT, 0) + DISCOUNT * level.kinds * shorter.reindex(level.ending).to_numpy()) / level.total
        shorter = pd.Series(likely.to_numpy(), index=level.key.to_numpy())
    return shorter


@dataclass
class LetterRatios:
    """Log of toxic over ordinary likelihood by the hash of a string of letters, in the order of the hashes."""

    keys: np.ndarray
    ratios: np.ndarray

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratios, and which of the keys are known."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ratios[at], 0.0), known


def letter_ratios(strings: pd.DataFrame, toxic: np.ndarray, ordinary: np.ndarray, shared: np.ndarray) -> LetterRatios:
    """Ratios of ``strings`` (key, context) from their counts in both classes and their ``shared`` likelihoods.

    Both classes back off to the shared likelihoods. The key of a context
    holds for letters that neither class has seen after it.
    """
    contexts, at = np.unique(strings.context.to_numpy(), return_inverse=True)
    logs, rests = [], []
    for n in (toxic, ordinary):
        total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, n > 0, len(contexts))
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[at] + rest[at] * shared))
        rests.append(np.log(rest))
    keys = np.concatenate([strings.key.to_numpy(), contexts])
    ratios = np.concatenate([logs[0] - logs[1], rests[0] - rests[1]])
    order = np.argsort(keys)
    return LetterRatios(keys[order], ratios[order].astype(np.float32))


def _hashes(strings: Iterable[str]) -> np.ndarray:
    """The hashes that Spark's xxhash64 gives."""
    return np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in strings], dtype=np.uint64).view(np.int64)


class WordRatios(dict):
    """Log of toxic over ordinary likelihood by word, worked out when first asked for."""

    def __init__(self, letters: LetterRatios):
        super().__init__()
        self.letters = letters
        self.older: dict[str, float] = {}  # words known before, of which those that come again are kept

    def learn(self, words: Iterable[str]) -> None:
        """Work out the ratios of many words at once from those of their strings, each looked up once."""
        words = set(words).difference(self)
        again = words.intersection(self.older)
        self.update(zip(again, map(self.older.__getitem__, again)))
        if not (words := list(words - again)):
            return
        split = list(chain.from_iterable(map(_strings, words)))
        strings = list(dict.fromkeys(split))
        places = dict(zip(strings, range(len(strings))))
        ratios, known = self.letters.of(_hashes(strings))
        unknown = np.flatnonzero(~known)
        ratios[unknown] = self.letters.of(_hashes(strings[i][:-1] for i in unknown))[0]
        ratios = ratios[np.fromiter(map(places.__getitem__, split), np.int64, len(split))]
        starts = np.cumsum([0] + [len(word) + 1 for word in words[:-1]])
        self.update(zip(words, np.add.reduceat(ratios, starts).tolist()))

    def __missing__(self, word: str) -> float:
        self.learn([word])
        return self[word]

    def of(self, texts: Iterable[str]) -> np.ndarray:
        """How much likelier each text is under the mixture than under the ordinary model, as a log for each word."""
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(WORDS.findall(text.lower()))
            size += len(text)
            if size >= GROUP_CHARS:
                found += self._evidence(waiting)
                waiting, size = [], 0
        return np.array(found + self._evidence(waiting))

    def _evidence(self, texts: list[list[str]]) -> list[float]:
        self.learn(chain.from_iterable(texts))
        ends = np.cumsum([0] + [len(words) for words in texts])
        ratios = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), float, ends[-1])
        evidence = np.logaddexp(np.log1p(-TOXIC_SHARE), np.log(TOXIC_SHARE) + ratios)
        if len(self) > REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        return [float(evidence[a:b].sum()) / (b - a + NEUTRAL_WORDS) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@dataclass
class ToxicityModel:
    letters: LetterRatios
    slope: float
    intercept: float


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly damped logistic regression on one variable."""
    scale = float(x.std()) or 1.0
    design, weights = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(hessian, gradient), -3, 3)
    return float(weights[0] / scale), float(weights[1])


def fit(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from documents (doc_id, text) and their labels (doc_id, toxic 0 or 1).

    Labelled documents teach what tells the classes apart, and all documents
    how common letters are. Null texts and labels teach nothing. If one class has no document, every
    text gets a score under one half.
    """
    spark = documents.sparkSession
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int")
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .select("doc_id", (F.when(F.col("toxic") == 1, 0).otherwise(2) + half).alias("kind"))
              .orderBy(F.xxhash64("doc_id"), "kind").limit(most_labelled))
    # No more than most_labelled rows of two numbers.
    texts = documents.select("doc_id", "text").where("text is not null")
    known = texts.join(F.broadcast(chosen), "doc_id").select("text", "kind")
    kinds = chosen.groupBy("doc_id").agg(F.collect_list("kind").alias("kinds"))
    every = texts.join(F.broadcast(kinds), "doc_id", "left").select("text", F.coalesce("kinds", F.array().cast("array<int>")).alias("kinds"))
    add = [F.sum(k).alias(k) for k in ("n", *CLASSES)]
    words = every.mapInPandas(_word_counts, "word string, " + COUNTS).groupBy("word").agg(*add)
    letters = staged(words.mapInPandas(_letter_counts, "letters string, " + COUNTS).groupBy("letters").agg(*add)
                     .withColumn("taught", F.greatest(*CLASSES) > 0), "letter-counts")
    strings = letters.where("taught").select(F.xxhash64("letters").alias("key"), F.xxhash64(F.substring("letters", 1, ORDER - 1)).alias("context"),
                                             *CLASSES).toArrow().to_pandas()
    toxic, ordinary = [[strings[f"{k}_{i}"].to_numpy() for i in (0, 1)] for k in ("toxic", "ordinary")]
    if not sum(n.sum() for n in toxic) or not sum(n.sum() for n in ordinary):
        return ToxicityModel(LetterRatios(np.array([], dtype=np.int64), np.array([], dtype=np.float32)), 1.0, -5.0)
    shared = _smoothed(_shared_counts(letters.select("letters", "n", "taught")).toArrow().to_pandas()).reindex(strings.key).to_numpy()
    halves = spark.sparkContext.broadcast([letter_ratios(strings, toxic[1 - i], ordinary[1 - i], shared) for i in (0, 1)])

    @returning_memory
    def tested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = [WordRatios(x) for x in halves.value]
        for frame in frames:
            for i, model in enumerate(models):
                rows = frame[frame.kind % 2 == i]
                yield pd.DataFrame({"ratio": model.of(rows.text), "toxic": rows.kind < 2})

    seen = known.mapInPandas(tested, "ratio double, toxic boolean").toArrow().to_pandas()
    halves.unpersist()
    slope, intercept = _logistic(seen.ratio.to_numpy(), seen.toxic.to_numpy().astype(float))
    return ToxicityModel(letter_ratios(strings, sum(toxic), sum(ordinary), shared), slope, intercept)


def score(documents: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """Likelihood from 0 to 1 that a text is toxic; null and empty texts get the model's base rate."""
    held = documents.sparkSession.sparkContext.broadcast(model.letters)
    slope, intercept = model.slope, model.intercept

    @F.pandas_udf("double")
    @returning_memory
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios = WordRatios(held.value)
        for texts in batches:
            x = ratios.of(texts.fillna("")) * slope + intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(x, -500, 500))))

    return likelihood(text)
