"""Spelling variants of a corpus's words by a bit-sliced position index.

For each position and letter a bitset tells which words of a shard have that
letter there. A word is looked up by following its letters through these
bitsets, all words of the shard at once: one set holds the words that agree so
far, others those with one letter replaced, added or left out so far, whose
next letter stands at the same or a neighbouring position.

Words one edit apart agree in their first or in their last half. Shards gather
words by these halves, so no word is looked up among the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.blocks import dealt_in_blocks
from liftlog.llm.staging import staged

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is taken for a misspelling of one that is so many times as frequent.
RATIO = 5
#: Words of a shard on average, and of a block at most on average.
SHARD_WORDS = 4096
BLOCK_WORDS = 8192
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000
# Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z become lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def vocabulary(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences, as (word, n).

    A word is an unbroken run of letters. Null and empty texts have none.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()

        def handed_on() -> pd.DataFrame:
            kept = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
            counts.clear()
            return pd.DataFrame(kept, columns=["word", "n"])

        for frame in frames:
            for text in frame.text:
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > HELD_WORDS:
                    yield handed_on()
        yield handed_on()

    found = documents.select("text").mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _bitsets(rows: np.ndarray, bits: np.ndarray, count: int, words: int) -> np.ndarray:
    """``count`` bitsets over ``words`` words; bit ``bits[i]`` is set in bitset ``rows[i]``."""
    sets = np.zeros((count, -(-words // 64)), np.uint64)
    np.bitwise_or.at(sets, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64))
    return sets


def near_in_shard(words: list[str], shorter: int, first_half: bool, blocks: np.ndarray | None = None) -> np.ndarray:
    """Bitsets, one row a word, of the words exactly one edit away.

    All words have ``shorter`` letters or one more; two of the longer kind are
    not compared. ``first_half`` asks for pairs that agree in their first
    ``shorter // 2`` letters, otherwise for the rest. With ``blocks``, words of
    the same block aren't compared either.
    """
    size = len(words)
    codes = np.array(words, f"U{shorter + 1}").view(np.uint32).reshape(size, -1).astype(np.int64)
    places = np.arange(shorter + 1)
    keys, at = np.unique((places << 21 | codes).ravel(), return_inverse=True)
    # The last bitset is empty: no word has that letter there.
    index = np.concatenate([_bitsets(at, np.repeat(np.arange(size), shorter + 1), len(keys), size), np.zeros((1, -(-size // 64)), np.uint64)])

    def having(of: np.ndarray, place: int, shift: int) -> np.ndarray:
        """Words with the letter that each of ``of`` has at ``place`` at the place ``shift`` further on."""
        wanted = (place + shift) << 21 | codes[of, place]
        found = np.searchsorted(keys, wanted)
        found[(wanted < 0) | (keys[np.minimum(found, len(keys) - 1)] != wanted)] = len(keys)
        return index[found]

    long = codes[:, shorter] > 0
    among = _bitsets(long.astype(int), np.arange(size), 2, size)
    near = np.zeros((size, index.shape[1]), np.uint64)
    for is_long in (False, True):
        of = np.flatnonzero(long == is_long)
        none = np.zeros((len(of), index.shape[1]), np.uint64)
        same, replaced, added, left_out = ~none, none, none, none
        start = same
        for place in range(shorter + is_long):
            here = having(of, place, 0)
            if is_long:
                left_out = (left_out & having(of, place, -1)) | same
            else:
                replaced = (replaced & here) | (same & ~here)
                added = (added | same) & having(of, place, 1)
            same = same & here
            if place + 1 == shorter // 2:
                start = same
        found = left_out & among[0] if is_long else (replaced & among[0]) | ((added | same) & among[1])
        near[of] = found & start if first_half else found & ~start
    if blocks is not None:
        other = _bitsets((blocks == blocks.max()).astype(int), np.arange(size), 2, size)
        near &= other[(blocks != blocks.max()).astype(int)]
    return near


def _looked_up(shard: pd.DataFrame) -> pd.DataFrame:
    """Each word's number of near words in the shard, and the most frequent of them."""
    shard = shard.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, counts = shard.word.tolist(), shard.n.to_numpy()
    blocks = shard.block.to_numpy() if shard.low[0] != shard.high[0] else None
    near = near_in_shard(words, int(shard.shorter[0]), bool(shard.first_half[0]), blocks)
    total = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
    of = np.flatnonzero(total)
    # Bits are in the order wanted, so the first one set is the most frequent word.
    part = (near[of] != 0).argmax(axis=1)
    bits = near[of, part]
    first = part * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))
    return pd.DataFrame({"word": [words[i] for i in of], "n_near": total[of], "form_n": counts[first], "form": [words[i] for i in first]}, dtype=object)


def near_words(words: DataFrame) -> DataFrame:
    """Of distinct ``words`` (word, n): how many others are one edit away, and the most frequent one.

    Returns (word, n_near, form, form_n) for words that have any; of equally
    frequent ones the first in code-point order counts.
    """
    shards = F.ceil(F.lit(words.count()) / SHARD_WORDS)
    length = F.char_length("word")
    halves = F.array(F.struct(F.lit(True).alias("first_half"), F.expr("left(word, shiftright(shorter, 1))").alias("half")),
                     F.struct(F.lit(False).alias("first_half"), F.expr("right(word, shorter - shiftright(shorter, 1))").alias("half")))
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    rows = rows.select("word", "n", "shorter", F.explode(halves).alias("of"))
    shard = F.struct("shorter", "of.first_half", F.pmod(F.xxhash64("of.half"), shards).alias("part"))
    rows = rows.select("word", "n", "shorter", "of.first_half", shard.alias("shard"))
    cells = dealt_in_blocks(rows, rows.groupBy("shard").agg(F.count("*").alias("size")), ["shard"], F.col("word"), BLOCK_WORDS)
    found = cells.groupBy("shard", "low", "high").applyInPandas(_looked_up, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to; each round doubles the steps taken."""
    roots = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while roots.where("moved").take(1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
    return roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group distinct ``words`` (word, n) with what they are probably misspelt from.

    A word's form is the most frequent word one edit away, if that is at least
    ``ratio`` times as frequent, else null. Its root is where forms lead in the
    end, the word itself without one. Adds n_near, the number of words one edit
    away, and form_n, the form's n. Null words are left out.
    """
    words = staged(words.where("word is not null").select("word", "n"), "vocabulary")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    near = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
                              F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    rooted = near.join(_roots(near.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
