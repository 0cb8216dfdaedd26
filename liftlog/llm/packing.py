"""Best-two-fit packing of token sequences.

How lengths combine into full sequences depends only on how many pieces there
are of each length, and there are no more lengths than a sequence has places.
So the packing is worked out on that short histogram, as patterns with the
number of times each is used, and Spark then deals the pieces to the places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.bpe import TrieEncoder
from liftlog.llm.staging import returning_memory, staged

CAPACITY = 2048
#: Rows of one length are numbered in so many groups, so that a common length is not one task's work.
LANES = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class LibraryEncoder(TrieEncoder):
    """Looks new words up in the tokenizers library, which is quicker when only ids are wanted."""

    def learn(self, words: Iterable[str]) -> None:
        tokenize, letters = self.library.model.tokenize, self.letters.__getitem__
        for word in words:
            tokens = tokenize("".join(map(letters, word.encode())))
            self.known[word] = b"".join([t.id.to_bytes(4, "little") for t in tokens])


_encoders: dict[str, LibraryEncoder] = {}


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document (doc_id, text) and a closing id 0, cut only where over ``capacity``.

    Returns a row per piece: doc_id, piece from 0, its start among the
    document's ids, its length and the CRC-32 of its ids as little-endian
    unsigned 32-bit numbers. A null text counts as empty and gives the closing
    id alone; repeated rows give repeated pieces.
    """
    @returning_memory
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if vocabulary not in _encoders:
            _encoders[vocabulary] = LibraryEncoder(vocabulary)
        for frame in frames:
            rows, step = [], 4 * capacity
            for doc_id, ids in zip(frame.doc_id, _encoders[vocabulary].encode_batch(frame.text.fillna(""))):
                ids += b"\0\0\0\0"
                rows += [(doc_id, at // step, at // 4, len(part := ids[at:at + step]) // 4, zlib.crc32(part))
                         for at in range(0, len(ids), step)]
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_two_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Pack pieces, given as counts by length, into patterns of lengths and how often each is used.

    A sequence starts with the longest piece left and takes the longest that
    fits until none does. Then its smallest piece gives way to two others if
    they fill the room better. While the pieces last, the next sequences would
    come out the same, so they are counted instead of built.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    places, patterns = np.arange(capacity + 1), []

    def longest_up_to() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, places, 0))

    fits = longest_up_to()
    while fits[capacity]:
        taken, room = [], capacity
        while piece := int(fits[room]):
            taken.append(piece)
            room -= piece
            left[piece] -= 1
            if not left[piece]:
                fits = longest_up_to()
        if room and len(taken) > 1:
            smallest = taken[-1]
            wider = room + smallest
            firsts = np.flatnonzero(left[:wider + 1])
            if len(firsts):
                seconds = fits[wider - firsts]
                alone = (seconds == firsts) & (left[firsts] < 2)
                if alone.any():
                    below = np.concatenate([[0], fits])[firsts]
                    seconds = np.where(alone, below, seconds)
                sums = np.where(seconds > 0, firsts + seconds, 0)
                best = int(sums.argmax())
                if sums[best] > smallest:
                    taken[-1:] = int(firsts[best]), int(seconds[best])
                    left[smallest] += 1
                    left[taken[-2:][0]] -= 1
                    left[taken[-1]] -= 1
        needed = Counter(taken)
        more = min(int(left[x]) // n for x, n in needed.items())
        for x, n in needed.items():
            left[x] -= more * n
        patterns.append((taken, 1 + more))
        fits = longest_up_to()
    return patterns


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and more columns).

    No sequence holds more than ``capacity`` ids, and offsets leave no gaps.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces.withColumn("_lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LANES))), "token-pieces")
    sizes = staged(pieces.groupBy("length", "_lane").count(), "piece-lengths")
    # At most one row for each possible length comes to the driver.
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, used, first = [], Counter(), 0
    for pattern, times in best_two_fit(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + times, first, offset))
            used[length] += times
            offset += length
        first += times
    slots = pd.DataFrame(slots, columns=["length", "from_rank", "to_rank", "first_sequence", "offset"], dtype="int64")
    slots = spark.createDataFrame(pa.Table.from_pandas(slots, preserve_index=False))  # Spark reads Arrow without Python workers
    before = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = sizes.select("length", "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    in_lane = F.row_number().over(Window.partitionBy("length", "_lane").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("_rank", in_lane).join(lanes, ["length", "_lane"]).withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
    # The patterns grow with the capacity, not with the pieces.
    placed = ranked.join(F.broadcast(slots), ["length"]).where("_rank >= from_rank and _rank < to_rank")
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("from_rank"))
    return placed.select(*[c for c in pieces.columns if c != "_lane"], "sequence_id", "offset")
