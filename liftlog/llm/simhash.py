"""Near-duplicate documents by SimHash fingerprints and a covering code.

The anchors are the words of a perfect one-error-correcting code, so every
32-bit half of a fingerprint lies within one bit of an anchor. Of two
fingerprints at most three bits apart, one half differs in one bit at most.
Copies of each half go to all anchors within that radius plus that threshold,
two bits, so the pair meets at an anchor, and only there is it compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlog.llm.components import connected_components
from liftlog.llm.staging import staged

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint_of(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's shingles of words, in lower case for A to Z; 0 without words."""
    words = text.encode().lower().split()
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)] if words else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a signed long; a null text counts as empty."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts.fillna("")], dtype="int64")

    return simhash(text)


def _flips() -> np.ndarray:
    """For each syndrome of a 32-bit word, the bits to flip to get to the anchors within two bits."""
    table = np.zeros((32, 17), np.uint32)
    for syndrome in range(1, 32):
        pairs = [(1 << j) | (1 << (j ^ syndrome)) for j in range(32) if j < j ^ syndrome]
        table[syndrome] = [1 << syndrome, *pairs]
    table[0, 1:] = 1  # the word is an anchor itself, and bit 0 is free
    return table


def anchors_of(halves: np.ndarray) -> np.ndarray:
    """All anchors within two bits of each 32-bit word, as rows of 17 (some repeated).

    A word is an anchor if the numbers of its set bits, combined by exclusive
    or, give 0. Bit 0 adds nothing to that; the other 31 form the perfect code.
    """
    syndrome = np.zeros(len(halves), np.int64)
    for bit in range(5):
        mask = np.uint32(sum(1 << i for i in range(32) if i >> bit & 1))
        syndrome |= (np.bitwise_count(halves & mask) & 1).astype(np.int64) << bit
    return halves[:, None] ^ _flips()[syndrome]


def _at_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        prints = frame.fingerprint.to_numpy(np.int64)
        for half in (0, 1):
            anchors = anchors_of((prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32))
            repeats = np.zeros(anchors.shape, bool)
            repeats[:, 2:] = anchors[:, 2:] == anchors[:, 1:2]
            keys = anchors.astype(np.int64) | half << 32
            yield pd.DataFrame({"anchor": keys[~repeats], "fingerprint": np.repeat(prints, 17).reshape(-1, 17)[~repeats]})


def _stars(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of fingerprints of one anchor that are linked, each with its first member."""
    left = np.unique(prints).view(np.uint64)  # bits of a negative number are counted without its sign
    while len(left) > 1:
        waiting, members, start = [left[0]], [], left[0]
        left = left[1:]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= max_bits
            if near.any():
                members.append(left[near])
                waiting.extend(left[near])
                left = left[~near]
        if members:
            yield np.concatenate(members).view(np.int64), start.view(np.int64)


def _compare(max_bits: int):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within each anchor; rows come sorted by anchor, and the last one's may go on in the next batch."""
        anchors, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(ends: np.ndarray) -> pd.DataFrame:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                for members, first in _stars(prints[start:end], max_bits):
                    a.append(members)
                    b.append(np.full(len(members), first))
            return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

        for frame in frames:
            anchors = np.concatenate([anchors, frame.anchor.to_numpy(np.int64)])
            prints = np.concatenate([prints, frame.fingerprint.to_numpy(np.int64)])
            ends = np.flatnonzero(np.diff(anchors)) + 1
            if len(ends):
                yield linked(ends)
                anchors, prints = anchors[ends[-1]:], prints[ends[-1]:]
        yield linked(np.array([len(anchors)]))

    return compare


def near_duplicate_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add component_id to rows of (doc_id, fingerprint): the smallest doc_id that links lead to.

    Fingerprints are linked if at most ``max_bits`` (up to 3) bits differ. Equal
    fingerprints are compared once, however many documents share them. Rows
    with a null doc_id still link others.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors are laid out for up to 3 differing bits")
    distinct = staged(fingerprints.where("fingerprint is not null").select("fingerprint").distinct(), "fingerprints")
    meetings = distinct.mapInPandas(_at_anchors, "anchor long, fingerprint long")
    links = meetings.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare(max_bits), "a long, b long")
    joined = staged(connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "_component"}), "components")
    rows = fingerprints.join(joined, "fingerprint", "left").withColumn("_component", F.coalesce("_component", "fingerprint"))
    smallest = rows.groupBy("_component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "_component", "left").select(*fingerprints.columns, "component_id")
