"""Removal of byte strings that earlier documents hold too, by suffix arrays.

Only text that may repeat needs sorting. Each 50-byte string is filed under the
least hash of the short strings in it, so equal strings are filed under equal
keys and neighbouring ones mostly share a key and travel as one stretch of
text. Keys that a single document uses are left out. The stretches of the other
keys are dealt to shards by key, and those of keys with more text than a shard
holds string by string, each by its own hash. Each shard builds its suffix array,
takes neighbours with 50 bytes in common for equal strings, and reports what an
earlier document has as well. Where a key goes on in the next shard, that shard
looks its strings up among the sorted ones before it by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.staging import returning_memory, staged

LENGTH = 50
#: Bytes hashed for a key; every string of LENGTH bytes holds LENGTH - GRAM + 1 of them.
GRAM = 16
#: Bits that note which keys more than one document uses: 32 MB whatever the size of the input.
#: A bit that two keys share lets needless text through to the shards, never too little.
FILTER_BITS = 1 << 28
SHARD_BYTES = 4 << 20
#: Text hashed, and stretches sent on, at once.
BLOCK_BYTES = 1 << 18
#: The least numbers of one byte, two bytes and so on up to eight.
BYTE_VALUES = np.array([1 << 8 * i for i in range(8)], np.uint64)
SPANS = "doc_id long, start long, end long"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,)).astype(np.uint64)


def _string_keys(text: bytes) -> np.ndarray:
    """The key of each string of LENGTH bytes."""
    words = _words(np.frombuffer(text, np.uint8))
    least = (words[:len(text) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(32)
    size, width = 1, LENGTH - GRAM + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    return least


def _stretches(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of runs of strings, and where each run starts, with the end of the last one."""
    count = max(len(text) - LENGTH + 1, 0)
    keys, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at in range(0, count, BLOCK_BYTES):  # a long text needs no more memory than a short one
        found = _string_keys(text[at:at + BLOCK_BYTES + LENGTH - 1])
        runs = np.concatenate([[0], np.flatnonzero(found[1:] != found[:-1]) + 1])
        keys.append(found[runs])
        starts.append(runs + at)
    every, begin = np.concatenate(keys), np.concatenate(starts)
    new = np.concatenate([[True], every[1:] != every[:-1]])[:len(every)]
    return every[new], np.append(begin[new], count)


@returning_memory
def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found, sizes = [np.empty(0, np.uint64)], [np.empty(0)]
        for text in frame.text:
            keys, starts = _stretches(text.encode())
            distinct, place = np.unique(keys, return_inverse=True)
            found.append(distinct)
            sizes.append(np.bincount(place, np.diff(starts) + LENGTH - 1, len(distinct)))
        yield pd.DataFrame({"key": np.concatenate(found).view(np.int64), "size": np.concatenate(sizes).astype(np.int64)})


def _parts(text: bytes, bits: np.ndarray, large: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Key, start and end of each part of a text that other documents may hold too."""
    keys, starts = _stretches(text)
    bit = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
    split = np.isin(keys, large)
    for i in np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1):
        if split[i]:
            for start in range(starts[i], starts[i + 1]):
                digest = hashlib.blake2b(text[start:start + LENGTH], digest_size=8).digest()
                yield int.from_bytes(digest, "little", signed=True), start, start + LENGTH
        else:
            yield int(keys[i].view(np.int64)), int(starts[i]), int(starts[i + 1]) + LENGTH - 1


def _shared_text(shared: Broadcast):
    @returning_memory
    def shared_text(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, large = shared.value
        for frame in frames:
            rows, size = [], 0
            for doc_id, text in zip(frame.doc_id, frame.text):
                text = text.encode()
                for key, start, end in _parts(text, bits, large):
                    rows.append((key, doc_id, start, text[start:end]))
                    size += end - start
                    if size > BLOCK_BYTES:
                        yield pd.DataFrame(rows, columns=["key", "doc_id", "start", "stretch"])
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=["key", "doc_id", "start", "stretch"])

    return shared_text


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions of a text in the order of the suffixes that start there.

    ``words`` holds the eight bytes from each position on. Larsson and
    Sadakane's refinement: suffixes sorted by their first h bytes are sorted by
    2h with the ranks found h bytes on, and only those still tied are sorted again.
    """
    size = len(words)
    order = np.argsort(words)
    places = np.arange(size)
    ranks = np.empty(size + 1, np.uint64)
    ranks[size] = size  # the end comes last, as no byte of the text is greater than its terminator
    members, keys, depth = order, words[order], 8
    while len(places):
        starts = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[members] = np.maximum.accumulate(np.where(starts, places, 0))
        places = places[~(starts & np.append(starts[1:], True))]
        members = order[places]
        keys = ranks[members] << np.uint64(32) | ranks[np.minimum(members + depth, size)]
        by = np.argsort(keys)
        members, keys = members[by], keys[by]
        order[places] = members
        depth *= 2
    return order


def shares_prefix(words: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ``wanted`` positions have LENGTH bytes in common with the suffix before theirs in ``order``.

    ``words`` goes on for 2 * LENGTH positions after the text. Kasai's rule:
    from one position to the next, the common prefix gets shorter by one byte
    at most. So most positions are settled by one a few bytes before them.
    """
    size, step = len(order), 16
    before = np.empty(size, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = size
    common = np.zeros(size, np.int64)

    def compare(at: np.ndarray) -> None:
        at = at[wanted[at] & (common[at] < LENGTH)]
        while len(at):
            differ = words[at + common[at]] ^ words[before[at] + common[at]]
            equal = 8 - np.searchsorted(BYTE_VALUES, differ, "right")
            common[at] += equal
            at = at[(equal == 8) & (common[at] < LENGTH + 16)]

    compare(np.arange(0, size, step))
    while step > 1:
        step //= 2
        at = np.arange(step, size, 2 * step)
        common[at] = np.maximum(common[at - step] - step, 0)
        compare(at)
    return wanted & (common >= LENGTH)


@dataclass
class KnownStrings:
    """Sorted distinct strings of one key and the first document that has each."""

    key: int | None
    strings: np.ndarray
    docs: np.ndarray

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each string stands or belongs, and whether it is there."""
        at = np.searchsorted(self.strings, strings)
        there = at < len(self.strings)
        there[there] = self.strings[at[there]] == strings[there]
        return at, there

    def merged(self, strings: np.ndarray, docs: np.ndarray) -> KnownStrings:
        """These strings and those of later documents, which are sorted too."""
        at, there = self.find(strings)
        return KnownStrings(self.key, np.insert(self.strings, at[~there], strings[~there]), np.insert(self.docs, at[~there], docs[~there]))


def _none_known(key: int | None = None) -> KnownStrings:
    return KnownStrings(key, np.empty(0, f"S{LENGTH}"), np.empty(0, np.int64))


def _shard_repeats(rows: pd.DataFrame, known: KnownStrings) -> tuple[pd.DataFrame, KnownStrings]:
    """Spans to remove from a shard's rows, and the strings of its last key, which may go on in the next shard."""
    later = (rows.doc_id > rows.groupby(["key", "stretch"], sort=False).doc_id.transform("min")).to_numpy()
    copies, rows = rows[later], rows[~later]
    last = int(rows.key.iloc[-1])
    # A key that one document alone still uses has nothing to compare.
    by_key = rows.groupby("key", sort=False).doc_id
    rows = rows[(by_key.transform("min") != by_key.transform("max")) | rows.key.isin([last, known.key])]
    sizes = rows.stretch.str.len().to_numpy(np.int64) + 1
    offsets = np.cumsum(sizes) - sizes
    # No text in UTF-8 has the byte that ends each stretch.
    text = b"".join(part for stretch in rows.stretch for part in (stretch, b"\xff"))
    words = _words(np.frombuffer(text + b"\xff" * (2 * LENGTH + 7), np.uint8))
    row = np.repeat(np.arange(len(rows)), sizes)
    whole = np.arange(len(text)) + LENGTH < (offsets + sizes)[row]
    order = suffix_order(words[:len(text)])
    shared = shares_prefix(words, order, whole)
    order = order[whole[order]]
    heads = np.flatnonzero(~shared[order])
    docs, keys = rows.doc_id.to_numpy(np.int64)[row], rows.key.to_numpy(np.int64)[row]
    earliest = np.minimum.reduceat(docs[order], heads)

    def strings_of(key: int) -> tuple[np.ndarray, np.ndarray]:
        mine = np.flatnonzero(keys[order[heads]] == key)
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)
        return mine, windows[order[heads[mine]]].view(f"S{LENGTH}")[:, 0]

    if known.key is not None:
        mine, strings = strings_of(known.key)
        at, there = known.find(strings)
        earliest[mine[there]] = np.minimum(earliest[mine[there]], known.docs[at[there]])
    mine, strings = strings_of(last)
    following = (known if known.key == last else _none_known(last)).merged(strings, earliest[mine])
    first = np.repeat(earliest, np.diff(np.append(heads, len(order))))
    found = np.sort(order[first < docs[order]])
    breaks = np.flatnonzero(np.diff(found) != 1)
    begin, end = found[np.append(0, breaks + 1)[:len(found)]], found[np.append(breaks, len(found) - 1)[:len(found)]]
    moved = (rows.start.to_numpy(np.int64) - offsets)[row[begin]]
    spans = pd.DataFrame({"doc_id": np.concatenate([docs[begin], copies.doc_id]),
                          "start": np.concatenate([begin + moved, copies.start]),
                          "end": np.concatenate([end + moved + LENGTH, copies.start + copies.stretch.str.len()])})
    return spans.astype("int64"), following


@returning_memory
def _repeats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated parts of stretches, which come sorted by key and doc_id."""
    held, size, known = [], 0, _none_known()
    for frame in frames:
        held.append(frame)
        size += int(frame.stretch.str.len().sum())
        if size > SHARD_BYTES:
            spans, known = _shard_repeats(pd.concat(held, ignore_index=True), known)
            yield spans
            held, size = [], 0
    if sum(map(len, held)):
        yield _shard_repeats(pd.concat(held, ignore_index=True), known)[0]


def shared_stretches(texts: DataFrame) -> DataFrame:
    """Text of ``texts`` (doc_id, text) that may repeat, as (key, doc_id, start, stretch); equal strings have equal keys."""
    spark = texts.sparkSession
    used = texts.select("text").mapInPandas(_keys, "key long, size long").groupBy("key").agg(F.count("*").alias("count"), F.sum("size").alias("size")).where("count > 1")
    bit = F.pmod("key", F.lit(FILTER_BITS)) + 1  # Spark numbers the bits of these maps from 1
    large = F.when(F.col("size") > SHARD_BYTES, F.col("key"))
    maps = used.select(bit.alias("bit"), large.alias("large")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"), F.collect_list("large").alias("large"))
    bits, split = np.zeros(FILTER_BITS // 8 + 4096, np.uint8), []
    for part in staged(maps, "shared-keys").toLocalIterator():
        at = (part.bucket - 1) * 4096
        bits[at:at + 4096] |= np.frombuffer(part.bits, np.uint8)
        split += part.large
    shared = spark.sparkContext.broadcast((bits, np.array(split, np.int64).view(np.uint64)))
    return texts.mapInPandas(_shared_text(shared), "key long, doc_id long, start long, stretch binary")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Bytes of each document (doc_id, text) covered by a 50-byte string that also starts in one with a smaller id.

    Returns doc_id, start and end in the text's UTF-8; spans may overlap.
    """
    stretches = shared_stretches(documents.where("doc_id is not null and text is not null").select("doc_id", "text"))
    return stretches.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInPandas(_repeats, SPANS)


def _merged(spans: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _cut(texts: pd.Series, spans: pd.Series, whole_characters: bool) -> pd.DataFrame:
    rows = []
    for text, removed in zip(texts.fillna(""), spans):
        data, gone = text.encode(), _merged(removed) if removed is not None else []
        edges = [0, *[x for span in gone for x in span], len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        n_removed = len(data) - len(kept)
        if whole_characters:
            kept = kept.decode("utf-8", "ignore").encode()
        rows.append((len(data), n_removed, len(gone), kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``documents`` (doc_id, text and any more columns) with what earlier ones do not hold.

    Adds n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes of the text. Null texts count as empty, rows without a
    doc_id are kept whole, and rows that share a doc_id count as one document
    and lose the same bytes. With ``whole_characters``, kept is valid UTF-8: it
    lacks what is left of characters that were cut in two.
    """
    spans = staged(repeated_spans(documents), "repeated-spans")
    gone = staged(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_spans")), "removed-spans")
    rows = documents.drop("n_bytes", "n_removed", "n_spans", "kept").join(gone, "doc_id", "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        return _cut(texts, removed, whole_characters)

    cut = cut.asNondeterministic()  # else a filter on the result cuts all texts again, in more Python workers
    return rows.withColumn("_cut", cut("text", "_spans")).select("*", "_cut.*").drop("_cut", "_spans")
