"""Documents whose sets of word shingles are nearly equal, by an exact Jaccard join.

Every set is read in one global order: shingles of ordinary classes first,
frequent ones last, each by hash. Of two similar sets, the prefixes share a
shingle. If their first shared one is ordinary, both sets are listed under it.
Otherwise single frequent shingles would make endless lists, so such sets have
their prefixes extended and are listed under runs of COMBINED shingles in that
order; a run that no difference between the two sets interrupts lies within
both extended prefixes.

Members of a list that a short parity sketch cannot tell apart are candidates.
Families of candidates meet again with sketches as long as their sets need, and
what is left of them with the full sets. Only that last step links documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.blocks import dealt_in_blocks
from liftlog.llm.components import connected_components
from liftlog.llm.staging import staged

SHINGLE = 3
#: Least similarity, in percent.
PERCENT = 90
COMBINED = 3
#: Classes of shingles by hash. One is frequent if its shingles occur over FREQUENT times, and so many times the mean.
CLASSES = 1 << 22
FREQUENT = 64
FREQUENT_MEANS = 4
PIECES = 64
SKETCH_BITS = 512
#: Members of a list, and shingles of a family (as sketches, in full), that one block holds on average.
LIST_BLOCK = 1 << 14
SKETCH_BLOCK = 1 << 24
FAMILY_BLOCK = 1 << 20
#: Distinct words whose hashes a Python worker remembers.
REMEMBERED_WORDS = 200_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` neighbouring ones."""
    count = len(hashes) - size + 1
    out = np.full(max(count, 0), size, np.uint64)
    for i in range(size if count > 0 else 0):
        out = _mixed(out + hashes[i:i + count])
    return out


class Shingles:
    """Sets of shingles as sorted 64-bit hashes; the same words always give the same ones."""

    def __init__(self, size: int = SHINGLE):
        self.size = size
        self.words: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """The distinct shingles of a text in lower case for A to Z; of fewer words, the whole sequence."""
        words, known = (text or "").encode().lower().split(), self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        return np.unique(_runs(hashes, min(self.size, len(words)))) if words else hashes


def frequent_classes(documents: DataFrame, size: int = SHINGLE) -> bytes:
    """Which classes of shingles are frequent, one bit each, counted over all documents.

    The result has CLASSES bits, however large the corpus. It decides how sets
    are listed, never which are similar.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, counts = Shingles(size), np.zeros(CLASSES, np.uint32)
        for frame in frames:
            for text in frame.text:
                np.add.at(counts, shingles.of(text) % np.uint64(CLASSES), np.uint32(1))
        yield pd.DataFrame({"piece": range(PIECES), "counts": [p.tobytes() for p in np.split(counts, PIECES)]})

    def summed(piece: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(CLASSES // PIECES, np.int64)
        for part in piece.counts:
            counts += np.frombuffer(part, np.uint32)
        return pd.DataFrame({"piece": piece.piece[:1], "counts": [counts.tobytes()], "total": [int(counts.sum())]})

    sums = staged(documents.select("text").mapInPandas(counted, "piece int, counts binary")
                  .groupBy("piece").applyInPandas(summed, "piece int, counts binary, total long"), "shingle-classes")
    over = max(FREQUENT, FREQUENT_MEANS * (sums.agg(F.sum("total")).first()[0] or 0) // CLASSES)

    def marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"piece": frame.piece, "bits": [np.packbits(np.frombuffer(c, np.int64) > over).tobytes() for c in frame.counts]})

    pieces = dict(map(tuple, sums.select("piece", "counts").mapInPandas(marked, "piece int, bits binary").collect()))
    return b"".join(bytes(pieces.get(i, bytes(CLASSES // PIECES // 8))) for i in range(PIECES))


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes under which a set is listed, so that any two different similar sets share one."""
    size = len(shingles)
    differing = size * (100 - percent) // percent  # shingles that similar sets can differ in
    if not differing:
        return shingles[:0]
    rare = ~frequent[shingles % np.uint64(CLASSES)]
    ordered = np.concatenate([shingles[rare], shingles[~rare]])
    prefix = size - -(-percent * size // 100) + 1
    single = ordered[:min(prefix, np.count_nonzero(rare))]
    if len(single) == prefix:
        return single
    # One differing shingle interrupts COMBINED runs at most, so one run more than that suffices.
    runs = _runs(ordered, COMBINED)[:COMBINED * differing + 1]
    return np.concatenate([single, runs])


def _sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """Parities of the shingles of each of ``bits`` kinds; sketches differ in no more bits than sets in shingles."""
    return np.packbits(np.bincount((shingles >> np.uint64(24)) % np.uint64(bits), minlength=bits) & 1).tobytes()


def _widths(size: int, percent: int) -> set[int]:
    """Lengths in bits, powers of two, of the sketches by which a set of ``size`` meets all of similar size."""
    return {max(64, 1 << (least - 1).bit_length()) for least in (size, -(-percent * size // 100))}


def _reached(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of members linked by ``near``, each as its first member and the others.

    ``near(i, rest)`` tells which of ``rest`` are linked to ``i``; a member that
    was reached is not compared again with those that were.
    """
    left = np.arange(size)
    while len(left) > 1:
        first, waiting, members, left = left[0], [left[0]], [], left[1:]
        while waiting and len(left):
            hit = near(waiting.pop(), left)
            if hit.any():
                members.append(left[hit])
                waiting.extend(left[hit])
                left = left[~hit]
        if members:
            yield first, np.concatenate(members)


def _cells(frames: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Whole cells of sorted rows, many at once, with the places where they end."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        keys = frame[by].to_numpy(np.int64)
        ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        cut = ends[-1] if len(ends) else 0
        held = frame[cut:]
        if cut:
            yield frame[:cut], ends
    if held is not None and len(held):
        yield held.reset_index(drop=True), np.array([len(held)])


def _alike(sizes: np.ndarray, sketches: np.ndarray, percent: int):
    """A function of places a and b that tells whether sizes and sketches allow the sets there to be similar."""
    def alike(a, b) -> np.ndarray:
        apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=-1, dtype=np.int64)
        return ((100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
                & ((100 + percent) * apart <= (100 - percent) * (sizes[a] + sizes[b])))

    return alike


def _links(ids: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Links from the first member of each group found to the others."""
    others = np.concatenate([np.empty(0, np.int64), *[o for _, o in found]])
    firsts = np.repeat(np.array([f for f, _ in found], np.int64), [len(o) for _, o in found])
    return pd.DataFrame({"a": ids[firsts], "b": ids[others]}).drop_duplicates()


def _listed_together(percent: int):
    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Members of the same list that short sketches cannot tell apart."""
        for frame, ends in _cells(frames, ["list", "low", "high"]):
            sketches = np.frombuffer(b"".join(frame.sketch), np.uint64).reshape(len(frame), -1)
            alike, starts = _alike(frame.n_shingles.to_numpy(np.int64), sketches, percent), np.concatenate([[0], ends[:-1]])
            pairs = starts[ends - starts == 2]  # most lists have two members
            pairs = pairs[alike(pairs, pairs + 1)]
            ids = frame.doc_id.to_numpy(np.int64)
            yield pd.DataFrame({"a": ids[pairs], "b": ids[pairs + 1]}).drop_duplicates()
            more = ends - starts > 2
            yield _links(ids, [(start + first, start + others) for start, end in zip(starts[more].tolist(), ends[more].tolist())
                               for first, others in _reached(end - start, lambda i, rest: alike(start + i, start + rest))])

    return candidates


def _in_family(percent: int):
    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Members of the same family that long sketches cannot tell apart."""
        for frame, ends in _cells(frames, ["family", "bits", "low", "high"]):
            sizes, all_sketches, found = frame.n.to_numpy(np.int64), frame.sketch.tolist(), []
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                sketches = np.frombuffer(b"".join(all_sketches[start:end]), np.uint64).reshape(end - start, -1)
                found += [(start + first, start + others) for first, others in _reached(end - start, _alike(sizes[start:end], sketches, percent))]
            yield _links(frame.doc_id.to_numpy(np.int64), found)

    return candidates


def _similar(percent: int):
    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Members of the same family whose sets are similar, compared in full."""
        for frame, ends in _cells(frames, ["family", "low", "high"]):
            all_sets, found = frame.shingles.tolist(), []
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                sets = all_sets[start:end]
                sizes = np.array([len(s) for s in sets])
                distinct, terms = np.unique(np.concatenate(sets), return_inverse=True)
                begins, has = np.cumsum(sizes) - sizes, np.zeros(len(distinct), np.int64)

                def near(i: int, rest: np.ndarray) -> np.ndarray:
                    mine = terms[begins[i]:begins[i] + sizes[i]]
                    has[mine] = 1
                    if len(rest) * 4 < len(sizes):
                        shared = np.array([has[terms[begins[j]:begins[j] + sizes[j]]].sum() for j in rest])
                    else:
                        shared = np.add.reduceat(has[terms], begins)[rest]
                    has[mine] = 0
                    return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

                found += [(start + first, start + others) for first, others in _reached(len(sizes), near)]
            yield _links(frame.doc_id.to_numpy(np.int64), found)

    return similar


def _met(rows: DataFrame, sizes: DataFrame, group: list[str], limit: int, compare) -> DataFrame:
    """Groups of documents linked by ``compare``, which sees all members of each ``group``."""
    by, cells = [*group, "low", "high"], dealt_in_blocks(rows, sizes, group, F.col("doc_id"), limit)
    links = cells.repartition(*by).sortWithinPartitions(*by).mapInPandas(compare, "a long, b long")
    return connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "family"})


def similar_documents(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Group documents (doc_id, text) linked by sets of shingles at least ``percent`` (over 50) similar.

    Returns doc_id, n_shingles (distinct ones) and component_id, the smallest
    doc_id that links lead to, itself included. Texts without words, null ones
    included, have no shingles and no links. Rows that share a doc_id count as
    linked; rows without one have no links and a null component. Equal sets are
    compared once, however many documents have them. Sets are compared by
    64-bit hashes of their shingles.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    known = frequent_classes(texts, size)

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, frequent = Shingles(size), np.unpackbits(np.frombuffer(known, np.uint8)).astype(bool)
        for frame in frames:
            sets = [shingles.of(t) for t in frame.text]
            keys = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": frame.doc_id, "n_shingles": [len(s) for s in sets], "key0": keys[:, 0], "key1": keys[:, 1],
                                "lists": [signatures(s, frequent, percent).view(np.int64) for s in sets], "sketch": [_sketch(s) for s in sets]})

    sets = staged(texts.mapInPandas(described, "doc_id long, n_shingles long, key0 long, key1 long, lists array<long>, sketch binary"), "shingle-sets")
    keys = ["key0", "key1"]
    equal = staged(sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("node")).where("node is not null"), "equal-sets")

    # One document stands for all that have the same set.
    nodes = staged(sets.join(equal.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .where("size(lists) > 0").select("doc_id", "n_shingles", "lists", "sketch"), "shingle-nodes")
    listed = nodes.select("doc_id", F.explode("lists").alias("list"))
    lengths = staged(listed.groupBy("list").agg(F.count("*").alias("size")).where("size > 1"), "shingle-lists")
    members = listed.join(lengths.select("list"), "list", "left_semi").join(nodes.drop("lists"), "doc_id")
    families = staged(_met(members, lengths, ["list"], LIST_BLOCK, _listed_together(percent)), "families")

    def full(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(size)
        for frame in frames:
            found = [shingles.of(t) for t in frame.text]
            sketches = [[(bits, _sketch(s, bits)) for bits in _widths(len(s), percent)] for s in found]
            yield pd.DataFrame({"family": frame.family, "doc_id": frame.doc_id, "n": [len(s) for s in found], "sketches": sketches, "shingles": [s.view(np.int64) for s in found]})

    schema = "family long, doc_id long, n long, sketches array<struct<bits int, sketch binary>>, shingles array<long>"
    whole = staged(texts.join(families, "doc_id").mapInPandas(full, schema).where("n > 0"), "family-sets")
    sketched = whole.select("family", "doc_id", "n", F.inline("sketches"))
    family = ["family", "bits"]
    families = staged(_met(sketched, sketched.groupBy(*family).agg(F.sum("n").alias("size")), family, SKETCH_BLOCK, _in_family(percent)), "families")
    whole = whole.select("doc_id", "n", "shingles").join(families, "doc_id")
    linked = staged(_met(whole, whole.groupBy("family").agg(F.sum("n").alias("size")), ["family"], FAMILY_BLOCK, _similar(percent)), "similar-documents")
    linked = linked.select(F.col("doc_id").alias("node"), F.col("family").alias("component"))

    groups = equal.join(linked, "node", "left").select(*keys, F.coalesce("component", "node").alias("component"))
    return sets.join(groups, keys, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
