"""How the sources of each language differ in the words they use.

The term counts of a source form a segment tree over term ids. Trees are
hash-consed: equal count subtrees, of any source, are one node. Two sources are
compared by walking both trees at once from their roots; each pair of nodes
that comes up in the walk is followed once, however often it occurs, so a
stretch of terms that neither source uses costs no more than one term.
Terms are dealt to shards, each a subtree of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.staging import staged

GROUP = ["lang", "source"]
MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count, so that no term has share 0.
SMOOTHING = 5
#: Shares are whole numbers of this part.
SCALE = 10 ** 9
#: Counts (terms times sources) of a shard on average.
SHARD_COUNTS = 1 << 21
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 300_000
# Terms are runs of A-Z, a-z and all characters beyond ASCII; only A-Z become lower case.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences n of each term and documents that have it, per language and source.

    Every language and source has one more row with a null term, so that those
    without any term are there too.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, having = defaultdict(Counter), defaultdict(Counter)

        def handed_on() -> pd.DataFrame:
            rows = [(*group, term.decode() if term else None, n, having[group][term]) for group, terms in counts.items() for term, n in terms.items()]
            counts.clear(), having.clear()
            return pd.DataFrame(rows, columns=[*GROUP, "term", "n", "documents"])

        for frame in frames:
            for lang, source, text in zip(frame.lang, frame.source, frame.text):
                terms = Counter(text.encode().translate(TERM_BYTES).split())
                terms[b""] = 0
                counts[lang, source].update(terms)
                having[lang, source].update(terms.keys())
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield handed_on()
        yield handed_on()

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    found = texts.mapInPandas(counted, "lang string, source string, term string, n long, documents long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 plus the smoothed share of a count, in whole parts of SCALE, exactly."""
    return F.lit(1) + F.call_function("div", (count + SMOOTHING).cast("decimal(20,0)") * SCALE, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same for an array; long division by thousands keeps within 64 bits."""
    whole, rest = np.divmod(counts + SMOOTHING, total + SMOOTHING * terms)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total + SMOOTHING * terms)
        whole = whole * 1000 + digit
    return whole + 1


def segment_trees(counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash-consed trees over the rows of ``counts``, whose width is a power of two.

    Returns the children (left, right) of the nodes of each level, top first,
    the distinct counts that are the leaves, and each row's root.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        pairs = nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2]
        known, at = np.unique(pairs, return_inverse=True)
        levels.append(np.stack([known >> 32, known & 0xFFFFFFFF], axis=1))
        nodes = at.reshape(pairs.shape)
    return levels[::-1], leaves, nodes[:, 0]


def compare_trees(levels: list[np.ndarray], a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of leaves that stand at the same place of trees ``a`` and ``b``, and how often each pair does."""
    left, right, times = np.array([a]), np.array([b]), np.array([1])
    for children in levels:
        pairs = (children[left] << 32 | children[right]).ravel()
        pairs, at = np.unique(pairs, return_inverse=True)
        times = np.bincount(at, np.repeat(times, 2), len(pairs)).astype(np.int64)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
    return left, right, times


def _distances(key: tuple, counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between all sources of a language, over the terms of one shard."""
    schema = {"lang": "str", "source": "str", "item": "str", "value": "int64"}
    if counts.empty or len(groups) < 2:
        return pd.DataFrame({c: pd.Series(dtype=t) for c, t in schema.items()})
    names, totals, terms = groups.source.tolist(), groups.total.tolist(), int(groups.terms[0])
    row = pd.Index(names).get_indexer(counts.source)
    column, found = pd.factorize(counts.term)
    table = np.zeros((len(names), 1 << (len(found) - 1).bit_length()), np.int64)
    table[row, column] = counts.n
    levels, leaves, roots = segment_trees(table)
    unused = table.shape[1] - len(found)  # places beyond the last term, where all counts are 0
    out = []
    for i, a in enumerate(names):
        for j in range(i):
            left, right, times = compare_trees(levels, roots[i], roots[j])
            apart = np.abs(shares(leaves[left], totals[i], terms) - shares(leaves[right], totals[j], terms))
            zero = np.abs(shares(np.zeros(1, np.int64), totals[i], terms) - shares(np.zeros(1, np.int64), totals[j], terms))
            value = int(apart @ times - zero[0] * unused)
            out += [(key[0], a, names[j], value), (key[0], names[j], a, value)]
    return pd.DataFrame(out, columns=list(schema))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    A language keeps the terms that at least ``min_documents`` of its documents
    have. Part ``pair`` ranks, for each source, the language's other sources by
    the summed difference of all shares. Part ``term`` ranks up to ``top`` terms
    that the source uses more than its language does. Null lang, source and
    text count as empty. Returns (lang, source, part, item, value, rank).
    """
    counts = staged(term_counts(documents), "term-counts")
    by_term = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    kept = staged(by_term.where(F.col("documents") >= min_documents).select("lang", "term", "lang_n"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = staged(counts.join(kept, ["lang", "term"]).select(*GROUP, "term", "n", "lang_n"), "used-terms")
    groups = counts.where("term is null").select(*GROUP).join(used.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
    groups = groups.join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = staged(groups.join(sources, "lang").withColumn("shards", F.ceil(F.greatest("terms", F.lit(1)) * F.col("sources") / SHARD_COUNTS)), "term-groups")

    shards = groups.select("lang", "shards").distinct()
    dealt = used.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    partial = (dealt.select("lang", "shard", "source", "term", "n").groupBy("lang", "shard")
               .cogroup(everywhere.select("lang", "shard", "source", "total", "terms").groupBy("lang", "shard"))
               .applyInPandas(_distances, "lang string, source string, item string, value long"))
    # Sources without a shared term are 0 apart, so each pair is there from the start.
    others = groups.select("lang", F.col("source").alias("item"))
    none = groups.select(*GROUP).join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = partial.union(none).groupBy(*GROUP, "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    own = share(F.col("n"), F.col("total"), F.col("terms"))
    usual = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    more = used.where("n > 0").join(groups, GROUP).select(*GROUP, F.col("term").alias("item"), (own - usual).cast("long").alias("value"))
    terms = more.where("value > 0").withColumn("part", F.lit("term"))

    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", place).unionByName(terms.withColumn("rank", place).where(F.col("rank") <= top))
    return ranked.select(*GROUP, "part", "item", "value", "rank")
