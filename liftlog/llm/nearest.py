"""Approximate nearest neighbours by cosine over a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is probably a
neighbour, so each round lets the neighbours of every vector meet and keeps
what brings them closer. A search starts from the query's own place in the
graph, if it has one, and from the best of a few entry vectors, and greedily
follows the graph, for all queries at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.staging import staged

NEIGHBOURS = 32
BEAM = 128
#: The graph is done when a round finds fewer new neighbours than this share of all.
FEW_NEW = 0.01
#: Vectors compared with each other where the first neighbours come from, and in how many orders.
BLOCK, ORDERS = 256, 3
#: Vectors that searches start from: a fixed number, so each task can hold them.
ENTRIES = 1024
EDGES = "id long, other long, score float"


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), "<f4").reshape(len(units), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite components, and not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def _units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        wide = [np.asarray(v, np.float64) for v in frame.vector]
        wide = [v / np.abs(v).max() for v in wide]
        yield pd.DataFrame({"id": frame.id, "unit": [(v / np.linalg.norm(v)).astype("<f4").tobytes() for v in wide]})


def _best(scores: np.ndarray, floor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of up to ``most`` scores in each row that are above the row's floor."""
    top = np.argpartition(-scores, most - 1, axis=1)[:, :most] if scores.shape[1] > most else np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    rows = np.repeat(np.arange(len(scores)), top.shape[1]).reshape(top.shape)
    good = scores[rows, top] > floor[:, None]
    return rows[good], top[good]


def _meet(groups: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Score the members (member, unit, worst) of each group with each other."""
    found = []
    for group in groups:
        ids, x = group.member.to_numpy(np.int64), _matrix(group.unit)
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        rows, columns = _best(scores, group.worst.to_numpy(np.float32), most)
        found.append((ids[rows], ids[columns], scores[rows, columns]))
        if len(found) == 500:
            yield pd.DataFrame(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found))))).drop_duplicates(["id", "other"])
            found = []
    if found:
        yield pd.DataFrame(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found))))).drop_duplicates(["id", "other"])


def _groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames of equal ``key`` from sorted input; the last one may go on in the next batch."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        ends = np.flatnonzero(np.diff(frame[key].to_numpy())) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            yield frame.iloc[start:end]
        rest = frame.iloc[ends[-1]:] if len(ends) else frame
    if rest is not None and len(rest):
        yield rest


def _in_orders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of each vector with its place along random directions."""
    for frame in frames:
        if len(frame):
            x = _matrix(frame.unit)
            along = x @ np.random.default_rng(7).standard_normal((x.shape[1], ORDERS)).astype("f4")
            for i in range(ORDERS):
                yield pd.DataFrame({"place": i * 1000.0 + along[:, i].astype("f8"), "member": frame.id, "unit": frame.unit})


def _first_neighbours(most: int) -> Callable:
    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _meet((frame.iloc[i:i + BLOCK].assign(worst=np.float32(-2)) for frame in frames for i in range(0, len(frame), BLOCK)), most)

    return first


def _top(edges: DataFrame, most: int, key: str = "id", other: str = "other") -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), other))
    return edges.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank")


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Directions, in single precision, of the usable rows of ``vectors`` (id, vector)."""
    return staged(vectors.where(F.col("id").isNotNull() & usable(F.col("vector"))).mapInPandas(_units, "id long, unit binary"), "unit-vectors")


def neighbour_graph(units: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` nearest found of each vector, as (id, other, score), by NN-descent."""
    ordered = units.mapInPandas(_in_orders, "place double, member long, unit binary").repartitionByRange("place").sortWithinPartitions("place")
    graph = staged(_top(ordered.mapInPandas(_first_neighbours(neighbours), EDGES).groupBy("id", "other").agg(F.max("score").alias("score")), neighbours), "graph")
    fresh = total = units.count() * neighbours
    while fresh and fresh >= FEW_NEW * total:
        worst = graph.groupBy("id").agg(F.when(F.count("*") >= neighbours, F.min("score")).otherwise(F.lit(-2.0)).cast("float").alias("worst"))
        members = units.join(worst, "id", "left").select(F.col("id").alias("member"), "unit", F.coalesce("worst", F.lit(-2.0).cast("float")).alias("worst"))
        # A vector that very many others name hosts its nearest ones only; the rest meet at their other neighbours.
        back = _top(graph, neighbours, "other", "id").select(F.col("other").alias("host"), F.col("id").alias("member"))
        hosted = graph.select(F.col("id").alias("host"), F.col("other").alias("member")).union(back).distinct()
        meetings = hosted.join(members, "member").repartition("host").sortWithinPartitions("host")
        closer = meetings.mapInPandas(lambda frames: _meet(_groups(frames, "host"), neighbours), EDGES)
        known = graph.withColumn("old", F.lit(1)).union(closer.withColumn("old", F.lit(0)))
        merged = known.groupBy("id", "other").agg(F.max("score").alias("score"), F.max("old").alias("old"))
        graph = staged(_top(merged, neighbours), "graph")
        fresh = graph.where("old = 0").count()
        graph = graph.drop("old")
    return graph


def _from_entries(entries, most: int) -> Callable:
    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, units = entries.value
        for frame in frames:
            for i in range(0, len(frame), BLOCK):
                part = frame.iloc[i:i + BLOCK]
                scores = _matrix(part.query_unit) @ units.T
                rows, columns = _best(scores, np.full(len(part), -2, "f4"), most)
                yield pd.DataFrame({"query": part["query"].to_numpy()[rows], "id": ids[columns], "score": scores[rows, columns]})

    return start


def _scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"query": frame["query"], "id": frame.id, "score": np.einsum("ij,ij->i", _matrix(frame.query_unit), _matrix(frame.unit))})


def search(queries: DataFrame, units: DataFrame, graph: DataFrame, beam: int = BEAM) -> DataFrame:
    """The ``beam`` nearest vectors found for each of ``queries`` (query, query_unit), as (query, id, score).

    Each round follows the graph from every place on a query's list that it
    has not looked around yet, and ends when there is none. A query whose
    direction is among ``units`` starts there too, however large the graph is.
    """
    spark = units.sparkSession
    sample = units.orderBy(F.xxhash64("id")).limit(ENTRIES).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query long, id long, score float")
    entries = spark.sparkContext.broadcast((sample.id.to_numpy(), _matrix(sample.unit)))
    both_ways = graph.select("id", "other").union(_top(graph, NEIGHBOURS, "other", "id").select("other", "id"))
    around = staged(both_ways.distinct(), "graph-both-ways")
    places = units.groupBy(F.col("unit").alias("query_unit")).agg(F.min("id").alias("id"))
    own = queries.join(places, "query_unit").select("query", "id", F.lit(1.0).cast("float").alias("score"))
    starts = queries.mapInPandas(_from_entries(entries, 8), "query long, id long, score float").union(own)
    seen = staged(starts.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("looked", F.lit(False)), "beam")
    while seen.where("not looked").limit(1).count():
        nearby = seen.where("not looked").join(around, "id").select("query", F.col("other").alias("id")).distinct()
        fresh = nearby.join(seen, ["query", "id"], "left_anti").join(units, "id").join(queries, "query").mapInPandas(_scores, "query long, id long, score float")
        seen = staged(_top(seen.withColumn("looked", F.lit(True)).union(fresh.withColumn("looked", F.lit(False))), beam, "query", "id"), "beam")
    return seen.select("query", "id", "score")


def _cosine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for a, b in zip(frame.a, frame.b):
            a, b = np.asarray(a, np.float64), np.asarray(b, np.float64)
            out.append(float(a @ b / (np.sqrt(a @ a) * np.sqrt(b @ b))))
        yield frame[["query_id", "vec_id"]].assign(score=pd.Series(out, index=frame.index, dtype="float64"))


def nearest(vectors: DataFrame, is_query: Column, most: int = 5) -> DataFrame:
    """The ``most`` nearest other rows of ``vectors`` (id, vector) for each row that ``is_query`` picks.

    Returns query_id, rank from 1, vec_id and the cosine in double precision,
    ties to the smaller id. Rows without an id or a direction take no part.
    Equal vectors share one place in the graph and are told apart at the end.
    All vectors are to have the same number of components.
    """
    usable_rows = vectors.where(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", "vector")
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    # Of equal vectors, a query can need itself and its first ones only.
    twins = staged(usable_rows.withColumn("_rank", rank).where(F.col("_rank") <= most + 1)
                   .withColumn("place", F.min("id").over(Window.partitionBy("vector"))), "distinct-vectors")
    units = unit_vectors(twins.where("id = place"))
    queries = staged(unit_vectors(usable_rows.where(is_query)).toDF("query", "query_unit"), "queries")
    found = search(queries, units, neighbour_graph(units))
    near = _top(found, 4 * most, "query", "id").select(F.col("query").alias("query_id"), F.col("id").alias("place"))
    pairs = near.join(twins.select("place", F.col("id").alias("vec_id"), F.col("vector").alias("b")), "place").where("query_id != vec_id")
    scored = pairs.join(usable_rows.select(F.col("id").alias("query_id"), F.col("vector").alias("a")), "query_id").mapInPandas(_cosine, "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", order).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
