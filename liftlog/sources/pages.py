"""Landed responses of the paged workouts endpoint.

A fetch is usable when its status is 200 and its body parses as a JSON
object holding a ``workouts`` array. Bodies are decoded once with a declared
schema (``from_json`` never infers), unknown fields are ignored, and a body
cut off mid-text decodes to a null ``workouts`` field. For each (run, page)
the usable fetch with the latest ``fetched_at``, then the greatest
``fetch_id``, is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog import schemas
from liftlog.functions import expressions as X



def _empty_sets() -> Column:
    return F.array().cast(schemas.EXERCISE_ENTRY["sets"].dataType)


def _empty_exercises() -> Column:
    return F.array().cast(schemas.WORKOUT_ENTRY["exercises"].dataType)


def decode_body(body: Column) -> Column:
    """The page body decoded with the declared page schema."""
    return F.from_json(body, schemas.PAGE_BODY)


def classify_fetches(pages: DataFrame) -> DataFrame:
    """Adds ``decoded`` (the parsed body), ``usable`` and ``reason``.

    reason is 'status' when the status is not 200, else 'null_body' when the
    body is null, else 'malformed' when the body is not a JSON object with a
    workouts array; it is null for usable fetches.
    """
    decoded = F.when(F.col("status") == 200, decode_body(F.col("body")))
    usable = ((F.col("status") == 200) & F.col("body").isNotNull()
              & F.col("decoded.workouts").isNotNull())
    reason = (F.when(F.col("status") != 200, F.lit("status"))
               .when(F.col("body").isNull(), F.lit("null_body"))
               .when(~F.col("usable"), F.lit("malformed")))
    return (pages.withColumn("decoded", decoded)
                 .withColumn("usable", F.coalesce(usable, F.lit(False)))
                 .withColumn("reason", reason))


def chosen_fetches(pages: DataFrame) -> DataFrame:
    """One usable fetch per (run, page): latest fetched_at, then greatest fetch_id.

    Partitioned by (run, page), so no group holds more than the few retries of
    one page; the row_number filter becomes a group limit that trims rows
    before the shuffle. Usable fetches rank first and the others go after the
    ranking: a filter before it would parse each body a second time.
    """
    order = Window.partitionBy("run_id", "page").orderBy(
        F.col("usable").desc(), F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc())
    return (classify_fetches(pages).withColumn("_rank", F.row_number().over(order))
            .where((F.col("_rank") == 1) & F.col("usable"))
            .drop("_rank"))


def normalized_exercises(exercises: Column) -> Column:
    """Exercises in payload order; an absent exercises or sets array is empty."""
    return F.transform(
        F.coalesce(exercises, _empty_exercises()),
        lambda e: F.struct(e["index"].alias("index"), e["title"].alias("title"),
                           e["notes"].alias("notes"),
                           F.coalesce(e["sets"], _empty_sets()).alias("sets")))


def decoded_workouts(pages: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per workout of each chosen fetch, with exercises kept nested.

    Columns: run_id, page, fetch_id, id, title, start_time, end_time,
    exercises (and fetched_at and position when ``keep_fetched_at``).
    """
    chosen = chosen_fetches(pages.select("fetch_id", "run_id", "page", "status",
                                         "fetched_at", "body"))
    rows = chosen.select("run_id", "page", "fetch_id", "fetched_at",
                         F.posexplode("decoded.workouts").alias("position", "w"))
    cols = [F.col("run_id"), F.col("page"), F.col("fetch_id"),
            F.col("w.id").alias("id"), F.col("w.title").alias("title"),
            F.col("w.start_time").alias("start_time"),
            F.col("w.end_time").alias("end_time"),
            normalized_exercises(F.col("w.exercises")).alias("exercises")]
    if keep_fetched_at:
        cols += [F.col("fetched_at"), F.col("position")]
    return rows.select(*cols)


def set_count(exercises: Column) -> Column:
    """Number of sets over all exercises of a decoded workout."""
    return F.aggregate(exercises, F.lit(0), lambda acc, e: acc + F.size(e["sets"]))


def flatten_sets(workouts: DataFrame) -> DataFrame:
    """One row per set of each exercise of each workout, kilograms to pounds.

    Workouts without exercises and exercises without sets give no row;
    indexes come from the payload, not from list position. Extra columns of
    the input (such as run_id) are carried through.
    """
    extra = [c for c in workouts.columns
             if c not in ("id", "title", "start_time", "end_time", "exercises",
                          "page", "fetch_id", "fetched_at", "position")]
    ex = workouts.select(*extra, "id", "title", "start_time", "end_time",
                         F.explode("exercises").alias("e"))
    st = ex.select(*extra, "id", "title", "start_time", "end_time", "e",
                   F.explode("e.sets").alias("s"))
    return st.select(
        *extra,
        F.col("id").alias("workout_id"),
        F.col("title").alias("workout_title"),
        "start_time", "end_time",
        F.col("e.index").alias("exercise_index"),
        F.col("e.title").alias("exercise_title"),
        F.col("e.notes").alias("exercise_notes"),
        F.col("s.index").alias("set_index"),
        X.kg_to_lbs(F.col("s.weight_kg")).alias("set_weight_lbs"),
        F.col("s.reps").alias("set_reps"),
    )


def run_ids(pages: DataFrame) -> DataFrame:
    return pages.select("run_id").distinct()
