"""The stored table as it would be if all history were loaded today.

Loads append only, so rows of workouts edited later, filled weights and scores
go stale. Restating cleans the whole raw history anew and tells how each stored
key fares.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog import schemas
from liftlog.operators import cleaning as C
from liftlog.operators import versions as V
from liftlog.sources import pages as P
from liftlog.sources import store

#: Numbers this close, relative to the larger one, are the same.
TOLERANCE = 1e-9


def raw_history(pages: DataFrame, set_log: DataFrame) -> DataFrame:
    """Set rows of each landed workout's latest version, and the logged rows of all other workouts."""
    latest = C.saved(V.latest_versions(pages), "latest-versions")
    landed = P.flatten_sets(latest).select(*schemas.SET_LOG_COLUMNS)
    others = set_log.join(latest.select(F.col("id").alias("workout_id")), "workout_id", "left_anti")
    return landed.unionByName(others.select(*schemas.SET_LOG_COLUMNS))


def restated_sets(pages: DataFrame, set_log: DataFrame) -> DataFrame:
    """All raw history cleaned as a whole, one row per stored key."""
    return store.first_per_key(C.clean_sets(C.saved(raw_history(pages, set_log), "raw-history")))


def _same(field: T.StructField) -> Column:
    old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
    equal = old.eqNullSafe(new)
    if isinstance(field.dataType, T.DoubleType):
        close = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        equal = equal | F.coalesce(close, F.lit(False))
    return equal


def table_changes(old: DataFrame, new: DataFrame, key=schemas.STORED_KEY) -> DataFrame:
    """Every key of two versions of the stored table, with what became of it.

    ``change`` is 'added', 'removed' (with the old values), 'changed' or
    'unchanged' (both with the new ones). Text compares exactly and null equals
    null. Keys are unique and not null in both.
    """
    fields = [f for f in schemas.STORED.fields if f.name not in key]
    side = lambda df, name: df.select(*key, F.struct(*[f.name for f in fields]).alias(name))
    # Dealt by the workout alone, the sets of a workout stay together and compress well.
    rows = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True).repartition(key[0])
    both = rows.groupBy(*key).agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("old", "new")])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .when(reduce(and_, map(_same, fields)), "unchanged").otherwise("changed"))
    values = both.select(*key, F.coalesce("new", "old").alias("row"), change.alias("change"))
    return values.select(*[F.col(c) if c in key else F.col(f"row.{c}") for c in schemas.STORED_COLUMNS], "change")


def load_audit(raw: DataFrame, stored: DataFrame, key=schemas.STORED_KEY) -> DataFrame:
    """What a load of raw set rows makes of each logged set, with its number of copies.

    ``fate`` is 'unweighted' (no weight, and none known for the exercise),
    'outlier', 'shadowed' (a set earlier in the workout has the same stored
    key), 'stored' already, or 'new'.
    """
    place = ["workout_id", "exercise_index", "set_index"]
    sets = raw.groupBy(*place, C.EXERCISE, C.WEIGHT).agg(F.count(F.lit(1)).alias("copies"))
    rows, weight = C.with_statistics(sets, C.saved(C.exercise_statistics(raw))), C.filled_weight()
    kept = F.coalesce(C.within_fences(weight), F.lit(False))
    # Sets that share a stored key are those of one exercise repeated in a workout.
    first = F.min(F.when(kept, F.col("exercise_index"))).over(Window.partitionBy(*key))
    rows = rows.select(*place, C.EXERCISE, "copies", weight.alias("_weight"), kept.alias("_kept"), first.alias("_first"))
    rows = rows.join(stored.select(*key, F.lit(True).alias("_stored")), list(key), "left")
    fate = (F.when(F.col("_weight").isNull(), "unweighted").when(~F.col("_kept"), "outlier")
             .when(F.col("_first") < F.col("exercise_index"), "shadowed").when(F.col("_stored"), "stored").otherwise("new"))
    return rows.select(*place, C.EXERCISE, "copies", fate.alias("fate"))
