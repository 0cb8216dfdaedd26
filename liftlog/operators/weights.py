"""How weights are spread over an exercise, and when they set a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions import expressions as X
from liftlog.operators import cleaning as C
from liftlog.operators.cleaning import EXERCISE, WEIGHT, weight_histogram


def weight_distribution(raw: DataFrame) -> DataFrame:
    """Per exercise and distinct known weight: rows, their share and the share up to that weight.

    A typo of ten times or a tenth of the normal weight stands out as a tiny
    share at either end. The windows run over distinct weights, not over rows.
    """
    known = weight_histogram(raw).where(F.col("weight").isNotNull())
    exercise = Window.partitionBy(EXERCISE)
    total = F.sum("n").over(exercise)
    up_to = F.sum("n").over(exercise.orderBy("weight"))
    return known.select(EXERCISE, F.col("weight").alias(WEIGHT), F.col("n").alias("rows"),
                        (F.col("n") / total).alias("share"), (up_to / total).alias("cumulative_share"))


def personal_records(stored: DataFrame) -> DataFrame:
    """Workouts in which an exercise was done with more weight than at any earlier start.

    An exercise's first workout is a record without a previous best; an equal
    weight is none. Earlier bests are taken over months first and then within
    the month, so a popular exercise is not one task's work.
    """
    sets = stored.where(F.col("start_time").isNotNull() & F.col(WEIGHT).isNotNull() & ~F.isnan(WEIGHT))
    # Of equal weights the most repetitions count; unknown ones sort lowest.
    best = (sets.groupBy(EXERCISE, "workout_id", "start_time")
                .agg(F.max(F.struct(WEIGHT, "set_reps")).alias("best"))
                .select(EXERCISE, "workout_id", "start_time", F.col(f"best.{WEIGHT}").alias("best_weight"),
                        F.col("best.set_reps").alias("reps")))
    starts = (best.groupBy(EXERCISE, "start_time").agg(F.max("best_weight").alias("most"))
                  .withColumn("month", F.trunc("start_time", "month")))

    def before(keys: list[str], order: str):
        return F.max("most").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    months = (starts.groupBy(EXERCISE, "month").agg(F.max("most").alias("most"))
                    .select(EXERCISE, "month", before([EXERCISE], "month").alias("months_before")))
    previous = (starts.withColumn("days_before", before([EXERCISE, "month"], "start_time"))
                      .join(months, [EXERCISE, "month"])
                      .select(EXERCISE, "start_time", F.greatest("months_before", "days_before").alias("previous_best")))
    return (best.join(previous, [EXERCISE, "start_time"])
                .where(F.col("previous_best").isNull() | (F.col("best_weight") > F.col("previous_best")))
                .select(EXERCISE, "workout_id", "start_time", "best_weight", "previous_best", "reps"))


def typo_weights(raw: DataFrame) -> DataFrame:
    """Logged sets whose weight is an outlier while ten times or a tenth of it is usual, with that likely weight.

    Copies of a set count in the fences, but give one row.
    """
    weight = X.missing_to_null(WEIGHT)
    rows = C.with_statistics(raw, C.saved(C.exercise_statistics(raw))).where(~C.within_fences(weight))
    likely = F.when(C.within_fences(weight / 10), weight / 10).when(C.within_fences(weight * 10), weight * 10)
    return (rows.select("workout_id", "exercise_index", "set_index", EXERCISE, WEIGHT, likely.alias("likely_weight_lbs"))
                .where(F.col("likely_weight_lbs").isNotNull()).distinct())
