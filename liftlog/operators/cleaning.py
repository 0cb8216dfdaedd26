"""Per-exercise cleaning of set rows.

The cleaning chain fills a missing weight with its exercise's mean weight,
drops exercises that never carry a weight, types the workout title, derives
volume and duration, removes weight outliers outside the interquartile fences
and scores each weight against its exercise.

All per-exercise statistics come from one small table, the weight histogram:
one row per (exercise, weight value) with its row count. It is built with a
single aggregation whose partial step runs before the shuffle, and the
shuffle key includes the weight, so an exercise holding a third of all rows is
spread over many tasks and arrives as a few distinct weights. Means,
quartiles, fences and deviations are then exact computations on that
histogram. They are written as a table with one row per exercise, so Spark
knows their size and joins the raw rows to them without shuffling those rows. A
window partitioned by exercise would instead put every row of the most popular
exercise into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlog.functions import expressions as X
from liftlog.session import new_workspace

WEIGHT = "set_weight_lbs"
EXERCISE = "exercise_title"

# Interquartile fence multiplier.
IQR_MULTIPLIER = 1.5


def weight_histogram(df: DataFrame, weight: str = WEIGHT, by: str = EXERCISE) -> DataFrame:
    """Rows per (group, weight value); NaN and null weights share the null value.

    Null group keys are dropped, as grouping in the source application does.
    """
    w = X.missing_to_null(weight)
    return (df.where(F.col(by).isNotNull())
              .groupBy(F.col(by).alias(by), w.alias("weight"))
              .agg(F.count(F.lit(1)).alias("n")))


def fill_statistics(hist: DataFrame, by: str = EXERCISE) -> DataFrame:
    """Per group: rows, known and missing weights and the mean known weight."""
    known = F.col("weight").isNotNull()
    return hist.groupBy(by).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("known_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("missing_rows"),
        X.exact_weighted_mean("weight", "n").alias("fill_weight"),
    )


def imputed_histogram(hist: DataFrame, fill: DataFrame, by: str = EXERCISE) -> DataFrame:
    """The histogram after filling: missing weights take the group mean.

    Groups without any known weight have no rows.
    """
    return (hist.join(fill.select(by, "fill_weight"), by, "inner")
                .where(F.col("fill_weight").isNotNull())
                .select(by, F.coalesce("weight", "fill_weight").alias("weight"), "n"))


def fence_statistics(imputed_hist: DataFrame, by: str = EXERCISE,
                     k: float = IQR_MULTIPLIER) -> DataFrame:
    """Exact quartiles (linear interpolation at p·(n−1)) and inclusive fences.

    ``percentile`` with a frequency column gives the same result as over the
    expanded rows, so the quartiles are exact while reading only the histogram.
    """
    q = F.percentile(F.col("weight"), F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    stats = imputed_hist.groupBy(by).agg(F.sum("n").alias("imputed_rows"), q.alias("q"))
    iqr = F.col("q3") - F.col("q1")
    return (stats.select(by, "imputed_rows",
                         F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
                 .withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr)
                 .withColumn("upper_fence", F.col("q3") + F.lit(k) * iqr))


def within_fences(weight: Column) -> Column:
    return (weight >= F.col("lower_fence")) & (weight <= F.col("upper_fence"))


def score_statistics(imputed_hist: DataFrame, fences: DataFrame, by: str = EXERCISE) -> DataFrame:
    """Mean and sample deviation of the weights inside the fences, per group.

    The mean is an exact decimal mean; the deviation is a second pass over the
    histogram around that mean, which is numerically stable.
    """
    kept = (imputed_hist.join(fences.select(by, "lower_fence", "upper_fence"), by)
                        .where(within_fences(F.col("weight"))))
    first = kept.groupBy(by).agg(
        F.sum("n").alias("kept_rows"),
        X.exact_weighted_mean("weight", "n").alias("kept_mean"),
        F.min("weight").alias("kept_min"),
        F.max("weight").alias("kept_max"),
    )
    spread = (kept.join(first.select(by, "kept_mean"), by)
                  .groupBy(by)
                  .agg(F.sum(F.col("n") * F.pow(F.col("weight") - F.col("kept_mean"), 2))
                        .alias("sq_dev")))
    return (first.join(spread, by)
                 .withColumn("kept_std",
                             F.sqrt(F.try_divide(F.col("sq_dev"),
                                                 (F.col("kept_rows") - 1).cast("double"))))
                 .drop("sq_dev"))


def exercise_statistics(df: DataFrame, weight: str = WEIGHT, by: str = EXERCISE,
                        k: float = IQR_MULTIPLIER) -> DataFrame:
    """One row per group with every statistic cleaning needs.

    Columns: rows, known_rows, missing_rows, fill_weight, imputed_rows, q1, q3,
    lower_fence, upper_fence, kept_rows, kept_mean, kept_min, kept_max,
    kept_std. Groups that never carry a weight have null fill_weight and null
    fences.
    """
    return histogram_statistics(weight_histogram(df, weight, by), by, k)


def histogram_statistics(hist: DataFrame, by: str = EXERCISE, k: float = IQR_MULTIPLIER) -> DataFrame:
    """The same statistics from a weight histogram that is there already."""
    fill = fill_statistics(hist, by)
    ihist = imputed_histogram(hist, fill, by)
    fences = fence_statistics(ihist, by, k)
    scores = score_statistics(ihist, fences, by)
    return (fill.join(fences, by, "left")
                .join(scores, by, "left"))


def saved(rows: DataFrame, purpose: str = "exercise-statistics") -> DataFrame:
    """Rows written to the working folder and read back.

    A tree of joins has no size that Spark could know; a written table has.
    What is read more than once is also worked out only once.
    """
    spark = rows.sparkSession
    path = new_workspace(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_statistics(df: DataFrame, stats: DataFrame, by: str = EXERCISE) -> DataFrame:
    """Attach the per-group statistics to each row (a many-to-one join)."""
    return df.join(stats, by, "left")


def filled_weight(weight: str = WEIGHT) -> Column:
    return F.coalesce(X.missing_to_null(weight), F.col("fill_weight"))


def impute_weights(df: DataFrame, weight: str = WEIGHT, by: str = EXERCISE,
                   stats: DataFrame | None = None, flag: str | None = "imputed",
                   drop_unweighted: bool = True) -> DataFrame:
    """Fill null or NaN weights with the group's mean known weight.

    Zero counts as a known weight and the filled value is not rounded. Rows
    whose group has no known weight are dropped unless ``drop_unweighted`` is
    false, in which case their weight stays null. Adds a boolean ``flag``
    column, true where the weight was filled.
    """
    if stats is None:
        stats = saved(fill_statistics(weight_histogram(df, weight, by), by))
    cols = df.columns
    joined = df.join(stats.select(by, "fill_weight"), by, "left")
    missing = X.missing_to_null(weight).isNull()
    out = joined.select(
        *[filled_weight(weight).alias(c) if c == weight else F.col(c) for c in cols],
        *([(missing & F.col("fill_weight").isNotNull()).alias(flag)] if flag else []),
    )
    if drop_unweighted:
        out = out.where(F.col(weight).isNotNull())
    return out


def zscore(weight: Column) -> Column:
    """(weight − mean) / sample deviation, rounded half-even to 2 places.

    One-row and constant groups score 0, so a score is never null, and the
    rounding never yields a negative zero.
    """
    raw = F.try_divide(weight - F.col("kept_mean"), F.col("kept_std"))
    degenerate = (F.col("kept_rows") <= 1) | (F.col("kept_min") == F.col("kept_max"))
    return F.when(degenerate, F.lit(0.0)).otherwise(
        F.coalesce(X.round_half_even(raw, 2), F.lit(0.0)))


def clean_sets(raw: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The full cleaning chain over raw set rows, in the stored table's shape.

    Steps: fill weights by exercise mean and drop never-weighted exercises;
    type the title; volume = weight × reps; parse times (UTC) and derive the
    duration in minutes; keep weights inside the exercise's fences; score the
    survivors; round volume, duration and score half-even to 2 places. The
    mean includes outliers, the quartiles include filled rows, and the scores
    use only the survivors.
    """
    if stats is None:
        stats = saved(exercise_statistics(raw))
    rows = with_statistics(raw, stats)
    w = filled_weight()
    start = X.parse_utc("start_time")
    end = X.parse_utc("end_time")
    return (rows.where(w.isNotNull() & within_fences(w))
                .select(
                    F.col("workout_id"),
                    start.alias("start_time"),
                    end.alias("end_time"),
                    F.col("exercise_index"),
                    F.col("exercise_title"),
                    F.col("exercise_notes"),
                    F.col("set_index"),
                    w.alias("set_weight_lbs"),
                    F.col("set_reps"),
                    X.classify_title("workout_title").alias("workout_type"),
                    X.round_half_even(w * F.col("set_reps"), 2).alias("volume"),
                    X.round_half_even(X.duration_minutes(start, end), 2).alias("workout_duration"),
                    zscore(w).alias("weight_score"),
                ))


def fence_report(raw: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per exercise: rows after filling, quartiles, fences and rows kept."""
    if stats is None:
        stats = exercise_statistics(raw)
    return (stats.where(F.col("fill_weight").isNotNull())
                 .select(EXERCISE,
                         F.col("imputed_rows").alias("rows"),
                         "q1", "q3", "lower_fence", "upper_fence",
                         F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint").alias("kept")))


def weight_outliers(raw: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Filled rows outside their exercise's fences, with the fences."""
    if stats is None:
        stats = saved(exercise_statistics(raw))
    rows = with_statistics(raw, stats)
    w = filled_weight()
    missing = X.missing_to_null(WEIGHT).isNull()
    cols = [c for c in raw.columns]
    return (rows.where(w.isNotNull() & ~within_fences(w))
                .select(*[w.alias(c) if c == WEIGHT else F.col(c) for c in cols],
                        missing.alias("imputed"), "lower_fence", "upper_fence"))


def weight_zscores(raw: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per surviving row: its identity, filled weight and z-score."""
    if stats is None:
        stats = saved(exercise_statistics(raw))
    rows = with_statistics(raw, stats)
    w = filled_weight()
    return (rows.where(w.isNotNull() & within_fences(w))
                .select("workout_id", "exercise_index", "set_index", EXERCISE,
                        w.alias(WEIGHT), zscore(w).alias("weight_score")))


def unweighted_exercises(raw: DataFrame) -> DataFrame:
    """Exercises whose weights are all null or NaN, with rows and workouts."""
    known = X.missing_to_null(WEIGHT).isNotNull()
    return (raw.where(F.col(EXERCISE).isNotNull())
               .groupBy(EXERCISE)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("workout_id").alias("workouts"),
                    F.max(known.cast("int")).alias("_any"))
               .where(F.col("_any") == 0)
               .drop("_any"))


def wall_clock_times(raw: DataFrame) -> DataFrame:
    """Rows with both times parsed as written (offset dropped); others dropped."""
    start = X.parse_wall_clock("start_time")
    end = X.parse_wall_clock("end_time")
    cols = raw.columns
    return (raw.select(*[start.alias(c) if c == "start_time" else
                         end.alias(c) if c == "end_time" else F.col(c) for c in cols])
               .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()))


def workout_durations(raw: DataFrame) -> DataFrame:
    """Per distinct (workout, start text, end text): UTC times and minutes."""
    start = X.parse_utc("start_time")
    end = X.parse_utc("end_time")
    return (raw.select("workout_id", "start_time", "end_time").distinct()
               .select("workout_id", "start_time", "end_time",
                       start.alias("start_utc"), end.alias("end_utc"),
                       X.duration_minutes(start, end).alias("duration_minutes")))


def workout_type_by_title(raw: DataFrame) -> DataFrame:
    """Each distinct title (null included) with its type and row count."""
    return (raw.groupBy("workout_title").agg(F.count(F.lit(1)).alias("rows"))
               .select("workout_title",
                       X.classify_title("workout_title").alias("workout_type"), "rows"))
