"""Exploration reports over the raw and filled set rows.

Each report is one aggregation pass; the per-column reports build a single
wide aggregate and unpivot it, instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.functions import expressions as X

NUMERIC_COLUMNS = ["exercise_index", "set_index", "set_weight_lbs", "set_reps"]
QUARTILES = [0.25, 0.5, 0.75]


def _value(df: DataFrame, c: str):
    col = F.col(c).cast("double")
    return X.missing_to_null(col) if dict(df.dtypes)[c] in ("double", "float") else col


def describe_numeric(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column.

    NaN and null are skipped. Quartiles interpolate linearly at p·(n−1).
    """
    aggs = []
    for c in columns:
        v = _value(df, c)
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES])).alias(f"{c}__q"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     F.col(f"{c}__count").cast("bigint").alias("count"),
                     F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"),
                     F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__q")[0].alias("q25"),
                     F.col(f"{c}__q")[1].alias("q50"),
                     F.col(f"{c}__q")[2].alias("q75"),
                     F.col(f"{c}__max").alias("max")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def null_percentages(df: DataFrame, stage: str, only_nonzero: bool = False) -> DataFrame:
    """Percent null (NaN counts as null, empty text does not) per column of one stage."""
    aggs = []
    for c, t in df.dtypes:
        isnull = F.col(c).isNull()
        if t in ("double", "float"):
            isnull = isnull | F.isnan(F.col(c))
        aggs.append(F.sum(isnull.cast("long")).alias(c))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    pairs = [F.struct(F.lit(c).alias("column"),
                      F.try_divide(F.col(c).cast("double") * F.lit(100.0),
                                   F.col("__rows").cast("double")).alias("pct"))
             for c in df.columns]
    out = wide.select(F.lit(stage).alias("stage"), F.inline(F.array(*pairs)))
    return out.where(F.col("pct") > 0) if only_nonzero else out


def mean_weight_by_exercise(raw: DataFrame) -> DataFrame:
    """Mean known weight per exercise before filling; null when none is known."""
    w = X.missing_to_null("set_weight_lbs")
    return (raw.where(F.col("exercise_title").isNotNull())
               .groupBy("exercise_title")
               .agg(X.exact_weighted_mean(w).alias("mean_weight")))


def avg_reps_top_exercises(imputed: DataFrame, k: int = 10) -> DataFrame:
    """Mean reps of the k exercises with most rows (ties by title)."""
    counts = (imputed.groupBy("exercise_title")
                     .agg(F.count(F.lit(1)).alias("sets"), F.avg("set_reps").alias("avg_reps")))
    return counts.orderBy(F.col("sets").desc(), F.col("exercise_title")).limit(k)


def avg_volume_by_title(imputed: DataFrame) -> DataFrame:
    """Mean unrounded volume per original (non-null) workout title."""
    vol = F.col("set_weight_lbs") * F.col("set_reps")
    return (imputed.where(F.col("workout_title").isNotNull())
                   .groupBy("workout_title").agg(F.avg(vol).alias("avg_volume")))


def type_counts(imputed: DataFrame) -> DataFrame:
    """Set rows per workout type of the title."""
    return (imputed.groupBy(X.classify_title("workout_title").alias("workout_type"))
                   .agg(F.count(F.lit(1)).alias("rows")))


def preview(df: DataFrame, n: int = 10, order_by=("workout_id", "exercise_index", "set_index")) -> DataFrame:
    """The first n rows in a fixed order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def daily_duration(imputed: DataFrame) -> DataFrame:
    """Mean unrounded duration per UTC start date over filled set rows."""
    start = X.parse_utc("start_time")
    end = X.parse_utc("end_time")
    return (imputed.select(start.alias("_s"), X.duration_minutes(start, end).alias("_d"))
                   .where(F.col("_s").isNotNull())
                   .groupBy(F.to_date("_s").alias("day"))
                   .agg(F.avg("_d").alias("avg_duration")))


def approx_quartiles(imputed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate weight quartiles per exercise with rank error at most 1/accuracy.

    ``percentile_approx`` keeps a fixed-size sketch per exercise and merges
    partial sketches, so memory does not grow with the exercise's rows.
    """
    q = F.percentile_approx("set_weight_lbs", [0.25, 0.5, 0.75], accuracy)
    return (imputed.groupBy("exercise_title")
                   .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
                   .select("exercise_title", "rows", F.col("q")[0].alias("q1"),
                           F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")))


def approx_outlier_filter(imputed: DataFrame, accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """Rows inside fences computed from approximate quartiles."""
    qs = approx_quartiles(imputed, accuracy)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("exercise_title",
                       (F.col("q1") - F.lit(k) * iqr).alias("_lo"),
                       (F.col("q3") + F.lit(k) * iqr).alias("_hi"))
    w = F.col("set_weight_lbs")
    return (imputed.join(fences, "exercise_title")
                   .where((w >= F.col("_lo")) & (w <= F.col("_hi")))
                   .select(*imputed.columns))
