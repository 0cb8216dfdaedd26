"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per set, as the source delivers it.
SET_LOG = T.StructType([
    T.StructField("workout_id", T.StringType()),
    T.StructField("workout_title", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("exercise_index", T.IntegerType()),
    T.StructField("exercise_title", T.StringType()),
    T.StructField("exercise_notes", T.StringType()),
    T.StructField("set_index", T.IntegerType()),
    T.StructField("set_weight_lbs", T.DoubleType()),
    T.StructField("set_reps", T.IntegerType()),
])
SET_LOG_COLUMNS = [f.name for f in SET_LOG.fields]

# The cleaned and stored set table.
STORED = T.StructType([
    T.StructField("workout_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("exercise_index", T.IntegerType()),
    T.StructField("exercise_title", T.StringType()),
    T.StructField("exercise_notes", T.StringType()),
    T.StructField("set_index", T.IntegerType()),
    T.StructField("set_weight_lbs", T.DoubleType()),
    T.StructField("set_reps", T.IntegerType()),
    T.StructField("workout_type", T.StringType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("workout_duration", T.DoubleType()),
    T.StructField("weight_score", T.DoubleType()),
])
STORED_COLUMNS = [f.name for f in STORED.fields]

# The key under which a set is stored once.
STORED_KEY = ["workout_id", "exercise_title", "set_index"]

# Landed responses of the paged workouts endpoint, one row per fetch.
WORKOUT_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Responses of the workout-count endpoint.
WORKOUT_TOTALS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("workout_count", T.IntegerType()),
])

SET_ENTRY = T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("reps", T.IntegerType()),
])

EXERCISE_ENTRY = T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("sets", T.ArrayType(SET_ENTRY)),
])

WORKOUT_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("exercises", T.ArrayType(EXERCISE_ENTRY)),
])

# The parts of a page body the library reads; other fields are ignored.
PAGE_BODY = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("workouts", T.ArrayType(WORKOUT_ENTRY)),
])
