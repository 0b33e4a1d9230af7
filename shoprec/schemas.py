"""Declared schemas of the shop's tables and the names of their columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw event log, in the column order of the monthly export files.
EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
        StructField("source", StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The five columns the rating jobs read from the raw log.
RATING_INPUT_COLUMNS = ["event_time", "event_type", "product_id", "category_id", "user_id"]

# Prepared ratings as the merged ratings export holds them, with their day-file origin.
RATING_HISTORY_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("user_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("batch_file", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)
RATING_HISTORY_COLUMNS = [f.name for f in RATING_HISTORY_SCHEMA.fields]

# Monthly ratings after per-month id shifting.
MONTHLY_RATING_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("event_time", TimestampType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("user_id", LongType()),
        StructField("rating", IntegerType()),
    ]
)

# Training ratings: shifted ids narrowed to 32 bits.
TRAINING_RATING_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("user_id", IntegerType()),
        StructField("product_id", IntegerType()),
        StructField("rating", IntegerType()),
    ]
)

MANIFEST_SCHEMA = StructType([StructField("line_no", IntegerType()), StructField("source", StringType())])

STORED_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

# The event types the shop logs; anything else is misspelt or unknown.
KNOWN_EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]
VIEW = "view"
PURCHASE = "purchase"
