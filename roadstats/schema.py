"""Schemas of the raw reading table, the fact table and landed API pages."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw reading columns in landed-file order.
RAW_COLUMNS = ("block_id", "speed", "golen", "time_stamp", "period", "exponent", "go_time")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("block_id", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("golen", T.DoubleType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("exponent", T.DoubleType()),
        T.StructField("go_time", T.DoubleType()),
    ]
)

RAW_HEADER = ",".join(RAW_COLUMNS)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("block_id", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("golen", T.DoubleType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("exponent", T.DoubleType()),
        T.StructField("go_time", T.DoubleType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("time_slot", T.StringType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("quarter_hour", T.IntegerType()),
        T.StructField("dt", T.StringType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# API item keys and the raw column each one fills.
API_ITEM_KEYS = (
    ("BLOCKID", "block_id"),
    ("SPEED", "speed"),
    ("GOLEN", "golen"),
    ("TIME1", "time_stamp"),
    ("PERIOD", "period"),
    ("EXPONENT", "exponent"),
    ("GOTIME", "go_time"),
)

API_ITEM_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k, _ in API_ITEM_KEYS])

# One landed API page. Every value arrives as text; `total` may be 'n/a'.
API_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("total", T.StringType()),
        T.StructField("data", T.ArrayType(API_ITEM_SCHEMA)),
    ]
)
