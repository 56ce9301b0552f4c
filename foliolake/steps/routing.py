"""Queries for each step from a storage notification to a refinement request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliolake.functions.object_keys import (
    day_text,
    decode_key,
    has_day_folder,
    is_raw_parquet,
)
from foliolake.registry import query
from foliolake.sources.notifications import flatten_records, is_created_event
from foliolake.sources.tables import read_table


@query
def event_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten notifications into one row per record, with its event name, bucket and encoded object key."""
    records = flatten_records(read_table(spark, data_dir, "object_notifications"))
    return records.filter(col("record_index") >= 0).select(
        "delivery_id", "record_index", "event_name", "bucket", "encoded_key"
    )


@query
def object_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the decoded object key to each flattened record."""
    return event_records_flatten(spark, data_dir).withColumn(
        "object_key", decode_key(col("encoded_key"))
    )


@query
def object_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the decoded records to object-created events for Parquet files in the raw layer."""
    is_new_file = is_created_event(col("event_name")) & is_raw_parquet(
        col("object_key")
    )
    return object_key_decode(spark, data_dir).filter(is_new_file)


@query
def raw_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the decoded records to those whose object key contains a raw date partition."""
    return object_key_decode(spark, data_dir).filter(has_day_folder(col("object_key")))


@query
def partition_date_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the partition date string from each decoded object key, or null if there is none."""
    return object_key_decode(spark, data_dir).withColumn(
        "job_date", day_text(col("object_key"))
    )
