"""Audits of the portfolio service's responses: pagination, fetch outcomes and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    map_keys,
    try_element_at,
    when,
)

from foliolake.functions.json_text import parse_json_object
from foliolake.functions.object_keys import snapshot_key
from foliolake.operators.joins import skew_join
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, FEED_FIELDS, FETCH_KEY
from foliolake.sources.pages import is_answered, judge_fetches, walk_pages
from foliolake.sources.tables import read_table


def get_consumed_pages(pages: DataFrame) -> DataFrame:
    """Return the pages consumed by each fetch, with a running total of records."""
    consumed_pages = walk_pages(pages).filter("taken")
    return consumed_pages.select(
        *FETCH_KEY, "page_number", "total_pages", "n_records", "running_total"
    )


def get_fetch_outcomes_with_keys(pages: DataFrame, indexes: DataFrame) -> DataFrame:
    """Return each fetch's outcome, with its object key if it was stored and its index is registered."""
    object_key = when(
        col("outcome") == "stored", snapshot_key(col("index_code"), col("fetched_at"))
    )
    fetches = skew_join(judge_fetches(walk_pages(pages)), indexes, ["bucket"], "left")
    return fetches.select(
        *FETCH_KEY,
        col(DAY_COLUMN).alias("dt"),
        "outcome",
        "n_records",
        object_key.alias("object_key"),
    )


def field_usage(pages: DataFrame) -> DataFrame:
    """Count, per day and field, the records in which the field is present, null or absent."""
    results = parse_json_object(col("body"), "results ARRAY<MAP<STRING, STRING>>")[
        "results"
    ]
    records = (
        pages.filter(is_answered(col("http_status")))
        .select(
            "bucket",
            col("fetched_at").cast("date").alias("dt"),
            results.alias("results"),
        )
        .select(
            "bucket",
            "dt",
            explode(when(~exists("results", isnull), col("results"))).alias("record"),
        )
    )
    # Append a null sentinel field to every record; its count gives the day's total number of records.
    fields = array_append(array_distinct(map_keys("record")), lit(None))
    field_counts = (
        records.withColumn("field", explode(fields))
        .groupBy("dt", "field")
        .agg(
            count("*").alias("n_present"),
            count_if(try_element_at("record", "field").isNull()).alias("n_null"),
            count_distinct("bucket").alias("n_buckets"),
        )
    )
    n_records = F.max("n_present").over(Window.partitionBy("dt"))
    return field_counts.select(
        "dt",
        "field",
        "n_present",
        "n_null",
        (n_records - col("n_present")).alias("n_absent"),
        "n_buckets",
        col("field").isin(*FEED_FIELDS).alias("is_kept"),
    ).filter(col("field").isNotNull())


@query
def page_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages consumed by each fetch, with a running total of records."""
    return get_consumed_pages(read_table(spark, data_dir, "portfolio_pages"))


@query
def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's outcome, with the date-partitioned object key of stored fetches."""
    pages = read_table(spark, data_dir, "portfolio_pages")
    return get_fetch_outcomes_with_keys(
        pages, read_table(spark, data_dir, "index_buckets")
    )


@query
def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: which fields arrive each day, how often, and whether ingestion keeps them."""
    return field_usage(read_table(spark, data_dir, "portfolio_pages"))
