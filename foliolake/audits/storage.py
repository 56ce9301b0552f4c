"""Storage audits: partition inventory, objects a reload would replace, listing mismatches and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    grouping_id,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from foliolake.functions.dates import parse_day
from foliolake.functions.object_keys import DAY_FOLDER_PREFIX, PARQUET_SUFFIX
from foliolake.operators.cleaning import filter_valid_dates
from foliolake.operators.joins import skew_join
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN
from foliolake.sources.tables import read_table

SMALL_FILE_BYTES = 1024 * 1024


def folder_inventory(raw: DataFrame) -> DataFrame:
    """Return file counts, row counts and landing times per date partition, including those with invalid dates."""
    file_stats = raw.groupBy("bucket", "dt", "file_name").agg(
        count("*").alias("n_rows"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    return file_stats.groupBy(
        "bucket", "dt", parse_day(col("dt")).alias(DAY_COLUMN)
    ).agg(
        count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.max("n_rows").alias("largest_file_rows"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )


def objects_to_replace(redeliveries: DataFrame, objects: DataFrame) -> DataFrame:
    """List all objects in the date partitions covered by the redeliveries. Nothing is deleted."""
    partition_key = ["bucket", "dt"]
    objects_with_dt = objects.withColumn(
        "dt", regexp_extract("object_key", f"^{DAY_FOLDER_PREFIX}([^/]*)/", 1)
    )
    partition_totals = (
        objects_with_dt.groupBy(*partition_key)
        .agg(
            count("*").alias("folder_objects"),
            F.sum("size_bytes").alias("folder_bytes"),
        )
        .join(
            filter_valid_dates(
                redeliveries.select(*partition_key).distinct()
            ).withColumnRenamed(DAY_COLUMN, "day"),
            partition_key,
        )
    )
    return skew_join(objects_with_dt, partition_totals, partition_key).select(
        "bucket",
        "object_key",
        col("day").alias("dt"),
        "size_bytes",
        "folder_objects",
        "folder_bytes",
    )


def listing_mismatches(raw: DataFrame, objects: DataFrame) -> DataFrame:
    """Return raw files missing from the listing (``not_listed``) and listed Parquet files without rows (``no_rows``)."""
    object_key = col("object_key")
    raw_file_key = concat(lit(DAY_FOLDER_PREFIX), "dt", lit("/"), "file_name")
    raw_files = raw.groupBy("bucket", raw_file_key.alias("object_key")).agg(
        count("*").alias("n_rows")
    )
    listed_objects = objects.filter(object_key.startswith(DAY_FOLDER_PREFIX)).select(
        "bucket", object_key, "size_bytes"
    )
    mismatch_type = when(col("size_bytes").isNull(), "not_listed").when(
        col("n_rows").isNull() & object_key.endswith(PARQUET_SUFFIX), "no_rows"
    )
    return (
        raw_files.join(listed_objects, ["bucket", "object_key"], "full")
        .select(
            "bucket", object_key, mismatch_type.alias("problem"), "n_rows", "size_bytes"
        )
        .filter(col("problem").isNotNull())
    )


def storage_rollup(objects: DataFrame) -> DataFrame:
    """Aggregate object counts and bytes by bucket and top-level prefix. Rolled-up columns are null in total rows."""
    object_key = col("object_key")
    size = col("size_bytes")
    layer = when(
        object_key.contains("/"), substring_index(object_key, "/", 1)
    ).otherwise("")
    # A cube over empty input has no grand total row. An all-null row guarantees one without affecting the aggregates.
    placeholder_row = objects.sparkSession.range(1).select()
    return (
        objects.withColumn("layer", layer)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .cube("bucket", "layer")
        .agg(
            count(object_key).alias("n_objects"),
            F.sum(size).alias("total_bytes"),
            count_if(size == 0).alias("n_empty"),
            count_if(
                object_key.endswith(PARQUET_SUFFIX) & (size < SMALL_FILE_BYTES)
            ).alias("n_small_parquet"),
            F.max("last_modified").alias("last_modified"),
            (grouping_id() == 3).alias("is_overall"),
        )
        .filter((col("n_objects") > 0) | col("is_overall"))
        .drop("is_overall")
    )


@query
def partition_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts, row counts and landing times for the raw layer's date partitions."""
    return folder_inventory(read_table(spark, data_dir, "raw_snapshots"))


@query
def raw_partition_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that must be deleted before each redelivered partition is written."""
    return objects_to_replace(
        read_table(spark, data_dir, "snapshot_redeliveries"),
        read_table(spark, data_dir, "lake_objects"),
    )


@query
def raw_listing_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files missing from the storage listing, and listed raw files that produced no rows."""
    return listing_mismatches(
        read_table(spark, data_dir, "raw_snapshots"),
        read_table(spark, data_dir, "lake_objects"),
    )


@query
def lake_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage by bucket and layer, including the number of small Parquet files."""
    return storage_rollup(read_table(spark, data_dir, "lake_objects"))
