"""Audits of notification routing: rejected records and raw files that never triggered a refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliolake.functions.object_keys import day_text, has_day_folder, is_raw_parquet
from foliolake.registry import query
from foliolake.sources.notifications import accepted_requests, route_records
from foliolake.sources.tables import read_table


def files_without_request(objects: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the stored raw files that have no accepted notification record."""
    object_key = col("object_key")
    requested_files = (
        accepted_requests(route_records(notifications))
        .select("bucket", object_key)
        .distinct()
    )
    return (
        objects.filter(is_raw_parquet(object_key) & has_day_folder(object_key))
        .join(requested_files, ["bucket", "object_key"], "left_anti")
        .select(
            "bucket",
            object_key,
            day_text(object_key).alias("job_date"),
            "size_bytes",
            "last_modified",
        )
    )


@query
def notification_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each notification record triggers a refinement and, if not, why."""
    return route_records(read_table(spark, data_dir, "object_notifications")).drop(
        "received_at", "job_date"
    )


@query
def unnotified_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files that never produced a refinement request, so their days can be triggered manually."""
    return files_without_request(
        read_table(spark, data_dir, "lake_objects"),
        read_table(spark, data_dir, "object_notifications"),
    )
