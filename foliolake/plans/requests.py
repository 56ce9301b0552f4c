"""Batch version of the event-driven pipeline: parse storage notifications and refine the requested days."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foliolake.functions.dates import parse_day
from foliolake.plans.refine import publish_snapshots, with_output_rows
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, SNAPSHOT_KEY
from foliolake.sources.lake import Lake
from foliolake.sources.notifications import (
    accepted_requests,
    route_records,
    unusable_records,
)
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.snapshots import SnapshotSource
from foliolake.sources.tables import SnapshotExport, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RequestReport:
    """Counts of distinct (bucket, date) requests by outcome."""

    refined: int
    invalid_date: int
    no_raw_rows: int


def run_requests(lake: Lake) -> ParquetTable:
    """Return the table with one refinement request per accepted record."""
    schema = "delivery_id BIGINT, record_index INT, bucket STRING, object_key STRING, job_date STRING"
    return lake.table("run_requests", schema)


def rejected_records(lake: Lake) -> ParquetTable:
    """Return the table of malformed payloads, invalid records and the records skipped because of them."""
    schema = "delivery_id BIGINT, record_index INT, bucket STRING, object_key STRING, verdict STRING"
    return lake.table("rejected_records", schema)


def unserved_requests(lake: Lake) -> ParquetTable:
    """Return the table of requests that the last run could not serve, with the reason for each."""
    return lake.table(
        "unserved_requests", "bucket STRING, job_date STRING, reason STRING"
    )


def store_requests(notifications: DataFrame, lake: Lake) -> dict[str, int]:
    """Rebuild the request and rejected record tables from a notification log and return the counts by verdict."""
    routed = lake.scratch.table(route_records(notifications))
    rejected_table = rejected_records(lake)
    run_requests(lake).overwrite(accepted_requests(routed))
    rejected_table.overwrite(unusable_records(routed))
    verdict_counts = dict(sorted(routed.groupBy("verdict").count().collect()))
    log.info(
        "Records by verdict: %s. Unusable ones are listed in %s",
        verdict_counts,
        rejected_table.path,
    )
    return verdict_counts


def refine_requested(
    notifications: DataFrame, raw: SnapshotSource, lake: Lake, cascade: bool = False
) -> RequestReport:
    """Deduplicate the requests in the notifications and refine each requested (bucket, day) pair once."""
    accepted = accepted_requests(route_records(notifications)).filter(raw.speaks_for())
    distinct_requests = accepted.select("bucket", "job_date").distinct()
    requests = lake.scratch.table(
        distinct_requests.withColumn(DAY_COLUMN, parse_day(col("job_date")))
    )
    published = with_output_rows(
        publish_snapshots(
            raw, lake, requests.filter(col(DAY_COLUMN).isNotNull()), cascade
        ),
        lake,
    )

    reason = when(col(DAY_COLUMN).isNull(), "invalid_date").when(
        col("output_rows") == 0, "no_raw_rows"
    )
    outcomes = lake.scratch.table(
        requests.join(published, SNAPSHOT_KEY, "left").select(
            "bucket", "job_date", reason.alias("reason")
        )
    )
    unserved_table = unserved_requests(lake)
    unserved_table.overwrite(outcomes.filter(col("reason").isNotNull()))
    counts = dict(outcomes.groupBy("reason").count().collect())
    report = RequestReport(
        counts.get(None, 0), counts.get("invalid_date", 0), counts.get("no_raw_rows", 0)
    )
    log.info("%s. Unserved requests are listed in %s", report, unserved_table.path)
    return report


@query
def notifications_to_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract run requests from the notifications, store them in a new lake and return them."""
    with Lake.temporary(spark) as lake:
        store_requests(read_table(spark, data_dir, "object_notifications"), lake)
    return run_requests(lake).read()


@query
def refine_on_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the days requested by the notifications in a new lake and return the refined table."""
    with Lake.temporary(spark) as lake:
        refine_requested(
            read_table(spark, data_dir, "object_notifications"),
            SnapshotExport(spark, data_dir),
            lake,
        )
    return lake.refined.read()
