"""Serving layer: SQL queries on the published refined table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foliolake.plans.refine import backfill
from foliolake.registry import query
from foliolake.sources.lake import Lake
from foliolake.sources.tables import SnapshotExport

# Two distinct counts in one aggregate would expand every row into three wide copies. Days are counted with a
# bitmap instead, so only the tickers are shuffled individually.
MONTHLY_CLASS_REPORT_SQL = """
    SELECT totals.bucket, totals.month_start, totals.tipo_acao,
           n_rows, n_days, n_tickers, mean_moving_average, max_volatility
    FROM (
        SELECT bucket, trunc(data_pregao, 'month') AS month_start, tipo_acao,
               count(*) AS n_rows,
               bigint(bit_count(bit_or(shiftleft(1L, day(data_pregao))))) AS n_days,
               avg(media_movel_part_7d) AS mean_moving_average,
               max(volatilidade_part_7d) AS max_volatility
        FROM refined
        GROUP BY ALL
    ) AS totals
    JOIN (
        SELECT bucket, trunc(data_pregao, 'month') AS month_start, tipo_acao, count(DISTINCT ticker) AS n_tickers
        FROM refined
        GROUP BY ALL
    ) AS tickers
    ON totals.bucket <=> tickers.bucket AND totals.month_start <=> tickers.month_start
       AND totals.tipo_acao <=> tickers.tipo_acao
"""

# A distinct count would shuffle every holding's days twice. Days are counted with one bitmap per 64 days instead.
HEAVY_HOLDINGS_SQL = """
    SELECT bucket, ticker,
           sum(bit_count(days)) AS n_days,
           min(first_day) AS first_day,
           max(last_day) AS last_day,
           max(max_moving_average) AS max_moving_average,
           try_divide(sum(total_volatility), sum(n_volatilities)) AS mean_volatility
    FROM (
        SELECT bucket, ticker, shiftright(unix_date(data_pregao), 6) AS period,
               bit_or(shiftleft(1L, unix_date(data_pregao) & 63)) AS days,
               min(data_pregao) AS first_day,
               max(data_pregao) AS last_day,
               max(media_movel_part_7d) AS max_moving_average,
               sum(volatilidade_part_7d) AS total_volatility,
               count(volatilidade_part_7d) AS n_volatilities
        FROM refined
        WHERE ticker IS NOT NULL AND percentual_part >= :min_weight
        GROUP BY ALL
    )
    GROUP BY bucket, ticker
"""


def run_sql(
    lake: Lake, text: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a read-only query in which ``refined`` refers to the lake's table and ``:name`` to a named parameter.

    The text is wrapped as the body of a ``WITH`` query, where Spark's grammar does not allow commands, so
    statements that write data or change a setting fail to parse. This guards against mistakes but is not a
    substitute for access control.
    """
    lake.refined.register()
    query = f"WITH refined AS (SELECT * FROM IDENTIFIER(:refined_table)) (\n{text.strip().rstrip(';')}\n)"
    return lake.spark.sql(
        query, {**(parameters or {}), "refined_table": lake.refined.name}
    )


@query
def refined_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    text: str = HEAVY_HOLDINGS_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Publish the full history in a new lake and run an ad hoc query on it.

    The default query lists the holdings whose weight ever reached ``min_weight`` (5 percent by default).
    """
    with Lake.temporary(spark) as lake:
        backfill(SnapshotExport(spark, data_dir), lake)
    return run_sql(lake, text, {"min_weight": 5.0, **(parameters or {})})


@query
def refined_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history in a new lake and run the monthly share-class report on the catalog table."""
    return refined_adhoc_sql(spark, data_dir, MONTHLY_CLASS_REPORT_SQL)
