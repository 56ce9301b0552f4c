"""Ticker and company name audits. Strings are matched exactly, so a spelling variant splits a holding's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, upper

from foliolake.analytics.panel import ticker_rows
from foliolake.operators.joins import skew_join
from foliolake.operators.voting import majority_vote
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.tables import read_raw


def find_ticker_spelling_variants(raw: DataFrame) -> DataFrame:
    """Return tickers that differ from the canonical spelling only in case or leading and trailing spaces.

    The canonical spelling is the most frequent one in the same index. Ties go to the first in code point order.
    """
    spellings = (
        ticker_rows(raw)
        .groupBy(*HOLDING_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min(DAY_COLUMN).alias("first_day"),
            F.max(DAY_COLUMN).alias("last_day"),
        )
        .withColumn("plain", upper(trim("ticker")))
    )
    most_frequent = F.min(struct(-col("n_rows"), "ticker"))["ticker"]
    canonical_tickers = spellings.groupBy("bucket", "plain").agg(
        most_frequent.alias("usual_ticker")
    )
    return (
        skew_join(spellings, canonical_tickers, ["bucket", "plain"])
        .filter(col("ticker") != col("usual_ticker"))
        .select(*HOLDING_KEY, "usual_ticker", "n_rows", "first_day", "last_day")
    )


def find_company_name_mismatches(raw: DataFrame) -> DataFrame:
    """Return holdings whose company name differs from the most common one across indexes for that ticker and day."""
    names = (
        ticker_rows(raw)
        .filter(col("nome_empresa").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "ticker")
        .agg(F.max("nome_empresa").alias("nome_empresa"))
    )
    conflicts = (
        majority_vote(
            names.withColumnRenamed("nome_empresa", "usual_name"),
            ["ticker", DAY_COLUMN],
            "usual_name",
        )
        .filter(col("n_agreeing") < col("n_votes"))
        .withColumnRenamed("n_votes", "n_indexes")
    )
    return skew_join(names, conflicts, ["ticker", DAY_COLUMN]).filter(
        col("nome_empresa") != col("usual_name")
    )


@query
def ticker_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lowercase and padded tickers whose rows are missing from their holding's rolling metrics."""
    return find_ticker_spelling_variants(read_raw(spark, data_dir))


@query
def company_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings listed under a different company name than most indexes use that day."""
    return find_company_name_mismatches(read_raw(spark, data_dir))
