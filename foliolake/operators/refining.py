"""Build refined rows: typed rows enriched with rolling weight metrics and share-class totals.

Duplicate rows are kept, and null tickers and null share classes each form their own group.

An index that is known to fit in one task is shuffled once, and its metrics are computed with window functions.
For any other index, the metrics are aggregated and then joined back: partial aggregation shrinks a skewed ticker
or class before the shuffle, and adaptive query execution splits it in the join. Both paths use the same arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    when,
    year,
)

from foliolake.functions.dates import date_sequence, lookback_start, with_lookback
from foliolake.functions.numbers import NumberFormat, exact_sum
from foliolake.operators.cleaning import (
    filter_date_range,
    filter_valid_dates,
    rename_and_cast,
)
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.operators.moments import rolling_statistics, with_rolling_statistics
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, LOOKBACK_DAYS, SNAPSHOT_KEY

SHARE_CLASS_KEY = [*SNAPSHOT_KEY, "tipo_acao"]
METRIC_NAMES = {"mean": "media_movel_part_7d", "stddev": "volatilidade_part_7d"}

_TYPED_COLUMNS = [
    *SNAPSHOT_KEY,
    "ticker",
    "nome_empresa",
    "tipo_acao",
    "percentual_part",
    "qtd_teorica",
    "dt",
]


@dataclass(frozen=True)
class RefineConfig:
    """Refinement settings: the raw number format and the rolling window length in calendar days."""

    number_format: NumberFormat = NumberFormat.BRAZILIAN
    lookback_days: int = LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError(
                f"The lookback must span at least one day, not {self.lookback_days}"
            )


def refine_range(
    raw_df: DataFrame,
    first: date | None = None,
    last: date | None = None,
    rules: RefineConfig = RefineConfig(),
    sizes: IndexSizes | None = None,
) -> DataFrame:
    """Refine every day from ``first`` to ``last`` in one pass; defaults to the full history.

    If the ``sizes`` of ``raw_df`` are not given, every index is assumed to be too large for one task.
    """
    history_df = filter_date_range(
        raw_df, first and with_lookback([first], rules.lookback_days)[0], last
    )
    is_requested = lit(True) if first is None else col("dt") >= first.isoformat()
    typed_df = rename_and_cast(
        filter_valid_dates(history_df).withColumn("wanted", is_requested),
        rules.number_format,
    )
    if sizes is None:
        return _refine_distributed(typed_df, rules)
    return sizes.apply(
        typed_df,
        partial(_refine_colocated, rules=rules),
        partial(_refine_distributed, rules=rules),
    )


def refine_snapshots(
    raw_df: DataFrame,
    lookbacks_df: DataFrame,
    rules: RefineConfig = RefineConfig(),
    sizes: IndexSizes | None = None,
) -> DataFrame:
    """Refine the snapshots flagged ``wanted`` by :func:`get_lookback_snapshots` in one pass.

    Only rows of the snapshots listed in ``lookbacks_df`` are used as input.
    If the ``sizes`` of ``raw_df`` are not given, every index is assumed to be too large for one task.
    """
    if sizes is None:
        return _refine_distributed(
            rename_and_cast(
                skew_join(filter_valid_dates(raw_df), lookbacks_df, SNAPSHOT_KEY),
                rules.number_format,
            ),
            rules,
        )

    def group_days_by_bucket(snapshots_df: DataFrame) -> DataFrame:
        """Aggregate the days into one row per index, so the join only needs the shuffle by bucket.

        The array sizes are bounded by the number of calendar days.
        """
        wanted_days = collect_list(when(col("wanted"), col(DAY_COLUMN))).alias(
            "wanted_days"
        )
        return snapshots_df.groupBy("bucket").agg(
            collect_list(DAY_COLUMN).alias("read_days"), wanted_days
        )

    def filter_to_days(df: DataFrame, bucket_days_df: DataFrame) -> DataFrame:
        filtered_df = df.join(bucket_days_df, "bucket").filter(
            array_contains("read_days", col(DAY_COLUMN))
        )
        return filtered_df.select(
            *df.columns, array_contains("wanted_days", col(DAY_COLUMN)).alias("wanted")
        )

    return sizes.apply(
        rename_and_cast(filter_valid_dates(raw_df), rules.number_format),
        lambda df: _refine_colocated(
            filter_to_days(
                df, group_days_by_bucket(sizes.deal(lookbacks_df)).hint("shuffle_hash")
            ),
            rules,
        ),
        lambda df: _refine_distributed(
            filter_to_days(
                df,
                broadcast(group_days_by_bucket(lookbacks_df.filter(sizes.is_large()))),
            ),
            rules,
        ),
    )


def compute_rolling_weight_stats(df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute ``n_values``, ``mean`` and ``stddev`` of each holding's weight over a trailing ``days``-day window."""
    return rolling_statistics(df, HOLDING_KEY, DAY_COLUMN, "percentual_part", days)


def compute_class_totals(df: DataFrame) -> DataFrame:
    """Compute the total quantity and non-null ticker count per bucket, day and share class."""
    return df.groupBy(*SHARE_CLASS_KEY).agg(
        exact_sum("qtd_teorica").alias("total_qtd_por_tipo"),
        count("ticker").alias("contagem_papeis_tipo"),
    )


def get_lookback_snapshots(
    snapshots_df: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the distinct (bucket, day) pairs needed to refine the given snapshots, which are flagged ``wanted``."""
    lookback_dates = date_sequence(lookback_start(col(DAY_COLUMN), days), days)
    return (
        snapshots_df.select(
            "bucket", posexplode(lookback_dates).alias("place", DAY_COLUMN)
        )
        .filter(year(DAY_COLUMN) >= MINYEAR)
        .groupBy(*SNAPSHOT_KEY)
        .agg((F.max("place") == days - 1).alias("wanted"))
    )


def get_dependent_snapshots(
    changed_df: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the changed (bucket, day) pairs and the later pairs whose lookback window includes one of them."""
    dependent_df = changed_df.select(
        "bucket", explode(date_sequence(col(DAY_COLUMN), days)).alias(DAY_COLUMN)
    )
    return dependent_df.filter(year(DAY_COLUMN) <= MAXYEAR).distinct()


def _refine_colocated(typed_history: DataFrame, rules: RefineConfig) -> DataFrame:
    """Refine the ``wanted`` rows with window functions, for indexes that are each in a single partition."""
    history_df = typed_history.select(*_TYPED_COLUMNS[:-1], "wanted")
    share_class_window = Window.partitionBy(*SHARE_CLASS_KEY)
    requested_df = with_rolling_statistics(
        history_df, HOLDING_KEY, DAY_COLUMN, "percentual_part", rules.lookback_days
    ).filter("wanted")
    return requested_df.withColumn("dt", col(DAY_COLUMN)).select(
        *_TYPED_COLUMNS,
        *[col(statistic).alias(name) for statistic, name in METRIC_NAMES.items()],
        exact_sum("qtd_teorica", share_class_window).alias("total_qtd_por_tipo"),
        count("ticker").over(share_class_window).alias("contagem_papeis_tipo"),
    )


def _refine_distributed(typed_history: DataFrame, rules: RefineConfig) -> DataFrame:
    """Refine the ``wanted`` rows with aggregations and joins, for indexes of any size."""
    requested_df = typed_history.filter("wanted").select(*_TYPED_COLUMNS)
    metrics_df = (
        compute_rolling_weight_stats(typed_history, rules.lookback_days)
        .drop("n_values")
        .withColumnsRenamed(METRIC_NAMES)
    )
    enriched_df = skew_join(
        requested_df, metrics_df, [*HOLDING_KEY, DAY_COLUMN], "left"
    )
    return skew_join(
        enriched_df, compute_class_totals(requested_df), SHARE_CLASS_KEY, "left"
    )
