"""A lake's full snapshot history: the days it loaded itself, overlaid on the days imported from another tool."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliolake.functions.dates import parse_day
from foliolake.functions.numbers import NumberFormat, format_decimal
from foliolake.operators.cleaning import parse_numeric_columns
from foliolake.operators.joins import skew_join
from foliolake.schemas import HISTORY_SCHEMA, RAW_COLUMNS
from foliolake.sources.change_stream import stream_changes
from foliolake.sources.clustered_table import TARGET_FILE_BYTES
from foliolake.sources.snapshots import (
    RAW_KEY_SCHEMA,
    RawLayer,
    SnapshotSource,
    day_predicate,
    to_raw_keys,
)

_KEY = ["bucket", "dt"]


class SnapshotHistory(SnapshotSource):
    """Index snapshots from both layers. If both have the same index and day, the loaded snapshot takes precedence.

    The layers are stored separately, so the order of loads and imports does not matter, and rerunning an import
    cannot overwrite a correction. Rows are returned with numeric columns parsed, a ``stored_as`` column for the
    number format of the source file, and an ``origin`` column that is either ``loaded`` or ``imported``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number_format: NumberFormat = NumberFormat.BRAZILIAN,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        self.loaded = RawLayer(spark, f"{root}/raw", file_bytes)
        self.imported = RawLayer(spark, f"{root}/history", file_bytes, HISTORY_SCHEMA)
        self._number_format = number_format

    def exists(self) -> bool:
        return self.loaded.exists() or self.imported.exists()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self._typed(lambda layer: layer.read(days))

    def read_covering(self, snapshots: DataFrame) -> DataFrame:
        return self._typed(lambda layer: layer.read_covering(snapshots), snapshots)

    def read_as_text(self) -> DataFrame:
        """Return all rows in the raw layer's schema, for auditing the unparsed strings.

        Imported numbers are formatted so that they round-trip exactly. Unparseable ones are null.
        """
        loaded_df = self.loaded.read()
        if not self.imported.exists():
            return loaded_df
        weight = format_decimal(col("participacao"), self._number_format)
        quantity = col("qtd_teorica").cast("string")
        imported_df = self._not_reloaded(self.imported.read(), loaded_df)
        formatted_df = imported_df.withColumns(
            {"participacao": weight, "qtd_teorica": quantity}
        )
        return loaded_df.unionByName(formatted_df.select(*RAW_COLUMNS))

    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        log_uris = [layer.log.folder.uri for layer in (self.loaded, self.imported)]
        return stream_changes(self.loaded.spark, log_uris, RAW_KEY_SCHEMA)

    def _typed(
        self,
        read_layer: Callable[[RawLayer], DataFrame],
        snapshots: DataFrame | None = None,
    ) -> DataFrame:
        metadata_cols = {
            "stored_as": lit(self._number_format.stored_as),
            "origin": lit("loaded"),
        }
        loaded_df = parse_numeric_columns(
            read_layer(self.loaded), self._number_format
        ).withColumns(metadata_cols)
        if not self.imported.exists():
            return loaded_df
        imported_df = self._not_reloaded(
            read_layer(self.imported), loaded_df, snapshots
        )
        return loaded_df.unionByName(imported_df.withColumn("origin", lit("imported")))

    def _not_reloaded(
        self,
        imported_df: DataFrame,
        loaded_df: DataFrame,
        snapshots: DataFrame | None = None,
    ) -> DataFrame:
        """Return the imported rows not superseded by a loaded snapshot. Only the few overlapping days are anti-joined.

        If the layers were read for specific ``snapshots``, other snapshots on those days cannot be checked and
        are dropped.
        """
        shared_partitions = set(self.loaded.folder.partitions()) & set(
            self.imported.folder.partitions()
        )
        is_shared_day = day_predicate(
            [date.fromisoformat(name.partition("=")[2]) for name in shared_partitions]
        )
        may_overlap = is_shared_day | parse_day(col("dt")).isNull()
        overlap_df = imported_df.filter(may_overlap)
        if snapshots is not None:
            overlap_df = skew_join(
                overlap_df, to_raw_keys(snapshots), _KEY, "left_semi"
            )
        loaded_keys = loaded_df.filter(may_overlap).select(*_KEY).distinct()
        return imported_df.filter(~may_overlap).union(
            skew_join(overlap_df, loaded_keys, _KEY, "left_anti")
        )
