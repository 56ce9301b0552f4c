"""Intermediate results materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from foliolake.session import scoped_settings, get_write_settings
from foliolake.sources.folders import OwnedFolder

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foliolake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete the temporary lakes and intermediate tables created inside the block when it exits.

    A named query's result is read from these files, so they must exist until the caller has consumed it.
    """
    with ExitStack() as stack:
        stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the enclosing :func:`temporary_results` block exits. No-op outside such a block."""
    if (stack := _CLEANUP_STACK.get()) is not None:
        stack.callback(callback)


def create_shared_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a unique directory, owned by this process, under the checkpoint directory."""
    return OwnedFolder(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


class Scratch:
    """Temporary Parquet tables in the checkpoint directory, for results that a job reads more than once.

    Unlike a checkpoint, a table gives Spark accurate size statistics, so it is broadcast only if it is small,
    and it supports column pruning in later steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: OwnedFolder | None = None

    def reserve(self) -> None:
        """Create the scratch directory now. It is deleted when the enclosing :func:`temporary_results` block exits."""
        if self._folder is None:
            self._folder = create_shared_folder(self._spark, "scratch")
            register_cleanup(self.clear)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The result is valid until :meth:`clear` is called."""
        self.reserve()
        path = f"{self._folder.uri}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete all tables written by this instance."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None


class SnapshotScratch(Scratch):
    """Scratch tables computed from snapshot rows, using write settings that keep tasks small enough for them."""

    def table(self, df: DataFrame) -> DataFrame:
        with scoped_settings(df.sparkSession, get_write_settings(self._spark)):
            return super().table(df)
