"""Commit protocol for replacing a table's files, and the log of numbered commits.

Spark writes to a staging directory, so a failed job leaves the table unchanged. Renaming that directory to
``pending`` is the commit point. The pending commit lists the files to remove and add, applies them by renames, and
is then assigned the next commit number. If a writer crashes midway, the next writer completes the pending commit.

The table directory therefore contains only active files and works with any Parquet reader. No data is deleted:
replaced files are moved to ``_commits/TABLE/NUMBER/replaced``, which allows time travel to any commit. Table versions
are identified by commit number. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

from foliolake.sources.change_stream import commit_name, find_last_commit
from foliolake.sources.folders import Folder, OwnedFolder

COMMITS_DIR = "_commits"
NEW_FILES_DIR = "files"
REPLACED_FILES_DIR = "replaced"

_SWAP_PLAN_FILE = "swap.json"
_MAX_CONCURRENT_RENAMES = 8
_READER_PATIENCE_SECONDS = 60


class IncompleteCommitError(RuntimeError):
    """Raised when a commit is still pending, so a read could miss rows."""


class ExpiredVersionError(LookupError):
    """Raised when files of an earlier version no longer exist, so a read would miss rows."""


class SwapPlan(NamedTuple):
    """Relative paths of the files or directories to remove and add, and of the leaf partitions written or emptied."""

    leaving: list[str]
    arriving: list[str]
    filled: list[str]
    vacated: list[str]


class Commit(NamedTuple):
    """A commit's swap plan and timestamp. Commits written by earlier releases have no timestamp."""

    swap: SwapPlan
    decided_at: datetime | None


def folder_of(file: str) -> str:
    return file.rpartition("/")[0]


def plan_swap(
    table: Folder,
    new: Collection[str],
    replaced: Collection[str],
    retained: Iterable[str],
) -> SwapPlan:
    """Plan the fewest renames that swap these files. A directory with no ``retained`` paths is moved as a whole."""
    retained_prefixes = {prefix for path in retained for prefix in _path_prefixes(path)}

    def find_movable_roots(files: Iterable[str]) -> set[str]:
        return {
            next(
                prefix
                for prefix in _path_prefixes(file)
                if prefix not in retained_prefixes
            )
            for file in files
        }

    to_remove, to_add = find_movable_roots(replaced), find_movable_roots(new)
    to_remove |= {
        path for path in to_add - to_remove - set(new) if (table / path).exists()
    }
    written_dirs = set(map(folder_of, new))
    return SwapPlan(
        *map(
            sorted,
            (
                to_remove,
                to_add,
                written_dirs,
                set(map(folder_of, replaced)) - written_dirs - retained_prefixes,
            ),
        )
    )


class CommitLog:
    """A table's commit log, stored alongside it. ``on_swap`` is called before each commit is marked complete."""

    def __init__(
        self,
        spark: SparkSession,
        table: Folder,
        on_swap: Callable[[SwapPlan], None] | None = None,
    ) -> None:
        self._spark = spark
        self._table = table
        self._on_swap = on_swap
        self.folder = table.parent / COMMITS_DIR / table.name
        self._pending = self.folder / "pending"

    def last(self) -> int:
        """Return the number of the latest completed commit (1-based), or 0 if there is none."""
        return find_last_commit(lambda number: self.entry(number).exists())

    def entry(self, number: int) -> Folder:
        return self.folder / commit_name(number)

    def read(self, number: int) -> Commit:
        return _read_commit(self.entry(number))

    def version_at(self, as_of: datetime) -> int:
        """Return the latest version at ``as_of``, based on the writers' clocks. Naive datetimes are treated as UTC."""
        as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        number = bisect_right(
            range(1, self.last() + 1),
            as_of,
            key=lambda n: self.read(n).decided_at or as_of,
        )
        if number and not self.read(number).decided_at:
            raise ValueError(
                f"Commit {number} of {self._table.uri} has no time; name the version by its number"
            )
        return number

    def files_at(
        self,
        version: int,
        list_files: Callable[[Folder], list[str]],
        path_filter: Callable[[str], bool],
    ) -> list[tuple[Folder, list[str]]]:
        """Return a version's files, grouped by current base directory, by replaying later commits in reverse.

        ``list_files`` lists the requested files under a base directory, and ``path_filter`` checks whether a relative
        path can contain any. Expired files raise an error only if they are requested and belonged to the version.
        """
        self.await_complete()
        latest = self.last()
        if not 0 <= version <= latest:
            raise ValueError(
                f"{self._table.uri} has the versions 0 to {latest}, not {version}"
            )
        file_groups, expired = [(self._table, list_files(self._table))], []
        for number in range(latest, version, -1):
            swap, replaced_dir = (
                self.read(number).swap,
                self.entry(number) / REPLACED_FILES_DIR,
            )
            if added := set(filter(path_filter, swap.arriving)):
                file_groups = [
                    (base, older)
                    for base, files in file_groups
                    if (older := _exclude_paths_under(files, added))
                ]
                expired = _exclude_paths_under(expired, added)
            if removed := list(filter(path_filter, swap.leaving)):
                file_groups.append((replaced_dir, list_files(replaced_dir)))
                expired += [
                    path for path in removed if not (replaced_dir / path).exists()
                ]
        if expired:
            raise ExpiredVersionError(
                f"Version {version} needs what {(self._table / expired[0]).uri} held, which is gone"
            )
        return [(base, files) for base, files in file_groups if files]

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging directory for the next commit. It is deleted on exit unless it was committed."""
        staging_dir = OwnedFolder(
            self._spark, f"{self.folder.uri}/staged-{uuid.uuid4().hex}"
        )
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def commit(self, staging_dir: Folder, swap: SwapPlan) -> None:
        staging_dir.write_text(
            _SWAP_PLAN_FILE,
            json.dumps(
                {**swap._asdict(), "decided_at": datetime.now(timezone.utc).isoformat()}
            ),
        )
        staging_dir.rename(self._pending)
        self.complete()

    def complete(self) -> bool:
        """Apply the pending commit, resuming it if it was interrupted. Return whether a commit was pending."""
        if not self._pending.exists():
            return False
        swap = _read_commit(self._pending).swap
        replaced_dir = self._pending / REPLACED_FILES_DIR
        new_dir = self._pending / NEW_FILES_DIR

        def archive_path(path: str) -> None:
            if not (replaced_dir / path).exists():
                (self._table / path).rename(replaced_dir / path)

        def publish_path(path: str) -> None:
            if (new_dir / path).exists():
                (new_dir / path).rename(self._table / path)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(archive_path, swap.leaving))
            list(pool.map(publish_path, swap.arriving))
        self._table.create()
        if self._on_swap:
            self._on_swap(swap)
        self._pending.rename(self.entry(self.last() + 1))
        return True

    def await_complete(self) -> None:
        """Wait for a pending commit, with a timeout because readers cannot tell a slow writer from a crashed one."""
        deadline = time.monotonic() + _READER_PATIENCE_SECONDS
        while self._pending.exists():
            if time.monotonic() > deadline:
                raise IncompleteCommitError(
                    f"{self._table.uri} is being changed. If its writer died, recover the lake"
                )
            time.sleep(0.2)


def _read_commit(commit_dir: Folder) -> Commit:
    plan = json.loads(commit_dir.read_text(_SWAP_PLAN_FILE))
    committed_at = plan.pop("decided_at", None)
    return Commit(
        SwapPlan(**plan), committed_at and datetime.fromisoformat(committed_at)
    )


def _exclude_paths_under(paths: Iterable[str], prefixes: set[str]) -> list[str]:
    """Return the paths that are neither equal to nor nested under any of ``prefixes``."""
    return [path for path in paths if prefixes.isdisjoint(_path_prefixes(path))]


def _path_prefixes(path: str) -> list[str]:
    """Return the table root (an empty string), each parent directory, and the path itself."""
    segments = path.split("/")
    return ["/".join(segments[:depth]) for depth in range(len(segments) + 1)]
