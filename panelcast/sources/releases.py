"""An append-only store of versioned directories, each published atomically.

Each run writes to its own directory under ``runs`` and is published by creating an empty marker file under
``_published`` whose name references the run. Nothing is renamed, modified or deleted, so publishing is also atomic on
object stores, and readers of a release are unaffected by later releases.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from panelcast.sources.files import (
    count_matching_entries,
    escape_glob,
    glob,
    read_text,
    timestamped_name,
    write_text,
)

PUBLISHED = "_published"
FAILURE_NOTE = "_FAILED"


class Release(NamedTuple):
    """A release's 1-based version ``number`` and the ``path`` of its run directory."""

    number: int
    path: str


@dataclass(frozen=True)
class ReleaseStore:
    """The releases stored under one root directory."""

    spark: SparkSession
    folder: str

    def is_empty(self) -> bool:
        """Return whether the store has no published releases."""
        return not count_matching_entries(self.spark, self.folder, PUBLISHED)

    def all(self) -> list[Release]:
        """Return all releases, oldest first."""
        markers = map(
            posixpath.basename,
            glob(self.spark, f"{escape_glob(self.folder)}/{PUBLISHED}/[0-9]*"),
        )
        return [
            Release(number, f"{self.folder}/runs/{name.partition('-')[2]}")
            for number, name in enumerate(markers, 1)
        ]

    def get(self, number: int | None = None) -> Release:
        """Return the release with the given number, or the current release by default."""
        releases = self.all()
        number = len(releases) if number is None else number
        if not 1 <= number <= len(releases):
            raise LookupError(
                f"{self.folder} has {len(releases)} releases, and none is number {number}"
            )
        return releases[number - 1]

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new run path and publish it if the block succeeds. On failure, record the error there and re-raise."""
        run_path = f"{self.folder}/runs/{timestamped_name('run')}"
        try:
            yield run_path
        except Exception as error:
            write_text(
                self.spark,
                f"{run_path}/{FAILURE_NOTE}",
                f"{type(error).__name__}: {error}",
            )
            raise
        self._point_to(run_path)

    def restore(self, number: int) -> None:
        """Roll back to an earlier release by republishing it under a new number."""
        self._point_to(self.get(number).path)

    def failures(self) -> dict[str, str]:
        """Return the error message of each failed run, keyed by run directory."""
        failure_markers = glob(
            self.spark, f"{escape_glob(self.folder)}/runs/*/{FAILURE_NOTE}"
        )
        return {
            posixpath.dirname(marker): read_text(self.spark, marker)
            for marker in failure_markers
        }

    def _point_to(self, run_path: str) -> None:
        # Two concurrent runs can get the same sequence number. Both are then published, ordered by run name.
        write_text(
            self.spark,
            f"{self.folder}/{PUBLISHED}/{len(self.all()) + 1:09d}-{posixpath.basename(run_path)}",
            "",
        )
