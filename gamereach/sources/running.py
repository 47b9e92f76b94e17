"""A merge-on-read table maintained incrementally by a stream or a recurring job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamereach.functions.columns import quote_identifiers
from gamereach.sources import files
from gamereach.sources.versions import Version, VersionedFolder

_ROWS_FOLDER = "rows"
_METADATA_FILE = "label.json"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A snapshot plus the changes from later batches, merged on read.

    Each batch writes only its own changes, so its cost is independent of the table size.
    Changes are versioned by batch ID, which makes replaying a batch idempotent.

    Attributes:
        merge: Reduces any union of snapshot and change rows to their merged state, preserving
            the columns. If omitted, the table is append-only.
        max_changes: Number of batches since the last snapshot that triggers compaction.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_changes: int = 32

    @property
    def _snapshots(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/snapshots")

    @property
    def _changes(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/changes")

    @property
    def n_batches(self) -> int:
        """The number of committed batches, which is also the next batch ID."""
        latest = self._changes.latest()
        return latest.number if latest else 0

    def _versions(self, n_batches: int) -> list[Version]:
        """Return the snapshot and change versions that make up the table after ``n_batches``."""
        snapshot = next(
            (v for v in self._snapshots.history() if v.number <= n_batches), None
        )
        base_number = snapshot.number if snapshot else 0
        changes = takewhile(
            lambda version: version.number > base_number, self._changes.history()
        )
        return [v for v in (snapshot, *changes) if v and v.number <= n_batches]

    def _union(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.parquet(
            *[f"{version.path}/{_ROWS_FOLDER}" for version in versions]
        )

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        if self._snapshots.latest() is None:
            with self._snapshots.publish(0) as snapshot:
                snapshot.write(_ROWS_FOLDER, df)

    def add(
        self, batch_id: int, changes: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Commit a batch's changes with an optional lookup label, and return them as stored."""
        if self.n_batches > batch_id + 1:
            raise RuntimeError(
                f"{self.path} is ahead of its stream, whose progress must be lost."
            )
        prior_versions = self._versions(batch_id) if self.merge else []
        if len(prior_versions) > self.max_changes:
            with self._snapshots.publish(batch_id) as snapshot:
                snapshot.write(_ROWS_FOLDER, self.merge(self._union(prior_versions)))
        with self._changes.publish(batch_id + 1) as version:
            if label is not None:
                files.write_json(self.spark, f"{version.path}/{_METADATA_FILE}", label)
            return version.write(_ROWS_FOLDER, changes)

    def find(self, label: str) -> int | None:
        """Return the ID of the batch committed with this label, or None."""
        for version in self._changes.history():
            path = f"{version.path}/{_METADATA_FILE}"
            if (
                files.exists(self.spark, path)
                and files.read_json(self.spark, path) == label
            ):
                return version.number - 1
        return None

    def unmerged_before(self, batch_id: int) -> DataFrame | None:
        """Return the snapshot and change rows preceding a batch, for filtering before the merge."""
        versions = self._versions(batch_id)
        return self._union(versions) if versions else None

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of the end of a batch, by default the last committed one."""
        versions = self._versions(self.n_batches if batch_id is None else batch_id + 1)
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return (
            self.merge(self._union(versions)) if self.merge else self._union(versions)
        )


def merge_by_sum(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums count deltas by key."""

    def merge(df: DataFrame) -> DataFrame:
        count_cols = df.drop(*keys).columns
        return df.groupBy(quote_identifiers(keys)).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )

    return merge
