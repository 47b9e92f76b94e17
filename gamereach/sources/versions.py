"""Versioned outputs with atomic publishing.

Each run writes to its own folder, ``<output>/v<number>-<attempt>``, and commits by creating an
empty marker file there. Readers use the highest committed version, so they never see partial
output. Nothing is renamed, so this is also safe on object stores. Earlier versions are immutable
and remain available for in-flight reads and rollbacks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gamereach.sources import files

PUBLISHED_MARKER = "_PUBLISHED"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """The outputs of a single run."""

    spark: SparkSession
    number: int
    path: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned output folder with a single writer and any number of readers."""

    spark: SparkSession
    path: str

    def history(self) -> Iterator[Version]:
        """Yield published versions, newest first, deduplicated by version number."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        attempts = [
            (int(match[1]), f"{self.path}/{match[0]}") for match in matches if match
        ]
        last_number = None
        for number, path in sorted(attempts, reverse=True):
            if number != last_number and files.exists(
                self.spark, f"{path}/{PUBLISHED_MARKER}"
            ):
                last_number = number
                yield Version(self.spark, number, path)

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if none is published."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return version

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        version = Version(
            self.spark, number, f"{self.path}/v{number:08}-{uuid.uuid4().hex[:12]}"
        )
        yield version
        files.write_text(self.spark, f"{version.path}/{PUBLISHED_MARKER}", "")
