"""Tables that change together, published as numbered versions.

A change writes new Parquet folders first and then one small file that names
every table's folders.  That file appears whole or not at all, so readers see
either all of a change or nothing, and what they read stays as it is while later
versions appear.  Two writers that start from the same version can't both
publish.  Appending to a table adds a folder; nothing stored is rewritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from .files import list_names, publish_text, read_text


class ChangedMeanwhile(RuntimeError):
    """Someone else published a version since this one was read."""


class Snapshots:
    """Versioned tables under one folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int:
        """The newest version; 0 before the first."""
        names = list_names(self.spark, f"{self.root}/versions")
        return int(names[-1].removesuffix(".json")) if names else 0

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """Each table's folders in a version, by default the newest."""
        version = self.version() if version is None else version
        return json.loads(read_text(self.spark, f"{self.root}/versions/{version:012d}.json")) if version else {}

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """A table as of a version; null if it has none."""
        folders = self.folders(version).get(table)
        return self.spark.read.parquet(*folders) if folders else None

    def publish(self, since: int, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                adopt: dict[str, str] | None = None) -> int:
        """Publish the version after ``since``: tables given anew, rows added to others, and existing Parquet folders taken in as they are."""
        folders = self.folders(since)
        for table, rows in (replace or {}).items():
            folders[table] = [self._write(table, rows)]
        for table, rows in (append or {}).items():
            folders[table] = [*folders.get(table, []), self._write(table, rows)]
        for table, folder in (adopt or {}).items():
            folders[table] = [folder]
        draft = f"{self.root}/drafts/{uuid.uuid4().hex}.json"
        if not publish_text(self.spark, draft, f"{self.root}/versions/{since + 1:012d}.json", json.dumps(folders)):
            raise ChangedMeanwhile(f"Version {since + 1} of {self.root} exists")
        return since + 1

    def _write(self, table: str, rows: DataFrame) -> str:
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders written here that none of the newest ``keep`` versions names; they can be deleted once no reader is left."""
        newest = self.version()
        kept = {f for v in range(max(1, newest - keep + 1), newest + 1) for folders in self.folders(v).values() for f in folders}
        tables = {table for v in range(1, newest + 1) for table in self.folders(v)}
        written = {f"{self.root}/{table}/{name}" for table in tables for name in list_names(self.spark, f"{self.root}/{table}")}
        return sorted(written - kept)
