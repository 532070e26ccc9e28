"""Atomic commits of new table versions.

A rebuild writes to a new directory and then commits it to a manifest. Readers resolve paths through
the manifest, so they see the old version until the new one is complete and never see the output of
a failed write. Superseded versions are kept for in-flight readers and left to a retention policy.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from velolake.sources import files


def generate_version_id() -> str:
    """Generate a unique version ID for use as a directory name."""
    return f"v-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Manifest:
    """Key-value entries stored as numbered snapshots in ``<folder>/_ledger``; the last is current."""

    spark: SparkSession
    folder: str

    def read(self) -> dict[str, str]:
        """Return the current entries, or an empty dict if nothing has been committed."""
        return self._page(self._last_number())

    def record(self, entries: Mapping[str, str]) -> None:
        """Atomically upsert ``entries``, leaving other keys unchanged."""
        snapshot_id = self._last_number()
        current = self._page(snapshot_id)
        if (merged := {**current, **entries}) != current:
            files.write_text_atomically(
                self.spark, self._path(snapshot_id + 1), json.dumps(merged)
            )

    def _last_number(self) -> int:
        snapshot_files = files.glob_paths(
            self.spark, f"{self.folder}/_ledger", "*.json", last=1
        )
        return int(snapshot_files[0].removesuffix(".json")) if snapshot_files else 0

    def _page(self, snapshot_id: int) -> dict[str, str]:
        return (
            json.loads(files.read_text(self.spark, self._path(snapshot_id)))
            if snapshot_id
            else {}
        )

    def _path(self, snapshot_id: int) -> str:
        return f"{self.folder}/_ledger/{snapshot_id:012}.json"
