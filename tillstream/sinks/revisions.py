"""Numbered revision folders with atomic, idempotent commits that tolerate failures and replays."""

import json
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

from tillstream.files import FileSystem

METADATA_FILE = "_notes.json"
MAX_CACHED_REVISIONS = 8


class RevisionStore:
    """A single-writer store of `revision=N` subfolders.

    Each instance caches only the most recent revisions, which are all a running job needs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        self._recent = self.revisions()[-MAX_CACHED_REVISIONS:]
        self._notes_of = lru_cache(MAX_CACHED_REVISIONS)(self._read_notes)

    def folder(self, revision: int) -> str:
        return f"{self.path}/revision={revision}"

    def revisions(self, before: int | None = None) -> list[int]:
        """List committed revisions in ascending order, optionally only those below `before`."""
        folders = self.files.glob(f"{self.path}/revision=*")
        return _filter_below(
            sorted(int(folder.rpartition("=")[2]) for folder in folders), before
        )

    def latest(self, before: int | None = None) -> int | None:
        candidates = _filter_below(self._recent, before)
        if not candidates and len(self._recent) == MAX_CACHED_REVISIONS:
            candidates = self.revisions(before)
        return max(candidates, default=None)

    def has_revision(self, before: int | None = None) -> bool:
        return self.latest(before) is not None

    def next_revision(self) -> int:
        return max(self._recent, default=-1) + 1

    def notes(self, before: int | None = None) -> dict:
        """Return the latest revision's metadata, or an empty dict if there is no revision."""
        latest = self.latest(before)
        return {} if latest is None else self._notes_of(latest)

    def commit(
        self,
        write_fn: Callable[[str], dict | None] | None,
        revision: int | None = None,
        **metadata,
    ) -> str:
        """Write a revision (default: the next) with `write_fn`, commit it and return its folder.

        `write_fn` may return additional metadata. This is a no-op if the revision already exists.
        """
        if revision is None:
            revision = self.next_revision()
        if self.latest(before=revision + 1) != revision:
            staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
            if write_fn:
                metadata |= write_fn(staging_path) or {}
            self.files.write_text(
                f"{staging_path}/{METADATA_FILE}", json.dumps(metadata)
            )
            self.files.rename(staging_path, self.folder(revision))
            self._recent = sorted([*self._recent, revision])[-MAX_CACHED_REVISIONS:]
        return self.folder(revision)

    def settle(self, revision: int, **metadata) -> dict:
        """Commit `metadata` and return the stored values, which on replay are the first run's."""
        self.commit(None, revision, **metadata)
        return self._notes_of(revision)

    def _read_notes(self, revision: int) -> dict:
        return json.loads(
            self.files.read_text(f"{self.folder(revision)}/{METADATA_FILE}")
        )


def _filter_below(numbers: list[int], limit: int | None) -> list[int]:
    return [number for number in numbers if limit is None or number < limit]
