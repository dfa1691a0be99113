"""A commit log for replacing a folder's contents atomically, so readers never see missing or partial data."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from whistlebook.sources.folder import Folder

logger = logging.getLogger(__name__)

_CLAIM_SUFFIX = ".claimed"
_COMMIT_SUFFIX = ".json"


class ConcurrentWriteError(RuntimeError):
    """Another writer claimed a newer version of the folder, so this writer's changes were not committed."""


class VersionLog:
    """Tracks the numbered versions of one output folder.

    A writer claims a version number, writes its data to new paths under that number and then commits it. Readers
    only see the latest commit, so an interrupted run has no visible effect and is safe to retry.
    Nothing is ever overwritten or deleted. A folder has one writer at a time: a new claim invalidates earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._path = f"{folder}/_versions"
        self._markers = Folder(spark, self._path)

    def claim(self) -> int:
        """Reserve and return a version number that no earlier run has used, whether or not that run committed."""
        number = max(self._numbers(_CLAIM_SUFFIX), default=0) + 1
        self._markers.create(f"{number}{_CLAIM_SUFFIX}")
        return number

    def commit(self, number: int, **metadata: Any) -> None:
        """Commit a claimed version with its `metadata`, making it the current version."""
        if number != max(self._numbers(_CLAIM_SUFFIX)):
            raise ConcurrentWriteError(
                f"Version {number} of {self._folder} was overtaken by another writer"
            )
        self._markers.publish(
            f"{number}{_COMMIT_SUFFIX}", json.dumps({"number": number, **metadata})
        )
        logger.info("Committed version %d of %s", number, self._folder)

    def current(self) -> dict[str, Any]:
        """Return the `number` and metadata of the latest commit, or an empty dict if there is none."""
        latest = max(self._numbers(_COMMIT_SUFFIX), default=None)
        return (
            {}
            if latest is None
            else json.loads(self._markers.read(f"{latest}{_COMMIT_SUFFIX}"))
        )

    def outdated_markers(self) -> list[str]:
        """Return the paths of the marker files that predate the latest commit."""
        latest = max(self._numbers(_COMMIT_SUFFIX), default=0)
        names = self._markers.names()
        return [
            f"{self._path}/{name}"
            for name in sorted(names)
            if int(name.partition(".")[0]) < latest
        ]

    def _numbers(self, suffix: str) -> list[int]:
        return [
            int(name.removesuffix(suffix))
            for name in self._markers.names()
            if name.endswith(suffix)
        ]
