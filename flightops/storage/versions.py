"""A commit log of numbered JSON manifests that list the current data files.

Jobs write their data to new directories and then commit one manifest. Readers use the latest manifest, so changes
become visible atomically and nothing has to be deleted or overwritten.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from flightops.storage import files

_VERSION_FILE = re.compile(r"(\d+)\.json")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed a conflicting change after this one started."""


class VersionLog:
    """The log of versions committed under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_versions"
        self._seen = 0

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version number and its manifest, or ``(0, None)`` if the log is empty."""
        version = self._seen or self._highest_listed()
        while files.exists(self._spark, self._path(version + 1)):
            version += 1
        self._seen = version
        return version, (
            json.loads(files.read_bytes(self._spark, self._path(version)))
            if version
            else None
        )

    def add(self, version: int, manifest: dict) -> None:
        """Commit ``manifest`` as ``version``, raising ``ConcurrentWriteError`` if that version already exists."""
        try:
            files.write_bytes(
                self._spark,
                self._path(version),
                json.dumps(manifest, indent=1).encode(),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {version} already exists in {self._folder}"
            ) from error

    def _highest_listed(self) -> int:
        matches = map(
            _VERSION_FILE.fullmatch, files.list_folder(self._spark, self._folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
