"""A commit log that atomically updates a small JSON document and retains its version history."""

import json

from pyspark.sql import SparkSession

from fxtally.files import Folder


class CommitLog:
    """A directory of numbered JSON files, where the highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._version: int | None = None

    def version(self) -> int:
        """Return the current version, or 0 if nothing has been committed."""
        version = self._version
        if version is None:
            commit_files = [
                name for name in self._folder.names() if name.endswith(".json")
            ]
            version = max(
                (int(name.removesuffix(".json")) for name in commit_files), default=0
            )
        while self._folder.has(_file_name(version + 1)):
            version += 1
        self._version = version
        return version

    def read(self, version: int | None = None) -> dict:
        """Read the document at ``version``, defaulting to the current one. Version 0 returns an empty dict."""
        version = self.version() if version is None else version
        return (
            json.loads(self._folder.read_text(_file_name(version))) if version else {}
        )

    def write(self, document: dict, version: int | None = None) -> None:
        """Commit the next version. If ``version`` is given, fail if another writer has already committed it."""
        name = _file_name(version or self.version() + 1)
        self._folder.add_text(name, json.dumps(document) + "\n")


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
