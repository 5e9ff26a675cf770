"""Write-ahead record of every part that a job has started writing to a store.

Each part is registered before any data is written, as a small marker file of the same name:

    <folder>/_ledger/deliveries/<unique name>

This lets any later process distinguish files left by loads, including crashed ones, from files
added externally. Deletion is more restricted: a process deletes only the parts it created itself,
never a path that it has only read.
"""

from collections import defaultdict

from pyspark.sql import SparkSession

from scorebook.sources.filesystem import Location

LEDGER_FOLDER = "_ledger"

# Parts created by this process and not yet removed, keyed by store folder.
_created_by_process: dict[str, set[str]] = defaultdict(set)


class Ledger:
    """Tracks the parts written to a store. Part and file paths are relative to the store folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._own = _created_by_process[Location(spark, folder).qualified()]

    def enter(self, part: str) -> None:
        self._entry(part).publish_text(self._spark.sparkContext.applicationId)
        self._own.add(part)

    def parts(self) -> list[str]:
        """Return the parts registered by any process."""
        tables = self._entry("").names()
        return [
            f"{table}/{name}" for table in tables for name in self._entry(table).names()
        ]

    def own_parts(self) -> set[str]:
        """Return the parts registered by this process."""
        return set(self._own)

    def writer_of(self, part: str) -> str:
        """Return the id of the Spark application that created a part."""
        return self._entry(part).read_text()

    def remove(self, path: str) -> int:
        """Delete one of `own_parts`, or a file inside one, and return the bytes freed."""
        if get_containing_part(path) not in self._own:
            raise ValueError(
                f"{path} in {self._folder} was not written by this process"
            )
        location = Location(self._spark, f"{self._folder}/{path}")
        freed_bytes = location.size() if location.exists() else 0
        location.delete()
        if path in self._own:
            # Delete the ledger entry last, so that a crash in between leaves no untracked files.
            self._entry(path).delete()
            self._own.remove(path)
        return freed_bytes

    def _entry(self, part: str) -> Location:
        return Location(self._spark, f"{self._folder}/{LEDGER_FOLDER}/{part}")


def get_containing_part(path: str) -> str:
    """Return the part that contains `path`, or `path` itself if it is a part."""
    return "/".join(path.split("/")[:2])
