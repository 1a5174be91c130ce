"""A commit log of numbered JSON files, whose latest entry is the committed state of a job."""

from pyspark.sql import SparkSession

from barbwatch.sources import filesystem


class Journal:
    """An append-only log. Writes are atomic, so a crash cannot corrupt the committed state.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        names = filesystem.list_names(spark, folder)
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._length = max(versions, default=0)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def length(self) -> int:
        """Return the current number of entries."""
        while filesystem.exists(self._spark, self._path(self._length + 1)):
            self._length += 1
        return self._length

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        length = self.length()
        return filesystem.read_json(self._spark, self._path(length)) if length else {}

    def add(self, entry: dict) -> None:
        """Append an entry after the last one seen; fail if another writer has already done so."""
        filesystem.create_json(self._spark, self._path(self._length + 1), entry)
        self._length += 1
