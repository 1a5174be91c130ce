"""Copy-on-write Parquet tables with atomic updates, without a lakehouse table format."""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, from_json, lit, xxhash64
from pyspark.sql.types import StructType

from barbwatch.errors import SchemaMismatchError
from barbwatch.functions.numeric import count_below
from barbwatch.sources import filesystem
from barbwatch.sources.journal import Journal
from barbwatch.sources.tables import SMALL_ROW_GROUPS, empty_table

ROWS_PER_FILE = 2_000_000

# Compact small files once this many are in the same size tier, which limits write amplification.
_MERGE_WIDTH = 16


class _DataFile(NamedTuple):
    folder: str
    name: str
    n_rows: int
    low: int
    high: int


def _select_files_to_compact(files: Sequence[_DataFile]) -> list[_DataFile]:
    size_tiers = defaultdict(list)
    for file in files:
        if file.n_rows * _MERGE_WIDTH < ROWS_PER_FILE:
            size_tiers[int(math.log(file.n_rows, _MERGE_WIDTH))].append(file)
    return [
        file
        for tier in size_tiers.values()
        if len(tier) >= _MERGE_WIDTH
        for file in tier
    ]


class VersionedTable:
    """Parquet files of bounded size, each sorted by an integer ``key`` and tracked in a journal.

    The journal records each file's key range, so an update reads and rewrites only the files whose
    ranges contain its keys. IDs increase over time, so few files are affected. New files are
    written first and then committed to the journal. Until then readers see the previous version,
    so a crash at any point is safe. Files are never deleted; see `superseded`. Only one job may
    write at a time.

    Streaming updates may pass their increasing ``batch_id`` so that replayed batches are skipped.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: Column | str
    ):
        self.root = root
        self._spark = spark
        self._schema = schema
        self._key = coalesce(key, lit(0)).cast("long")
        self._journal = Journal(spark, f"{root}/_journal")

    def version(self) -> int:
        """Return the number of committed updates."""
        return self._journal.length()

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this batch has already been committed."""
        last_batch_id = self._journal.latest().get("batch_id")
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to files whose range contains a key from ``near``."""
        return self._read(self._files_near(near))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        if not self.has_batch(batch_id):
            self._commit(df, [], batch_id)

    def rewrite(
        self, near: DataFrame | None, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files that `read` selects for ``near`` by applying ``transform`` to them."""
        affected_files = self._files_near(near)
        self._commit(transform(self._read(affected_files)), affected_files, None)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert ``df``, which must be materialized, matching rows on the non-null ``keys``.

        Only files with matching rows are rewritten. They are found by scanning just those columns.
        """
        if self.has_batch(batch_id):
            return
        files = self._files_near(df)
        if files:
            existing_df = self._read(files).select(*keys, "_metadata.file_name")
            matched_df = (
                existing_df.join(df, list(keys), "semi").select("file_name").distinct()
            )
            matched_names = {row.file_name for row in matched_df.collect()}
            files = [file for file in files if file.name in matched_names]
        unchanged_df = self._read(files).join(df, list(keys), "anti")
        self._commit(
            unchanged_df.unionByName(df.select(*self._schema.names)), files, batch_id
        )

    def superseded(self) -> list[str]:
        """List unreferenced data files, which a retention job can delete between updates."""
        active_files = {(file.folder, file.name) for file in self._files()}
        return [
            f"{self.root}/data/{folder}/{name}"
            for folder in filesystem.list_names(self._spark, f"{self.root}/data")
            for name in filesystem.list_names(self._spark, f"{self.root}/data/{folder}")
            if name.endswith(".parquet") and (folder, name) not in active_files
        ]

    def _files(self) -> list[_DataFile]:
        entry = self._journal.latest()
        if entry and "files" not in entry:
            raise SchemaMismatchError(
                f"the journal of {self.root} lists no files; build the table anew"
            )
        return [_DataFile(*fields) for fields in entry.get("files", [])]

    def _files_near(self, df: DataFrame | None) -> list[_DataFile]:
        files = self._files()
        if df is None or not files:
            return files
        # Bucket the keys by file range boundaries, so the driver collects only bucket indices.
        bounds = sorted(
            {end for file in files for end in (max(file.low - 1, -(2**63)), file.high)}
        )
        bounds_col = from_json(lit(json.dumps(bounds)), "array<bigint>")
        buckets_df = df.select(
            count_below(bounds_col, self._key, len(bounds))
        ).distinct()
        bucket_indices = sorted(index for (index,) in buckets_df.collect())
        return [
            file
            for file in files
            if bisect_left(bucket_indices, bisect_left(bounds, file.low))
            < bisect_right(bucket_indices, bisect_left(bounds, file.high))
        ]

    def _read(self, files: Sequence[_DataFile]) -> DataFrame:
        if not files:
            return empty_table(self._spark, self._schema)
        paths = [f"{self.root}/data/{file.folder}/{file.name}" for file in files]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame) -> list[_DataFile]:
        folder = uuid.uuid4().hex
        path = f"{self.root}/data/{folder}"
        # Salt with a row hash to spread hot keys across partitions.
        partitioned_df = df.repartitionByRange(self._key, xxhash64(*df.columns))
        writer = partitioned_df.sortWithinPartitions(self._key).write
        writer.options(**SMALL_ROW_GROUPS, maxRecordsPerFile=ROWS_PER_FILE).parquet(
            path
        )
        written_df = self._spark.read.schema(self._schema).parquet(path)
        file_stats_df = written_df.groupBy("_metadata.file_name").agg(
            count("*"), F.min(self._key), F.max(self._key)
        )
        return [_DataFile(folder, *row) for row in file_stats_df.collect()]

    def _commit(
        self, df: DataFrame, replaced: Sequence[_DataFile], batch_id: int | None
    ) -> None:
        last_batch_id = (
            self._journal.latest().get("batch_id") if batch_id is None else batch_id
        )
        remaining_files = sorted(set(self._files()) - set(replaced))
        files_to_compact = _select_files_to_compact(remaining_files)
        new_files = self._write(
            df.select(*self._schema.names).union(self._read(files_to_compact))
        )
        files = sorted(set(remaining_files) - set(files_to_compact)) + new_files
        self._journal.add({"files": files, "batch_id": last_batch_id})
