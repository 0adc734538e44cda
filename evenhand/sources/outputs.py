"""Job outputs stored as immutable, versioned Parquet directories.

An in-place overwrite deletes the old data before writing the new data, so a failure in between
loses both. Instead, every write goes to a new numbered directory and is committed once Spark writes
its ``_SUCCESS`` marker. Readers always see a complete table, and nothing is ever deleted.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from evenhand.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from evenhand.sources.folders import Folder

Merge = Callable[[DataFrame], DataFrame]

MIN_PARTS_TO_MERGE = 16
MAX_PARTS = 512


class Outputs:
    """The named output tables of a job.

    ``output_dir`` defaults to a new directory in shared storage. Reuse the same ``output_dir`` to
    replace the tables of an earlier run, or to resume it.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, output_dir or new_scratch_path(spark, "outputs"))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically replace a table with ``df`` and read it back."""
        path = self.save(name, df.write.format("parquet").partitionBy(*partition_by))
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def save(self, name: str, writer: DataFrameWriter) -> str:
        """Write a new table version using a writer of any format and return its path."""
        versions = _NumberedFolders(self.folder / name, "version")
        return versions.save(max(versions.finished(), default=0) + 1, writer)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently and read them back."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def has(self, name: str) -> bool:
        """Return whether a table has a committed version."""
        return bool(_NumberedFolders(self.folder / name, "version").finished())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        versions = _NumberedFolders(self.folder / name, "version").finished()
        if not versions:
            raise FileNotFoundError(
                f"No table {name!r} has been written to {self.folder.path}"
            )
        return self.spark.read.parquet(versions[max(versions)])

    def batch_table(
        self,
        name: str,
        schema: str | StructType,
        merge_fn: Merge | None = None,
        sorted_by: str | None = None,
    ) -> "BatchTable":
        """Return a table that is written incrementally in numbered batches."""
        return BatchTable(self.folder / name, schema, merge_fn, sorted_by)


class BatchTable:
    """A table that commits each numbered batch exactly once.

    ``merge_fn`` reduces rows sharing a key to a single row of the same schema, for example by
    keeping the latest or summing counts; it must be associative. Adding a batch is then an upsert
    whose cost depends only on the batch size: rows are merged on read and periodically compacted
    into a snapshot. Without ``merge_fn`` the table is append-only. With ``sorted_by``, rows are
    sorted by that column on write, so that filters on it benefit from data skipping.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | StructType,
        merge_fn: Merge | None = None,
        sorted_by: str | None = None,
    ) -> None:
        self._spark = folder.spark
        self._schema = schema
        self._merge = merge_fn
        self._sorted_by = sorted_by
        self._batches = _NumberedFolders(folder, "batch")
        self._snapshots = _NumberedFolders(folder, "snapshot")

    def last_batch(self) -> int | None:
        """Return the last committed batch number, if any."""
        return max(self._parts(), default=None)

    def add(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch idempotently, skipping numbers at or below the last committed one."""
        parts = self._parts()
        if parts and batch_no <= max(parts):
            return
        self._batches.save(batch_no, self._writer(df))
        if self._merge is not None and self._needs_snapshot(parts):
            self._snapshots.save(batch_no, self._writer(self.read()))

    def add_next(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch; safe to retry only if ``merge_fn`` ignores duplicates."""
        self.add((self.last_batch() or 0) + 1, df)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        df = self.unmerged()
        return df if self._merge is None else self._merge(df)

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows unmerged, so that callers can filter before merging.

        If ``before`` is set, read the table as it was before that batch.
        """
        paths = self._parts(before).values()
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (df.sort(self._sorted_by) if self._sorted_by else df).write.format(
            "parquet"
        )

    def _needs_snapshot(self, parts: dict[int, str]) -> bool:
        """Return whether compaction is due. Waiting for 50% growth bounds write amplification."""
        if len(parts) < MIN_PARTS_TO_MERGE:
            return False
        base_size, *batch_sizes = (
            Folder(self._spark, parts[n]).size() for n in sorted(parts)
        )
        return 2 * sum(batch_sizes) >= base_size or len(parts) >= MAX_PARTS

    def _parts(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent batches, keyed by batch number."""
        snapshots = self._snapshots.finished(before=before)
        if not snapshots:
            return self._batches.finished(before=before)
        latest = max(snapshots)
        return {latest: snapshots[latest]} | self._batches.finished(
            after=latest, before=before
        )


class _NumberedFolders:
    """Subdirectories named ``<kind>_<number>_<attempt>``; uncommitted attempts are ignored."""

    def __init__(self, parent: Folder, kind: str) -> None:
        self._parent = parent
        self._kind = kind

    def save(self, number: int, writer: DataFrameWriter) -> str:
        path = (self._parent / f"{self._kind}_{number:06d}_{uuid.uuid4().hex[:8]}").path
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def finished(
        self, after: int | None = None, before: int | None = None
    ) -> dict[int, str]:
        paths = {}
        for name in self._parent.names():
            if match := re.fullmatch(rf"{self._kind}_(-?\d+)_\w+", name):
                number = int(match[1])
                folder = self._parent / name
                in_range = (after is None or number > after) and (
                    before is None or number < before
                )
                if in_range and (folder / "_SUCCESS").exists():
                    paths[number] = folder.path
        return paths
