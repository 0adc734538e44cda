"""Spark runtime utilities for sessions, shared storage, parallelism and package distribution."""

import io
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from evenhand.functions.values import quoted
from evenhand.sources.folders import Folder

_SETUP_LOCK = threading.RLock()
_ARCHIVE_PREFIX = "evenhand-library-"


def build_session(app_name: str = "evenhand", **settings: str) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``.

    A local master uses Unix domain sockets for its Python workers. Over TCP, most short tasks wait
    40 ms for a delayed ACK, which is longer than a training pass takes.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if os.name == "posix" and _is_local(settings.get("spark.master", "")):
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | settings)
        .getOrCreate()
    )


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if path is None:
            if not _is_local(sc.master):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            path = tempfile.mkdtemp(prefix="evenhand-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage.

    Use this for wide, frequently read tables: Parquet is much smaller than a checkpoint and
    supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its size in bytes from its values."""
    size_exprs = [_size_sql(quoted(field.name), field.dataType) for field in df.schema]
    materialized = materialize(df)
    [(n_bytes,)] = materialized.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return materialized, n_bytes


def _size_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        field_sizes = (
            _size_sql(f"{expr}.{quoted(field.name)}", field.dataType) for field in dtype
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        reducer = f"(_bytes, _element) -> _bytes + 16L + {_size_sql('_element', dtype.elementType)}"
        return f"16L + coalesce(aggregate({expr}, 0L, {reducer}), 0)"
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    return "16L"


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect fitted state, raising an error above ``limit`` rows to avoid a driver OOM."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow so that reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition a scanned or materialized DataFrame so expensive per-row work uses all cores.

    Rows are hash-partitioned by ``keys``, defaulting to the first column. A DataFrame that already
    has enough partitions is returned unchanged, without a shuffle.
    """
    n_partitions = task_count(df)
    if n_partitions == df.rdd.getNumPartitions():
        return df
    return df.repartition(n_partitions, *(keys or df.columns[:1]))


def task_count(df: DataFrame) -> int:
    """Return the partition count of a scanned or materialized DataFrame, at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in separate threads so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], Any]) -> Iterator[Future]:
    """Run ``step`` in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(step))


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the Python workers, once per application."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if any(_ARCHIVE_PREFIX in file_name for file_name in sc.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        file_name = f"{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
        sc.addPyFile(get_shared_folder(spark).create_file(file_name, buffer.getvalue()))
