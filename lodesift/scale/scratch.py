"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds the next iteration of a loop, is written as
Parquet and read back. This truncates its lineage, survives executor loss, and gives Spark accurate
size statistics, so the result is broadcast only when it really is small.
"""

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lodesift import filesystem

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_table_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_saved_tables: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_row_counts: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()
_active_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lodesift-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    app_key = (spark.sparkContext.applicationId, shared_dir)
    if app_key not in _app_scratch_dirs:
        root = filesystem.join(shared_dir, f"lodesift-{uuid.uuid4().hex}")
        _app_scratch_dirs[app_key] = filesystem.create_temp_dir(spark, root)
    return filesystem.join(_app_scratch_dirs[app_key], uuid.uuid4().hex)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. Stored tables are returned unchanged."""
    if rows in _table_paths or rows in _saved_tables:
        return rows
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    table = spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))
    _table_paths[table] = path
    if (scope := _active_scope.get()) is not None:
        scope.append(table)
    return table


def materialize_with(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_with_count(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but cache the row count so :func:`is_empty` needs no Spark job."""
    table, stats = materialize_with(rows, n=count("*"))
    _row_counts[table] = stats["n"]
    return table


def is_empty(rows: DataFrame) -> bool:
    """Return whether the DataFrame is empty, using the cached row count if available."""
    return _row_counts[rows] == 0 if rows in _row_counts else rows.isEmpty()


def mark_saved(table: DataFrame) -> DataFrame:
    """Mark a plain scan of saved files so :func:`materialize` skips it. It is never released."""
    _saved_tables.add(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that this process wrote. Other DataFrames are ignored."""
    for table in tables:
        if (path := _table_paths.pop(table, None)) is not None:
            fs, hadoop_path = filesystem.resolve_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release every scratch table written inside the block when the block exits.

    Yields a function that retains a table by transferring it to the enclosing scope.
    """
    tables: list[DataFrame] = []
    parent_scope = _active_scope.get()
    token = _active_scope.set(tables)

    def retain(result: DataFrame) -> DataFrame:
        tables[:] = [table for table in tables if table is not result]
        if parent_scope is not None:
            parent_scope.append(result)
        return result

    try:
        yield retain
    finally:
        _active_scope.reset(token)
        release(*tables)
