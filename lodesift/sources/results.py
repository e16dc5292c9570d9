"""Save and load job results. Existing output is never overwritten."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    url_decode,
    url_encode,
    when,
)

from lodesift import filesystem
from lodesift.scale.scratch import mark_saved

Model = TypeVar("Model", bound=NamedTuple)

_EMPTY_SCOPE = "(empty)"


def with_scope_partition(
    df: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and partition columns for writing ``scope=<values>`` directories.

    The scope values are URL-encoded because not every string round-trips through a path.
    """
    if not scope:
        return df, []
    values = [url_encode(col(col_name).cast("string")) for col_name in scope]
    partition_value = coalesce(
        nullif(concat_ws(",", *values), lit("")), lit(_EMPTY_SCOPE)
    )
    return df.withColumn("scope", partition_value), ["scope"]


def parse_scope_from_path(file_path: Column | str) -> Column:
    """Extract the value of a single-column scope from the path of a file in its partition."""
    encoded = regexp_extract(file_path, r"/scope=([^/]*)/[^/]*$", 1)
    # Decode twice: Spark escapes the already encoded value when naming the partition directory.
    return when(encoded == _EMPTY_SCOPE, "").otherwise(url_decode(url_decode(encoded)))


def save_table(df: DataFrame, path: str, scope: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputation."""
    scoped_df, partition_cols = with_scope_partition(df, scope)
    scoped_df.write.partitionBy(partition_cols).parquet(path)
    saved_df = df.sparkSession.read.schema(scoped_df.schema).parquet(
        filesystem.escape_glob(path)
    )
    return mark_saved(saved_df.drop(*partition_cols))


def save_model(model: Model, folder: str) -> Model:
    """Write each DataFrame of a named tuple under its field name and return the saved model."""
    tables = model._asdict().items()
    return model._make(
        save_table(df, filesystem.join(folder, name)) for name, df in tables
    )


def load_model(spark: SparkSession, model_cls: type[Model], folder: str) -> Model:
    """Load a model written by :func:`save_model`."""
    pattern = filesystem.escape_glob(folder)
    return model_cls._make(
        spark.read.parquet(filesystem.join(pattern, name)) for name in model_cls._fields
    )


@dataclass(frozen=True)
class Run:
    """A single job run, whose outputs are named ``<kind>_<input name>_<start time>``."""

    folder: str
    input_name: str
    started: datetime

    @classmethod
    def start(cls, folder: str, input_path: str) -> Run:
        """Create a run at the current time, named after the last component of ``input_path``."""
        name = re.sub(r"[^\w.-]+", "-", input_path.rstrip("/").rpartition("/")[2])
        return cls(folder, name, datetime.now(UTC))

    def path(self, kind: str) -> str:
        """Return this run's output path for the given kind of result."""
        name = f"{kind}_{self.input_name}_{self.started:%Y%m%dT%H%M%S.%fZ}"
        return filesystem.join(self.folder, name)

    def save(self, kind: str, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Write one result as a table and return the saved table."""
        return save_table(df, self.path(kind), scope)


def write_results(run: Run, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each result of a run under its kind and return the saved tables."""
    return {kind: run.save(kind, df) for kind, df in results.items()}
