"""Helpers for creating test DataFrames and files and for collecting results."""

import gzip
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATINGS_SCHEMA = "user_id string, item_id string, rating double, ts long"
# Force the query plans used for tables too large to broadcast or to fit in a single task.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid the Python workers a list would need."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def make_baskets_df(spark: SparkSession, baskets: Iterable[Iterable[str]]) -> DataFrame:
    """Create a DataFrame with one row per basket item, using the basket's index as its ID."""
    records = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in sorted(basket)
    ]
    return table(spark, "basket_id long, item_id string", records)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, converting arrays to tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    records = [
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in collected
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect the last column into a dict keyed by the others, which must form a unique key."""
    records = rows(df, *columns)
    result = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in records}
    assert len(result) == len(records), "a key occurs twice"
    return result


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, gzipped if the suffix is ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def find_single_path(directory: Path, pattern: str) -> Path:
    """Return the only path under ``directory`` that matches the glob pattern."""
    (path,) = directory.glob(pattern)
    return path


def read_report_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Record a block's shuffle ``rows`` and ``bytes`` written and ``most_rows`` read by a task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = SimpleNamespace(rows=0, bytes=0, most_rows=0)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 10_000)
        for task_index in range(tasks.size()):
            if (metrics := tasks.apply(task_index).taskMetrics()).isDefined():
                write_metrics = metrics.get().shuffleWriteMetrics()
                read_metrics = metrics.get().shuffleReadMetrics()
                totals.rows += write_metrics.recordsWritten()
                totals.bytes += write_metrics.bytesWritten()
                totals.most_rows = max(totals.most_rows, read_metrics.recordsRead())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
