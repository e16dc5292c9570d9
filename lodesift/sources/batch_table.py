"""An incremental Parquet table whose numbered batches are written atomically and idempotently."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from lodesift import filesystem
from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import materialize
from lodesift.sources.steps import StepCheckpoints

_BATCH_COLUMN = "_batch"
_MIN_BATCHES_PER_COMPACTION = 4


def _parse_step_number(step: str) -> int:
    return int(step.rpartition("-")[2])


class BatchTable:
    """Appends rows or, given ``keys``, upserts them, keeping each key's row from the latest batch.

    With ``adds=True``, each key's rows are summed across all batches instead.

    Each batch writes only its own rows, and batches are merged on read. The table is compacted
    whenever the batches since the last snapshot outgrow it, so the amortized cost per row is
    constant. Lookups such as :meth:`add`, :meth:`before` and :meth:`through` scan the table. Batch
    numbers must not decrease.

    With ``tidies=True``, each compaction deletes this writer's directories that the previous
    compaction superseded. This retains what a replay needs and gives readers one compaction
    interval to finish. Such a table cannot be queried for batches before its second-latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        adds: bool = False,
        tidies: bool = False,
    ):
        self.keys = list(keys)
        self._adds = adds
        self._tidies = tidies
        self._steps = StepCheckpoints(spark, path)
        self._weights: dict[str, int] = {}

    def last_batch(self) -> int | None:
        """Return the latest batch number, or None if no batch has been written."""
        return max(self._folders("batch"), default=None)

    def next_batch(self) -> int:
        """Return the next batch number."""
        last_id = self.last_batch()
        return 0 if last_id is None else last_id + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless ``batch_id`` already exists, and return the stored batch."""
        batch_df = df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))
        path = self._steps.run(f"batch-{batch_id:010d}", batch_df.write.parquet)
        if self._is_due_for_compaction(path):
            self.compact()
        return self._scan([path], like=df).drop(_BATCH_COLUMN)

    def add(self, batch_id: int, increments: DataFrame) -> DataFrame:
        """Add ``increments`` to the stored values of their keys and return those keys' new totals."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        totals = increments.groupBy(*self.keys).agg(*sums)
        if self._current_folders(below=batch_id):
            totals = materialize(totals)
            combined = totals.union(self.before(batch_id, totals, matching=self.keys))
            totals = combined.groupBy(*self.keys).agg(*sums)
        return self.write(batch_id, totals)

    def read(self) -> DataFrame:
        """Read the table as of its latest batch."""
        paths = self._current_folders()
        if not paths:
            raise FileNotFoundError(f"no batch has been written to {self._steps.root}")
        return self._merge(self._scan(paths), len(paths))

    def before(
        self, batch_id: int, like: DataFrame, matching: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table as it was before ``batch_id``, even on replay, with the schema of ``like``.

        With ``matching``, only rows that match a row of ``like`` on those key columns are merged
        and returned.
        """
        paths = self._current_folders(below=batch_id)
        if not paths:
            return like.limit(0)
        df = self._scan(paths, like)
        if matching and list(matching) == self.keys:
            df = df.join(like.select(*matching), self.keys, "semi")
        elif matching:
            df = skew_join(df, like.select(*matching).distinct(), matching, "semi")
        return self._merge(df, len(paths)).select(*like.columns)

    def through(
        self, batch_id: int, like: DataFrame, matching: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`before`, but including ``batch_id``."""
        return self.before(batch_id + 1, like, matching)

    def compact(self) -> None:
        """Write a merged snapshot of the table, so that readers can skip earlier directories."""
        if (last_id := self.last_batch()) is not None:
            snapshot = self.read().withColumn(_BATCH_COLUMN, lit(last_id).cast("long"))
            self._steps.run(f"merged-{last_id:010d}", snapshot.write.parquet)
            self._weights.clear()
            if self._tidies and (
                older_snapshots := self._folders("merged", below=last_id)
            ):
                self._discard_replaced_by(max(older_snapshots))

    def _discard_replaced_by(self, snapshot_id: int) -> None:
        snapshot_step = f"merged-{snapshot_id:010d}"
        self._steps.discard_own(
            lambda step: step != snapshot_step
            and _parse_step_number(step) <= snapshot_id
        )

    def _is_due_for_compaction(self, batch_path: str) -> bool:
        """Check if compaction is due, sizing the table once per compaction and then only new batches."""
        for path in [batch_path] if self._weights else self._current_folders():
            self._weights[path.rpartition("/")[2]] = filesystem.size(
                self._steps.spark, path
            )
        base_size, *delta_sizes = self._weights.values()
        return (
            len(delta_sizes) >= _MIN_BATCHES_PER_COMPACTION
            and sum(delta_sizes) >= base_size
        )

    def _folders(self, prefix: str, below: float = float("inf")) -> dict[int, str]:
        finished_steps = self._steps.finished(f"{prefix}-*").items()
        paths_by_id = {_parse_step_number(step): path for step, path in finished_steps}
        return {
            batch_id: path for batch_id, path in paths_by_id.items() if batch_id < below
        }

    def _current_folders(self, below: float = float("inf")) -> list[str]:
        snapshots = self._folders("merged", below)
        snapshot_id = max(snapshots, default=-1)
        delta_paths = [
            path
            for batch_id, path in self._folders("batch", below).items()
            if batch_id > snapshot_id
        ]
        return [snapshots[snapshot_id], *delta_paths] if snapshots else delta_paths

    def _scan(self, paths: Sequence[str], like: DataFrame | None = None) -> DataFrame:
        reader = self._steps.spark.read
        if like is not None:
            reader = like.sparkSession.read.schema(
                f"{like.schema.toDDL()}, {_BATCH_COLUMN} long"
            )
        return reader.parquet(*map(filesystem.escape_glob, paths))

    def _merge(self, df: DataFrame, n_paths: int) -> DataFrame:
        if not self.keys or n_paths == 1:
            return df.drop(_BATCH_COLUMN)
        value_cols = [
            name for name in df.columns if name not in (*self.keys, _BATCH_COLUMN)
        ]
        if not value_cols:
            return df.select(*self.keys).distinct()
        agg_func = F.sum if self._adds else partial(max_by, ord=_BATCH_COLUMN)
        return df.groupBy(*self.keys).agg(
            *[agg_func(name).alias(name) for name in value_cols]
        )
