"""Step-level checkpoints that let a job resume after an interruption at any point.

Each attempt at a step writes to a new directory and commits by creating an empty marker file in it.
Directories without the marker are ignored. Nothing is renamed or overwritten, so this is as safe on
an object store as on HDFS. Only one job may write to a root at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lodesift import filesystem

_COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class StepCheckpoints:
    """Checkpoints for the named steps of a job, stored under ``root``."""

    spark: SparkSession
    root: str
    _made: dict[str, str] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def finished(self, pattern: str = "*") -> dict[str, str]:
        """Map each completed step matching a glob pattern to its directory, in name order."""
        markers = filesystem.glob_paths(
            self.spark, self.root, f"{pattern}.*/{_COMPLETION_MARKER}"
        )
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {
            folder.rpartition("/")[2].rpartition(".")[0]: folder for folder in folders
        }

    def run(self, step: str, write_fn: Callable[[str], object]) -> str:
        """Return the step's directory, first calling ``write_fn`` on a new one if incomplete."""
        if folder := self.finished(step).get(step):
            return folder
        folder = filesystem.join(self.root, f"{step}.{uuid.uuid4().hex[:12]}")
        write_fn(folder)
        filesystem.write_text_file(
            self.spark, filesystem.join(folder, _COMPLETION_MARKER)
        )
        self._made[step] = folder
        return folder

    def discard_own(self, is_obsolete: Callable[[str], bool]) -> None:
        """Delete obsolete checkpoints created by this instance, leaving all others untouched.

        The marker is deleted first, so an interrupted delete leaves a directory that is ignored.
        """
        for step in list(filter(is_obsolete, self._made)):
            folder = self._made.pop(step)
            for path in (filesystem.join(folder, _COMPLETION_MARKER), folder):
                fs, hadoop_path = filesystem.resolve_path(self.spark, path)
                fs.delete(hadoop_path, True)

    def table(self, step: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's output table, calling ``build_fn`` only if the step is incomplete."""
        folder = self.run(step, lambda path: build_fn().write.parquet(path))
        return self.spark.read.parquet(filesystem.escape_glob(folder))

    def require_settings(self, **settings: Any) -> None:
        """Record the job's settings, and refuse to resume work that was begun with others."""
        requested = json.dumps(settings, sort_keys=True)

        def write_settings(folder: str) -> None:
            filesystem.write_text_file(
                self.spark, filesystem.join(folder, "settings.json"), requested
            )

        folder = self.run("settings", write_settings)
        stored = filesystem.read_text_file(
            self.spark, filesystem.join(folder, "settings.json")
        )
        if stored != requested:
            raise ValueError(f"{self.root} was begun with {stored}, not {requested}")
