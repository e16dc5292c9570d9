"""Ingest raw rating files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from lodesift.operators.ratings import (
    USER_ITEM_KEY,
    get_latest_ratings,
    get_changed_ratings,
)
from lodesift.scale.scratch import materialize
from lodesift.sources.batch_table import BatchTable
from lodesift.sources.lines import read_balanced_lines, with_line_numbers
from lodesift.sources.ratings import parse_once, quarantine
from lodesift.sources.results import Run


def read_valid_ratings(
    spark: SparkSession,
    path: str,
    run: Run,
    strict: bool = False,
    check_numbers: bool = True,
) -> DataFrame:
    """Read the valid ratings at ``path``, writing rejected lines to the run's quarantine."""
    parsed = parse_once(read_balanced_lines(spark, path), check_numbers)
    return quarantine(parsed, run.path("quarantine"), strict)


def load_rating_files(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Save and return the files' valid lines as a typed table, and quarantine rejected lines."""
    run = Run.start(output, path)
    return run.save("ratings", read_valid_ratings(spark, path, run, strict))


def load_rating_lines(lines: DataFrame, run: Run, strict: bool = False) -> DataFrame:
    """Like :func:`load_rating_files` for a table of ``line_text``. Returns all parse results."""
    parsed = parse_once(lines)
    run.save("ratings", quarantine(parsed, run.path("quarantine"), strict))
    return with_line_numbers(parsed).drop("line_text")


def latest_ratings_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table that :func:`upsert_ratings` maintains at ``path``."""
    return BatchTable(spark, path, keys=USER_ITEM_KEY)


def upsert_ratings(
    ratings: DataFrame, table: BatchTable, batch_id: int | None = None
) -> DataFrame:
    """Upsert ratings into a table of latest ratings, and return the changed rows.

    Only changed rows are written, each with its previous rating in ``replaced``. An older rating
    never overwrites a newer one, so the upsert is idempotent. It is also atomic: readers see the
    table either before or after the upsert.
    """
    batch_id = table.next_batch() if batch_id is None else batch_id
    incoming = materialize(get_latest_ratings(ratings))
    existing = table.before(batch_id, incoming, matching=USER_ITEM_KEY)
    return table.write(batch_id, get_changed_ratings(existing, incoming))


def upsert_rating_files(
    spark: SparkSession, path: str, table_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Run :func:`upsert_ratings` on the files at ``path``, quarantining rejects in ``output``."""
    ratings = read_valid_ratings(spark, path, Run.start(output, path), strict)
    return upsert_ratings(ratings, latest_ratings_table(spark, table_path))
