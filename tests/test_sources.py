"""Tests for raw file readers, step checkpoints, batch tables and result output."""

from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lodesift.sources.baskets import parse_baskets
from lodesift.sources.batch_table import BatchTable
from lodesift.sources.crawl import read_crawl, read_listed_files, read_manifest
from lodesift.sources.lines import assign_line_numbers, read_text_lines
from lodesift.sources.results import Run, write_results
from lodesift.sources.steps import StepCheckpoints
from tests.helpers import collect_as_dict, rows, settings, table, write_lines

# Synthetic test data, including deliberately malformed lines.
STATUS_BY_RATING_LINE = {
    " u1 ,\t0439, 4.5 ,10\t": "valid",
    '"u2",b,-7,-3': "valid",
    "": "field_count",
    "u,b,4,1,extra": "field_count",
    "u, \t,4,1": "empty_id",
    "user,item,rating,time": "bad_rating",
    "u,b,4.,1": "bad_rating",
    "u,b,1e3,1": "bad_rating",
    "u,b,٤,1": "bad_rating",
    "u,b,4,1234567890123456789": "bad_time",
    "u,b,4,1\u2028": "bad_time",
}


def test_assigns_line_numbers_across_file_splits(spark, tmp_path):
    texts = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 801)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_text_lines(spark, write_lines(tmp_path / "long.txt", texts))
        assert lines_df.select("split_start").distinct().count() > 5
        assert collect_as_dict(
            assign_line_numbers(lines_df), "line_no", "line_text"
        ) == dict(enumerate(texts, start=1))


def test_manifest_assigns_batches_in_file_order_with_remainder_in_last_batch(
    spark, tmp_path
):
    write_lines(tmp_path / "paths-1.gz", ["z", "a"])
    write_lines(tmp_path / "paths-2.gz", ["z", "last"])
    assert rows(read_manifest(spark, str(tmp_path), "root/", [1, 0])) == [
        (0, 1, "root/z"),
        (1, 3, "root/a"),
        (2, 3, "root/z"),
        (3, 3, "root/last"),
    ]


def test_reads_large_manifest_in_multiple_scans(spark, tmp_path):
    for name in ("a", "b", "it's"):
        write_lines(tmp_path / "crawl" / name, [name])
    manifest_path = write_lines(tmp_path / "paths", ["a", "./a", "gone", "it's", "a"])
    manifest_df = read_manifest(spark, manifest_path, f"file:{tmp_path}/crawl", [5])
    scans = list(read_listed_files(manifest_df, files_per_scan=2))
    lines_per_scan = [rows(scan.lines, "line_text", "times_listed") for scan in scans]
    assert lines_per_scan == [[("a", 2)], [("it's", 1)], [("a", 1)]]
    assert [scan.missing.count() for scan in scans] == [0, 1, 0]


def test_read_crawl_preserves_special_characters_in_paths(spark, tmp_path):
    names = ["day=1/a b+c%20.gz", "deep/er/é[1].txt"]
    for name in names:
        write_lines(tmp_path / "crawl {1}" / name, [name])
    crawl_df = read_crawl(spark, str(tmp_path / "crawl {1}"))
    assert collect_as_dict(crawl_df, "file_path", "line_text") == {
        name: name for name in names
    }


def test_parse_baskets_trims_sorts_and_deduplicates_items(spark):
    lines_df = table(
        spark,
        "basket_id long, line_text string",
        [(1, "  b,\tB,,b , 07"), (2, " ,\t,")],
    )
    assert rows(parse_baskets(lines_df)) == [(1, ("07", "B", "b"))]


def test_checkpoints_rerun_interrupted_step_and_skip_completed_step(spark, tmp_path):
    checkpoints = StepCheckpoints(spark, str(tmp_path))

    def write_then_crash(output_dir):
        spark.range(9).write.parquet(output_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        checkpoints.run("first", write_then_crash)
    assert checkpoints.finished() == {}
    assert checkpoints.table("first", lambda: spark.range(2)).count() == 2
    assert checkpoints.table("first", lambda: pytest.fail("built twice")).count() == 2


def test_checkpoints_reject_resume_with_different_settings(spark, tmp_path):
    StepCheckpoints(spark, str(tmp_path)).require_settings(phrase="même")
    StepCheckpoints(spark, str(tmp_path)).require_settings(phrase="même")
    with pytest.raises(ValueError, match="was begun with"):
        StepCheckpoints(spark, str(tmp_path)).require_settings(phrase="other")


def test_batch_table_applies_batches_idempotently_and_compacts(spark, tmp_path):
    counts_table = BatchTable(spark, str(tmp_path), keys=["word"])

    def make_batch_df(*records):
        return table(spark, "word string, n long", records)

    with pytest.raises(FileNotFoundError):
        counts_table.read()
    counts_table.add(0, make_batch_df(("a", 1), ("b", 2)))
    for _attempt in range(2):
        assert collect_as_dict(
            counts_table.add(1, make_batch_df(("b", 3), ("c", 4)))
        ) == {"b": 5, "c": 4}
    counts_table.compact()
    counts_table.write(2, make_batch_df(("a", 0)))
    assert collect_as_dict(counts_table.read()) == {"a": 0, "b": 5, "c": 4}
    assert not any(
        "batch-0000000001" in path for path in counts_table.read().inputFiles()
    )
    assert collect_as_dict(counts_table.before(1, make_batch_df())) == {"a": 1, "b": 2}


def test_batch_table_auto_compacts_when_new_batches_exceed_compacted_size(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), keys=["word"])
    for batch_id in range(6):
        batch_table.write(
            batch_id, table(spark, "word string, n long", [("a", batch_id)])
        )
    assert collect_as_dict(batch_table.read()) == {"a": 5}
    scanned_dirs = {
        path.split("/")[-2].partition(".")[0]
        for path in batch_table.read().inputFiles()
    }
    assert scanned_dirs == {"merged-0000000004", "batch-0000000005"}


def test_batch_table_cleanup_deletes_only_own_directories_not_needed_for_replay(
    spark, tmp_path
):
    def make_batch_df(batch_id):
        return table(
            spark, "word string, n long", [("a", batch_id), (f"w{batch_id}", 1)]
        )

    def list_table_dirs():
        name_parts = [
            path.name.partition(".")[0].split("-") for path in tmp_path.iterdir()
        ]
        return sorted((kind, int(batch_id)) for kind, batch_id in name_parts)

    BatchTable(spark, str(tmp_path), ["word"], tidies=True).write(0, make_batch_df(0))
    batch_table = BatchTable(spark, str(tmp_path), ["word"], tidies=True)
    for batch_id in (1, 2, 3):
        batch_table.write(batch_id, make_batch_df(batch_id))
        pre_compaction_df = batch_table.read()
        batch_table.compact()
    assert list_table_dirs() == [
        ("batch", 0),
        ("batch", 3),
        ("merged", 2),
        ("merged", 3),
    ]
    expected = {"a": 3, "w0": 1, "w1": 1, "w2": 1, "w3": 1}
    assert (
        collect_as_dict(pre_compaction_df)
        == collect_as_dict(batch_table.read())
        == expected
    )
    replay_table = BatchTable(spark, str(tmp_path), ["word"], tidies=True)
    assert collect_as_dict(replay_table.before(3, make_batch_df(3))) == {
        "a": 2,
        "w0": 1,
        "w1": 1,
        "w2": 1,
    }
    assert collect_as_dict(replay_table.write(3, make_batch_df(9))) == {"a": 3, "w3": 1}


def test_batch_table_writer_lists_directories_once_between_compactions(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), ["id"])
    batch_table.write(0, spark.range(50_000).selectExpr("id", "xxhash64(id) AS n"))
    with patch.object(
        batch_table, "_folders", side_effect=AssertionError("listed again")
    ):
        for batch_id in range(1, 6):
            batch_table.write(
                batch_id, table(spark, "id long, n long", [(0, batch_id)])
            )
    assert rows(batch_table.read().filter("id = 0")) == [(0, 5)]


def test_results_are_named_by_kind_input_and_timestamp_and_never_overwritten(
    spark, tmp_path
):
    job_run = Run(str(tmp_path), "games.csv", datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    scores_df = table(spark, "item_id string, sim double", [("007", 0.5), ("7", None)])
    itemsets_df = table(spark, "items array<string>", [])
    results = write_results(job_run, {"scores": scores_df, "sets": itemsets_df})
    expected_dirs = [
        f"{kind}_games.csv_20240506T070809.000000Z" for kind in ("scores", "sets")
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == expected_dirs
    written_scores = (
        pq.read_table(tmp_path / expected_dirs[0]).sort_by("item_id").to_pydict()
    )
    assert written_scores == {"item_id": ["007", "7"], "sim": [0.5, None]}
    assert rows(results["scores"]) == [("007", 0.5), ("7", None)]
    assert (rows(results["sets"]), results["sets"].dtypes) == ([], itemsets_df.dtypes)
    with pytest.raises(AnalysisException, match="already exists"):
        write_results(job_run, {"scores": scores_df})
