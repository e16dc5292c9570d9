"""Tests that each CLI command calls its job with valid arguments. Jobs are tested separately."""

from unittest.mock import create_autospec

import pytest

from lodesift import cli
from lodesift.operators.activity import Activity
from lodesift.plans.itemsets import Mining
from tests.helpers import find_single_path, read_report_lines, rows, table, write_lines

COMMANDS = {
    "count-contexts --manifest m --root r --batch-sizes 1 2": "context_counts.count_contexts",
    "load-ratings --files f --table t": "ratings.upsert_rating_files",
    "mine-categories --table {table} --categories a b": "itemsets.mine_categories",
    "mine-candidates --files f --max-size 3": "itemsets.count_candidates",
    "refresh-model --files f --model m": "item_model_refresh.refresh_from_files",
    "predict --files f --target 007": "recommenders.predict_item_row",
    "train --model all-neighbors --table {table}": "recommenders.build_item_model",
    "train --model svd --table {table}": "recommenders.decompose_ratings",
    "compare-documents --table {table}": "documents.compare_documents",
    "multiply --operands {table} --shapes {table} --dense": "matrices.multiply_dense",
    "watch-files --job contexts --landing {table}": "text_streams.count_context_words",
    "watch-files --job ingest --landing {table}": "rating_streams.ingest_rating_lines",
    "watch-table --job pairs --landing {table}": "basket_streams.track_frequent_pairs",
    "watch-table --job bundles --landing {table} --candidates {table}": (
        "basket_streams.track_candidate_support"
    ),
}


@pytest.fixture(scope="module")
def some_table(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("cli") / "table")
    table(spark, "item_ids array<string>", [(["a"],)]).write.parquet(path)
    return path


def mock_job(monkeypatch, qualified_name: str):
    module_name, func_name = qualified_name.split(".")
    job_mock = create_autospec(getattr(getattr(cli, module_name), func_name))
    monkeypatch.setattr(getattr(cli, module_name), func_name, job_mock)
    return job_mock


@pytest.mark.parametrize("line", COMMANDS)
def test_command_dispatches_to_job(monkeypatch, some_table, line):
    job = mock_job(monkeypatch, COMMANDS[line])
    cli.main([*line.format(table=some_table).split(), "--output", "out"])
    job.assert_called_once()


def test_options_are_parsed_into_typed_config(spark, monkeypatch):
    job = mock_job(monkeypatch, "itemsets.mine_rating_files")
    cli.main(
        "mine --files f --output o --max-size 2 --min-user-items 0 --rule-sizes".split()
    )
    job.assert_called_once_with(
        spark, "f", "o", Mining(10, 2, rules=None), Activity(10, 0), False
    )


def test_rejects_rule_sizes_exceeding_max_itemset_size(spark):
    with pytest.raises(SystemExit, match="--rule-sizes"):
        cli.main("mine --files f --output o --max-size 3".split())


def test_scoring_requires_model_option(some_table):
    with pytest.raises(SystemExit, match="--model"):
        cli.main(
            [
                "watch-files",
                "--job",
                "scores",
                "--landing",
                some_table,
                "--output",
                "out",
            ]
        )


def test_runs_analysis_by_name_and_saves_result(spark, tmp_path):
    table(spark, "text string", [("a A",)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    path_args = ["--data-dir", str(tmp_path), "--output", str(tmp_path)]
    cli.main(["analyse", "--name", "words.document_word_count", *path_args])
    assert rows(
        spark.read.parquet(str(find_single_path(tmp_path, "document_word_count_*")))
    ) == [("a", 2)]
    with pytest.raises(SystemExit, match="no analysis"):
        cli.main(["analyse", "--name", "words.unheard_of", *path_args])


def test_counts_words_and_audits_text_files(spark, tmp_path):
    write_lines(tmp_path / "texts" / "a.gz", ["b A", "a"])
    input_dir = str(tmp_path / "texts")
    output_args = ["--output", str(tmp_path)]
    cli.main(["count-words", "--files", input_dir, *output_args])
    assert read_report_lines(find_single_path(tmp_path, "counts_texts_*")) == [
        "a\t2",
        "b\t1",
    ]

    manifest = write_lines(tmp_path / "paths", ["a.gz", "b.gz"])
    cli.main(["audit-crawl", "--manifest", manifest, "--root", input_dir, *output_args])
    audit_df = spark.read.parquet(str(find_single_path(tmp_path, "audit_texts_*")))
    assert rows(audit_df, "file_path", "status") == [
        ("a.gz", "ok"),
        ("b.gz", "missing"),
    ]
