"""Command-line interface with one subcommand per job.

Each command is a function that takes a SparkSession and keyword-only arguments. Its options are
generated from its signature and its help text from its docstring, so they stay in sync.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from lodesift.functions.text import NonAsciiMode
from lodesift.operators import near_duplicates, pages, sequences
from lodesift.operators.activity import (
    BASKET_THRESHOLDS,
    RATING_THRESHOLDS,
    Activity,
    build_user_baskets,
)
from lodesift.operators.containment import clean_candidates
from lodesift.operators.contexts import MIN_COUNT, PHRASE
from lodesift.operators.itemsets import MAX_SIZE, MIN_SUPPORT
from lodesift.operators.neighbors import N_NEIGHBORS
from lodesift.operators.rules import RuleFilter
from lodesift.operators.words import filter_by_min_count, word_count
from lodesift.plans import (
    context_counts,
    documents,
    item_model_refresh,
    itemsets,
    matrices,
    ratings,
    recommenders,
)
from lodesift.session import get_session
from lodesift.sources.crawl import read_crawl
from lodesift.sources.lines import read_text_lines, stream_text_lines
from lodesift.sources.ratings import (
    MalformedRatingsError,
    audit_rating_files,
    read_ratings,
)
from lodesift.sources.reports import write_counts
from lodesift.sources.results import Run, load_model
from lodesift.streaming import baskets as basket_streams
from lodesift.streaming import ratings as rating_streams
from lodesift.streaming import text as text_streams
from lodesift.streaming.sink import Maintained

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def count_words(
    spark: SparkSession, *, files: str, output: str, min_count: int = 1
) -> None:
    """Count the words in text files, ignoring case."""
    counts_df = filter_by_min_count(
        word_count(read_text_lines(spark, files), "line_text"), min_count
    )
    write_counts(counts_df, Run.start(output, files).path("counts"), single_file=False)


@_command
def count_contexts(
    spark: SparkSession,
    *,
    manifest: str,
    root: str,
    output: str,
    batch_sizes: Sequence[int] = context_counts.BATCH_SIZES,
    phrase: str = PHRASE,
    min_count: int = MIN_COUNT,
    non_ascii: NonAsciiMode = "truncate",
    stop_after: int | None = None,
) -> None:
    """Count the words that follow a phrase in a manifest's crawl files. Resumes if interrupted.

    Totals are published after each batch in --batch-sizes, and again after the remaining files.
    """
    context_counts.count_contexts(
        spark,
        manifest,
        root,
        output,
        batch_sizes,
        phrase,
        min_count,
        non_ascii,
        stop_after,
    )


@_command
def audit_crawl(spark: SparkSession, *, manifest: str, root: str, output: str) -> None:
    """Reconcile crawl files with a manifest, reporting each as missing, unlisted, duplicated or OK."""
    manifest_df = read_text_lines(spark, manifest).selectExpr("line_text AS file_path")
    Run.start(output, root).save(
        "audit", pages.audit_crawl(manifest_df, read_crawl(spark, root))
    )


@_command
def audit_ratings(spark: SparkSession, *, files: str, output: str) -> None:
    """Report the rating files that fail strict validation, with the reason and location."""
    Run.start(output, files).save(
        "audit", audit_rating_files(read_ratings(spark, files))
    )


@_command
def load_ratings(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    table: str | None = None,
    strict: bool = False,
) -> None:
    """Load rating files into a new typed table, or upsert them into a --table of latest ratings."""
    if table:
        ratings.upsert_rating_files(spark, files, table, output, strict)
    else:
        ratings.load_rating_files(spark, files, output, strict)


@_command
def mine(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    layout: Literal["ratings", "baskets"] = "ratings",
    min_support: int = MIN_SUPPORT,
    max_size: int = MAX_SIZE,
    rule_sizes: Sequence[int] = RuleFilter.sizes,
    min_confidence: float = RuleFilter.min_confidence,
    min_interest: float = RuleFilter.min_interest,
    min_item_users: int = BASKET_THRESHOLDS.min_item_users,
    min_user_items: int = BASKET_THRESHOLDS.min_user_items,
    strict: bool = False,
) -> None:
    """Mine frequent itemsets and association rules from rating files or basket files."""
    rule_filter = (
        RuleFilter(rule_sizes, min_confidence, min_interest) if rule_sizes else None
    )
    try:
        config = itemsets.Mining(min_support, max_size, rule_filter)
    except ValueError as error:
        raise SystemExit(f"lodesift: {error}; set --rule-sizes") from error
    if layout == "baskets":
        itemsets.mine_basket_files(spark, files, output, config)
    else:
        thresholds = Activity(min_item_users, min_user_items)
        itemsets.mine_rating_files(spark, files, output, config, thresholds, strict)


@_command
def mine_candidates(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    min_support: int = 2,
    max_size: int = MAX_SIZE,
) -> None:
    """Save support counts for each size of candidate itemset in basket files, even if infrequent."""
    itemsets.count_candidates(spark, files, output, min_support, max_size)


@_command
def mine_sequences(
    spark: SparkSession,
    *,
    table: str,
    output: str,
    min_support: int = MIN_SUPPORT,
    max_size: int = MAX_SIZE,
) -> None:
    """Mine frequent sequences of rated items from a Parquet table of ratings."""
    histories_df = sequences.build_user_histories(spark.read.parquet(table))
    sequences_df = sequences.frequent_sequences(histories_df, min_support, max_size)
    Run.start(output, table).save("sequences", sequences_df)


@_command
def mine_categories(
    spark: SparkSession,
    *,
    table: str,
    output: str,
    categories: Sequence[str] | None = None,
    min_support: int = MIN_SUPPORT,
) -> None:
    """Mine each category in a Parquet table of ratings independently."""
    config = itemsets.Mining(min_support)
    itemsets.mine_categories(spark.read.parquet(table), output, categories, config)


@_command
def mine_all_sizes(
    spark: SparkSession, *, table: str, output: str, min_support: int = MIN_SUPPORT
) -> None:
    """Mine itemsets of every size from a Parquet table of ratings. Resumes if interrupted."""
    itemsets.mine_all_sizes(
        build_user_baskets(spark.read.parquet(table)), output, min_support
    )


@_command
def refresh_itemsets(
    spark: SparkSession, *, table: str, output: str, min_support: int = MIN_SUPPORT
) -> None:
    """Refresh the itemsets stored at --output from a Parquet table of ratings."""
    baskets_df = build_user_baskets(spark.read.parquet(table))
    itemsets.refresh_itemsets(baskets_df, output, itemsets.Mining(min_support))


@_command
def predict(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    target: str | None = None,
    min_item_users: int = RATING_THRESHOLDS.min_item_users,
    min_user_items: int = RATING_THRESHOLDS.min_user_items,
    neighbors: int = N_NEIGHBORS,
    strict: bool = False,
) -> None:
    """Predict the missing ratings of one item, by default the most rated, from rating files."""
    thresholds = Activity(min_item_users, min_user_items)
    recommenders.predict_item_row(
        spark, files, output, target, thresholds, neighbors, strict
    )


@_command
def train(
    spark: SparkSession,
    *,
    model: Literal[
        "neighbors", "all-neighbors", "biases", "factors", "next-items", "svd"
    ],
    table: str,
    output: str,
) -> None:
    """Train and save a model on a Parquet table of ratings."""
    trainers = {
        "neighbors": recommenders.build_item_model,
        "all-neighbors": partial(recommenders.build_item_model, n_neighbors=None),
        "biases": recommenders.train_bias_model,
        "factors": recommenders.train_factor_model,
        "next-items": recommenders.train_next_item_model,
        "svd": recommenders.decompose_ratings,
    }
    trainers[model](spark.read.parquet(table), output)


@_command
def refresh_model(
    spark: SparkSession, *, files: str, model: str, output: str, strict: bool = False
) -> None:
    """Update or create a stored neighbor --model from rating files, and report the changes."""
    item_model_refresh.refresh_from_files(spark, files, model, output, strict)


@_command
def compare_documents(spark: SparkSession, *, table: str, output: str) -> None:
    """Compute MinHash signatures for a Parquet table of documents and compare all pairs per collection."""
    documents.compare_documents(spark.read.parquet(table), Run.start(output, table))


@_command
def find_similar(
    spark: SparkSession,
    *,
    table: str,
    output: str,
    result: Literal["pairs", "exact-pairs", "groups"] = "pairs",
    threshold: float = near_duplicates.THRESHOLD,
) -> None:
    """Find near-duplicate documents across an entire Parquet table."""
    search_funcs = {
        "pairs": near_duplicates.similar_pairs_approx,
        "exact-pairs": near_duplicates.similar_pairs_exact,
        "groups": near_duplicates.similar_groups,
    }
    Run.start(output, table).save(
        result, search_funcs[result](spark.read.parquet(table), threshold)
    )


@_command
def match_documents(
    spark: SparkSession,
    *,
    new: str,
    corpus: str,
    index: str,
    output: str,
    threshold: float = documents.MATCH_THRESHOLD,
) -> None:
    """Match --new documents against a signature --index and add them. --corpus holds all texts."""
    input_dfs = spark.read.parquet(new), spark.read.parquet(corpus)
    matches_df = documents.SignatureIndex(spark, index).match_and_add(
        *input_dfs, threshold
    )
    Run.start(output, new).save("matches", matches_df)


@_command
def multiply(
    spark: SparkSession, *, operands: str, shapes: str, output: str, dense: bool = False
) -> None:
    """Multiply matrix pairs stored in a Parquet table in coordinate (COO) format or as --dense rows."""
    job = matrices.multiply_dense if dense else matrices.multiply_sparse
    operands_df = spark.read.parquet(operands).withColumnRenamed("cell_value", "value")
    job(operands_df, spark.read.parquet(shapes), Run.start(output, operands))


@_command
def analyse(spark: SparkSession, *, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query, such as itemsets.closed_itemsets, on a data directory and save the result."""
    module_name, _, function_name = name.partition(".")
    try:
        query_func = getattr(
            import_module(f"lodesift.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise SystemExit(
            f"lodesift: there is no analysis {name} in lodesift.queries"
        ) from error
    Run.start(output, data_dir).save(function_name, query_func(spark, data_dir))


@_command
def watch_files(
    spark: SparkSession,
    *,
    job: Literal["contexts", "ingest", "scores"],
    landing: str,
    output: str,
    phrase: str = PHRASE,
    model: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream text files from a landing directory. The scores job requires an all-neighbors --model."""
    lines_df = stream_text_lines(spark, landing)
    if job == "contexts":
        stream = text_streams.count_context_words(lines_df, output, phrase, interval)
    elif job == "ingest":
        stream = rating_streams.ingest_rating_lines(lines_df, output, interval)
    else:
        item_model = load_model(
            spark, recommenders.ItemModel, _require_option(model, "--model")
        )
        stream = rating_streams.score_rating_lines(
            lines_df, output, item_model, interval
        )
    stream.query.awaitTermination()


@_command
def watch_table(
    spark: SparkSession,
    *,
    job: Literal["latest", "item-statistics", "weeks", "pairs", "bundles", "documents"],
    landing: str,
    output: str,
    candidates: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream Parquet files from a landing directory. The bundles job requires a --candidates table."""

    def track_bundles(
        lines_df: DataFrame, output_dir: str, interval: str | None
    ) -> Maintained:
        candidates_df = clean_candidates(
            spark.read.parquet(_require_option(candidates, "--candidates"))
        )
        return basket_streams.track_candidate_support(
            lines_df, output_dir, candidates_df, interval
        )

    jobs = {
        "latest": rating_streams.keep_latest_ratings,
        "item-statistics": rating_streams.track_item_statistics,
        "weeks": rating_streams.track_weekly_ratings,
        "pairs": basket_streams.track_frequent_pairs,
        "bundles": track_bundles,
        "documents": text_streams.match_arriving_documents,
    }
    stream_df = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(
        landing
    )
    jobs[job](stream_df, output, interval=interval).query.awaitTermination()


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise SystemExit(f"lodesift: this job needs {option}")
    return value


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a parameter's annotation and default."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if typing.get_origin(annotation) is Literal:
        kwargs = {"choices": typing.get_args(annotation)}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {"nargs": "*", "type": typing.get_args(annotation)[0]}
    else:
        kwargs = {"type": annotation}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodesift", description="Data mining jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lodesift").setLevel(logging.INFO)
    try:
        _COMMANDS[name](get_session(f"lodesift {name}"), **options)
    except MalformedRatingsError as error:
        raise SystemExit(f"lodesift: {error}") from error
