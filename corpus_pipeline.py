"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input schema. Null text is treated as empty, null ids sort last,
and empty input produces empty output. Every stage processes a long text within a single task, which
needs tens of times the text's size in memory. Only the last stage splits texts, into chunks that
fit the sequence length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lodesift.llm import (
    decontamination,
    near_dedup,
    packing,
    passage_dedup,
    quality_classifier,
    queries,
    tokenizing,
)
from lodesift.llm.corpus import store
from lodesift.scale.partitions import repartition_small_scan
from lodesift.scale.scratch import release, scratch_scope
from lodesift.session import get_session
from lodesift.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    docs = repartition_small_scan(docs)
    model = queries.fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return quality_classifier.filter_by_probability(
        docs, model, queries.GOOD_LABEL, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster and drop duplicate rows."""
    return near_dedup.drop_near_duplicates(repartition_small_scan(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, dropping documents that lose all their words."""
    return passage_dedup.remove_repeated_passages(repartition_small_scan(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        repartition_small_scan(docs), load_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    sequence_length = queries.SEQUENCE_LENGTH
    chunks_df = tokenizing.tokenize_into_pieces(
        repartition_small_scan(docs), queries.word_vocabulary(), sequence_length
    )
    return packing.pack_pieces(chunks_df, sequence_length)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            stage_df = retain(store(stage(spark, docs, sf_dir)))
        release(docs)
        docs = stage_df
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the packed chunks to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
