"""Streaming tests on synthetic data. The run fixture restarts per batch and forces one replay."""

import math
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from statistics import mean, pstdev

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lodesift.sources.batch_table import BatchTable
from lodesift.sources.lines import stream_text_lines
from lodesift.streaming import baskets, lanes, ratings, text
from tests import brute_force
from tests.helpers import (
    RATINGS_SCHEMA,
    collect_as_dict,
    rows,
    settings,
    table,
    write_lines,
)
from tests.samples import make_synthetic_texts

RATING_UPDATE_BATCHES = [
    [("p", "a", 1.0, 5), ("p", "a", 1.0, 5), ("q", "a", 0.1, 5), ("p", "b", 2.0, 5)],
    [
        ("p", "a", 0.1, 6),
        ("p", "b", 5.0, 4),
        ("q", "b", 3.0, 1),
        ("r", "b", math.nan, 9),
    ],
]


@pytest.fixture
def run(tmp_path, monkeypatch):
    """Run a job per batch. The second batch fails after ``crash_after`` table writes and is retried."""

    def run_batches(job, read_stream, write_input, batches, crash_after=1):
        original_write = BatchTable.write
        written_batch_ids = []

        def write_then_crash(self, batch, batch_rows):
            written_df = original_write(self, batch, batch_rows)
            written_batch_ids.append(batch)
            if len(written_batch_ids) == crash_after:
                raise InterruptedError("stopped for the test")
            return written_df

        for batch_id, records in enumerate(batches):
            write_input(batch_id, records)
            if batch_id == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(BatchTable, "write", write_then_crash)
                    with pytest.raises(
                        StreamingQueryException, match="stopped for the test"
                    ):
                        job(read_stream(), str(tmp_path / "job")).finish()
            result_df = job(read_stream(), str(tmp_path / "job")).finish()
        return result_df

    return run_batches


@pytest.fixture
def run_on_files(spark, tmp_path, run):
    def write_input(batch_id, lines):
        write_lines(tmp_path / "landing" / f"{batch_id}.gz", lines)

    read_stream = partial(stream_text_lines, spark, str(tmp_path / "landing"))
    return lambda job, *args, **kwargs: run(
        job, read_stream, write_input, *args, **kwargs
    )


@pytest.fixture
def run_on_rows(spark, tmp_path, run):
    def run_batches(job, schema, batches, **kwargs):
        def write_input(_batch_id, records):
            table(spark, schema, records).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )

        landing_dir = str(tmp_path / "landing")
        read_stream = partial(spark.readStream.schema(schema).parquet, landing_dir)
        return run(job, read_stream, write_input, batches, **kwargs)

    return run_batches


@pytest.fixture
def looked_up(monkeypatch):
    """Count, per batch, the stored rows in the directories that ``BatchTable.before`` reads."""
    original_before = BatchTable.before
    row_counts = Counter()

    def spy_before(self, batch, *args, **kwargs):
        paths = self._current_folders(below=batch)
        row_counts[batch] += sum(
            len(pq.read_table(path.removeprefix("file:"))) for path in paths
        )
        return original_before(self, batch, *args, **kwargs)

    monkeypatch.setattr(BatchTable, "before", spy_before)
    return row_counts


def test_context_counts_accumulate_across_files(run_on_files):
    batches = [
        ["i feel good", "i feel sad"],
        ["I feel good"],
        ["i feel good i feel new"],
    ]
    counts_df = run_on_files(text.count_context_words, batches)
    assert collect_as_dict(counts_df) == {"good": 3, "sad": 1, "new": 1}


def test_ingest_deduplicates_across_batches_and_quarantines_bad_lines_once(
    spark, tmp_path, run_on_files
):
    batches = [
        ["u,a,4,1", "u,a,4.0,1", "u,b,0,1"],
        [" u,a,04,01", "broken", "u,a,4,2", "u,b,-0,1"],
    ]
    assert rows(run_on_files(ratings.ingest_rating_lines, batches)) == [
        ("u", "a", 4.0, 1),
        ("u", "a", 4.0, 2),
        ("u", "b", 0.0, 1),
    ]
    quarantine_df = BatchTable(spark, str(tmp_path / "job" / "quarantine")).read()
    assert rows(quarantine_df, "line_no", "line_text", "reason") == [
        (2, "broken", "field_count")
    ]


def test_ingest_assigns_line_numbers_to_bad_lines_across_files_and_splits(
    spark, tmp_path
):
    large_file_lines = [
        f"u{n},a,4,1" if n % 97 else f"u{n},a,many,1" for n in range(1, 1001)
    ]
    lines_by_file = {"large [1].csv": large_file_lines} | {
        f"{n}.gz": ["u1,a,4,1"] * n + [""] * 2 for n in range(12)
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / "landing" / name, lines)
    stream_df = stream_text_lines(spark, str(tmp_path / "landing"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        assert (
            ratings.ingest_rating_lines(stream_df, str(tmp_path / "job"))
            .finish()
            .count()
            == 990
        )
    quarantine_df = BatchTable(spark, str(tmp_path / "job" / "quarantine")).read()
    assert collect_as_dict(
        quarantine_df, "file_path", "line_no", "line_text", "reason"
    ) == {
        (f"file:{tmp_path}/landing/{name}", line_no, line): (
            "bad_rating" if line else "field_count"
        )
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
        if not line.endswith("4,1")
    }


def test_ingest_accepts_numbered_lines_without_file_metadata(
    spark, tmp_path, run_on_rows
):
    batches = [
        [("feed", 7, "u,a,4,1")],
        [("feed", 8, "u,a,4,1"), ("feed", 9, ",a,4,1")],
    ]
    schema = "source string, line_no long, line_text string"
    assert rows(run_on_rows(ratings.ingest_rating_lines, schema, batches)) == [
        ("u", "a", 4.0, 1)
    ]
    quarantine_df = BatchTable(spark, str(tmp_path / "job" / "quarantine")).read()
    assert rows(quarantine_df) == [("feed", 9, ",a,4,1", "empty_id")]


def test_late_row_does_not_overwrite_newer_rating(run_on_rows):
    assert rows(
        run_on_rows(ratings.keep_latest_ratings, RATINGS_SCHEMA, RATING_UPDATE_BATCHES)
    ) == [
        ("p", "a", 0.1, 6, 3),
        ("p", "b", 2.0, 5, 2),
        ("q", "a", 0.1, 5, 1),
        ("q", "b", 3.0, 1, 1),
    ]


def test_rating_update_retracts_previous_rating_exactly(run_on_rows):
    assert rows(
        run_on_rows(
            ratings.track_item_statistics,
            RATINGS_SCHEMA,
            RATING_UPDATE_BATCHES,
            crash_after=2,
        )
    ) == [
        ("a", 2, 0.1, 0.0),
        ("b", 2, mean([2, 3]), pytest.approx(pstdev([2, 3]) * 2**0.5)),
    ]


def test_late_rows_update_their_event_time_week(run_on_rows):
    week = ratings.SECONDS_PER_WEEK

    def make_row(rating, ts, loaded_at):
        return "toys", rating, ts, datetime.fromtimestamp(loaded_at, UTC)

    batches = [
        [
            make_row(2.0, 0, week),
            make_row(1.0, -1, 0),
            make_row(None, 0, 0),
            make_row(1.0, None, 0),
        ],
        [make_row(4.0, 5, week + 5.5), make_row(3.0, week - 1, 90 * week)],
    ]
    schema = "category string, rating double, ts long, loaded_at timestamp"
    result_df = run_on_rows(ratings.track_weekly_ratings, schema, batches)
    assert rows(result_df) == [("toys", -week, 1, 1.0, 0), ("toys", 0, 3, 3.0, 2)]


def test_frequent_pairs_stay_exact_with_skewed_basket_sizes(run_on_rows, small_tiles):
    full_baskets = brute_force.random_baskets(seed=2)
    user_items = [
        (f"u{n}", item)
        for n, basket in enumerate(full_baskets)
        for item in sorted(basket)
    ]
    batches = [
        user_items[0::3],
        [*user_items[1::3], *user_items[:9], (None, "a")],
        user_items[2::3],
    ]
    job = partial(baskets.track_frequent_pairs, min_support=4)
    result_df = run_on_rows(
        job, "user_id string, item_id string", batches, crash_after=4
    )
    expected = brute_force.supports(full_baskets, max_size=2, minimum=4)
    assert collect_as_dict(result_df) == {
        items: n for items, n in expected.items() if len(items) == 2
    }


def test_candidate_support_accumulates_across_batches(spark, run_on_rows, small_tiles):
    candidate_rows = [
        (1, ["a", "b"]),
        (2, ["a", "b"]),
        (3, ["c"]),
        (4, list("auvwxyz")),
    ]
    candidates_df = table(
        spark, "candidate_id long, items array<string>", candidate_rows
    )
    job = partial(baskets.track_candidate_support, candidates=candidates_df)
    batches = [[(1, "b, a"), (2, "c")], [(3, "a,b,a,u,v,w,x,y"), (4, "")]]
    support_df = run_on_rows(job, "basket_id long, line_text string", batches)
    assert collect_as_dict(support_df) == {1: 2, 2: 2, 3: 1}


def test_similar_pairs_are_appended_once_within_their_collection(run_on_rows):
    batches = [
        [
            (1, 7, "abcdefgh"),
            (2, 7, "abcdefgh"),
            (3, 8, "abcdefgh"),
            (4, None, "abcdefgh"),
        ],
        [
            (0, 7, "abcdef"),
            (5, 7, "abcde"),
            (6, 8, "abc"),
            (7, None, "abcdefgh"),
            (8, 7, None),
        ],
    ]
    schema = "doc_id long, collection_id long, text string"
    result_df = run_on_rows(text.match_arriving_documents, schema, batches)
    assert rows(result_df) == [
        (7, 0, 1, 0.5),
        (7, 0, 2, 0.5),
        (7, 0, 5, 0.5),
        (7, 1, 2, 1.0),
    ]


def test_similar_pairs_stay_exact_when_collection_exceeds_state_limit(
    run_on_rows, small_tiles
):
    texts = make_synthetic_texts()[56:68] + make_synthetic_texts()[63:65]
    documents = [(-index, 7, doc_text) for index, doc_text in enumerate(texts)]
    batches = [documents[5:9], documents[:5], documents[9:]]
    schema = "doc_id long, collection_id long, text string"
    result_df = run_on_rows(text.match_arriving_documents, schema, batches)
    shingles_by_doc = {
        doc_id: brute_force.shingles(doc_text) for doc_id, _, doc_text in documents
    }
    assert collect_as_dict(
        result_df, "doc_a", "doc_b", "jaccard"
    ) == brute_force.jaccard_pairs(shingles_by_doc, 0.5)


@pytest.mark.parametrize(
    "job, n_results",
    [
        (ratings.ingest_rating_lines, 11 * 60),
        (ratings.track_item_statistics, 3),
        (baskets.track_frequent_pairs, 3),
        (text.match_arriving_documents, 11 * 60),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, looked_up, job, n_results
):
    (tmp_path / "rows").mkdir()
    for batch_id in range(11):
        ids = np.arange(60) + 60 * batch_id
        rating_columns = {
            "user_id": ids // 3,
            "item_id": ids % 3,
            "rating": ids % 4 / 2,
            "ts": ids,
        }
        input_table = pa.table(
            rating_columns
            | {"doc_id": ids, "collection_id": ids // 3, "text": ["alike"] * 60}
        )
        pq.write_table(input_table, tmp_path / "rows" / f"{batch_id}.parquet")
        write_lines(
            tmp_path / "lines" / f"{batch_id}.csv", [f"{n},item,4,1" for n in ids]
        )
    reader = spark.readStream.schema(spark.createDataFrame(input_table).schema)
    stream_df = reader.option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "rows"))
    if job is ratings.ingest_rating_lines:
        stream_df = stream_text_lines(
            spark, str(tmp_path / "lines"), max_files_per_batch=1
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        running_job = job(stream_df, str(tmp_path / "job"))
    assert (running_job.finish().count(), running_job.table.last_batch()) == (
        n_results,
        10,
    )
    assert (
        max(looked_up[n] for n in range(5, 12))
        <= max(looked_up[n] for n in range(5))
        <= 48
    )


def test_rows_read_per_batch_do_not_grow_with_basket_or_catalogue_size(
    spark, tmp_path, looked_up, small_tiles
):
    (tmp_path / "rows").mkdir()
    for batch_id in range(7):
        ids = np.arange(60) + 60 * batch_id
        # Each group of five users shares three items. User -1 adds the previous batch's items.
        user_ids = np.r_[ids // 3, [-1] * 12]
        item_ids = np.r_[ids // 15 * 3 + ids % 3, np.arange(12) + 12 * (batch_id - 1)]
        input_table = pa.table({"user_id": user_ids, "item_id": item_ids})
        pq.write_table(input_table, tmp_path / "rows" / f"{batch_id}.parquet")
    reader = spark.readStream.schema("user_id long, item_id long").option(
        "maxFilesPerTrigger", 1
    )
    stream_df = reader.parquet(str(tmp_path / "rows"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        baskets.track_frequent_pairs(
            stream_df, str(tmp_path / "job"), 6
        ).query.awaitTermination()
    assert [looked_up[batch_id] for batch_id in range(8)] == [0, 1, 1, 1, 1, 1, 1, 0]
    actual = collect_as_dict(
        baskets.FrequentPairs(spark, str(tmp_path / "job"), 6).read()
    )
    assert actual == {
        (a, b): 6 for a in range(72) for b in range(a + 1, a // 3 * 3 + 3)
    }


def test_hot_key_routes_one_row_per_input_task_to_stateful_bucket(spark, small_tiles):
    # Keys -1 and -2 each have a third of the rows, but the distinct members of -2 fit in one tile.
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id END AS key"
    input_df = spark.range(0, 360, 1, 4).selectExpr(
        key_expr, "IF(id % 3 = 1, id % 18, id) AS member"
    )
    salted_df = lanes.assign_salt_buckets(input_df, "key", "member")
    assert rows(salted_df, "key", "member") == rows(input_df)
    bucket_sizes = Counter(
        rows(salted_df.selectExpr("least(key, 0)", "is_hot", "lane"))
    )
    stateful_bucket = lanes.STATEFUL_BUCKET
    stateful_sizes = {
        (-1, True, stateful_bucket): 4,
        (-2, False, stateful_bucket): 120,
        (0, False, stateful_bucket): 120,
    }
    assert bucket_sizes == stateful_sizes | {
        (-1, True, task_id): 29 for task_id in range(4)
    }
    assert (
        rows(lanes.assign_salt_buckets(input_df.filter("member < 0"), "key", "member"))
        == []
    )


def test_iter_chunks_groups_record_batches_by_byte_threshold(monkeypatch):
    monkeypatch.setattr(lanes, "_STRETCH_BYTES", 100)
    batches = [pa.record_batch({"n": np.arange(5) + 5 * index}) for index in range(7)]
    chunks = [chunk["n"].to_pylist() for chunk in lanes._iter_chunks(iter(batches))]
    assert chunks == [list(range(15)), list(range(15, 30)), list(range(30, 35))]


def test_basket_in_state_retracts_its_pairs_when_it_becomes_hot(
    run_on_rows, small_tiles
):
    basket_updates = [
        {"p": "ab", "q": "abc", "r": "cd"},
        {"p": "abcdefgh", "q": "d" * 9},
        {"p": "a", "r": "h"},
    ]
    batches = [
        [(user, item) for user in update for item in update[user]]
        for update in basket_updates
    ]
    job = partial(baskets.track_frequent_pairs, min_support=2)
    result_df = run_on_rows(job, "user_id string, item_id string", batches)
    expected = brute_force.supports(
        list(map(set, ["abcdefgh", "abcd", "cdh"])), 2, minimum=2
    )
    assert collect_as_dict(result_df) == {
        items: n for items, n in expected.items() if len(items) == 2
    }


def test_documents_in_state_are_matched_with_documents_that_bypass_state(
    run_on_rows, small_tiles
):
    texts = make_synthetic_texts()[56:68] + make_synthetic_texts()[63:65]
    documents = [(2**62 + index, 7, doc_text) for index, doc_text in enumerate(texts)]
    batches = [documents[6:9], documents[:6] + documents[9:13], documents[13:]]
    schema = "doc_id long, collection_id long, text string"
    result_df = run_on_rows(text.match_arriving_documents, schema, batches)
    shingles_by_doc = {
        doc_id: brute_force.shingles(doc_text) for doc_id, _, doc_text in documents
    }
    assert collect_as_dict(
        result_df, "doc_a", "doc_b", "jaccard"
    ) == brute_force.jaccard_pairs(shingles_by_doc, 0.5)


def test_state_store_has_fewer_rows_than_users_or_pairs(spark, tmp_path):
    user_items_df = spark.range(20_000).selectExpr(
        "id div 5 AS user_id", "id % 2000 AS item_id"
    )
    user_items_df.write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema(user_items_df.schema).parquet(
        str(tmp_path / "rows")
    )
    running_job = baskets.track_frequent_pairs(stream_df, str(tmp_path / "job"))
    actual = collect_as_dict(running_job.finish())
    assert actual == {
        (a, b): 10 for a in range(2000) for b in range(a + 1, a // 5 * 5 + 5)
    }
    assert (
        0
        < sum(
            operator.numRowsTotal
            for operator in running_job.query.lastProgress.stateOperators
        )
        < 4000
    )


def test_small_batch_updates_support_counts_immediately(run_on_rows):
    history = [(f"u{n}", item) for n in range(20) for item in "ab"] + [
        ("u0", "c"),
        ("v", "a"),
    ]
    batches = [history, [("u1", "c"), ("u0", "c"), ("v", "b")]]
    job = partial(baskets.track_frequent_pairs, min_support=2)
    result_df = run_on_rows(job, "user_id string, item_id string", batches)
    assert collect_as_dict(result_df) == {("a", "b"): 21, ("a", "c"): 2, ("b", "c"): 2}
