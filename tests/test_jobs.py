"""End-to-end job tests, from synthetic input files to output tables and reports."""

import pytest

from lodesift.cli import main
from lodesift.operators.activity import Activity
from lodesift.plans import itemsets, ratings
from lodesift.plans.context_counts import count_contexts
from tests import brute_force
from tests.helpers import (
    make_baskets_df,
    collect_as_dict,
    find_single_path,
    read_report_lines,
    rows,
    table,
    write_lines,
)
from tests.samples import BASKETS

NO_ACTIVITY_FILTER = Activity(min_item_users=0, min_user_items=0)
PAIRS_ONLY_CONFIG = itemsets.Mining(min_support=2, max_size=2, rules=None)
EXPECTED_ITEMSET_REPORT = [
    "1-set count: 6",
    "2-set count: 8",
    "3-set count: 4",
    "4-set count: 1",
    "(h, j, m) --> t",
    "(h, m, t) --> j",
    "(j, m, t) --> h",
]


def read_saved_table(spark, output_dir, pattern):
    return spark.read.parquet(str(find_single_path(output_dir, pattern)))


def test_context_counts_resume_without_rereading_completed_batches(spark, tmp_path):
    root = tmp_path / "crawl"
    output_dir = tmp_path / "out"
    write_lines(
        root / "a/first file.gz", ["I feel good, i feel good", "i feel bad " * 3]
    )
    write_lines(root / "a/second.gz", ["i feel good i feel rare"])
    (root / "a/unlisted.gz").write_bytes(b"not gzip, and so unreadable")
    manifest_paths = [
        "a/first file.gz",
        "a/second.gz",
        "a/gone.gz",
        "a/second.gz",
        "nowhere/gone.gz",
    ]
    job_args = (
        spark,
        write_lines(tmp_path / "paths.gz", manifest_paths),
        str(root),
        str(output_dir),
        [1, 3, 1],
    )

    assert rows(count_contexts(*job_args, min_count=3, stop_after=1)) == [(1, "bad", 3)]
    (root / "a/first file.gz").write_bytes(b"not gzip, and so unreadable")
    totals = collect_as_dict(count_contexts(*job_args, min_count=3))

    resumed_totals = {
        (batch, word): n for batch in (2, 3, 4) for word, n in (("good", 4), ("bad", 3))
    }
    assert totals == {(1, "bad"): 3} | resumed_totals
    assert (
        find_single_path(output_dir, "batch-00002.*/counts/part-*").read_text()
        == "good\t4\nbad\t3\n"
    )
    assert rows(read_saved_table(spark, output_dir, "batch-00002.*/missing")) == [
        (f"file:{root}/a/gone.gz",)
    ]
    assert read_saved_table(spark, output_dir, "batch-00003.*/missing").count() == 1


def test_default_batch_sizes_cover_entire_large_manifest(spark, tmp_path):
    write_lines(tmp_path / "crawl/early.gz", ["i feel early"])
    write_lines(tmp_path / "crawl/last.gz", ["i feel last"])
    manifest = write_lines(tmp_path / "paths.gz", ["early.gz"] * 6_000 + ["last.gz"])
    dirs = str(tmp_path / "crawl"), str(tmp_path / "out")
    totals_df = count_contexts(spark, manifest, *dirs, min_count=1)
    assert rows(totals_df) == [(1, "early", 1_000), (2, "early", 6_000), (2, "last", 1)]


def test_mining_rating_files_writes_tables_and_report(spark, tmp_path):
    lines = [
        f"u{n},{item},unchecked," for n, basket in enumerate(BASKETS) for item in basket
    ]
    path = write_lines(tmp_path / "games.csv.gz", [*lines, lines[0], "too,few"])
    itemsets.mine_rating_files(
        spark, path, str(tmp_path), itemsets.Mining(2), NO_ACTIVITY_FILTER
    )
    assert (
        read_report_lines(find_single_path(tmp_path, "report_games.csv.gz_*"))
        == EXPECTED_ITEMSET_REPORT
    )
    supports = collect_as_dict(
        read_saved_table(spark, tmp_path, "itemsets_*"), "items", "support"
    )
    assert supports == brute_force.supports(map(set, BASKETS), max_size=4, minimum=2)
    assert read_saved_table(spark, tmp_path, "rules_*").count() == 3
    rejected = rows(
        read_saved_table(spark, tmp_path, "quarantine_*"),
        "line_no",
        "line_text",
        "reason",
    )
    assert rejected == [(len(lines) + 2, "too,few", "field_count")]


def test_cli_mines_basket_files(spark, tmp_path):
    for filename, baskets in (("one.txt", BASKETS[:5]), ("two.txt", BASKETS[5:])):
        write_lines(
            tmp_path / "carts" / filename,
            ["   " + ",".join(basket) for basket in baskets],
        )
    path_args = ["--files", str(tmp_path / "carts"), "--output", str(tmp_path)]
    main(["mine", "--layout", "baskets", "--min-support", "2", *path_args])
    assert (
        read_report_lines(find_single_path(tmp_path, "report_carts_*"))
        == EXPECTED_ITEMSET_REPORT
    )


def test_saves_infrequent_candidates_and_reports_empty_sizes(spark, tmp_path):
    path = write_lines(
        tmp_path / "carts.txt", ["a,b,c,d", "b, a,a", "a,c", "b,c", "d,z", " , "]
    )
    candidates_df = itemsets.count_candidates(spark, path, str(tmp_path))
    assert [(k, "".join(items), *rest) for k, items, *rest in rows(candidates_df)] == [
        (2, "ab", 2, True),
        (2, "ac", 2, True),
        (2, "ad", 1, False),
        (2, "bc", 2, True),
        (2, "bd", 1, False),
        (2, "cd", 1, False),
        (3, "abc", 1, False),
    ]
    assert [
        read_saved_table(spark, tmp_path, f"candidates-{k}_*").count()
        for k in (2, 3, 4)
    ] == [6, 1, 0]
    expected_report = [
        f"{k}-set count: {n}" for k, n in enumerate([4, 3, 0, 0], start=1)
    ]
    assert read_report_lines(find_single_path(tmp_path, "report_*")) == expected_report


def test_strict_load_fails_but_preserves_quarantine_and_previous_runs(spark, tmp_path):
    path = write_lines(tmp_path / "new.csv", ["u,a,4,1", "u,a,four,1"])
    command = ["load-ratings", "--files", path, "--output", str(tmp_path)]
    main(command)
    with pytest.raises(SystemExit, match="1 malformed"):
        main([*command, "--strict"])
    assert rows(read_saved_table(spark, tmp_path, "ratings_*")) == [("u", "a", 4.0, 1)]
    assert len(list(tmp_path.glob("quarantine_*"))) == 2


def test_rerunning_one_category_does_not_modify_existing_files(spark, tmp_path):
    categories = ("", "007", "é/=", "toys")
    records = [
        (category, user, item)
        for category in categories
        for user in "pq"
        for item in "ab"
    ]
    records.append(("idle", "p", "a"))
    ratings_df = table(
        spark, "category string, user_id string, item_id string", records
    )
    options = {"mining": PAIRS_ONLY_CONFIG, "activity": NO_ACTIVITY_FILTER}
    result = itemsets.mine_categories(ratings_df, str(tmp_path), **options)
    assert rows(result.itemsets.filter("k = 2"), "category") == [
        ("",),
        ("007",),
        ("toys",),
        ("é/=",),
    ]
    idle_report = read_report_lines(find_single_path(tmp_path, "report_*/scope=idle"))
    assert idle_report == ["1-set count: 0", "2-set count: 0"]

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    itemsets.mine_categories(ratings_df, str(tmp_path), ["toys"], **options)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert [
        len(list(tmp_path.glob(f"report_*/scope={c}"))) for c in ("007", "toys")
    ] == [1, 2]


def test_mine_all_sizes_resumes_without_input_baskets(spark, tmp_path):
    partial_df = itemsets.mine_all_sizes(
        make_baskets_df(spark, BASKETS), str(tmp_path), 2, stop_after=2
    )
    assert partial_df.count() == 6 + 8
    resumed_df = itemsets.mine_all_sizes(make_baskets_df(spark, []), str(tmp_path), 2)
    assert collect_as_dict(resumed_df, "items", "support") == brute_force.supports(
        map(set, BASKETS), 5, 2
    )


def test_refreshed_itemsets_match_full_recompute(spark, tmp_path):
    def refresh(baskets):
        changes_df = itemsets.refresh_itemsets(
            make_baskets_df(spark, baskets), str(tmp_path), PAIRS_ONLY_CONFIG
        )
        return rows(changes_df)

    refresh(["ab", "az", "bz", "k", "k"])
    assert refresh(["ab", "ab", "a", "k", "k"]) == [
        (1, ("a",), 2, 3),
        (1, ("z",), 2, None),
        (2, ("a", "b"), None, 2),
    ]
    files_before = set(tmp_path.rglob("*"))
    assert refresh(["ab", "ab", "a", "k", "k"]) == []
    assert set(tmp_path.rglob("*")) == files_before
    stored_supports = collect_as_dict(
        itemsets.load_itemsets(spark, str(tmp_path)), "items", "support"
    )
    assert stored_supports == {("a",): 3, ("b",): 2, ("k",): 2, ("a", "b"): 2}


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    def upsert(filename, *lines):
        path = write_lines(tmp_path / filename, lines)
        return rows(
            ratings.upsert_rating_files(spark, path, str(tmp_path / "t"), str(tmp_path))
        )

    upsert("first.csv", "u,newer,1,5", "u,older,1,5", "u,tie,1,5")
    updates = ("u,newer,2,4", "u,older,0,6", "u,tie,2,5", "u,new,3,1", "broken")
    assert upsert("second.csv", *updates) == [
        ("u", "new", 3.0, 1, None),
        ("u", "older", 0.0, 6, 1.0),
        ("u", "tie", 2.0, 5, 1.0),
    ]
    assert upsert("again.csv", *updates) == []
    latest_df = ratings.latest_ratings_table(spark, str(tmp_path / "t")).read()
    assert collect_as_dict(latest_df, "item_id", "rating") == {
        "new": 3,
        "newer": 1,
        "older": 0,
        "tie": 2,
    }
