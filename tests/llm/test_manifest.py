"""Tests for the Merkle manifest against reference trees built level by level in Python lists."""

import pytest

from lodesift.llm.manifest import (
    Manifest,
    build_manifest,
    find_unlisted_documents,
    verify_documents,
)
from lodesift.sources.results import load_model, save_model
from tests.helpers import collect_as_dict, rows, table
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    make_edge_case_documents,
    sort_records,
    with_colliding_columns,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# The last two keys are in ascending order in UTF-8, but not in UTF-16.
SHARD_SIZES = {None: 3, "": 1, "-": 2, "de": 16, "EN": 17, "en": 70, "￮": 5, "🙂": 1}
RECORDS = [
    (97 * position - 300 + shard, "web", lang, position, f"text {position}")
    for shard, (lang, size) in enumerate(SHARD_SIZES.items())
    for position in range(size)
]


def corpus(spark, records):
    return with_colliding_columns(table(spark, SCHEMA, records)).selectExpr(
        "*", "0 leaf", "0 shard"
    )


def entries(manifest):
    records = [
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.entries.collect()
    ]
    return sorted(records, key=repr)


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(corpus(spark, RECORDS))


def test_three_row_manifest_matches_hand_computed_tree(spark):
    records = [(2, None, "x", 1, "é"), (1, "", "x", None, None), (10, "s", "x", -3, "")]
    a = sha256("1:10:1:x--")
    b = sha256("1:2-1:x1:12:é")
    c = sha256("2:101:s1:x2:-30:")
    root = sha256(sha256(a, b), sha256(c))
    assert rows(build_manifest(corpus(spark, records)).entries) == [
        (1, a, root, root, ((b, False), (sha256(c), False))),
        (2, b, root, root, ((a, True), (sha256(c), False))),
        (10, c, root, root, ((None, False), (sha256(a, b), True))),
    ]


def test_entries_match_brute_force_regardless_of_band_height(spark, manifest):
    expected = sorted(brute_force.manifest_entries(RECORDS), key=repr)
    assert entries(manifest) == expected
    assert collect_as_dict(manifest.shards, "shard", "n_leaves") == SHARD_SIZES
    shuffled_df = corpus(spark, RECORDS[::-1]).repartition(5)
    assert entries(build_manifest(shuffled_df, band_height=2)) == expected


def test_edge_case_and_duplicate_rows_get_valid_proofs(spark):
    records = [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_documents()
    ]
    records += [(6, "copy", "en", 2**63 - 1, "same")] * 9
    built_manifest = build_manifest(corpus(spark, records), band_height=3)
    assert entries(built_manifest) == sorted(
        brute_force.manifest_entries(records), key=repr
    )
    verified_df = verify_documents(corpus(spark, records), built_manifest)
    assert rows(verified_df, "doc_id", "verified") == sort_records(
        (row[0], True) for row in records
    )


def test_saved_manifest_detects_altered_missing_and_added_rows(
    spark, manifest, tmp_path
):
    save_model(manifest, str(tmp_path))
    loaded_manifest = load_model(spark, Manifest, str(tmp_path))
    missing, original, *unchanged = RECORDS
    altered = (*original[:4], "other text")
    added = (10**6, "web", "en", 0, "")
    current_df = corpus(spark, [*unchanged, altered, added])
    proofs = {entry[0]: entry[-1] for entry in brute_force.manifest_entries(RECORDS)}
    recomputed_root = brute_force.merkle_root_from_proof(
        brute_force.merkle_leaf_hash(altered), proofs[altered[0]]
    )
    failed_df = verify_documents(current_df, loaded_manifest).filter("NOT verified")
    assert collect_as_dict(failed_df, "doc_id", "folded_root") == {
        missing[0]: None,
        altered[0]: recomputed_root,
    }
    assert rows(find_unlisted_documents(current_df, loaded_manifest), "doc_id") == [
        altered[:1],
        added[:1],
    ]


def test_single_leaf_is_the_root_and_empty_input_has_no_root(spark):
    leaf = sha256("3:web")
    single_row_manifest = build_manifest(
        corpus(spark, RECORDS[:1]), fields=["source"], shard_by="n_chars"
    )
    assert rows(single_row_manifest.entries) == [(-300, leaf, leaf, leaf, ())]
    empty_manifest = build_manifest(corpus(spark, []))
    assert (
        rows(empty_manifest.shards)
        == rows(verify_documents(corpus(spark, []), empty_manifest))
        == []
    )
