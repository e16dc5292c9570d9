"""Property-based tests comparing the array kernels with plain Python implementations."""

from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lodesift.llm import arrays, bwt
from lodesift.llm.byte_dedup import find_repeated_ranges
from lodesift.llm.suffix_tree import Subtree
from lodesift.llm.texts import ALPHANUMERIC, Texts
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB1_é🙂 \t\n\x00\x1c\u00a0.", max_size=30), max_size=5
)
REPETITIVE_TEXTS_STRATEGY = st.lists(
    st.text("ab\x00", max_size=40), min_size=1, max_size=7
)


def split_words_by_text(words):
    decoded_words = [word.decode() for word in words.spelled().to_pylist()]
    return [decoded_words[start:end] for start, end in pairwise(words.bounds)]


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    batch = Texts.of(pa.array(["before", *texts], pa.string())[1:])
    assert split_words_by_text(batch.words()) == list(
        map(brute_force.spaced_words, texts)
    )
    assert split_words_by_text(batch.lower().words(ALPHANUMERIC)) == list(
        map(brute_force.plain_words, texts)
    )


@given(st.lists(st.text("a\x00", min_size=1, max_size=26), max_size=40))
def test_word_hashes_are_consistent_and_collision_free(words):
    hashes = Texts.of([" ".join(words)]).words().hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 13))
def test_window_hashes_are_consistent_and_collision_free(symbols, width):
    hashes = arrays.window_hashes(arrays.mix64(np.array(symbols)), width).tolist()
    windows = brute_force.sliding_windows(symbols, width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_covered_positions(spans):
    text_ids, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    expected = []
    for text_id in range(3):
        positions = {
            start + i
            for span_text_id, start, size in spans
            if span_text_id == text_id
            for i in range(size)
        }
        expected += [
            (text_id, *span) for span in brute_force.merge_windows(sorted(positions), 1)
        ]
    assert list(zip(*arrays.merge_spans(text_ids, starts, starts + sizes))) == expected


def test_bwt_matches_known_example():
    alphabet, preceding, _, offsets = bwt.compute_bwt(Texts.of(["banana"]), stride=1)
    assert (
        bytes(np.append(ord("$"), alphabet)[preceding].astype(np.uint8)) == b"annb$aa"
    )
    assert offsets.tolist() == [6, 5, 3, 1, 0, 4, 2]


@given(
    st.lists(REPETITIVE_TEXTS_STRATEGY, min_size=1, max_size=3),
    st.sampled_from([1, 2, 3, 8]),
)
def test_merged_shards_match_unsharded_bwt(shard_texts, stride):
    shards = [bwt.compute_bwt(Texts.of(texts), stride) for texts in shard_texts]
    interleave, lcp = bwt.merge(shards, depth=42)
    texts = [text for batch in shard_texts for text in batch]
    expected = bwt.compute_bwt(Texts.of(texts), stride)
    base_ids = arrays.sizes_to_offsets([len(batch) for batch in shard_texts])
    text_ids = np.concatenate(
        [shard.text + base_id for shard, base_id in zip(shards, base_ids)]
    )[interleave]
    offsets = np.concatenate([shard.offset for shard in shards])[interleave]
    assert (text_ids.tolist(), offsets.tolist()) == (
        expected.text.tolist(),
        expected.offset.tolist(),
    )
    suffixes = [texts[text_id][start:] for text_id, start in zip(text_ids, offsets)]
    assert lcp.tolist() == [0] + [
        len(commonprefix(pair)) // stride for pair in pairwise(suffixes)
    ]


@given(REPETITIVE_TEXTS_STRATEGY, st.sampled_from([1, 4, 6, 11, 16]))
def test_repeated_ranges_match_brute_force(texts, width):
    copy_counts = np.array([2] + [1] * (len(texts) - 1))
    expected = brute_force.repeated_bytes(list(enumerate([*texts, texts[0]])), width)[
        :-1
    ]
    actual = zip(*find_repeated_ranges(pa.array(texts), copy_counts, width))
    assert list(actual) == [
        (text_id, *span) for text_id, _, spans, _ in expected for span in spans
    ]


@given(
    st.lists(
        st.tuples(
            st.lists(
                st.sampled_from(["a", "ab", "a\x00", "abcdefghi"]),
                min_size=1,
                max_size=6,
            ),
            st.integers(0, 3),
            st.booleans(),
        ),
        min_size=1,
    )
)
def test_subtree_has_node_at_every_branching_point(suffixes):
    word_lists, doc_ids, duplicate_flags = zip(*suffixes)
    encoded_suffixes = pa.array(
        [" ".join([*words, ""]).encode() for words in word_lists]
    )
    tree = Subtree.of(encoded_suffixes, np.array(doc_ids), np.array(duplicate_flags))
    leaves = [
        words for words, _, is_duplicate in suffixes for _ in range(1 + is_duplicate)
    ]
    common_prefixes = {
        tuple(commonprefix(pair)) for pair in combinations(leaves, 2)
    } - {()}
    assert sorted(zip(tree.depth[1:], tree.earliest[1:])) == sorted(
        (
            len(prefix),
            min(
                doc_id
                for words, doc_id, _ in suffixes
                if tuple(words[: len(prefix)]) == prefix
            ),
        )
        for prefix in common_prefixes
    )
    assert tree.depth[tree.shared_with_earlier(np.array(doc_ids))].tolist() == [
        max(
            (
                len(commonprefix([words, other]))
                for other, other_id, _ in suffixes
                if other_id < doc_id
            ),
            default=0,
        )
        for words, doc_id, _ in suffixes
    ]
