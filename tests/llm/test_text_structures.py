"""Test executor-side data structures and algorithms against naive references on generated input."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.automaton import SuffixAutomaton
from martkit.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from martkit.llm.gray_index import GrayIndex
from martkit.llm.hashing import xxh64
from martkit.llm.minimizers import find_minimizer_runs
from martkit.llm.spans import Spans
from martkit.llm.substrings import DIFFERENCE_COVERS
from martkit.llm.words import PRESERVE_CASE, TokenizedTexts
from tests.llm.corpus import generate_text

repeatable = settings(max_examples=60, deadline=None, derandomize=True, database=None)
repetitive_parts = st.sampled_from([b"a", b"\0", b"ab" * 9, b"\xffabc"])


def byte_strings(alphabet, **size_limits):
    return st.text(alphabet, **size_limits).map(str.encode)


def test_vectorized_xxh64_matches_reference_at_every_length_and_alignment():
    data = np.random.default_rng(0).bytes(200)
    starts, sizes = (grid.ravel() for grid in np.meshgrid(np.arange(9), np.arange(192)))
    expected = [
        xxhash.xxh64_intdigest(data[a : a + n], 42) for a, n in zip(starts, sizes)
    ]
    assert xxh64(data, starts, starts + sizes).tolist() == expected


@repeatable
@given(st.lists(byte_strings("aé \t\n\x0b\x1c")))
def test_tokenizer_splits_on_ascii_whitespace(texts):
    words = TokenizedTexts.of(texts, PRESERVE_CASE)
    actual = [words.data[a:b].split() for a, b in pairwise(words.offsets[words.firsts])]
    assert actual == [text.split() for text in texts]


def test_adjacent_spans_merge_only_within_a_text():
    words = TokenizedTexts.of([b" a\tbb c  d", b"e f\ng"], PRESERVE_CASE)
    spans = Spans.merged(words.firsts, np.array([3, 1, 4, 2]), np.array([4, 3, 5, 3]))
    assert spans.by_text().to_pylist() == [
        [{"start": 1, "end": 4}],
        [{"start": 0, "end": 1}],
    ]
    assert words.without(spans) == [b" a\t", b" f\ng"]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@repeatable
@given(st.lists(byte_strings("abc", max_size=12)), byte_strings("abcd", max_size=30))
def test_automaton_finds_longest_match_ending_at_each_position(items, text):
    automaton = SuffixAutomaton()
    for item in items:
        automaton.add(item)
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in s for s in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


@repeatable
@given(st.lists(repetitive_parts, min_size=1), st.integers(1, 70))
def test_lcp_array_matches_reference_up_to_threshold(parts, threshold):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, threshold)
    suffixes = [
        (data * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(suffixes))]
    assert build_lcp_array(text[suffix_array - 1], threshold).tolist() == expected


def test_suffix_array_is_sorted_when_packed_sort_key_would_overflow():
    text = np.random.default_rng(0).integers(1, 3, 2**21, np.uint8)
    suffixes = np.ndarray(
        len(text), "S16", np.resize(text, len(text) + 15), strides=(1,)
    )
    sorted_suffixes = suffixes[build_suffix_array(text, 16)]
    assert (sorted_suffixes[:-1] <= sorted_suffixes[1:]).all()


@pytest.mark.parametrize("length", [10, 23, 50])
def test_minimizer_keys_are_consistent_and_cover_every_substring(length):
    body = generate_text(0, 3000).encode()
    texts = [body, b"", b"short", body[7:], b"z" * 5000, body[1234:4000]]
    data = b"".join(texts)
    keys = {}
    runs = find_minimizer_runs(texts, length)
    for key, start, end in zip(runs.hash, runs.start, runs.end):
        assert all(
            keys.setdefault(data[i : i + length], key) == key for i in range(start, end)
        )
    assert (runs.end - runs.start).sum() == sum(
        max(len(text) - length + 1, 0) for text in texts
    )


@repeatable
@given(
    st.lists(st.sets(st.integers(0, 2**11 - 1), min_size=1), min_size=1),
    st.integers(0, 5),
)
def test_gray_index_finds_all_values_within_hamming_distance_in_queried_page(
    pages, distance
):
    pages = [[value << 53 | value & 7 for value in page] for page in pages]
    values = np.array([value for page in pages for value in page], np.uint64)
    page_ids = np.arange(len(values)) % len(pages)
    actual = GrayIndex(values, np.array(list(map(len, pages)))).search(
        values, page_ids, distance
    )
    pairs = [
        (query, value)
        for query, page in zip(values.tolist(), page_ids)
        for value in pages[page]
    ]
    expected = [(a, b) for a, b in pairs if (a ^ b).bit_count() <= distance]
    assert sorted(zip(*(side.tolist() for side in actual))) == sorted(expected)
