"""Tests for the operators' array utilities, checked against pure Python references."""

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpace.llm.array_files import load_array, save_array
from roadpace.llm.arrays import lengths_to_offsets, factorize_rows, group_rows
from roadpace.llm.elias_fano import EliasFano, TrieLevel
from roadpace.llm.messages import VarintCodec
from roadpace.llm.tasks import iter_text_slices
from roadpace.llm.words import alphabetic, not_blank, split_words
from tests.llm.corpora import lowercase_ascii

relaxed_settings = settings(deadline=None, database=None)
small_or_large_ints = st.integers(0, 5) | st.integers(0, 2**40)


def to_column_arrays(rows, num_columns):
    return list(np.array(rows, np.int64).reshape(-1, num_columns).T)


@relaxed_settings
@given(st.lists(st.text("aB é🙂\n\x00", max_size=12), max_size=6))
def test_split_words_returns_words_and_offsets(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], not_blank)
    indices = np.arange(len(words.codes))
    actual = zip(
        words.text_of(indices),
        words.distinct.take(words.codes),
        *words.offsets(indices, indices),
    )
    assert [
        (text_index, word.as_py().decode(), start, end)
        for text_index, word, start, end in actual
    ] == [
        (text_index, match[0], *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^ \n]+", lowercase_ascii(text))
    ]


def test_typographic_punctuation_separates_alphabetic_words():
    words = split_words(pa.array(["“Fool”—«naïve»\u00a0x2y…"]), alphabetic)
    assert [word.decode() for word in words.distinct.to_pylist()] == [
        "fool",
        "naïve",
        "x",
        "y",
    ]


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 3, "", "b" * 50, "c", "d" * 9])
    assert list(iter_text_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert not list(iter_text_slices(texts[:0]))


@relaxed_settings
@given(st.lists(st.tuples(*[small_or_large_ints] * 3)))
def test_factorize_rows_assigns_codes_in_sorted_order(rows):
    unique_indices, codes = factorize_rows(*to_column_arrays(rows, 3))
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[unique_indices[code]] for code in codes] == rows


@relaxed_settings
@given(st.lists(st.tuples(*[small_or_large_ints | st.just(2**63 - 1)] * 3)))
def test_group_rows_is_stable_for_any_bit_width(rows):
    distinct, order, offsets = group_rows(*to_column_arrays(rows, 3))
    assert list(zip(*distinct)) == sorted(set(rows))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert np.diff(offsets).tolist() == [rows.count(row) for row in sorted(set(rows))]


@relaxed_settings
@given(
    st.lists(st.lists(st.tuples(*[small_or_large_ints | st.just(2**63 - 1)] * 3))),
    st.integers(0, 3),
)
def test_varint_codec_round_trip(messages, sorted_by):
    columns = to_column_arrays([row for rows in messages for row in sorted(rows)], 3)
    codec = VarintCodec(3, sorted_by)
    offsets = lengths_to_offsets(np.array(list(map(len, messages)), int))
    unpacked, unpacked_offsets = codec.unpack(codec.pack(columns, offsets))
    assert np.array_equal(unpacked, columns) and np.array_equal(
        unpacked_offsets, offsets
    )


def test_varint_codec_decodes_large_and_empty_messages_in_any_order():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([0, 70_000, 0, 3, 20_000, 20_000, 1, 0]))
    rows = rng.integers(0, 2**63, (offsets[-1], 2)) >> rng.integers(
        0, 63, (offsets[-1], 2)
    )
    messages = [
        chunk[np.lexsort(chunk.T[::-1])] for chunk in np.split(rows, offsets[1:-1])
    ]
    codec = VarintCodec(2, sorted_by=2)
    columns, unpacked_offsets = codec.unpack(
        codec.pack(list(np.concatenate(messages).T), offsets)[::-1]
    )
    assert np.array_equal(columns, np.concatenate(messages[::-1]).T)
    assert np.array_equal(np.diff(unpacked_offsets), np.diff(offsets)[::-1])


@relaxed_settings
@given(
    st.lists(small_or_large_ints, min_size=1, max_size=300),
    st.lists(small_or_large_ints),
)
def test_elias_fano_access_and_successor(values, targets):
    values, targets = sorted(values), targets + values
    sequence = EliasFano(EliasFano.encode(np.array(values)))
    indices, is_match = sequence.successor(np.array(targets))
    assert sequence[np.arange(len(values))].tolist() == values
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_successor_handles_dense_and_sparse_queries():
    values = np.cumsum(np.random.default_rng(0).integers(0, 4, 50_000) ** 8)
    sequence = EliasFano(EliasFano.encode(values))
    for query_values in (values, values[20_000:20_500], values[::997]):
        targets = np.concatenate([query_values + 1, query_values])
        indices, is_match = sequence.successor(targets)
        assert np.array_equal(indices, np.searchsorted(values, targets))
        assert np.array_equal(is_match, np.isin(targets, values))


def test_elias_fano_is_compact_and_loads_zero_copy(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    save_array(f"file://{tmp_path}/new/image.npy", EliasFano.encode(values))
    encoded = load_array(f"{tmp_path}/new/image.npy")
    assert 8 * encoded.nbytes / len(values) < 13.5
    assert not encoded.flags.owndata and not encoded.flags.writeable
    assert np.array_equal(EliasFano(encoded)[np.arange(len(values))], values)


@relaxed_settings
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_only_children_of_given_parent(nodes):
    nodes = sorted(nodes)
    level = TrieLevel(TrieLevel.encode(*to_column_arrays(nodes, 2), 6))
    lookup_keys = [(parent, word) for parent in range(-1, 6) for word in range(25)]
    expected = [nodes.index(key) if key in nodes else -1 for key in lookup_keys]
    assert level.find(*to_column_arrays(lookup_keys, 2)).tolist() == expected
