"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores ASCII case, whitespace and punctuation. A *window* is an n-gram of ``window`` words
from a benchmark item, or the whole item if it is shorter. All window hashes are broadcast and
probed at every position of every document, and each match is verified word by word. Documents are
not shuffled.

A benchmark larger than ``max_index_bytes`` is split into slices of about that size, and the
documents are scanned once per slice. Slicing does not change the result.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from roadpace.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    factorize_rows,
    mix64,
    concat_ranges,
)
from roadpace.llm.tasks import make_text_udf
from roadpace.llm.words import alphanumeric, split_words
from roadpace.operators.ordered import sum_before, with_running_aggregates
from roadpace.sources.scratch import ScratchSpace, materialize

WINDOW = 10
MAX_INDEX_BYTES = 8 << 20

_SPANS = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_OVERLAP = f"struct<n_words: long, spans: {_SPANS}, item_ids: array<string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Match each document's full text against a benchmark with ``item_id`` and ``text`` columns.

    Null or empty text has no words, in either input. Duplicate documents and documents with null
    IDs each produce a row. Duplicate items count once. Items with a null ID still match but are
    omitted from ``item_ids``. An empty benchmark matches nothing.

    Returns:
        ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a matching window;
        ``item_ids``, sorted as strings; and ``spans``, each run of matched words as zero-based,
        half-open ranges in words (``first_word``, ``end_word``) and in code points (``start``,
        ``end``).
    """
    spans = col("overlap.spans")
    hit_count = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    overlaps_df = _find_overlaps(
        documents.select("doc_id", "text"), benchmark, window, max_index_bytes
    )
    return overlaps_df.select(
        "row.doc_id",
        "overlap.n_words",
        hit_count.cast("long").alias("n_hit"),
        "overlap.item_ids",
        spans,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return rows with no ``find_contamination`` matches unchanged, including null-text rows."""
    overlaps_df = _find_overlaps(documents, benchmark, window, max_index_bytes)
    return overlaps_df.where(size("overlap.spans") == 0).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove ``find_contamination`` spans from ``text``, keeping all rows and preserving nulls."""
    text = col("row.text")
    spans = col("overlap.spans")
    clean_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(text)),
        lambda start, end: substr(text, start + 1, end - start),
    )
    cleaned_row = col("row").withField(
        "text", when(text.isNotNull(), array_join(clean_segments, ""))
    )
    overlaps_df = _find_overlaps(documents, benchmark, window, max_index_bytes)
    return overlaps_df.select(cleaned_row.alias("row")).select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``overlap`` with the benchmark."""
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(col("item_id").cast("string"), "text").where(
        col("text") != ""
    )
    benchmark_bytes = items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    rows = documents.select(struct("*").alias("row"), "text")
    if benchmark_bytes <= max_bytes:
        return rows.select(
            "row", _build_matcher(items, window)("text").alias("overlap")
        )

    digest = sha2("text", 256).alias("digest")
    with ScratchSpace(documents.sparkSession) as scratch:
        sliced_items = scratch.materialize(
            _assign_slices(items, max_bytes), "benchmark-slices"
        )
        first_slice_id, *other_slice_ids = (
            row["slice"] for row in sliced_items.select("slice").distinct().collect()
        )
        hits = documents.sparkSession.createDataFrame(
            [], f"digest string, overlap {_OVERLAP}"
        )
        for slice_id in other_slice_ids:
            matcher = _build_matcher(
                sliced_items.where(col("slice") == slice_id), window
            )
            slice_hits = rows.select(digest, matcher("text").alias("overlap"))
            slice_hits = slice_hits.where(size("overlap.spans") > 0).distinct()
            hits = hits.union(scratch.materialize(slice_hits, "benchmark-hits"))
        hits_by_digest = hits.groupBy("digest").agg(
            collect_list("overlap").alias("others")
        )
        hits_by_digest = materialize(hits_by_digest, "benchmark-hits")
        matcher = _build_matcher(
            sliced_items.where(col("slice") == first_slice_id), window
        )
    overlaps = array_append(coalesce("others", array()), col("overlap"))
    return (
        rows.select("row", digest, matcher("text").alias("overlap"))
        .join(hits_by_digest, "digest", "left")
        .select("row", _merge_overlaps(overlaps).alias("overlap"))
    )


def _assign_slices(items: DataFrame, max_bytes: int) -> DataFrame:
    """Partition the distinct items into slices that exceed ``max_bytes`` by at most one item."""
    hashed_items = items.distinct().withColumn("draw", xxhash64("item_id", "text"))
    preceding_bytes = sum_before(octet_length("text"))
    block_id = shiftright("draw", 54)
    return with_running_aggregates(
        hashed_items.withColumn("all", lit(0)),
        ["all"],
        ["draw"],
        block_id,
        before=preceding_bytes,
    ).select("item_id", "text", expr(f"before div {max_bytes}").alias("slice"))


def _merge_overlaps(overlaps: Column) -> Column:
    """Combine per-slice overlaps into one, merging overlapping or adjacent spans."""

    def merge_or_append(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        merged = last
        for field in ("end_word", "end"):
            merged = merged.withField(field, greatest(last[field], span[field]))
        return when(
            span["first_word"] <= last["end_word"],
            array_append(F.slice(spans, 1, size(spans) - 1), merged),
        ).otherwise(array_append(spans, span))

    spans = aggregate(
        sort_array(flatten(overlaps["spans"])), array().cast(_SPANS), merge_or_append
    )
    item_ids = sort_array(array_distinct(flatten(overlaps["item_ids"])))
    return struct(
        overlaps[0]["n_words"].alias("n_words"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )


def _build_matcher(items: DataFrame, window: int) -> Callable[[Column | str], Column]:
    """Build a UDF that matches text against ``items``, which must be small enough to broadcast."""
    table = items.select("item_id", "text").toArrow()
    index = items.sparkSession.sparkContext.broadcast(_WindowIndex(table, window))
    return make_text_udf(lambda texts: index.value.overlaps(texts), _OVERLAP)


def _window_hashes(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + GOLDEN_RATIO_64) + codes[starts + offset].astype(
            np.uint64
        )
    return hashes


class _WindowPostings:
    """An inverted index from distinct windows of one length, sorted by hash, to benchmark items."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        self.length = length
        self._codes = codes
        hashes, buckets = np.unique(
            _window_hashes(codes, starts, length), return_inverse=True
        )
        unique_indices, window_ids = factorize_rows(
            buckets, *(codes[starts + n] for n in range(length))
        )
        self._hashes = pd.Index(hashes)
        self._windows_by_hash = lengths_to_offsets(np.bincount(buckets[unique_indices]))
        self._starts = starts[unique_indices]
        posting_indices, _ = factorize_rows(window_ids, item_indices)
        self._items = item_indices[posting_indices]
        self._items_by_window = lengths_to_offsets(
            np.bincount(window_ids[posting_indices])
        )

    def occurrences(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` where an indexed window occurs in ``codes``, and the window IDs."""
        buckets = self._hashes.get_indexer(_window_hashes(codes, starts, self.length))
        starts, window_ids = _expand_by_key(
            starts[buckets >= 0], buckets[buckets >= 0], self._windows_by_hash
        )
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= (
                codes[starts + offset] == self._codes[self._starts[window_ids] + offset]
            )
        return starts[is_match], window_ids[is_match]

    def items(self, text_indices: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Expand (text index, window ID) pairs into (text index, item index) rows."""
        unique_indices, _ = factorize_rows(text_indices, window_ids)
        text_indices, posting_indices = _expand_by_key(
            text_indices[unique_indices],
            window_ids[unique_indices],
            self._items_by_window,
        )
        return np.column_stack([text_indices, self._items[posting_indices]])


def _expand_by_key(
    values: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each value with every index in its key's offset range."""
    counts = offsets[keys + 1] - offsets[keys]
    return np.repeat(values, counts), concat_ranges(offsets[keys], counts)


class _WindowIndex:
    """An index of all windows in a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = split_words(items["text"].combine_chunks(), alphanumeric)
        self._item_ids = encoded_ids.dictionary
        self._vocabulary = words.distinct
        self._by_length = []
        word_counts = np.diff(words.bounds)
        window_lengths = np.minimum(word_counts, window)
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            row_indices = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[row_indices] - length + 1
            item_indices = np.repeat(
                encoded_ids.indices.to_numpy()[row_indices], window_counts
            )
            starts = concat_ranges(words.bounds[row_indices], window_counts)
            self._by_length.append(
                _WindowPostings(words.codes, starts, item_indices, length)
            )

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched spans and matching item IDs."""
        words = split_words(texts, alphanumeric)
        codes = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        in_vocab_cumsum = lengths_to_offsets(codes >= 0)
        hit_mask = np.zeros(len(codes), bool)
        pairs = [np.empty((0, 2), np.int64)]
        for postings in self._by_length:
            length = postings.length
            starts = np.flatnonzero(
                in_vocab_cumsum[length:] - in_vocab_cumsum[:-length] == length
            )
            starts, window_ids = postings.occurrences(codes, starts)
            in_same_text = words.text_of(starts) == words.text_of(starts + length - 1)
            starts = starts[in_same_text]
            window_ids = window_ids[in_same_text]
            for offset in range(length):
                hit_mask[starts + offset] = True
            pairs.append(postings.items(words.text_of(starts), window_ids))

        first, last = words.runs(hit_mask)
        text_starts = words.bounds[words.text_of(first)]
        start, end = words.offsets(first, last)
        spans = to_struct_array(
            first_word=first - text_starts,
            end_word=last + 1 - text_starts,
            start=start,
            end=end,
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            spans=to_list_array(spans, np.searchsorted(first, words.bounds)),
            item_ids=self._named(np.concatenate(pairs), len(texts)),
        )

    def _named(self, pairs: np.ndarray, text_count: int) -> pa.Array:
        has_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)
        text_indices, item_indices = pairs[has_id[pairs[:, 1]]].T
        unique_indices, _ = factorize_rows(text_indices, item_indices)
        offsets = lengths_to_offsets(
            np.bincount(text_indices[unique_indices], minlength=text_count)
        )
        return to_list_array(self._item_ids.take(item_indices[unique_indices]), offsets)
