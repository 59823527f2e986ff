"""Document fingerprinting with the winnowing algorithm.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). Every k-gram of ``gram`` code points is hashed, and the minimum of every ``window``
consecutive hashes is selected along with its position. Two texts that share a passage of
``gram + window - 1`` code points are guaranteed to share a hash within it, while only about
``2 / (window + 1)`` of all hashes are retained.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrays_zip,
    coalesce,
    inline,
    lit,
    size,
    try_divide,
)

from roadpace.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    mix64,
    run_start_mask,
)
from roadpace.llm.tasks import Columns, map_partitions, make_text_udf, text_or_empty

# Long texts are processed in overlapping chunks. A position within a chunk uses this many bits.
_POSITION_BITS = 16
_CHUNK_SIZE = 1 << _POSITION_BITS
_FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters. Fingerprints are only comparable if built with the same settings."""

    gram: int = 20
    window: int = 31

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guaranteed_length > _CHUNK_SIZE // 2:
            raise ValueError(
                f"gram and window must be positive and add up to {_CHUNK_SIZE // 2} at most"
            )

    @property
    def guaranteed_length(self) -> int:
        """The minimum length, in code points, at which a shared passage is always detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected 48-bit ``hashes`` and their zero-based code point ``positions``.

        Texts are not normalised or truncated. Ties within a window select the rightmost hash. A
        text shorter than a k-gram or window is treated as a single k-gram or window. A null or
        empty text has no hashes.
        """
        return make_text_udf(self._batch, _FINGERPRINT_SCHEMA)(text)

    def each(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hashes and positions of each text. ``texts`` must not contain nulls."""
        for text in texts.cast(pa.large_binary()):
            yield self._choose(text.as_py().decode(errors="replace"))

    def _batch(self, texts: pa.Array) -> pa.Array:
        hashes, positions = zip(*self.each(texts))
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        return to_struct_array(
            hashes=to_list_array(np.concatenate(hashes), offsets),
            positions=to_list_array(np.concatenate(positions), offsets),
        )

    def _choose(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        overlap = self.guaranteed_length - 1
        hashes, positions = [], []
        for start in range(0, max(len(text) - overlap, 1), _CHUNK_SIZE - overlap):
            minima = self._window_minima(text[start : start + _CHUNK_SIZE])
            hashes.append((minima >> _POSITION_BITS).view(np.int64))
            positions.append(start + (~minima & (_CHUNK_SIZE - 1)).view(np.int64))
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        is_first_occurrence = run_start_mask(positions)
        return hashes[is_first_occurrence], positions[is_first_occurrence]

    def _window_minima(self, chunk: str) -> np.ndarray:
        """Return the selected hashes, with inverted positions in the low bits to break ties."""
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        gram_size = min(self.gram, len(code_points))
        powers, inverse_powers, inverted_positions = _get_rolling_hash_tables()
        # Polynomial rolling hash: each k-gram's hash is the rescaled difference of two prefix sums.
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum((code_points + 1) * powers[: len(code_points)], out=prefix_sums[1:])
        num_grams = len(code_points) - gram_size + 1
        hashes = mix64(
            (prefix_sums[gram_size:] - prefix_sums[:num_grams])
            * inverse_powers[:num_grams]
        )
        minima = (
            hashes >> _POSITION_BITS << _POSITION_BITS | inverted_positions[:num_grams]
        )

        current_size = 1
        window_size = min(self.window, num_grams)
        while current_size < window_size:
            step = min(current_size, window_size - current_size)
            minima = np.minimum(minima[:-step], minima[step:])
            current_size += step
        return minima[run_start_mask(minima)]


@cache
def _get_rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    powers, inverse_powers = (
        np.cumprod(np.full(_CHUNK_SIZE, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 2**64))
    )
    return powers, inverse_powers, np.arange(_CHUNK_SIZE, dtype=np.uint64)[::-1].copy()


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = array_distinct(left["hashes"])
    right_hashes = array_distinct(right["hashes"])
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(size(left_hashes) + size(right_hashes) - union_size, union_size),
        lit(1.0),
    )


def compare_texts(
    df: DataFrame,
    reference_column: str,
    other_columns: Sequence[str],
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Replace each named text column with a fingerprint summary, preserving all other columns.

    A summary contains the SHA-256 ``digest`` of the hashes and positions, the hash count
    ``n_hashes``, and ``likeness``, the Jaccard similarity to ``reference_column``. Null texts are
    treated as empty. The fingerprints are never materialised as Spark rows, so this uses much less
    memory than calling ``fingerprint`` followed by ``likeness``.
    """
    text_columns = [reference_column, *other_columns]

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            summaries = {name: [] for name in text_columns}
            for fingerprints in zip(
                *(settings.each(batch[name]) for name in text_columns)
            ):
                reference_hashes = set(fingerprints[0][0].tolist())
                for name, (hashes, positions) in zip(text_columns, fingerprints):
                    summaries[name].append(
                        _summarize_fingerprint(hashes, positions, reference_hashes)
                    )
            yield dict(zip(batch.column_names, batch.columns)) | summaries

    summary_placeholder = lit(None).cast(
        "struct<digest: string, n_hashes: int, likeness: double>"
    )
    schema = (
        df.withColumns(dict.fromkeys(text_columns, summary_placeholder))
        .schema.toNullable()
        .toDDL()
    )
    filled_df = df.withColumns({name: text_or_empty(name) for name in text_columns})
    return map_partitions(filled_df, summarize_batches, schema)


def _summarize_fingerprint(
    hashes: np.ndarray, positions: np.ndarray, reference_hashes: set[int]
) -> dict[str, object]:
    distinct_hashes = set(hashes.tolist())
    intersection_size = len(distinct_hashes & reference_hashes)
    union_size = len(distinct_hashes) + len(reference_hashes) - intersection_size
    digest = hashlib.sha256(np.append(hashes, positions).astype("<i8")).hexdigest()
    return {
        "digest": digest,
        "n_hashes": len(hashes),
        "likeness": intersection_size / union_size if union_size else 1,
    }


def fingerprint_postings(
    documents: DataFrame, settings: WinnowingSettings = WinnowingSettings()
) -> DataFrame:
    """Return one (``doc_id``, ``hash``, ``position``) row per selected hash of each document.

    Joining two sets of postings on ``hash`` locates the passages they share. Null and empty texts
    produce no rows, and duplicate input rows produce duplicate postings.
    """
    fingerprints = documents.select(
        "doc_id", settings.fingerprint("text").alias("chosen")
    )
    pairs = inline(arrays_zip("chosen.hashes", "chosen.positions"))
    return fingerprints.select("doc_id", pairs.alias("hash", "position"))
