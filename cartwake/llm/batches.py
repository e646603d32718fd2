"""Executor-side helpers for processing Arrow text batches as bytes, words and other tokens.

Null texts are treated as empty throughout.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time, to bound array sizes. Individual texts are never split.
BLOCK_BYTES = 4 * 2**20

_MAX_PENDING_ROWS = 1_000_000


class Tokens(NamedTuple):
    """Dictionary-encoded token sequences: text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.Array) -> "Tokens":
        encoded = token_lists.flatten().dictionary_encode()
        sizes = token_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return offsets_to_parent_indices(self.offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return one or more row slices, each covering about `block_bytes` bytes of text."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // block_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]
        # Otherwise Arrow's memory pool retains its peak allocation, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and join each text's words with single spaces."""
    return pc.binary_join(split_words(pc.ascii_lower(texts)), " ").fill_null("")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = (
        strings.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def preaggregate_counts(count_tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Compute partial sums by key (the first column), flushing periodically to bound task memory."""

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        key_col, *count_cols = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(key_col, use_threads=False)
        sums = groups.aggregate([(count_col, "sum") for count_col in count_cols])
        return sums.rename_columns([key_col, *count_cols]).to_batches(2**16)

    pending = []
    for table in count_tables:
        pending.append(table)
        if sum(map(len, pending)) >= _MAX_PENDING_ROWS:
            yield from sum_by_key(pending)
            pending = []
    if pending:
        yield from sum_by_key(pending)
