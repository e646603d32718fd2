"""Find repeated word windows in a corpus by prefix doubling (Karp, Miller and Rosenberg).

A window can repeat only if both of its halves do, so only the shortest windows are read from the
texts. At each level, candidates are grouped by `name`, a hash of their words, and only duplicates
survive. These are then grouped by document, where two neighbours form a candidate twice as long.

Windows are shuffled in compressed chunks, at about ten bytes per window. A task sends only its
first window with a given hash to that hash's bucket; the rest are known duplicates and are
partitioned by document. This avoids skew even if one passage makes up a third of the corpus.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import (
    Tokens,
    split_batches,
    hash_strings,
    find_sorted_indices,
    concat_ranges,
    split_words,
)
from cartwake.llm.tables import settle
from cartwake.session import get_shuffle_partitions

# Window states: no duplicate found yet, first of several occurrences, or a later occurrence.
ALONE, FIRST, LATER = 0, 1, 2

# `half` is the hash of a candidate's first half. Together with `name` it determines both halves, so
# a hash collision causes a false match only if the adjacent words match as well.
_WINDOW_DTYPE = np.dtype(
    [("name", "u8"), ("half", "u8"), ("doc_id", "i8"), ("start", "i4"), ("state", "u1")]
)
_PACKED_WINDOWS_SCHEMA = "bucket long, windows long, data binary"
_TEXT_BYTES_PER_BUCKET = 8 * 2**20

MOST_PARCELS_PER_BUCKET = 8192

WindowTransform = Callable[[np.ndarray], np.ndarray]


def find_repeated_windows(
    documents: DataFrame, lengths: Iterable[int]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (length, repeated windows) for each length, stopping early if no window repeats.

    Each length must be at most twice the previous one. Windows come as chunks for `unpack_windows`,
    with each document in a single `bucket`. Each level is materialized to shared storage, so losing
    an executor only recomputes part of one level. `documents` needs `text` and a unique `doc_id`.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffler = _Post.among(
        max(
            get_shuffle_partitions(texts.sparkSession),
            total_bytes / _TEXT_BYTES_PER_BUCKET,
        )
    )
    survivors, previous_length = None, 0
    for length in lengths:
        if survivors is None:
            chunks = texts.mapInArrow(
                partial(_seeds, length, shuffler), _PACKED_WINDOWS_SCHEMA
            )
        else:
            chunks = shuffler.after(
                partial(_extend_windows, length - previous_length),
                survivors,
                _hash_partition_key,
            )
        chunks = shuffler.after(
            _filter_repeated_windows,
            shuffler.delivered(chunks, _hash_partition_key),
            _document_partition_key,
        )
        survivors = settle(shuffler.delivered(chunks, _document_partition_key))
        previous_length = length
        if survivors.isEmpty():
            return
        yield length, survivors


def unpack_windows(chunks: pa.Table) -> np.ndarray:
    """Decompress chunks into window records with `doc_id`, `start` and `state`."""
    sizes = chunks["windows"].to_pylist()
    windows = np.empty(sum(sizes), _WINDOW_DTYPE)
    for chunk, data in zip(np.split(windows, np.cumsum(sizes)), chunks["data"]):
        byte_planes = np.frombuffer(
            pa.decompress(data.as_buffer(), chunk.nbytes, "zstd"), np.uint8
        )
        _as_bytes(chunk)[:] = byte_planes.reshape(_WINDOW_DTYPE.itemsize, -1).T
        for field in ("doc_id", "start"):
            chunk[field] = np.bitwise_xor.accumulate(chunk[field])
    return windows


def sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by (doc_id, start) and also return global positions, with gaps between documents."""
    positions = (
        np.unique(windows["doc_id"], return_inverse=True)[1] << 32 | windows["start"]
    )
    order = np.argsort(positions)
    return windows.take(order), positions[order]


class _Post(NamedTuple):
    """Multi-hop shuffle of windows across `fan_out` ** `hops` buckets.

    With an all-to-all shuffle, the chunks of a large corpus would shrink to single windows. Each
    hop therefore resolves only one digit of the target bucket id; 100 TB of text needs two hops.
    """

    fan_out: int
    hops: int

    @classmethod
    def among(cls, num_buckets: float) -> "_Post":
        hops = max(1, math.ceil(math.log(num_buckets, MOST_PARCELS_PER_BUCKET)))
        return cls(math.ceil(num_buckets ** (1 / hops)), hops)

    def after(
        self,
        transform: WindowTransform,
        chunks: DataFrame,
        key_func: WindowTransform,
        hop: int = 0,
    ) -> DataFrame:
        """Apply `transform` to the windows in each bucket and partition the result for one hop."""

        def process_bucket(group: pa.Table) -> pa.Table:
            return self.packed(
                transform(unpack_windows(group)),
                key_func,
                group["bucket"][0].as_py(),
                hop,
            )

        return chunks.groupBy("bucket").applyInArrow(
            process_bucket, _PACKED_WINDOWS_SCHEMA
        )

    def delivered(self, chunks: DataFrame, key_func: WindowTransform) -> DataFrame:
        """Run the remaining hops on chunks that are already partitioned for the first hop."""
        for hop in range(1, self.hops):
            chunks = self.after(lambda windows: windows, chunks, key_func, hop)
        return chunks

    def packed(
        self,
        windows: np.ndarray,
        key_func: WindowTransform,
        source_bucket: int,
        hop: int = 0,
    ) -> pa.Table:
        """Compress one chunk per target bucket, using XOR-delta positions and byte shuffling."""
        digits = _splitmix64(key_func(windows)) // self.fan_out**hop % self.fan_out
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        windows = windows.take(order)
        digits = digits[order].astype(np.int64)
        bounds = np.flatnonzero(np.diff(digits, prepend=-1, append=self.fan_out))
        data = []
        for start, stop in pairwise(bounds):
            chunk = windows[start:stop]
            for field in ("doc_id", "start"):
                chunk[field][1:] ^= chunk[field][:-1].copy()
            data.append(pa.compress(_as_bytes(chunk).T.copy(), "zstd", asbytes=True))
        buckets = (
            source_bucket * self.fan_out % self.fan_out**self.hops + digits[bounds[:-1]]
        )
        columns = [buckets, np.diff(bounds), pa.array(data, pa.binary())]
        return pa.table(columns, ["bucket", "windows", "data"])


def _document_partition_key(windows: np.ndarray) -> np.ndarray:
    return windows["doc_id"].view(np.uint64)


def _hash_partition_key(windows: np.ndarray) -> np.ndarray:
    return np.where(
        windows["state"] == LATER, _document_partition_key(windows), windows["name"]
    )


def _seeds(
    length: int, post: _Post, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all windows of the initial length as compressed chunks."""
    for block in split_batches(batches, _TEXT_BYTES_PER_BUCKET // 2):
        words = Tokens.of(split_words(block["text"]))
        word_hashes = hash_strings(words.distinct)[words.codes]
        window_hashes = word_hashes
        for shift in range(1, length):
            window_hashes = _combine_hashes(window_hashes[:-1], word_hashes[shift:])
        sizes = np.maximum(words.sizes() - length + 1, 0)
        windows = np.zeros(sizes.sum(), _WINDOW_DTYPE)
        windows["name"] = window_hashes[concat_ranges(words.offsets[:-1], sizes)]
        windows["doc_id"] = np.repeat(block["doc_id"].to_numpy(), sizes)
        windows["start"] = concat_ranges(np.zeros_like(sizes), sizes)
        source_bucket = int(
            _splitmix64(block["doc_id"].to_numpy().view(np.uint64)).sum()
        )
        yield from post.packed(
            _mark_duplicates(windows), _hash_partition_key, source_bucket
        ).to_batches()


def _extend_windows(shift: int, survivors: np.ndarray) -> np.ndarray:
    """Extend windows by `shift` words where both the prefix and suffix windows survived."""
    survivors, positions = sort_by_position(survivors)
    suffix_indices = find_sorted_indices(positions, positions + shift)
    extensible = np.flatnonzero(suffix_indices >= 0)
    windows = survivors.take(extensible)
    windows["half"] = windows["name"]
    windows["name"] = _combine_hashes(
        windows["name"], survivors["name"][suffix_indices[extensible]]
    )
    windows["state"] = ALONE
    return _mark_duplicates(windows)


def _filter_repeated_windows(windows: np.ndarray) -> np.ndarray:
    windows = windows.take(np.flatnonzero(_mark_duplicates(windows)["state"] != ALONE))
    windows["half"] = 0
    return windows


def _mark_duplicates(windows: np.ndarray) -> np.ndarray:
    """Promote the state of duplicate windows to FIRST or LATER in place, and return the array."""
    order = np.argsort(windows["name"])
    sorted_hashes = windows["name"][order]
    repeat_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1
    if not len(repeat_indices):
        return windows
    is_candidate = np.zeros(len(windows), bool)
    is_candidate[repeat_indices] = is_candidate[repeat_indices - 1] = True
    rows = order[is_candidate]
    if np.any(
        windows["half"][order[repeat_indices]]
        != windows["half"][order[repeat_indices - 1]]
    ):
        rows = rows[np.lexsort([windows["half"][rows], windows["name"][rows]])]

    window_hash, prefix_hash, doc_id, start, state = (
        windows[field][rows] for field in _WINDOW_DTYPE.names
    )
    is_group_start = np.append(
        True,
        (window_hash[1:] != window_hash[:-1]) | (prefix_hash[1:] != prefix_hash[:-1]),
    )
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    start = np.where(
        doc_id == np.minimum.reduceat(doc_id, group_starts)[group_ids], start, 2**31 - 1
    )
    is_later = start > np.minimum.reduceat(start, group_starts)[group_ids]
    new_state = np.select(
        [is_later, np.bincount(group_ids)[group_ids] > 1], [LATER, FIRST], ALONE
    )
    windows["state"][rows] = np.maximum(state, new_state)
    return windows


def _as_bytes(windows: np.ndarray) -> np.ndarray:
    return windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _splitmix64(left) + right


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
