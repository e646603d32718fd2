"""Pack documents into training sequences without splitting those that fit in a single sequence.

A sequence holds at most two chunks longer than a third of its capacity, so those are paired by
greedy matching. The remaining chunks are placed using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, so packing is planned from a length histogram, which has
at most `capacity` rows for any corpus. Each chunk is then assigned a slot by its rank among chunks
of the same length. This is equivalent to packing the whole corpus at once, with no wasted capacity
at shard boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched, chain, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cartwake.llm.batches import (
    split_batches,
    build_string_array,
    sizes_to_offsets,
    concat_ranges,
)
from cartwake.llm.segments import decode_segments, expand_tokens, split_segments
from cartwake.llm.tables import deduplicate_by_key, settle
from cartwake.session import get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_MAX_CACHE_BYTES = 32 * 2**20
_SEGMENTS_PER_CALL = 512


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents, append `eos_token_id` and split into chunks of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `ids` holds little-endian unsigned 32-bit
    integers. Only documents longer than `capacity` are split, with the remainder in the first chunk.

    `tokenizer_path` must point to a byte-level BPE from the `tokenizers` library. The tokenizer adds
    no special tokens. Null or empty text yields only `eos_token_id`. Null and duplicate document IDs
    are handled by `deduplicate_by_key`, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    token_bytes = _token_bytes(Tokenizer.from_str(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(Tokenizer.from_str(tokenizer_json), token_bytes)
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            yield _build_chunk_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    texts = deduplicate_by_key(documents.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and `offset`, leaving no gaps between chunks.

    Chunks are identified by `doc_id` and `piece`, which also break ties, and must have a `length`
    from 1 to `capacity`. Other columns are preserved, except that existing `sequence_id` and
    `offset` columns are replaced.
    """
    spark = chunks.sparkSession
    num_salts = get_shuffle_partitions(spark)
    # Half of all chunks may be full length, so salt the ranking window to avoid skew.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts)).alias("lane")
    rows = chunks.drop("sequence_id", "offset")
    rows = settle(rows.select("length", salt, F.struct("*").alias("row")))
    bucket_counts = settle(rows.groupBy("length", "lane").count())
    if not bucket_counts.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    layouts = plan_layouts(
        dict(bucket_counts.groupBy("length").sum("count").collect()), capacity
    )
    slot_columns = (
        np.array(list(_generate_slots(layouts)), np.int64)
        .reshape(-1, len(_SLOT_FIELDS))
        .T
    )
    slots = spark.createDataFrame(pa.table(list(slot_columns), list(_SLOT_FIELDS)))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = rows.join(
        bucket_counts.select("length", "lane", rank_offset.alias("before")),
        ["length", "lane"],
    )
    ranked = ranked.withColumn(
        "rank", F.col("before") + F.row_number().over(bucket_window) - 1
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, ids, doc_ids, offsets) rows.

    `offsets` holds the start position of each chunk within its sequence.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    grouped_chunks = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts")
    )
    return grouped_chunks.select(
        "sequence_id", ids, "parts.doc_id", "parts.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


class SequenceLayout(NamedTuple):
    """A combination of chunk lengths and the number of sequences that use it."""

    sequences: int
    lengths: tuple[int, ...]


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Compute sequence layouts that hold `counts[length]` chunks of each length."""
    layouts_by_gap: dict[int, list[SequenceLayout]] = defaultdict(list)

    def add_layout(num_sequences: int, lengths: tuple[int, ...]) -> None:
        if num_sequences:
            layouts_by_gap[capacity - sum(lengths)].append(
                SequenceLayout(num_sequences, lengths)
            )

    large_counts = Counter(
        {length: count for length, count in counts.items() if 3 * length > capacity}
    )
    for layout in _pair_large_chunks(large_counts, capacity):
        add_layout(*layout)

    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if layouts_by_gap[gap]),
                capacity,
            )
            best_fit = (
                layouts_by_gap[gap].pop()
                if gap < capacity
                else SequenceLayout(remaining, ())
            )
            # A sequence remains the best fit until it has no room for another chunk of this length.
            per_sequence = min(gap // length, remaining)
            num_filled = min(best_fit.sequences, remaining // per_sequence)
            add_layout(num_filled, best_fit.lengths + (length,) * per_sequence)
            if best_fit.lengths:
                add_layout(best_fit.sequences - num_filled, best_fit.lengths)
            remaining -= num_filled * per_sequence
    return sorted(
        chain.from_iterable(layouts_by_gap.values()), key=lambda layout: layout.lengths
    )


def _pair_large_chunks(counts: Counter, capacity: int) -> Iterator[SequenceLayout]:
    """Pair each large chunk, longest first, with the longest unpaired chunk that fits."""
    unpaired = counts.copy()
    lengths = sorted(unpaired, reverse=True)
    for length in lengths:
        for other_length in (
            other for other in lengths if other <= min(length, capacity - length)
        ):
            num_pairs = (
                unpaired[length] // 2
                if other_length == length
                else min(unpaired[length], unpaired[other_length])
            )
            unpaired[length] -= num_pairs
            unpaired[other_length] -= num_pairs
            yield SequenceLayout(num_pairs, (length, other_length))
            if not unpaired[length]:
                break
        yield SequenceLayout(unpaired.pop(length), (length,))


def _generate_slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and start position for each run of equal-length chunks in a layout."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, run in groupby(layout.lengths):
            per_sequence = len(list(run))
            yield length, next_rank[
                length
            ], per_sequence * layout.sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * layout.sequences
            offset += per_sequence * length
        first_sequence += layout.sequences


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token ID."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    transforms = tokenizer.normalizer, tokenizer.truncation, tokenizer.padding
    if not (is_plain_byte_level and pre_tokenizer.use_regex) or any(
        step is not None for step in transforms
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its text as it is"
        )
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


class _CachingEncoder:
    """Per-task encoder that caches token IDs by segment and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        while self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent segments tend to appear early, so evict the newer half of the cache.
            older_half = slice(len(self._known) // 2)
            self._known, self._ids = self._known[older_half], self._ids[older_half]
        segments = split_segments(texts)
        cache_indices = (
            pc.index_in(segments.distinct, value_set=self._known)
            .fill_null(-1)
            .to_numpy()
        )
        is_miss = cache_indices < 0
        cache_indices = np.where(
            is_miss, len(self._known) + np.cumsum(is_miss) - 1, cache_indices
        )
        new_segments = segments.distinct.filter(is_miss)
        self._known = pa.concat_arrays([self._known, new_segments])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenized(decode_segments(new_segments))]
        )
        return expand_tokens(segments, self._ids.take(cache_indices))

    def _tokenized(self, segments: list[str]) -> pa.ListArray:
        """Tokenize segments in batches, then recover segment boundaries from their byte lengths."""
        encode_batch = partial(self._tokenizer.encode_batch_fast, is_pretokenized=True)
        batches = map(list, batched(segments, _SEGMENTS_PER_CALL))
        encoded = (
            encode_batch([batch], add_special_tokens=False)[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        sizes = np.fromiter(
            map(len, map(str.encode, segments)), np.int64, len(segments)
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    binary_ids = build_string_array(
        token_ids.view(np.uint8), 4 * sizes_to_offsets(ends - starts)
    ).view(pa.binary())
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            chunk_indices.astype(np.int32),
            starts,
            ends - starts,
            binary_ids,
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )
