"""Byte-level BPE with merging and decoding implemented as Spark expressions.

A word is an array of hex-encoded byte strings. A fold repeatedly merges its lowest-ranked pair,
looking up ranks in a literal map. Frequent words are encoded once for the whole corpus and
broadcast, up to `spark.cartwake.broadcastRows`; rare words are encoded inline. Only word counts
are shuffled, never texts or ids. Python only pre-tokenizes texts and copies precomputed ids.
"""

import base64
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.columns import bind_once
from cartwake.llm.batches import (
    Tokens,
    split_batches,
    preaggregate_counts,
    build_string_array,
    build_list_array,
    to_bytes,
)
from cartwake.llm.segments import (
    SPLIT_PATTERN,
    decode_segments,
    expand_tokens,
    split_segments,
)
from cartwake.llm.tables import broadcast_frequency_filter, settle

# Map lookups in Spark are linear scans, so the rank map is hash-partitioned into many small maps.
_BUCKETS = 2**14
_SPARK_HASH_SEED = 42

# Exceeds the number of parts in any word, so a rank and a position can be packed into one integer.
_POSITION_RANGE = 2**32

# Together with the row limit, this bounds the size of the broadcast.
_MAX_BROADCAST_WORD_LENGTH = 32
_BLOCK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Maps byte strings to ranks, which are also their token ids. Must cover all 256 bytes."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary ranks each of the 256 bytes")

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a tiktoken file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def bridges(self) -> np.ndarray:
        """Return a mask of the byte pairs (i, j) found in any token. Other pairs never merge."""
        mergeable_pairs = np.zeros((256, 256), bool)
        for pair in {pair for token in self.ranks for pair in pairwise(token)}:
            mergeable_pairs[pair] = True
        return mergeable_pairs

    def encode_words(self, words: Column) -> Column:
        """Encode an array of binary words into one array of token ids per word."""
        buckets = [{} for _ in range(_BUCKETS)]
        for token, rank in self.ranks.items():
            hex_token = token.hex().upper()
            token_hash = xxhash.xxh64_intdigest(hex_token.encode(), _SPARK_HASH_SEED)
            buckets[token_hash % _BUCKETS][hex_token] = rank
        return bind_once(
            _large_literal(buckets, "array<map<string, int>>"),
            lambda ranks: F.transform(
                words, lambda word: _encode_word(ranks, F.hex(word))
            ),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, skipping null and unknown ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return _concat_pieces(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], ids
        )

    def serialize(self, ids: Column | str) -> Column:
        """Serialize an array of token ids as little-endian uint32, the format trainers read."""
        vocab_size = max(self.ranks.values()) + 1
        return _concat_pieces(
            [rank.to_bytes(4, "little") for rank in range(vocab_size)], ids
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, ids), encoding each text as tiktoken would without special tokens.

    Rows are encoded independently, even if `doc_id` is null or duplicated. A null or empty text
    yields no token ids. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    mergeable_pairs = vocabulary.bridges()
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        _get_frequent_words(texts, vocabulary)
    )

    def encode_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _BLOCK_BYTES):
            columns = _split_at_rare_words(
                _pretokenize(block["text"], mergeable_pairs), *frequent_bc.value
            )
            yield pa.record_batch(
                [block["doc_id"], *columns], ["doc_id", "runs", "rare"]
            )

    def interleave(run: Column, rare_ids: Column) -> Column:
        return F.array(run, F.coalesce(rare_ids, F.array()))

    partially_encoded = texts.mapInArrow(
        encode_frequent_words, "doc_id long, runs array<array<int>>, rare array<binary>"
    )
    pairs = F.zip_with("runs", vocabulary.encode_words(F.col("rare")), interleave)
    return partially_encoded.select("doc_id", F.flatten(F.flatten(pairs)).alias("ids"))


def _encode_word(ranks: Column, hex_word: Column) -> Column:
    def get_rank(part: Column) -> Column:
        return F.get(ranks, F.xxhash64(part).bitwiseAND(_BUCKETS - 1))[part]

    def merge_best_pair(parts: Column) -> Column:
        """Merge the lowest-ranked pair, or return null if no pair is in the vocabulary."""
        pairs = F.transform(parts, lambda part, i: F.concat(part, F.get(parts, i + 1)))
        sort_keys = F.transform(
            pairs, lambda pair, i: get_rank(pair) * _POSITION_RANGE + i
        )
        best_index = (F.array_min(sort_keys) % _POSITION_RANGE).cast("int")
        return F.split(
            bind_once(best_index, lambda i: _merge_pair(parts, parts[i], parts[i + 1])),
            " ",
        )

    def merge_step(state: Column, _: Column) -> Column:
        next_state = F.struct(
            merge_best_pair(state.parts).alias("parts"), state.parts.alias("before")
        )
        return F.when(state.parts.isNull(), state).otherwise(next_state)

    def apply_merges(single_bytes: Column) -> Column:
        initial_state = F.struct(
            single_bytes.alias("parts"), single_bytes.alias("before")
        )
        return F.transform(
            F.aggregate(single_bytes, initial_state, merge_step).before, get_rank
        )

    return bind_once(
        hex_word,
        lambda word: F.when(
            get_rank(word).isNotNull(), F.array(get_rank(word))
        ).otherwise(
            bind_once(F.regexp_extract_all(word, F.lit(".."), 0), apply_merges)
        ),
    )


def _merge_pair(parts: Column, left: Column, right: Column) -> Column:
    """Merge every occurrence of a pair, left to right, and return the space-separated parts.

    Merging all at once handles a long run of one character in O(log n) steps. Each part is padded
    with its own space on both sides so that adjacent matches do not overlap.
    """
    space, separator = F.lit(" "), F.lit("  ")
    padded = F.concat(space, F.array_join(parts, "  "), space)
    pair = F.concat(space, left, separator, right, space)
    merged = F.concat(space, left, right, space)
    return F.trim(F.replace(F.replace(padded, pair, merged), separator, space))


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal that is sent to the JVM in one call and then constant-folded."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _concat_pieces(pieces: list[bytes], ids: Column | str) -> Column:
    """Concatenate the pieces indexed by `ids`. Doing so as strings is lossless and linear-time."""
    lookup_table = _large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    selected = bind_once(
        lookup_table,
        lambda table: F.transform(ids, lambda token_id: F.get(table, token_id)),
    )
    return F.concat_ws("", selected.cast("array<string>")).cast("binary")


def _pretokenize(texts: pa.Array, mergeable_pairs: np.ndarray) -> Tokens:
    """Split texts with the split pattern, then again between bytes that can never merge.

    The extra split changes no ids, but yields shorter and fewer distinct words in unseen languages.
    """
    segments = split_segments(texts)
    matches = _find_pattern_matches(segments.distinct)
    data, offsets = to_bytes(matches.flatten())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~mergeable_pairs[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = build_string_array(data, boundaries).view(pa.binary()).dictionary_encode()
    segment_offsets = np.searchsorted(boundaries, offsets[matches.offsets.to_numpy()])
    return Tokens(
        words.dictionary,
        *expand_tokens(
            segments, pa.ListArray.from_arrays(segment_offsets, words.indices)
        )
    )


def _find_pattern_matches(segments: pa.Array) -> pa.ListArray:
    """Find split pattern matches per segment. An optional space plus letters is a single match."""
    trimmed = pc.ascii_ltrim(segments, " ")
    is_word = pc.and_not(pc.utf8_is_alpha(trimmed), pc.starts_with(segments, "  "))
    word_mask = is_word.to_numpy(zero_copy_only=False)
    other_segments = decode_segments(segments.filter(~word_mask))
    regex_matches = list(map(regex.compile(SPLIT_PATTERN).findall, other_segments))
    word_matches = build_list_array(
        segments.filter(word_mask).cast(pa.binary()), np.ones(word_mask.sum(), int)
    )
    all_matches = pa.concat_arrays(
        [word_matches, pa.array(regex_matches, word_matches.type)]
    )
    return all_matches.take(
        np.where(
            word_mask, np.cumsum(word_mask), len(word_matches) + np.cumsum(~word_mask)
        )
        - 1
    )


def _get_frequent_words(texts: DataFrame, vocabulary: Vocabulary) -> list[pa.Array]:
    """Return the words that are frequent enough to broadcast, and their token ids."""
    mergeable_pairs = vocabulary.bridges()

    def count_words(block: pa.RecordBatch) -> pa.Table:
        words = _pretokenize(block["text"], mergeable_pairs)
        return pa.table({"word": words.distinct, "seen": np.bincount(words.codes)})

    partial_counts = texts.select("text").mapInArrow(
        lambda batches: preaggregate_counts(
            map(count_words, split_batches(batches, _BLOCK_BYTES))
        ),
        "word binary, seen long",
    )
    counts = settle(
        partial_counts.filter(F.length("word") <= _MAX_BROADCAST_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"))
        .filter("seen > 1")
    )
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    frequent_words = (
        counts.filter(broadcast_frequency_filter(counts))
        .select("word")
        .repartition(num_partitions)
    )
    encoded = frequent_words.withColumn(
        "ids", vocabulary.encode_words(F.array("word"))[0]
    )
    return [column.combine_chunks() for column in encoded.toArrow().columns]


def _split_at_rare_words(
    words: Tokens, frequent_words: pa.Array, frequent_ids: pa.Array
) -> list[pa.Array]:
    """Split each text at its rare words, returning the runs of known ids and the rare words."""
    # Build the hash table from the block, which has far fewer words than the broadcast.
    block_indices = pc.index_in(frequent_words, value_set=words.distinct)
    frequent_indices = pc.inverse_permutation(
        block_indices, max_index=len(words.distinct)
    )[:-1]
    rare_positions = np.flatnonzero(
        frequent_indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
    )
    rare_offsets = np.searchsorted(rare_positions, words.offsets)
    runs = words._replace(
        offsets=np.sort(np.concatenate([words.offsets, rare_positions]))
    )
    ids, run_offsets = expand_tokens(runs, frequent_ids.take(frequent_indices))
    return [
        pa.ListArray.from_arrays(
            rare_offsets + np.arange(len(rare_offsets)),
            pa.ListArray.from_arrays(run_offsets, ids),
        ),
        pa.ListArray.from_arrays(
            rare_offsets, words.distinct.take(words.codes[rare_positions])
        ),
    ]
