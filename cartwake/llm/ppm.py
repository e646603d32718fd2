"""Score documents with prediction by partial matching (Cleary and Witten; Howard's escape method).

Each byte is coded in the longest context in which it was observed. Each longer context adds an
escape cost, and the bytes it predicts are excluded from the shorter contexts. The trie is
pretrained on the corpus, so a byte's code length depends only on its n-gram (the byte plus its
context) and is computed once per distinct n-gram.

An n-gram is packed into an integer that encodes its trie path: the most recent context byte is the
most significant, the oldest is the second least significant, and the coded byte is the least
significant. The shared trie levels (contexts of up to two bytes) hold at most 256^3 n-grams for any
corpus and are broadcast. Deeper subtrees are partitioned by their three most recent context bytes,
which at order 5 gives each subtree the same size bound.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import (
    Tokens,
    hash_strings,
    find_sorted_indices,
    normalize_texts,
    concat_ranges,
    split_words,
    to_bytes,
)
from cartwake.llm.frequencies import count_tokens, sum_per_document
from cartwake.llm.tables import deduplicate_by_key, settle
from cartwake.session import get_shuffle_partitions

# End-of-text marker, also used to pad the context at the start of a text. Never occurs in a word.
_END_BYTE = ord("\n")
_SHARED_CONTEXT_ORDER = 2
_NGRAMS_PER_SHARD = 250_000


def score_documents(
    documents: DataFrame, held_out: Column, order: int = 5
) -> DataFrame:
    """Score every document using models trained on the rows where `held_out` is not true.

    Each text is split into words, ASCII-lowercased and terminated with an end-of-text marker.
    Returns one row per document with:

    - `score`: the log10 probability under PPM with contexts of up to `order` bytes, also expressed
      as `code_bits` and `bits_per_byte`. Words are joined with single spaces before coding.
    - `base_score`: the log10 probability under a baseline unigram model with add-one smoothing,
      along with `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training
      tokens). Words are identified by 64-bit hashes.

    A null or empty text consists of the marker alone. With no training data, each byte costs eight
    bits. Null and duplicate ids are handled by `deduplicate_by_key`; other columns are only used
    to evaluate `held_out`.
    """
    if not _SHARED_CONTEXT_ORDER < order <= 6:
        raise ValueError("the order must be from 3 to 6")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    documents = deduplicate_by_key(documents).select("doc_id", "text", is_held_out)
    tokenize = partial(_extract_ngrams, order=order)
    code_lengths = _build_code_length_table(count_tokens(documents, tokenize), order)
    ppm_scores = sum_per_document(documents, tokenize, code_lengths).select(
        "doc_id",
        (-math.log10(2) * F.col("code_bits")).alias("score"),
        "code_bits",
        (F.col("code_bits") / F.col("tokens")).alias("bits_per_byte"),
    )
    return (
        documents.drop("text")
        .join(_compute_unigram_scores(documents), "doc_id")
        .join(ppm_scores, "doc_id")
    )


def _extract_ngrams(texts: pa.Array, order: int) -> Tokens:
    """Return the n-gram for every byte of the normalized texts, including end-of-text markers."""
    data, offsets = to_bytes(normalize_texts(texts))
    text_indices = np.arange(len(offsets))
    padded = np.append(
        np.insert(data, np.repeat(offsets, order), _END_BYTE), np.zeros(8, np.uint8)
    )
    # Read eight bytes at each position, then mask all but the first `order` + 1.
    windows = np.ndarray(len(padded) - 8 - order, "<i8", padded, strides=1)
    is_valid = np.ones(len(windows), bool)
    padding_starts = offsets[1:] + order * text_indices[:-1] + 1
    is_valid[concat_ranges(padding_starts, np.full(len(texts), order - 1))] = False
    windows = windows[is_valid]
    windows &= 256 ** (order + 1) - 1
    encoded = pa.array(windows).dictionary_encode()
    symbols, contexts = np.divmod(encoded.dictionary.to_numpy(), 256**order)
    return Tokens(
        pa.array(contexts << 8 | symbols),
        encoded.indices.to_numpy(),
        offsets + text_indices,
    )


def _get_parent_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's parent in the trie by dropping its oldest context byte."""
    return ngrams >> 16 << 8 | ngrams & 0xFF


class _Level:
    """One trie level, holding n-gram counts grouped by context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.grams, inverse = np.unique(ngrams, return_inverse=True)
        self.counts = np.bincount(inverse, counts)
        self._contexts, self._nodes = np.unique(self.grams >> 8, return_inverse=True)

    def parent(self) -> "_Level":
        return _Level(_get_parent_ngrams(self.grams), self.counts)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[find_sorted_indices(self.grams, ngrams)]

    def summary(self, ngrams: np.ndarray, parent: "_Level | None") -> list[np.ndarray]:
        """Return statistics for each n-gram's context.

        These are its total count, its number of distinct bytes, and their total count in `parent`.
        """
        parent_counts = (
            parent.count(_get_parent_ngrams(self.grams)) if parent else self.counts
        )
        nodes = find_sorted_indices(self._contexts, ngrams >> 8)
        return [
            np.append(np.bincount(self._nodes, weights), 0)[nodes]
            for weights in (self.counts, None, parent_counts)
        ]


def _build_trie_levels(
    ngrams: np.ndarray, counts: np.ndarray, num_levels: int
) -> list[_Level]:
    levels = [_Level(ngrams, counts)]
    while len(levels) < num_levels:
        levels.append(levels[-1].parent())
    return levels


def _compute_code_bits(ngrams: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Compute the code length of each n-gram's byte, given `levels` ordered from deepest to root.

    Each distinct byte in a context contributes half a count to the escape symbol.
    """
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_total = excluded_bytes = np.zeros(len(ngrams))
    for level, parent in zip(levels, [*levels[1:], None]):
        total, distinct_bytes, total_in_parent = level.summary(ngrams, parent)
        count = level.count(ngrams)
        weight = np.where(count > 0, count - 0.5, (distinct_bytes - excluded_bytes) / 2)
        # Escaping costs nothing when a context has no bytes left after exclusion.
        has_cost = weight > 0
        bits[pending[has_cost]] += np.log2(
            (total - excluded_total)[has_cost] / weight[has_cost]
        )
        escaped = count == 0
        ngrams = _get_parent_ngrams(ngrams[escaped])
        pending = pending[escaped]
        excluded_total = total_in_parent[escaped]
        excluded_bytes = distinct_bytes[escaped]
    bits[pending] += np.log2(256 - excluded_bytes)
    return bits


def _build_code_length_table(counts: DataFrame, order: int) -> DataFrame:
    """Return (key, seen, code_bits) for every n-gram in `counts`."""
    spark = counts.sparkSession
    subtree_depth = order - _SHARED_CONTEXT_ORDER
    shared_context = F.shiftright("key", 8 * (subtree_depth + 1))
    shared_counts = (
        counts.filter("learned > 0")
        .groupBy(shared_context * 256 + F.col("key") % 256)
        .agg(F.sum("learned"))
    )
    broadcast_counts = spark.sparkContext.broadcast(
        [column.to_numpy() for column in shared_counts.toArrow().columns]
    )

    def compute_code_lengths(shard: pa.Table) -> pa.Table:
        ngrams = shard["key"].to_numpy()
        train_counts = shard["learned"].to_numpy()
        levels = _build_trie_levels(
            ngrams[train_counts > 0], train_counts[train_counts > 0], subtree_depth
        )
        levels += _build_trie_levels(*broadcast_counts.value, _SHARED_CONTEXT_ORDER + 1)
        return shard.select(["key", "seen"]).append_column(
            "code_bits", [_compute_code_bits(ngrams, levels)]
        )

    num_shards = max(get_shuffle_partitions(spark), counts.count() // _NGRAMS_PER_SHARD)
    subtree_key = F.shiftright("key", 8 * subtree_depth)
    by_shard = counts.withColumn(
        "shard", F.pmod(F.xxhash64(subtree_key), F.lit(num_shards))
    ).groupBy("shard")
    return settle(
        by_shard.applyInArrow(
            compute_code_lengths, "key long, seen long, code_bits double"
        )
    )


def _hash_words(texts: pa.Array) -> Tokens:
    """Tokenize texts into word hashes, appending an end-of-text token to each text."""
    words = Tokens.of(split_words(pc.ascii_lower(texts)))
    keys = hash_strings(
        pa.concat_arrays([words.distinct, pa.array([chr(_END_BYTE)])])
    ).view(np.int64)
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Tokens(pa.array(keys), codes, words.offsets + np.arange(len(words.offsets)))


def _compute_unigram_scores(documents: DataFrame) -> DataFrame:
    counts = count_tokens(documents, _hash_words)
    train_tokens, vocab_size = counts.selectExpr(
        "nvl(sum(learned), 0)", "count_if(learned > 0)"
    ).first()
    word_scores = counts.select(
        "key",
        "seen",
        (F.col("learned") > 0).cast("byte").alias("n_known"),
        F.log10((F.col("learned") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return sum_per_document(documents, _hash_words, word_scores).select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )
