"""Feature extraction for the two views used by the quality classifiers: content and page metadata.

Every feature is in [0, 1] and is quantized to one byte, so the feature table for a whole corpus is
small enough to scan in every training round.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.batches import (
    Tokens,
    block_slices,
    hash_strings,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_words,
    to_bytes,
)

_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 64
_LANGUAGE_BUCKETS = 16
_WORD_LENGTHS = 16
_MAX_NGRAM_SIZE = 3

# Hashed word features are numerous and noisy. Scale them down so that it takes more labels for
# them to influence a prediction.
_WORD_FEATURE_SCALE = 0.25

# Bin edges on a log2 scale. A size is encoded as its fractional progress through each bin.
_SIZE_STEPS = np.arange(0, 18, 2)

# Each punctuation mark has its own class. Class 0 covers non-ASCII bytes and control characters.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_BYTE_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate([*_CHARACTER_CLASSES, *string.punctuation], 1):
    _BYTE_CLASS[list(_members.encode())] = _number


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return character, word length and word distributions plus repetition ratios for each text."""
    return np.vstack(
        [
            _quantize_to_uint8(_compute_content_features(texts[block]))
            for block in block_slices(texts)
        ]
    )


def extract_metadata_features(
    texts: pa.Array, languages: pa.Array, sources: pa.Array, n_chars: pa.Array
) -> np.ndarray:
    """Encode each page's language, source, reported size and line layout, ignoring its wording."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_lengths = pc.binary_length(lines.flatten()).to_numpy()
    line_offsets = sizes_to_offsets(line_counts)[:-1]
    size_metrics = [
        np.maximum(n_chars.fill_null(0).to_numpy(), 0),
        line_counts,
        np.add.reduceat(line_lengths, line_offsets) / line_counts,
        np.maximum.reduceat(line_lengths, line_offsets),
    ]
    size_features = [
        (np.log2(metric + 1.0)[:, None] - _SIZE_STEPS) / 2 for metric in size_metrics
    ]
    categorical_features = [
        _one_hot(languages, _LANGUAGE_BUCKETS),
        _one_hot(sources, _SOURCE_BUCKETS),
    ]
    return _quantize_to_uint8(np.hstack([*categorical_features, *size_features]))


def _compute_content_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(texts)
    char_fractions = _compute_class_fractions(
        offsets, _BYTE_CLASS[data], int(_BYTE_CLASS.max()) + 1
    )
    punctuation_fraction = char_fractions[:, len(_CHARACTER_CLASSES) + 1 :].sum(axis=1)

    words = Tokens.of(split_words(texts))
    word_lengths = np.minimum(
        pc.utf8_length(words.distinct).to_numpy(), _WORD_LENGTHS - 1
    )
    hashes = hash_strings(words.distinct)[words.codes]
    buckets = (hashes % np.uint64(_WORD_BUCKETS)).astype(np.uint8)
    fractions = (
        char_fractions,
        punctuation_fraction,
        _compute_class_fractions(
            words.offsets, word_lengths[words.codes], _WORD_LENGTHS
        ),
    )
    word_features = _WORD_FEATURE_SCALE * np.sqrt(
        _compute_class_fractions(words.offsets, buckets, _WORD_BUCKETS)
    )
    log_word_count = np.log2(words.sizes() + 1) / 16
    return np.column_stack(
        [
            *map(np.sqrt, fractions),
            word_features,
            *_compute_repetition_ratios(words, hashes),
            log_word_count,
        ]
    )


def _compute_repetition_ratios(words: Tokens, hashes: np.ndarray) -> list[np.ndarray]:
    """Return each text's ratios of consecutive duplicate words and of repeated n-grams."""
    text_indices = words.owners()
    num_texts = len(words.offsets) - 1
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    counts = [np.bincount(text_indices[1:][repeats_previous], minlength=num_texts)]
    ngram_hashes = hashes
    for ngram_size in range(1, _MAX_NGRAM_SIZE + 1):
        start_text_indices = text_indices[: len(ngram_hashes)]
        within_text = start_text_indices == text_indices[ngram_size - 1 :]
        keys = np.sort(
            (
                start_text_indices << 36
                | (ngram_hashes >> np.uint64(28)).astype(np.int64)
            )[within_text]
        )
        counts.append(
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 36, minlength=num_texts)
        )
        ngram_hashes = ngram_hashes[:-1] * np.uint64(1_000_003) + hashes[ngram_size:]
    return [count / np.maximum(words.sizes(), 1) for count in counts]


def _compute_class_fractions(
    offsets: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the fraction of each text's items that fall in each class."""
    sizes = np.diff(offsets)
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * num_classes + classes,
        minlength=len(sizes) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(sizes, 1)[:, None]


def _one_hot(values: pa.Array, num_buckets: int) -> np.ndarray:
    return np.eye(num_buckets)[hash_strings(values) % np.uint64(num_buckets)]


def _quantize_to_uint8(features: np.ndarray) -> np.ndarray:
    return np.rint(255 * np.clip(features, 0, 1)).astype(np.uint8)


_EMPTY_TEXT = pa.array([""])
FEATURE_DIMS = {
    "content": extract_content_features(_EMPTY_TEXT).shape[1],
    "metadata": extract_metadata_features(
        _EMPTY_TEXT, _EMPTY_TEXT, _EMPTY_TEXT, pa.array([0])
    ).shape[1],
}
