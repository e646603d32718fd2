"""Split texts at boundaries where byte-level BPE pre-tokenization is guaranteed to split too.

The resulting segments, usually a space followed by a word, repeat so often that tokenizing each
distinct segment only once saves most of the work.
"""

import numpy as np
import pyarrow as pa

from cartwake.llm.batches import Tokens, build_string_array, is_space, to_bytes

# GPT-2 style pre-tokenization pattern. BPE merges only apply within a single match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_segments(texts: pa.Array) -> Tokens:
    """Split texts before whitespace that follows a word, and before a period or comma after a-z.

    No match of `SPLIT_PATTERN` spans these boundaries or looks ahead across them.
    """
    data, offsets = to_bytes(texts)
    space_positions = np.flatnonzero(is_space(data[1:])) + 1
    prev_byte = data[space_positions - 1]
    second_prev_byte = data[space_positions - 2]
    after_word = np.where(
        prev_byte < 0x80,
        prev_byte > 0x20,
        ~np.isin(second_prev_byte, _UNICODE_SPACE_BYTES),
    )
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    after_letter = (data[punct_positions - 1] >= ord("a")) & (
        data[punct_positions - 1] <= ord("z")
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    for positions in (
        offsets,
        space_positions[after_word],
        punct_positions[after_letter],
    ):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_string_array(data, boundaries).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def decode_segments(segments: pa.Array) -> list[str]:
    """Decode segments to strings for a tokenizer, replacing invalid UTF-8 with U+FFFD."""
    raw_segments = segments.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [segment.decode(errors="replace") for segment in raw_segments]


def expand_tokens(
    tokens: Tokens, expansions: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each token with the list that `expansions` holds for its distinct value.

    Returns the flattened values and the new per-text offsets.
    """
    expanded = expansions.take(tokens.codes)
    return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[
        tokens.offsets
    ].astype(np.int64)
