"""Near-duplicate detection for a bounded sample of texts, including short, lightly edited ones.

Texts are compared by MinHash over word bigrams. SimHash is unsuitable here because changing one
word flips many bits of a short text's fingerprint.
"""

import numpy as np
import pyarrow.compute as pc

from cartwake.llm.batches import Tokens, hash_strings

SIGNATURE_SIZE = 64
_BAND_SIZE = 4
_MIN_SIMILARITY = 0.6

_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=SIGNATURE_SIZE, dtype=np.uint64) | 1
)


def compute_minhash_signatures(words: Tokens) -> np.ndarray:
    """Return a MinHash signature per text, or zeros if it has no words. First words hash alone."""
    hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    has_words = words.sizes() > 0
    starts = words.offsets[:-1][has_words]
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[starts] = 0
    bigram_hashes = hashes ^ (previous_hashes * _HASH_MULTIPLIERS[0])
    signatures = np.zeros((len(has_words), SIGNATURE_SIZE), np.int32)
    for column, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[has_words, column] = np.minimum.reduceat(
            bigram_hashes * multiplier, starts
        ).astype(np.int32)
    return signatures


def find_canonical_indices(signatures: np.ndarray) -> np.ndarray:
    """Return the lowest index in each signature's connected component.

    A signature is linked to the first one sharing an LSH band if they meet `_MIN_SIMILARITY`.
    """
    band_edges = []
    for band in np.hsplit(signatures, SIGNATURE_SIZE // _BAND_SIZE):
        _, first_indices, buckets = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        src = np.flatnonzero(first_indices[buckets] != np.arange(len(signatures)))
        dst = first_indices[buckets[src]]
        is_similar = (signatures[src] == signatures[dst]).mean(
            axis=1
        ) >= _MIN_SIMILARITY
        band_edges.append(np.stack([src[is_similar], dst[is_similar]]))
    edges = np.hstack(band_edges)
    components = np.arange(len(signatures))
    while (components[edges[0]] != components[edges[1]]).any():
        np.minimum.at(components, edges.ravel(), components[edges[::-1].ravel()])
        components = components[components]
    return components
