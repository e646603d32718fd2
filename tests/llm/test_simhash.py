"""Tests comparing SimHash fingerprints and near-duplicate clusters with brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cartwake.llm.simhash import (
    build_similarity_edges,
    find_near_duplicates,
    without_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    prose,
    create_dirty_documents,
)


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def brute_force_close_pairs(fingerprints: np.ndarray, max_distance: int):
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance)
    ).tolist()


def test_fingerprints_and_components_match_reference(spark):
    rng = random.Random(1)
    originals = [prose(rng, 400) for _ in range(12)]
    edited = [f"{text} {prose(rng, rng.randint(1, 9))}" for text in originals * 8]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *edited,
        originals[0].upper(),
        prose(rng, 300_000),
    ]
    expected = np.array([reference_simhash(text) for text in texts], np.uint64)
    components = reference_connected_components(
        len(texts), brute_force_close_pairs(expected, 3)
    )
    assert len(set(components)) < len(set(expected))

    results = collect_by_id(find_near_duplicates(documents(spark, texts)))
    assert [
        results[i]["fingerprint"] % 2**64 for i in range(len(texts))
    ] == expected.tolist()
    assert [results[i]["component_id"] for i in range(len(texts))] == components


@pytest.mark.parametrize(("trees", "max_distance"), [(1, 3), (2, 3), (2, 6)])
def test_preserves_connectivity_across_shard_boundaries(spark, trees, max_distance):
    rng = random.Random(2)

    def flip_bits(fingerprint, n_bits, bit_width=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), n_bits)
        )

    samples = [rng.getrandbits(64) for _ in range(2000)]
    for _ in range(2500):
        samples.append(
            flip_bits(rng.choice(samples), rng.choice([max_distance, max_distance + 1]))
        )
    samples += [
        flip_bits(samples[0], rng.randint(1, 5), bit_width=10) for _ in range(800)
    ]
    fingerprints = np.unique(np.array(samples, np.uint64))
    node_ids = {
        fingerprint: i
        for i, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    }

    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))
    edges = build_similarity_edges(df, max_distance, trees).collect()
    components = reference_connected_components(
        len(fingerprints), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert components == reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, max_distance)
    )


def test_keeps_one_document_from_large_duplicate_cluster(spark, at_scale):
    rng = random.Random(3)
    texts = [prose(rng, 50), *[prose(rng, 50)] * 5000, prose(rng, 50)]
    assert sorted(collect_by_id(without_near_duplicates(documents(spark, texts)))) == [
        0,
        1,
        5001,
    ]


def test_preserves_columns_of_dirty_input(spark):
    df = create_dirty_documents(spark, "the very same words", "The VERY\nsame words")
    deduplicated_df = without_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [
        (doc_id, row["fingerprint"])
        for doc_id, row in collect_by_id(deduplicated_df).items()
    ] == [(1, "extra")]


def test_empty_input_returns_no_components(spark):
    assert collect_by_id(find_near_duplicates(documents(spark, []))) == {}
