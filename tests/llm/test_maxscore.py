"""Tests comparing MaxScore top-k search with brute-force scoring."""

import math
import random

import numpy as np
import pytest

from cartwake.llm.maxscore import ShardIndex, quantize, find_top_matches
from tests.llm.corpus import add_conflicting_columns
from tests.rows import to_multiset

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        dot_products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        clamped = {
            key: min(max(score, -(2**63)), 2**63 - 1)
            for key, score in dot_products.items()
        }
        top_ids = sorted(clamped, key=lambda vec_id: (-clamped[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, clamped[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


@pytest.mark.parametrize(
    "components",
    [range(-500, 500), [0] * 12 + [1, 2, 90], [-1, 0, 1], [-(2**40), -3, 5, 2**40]],
    ids=["dense", "sparse", "ties", "overflowing"],
)
def test_top_k_is_exact_across_shards_and_blocks(spark, components):
    rng = random.Random(1)
    vectors = {
        i: rng.choices(components, k=rng.choice([16, 16, 9])) for i in range(-5, 400)
    }
    vectors |= {0: [0] * 16, 20: [], 41: vectors[40], 42: vectors[40]}
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    matches_df = find_top_matches(
        df.filter("vec_id % 20 = 0"), df, k=7, shard_rows=150, block_rows=8
    )
    assert to_multiset(matches_df) == to_multiset(
        brute_force_top_k(vectors, range(0, 400, 20), 7)
    )


@pytest.mark.parametrize("k", [1, 5, 300, 301])
def test_shard_search_is_exact_with_rare_and_common_terms(k):
    rng = np.random.default_rng(2)
    term_mask = rng.random((300, 24)) < np.linspace(0, 1, 24)
    vectors = rng.integers(-3, 4, term_mask.shape) * term_mask
    index = ShardIndex(vectors)
    for query in vectors:
        dot_products = vectors @ query
        row_indices, scores = index.search(query, k)
        assert (
            row_indices.tolist()
            == np.argsort(-dot_products, kind="stable")[:k].tolist()
        )
        assert scores.tolist() == dot_products[row_indices].tolist()


def test_score_bounds_prune_most_candidates():
    vectors = np.random.default_rng(1).zipf(2.0, (5000, 32)) - 1
    candidates, _ = ShardIndex(vectors).competitive(vectors[0], 10)
    assert 10 <= len(candidates) < 100


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    embeddings = [
        (1, [0.5, -0.0001]),
        (1, [0.5, -0.0001]),
        (2, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings += [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [1.0, -math.inf]),
    ]
    df = spark.createDataFrame(embeddings, "vec_id long, embedding array<float>")
    df = add_conflicting_columns(df).withColumn("vector", quantize("embedding"))
    score = 512 * -1024 + -1 * 1024
    assert to_multiset(find_top_matches(df, df)) == to_multiset(
        [(1, 1, 2, score), (2, 1, 1, score)]
    )


def test_empty_queries_or_candidates_return_no_matches(spark):
    df = spark.createDataFrame([(1, [1]), (2, [2])], SCHEMA)
    assert (
        find_top_matches(df.limit(0), df).count()
        == find_top_matches(df, df.limit(0)).count()
        == 0
    )
