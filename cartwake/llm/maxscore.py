"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood).

Each dimension is a term whose posting list holds the vectors that are nonzero in that dimension.
Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and the top hits are merged across shards. Pruning is most
effective on sparse or heavy-tailed vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import concat_ranges
from cartwake.llm.tables import deduplicate_by_key
from cartwake.operators.ranking import get_top_n_per_group

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)

# Number of terms whose top postings are fully scored to set the initial threshold.
_SEED_TERMS = 8

# Use a full scan when postings cover at least this fraction of a shard, as it is faster than
# random access.
_FULL_SCAN_FRACTION = 0.25


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x), or null if it is null, non-finite or overflows."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top `k` candidates for each query as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties are
    broken by ascending ID. A query never matches the candidate with the same ID, and returns all
    other candidates if there are fewer than `k`. Vectors that are null or contain nulls are
    dropped, shorter vectors are zero-padded, and scores are clamped to the int64 range. Null and
    duplicate IDs are handled by `deduplicate_by_key`.
    """
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(
        math.ceil(parallelism / num_blocks), math.ceil(candidates.count() / shard_rows)
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(bucket_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets)))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        num_partitions = min(num_blocks * num_shards, 64 * parallelism)
        return df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    query_groups = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    candidate_groups = partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        partial(_search_shard, k), _HITS_SCHEMA
    )
    return get_top_n_per_group(hits, "query_id", [F.desc("score"), "vec_id"], k, "rank")


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_key(typed_vectors, "vec_id", "vector").filter(
        F.forall("vector", lambda x: x.isNotNull())
    )


class ShardIndex:
    """Inverted index over a matrix with one row per candidate. Ties are broken by row order."""

    def __init__(self, vectors: np.ndarray):
        self._size = len(vectors)
        self._by_term = np.ascontiguousarray(vectors.T)
        self._highest = vectors.max(0, initial=0)
        self._lowest = vectors.min(0, initial=0)
        self._postings = []
        for values in self._by_term:
            rows = np.flatnonzero(values)
            rows = rows[np.argsort(values[rows], kind="stable")]
            self._postings.append((rows, values[rows]))

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and their scores."""
        rows, scores = self.competitive(query, k)
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_k = np.argsort(~scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def competitive(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of rows that remain after top-k pruning, in row order."""
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        threshold = self._threshold(
            query, self._seeds(query, terms[-_SEED_TERMS:], k), k
        )

        # The leading terms are non-essential: their combined upper bound is below the threshold.
        cumulative_bounds = np.cumsum(upper_bounds[terms])
        num_nonessential = int(np.sum(cumulative_bounds < threshold))
        scores = np.zeros(self._size, query.dtype)
        for term in terms[num_nonessential:]:
            rows, values = self._postings[term]
            if len(rows) >= _FULL_SCAN_FRACTION * self._size:
                scores += query[term] * self._by_term[term]
            else:
                scores[rows] += query[term] * values

        if self._size > k:
            top_rows = np.argpartition(scores, -k)[-k:]
            threshold = max(threshold, self._threshold(query, top_rows, k))
        rows = np.arange(self._size)
        for i in reversed(range(num_nonessential)):
            unpruned = np.flatnonzero(scores + cumulative_bounds[i] >= threshold)
            rows = rows[unpruned]
            scores = scores[unpruned] + query[terms[i]] * self._by_term[terms[i], rows]
        return rows[scores >= threshold], scores[scores >= threshold]

    def _seeds(self, query: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
        """Return the first `k` rows plus the `k` rows with the highest contribution per term."""
        seeds = [np.arange(min(k, self._size))]
        for term in terms:
            rows, _ = self._postings[term]
            seeds.append(rows[-k:] if query[term] > 0 else rows[:k])
        return np.unique(np.concatenate(seeds))

    def _threshold(self, query: np.ndarray, rows: np.ndarray, k: int) -> int | float:
        """Compute a lower bound on the k-th highest score from the given rows."""
        scores = np.sort(query @ self._by_term[:, rows])
        if len(scores) < k or scores[-k] <= _INT64_INFO.min:
            return -math.inf
        return min(scores[-k], _INT64_INFO.max)


def _search_shard(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    vec_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _build_matrices(queries, candidates)
    index = ShardIndex(candidate_matrix)
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix):
        rows, scores = index.search(query, k + 1)
        query_hits = np.stack([np.full(len(rows), query_id), vec_ids[rows], scores])
        hits.append(query_hits[:, vec_ids[rows] != query_id][:, :k])
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _build_matrices(queries: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    """Build query and candidate matrices, zero-padded to the same width.

    Falls back to Python integers if an inner product could overflow int64.
    """
    vectors = pa.concat_arrays(
        [table["vector"].combine_chunks() for table in (queries, candidates)]
    )
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    flat_indices = concat_ranges(np.arange(len(vectors)) * matrix.shape[1], sizes)
    matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
    max_abs_value = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    if max_abs_value**2 * matrix.shape[1] > _INT64_INFO.max:
        matrix = matrix.astype(object)
    return np.split(matrix, [len(queries)])
