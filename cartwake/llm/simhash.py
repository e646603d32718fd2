"""Near-duplicate detection using SimHash (Charikar) and exact search with vantage-point trees.

Exact duplicates share a fingerprint, which is searched only once. The top levels of the trees are
built from a sample and partition the fingerprints into shards that overlap at their boundaries;
the sample affects load balancing but never the result. Each shard builds the rest of its tree and
emits its connected components as star graphs rather than all pairs. The components are then merged
across shards.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import block_slices, normalize_texts, concat_ranges, to_bytes
from cartwake.llm.tables import bounded_sample, deduplicate_by_key, settle
from cartwake.llm.vantage import build_subspaces, find_component_roots
from cartwake.operators.graphs import components
from cartwake.storage import fits_broadcast

_SEED = 42
_BLOCK_BYTES = 2**20
_FINGERPRINTS_PER_SHARD = 1_000_000
_SAMPLES_PER_SHARD = 32
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute a text's fingerprint as a long, by strict bitwise majority of its shingle hashes.

    Shingles are all sequences of `shingle_size` consecutive words, including duplicates,
    ASCII-lowercased and joined with single spaces. The hash is XXH64 with seed 42. A shorter text
    forms a single shingle, and a text that is null or has no words gets 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[block], shingle_size)
            for block in block_slices(texts, _BLOCK_BYTES)
        ]
        return pa.array(np.concatenate(chunks))

    return F.arrow_udf(fingerprint_batch, "long")(text)


def find_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), identifying each component by its smallest id.

    Documents are connected, transitively, when their fingerprints are within Hamming distance
    `max_distance`. Texts with no words are not special-cased, so they all share a component. Null
    and duplicate ids are handled by `deduplicate_by_key`, and other columns are ignored.
    """
    documents = deduplicate_by_key(documents.select("doc_id", "text"))
    doc_fingerprints = settle(
        documents.select("doc_id", simhash("text", shingle_size).alias("fingerprint"))
    )
    distinct_df = settle(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = components(
        build_similarity_edges(distinct_df.select("fingerprint"), max_distance)
    )
    members = settle(
        distinct_df.join(
            components_df.toDF("fingerprint", "group"), "fingerprint", "left"
        ).withColumn("group", F.coalesce("group", "fingerprint"))
    )
    component_ids = settle(
        members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = settle(
        members.join(component_ids, "group").select("fingerprint", "component_id")
    )
    return doc_fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id per `find_near_duplicates` group, with all columns."""
    documents = deduplicate_by_key(documents)
    groups = find_near_duplicates(documents, shingle_size, max_distance)
    duplicate_ids = settle(groups.filter("doc_id != component_id").select("doc_id"))
    if fits_broadcast(duplicate_ids):
        duplicate_ids = F.broadcast(duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_trees: int = 2,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Return (source, target) edges between distinct `fingerprint` values.

    The edges yield the same connected components as the set of all pairs within `max_distance`.
    The top levels of each tree are built from a sample of 32 fingerprints per shard, capped at
    `max_sample` in total.
    """
    subspaces = build_subspaces(num_trees, max_distance)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_SHARD)
    sample = bounded_sample(
        fingerprints, min(max_sample, num_shards * _SAMPLES_PER_SHARD)
    ).toArrow()
    routing_trees = [
        subspace.grow(_to_fingerprint_array(sample), _SAMPLES_PER_SHARD, count())
        for subspace in subspaces
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                {"tree": tree_id, "shard": shard_id, "points": points.tobytes()}
                for tree_id, (subspace, routing_tree) in enumerate(
                    zip(subspaces, routing_trees)
                )
                for shard_id, points in subspace.route(
                    routing_tree, _to_fingerprint_array(batch)
                )
            ]
            yield pa.RecordBatch.from_pylist(records)

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(
            np.frombuffer(b"".join(shard["points"].to_pylist()), np.uint64)
        )
        pairs = subspaces[shard["tree"][0].as_py()].close_pairs(points, max_distance)
        roots = points[find_component_roots(len(points), pairs)]
        endpoints = [
            vertices[roots != points].view(np.int64) for vertices in (points, roots)
        ]
        return pa.table(endpoints, ["source", "target"])

    routed_df = fingerprints.mapInArrow(
        route_to_shards, "tree long, shard long, points binary"
    )
    # Shards are small but CPU-heavy, so set the partition count to prevent coalescing by size.
    by_shard = routed_df.repartition(num_trees * num_shards, "tree", "shard").groupBy(
        "tree", "shard"
    )
    return by_shard.applyInArrow(build_shard_edges, "source long, target long")


def _to_fingerprint_array(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    data, offsets = to_bytes(normalize_texts(texts))
    space_positions = np.flatnonzero(data == 0x20)
    is_nonempty = np.diff(offsets) > 0
    word_starts = np.sort(
        np.concatenate([offsets[:-1][is_nonempty], space_positions + 1])
    )
    word_ends = np.sort(np.concatenate([offsets[1:][is_nonempty], space_positions]))
    word_offsets = np.searchsorted(word_starts, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, is_nonempty)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(
        np.minimum(word_counts, shingle_size) - 1, shingle_counts
    )

    byte_slices = map(
        slice, word_starts[first_words].tolist(), word_ends[last_words].tolist()
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, byte_slices),
        repeat(_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )
    # Count votes per byte value first, which takes 8 passes over the hashes instead of 64.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    votes = [
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for column in hash_bytes.T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
