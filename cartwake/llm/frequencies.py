"""Corpus token counts, and per-document sums of token values from a lookup table.

Tokens are 64-bit keys. The lookup table can be any size: its most frequent keys are broadcast, up
to `spark.cartwake.broadcastRows`, and only rare keys are joined, so hot keys are never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import (
    Tokens,
    split_batches,
    preaggregate_counts,
    find_sorted_indices,
)
from cartwake.llm.tables import broadcast_frequency_filter, settle

# Must return at least one token per text.
Tokenize = Callable[[pa.Array], Tokens]


def count_tokens(documents: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Count each token `key` in all texts (`seen`) and in those not `held_out` (`learned`)."""

    def count_block(block: pa.RecordBatch) -> pa.Table:
        tokens = tokenize(block["text"])
        is_held_out = np.repeat(
            block["held_out"].to_numpy(zero_copy_only=False), tokens.sizes()
        )
        total_counts = np.bincount(tokens.codes)
        train_counts = total_counts - np.bincount(
            tokens.codes[is_held_out], minlength=len(total_counts)
        )
        return pa.table(
            {"key": tokens.distinct, "seen": total_counts, "learned": train_counts}
        )

    partial_counts = documents.select("text", "held_out").mapInArrow(
        lambda batches: preaggregate_counts(map(count_block, split_batches(batches))),
        "key long, seen long, learned long",
    )
    sums = [F.sum(name).alias(name) for name in ("seen", "learned")]
    return settle(partial_counts.groupBy("key").agg(*sums))


def sum_per_document(
    documents: DataFrame, tokenize: Tokenize, lookup_table: DataFrame
) -> DataFrame:
    """Return (doc_id, tokens, ...) with each document's token count and sum of each value column.

    `lookup_table` needs `key` and `seen` for every token in `documents`; other columns are values.
    """
    value_cols = lookup_table.drop("key", "seen").columns
    is_frequent = broadcast_frequency_filter(lookup_table)
    frequent_rows = (
        lookup_table.filter(is_frequent)
        .select("key", *value_cols)
        .toArrow()
        .sort_by("key")
    )
    frequent_bc = lookup_table.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_rows.columns]
    )

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_keys, *columns = frequent_bc.value
        for block in split_batches(batches):
            tokens = tokenize(block["text"])
            keys = tokens.distinct.to_numpy()
            # Search the keys in ascending order for CPU cache locality.
            order = np.argsort(keys)
            indices = np.empty(len(keys), np.int64)
            indices[order] = find_sorted_indices(frequent_keys, keys[order])
            found = indices >= 0
            sums = []
            for column in columns:
                values = np.zeros(len(keys))
                values[found] = column[indices[found]]
                sums.append(np.add.reduceat(values[tokens.codes], tokens.offsets[:-1]))
            rare_positions = np.flatnonzero(~found[tokens.codes])
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, tokens.offsets),
                keys[tokens.codes[rare_positions]],
            )
            yield pa.record_batch(
                [block["doc_id"], tokens.sizes(), rare_keys, *sums],
                ["doc_id", "tokens", "rare", *value_cols],
            )

    schema = "doc_id long, tokens long, rare array<long>" + "".join(
        f", {n} double" for n in value_cols
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    frequent_sums = settle(texts.mapInArrow(sum_frequent_values, schema))
    rare_tokens = frequent_sums.select("doc_id", F.explode("rare").alias("key"))
    rare_values = rare_tokens.join(lookup_table.filter(~is_frequent), "key").select(
        "doc_id", *value_cols
    )
    partial_sums = frequent_sums.drop("rare").unionByName(
        rare_values, allowMissingColumns=True
    )
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("tokens", *value_cols))
    )
