"""Exact substring deduplication: remove repeated passages from a corpus and measure their length.

Words are delimited by ASCII whitespace (space, and tab through carriage return) and are compared
without normalization.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import (
    block_slices,
    build_string_array,
    is_space,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_bytes,
)
from cartwake.llm.doubling import (
    LATER,
    sort_by_position,
    find_repeated_windows,
    unpack_windows,
)
from cartwake.llm.tables import deduplicate_by_key, settle
from cartwake.storage import fits_broadcast

# Almost all shorter windows repeat by chance, so a pass over them would prune few candidates.
_MIN_WINDOW_SIZE = 5
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start position. Matches are found in the original
    input and may overlap. Returns (doc_id, text, n_words, n_removed, spans): the remaining text,
    the original and removed word counts, and the removed word index ranges (end exclusive). Each
    word is removed with its trailing whitespace; everything else is preserved.

    Null text stays null and, like empty text, has no words. Null and duplicate ids are handled by
    `deduplicate_by_key`, and other columns are ignored.
    """
    cleaned_df = _remove_document_spans(documents.select("doc_id", "text"), window)
    return cleaned_df.select("row.doc_id", "cut.*", "spans")


def deduplicate_text(documents: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate `text` as in `remove_repeats`, preserving all other columns."""
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    return (
        _remove_document_spans(documents, window)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_longest_repeats(
    documents: DataFrame, min_length: int = _MIN_WINDOW_SIZE
) -> DataFrame:
    """Estimate the length of each document's longest word sequence that repeats in the corpus.

    Returns (doc_id, repeat_words). The window length doubles from `min_length` until no candidates
    remain, so the true length is at least `repeat_words` and less than twice that. Documents with
    no such repeat get 0. Nulls and duplicate ids are handled as in `remove_repeats`.
    """

    def extract_doc_ids(packed_windows: pa.Table) -> pa.Table:
        return pa.table({"doc_id": np.unique(unpack_windows(packed_windows)["doc_id"])})

    documents = deduplicate_by_key(documents.select("doc_id", "text"))
    repeat_lengths = documents.select("doc_id", F.lit(0).alias("length"))
    for length, windows_df in find_repeated_windows(
        documents, (min_length << level for level in count())
    ):
        doc_ids = windows_df.groupBy("bucket").applyInArrow(
            extract_doc_ids, "doc_id long"
        )
        repeat_lengths = repeat_lengths.union(doc_ids.select("doc_id", F.lit(length)))
    return repeat_lengths.groupBy("doc_id").agg(F.max("length").alias("repeat_words"))


def _remove_document_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return each document's original `row` struct, repeated `spans` and result struct `cut`."""
    if window < 1:
        raise ValueError("a window has one word at least")
    documents = deduplicate_by_key(documents)
    rows_df = documents.select("doc_id", F.struct("*").alias("row"))
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    remove_spans_udf = F.arrow_udf(
        _remove_batch_spans, "text string, n_words long, n_removed long"
    )
    joined_df = rows_df.join(
        _find_repeated_spans(documents, window), "doc_id", "left"
    ).select("row", spans)
    return joined_df.withColumn("cut", remove_spans_udf("row.text", "spans"))


def _find_repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return (doc_id, spans) for documents with words to remove.

    A small result gets a broadcast hint so that joining it does not shuffle the texts.
    """
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= _MIN_WINDOW_SIZE:
        lengths.insert(0, half)
    schema = f"doc_id long, spans {_SPANS_SCHEMA}"
    # Any longer repeat is covered by windows of this length, so doubling can stop here.
    windows_df = dict(find_repeated_windows(documents, lengths)).get(window)
    if windows_df is None:
        return documents.sparkSession.createDataFrame([], schema)
    by_bucket = windows_df.groupBy("bucket")
    spans = settle(
        by_bucket.applyInArrow(lambda group: _merge_spans(window, group), schema)
    )
    return (
        F.broadcast(spans)
        if fits_broadcast(spans.select(F.explode("spans")))
        else spans
    )


def _merge_spans(window: int, packed_windows: pa.Table) -> pa.Table:
    windows = unpack_windows(packed_windows)
    windows, positions = sort_by_position(
        windows.take(np.flatnonzero(windows["state"] == LATER))
    )
    bounds = np.flatnonzero(np.diff(positions, prepend=-(2**32), append=2**62) > window)
    starts = windows["start"][bounds[:-1]]
    last_starts = windows["start"][bounds[1:] - 1]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), last_starts.astype(np.int64) + window],
        ["start", "end"],
    )
    doc_ids, span_counts = np.unique(windows["doc_id"][bounds[:-1]], return_counts=True)
    return pa.table({"doc_id": doc_ids, "spans": build_list_array(spans, span_counts)})


def _remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_block_spans(texts[block], spans[block])
            for block in block_slices(texts)
        ]
    )


def _remove_block_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_bytes(texts)
    is_whitespace = is_space(data)
    after_boundary = np.append(True, is_whitespace)
    after_boundary[offsets] = True
    word_starts = np.flatnonzero(after_boundary & np.append(~is_whitespace, True))
    word_offsets = np.searchsorted(word_starts, offsets)

    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    start_byte = word_starts[word_offsets[text_indices] + start]
    end_byte = np.minimum(
        word_starts[word_offsets[text_indices] + end], offsets[text_indices + 1]
    )
    removed_bytes, removed_words = (
        np.bincount(text_indices, sizes, len(texts)).astype(np.int64)
        for sizes in (end_byte - start_byte, end - start)
    )
    remaining_data = np.delete(data, concat_ranges(start_byte, end_byte - start_byte))
    cleaned_texts = build_string_array(
        remaining_data, offsets - sizes_to_offsets(removed_bytes)
    )
    columns = [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        np.diff(word_offsets),
        removed_words,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
