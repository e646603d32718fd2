"""Feature selection and term counting for toxicity classification.

A few words can make a long text toxic. Cosine similarity over all words would match texts by topic
and language, so vectors use selected terms (cues) plus one out-of-vocabulary (OOV) term. A cue is a
lowercase word, or a prefix of longer words followed by `*`, which matches variants of an insult.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import (
    Tokens,
    block_slices,
    split_batches,
    preaggregate_counts,
    build_string_array,
    build_list_array,
    concat_ranges,
    split_words,
    to_bytes,
)
from cartwake.llm.copies import (
    SIGNATURE_SIZE,
    find_canonical_indices,
    compute_minhash_signatures,
)
from cartwake.llm.segments import expand_tokens
from cartwake.llm.tables import settle
from cartwake.storage import scratch_space

_STEM_LENGTHS = range(3, 9)
_COUNT_COLUMNS = ("seen", "toxic", "repeating", "toxic_repeating")
_TERM_COUNT_SCHEMA = "term string" + "".join(
    f", {name} long" for name in _COUNT_COLUMNS
)

# Bytes of text per term-counting task. A task shuffles each term once, so larger tasks are cheaper.
# It also keeps its terms in memory, so tasks are smaller when no vocabulary bounds their number.
_TASK_BYTES = 32 * 2**20
_TASK_BYTES_FOR_ALL_TERMS = 8 * 2**20

# Number of standard errors by which a term's toxic rate is discounted.
_WILSON_Z_SCORE = 3.0

# OOV words are counted in units of this size. Their weight is capped so padding can't hide insults.
_WORDS_PER_UNIT = 16
_MAX_LENGTH_UNITS = 256

_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)]
)
_WORD_BYTES = _WORD_BYTES.astype(np.uint8)


def select_cues(examples: DataFrame) -> list[str]:
    """Return all terms that are predictive of the `toxic` label, strongest first.

    A term's strength is the Wilson lower bound on the toxic rate of pages that contain it or, if
    higher, of pages that repeat it. It must be well above the overall toxic rate. Near-duplicates
    with the same label count as one page with the union of their terms, so harmless words in a
    heavily duplicated toxic page are not selected. `examples` must be a bounded sample.
    """
    examples = examples.select(
        "text",
        "toxic",
        F.xxhash64("text", "toxic").alias("digest"),
        F.octet_length("text").alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    with scratch_space(examples.sparkSession):
        cues = (
            _compute_cue_strengths(settle(examples))
            .withColumn("letters", F.length("term"))
            .toArrow()
        )
    sort_keys = [
        ("strength", "descending"),
        ("letters", "descending"),
        ("term", "ascending"),
    ]
    return cues.sort_by(sort_keys)["term"].to_pylist()


def term_counts(text: Column | str, vocabulary: list[str]) -> Column:
    """Return an array of (term, count), where `term` is an index into `vocabulary`.

    Each word counts once, toward the first term it matches. The last entry, with index
    `len(vocabulary)`, represents the OOV words and has a count of at least 1.
    """
    vocabulary_array = pa.array(vocabulary, pa.string())

    def count_batch(texts: pa.Array) -> pa.Array:
        return count_terms(texts, vocabulary_array)

    return F.arrow_udf(count_batch, "array<struct<term: long, count: long>>")(text)


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    """Compute `term_counts` on an Arrow array, for use inside a task."""
    chunks = []
    for rows in block_slices(texts):
        words = _tokenize_words(texts[rows])
        matched = _extract_terms(words, vocabulary, first_only=True)
        text_indices, terms, counts = _count_text_term_pairs(matched)
        sizes = np.bincount(text_indices, minlength=rows.stop - rows.start)
        terms = np.insert(terms, np.cumsum(sizes), len(vocabulary))
        counts = np.insert(
            counts,
            np.cumsum(sizes),
            _bucket_unmatched_word_counts(words.sizes(), matched.sizes()),
        )
        entries = pa.StructArray.from_arrays([terms, counts], ["term", "count"])
        chunks.append(build_list_array(entries, sizes + 1))
    return pa.concat_arrays(chunks)


def _compute_cue_strengths(examples: DataFrame) -> DataFrame:
    """Return (term, strength) for all cues.

    Counting toxic duplicates separately or omitting clean pages can only overestimate strength.
    Most terms are therefore pruned using the toxic texts alone, and most others after adding the
    clean texts that have no duplicates. Only the remaining terms are counted per page.
    """
    duplicate_pages, toxic_rate = _find_duplicate_pages(examples)
    with_pages = examples.join(F.broadcast(duplicate_pages), "digest", "left")
    singletons = with_pages.filter("page IS NULL")
    duplicates = with_pages.filter("page IS NOT NULL")
    threshold = toxic_rate + (1 - toxic_rate) / 5

    candidates = _filter_terms_by_strength(
        threshold, _count_terms_by_text(examples.filter("toxic"))
    )
    clean_counts = _count_terms_by_text(
        singletons.filter("NOT toxic"), _collect_vocabulary(candidates)
    )
    shortlist = _filter_terms_by_strength(threshold, candidates, clean_counts)

    shortlist_terms = _collect_vocabulary(shortlist)
    return _filter_terms_by_strength(
        threshold,
        _subtract_toxic_counts(shortlist),
        _count_terms_by_text(singletons.filter("toxic"), shortlist_terms),
        _count_terms_by_page(duplicates, shortlist_terms),
    ).select("term", "strength")


def _find_duplicate_pages(examples: DataFrame) -> tuple[DataFrame, float]:
    """Return (digest, page) for examples that have duplicates, and the toxic rate of all pages."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = np.concatenate(
            [
                compute_minhash_signatures(_tokenize_words(texts[rows]))
                for rows in block_slices(texts)
            ]
        )
        return build_list_array(
            signatures.ravel(), np.full(len(signatures), SIGNATURE_SIZE)
        )

    # Deduplicate exact matches by digest to avoid shuffling signatures.
    exact_duplicates = (
        examples.groupBy("digest")
        .agg(F.min("row_no").alias("first_row"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    texts = (
        examples.join(F.broadcast(exact_duplicates), "digest", "left")
        .filter("first_row IS NULL OR first_row = row_no")
        .withColumn("sketch", F.arrow_udf(compute_signatures, "array<int>")("text"))
        .select(
            "digest", "toxic", "sketch", F.coalesce("count", F.lit(1)).alias("count")
        )
        .toArrow()
        .sort_by("digest")
    )
    signatures = pc.list_flatten(texts["sketch"]).to_numpy().reshape(-1, SIGNATURE_SIZE)
    page_keys = 2 * find_canonical_indices(signatures) + texts["toxic"].to_numpy()
    distinct_keys, page_ids = np.unique(page_keys, return_inverse=True)
    has_duplicates = np.bincount(page_ids, texts["count"].to_numpy())[page_ids] > 1
    duplicate_pages = pa.table(
        {
            "digest": texts["digest"].to_numpy()[has_duplicates],
            "page": page_ids[has_duplicates],
        }
    )
    toxic_rate = (np.count_nonzero(distinct_keys % 2) + 0.1) / (len(distinct_keys) + 1)
    return examples.sparkSession.createDataFrame(duplicate_pages), float(toxic_rate)


def _count_terms_by_text(
    examples: DataFrame, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return partial counts for all terms, or those in `vocabulary`, with each text as a page."""

    def count_block(block: pa.RecordBatch) -> pa.Table:
        terms, _, codes, masks = _get_term_entries_with_masks(block, vocabulary)
        counts = [np.bincount(codes[mask], minlength=len(terms)) for mask in masks]
        return pa.table([terms, *counts], ["term", *_COUNT_COLUMNS]).filter(
            counts[0] > 0
        )

    task_bytes = _TASK_BYTES_FOR_ALL_TERMS if vocabulary is None else _TASK_BYTES
    (total_bytes,) = examples.agg(F.zeroifnull(F.sum("size"))).first()
    # A single task would also run the final aggregation and hold every term in memory twice.
    texts = examples.select("text", "toxic").coalesce(
        max(2, total_bytes // task_bytes + 1)
    )
    return texts.mapInArrow(
        lambda batches: preaggregate_counts(map(count_block, split_batches(batches))),
        _TERM_COUNT_SCHEMA,
    )


def _count_terms_by_page(examples: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return partial counts for the terms in `vocabulary`, counting each `page` at most once."""

    def flag_page_terms(block: pa.RecordBatch) -> pa.RecordBatch:
        terms, text_indices, codes, masks = _get_term_entries_with_masks(
            block, vocabulary
        )
        keys, key_indices = np.unique(
            block["page"].to_numpy()[text_indices] << 32 | codes, return_inverse=True
        )
        flags = [
            np.bincount(key_indices[mask], minlength=len(keys)).clip(max=1)
            for mask in masks
        ]
        columns = [keys >> 32, terms.take(keys & 0xFFFFFFFF), *flags]
        return pa.record_batch(columns, ["page", "term", *_COUNT_COLUMNS])

    page_terms = examples.mapInArrow(
        lambda batches: map(flag_page_terms, split_batches(batches)),
        f"page long, {_TERM_COUNT_SCHEMA}",
    )
    return page_terms.groupBy("page", "term").agg(
        *(F.max(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _filter_terms_by_strength(
    threshold: float, *partial_counts: DataFrame
) -> DataFrame:
    """Sum `partial_counts` and materialize the terms whose `strength` exceeds `threshold`."""
    seen, toxic, repeating, toxic_repeating = map(F.col, _COUNT_COLUMNS)
    strength = F.greatest(
        _wilson_lower_bound(toxic, seen),
        _wilson_lower_bound(toxic_repeating, repeating),
    )
    return settle(
        reduce(
            DataFrame.union,
            (df.select("term", *_COUNT_COLUMNS) for df in partial_counts),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("strength", strength)
        .filter(F.col("strength") > threshold)
    )


def _subtract_toxic_counts(counts: DataFrame) -> DataFrame:
    """Subtract the contribution of toxic texts from the counts."""
    seen, toxic, repeating, toxic_repeating = map(F.col, _COUNT_COLUMNS)
    clean_counts = seen - toxic, F.lit(0), repeating - toxic_repeating, F.lit(0)
    return counts.withColumns(dict(zip(_COUNT_COLUMNS, clean_counts)))


def _collect_vocabulary(counts: DataFrame) -> pa.Array:
    return counts.select("term").toArrow()["term"].combine_chunks()


def _get_term_entries_with_masks(
    block: pa.RecordBatch, vocabulary: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, tuple]:
    """Return a block's terms, its distinct (text, term) pairs, and a pair mask per count column."""
    terms = _extract_terms(_tokenize_words(block["text"]), vocabulary)
    text_indices, codes, counts = _count_text_term_pairs(terms)
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    is_repeated = counts > 1
    return (
        terms.distinct,
        text_indices,
        codes,
        (counts > 0, is_toxic, is_repeated, is_toxic & is_repeated),
    )


def _bucket_unmatched_word_counts(
    word_counts: np.ndarray, matched_counts: np.ndarray
) -> np.ndarray:
    """Bucket each text's OOV count to a power of two so texts of similar length share a vector.

    With no matched words, every count gives the same vector direction, so 1 is used.
    """
    units = np.minimum(
        (word_counts - matched_counts) // _WORDS_PER_UNIT + 1, _MAX_LENGTH_UNITS
    )
    return np.where(matched_counts > 0, 1 << np.log2(units).astype(np.int64), 1)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, or 0 if there are no trials."""
    variance = successes * (trials - successes) / F.greatest(trials, F.lit(1))
    margin = _WILSON_Z_SCORE * F.sqrt(variance + _WILSON_Z_SCORE**2 / 4)
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)


def _count_text_term_pairs(terms: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts."""
    pairs, counts = np.unique(terms.owners() << 32 | terms.codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _tokenize_words(texts: pa.Array) -> Tokens:
    return Tokens.of(split_words(_replace_punctuation(texts)))


def _extract_terms(
    words: Tokens, vocabulary: pa.Array | None = None, first_only: bool = False
) -> Tokens:
    """Expand each word to its terms, optionally only those in `vocabulary` or its first match."""
    lowercased = pc.utf8_lower(words.distinct)
    word_lengths = pc.utf8_length(lowercased).to_numpy()
    forms = [lowercased]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            pc.if_else(word_lengths > stem_length, lowercased, None), 0, stem_length
        )
        forms.append(pc.binary_join_element_wise(stems, "*", ""))
    all_forms = pa.concat_arrays(forms)
    terms = all_forms.drop_null().unique() if vocabulary is None else vocabulary
    codes = pc.index_in(all_forms, value_set=terms).fill_null(len(terms))
    codes_by_word = codes.to_numpy().reshape(len(forms), -1).T
    if first_only:
        codes_by_word = codes_by_word.min(axis=1, keepdims=True)
    is_match = codes_by_word < len(terms)
    matched_codes = build_list_array(codes_by_word[is_match], is_match.sum(axis=1))
    return Tokens(terms, *expand_tokens(words, matched_codes))


def _replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace ASCII and Latin-1 symbols and typographic punctuation with spaces."""
    data, offsets = to_bytes(texts)
    cleaned = _WORD_BYTES[data]
    latin1_starts = np.flatnonzero(data[:-1] == 0xC2)
    typographic_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    for starts, size in ((latin1_starts, 2), (typographic_starts, 3)):
        cleaned[concat_ranges(starts, np.full(len(starts), size))] = 32
    return build_string_array(cleaned, offsets)
