"""Offset bitmaps for detecting duplicate messages without shuffling the log.

Offsets are dense, and adjacent offsets are stored together in the log's files. The set of messages
is therefore represented as bitmaps, with one 64-bit word per 64 offsets of a partition. Words are
aggregated map-side before the shuffle, and any number of duplicates just set the same bit.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.model import PARTITION_COLUMNS
from cartwake.operators.sequences import slice_rows
from cartwake.storage import fits_broadcast, materialize

WORD_KEY = (*PARTITION_COLUMNS, "word")
WORD_BITS = 64


def get_word_start(offset_col: str = "msg_offset") -> Column:
    """Return the first offset of the bitmap word that covers the given offset."""
    return F.col(offset_col).bitwiseAND(-WORD_BITS)


def get_bit_mask(offset_col: str = "msg_offset") -> Column:
    return _shift_to_offset(offset_col, 1)


def contains_offset(bits_col: str, offset_col: str = "msg_offset") -> Column:
    """Check whether the offset's bit is set in `bits_col`, which must be the word covering it."""
    return F.col(bits_col).bitwiseAND(get_bit_mask(offset_col)) != 0


def count_offsets_below(offset_col: str) -> Column:
    """Count the offsets in the row's word that are below `offset_col`, or all if it is null."""
    lower_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(_shift_to_offset(offset_col, -1))
    )
    return (
        F.when(F.col("word") > get_word_start(offset_col), 0)
        .when(F.col("word") == get_word_start(offset_col), F.bit_count(lower_bits))
        .otherwise(F.bit_count("bits"))
    )


def _shift_to_offset(offset_col: str, bits: int) -> Column:
    bit_index = F.col(offset_col).bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), bit_index)


def build_offset_bitmaps(
    messages: DataFrame, *keys: Column | str, **aggregates: Column
) -> DataFrame:
    """Compute the offset bitmap (`bits`) and `aggregates` per `keys`, partition and word."""
    return messages.groupBy(
        *keys, *PARTITION_COLUMNS, get_word_start().alias("word")
    ).agg(
        F.bit_or(get_bit_mask()).alias("bits"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def find_offset_runs(bitmaps: DataFrame) -> DataFrame:
    """Return the `first` and `last` offset of each run of consecutive offsets within a word."""
    bits, word_start = F.col("bits"), F.col("word")

    def find_run_boundaries(shifted_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(shifted_bits))
        bit_indices = F.sequence(F.lit(0), F.lit(WORD_BITS - 1))
        return F.filter(
            bit_indices, lambda bit_index: F.bit_get(boundary_bits, bit_index) == 1
        )

    is_full = bits == -1
    starts = F.when(is_full, F.lit([0])).otherwise(
        find_run_boundaries(F.shiftleft(bits, 1))
    )
    ends = F.when(is_full, F.lit([WORD_BITS - 1])).otherwise(
        find_run_boundaries(F.shiftrightunsigned(bits, 1))
    )
    runs = F.zip_with(
        starts, ends, lambda start, end: F.struct(word_start + start, word_start + end)
    )
    return bitmaps.select(*PARTITION_COLUMNS, F.inline(runs).alias("first", "last"))


def deduplicate_messages(
    messages: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
) -> DataFrame:
    """Deduplicate messages and apply `transform`, which must be row-wise and keep position columns.

    A scan of only the position columns builds masks of potential duplicates. If the masks are
    small enough to broadcast, only the matching rows are shuffled. Otherwise all rows are
    shuffled, with `transform` applied first so that it can drop the payloads.
    """
    duplicate_masks = materialize(_build_duplicate_masks(messages))
    if not fits_broadcast(duplicate_masks):
        return transform(messages).distinct()
    matches_mask = (F.col("word_hash") == _hash_word_key()) & contains_offset("marked")
    unique_messages = messages.join(
        F.broadcast(duplicate_masks), matches_mask, "left_anti"
    )
    potential_duplicates = messages.join(
        F.broadcast(duplicate_masks), matches_mask, "left_semi"
    )
    return transform(unique_messages.union(potential_duplicates.distinct()))


def reduce_duplicate_skew(messages: DataFrame) -> DataFrame:
    """Deduplicate only the messages in bitmap words that have too many rows for one task.

    A later shuffle by position is then balanced, and can drop the remaining duplicates alongside
    its other work. There are at most a few skewed words per shuffle partition.
    """
    skew_threshold = WORD_BITS + slice_rows(messages.sparkSession, messages.count())
    skewed_words = (
        messages.groupBy(_hash_word_key())
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    )
    if not skewed_words:
        return messages
    is_skewed = _hash_word_key().isin(*(word_hash for word_hash, _ in skewed_words))
    return messages.filter(~is_skewed).union(messages.filter(is_skewed).distinct())


def _build_duplicate_masks(messages: DataFrame) -> DataFrame:
    """Return a mask of potentially duplicated offsets for each word with more rows than offsets.

    If the offsets that occur an even number of times account for all extra rows, only they are
    flagged; otherwise the whole word is. Word hash collisions can only cause false positives.
    """
    seen_bits = F.bit_or(get_bit_mask())
    row_count = F.count("*")
    even_count_bits = seen_bits.bitwiseXOR(F.bit_xor(get_bit_mask()))
    mask = F.when(
        row_count == F.bit_count(seen_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(seen_bits)
    word_masks = messages.groupBy(_hash_word_key().alias("word_hash")).agg(
        mask.alias("marked")
    )
    return word_masks.filter(F.col("marked") != 0)


def _hash_word_key() -> Column:
    return F.xxhash64(*PARTITION_COLUMNS, get_word_start())
