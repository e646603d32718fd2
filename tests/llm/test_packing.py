"""Tests comparing chunks with tokenizer output and packing plans with sequential bin packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwake.llm.jobs import resolve_tokenizer_path
from cartwake.llm.packing import pack, plan_layouts, sequences, tokenize_and_chunk
from tests.llm.corpus import (
    documents,
    prose,
    create_dirty_documents,
    add_conflicting_columns,
)
from tests.llm.test_byte_bpe import generate_edge_case_texts
from tests.rows import to_multiset, collect_records


@pytest.fixture
def vocabulary() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large:
        bins.append([large.pop(0)])
        if best_fit := next(
            (candidate for candidate in large if bins[-1][0] + candidate <= capacity),
            None,
        ):
            large.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            contents for contents in bins if sum(contents) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@given(st.lists(st.integers(1, 30), max_size=120))
def test_histogram_plan_matches_sequential_packing(lengths):
    layouts = [
        layout
        for count, layout in plan_layouts(Counter(lengths), 30)
        for _ in range(count)
    ]
    assert Counter(length for layout in layouts for length in layout) == Counter(
        lengths
    )
    assert Counter(map(sum, layouts)) == Counter(
        map(sum, pack_sequentially(lengths, 30))
    )


def test_sequences_contain_every_token_once_without_gaps(spark, vocabulary):
    rng, capacity = random.Random(1), 64
    texts = [
        *generate_edge_case_texts(),
        *(prose(rng, rng.randint(1, 40)) for _ in range(300)),
    ]
    packed_df = pack(
        tokenize_and_chunk(documents(spark, texts), vocabulary, 2, capacity), capacity
    )
    sequences_by_id = {
        row["sequence_id"]: row for row in collect_records(sequences(packed_df))
    }
    chunks = sorted(
        collect_records(packed_df), key=lambda row: (row["doc_id"], row["piece"])
    )

    tokens_by_doc = defaultdict(list)
    chunk_counts = Counter()
    for row in chunks:
        assert (row["piece"], row["start"]) == (
            chunk_counts[row["doc_id"]],
            len(tokens_by_doc[row["doc_id"]]),
        )
        assert row["length"] == capacity or row["piece"] == 0
        sequence = sequences_by_id[row["sequence_id"]]
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        token_ids = np.frombuffer(sequence["ids"], "<u4")[row["offset"] :][
            : row["length"]
        ]
        tokens_by_doc[row["doc_id"]] += token_ids.tolist()
        chunk_counts[row["doc_id"]] += 1

    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    expected = pack_sequentially([row["length"] for row in chunks], capacity)
    assert sorted(sequences_by_id) == list(range(len(expected)))
    assert Counter(len(row["ids"]) // 4 for row in sequences_by_id.values()) == Counter(
        map(sum, expected)
    )


def test_packs_dirty_documents_once_and_preserves_extra_columns(spark, vocabulary):
    chunks_df = tokenize_and_chunk(
        create_dirty_documents(spark, "one two", ""), vocabulary, 2
    )
    extra_columns_df = add_conflicting_columns(
        chunks_df.withColumnRenamed("length", "size")
    ).drop("length")
    packed_df = pack(extra_columns_df.withColumnRenamed("size", "length"))
    assert to_multiset(
        packed_df, "doc_id", "length", "sequence_id", "offset", "rank", "lane"
    ) == to_multiset([(1, 3, 0, 0, "extra", "extra"), (2, 1, 0, 3, "extra", "extra")])


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack(tokenize_and_chunk(documents(spark, []), vocabulary, 2)).count() == 0


def test_rejects_oversized_chunks_and_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 2
        )
