"""Tests that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from cartwake.llm.byte_bpe import Vocabulary, encode
from cartwake.llm.jobs import resolve_tokenizer_path
from cartwake.llm.segments import SPLIT_PATTERN
from cartwake.session import temporary_settings
from cartwake.storage import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    create_dirty_documents,
)

_EDGE_CASE_CHARACTERS = "aab e.,'sl 1\n\t\r\x0b\x1c\x85\xa0    　éßÀ東🙂²"


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(_EDGE_CASE_CHARACTERS, k=80)) for _ in range(200)
    ]
    repetitive_texts = [
        "a" * 50_001,
        " " * 3000 + "x",
        "ab" * 700,
        "=" * 999,
        "\n" * 77,
        "0" * 500,
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, *repetitive_texts, prose(rng, 3000)]


@pytest.mark.parametrize(
    ("name", "broadcast_rows"),
    [("byte_bpe_50k", 1_000_000), ("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 100)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, broadcast_rows):
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(f"{name}.tiktoken"))
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    texts = generate_edge_case_texts()
    with temporary_settings(spark, {BROADCAST_ROWS_SETTING: str(broadcast_rows)}):
        encoded_df = encode(documents(spark, texts), vocabulary)
    output_columns = {
        "decoded": vocabulary.decode("ids"),
        "raw": vocabulary.serialize("ids"),
    }
    rows_by_id = collect_by_id(encoded_df.withColumns(output_columns))
    for doc_id, text in enumerate(texts):
        ids = reference_encoding.encode_ordinary(text or "")
        assert rows_by_id[doc_id]["ids"] == ids
        assert rows_by_id[doc_id]["decoded"] == (text or "").encode()
        assert rows_by_id[doc_id]["raw"] == struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture
def tiny() -> Vocabulary:
    return Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    )


def test_encodes_all_dirty_rows_and_merges_lowest_rank_first(spark, tiny):
    actual = encode(create_dirty_documents(spark, "abc", "abab"), tiny).collect()
    expected = [(1, [97, 256])] * 2 + [
        (2, [257, 257]),
        (2, []),
        (None, list(b"no id")),
        (None, []),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_encode_handles_empty_table_and_decode_skips_unknown_ids(spark, tiny):
    assert encode(documents(spark, []), tiny).count() == 0
    assert (
        spark.range(1).select(tiny.decode(F.lit([255, -1, 999, 257]))).first()[0]
        == b"\xffab"
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
