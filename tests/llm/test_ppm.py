"""Tests comparing PPM scores with a reference model and unigram scores with direct counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwake.llm.ppm import score_documents
from cartwake.session import temporary_settings
from cartwake.storage import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    split_lowercase_words,
    prose,
    create_dirty_documents,
)


class ReferencePPMModel:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.seen[context[start:]][byte] += 1

    def steps(self, text):
        data = (
            b"\n" * self.order + " ".join(split_lowercase_words(text)).encode() + b"\n"
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            byte_counts = {
                b: n for b, n in self.seen[context[start:]].items() if b not in excluded
            }
            if byte in byte_counts:
                return (
                    escape_prob * (byte_counts[byte] - 0.5) / sum(byte_counts.values())
                )
            if byte_counts:
                escape_prob *= len(byte_counts) / 2 / sum(byte_counts.values())
            excluded.update(byte_counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


@pytest.mark.parametrize(("order", "broadcast_rows"), [(5, 1_000_000), (3, 60), (6, 0)])
def test_scores_match_reference_across_broadcast_thresholds(
    spark, order, broadcast_rows
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[1:],
        *(prose(rng, 60) for _ in range(25)),
        "z" * 5000,
    ]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    reference_model = ReferencePPMModel(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    with temporary_settings(spark, {BROADCAST_ROWS_SETTING: str(broadcast_rows)}):
        results = collect_by_id(
            score_documents(documents(spark, texts), F.col("doc_id") % 3 == 0, order)
        )

    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        row, tokens = results[doc_id], [*split_lowercase_words(text), None]
        unigram_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        assert row["held_out"] == (doc_id % 3 == 0)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(unigram_score)
        assert row["score"] == pytest.approx(reference_model.score(text))


def test_reference_probabilities_sum_to_one():
    reference_model = ReferencePPMModel([prose(random.Random(2), 300)], 3)
    for context in (b"kal", b"o k", b"???", b"\n\n\n"):
        assert sum(
            reference_model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_held_out_prose_has_lower_bits_per_byte_than_junk(spark):
    rng = random.Random(3)
    texts = [
        prose(rng, 200),
        junk(random.Random(5), 200) + " %%%" * 50,
        prose(rng, 900_000),
    ]
    results = collect_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") < 2)
    )
    assert results[0]["bits_per_byte"] < 2.5 < results[1]["bits_per_byte"]
    assert results[2]["n_tokens"] == 900_001


def test_dirty_input_costs_eight_bits_per_byte_without_training_data(spark):
    results = collect_by_id(
        score_documents(create_dirty_documents(spark, "a b", "c"), F.lit(True))
    )
    assert {
        doc_id: (row["n_tokens"], row["code_bits"]) for doc_id, row in results.items()
    } == {
        1: (3, 32),
        2: (2, 16),
    }


def test_empty_input_returns_no_scores(spark):
    assert collect_by_id(score_documents(documents(spark, []), F.lit(None))) == {}
