"""Tests for the co-trained quality classifier on documents with held-out labels."""

import random

import pytest
from pyspark.sql import functions as F

from cartwake.llm.quality import fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_labelled_texts,
    create_labels_df,
    prose,
    create_dirty_documents,
)
from tests.rows import to_multiset, collect_records

LABELLED_TEXTS = generate_labelled_texts(700)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        (doc_id, quality, None)
        for doc_id, (_, quality, _) in enumerate(LABELLED_TEXTS[:120])
    ]
    label_rows += [(200, None, None), (None, 0, 0), label_rows[0], (10**9, 0, 0)]
    return fit_quality_model(
        documents(spark, [text for text, *_ in LABELLED_TEXTS]),
        create_labels_df(spark, label_rows),
    )


def test_classifies_unlabelled_documents_accurately(spark, model):
    results = collect_by_id(
        model.score(documents(spark, [text for text, *_ in LABELLED_TEXTS]))
    )
    is_correct = [
        (results[i]["score"] >= 0.5) == LABELLED_TEXTS[i][1]
        for i in range(120, len(LABELLED_TEXTS))
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(
        pseudo_label_counts["content"] > 100 for pseudo_label_counts in model.taught
    )


def test_content_view_learns_unlabelled_spam_pattern_from_metadata_view(spark):
    rng = random.Random(2)
    clean_texts = [prose(rng, 100) for _ in range(500)]
    symbol_texts = [prose(rng, 100).replace("a", "#") for _ in range(100)]
    uppercase_texts = [prose(rng, 100).upper() for _ in range(100)]
    source = F.when(F.col("doc_id") < 500, "library").otherwise("spam farm")
    corpus_df = documents(
        spark, clean_texts + symbol_texts + uppercase_texts
    ).withColumn("source", source)
    labels_df = create_labels_df(
        spark, [(i, int(i < 500), None) for i in range(300, 600)]
    )
    test_df = documents(spark, [prose(rng, 100).upper()])

    def fit_and_score_content(rounds: int) -> float:
        return (
            fit_quality_model(corpus_df, labels_df, rounds=rounds)
            .score(test_df)
            .first()
            .content_score
        )

    assert fit_and_score_content(rounds=2) < min(
        0.05, fit_and_score_content(rounds=0) / 2
    )


def test_scores_edge_case_and_dirty_rows_independently(spark, model):
    results = collect_records(
        model.score(
            documents(spark, [*EDGE_CASE_TEXTS, prose(random.Random(3), 900_000)])
        )
    )
    assert len(results) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row["score"] <= 1 for row in results
    )

    good_text, bad_text = (
        next(text for text, quality, _ in LABELLED_TEXTS if quality == label)
        for label in (1, 0)
    )
    df = create_dirty_documents(spark, good_text, bad_text)
    assert model.score(df).count() == 6
    assert to_multiset(model.keep(df).filter("length(text) > 9")) == to_multiset(
        df.filter("doc_id = 1")
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_model_without_labels_scores_one_half_and_keeps_all_rows(spark, texts):
    df = documents(spark, texts)
    model = fit_quality_model(df, create_labels_df(spark, []), rounds=1)
    assert [row["score"] for row in collect_records(model.score(df))] == [0.5] * len(
        texts
    )
    assert model.keep(df).count() == len(texts)
