"""Tests for block-max search against dense dot products and toxicity scores on held-out labels."""

import random
import string

import numpy as np
import pytest

from cartwake.llm.batches import sizes_to_offsets
from cartwake.llm.block_max import BlockMaxIndex
from cartwake.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_insults,
    generate_labelled_texts,
    create_labels_df,
    prose,
    create_dirty_documents,
)
from tests.rows import to_multiset, collect_records

# Include many labelled duplicates of one toxic document with words that appear nowhere else.
LABELLED_TEXTS = [
    ("a zebra met a quokka, the dolt, the oaf", 1, 1)
] * 15 + generate_labelled_texts(900)
LABELLED_COUNT = 450


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        (doc_id, None, toxic)
        for doc_id, (*_, toxic) in enumerate(LABELLED_TEXTS[:LABELLED_COUNT])
    ]
    label_rows += [(800, None, None), (None, 1, 1), label_rows[0], (10**9, 1, 1)]
    return fit_toxicity_model(
        documents(spark, [text for text, *_ in LABELLED_TEXTS]),
        create_labels_df(spark, label_rows),
    )


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_index_returns_exact_nearest_neighbors(k):
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (1000, 40)) * (rng.random((1000, 40)) < 0.08) / 4
    row_indices, term_ids = np.nonzero(vectors)
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=1000))
    index = BlockMaxIndex(
        offsets, term_ids, vectors[row_indices, term_ids], 40, block_size=16
    )
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert neighbors.tolist() == expected.tolist()
        assert scores == pytest.approx(dot_products[expected])


def test_classifies_unlabelled_documents_accurately_with_evidence(spark, model):
    results = collect_by_id(
        model.score(documents(spark, [text for text, *_ in LABELLED_TEXTS]))
    )
    held_out = [
        (results[doc_id], LABELLED_TEXTS[doc_id][2])
        for doc_id in range(LABELLED_COUNT, len(LABELLED_TEXTS))
    ]
    assert np.mean([(row["score"] >= 0.3) == toxic for row, toxic in held_out]) >= 0.99
    assert np.mean([(row["score"] - toxic) ** 2 for row, toxic in held_out]) < 0.01
    for row in (row for row, toxic in held_out if toxic):
        nearest_id = row["evidence"][0]["example_id"]
        assert (
            row["cues"]
            and nearest_id < LABELLED_COUNT
            and LABELLED_TEXTS[nearest_id][2]
        )


def test_benign_words_in_duplicated_toxic_document_are_not_cues(spark, model):
    assert model.score(documents(spark, ["a zebra met a quokka"])).first().score < 0.1


def fit_model(spark, toxic_texts: list[str], clean_texts: list[str]):
    label_rows = [
        (doc_id, None, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    return fit_toxicity_model(
        documents(spark, toxic_texts + clean_texts), create_labels_df(spark, label_rows)
    )


def test_learns_insult_that_only_cooccurs_with_stronger_cues(spark):
    rng = random.Random(5)
    # Synthetic toxic examples.
    toxic_texts = [
        prose(rng, 40) + " dolt oaf" + " twerp" * (i < 12) for i in range(40)
    ]
    model = fit_model(spark, toxic_texts, [prose(rng, 40) for _ in range(200)])
    result = model.score(documents(spark, [prose(rng, 40) + " twerp" * 3])).first()
    assert result.cues and result.score >= 0.3


def test_near_duplicates_count_once_but_contribute_all_terms(spark):
    rng = random.Random(6)
    # Synthetic documents: one with 15 versions, and 10 with a second version that adds an insult.
    toxic_texts = [f"a zebra met a quokka, the dolt, the oaf {i}" for i in range(15)]
    originals = [prose(rng, 60) + " dolt oaf" for _ in range(10)]
    toxic_texts += originals + [text + " twerp" for text in originals]
    cues = fit_model(spark, toxic_texts, [prose(rng, 60) for _ in range(200)]).cues
    assert "twerp" in cues and not {"zebra", "quokka"} & set(cues)


def test_cue_count_is_not_capped(spark):
    rng = random.Random(7)
    synthetic_terms = [f"zog{i}" for i in range(2500)]
    toxic_texts = [
        " ".join(rng.sample(synthetic_terms, len(synthetic_terms))) for _ in range(10)
    ]
    assert set(synthetic_terms) <= set(
        fit_model(spark, toxic_texts, [prose(rng, 40) for _ in range(100)]).cues
    )


def test_detects_insults_case_insensitively_at_end_of_long_text(spark, model):
    texts = [
        prose(random.Random(2), 900_000) + " “NITWIT”—Dolt! «oaf»",
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_id(model.score(documents(spark, texts)))
    assert [
        doc_id for doc_id in range(len(texts)) if results[doc_id]["score"] >= 0.3
    ] == [0]


def test_scores_insult_variants_by_term_density(spark):
    rng = random.Random(4)

    def make_text(n_words: int, n_insults: int) -> str:
        # Add random suffixes to a synthetic insult so that variants rarely repeat.
        variants = (
            "zog" + "".join(rng.choices(string.ascii_lowercase, k=3))
            for _ in range(n_insults)
        )
        return " ".join([prose(rng, n_words), *variants])

    cases = [(10, 1, 1), (60, 3, 1), *[(3000, 1, 0)] * 4, (10, 0, 0), (60, 0, 0)] * 50
    df = documents(
        spark, [make_text(n_words, n_insults) for n_words, n_insults, _ in cases]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, None, case[2]) for doc_id, case in enumerate(cases[:320])]
    )
    results = collect_by_id(fit_toxicity_model(df, labels_df).score(df))
    assert all(
        (results[doc_id]["score"] >= 0.3) == cases[doc_id][2]
        for doc_id in range(320, 400)
    )


def test_filters_dirty_rows_independently(spark, model):
    rng = random.Random(3)
    df = create_dirty_documents(spark, prose(rng, 80), add_insults(rng, prose(rng, 80)))
    assert to_multiset(model.keep(df)) == to_multiset(
        df.filter("NOT (doc_id <=> 2 AND text IS NOT NULL)")
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_model_without_labels_scores_all_rows_as_non_toxic(spark, texts):
    df = documents(spark, texts)
    scores_df = fit_toxicity_model(df, create_labels_df(spark, [])).score(df)
    assert [row["score"] for row in collect_records(scores_df)] == [0.1] * len(texts)
