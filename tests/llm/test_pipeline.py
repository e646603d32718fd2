"""End-to-end pipeline tests with injected cases, and stage tests on dirty and empty input."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartwake.llm.jobs import resolve_tokenizer_path
from tests.llm import corpus
from tests.rows import collect_records

LABELLED_TEXTS = corpus.generate_labelled_texts(400)
_rng = random.Random(9)
PASSAGE, ORIGINAL, OPENING = (corpus.prose(_rng, n_words) for n_words in (60, 150, 90))
INJECTED_DOCUMENTS = {
    1000: corpus.junk(_rng, 100),
    1001: corpus.add_insults(_rng, corpus.prose(_rng, 100)),
    1002: f"{ORIGINAL} {PASSAGE}",
    1003: f"{ORIGINAL.capitalize()}\n{PASSAGE}",
    1004: f"{OPENING} {PASSAGE}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(text for text, *_ in LABELLED_TEXTS)) | INJECTED_DOCUMENTS
    pq.write_table(
        corpus.build_documents_table(list(texts.values()), list(texts)),
        path / "documents.parquet",
    )
    label_rows = [
        (doc_id, *labels) for doc_id, (_, *labels) in enumerate(LABELLED_TEXTS[:300])
    ]
    pq.write_table(corpus.build_labels_table(label_rows), path / "labels.parquet")
    return str(path)


def test_removes_injected_defects_and_preserves_clean_documents(spark, folder):
    chunks = collect_records(
        corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece")
    )
    tokens_by_doc = {}
    for row in chunks:
        tokens_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }

    clean_texts = {
        i: text
        for i, (text, quality, toxic) in enumerate(LABELLED_TEXTS)
        if quality and not toxic
    }
    assert decoded_texts == clean_texts | {
        1002: INJECTED_DOCUMENTS[1002],
        1004: f"{OPENING} ",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_dirty_and_empty_input(spark, folder, name, stage):
    df = corpus.create_dirty_documents(spark, ORIGINAL, OPENING)
    result_df = stage(spark, df, folder)
    assert {1, 2} <= {row["doc_id"] for row in collect_records(result_df)}
    assert result_df.columns == df.columns or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, df.limit(0), folder).count() == 0
