"""Tests for the built-in corpus jobs on the stored test datasets."""

import duckdb
import pytest

from cartwake.llm import jobs, jobs_sql
from cartwake.llm.tables import read_table
from tests.rows import to_multiset


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (jobs.repeated_passage_removal, "documents", jobs_sql.WORDS_LEFT_AFTER_REPEATS),
        (jobs.nearest_embeddings, "embeddings", jobs_sql.TOP_INNER_PRODUCTS),
    ],
    ids=["repeats", "search"],
)
def test_job_matches_reference_sql(spark, stored_tables, job, table, statement):
    sf_dir = stored_tables / "sf0.01"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    result_df = job(spark, str(sf_dir))
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("job", "is_right"),
    [
        (jobs.quality_scores, "keep = (quality = 1)"),
        (jobs.toxicity_scores, "predicted = toxic"),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_accuracy_on_held_out_labels(spark, stored_tables, job, is_right):
    sf_dir = str(stored_tables / "sf0.1")
    labels_df = read_table(spark, sf_dir, "labels")
    held_out_df = job(spark, sf_dir).filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.97


def test_decoding_restores_every_stored_text(spark, stored_tables):
    sf_dir = str(stored_tables / "sf0.001")
    expected_df = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "sha2(text, 256)"
    )
    assert to_multiset(
        jobs.token_round_trip(spark, sf_dir), "doc_id", "decoded_sha256"
    ) == to_multiset(expected_df)


def test_packing_wastes_under_one_percent(spark, stored_tables):
    packed_df = jobs.sequence_packing(spark, str(stored_tables / "sf0.01"))
    token_count, sequence_count = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert token_count > 0.99 * sequence_count * jobs.SEQUENCE_TOKENS
