"""Tests for Merkle tree hashing, similarity and change detection."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartwake.llm.merkle import (
    find_changed_paragraphs,
    fingerprint_documents,
    tree_similarity,
    merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    create_dirty_documents,
)
from tests.rows import to_multiset


def reference_merkle_root(text: str | None) -> str:
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += digest("paragraph", line)
        if not line or digest("paragraph", line) < "2":
            sections.append("")
    return digest(
        "document",
        "".join(digest("section", section) for section in sections if section),
    )


def test_roots_match_if_and_only_if_texts_match(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "ab",
        prose(rng, 900_000),
    ]
    results = collect_by_id(
        fingerprint_documents(documents(spark, texts)).select("doc_id", "tree.root")
    )
    roots = [results[doc_id]["root"] for doc_id in range(len(texts))]
    assert roots == [reference_merkle_root(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_similarity_is_length_weighted_sentence_overlap(spark):
    cases = [
        ("aaaa.bb\ncc", "aaaa.bb\ncc", 1),
        ("aaaa.bb\ncc", "aaaa.bb\ndd", 6 / 8),
        ("aaaa.bb", "aaaa.bbbbbb", 8 / 16),
        ("aaaa", "bbbb", 0),
        (None, "", 1),
        ("", "...", 0),
    ]
    pairs_df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    trees_df = pairs_df.select(merkle_tree("a").alias("a"), merkle_tree("b").alias("b"))
    similarities = [
        row[0]
        for row in trees_df.select(tree_similarity(F.col("a"), F.col("b"))).collect()
    ]
    assert similarities == pytest.approx([case[2] for case in cases])


def test_tree_diff_finds_changed_paragraphs(spark):
    lines = [f"paragraph {i}" for i in range(200)]
    edited = [*lines[:10], "inserted", *lines[10:150], "rewritten", *lines[151:]]
    before_df = documents(spark, ["\n".join(lines), "same", "gone"], [1, 2, 3])
    after_df = documents(spark, ["\n".join(edited), "same", None], [1, 2, 4])
    changes_df = find_changed_paragraphs(
        fingerprint_documents(before_df), fingerprint_documents(after_df)
    )
    expected = [(1, "added", 10), (1, "removed", 150), (1, "added", 151)]
    expected += [(3, "removed", 0), (4, "added", 0)]
    assert to_multiset(changes_df, "doc_id", "change", "paragraph") == to_multiset(
        expected
    )
    old, new = (
        collect_by_id(fingerprint_documents(df))[1]["tree"]["sections"]
        for df in (before_df, after_df)
    )
    assert (
        len(
            {section["digest"] for section in old}
            - {section["digest"] for section in new}
        )
        <= 3
        < len(old)
    )


def test_handles_dirty_and_empty_input(spark):
    trees_df = fingerprint_documents(create_dirty_documents(spark, "a", "b"))
    assert trees_df.count() == 6
    assert find_changed_paragraphs(trees_df, trees_df).count() == 0
    removed_df = find_changed_paragraphs(
        trees_df, fingerprint_documents(documents(spark, []))
    )
    assert to_multiset(removed_df) == to_multiset(
        [(1, "removed", 0, 0), (2, "removed", 0, 0)]
    )
