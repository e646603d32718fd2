"""Tests comparing substring deduplication with a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from cartwake.llm import doubling
from cartwake.llm.substrings import (
    find_longest_repeats,
    remove_repeats,
    deduplicate_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    create_dirty_documents,
    split_words,
)


def reference_deduplicate_substrings(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def make_repetitive_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    passage = split_words(prose(rng, 90))
    texts = [*EDGE_CASE_TEXTS, "echo " * 300, "tick tock " * 40]
    for size in (4, 9, 19, 20, 21, 39, 60, 90, 90):
        texts.append(f"{prose(rng, 30)} {'\t'.join(passage[:size])}\n{prose(rng, 5)}")
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(6)]
    return dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts) + 2), [*texts, *texts[-2:]])
    )


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 99), (13, 99), (20, 99), (20, 2), (50, 3)]
)
def test_removes_only_later_occurrences_of_each_window(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(doubling, "MOST_PARCELS_PER_BUCKET", fan_out)
    texts = make_repetitive_corpus()
    results = collect_by_id(
        remove_repeats(documents(spark, list(texts.values()), list(texts)), window)
    )
    assert {
        key: split_words(row["text"]) for key, row in results.items()
    } == reference_deduplicate_substrings(texts, window)
    for doc_id, row in results.items():
        assert row["n_words"] == len(split_words(texts[doc_id]))
        assert row["n_removed"] == row["n_words"] - len(split_words(row["text"]))
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["spans"]
        )
        assert row["n_removed"] or row["text"] == texts[doc_id]


def test_keeps_frequent_passage_only_in_first_document(spark):
    rng = random.Random(2)
    passage = prose(rng, 25)
    texts = [f"own{doc_id} {passage} end{doc_id}" for doc_id in range(3000)]
    texts.append(f"{prose(rng, 900_000)} {passage}")
    results = collect_by_id(remove_repeats(documents(spark, texts)))
    assert Counter(row["n_removed"] for row in results.values()) == {0: 1, 25: 3000}
    assert (results[0]["text"], results[7]["text"]) == (texts[0], "own7 end7")


def test_preserves_columns_and_whitespace_of_dirty_input(spark):
    df = create_dirty_documents(spark, "a b c", "x\n\na b c\ty  z")
    deduplicated_df = deduplicate_text(df, window=3)
    assert deduplicated_df.columns == df.columns
    assert {
        doc_id: (row["text"], row["spans"])
        for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {
        1: ("a b c", "extra"),
        2: ("x\n\ny  z", "extra"),
    }


def test_prefix_doubling_continues_until_no_repeats_remain(spark):
    rng = random.Random(3)
    long_text = prose(rng, 170)
    short_text = prose(rng, 12)
    texts = [
        long_text,
        f"again {long_text}",
        f"{short_text} and {short_text}",
        prose(rng, 50),
        None,
    ]
    results = collect_by_id(find_longest_repeats(documents(spark, texts)))
    assert [results[doc_id]["repeat_words"] for doc_id in range(5)] == [
        160,
        160,
        10,
        0,
        0,
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "too short"]])
def test_input_without_full_windows_is_unchanged(spark, texts):
    results = collect_by_id(remove_repeats(documents(spark, texts)))
    assert [results[doc_id]["text"] for doc_id in sorted(results)] == texts
