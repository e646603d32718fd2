"""Tests for cue selection against a brute-force reference. All texts and insults are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cartwake.llm.cues import select_cues
from tests.rows import collect_records

# A page's toxicity label and the text of each of its copies.
LabelledPage = tuple[bool, list[str | None]]


def examples(spark, pages: list[LabelledPage]):
    rows = [(text, toxic) for toxic, texts in pages for text in texts]
    return spark.createDataFrame(rows, "text string, toxic boolean").repartition(3)


def generate_filler_text(rng: random.Random) -> str:
    return " ".join(f"w{rng.randrange(2000)}" for _ in range(80))


def count_terms(text: str | None) -> Counter:
    words = (text or "").split()
    prefixes = [
        word[:size] + "*" for word in words for size in range(3, 9) if len(word) > size
    ]
    return Counter(words + prefixes)


def least_share(marks: list[bool]) -> float:
    successes, trials = sum(marks), len(marks)
    margin = 3 * math.sqrt(successes * (trials - successes) / max(trials, 1) + 2.25)
    return (successes + 4.5 - margin) / (trials + 9)


def compute_reference_cues(pages: list[LabelledPage]) -> list[str]:
    presence_labels = defaultdict(list)
    repeat_labels = defaultdict(list)
    for toxic, texts in pages:
        max_counts = Counter()
        for text in texts:
            max_counts |= count_terms(text)
        for term, count in max_counts.items():
            presence_labels[term].append(toxic)
            repeat_labels[term] += [toxic] * (count > 1)
    base_rate = (sum(toxic for toxic, _ in pages) + 0.1) / (len(pages) + 1)
    scores = {
        term: max(map(least_share, (presence_labels[term], repeat_labels[term])))
        for term in presence_labels
    }
    selected_terms = [
        term for term in scores if scores[term] > base_rate + (1 - base_rate) / 5
    ]
    return sorted(selected_terms, key=lambda term: (-scores[term], -len(term), term))


def test_cues_match_brute_force_reference(spark):
    rng = random.Random(1)
    # (appended words, toxicity label, page count, copies per page)
    page_specs = [
        ("dolt", True, 20, 1),
        ("oaf", True, 6, 3),
        ("quokka", True, 1, 30),
        ("zebra", True, 8, 1),
        ("zebra", False, 20, 2),
        ("twerp", True, 12, 1),
        ("twerp", False, 1, 50),
        ("zog zog", True, 8, 1),
        ("zog", False, 60, 1),
        ("yak yak", True, 8, 1),
        ("yak yak", False, 30, 1),
        ("", False, 250, 1),
    ]
    pages = [
        (toxic, [f"{generate_filler_text(rng)} {words}"] * copies)
        for words, toxic, count, copies in page_specs
        for _ in range(count)
    ]
    pages += [
        (True, [text, f"{text} nitwit"])
        for text in (generate_filler_text(rng) for _ in range(7))
    ]
    pages += [(False, [None, None, "", " "]), (True, [None, ""])]

    cues = select_cues(examples(spark, pages))
    assert cues == compute_reference_cues(pages)
    assert {"dolt", "oaf", "twerp", "zog", "nitwit"} <= set(cues)
    assert not {"quokka", "zebra", "yak"} & set(cues)


@pytest.mark.parametrize("labels", [[], [False] * 9, [True] * 9, [True, False]])
def test_uninformative_examples_yield_no_cues(spark, labels):
    rng = random.Random(2)
    pages = [(toxic, [f"{generate_filler_text(rng)} dolt"]) for toxic in labels]
    assert select_cues(examples(spark, pages)) == []


def test_terms_only_in_non_toxic_texts_are_not_counted(spark, monkeypatch):
    rng, counted_terms = random.Random(3), set()
    pages = [(True, [f"{generate_filler_text(rng)} dolt"]) for _ in range(10)]
    pages += [
        (False, [f"{generate_filler_text(rng)} quokka"] * copies)
        for copies in (1, 2) * 30
    ]
    examples_df = examples(spark, pages)
    map_in_arrow = type(examples_df).mapInArrow

    def spy_map_in_arrow(*args):
        result_df = map_in_arrow(*args)
        counted_terms.update(row.get("term") for row in collect_records(result_df))
        return result_df

    monkeypatch.setattr(type(examples_df), "mapInArrow", spy_map_in_arrow)
    assert "dolt" in select_cues(examples_df)
    assert "dolt" in counted_terms and "quokka" not in counted_terms


def test_builds_one_sketch_per_distinct_text_without_shuffling_sketches(
    spark, monkeypatch, capsys
):
    rng, collected_counts = random.Random(4), []
    examples_df = examples(
        spark, [(False, [generate_filler_text(rng)] * copies) for copies in (1, 2, 30)]
    )
    to_arrow = type(examples_df).toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        if "sketch" in df.columns:
            df.explain("formatted")
            collected_counts.extend(table["count"].to_pylist())
        return table

    monkeypatch.setattr(type(examples_df), "toArrow", spy_to_arrow)
    select_cues(examples_df)
    assert sorted(collected_counts) == [1, 2, 30]
    assert not re.search(r"\) Exchange\nInput .*sketch#", capsys.readouterr().out)
