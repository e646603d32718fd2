"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are TF-IDF vectors over learned cue terms, with document frequencies from the whole corpus. A
catch-all term, present in every text, counts all other words. It ensures that texts without cues
have neighbours, and distinguishes a long text with one cue from a short text made up of cues. The
examples are a bounded sample, so their index is sent to every task and scoring needs no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from cartwake.llm.block_max import BlockMaxIndex
from cartwake.llm.cues import select_cues, count_terms, term_counts
from cartwake.llm.logistic import fit_logistic, logit, sigmoid, with_intercept
from cartwake.llm.tables import bounded_sample, settle

_PREDICTION_SCHEMA = (
    "score double, cues array<string>, "
    "evidence array<struct<example_id: long, similarity: double, toxic_share: double>>"
)
_EVIDENCE_NEIGHBOURS = 3

# A neighbour's weight is its squared cosine similarity / (cosine distance + _SMOOTHING).
_SMOOTHING = 0.05

# Weight of the prior (the toxic rate across all examples) in the vote.
_PRIOR_WEIGHT = 0.1


class _LabelledExamples:
    """Deduplicated labelled vectors, each with its total (`copies`) and `toxic` document counts."""

    def __init__(
        self, table: pa.Table, idf: np.ndarray, toxic_share: float, neighbours: int
    ):
        self._idf = idf
        self._toxic_share = toxic_share
        self._neighbours = neighbours
        self.ids, self.copies, self.toxic = (
            table[name].to_numpy() for name in ("doc_id", "copies", "toxic")
        )
        self._own = self.vectors(table["entries"].combine_chunks())
        self._index = BlockMaxIndex(*self._own, term_count=len(idf))

    def vectors(
        self, entries: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert term counts to L2-normalised TF-IDF vectors, as (offsets, terms, weights)."""
        offsets = sizes_to_offsets(entries.value_lengths().to_numpy())
        terms, counts = (field.to_numpy() for field in entries.flatten().flatten())
        weights = (1 + np.log(counts)) * self._idf[terms]
        row_ids = offsets_to_parent_indices(offsets)
        return (
            offsets,
            terms,
            weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids],
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._index.nearest(terms, weights, self._neighbours)

    def vote(self, cosines: np.ndarray, toxic_shares: np.ndarray) -> float:
        """Return the log-odds of the neighbours' distance-weighted vote."""
        weights = cosines**2 / (1 - cosines + _SMOOTHING)
        toxic_weight = weights @ toxic_shares + _PRIOR_WEIGHT * self._toxic_share
        return logit(toxic_weight / (weights.sum() + _PRIOR_WEIGHT))

    def calibration(self) -> np.ndarray:
        """Fit the Platt scaling slope and intercept on leave-one-out votes."""
        offsets, terms, weights = self._own
        samples = []
        for i, (start, stop) in enumerate(pairwise(offsets)):
            query = terms[start:stop], weights[start:stop]
            indices, cosines = self._index.nearest(*query, self._neighbours + 1)
            other_counts = self.copies[indices] - (indices == i)
            top_k = np.flatnonzero(other_counts)[: self._neighbours]
            for label, count in enumerate(
                [self.copies[i] - self.toxic[i], self.toxic[i]]
            ):
                if count:
                    toxic_counts = self.toxic[indices] - label * (indices == i)
                    vote = self.vote(
                        cosines[top_k], toxic_counts[top_k] / other_counts[top_k]
                    )
                    samples.append((vote, label, count))
        votes, labels, counts = np.reshape(samples, (-1, 3)).T
        return fit_logistic(
            with_intercept(votes), labels, np.array([1, 0]), counts=counts
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: cue terms, indexed examples and calibration coefficients.

    A score depends only on the row's `text`, so duplicate rows get equal scores and ids may be
    null. A null or empty text scores like any other text without cues.
    """

    cues: list[str]
    examples: _LabelledExamples
    calibration: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, score, cues, evidence), where `score` is the toxicity probability.

        `cues` lists the cue terms in the text. `evidence` holds the three nearest examples, each
        with its id, cosine similarity and the fraction of its documents labelled toxic.
        """
        return documents.select("doc_id", self._verdict().alias("v")).select(
            "doc_id", "v.*"
        )

    def keep(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter to documents that score below `threshold`, leaving all columns unchanged."""
        return documents.filter(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        model_args = pa.array(self.cues, pa.string()), self.examples, self.calibration

        def score_batch(texts: pa.Array) -> pa.Array:
            return _score_texts(texts, *model_args)

        return F.arrow_udf(score_batch, _PREDICTION_SCHEMA)(_valid_utf8_text())


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    neighbours: int = 10,
) -> ToxicityModel:
    """Fit a model on `documents`, using `labels` (`doc_id`, `toxic` as 0 or 1) for a subset.

    At most `max_examples` labelled documents become examples; document frequencies use all
    documents. Null labels are ignored, and conflicts resolve to the higher label. Ties between
    equidistant examples are broken by cue order. With no labels, every text scores 0.1.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("toxic")).dropna()
    )
    matched_labels = settle(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = settle(bounded_sample(matched_labels, max_examples))
    toxic_count, total_count = sampled_labels.selectExpr(
        "count_if(toxic)", "count(*)"
    ).first()
    toxic_share = (toxic_count + 0.1) / (total_count + 1)

    texts = documents.select(
        F.col("doc_id").cast("long"), _valid_utf8_text().alias("text")
    )
    cues = select_cues(texts.join(F.broadcast(sampled_labels), "doc_id"))
    doc_terms = settle(
        texts.select("doc_id", term_counts("text", cues).alias("entries"))
    )
    unique_examples = (
        doc_terms.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("entries")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.count_if("toxic").alias("toxic"),
        )
    )
    # Sort so that examples with the same cues share blocks, keeping the block-max bounds tight.
    table = unique_examples.orderBy("entries").limit(max_examples).toArrow()
    examples = _LabelledExamples(
        table, _compute_idf(doc_terms, len(cues)), toxic_share, neighbours
    )
    return ToxicityModel(cues, examples, examples.calibration())


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _compute_idf(doc_terms: DataFrame, cue_count: int) -> np.ndarray:
    """Return the smoothed IDF of each cue, followed by that of the catch-all term."""
    doc_count = doc_terms.count()
    doc_frequencies = np.full(cue_count + 1, doc_count)
    for term, count in (
        doc_terms.select(F.inline("entries")).groupBy("term").count().collect()
    ):
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_count) / (1 + doc_frequencies))


def _score_texts(
    texts: pa.Array,
    cues: pa.Array,
    examples: _LabelledExamples,
    calibration: np.ndarray,
) -> pa.Array:
    entries = count_terms(texts, cues)
    offsets, terms, weights = examples.vectors(entries)
    toxic_shares = examples.toxic / examples.copies
    query_to_id = {}
    query_ids = []
    votes = []
    top_matches = []
    for start, stop in pairwise(offsets):
        query = terms[start:stop], weights[start:stop]
        query_ids.append(
            query_to_id.setdefault(
                query[0].tobytes() + query[1].tobytes(), len(query_to_id)
            )
        )
        if query_ids[-1] == len(votes):
            indices, cosines = examples.nearest(*query)
            votes.append(examples.vote(cosines, toxic_shares[indices]))
            top_matches.append(
                (indices[:_EVIDENCE_NEIGHBOURS], cosines[:_EVIDENCE_NEIGHBOURS])
            )

    indices, cosines = map(np.concatenate, zip(*top_matches))
    neighbours = pa.StructArray.from_arrays(
        [examples.ids[indices], cosines, toxic_shares[indices]],
        ["example_id", "similarity", "toxic_share"],
    )
    evidence = build_list_array(
        neighbours, [len(top_indices) for top_indices, _ in top_matches]
    )
    scores = sigmoid(calibration[0] * np.array(votes) + calibration[1]).round(9)
    matched_cues = build_list_array(
        cues.take(terms[terms < len(cues)]), np.diff(offsets) - 1
    )
    columns = [scores[query_ids], matched_cues, evidence.take(query_ids)]
    return pa.StructArray.from_arrays(columns, ["score", "cues", "evidence"])
