"""Document quality classification using co-training (Blum and Mitchell).

One classifier uses document content and the other uses page metadata. Both are first trained on a
bounded sample of the labelled documents. In each round, both score every unlabelled document, and
each passes confident predictions to the other as pseudo-labels. Held-out labelled rows are used to
calibrate and weight the classifiers, so an uninformative view produces few pseudo-labels and has
little effect on the combined score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.batches import build_string_array, to_bytes
from cartwake.llm.logistic import fit_logistic, logit, sigmoid, with_intercept
from cartwake.llm.quality_views import (
    FEATURE_DIMS,
    extract_content_features,
    extract_metadata_features,
)
from cartwake.llm.tables import (
    bounded_sample,
    uniform_hash,
    is_sample_candidate,
    settle,
)

_VIEWS = ("content", "metadata")
_SCORE_FIELDS = ("content_score", "metadata_score", "score")

# Every Nth labelled row is held out for calibration.
_CALIBRATION_INTERVAL = 4

# Content separates the classes well; metadata overfits easily and needs stronger regularization.
_PENALTIES = {"content": 0.01, "metadata": 0.3}


class _Classifier(NamedTuple):
    """Logistic regression on one feature view, with calibration applied to its coefficients."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights / 255 + self.intercept


@dataclass(frozen=True)
class QualityModel:
    """Two calibrated classifiers, their ensemble weights and their pseudo-label counts per round.

    Documents must have `text`, `lang`, `source` and `n_chars`; nulls are treated as empty or 0.
    Rows are scored independently, so duplicate rows get the same scores and ids may be null.
    """

    classifiers: dict[str, _Classifier]
    combination: np.ndarray
    taught: list[dict[str, int]]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return quality probabilities as (doc_id, content_score, metadata_score, score)."""
        return documents.select("doc_id", self._verdict().alias("v")).select(
            "doc_id", "v.*"
        )

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score at least `threshold`, with all columns unchanged."""
        return documents.filter(self._verdict()["score"] >= threshold)

    def _verdict(self) -> Column:
        classifiers = self.classifiers
        ensemble_weights = self.combination

        def predict(
            texts: pa.Array, languages: pa.Array, sources: pa.Array, n_chars: pa.Array
        ) -> pa.Array:
            views = _extract_feature_views(texts, languages, sources, n_chars)
            logits = [classifiers[view].log_odds(views[view]) for view in _VIEWS]
            logits.append(with_intercept(*logits) @ ensemble_weights)
            return pa.StructArray.from_arrays(
                [sigmoid(x).round(9) for x in logits], _SCORE_FIELDS
            )

        return F.arrow_udf(
            predict, ", ".join(f"{name} double" for name in _SCORE_FIELDS)
        )(*_input_columns())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    rounds: int = 3,
    pseudo_labels_per_round: int = 1000,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Co-train a model on `documents`, given `labels` with a `quality` of 0 or 1 per `doc_id`.

    Uses at most `max_labelled` labelled documents, after deduplication. In round r, each view
    pseudo-labels up to r * `pseudo_labels_per_round` documents that reach `min_confidence`,
    preserving the class ratio. Pseudo-labels are reselected every round, so early errors do not
    persist. Null labels are ignored, and conflicting labels resolve to the lower value. With no
    labels, every document scores 0.5.
    """
    resolved_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality") > 0).alias("label")
    )
    features_df = documents.select(
        F.col("doc_id").cast("long"), *_input_columns()
    ).mapInArrow(_featurize_batches, "doc_id long, content binary, metadata binary")
    examples_df = settle(
        features_df.join(resolved_labels, "doc_id", "left")
        .select(*_VIEWS, "label")
        .distinct()
    )
    labelled = bounded_sample(
        examples_df.filter("label IS NOT NULL"), max_labelled
    ).toArrow()
    unlabelled = examples_df.filter("label IS NULL").drop("label")

    is_held_out = np.arange(1, len(labelled) + 1) % _CALIBRATION_INTERVAL == 0
    calibration_set = labelled.filter(is_held_out)
    train_set = labelled.filter(~is_held_out)
    positive_rate = (_to_label_array(labelled).sum() + 1) / (len(labelled) + 2)
    prior = float(logit(positive_rate))
    classifiers = {
        view: _fit_view(view, [train_set], calibration_set, prior) for view in _VIEWS
    }
    pseudo_label_counts = []
    for round_index in range(rounds):
        quota = (round_index + 1) * pseudo_labels_per_round
        quotas = {
            True: math.ceil(quota * positive_rate),
            False: math.ceil(quota * (1 - positive_rate)),
        }
        pseudo_labels = _sample_pseudo_labels(
            unlabelled, classifiers, quotas, min_confidence
        )
        pseudo_label_counts.append(
            {view: len(table) for view, table in pseudo_labels.items()}
        )
        classifiers = {
            student: _fit_view(
                student, [train_set, pseudo_labels[teacher]], calibration_set, prior
            )
            for student, teacher in zip(_VIEWS, reversed(_VIEWS))
        }

    logits = [
        classifiers[view].log_odds(_to_feature_matrix(calibration_set, view))
        for view in _VIEWS
    ]
    # Start by assuming independent views: sum their log-odds and subtract the double-counted prior.
    initial_weights = np.array([1, 1, -prior])
    ensemble_weights = fit_logistic(
        with_intercept(*logits), _to_label_array(calibration_set), initial_weights
    )
    return QualityModel(classifiers, ensemble_weights, pseudo_label_counts)


def _fit_view(
    view: str, train_sets: list[pa.Table], calibration_set: pa.Table, prior: float
) -> _Classifier:
    features = with_intercept(
        np.vstack([_to_feature_matrix(table, view) for table in train_sets]) / 255
    )
    labels = np.concatenate([_to_label_array(table) for table in train_sets])
    initial_weights = np.append(np.zeros(features.shape[1] - 1), prior)
    weights = fit_logistic(features, labels, initial_weights, _PENALTIES[view])
    raw_logits = _Classifier(weights[:-1], weights[-1]).log_odds(
        _to_feature_matrix(calibration_set, view)
    )
    slope, shift = fit_logistic(
        with_intercept(raw_logits), _to_label_array(calibration_set), np.array([1, 0])
    )
    return _Classifier(slope * weights[:-1], slope * weights[-1] + shift)


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, _Classifier],
    quotas: dict[bool, int],
    min_confidence: float,
) -> dict[str, pa.Table]:
    """Sample from each view's high-confidence rows, with the predicted class as `label`.

    A prediction is discarded if the other view is more confident of the opposite class.
    """
    min_logit = logit(min_confidence)

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            view_logits = [
                classifiers[view].log_odds(_to_feature_matrix(batch, view)).round(9)
                for view in _VIEWS
            ]
            for view, logits in zip(_VIEWS, view_logits):
                is_candidate = (np.abs(logits) >= min_logit) & (
                    logits * sum(view_logits) > 0
                )
                tagged_batch = batch.append_column(
                    "teacher", pa.repeat(view, len(batch))
                )
                yield tagged_batch.append_column("label", pa.array(logits > 0)).filter(
                    is_candidate
                )

    schema = "content binary, metadata binary, teacher string, label boolean"
    candidates = unlabelled.mapInArrow(generate_candidates, schema)
    # Downsample within each task first, so the ranking input stays small for any corpus size.
    sample_filter = F.lit(False)
    for teacher, label, count in (
        candidates.groupBy("teacher", "label").count().collect()
    ):
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        sample_filter |= in_stratum & is_sample_candidate(
            uniform_hash(*_VIEWS), quotas[label], count
        )
    stratum_window = Window.partitionBy("teacher", "label").orderBy(
        uniform_hash(*_VIEWS), *_VIEWS
    )
    ranked_df = candidates.filter(sample_filter).withColumn(
        "place", F.row_number().over(stratum_window)
    )
    quota = F.when(F.col("label"), quotas[True]).otherwise(quotas[False])
    sample = ranked_df.filter(F.col("place") <= quota).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("place", "ascending")])
    return {view: sample.filter(pc.field("teacher") == view) for view in _VIEWS}


def _input_columns() -> list[Column]:
    string_columns = [F.col(name).cast("string") for name in ("text", "lang", "source")]
    return [*string_columns, F.col("n_chars").cast("long")]


def _extract_feature_views(
    texts: pa.Array, languages: pa.Array, sources: pa.Array, n_chars: pa.Array
) -> dict[str, np.ndarray]:
    return {
        "content": extract_content_features(texts),
        "metadata": extract_metadata_features(texts, languages, sources, n_chars),
    }


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, *inputs = batch.columns
        packed = [
            build_string_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            ).view(pa.binary())
            for features in _extract_feature_views(*inputs).values()
        ]
        yield pa.record_batch([doc_ids, *packed], ["doc_id", *_VIEWS])


def _to_feature_matrix(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    data, _ = to_bytes(pa.chunked_array(table[view]).combine_chunks())
    return data.reshape(len(table), FEATURE_DIMS[view])


def _to_label_array(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy().astype(float)
