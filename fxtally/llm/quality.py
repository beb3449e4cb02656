"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses page metadata. In each round both score the
whole corpus, and each one's high-confidence predictions become pseudo-labels for the other. Both
classifiers, and the model that combines them, are calibrated out-of-fold on ground-truth labels.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil, log
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    as_matrix,
    iter_chunks,
    map_chunks,
    matrix_to_list_array,
    distribute_library,
)
from fxtally.llm.columns import doc_id, text_or_empty
from fxtally.llm.labelled import labelled_sample
from fxtally.llm.logistic import LinearModel, fit_dense, sigmoid
from fxtally.llm.quality_views import metadata_view, text_view
from fxtally.llm.sampling import is_sample_candidate
from fxtally.workspace import ParquetCheckpointer

_VIEW_COLUMNS = ("text_view", "metadata_view")
_SCORE_COLUMNS = ("text_score", "metadata_score", "score")
_FEATURES_SCHEMA = "doc_id long, lot long, n_words long, text_view array<float>, metadata_view array<float>"
_FOLDS = 3
_PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class QualityModel:
    """One calibrated classifier per view, plus one stacked on their logits. Empty if trained without labels.

    ``taught`` holds the number of pseudo-labels the text and metadata classifiers received in each round.
    """

    views: tuple[LinearModel, ...] = ()
    combined: LinearModel | None = None
    taught: tuple[tuple[int, ...], ...] = ()

    def probabilities(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return each document's probability of good quality under the text, metadata and combined models."""
        text_features, n_words = text_view(docs["text"])
        logits = np.zeros((len(docs), len(_SCORE_COLUMNS)))
        if self.combined:
            logits[:, 0], logits[:, 1] = self.views[0].logits(
                text_features
            ), self.views[1].logits(metadata_view(docs))
            logits[:, 2] = self.combined.logits(logits[:, :2])
        return sigmoid(logits) * (n_words > 0)[:, None]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``text_score``, ``metadata_score``, the combined ``score``, and ``predicted`` (1 if ``score`` >= 0.5).

        Scores the full text without a shuffle. A text that is null or has no words scores 0. A null source
        or language is its own category. Duplicate rows get identical scores. Empty input yields no rows.
        """
        scores = self._scores(docs)
        scored = docs.withColumns(
            {name: scores[i] for i, name in enumerate(_SCORE_COLUMNS)}
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows with a combined score of at least ``min_score``, without adding columns."""
        return docs.filter(
            self._scores(docs)[_SCORE_COLUMNS.index("score")] >= min_score
        )

    def _scores(self, docs: DataFrame) -> Column:
        @F.arrow_udf("array<double>")
        def predict_quality(pages: pa.Array) -> pa.Array:
            chunk_scores = map(
                self.probabilities,
                iter_chunks([pa.RecordBatch.from_struct_array(pages)]),
            )
            return matrix_to_list_array(
                np.vstack([np.empty((0, len(_SCORE_COLUMNS))), *chunk_scores])
            )

        distribute_library(docs.sparkSession)
        return predict_quality(F.struct(*_document_columns()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    confidence: float = 0.95,
    pseudo_labels_per_round: int = 2000,
    max_labelled_rows: int = 10_000,
) -> QualityModel:
    """Co-train a model, seeded with at most ``max_labelled_rows`` documents with a 0/1 ``quality`` in ``labels``.

    All other documents are pseudo-label candidates. One view labels a document for the other if its calibrated
    probability reaches ``confidence`` and the other view does not reach it for the opposite class. Pseudo-labels
    are resampled each round to match the ground-truth class balance, and the limit per view grows by
    ``pseudo_labels_per_round`` each round. Duplicates count once. With no labels, every document that has
    words scores 0.5 and is kept.
    """
    # Duplicate documents hash to the same ``lot``, so they share a fold and are sampled at most once.
    hashed_docs = docs.select(
        doc_id(), F.xxhash64(*_document_columns()).alias("lot"), *_document_columns()
    )
    with ParquetCheckpointer(docs.sparkSession) as checkpointer:
        features = checkpointer.keep(
            map_chunks(hashed_docs, _extract_features, _FEATURES_SCHEMA).filter(
                "n_words > 0"
            )
        )
        labelled = (
            labelled_sample(features, labels, "quality", max_labelled_rows)
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(labelled):
            return QualityModel()
        positive_rate = (pc.sum(labelled["label"]).as_py() + 1) / (len(labelled) + 2)
        fits, pseudo_label_counts = [
            _fit_view(view, labelled, labelled[:0]) for view in _VIEW_COLUMNS
        ], []
        for round_num in range(1, rounds + 1):
            candidates = _pseudo_label_candidates(
                features,
                [model for model, _ in fits],
                labelled["lot"].to_numpy(),
                confidence,
            )
            pseudo_labelled = _sample_pseudo_labels(
                candidates, round_num * pseudo_labels_per_round, positive_rate
            )
            fits = [
                _fit_view(view, labelled, examples)
                for view, examples in zip(_VIEW_COLUMNS, pseudo_labelled)
            ]
            pseudo_label_counts.append(tuple(map(len, pseudo_labelled)))

    # With few labels, the combined model stays close to naive Bayes: the sum of both logits minus the prior log-odds.
    naive_bayes = LinearModel(
        np.ones(len(_VIEW_COLUMNS)), -log(positive_rate / (1 - positive_rate))
    )
    combined = fit_dense(
        np.column_stack([oof_logits for _, oof_logits in fits]),
        labelled["label"].to_numpy(),
        naive_bayes,
    )
    return QualityModel(
        tuple(model for model, _ in fits), combined, tuple(pseudo_label_counts)
    )


def _document_columns() -> list[Column]:
    types = {"source": "string", "lang": "string", "n_chars": "long"}
    return [
        text_or_empty(),
        *(F.col(name).cast(dtype).alias(name) for name, dtype in types.items()),
    ]


def _extract_features(docs: pa.RecordBatch) -> dict:
    text_features, n_words = text_view(docs["text"])
    views = (
        matrix_to_list_array(view.astype(np.float32))
        for view in (text_features, metadata_view(docs))
    )
    return {
        "doc_id": docs["doc_id"],
        "lot": docs["lot"],
        "n_words": n_words,
        **dict(zip(_VIEW_COLUMNS, views)),
    }


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[LinearModel, np.ndarray]:
    """Fit a calibrated classifier on one view and return it with the out-of-fold logits for ``labelled``."""
    examples = pa.concat_tables(
        [table.select([view, "label"]) for table in (labelled, pseudo_labelled)],
        promote_options="default",
    )
    features = as_matrix(examples[view]).astype(np.float64)
    labels = examples["label"].to_numpy()
    fold = np.append(
        labelled["lot"].to_numpy() % _FOLDS, np.full(len(pseudo_labelled), -1)
    )
    sample_weights = np.where(fold < 0, _PSEUDO_LABEL_WEIGHT, 1.0)
    zero_model = LinearModel(np.zeros(features.shape[1]))

    oof_logits = np.zeros((len(features), 1))
    for held_out in (fold == i for i in range(_FOLDS)):
        fold_model = fit_dense(
            features[~held_out],
            labels[~held_out],
            zero_model,
            sample_weights[~held_out],
        )
        oof_logits[held_out, 0] = fold_model.logits(features[held_out])
    calibrator = fit_dense(
        oof_logits[fold >= 0], labels[fold >= 0], LinearModel(np.ones(1))
    )
    model = fit_dense(features, labels, zero_model, sample_weights)
    calibrated = LinearModel(
        model.weights * calibrator.weights[0],
        model.intercept * calibrator.weights[0] + calibrator.intercept,
    )
    return calibrated, calibrator.logits(oof_logits[fold >= 0])


def _pseudo_label_candidates(
    features: DataFrame,
    models: list[LinearModel],
    labelled_hashes: np.ndarray,
    confidence: float,
) -> DataFrame:
    """Return each view's confident ``label`` for unlabelled documents. ``pupil`` is the receiving view's index."""
    threshold = log(confidence / (1 - confidence))

    @F.arrow_udf("array<int>")
    def predict_pseudo_labels(
        hashes: pa.Array, text: pa.Array, metadata: pa.Array
    ) -> pa.Array:
        logits = np.column_stack(
            [
                model.logits(as_matrix(view))
                for model, view in zip(models, (text, metadata))
            ]
        )
        teacher_logits = logits[:, ::-1]
        is_unlabelled = ~np.isin(hashes.to_numpy(), labelled_hashes)
        is_candidate = (
            is_unlabelled[:, None]
            & (np.abs(teacher_logits) >= threshold)
            & (logits * np.sign(teacher_logits) > -threshold)
        )
        return matrix_to_list_array(
            np.where(is_candidate, teacher_logits > 0, -1).astype(np.int32)
        )

    pseudo_labels = F.posexplode(predict_pseudo_labels("lot", *_VIEW_COLUMNS)).alias(
        "pupil", "label"
    )
    return features.select("lot", *_VIEW_COLUMNS, pseudo_labels).filter("label >= 0")


def _sample_pseudo_labels(
    candidates: DataFrame, sample_size: int, positive_rate: float
) -> list[pa.Table]:
    """Sample up to about ``sample_size`` candidates per view, stratified by label, taking the lowest hashes."""
    quotas = [
        ceil(sample_size * (1 - positive_rate)),
        ceil(sample_size * positive_rate),
    ]
    view_indices = range(len(_VIEW_COLUMNS))
    strata = [
        (F.expr(f"pupil = {view_idx} AND label = {label}"), quotas[label])
        for view_idx in view_indices
        for label in (0, 1)
    ]
    counts = candidates.agg(
        *(
            F.approx_count_distinct(F.when(in_stratum, F.col("lot")))
            for in_stratum, _ in strata
        )
    ).first()
    filters = (
        in_stratum & is_sample_candidate(F.col("lot"), count, quota)
        for (in_stratum, quota), count in zip(strata, counts)
    )
    sampled = (
        candidates.filter(reduce(or_, filters))
        .dropDuplicates(["lot", "pupil"])
        .toArrow()
        .sort_by("lot")
    )

    def take_bottom_k(view_idx: int, label: int) -> pa.Table:
        return sampled.filter(
            (pc.field("pupil") == view_idx) & (pc.field("label") == label)
        )[: quotas[label]]

    return [
        pa.concat_tables([take_bottom_k(view_idx, 0), take_bottom_k(view_idx, 1)])
        for view_idx in view_indices
    ]
