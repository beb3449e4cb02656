"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Identity terms for frequently targeted groups appear mostly in toxic training texts, so a naive
classifier learns to flag any mention of them. To reduce this bias, each labelled sentence with an
identity term is paired with a counterfactual about another group, and their logit difference is penalised.

Features are words plus their prefixes and suffixes, which cover inflected forms. Weights are
non-negative, so adding benign text cannot mask a toxic passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_chunks,
    explode_indices,
    to_list_array,
    map_chunks,
    distribute_library,
    sum_by,
    unique_counts,
)
from fxtally.llm.columns import doc_id, text_or_empty
from fxtally.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from fxtally.llm.labelled import labelled_sample
from fxtally.llm.logistic import LinearModel, SparseColumns, fit_paired, sigmoid
from fxtally.workspace import ParquetCheckpointer

_PREFIX_CHARS = range(3, 9)
_SUFFIX_CHARS = 4
_MAX_WORD_LENGTH = 48
_SPARSE_ROW_SCHEMA = "features array<int>, values array<double>"
# A candidate feature must be at least e times as likely to occur in a toxic text as in a clean one.
_MIN_LOG_RATIO = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier with ``features`` of the form ``<word>``, ``<prefix`` or ``suffix>``."""

    features: pa.Array
    linear: LinearModel

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = _feature_values(self.features, texts)
        return sigmoid(
            sum_by(rows, values * self.linear.weights[columns], len(texts))
            + self.linear.intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        Scoring is deterministic, depends only on the text and needs no shuffle. Null or empty text gets
        the minimum score, the same as text with no toxic features. Empty input produces empty output.
        """

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        distribute_library(docs.sparkSession)
        scored_df = docs.withColumn("score", predict_toxicity(text_or_empty()))
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    l1_penalty: float = 1.2,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labelled_rows: int = 20_000,
    max_features: int = 4096,
    max_swaps: int = 50_000,
) -> ToxicityModel:
    """Fit on at most ``max_labelled_rows`` documents that have a 0/1 value of ``toxic`` in ``labels``.

    ``pairing`` weights each counterfactual pair's squared logit difference relative to one document's
    log loss, and ``l1_penalty`` is the L1 regularization strength. Spark selects the ``max_features``
    features most associated with toxicity and groups pairs with identical feature deltas; the
    ``max_swaps`` most frequent deltas are penalised. Without toxic examples, the model flags nothing.
    """
    with ParquetCheckpointer(docs.sparkSession) as checkpointer:
        sample_df, metrics = checkpointer.keep_measured(
            labelled_sample(
                docs.select(doc_id(), text_or_empty()),
                labels,
                "toxic",
                max_labelled_rows,
            ),
            toxic=F.count_if(F.col("label") == 1),
            clean=F.count_if(F.col("label") == 0),
        )
        candidates = (
            _candidate_features(sample_df, metrics["toxic"], metrics["clean"])
            .limit(max_features)
            .toArrow()
        )
        features = candidates["feature"].combine_chunks()
        featurized_df = map_chunks(
            sample_df,
            partial(_extract_features, features),
            f"doc_id long, label int, {_SPARSE_ROW_SCHEMA}",
        )
        examples = featurized_df.toArrow().sort_by("doc_id")
        deltas_df = map_chunks(
            sample_df,
            partial(_counterfactual_deltas, features, IdentitySwapper(identity_terms)),
            _SPARSE_ROW_SCHEMA,
        )
        delta_counts_df = (
            deltas_df.filter(F.size("features") > 0)
            .groupBy("features", "values")
            .count()
        )
        top_deltas = (
            delta_counts_df.orderBy(F.desc("count"), "features", "values")
            .limit(max_swaps)
            .toArrow()
        )

    model = fit_paired(
        _to_sparse_matrix(examples, len(features), np.ones(len(examples))),
        examples["label"].to_numpy(),
        _to_sparse_matrix(
            top_deltas, len(features), np.sqrt(pairing * top_deltas["count"].to_numpy())
        ),
        # Apply a stronger L1 penalty to features that are less discriminative on their own.
        l1_penalty / candidates["log_ratio"].to_numpy(),
    )
    is_active = model.weights > 0
    return ToxicityModel(
        features.filter(is_active),
        LinearModel(model.weights[is_active], model.intercept),
    )


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def _term_features_by_kind(terms: pa.Array) -> list[pa.Array]:
    """Return one array per feature kind, holding each term's feature or null if it does not apply."""
    padded = pc.binary_join_element_wise("<", terms, ">", "")
    lengths = pc.utf8_length(terms)
    word_features = [pc.if_else(pc.less_equal(lengths, _MAX_WORD_LENGTH), padded, None)]
    affixes = [
        (size, pc.utf8_slice_codeunits(padded, 0, size + 1)) for size in _PREFIX_CHARS
    ]
    affixes.append((_SUFFIX_CHARS, pc.utf8_slice_codeunits(padded, -_SUFFIX_CHARS - 1)))
    return word_features + [
        pc.if_else(pc.greater_equal(lengths, size), affix, None)
        for size, affix in affixes
    ]


def _count_occurrences(
    terms: TokenizedTexts, term_feature_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count feature occurrences per text, returning text indices, feature ids and counts."""
    feature_ids = term_feature_ids.fill_null(-1).to_numpy()[terms.index]
    packed_keys, counts = unique_counts(
        terms.owner[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _feature_values(
    features: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix as COO rows, columns and values, with counts scaled to ``log2(1 + count)``."""
    terms = _extract_terms(texts)
    occurrences = [
        _count_occurrences(terms, pc.index_in(term_features, features))
        for term_features in _term_features_by_kind(terms.distinct)
    ]
    rows, columns, counts = map(np.concatenate, zip(*occurrences))
    return rows, columns, np.log2(1 + counts)


def _count_features(docs: pa.RecordBatch) -> dict:
    terms = _extract_terms(docs["text"])
    labels = docs["label"].to_numpy()
    names, toxic_counts, clean_counts = [], [], []
    for encoded in map(pc.dictionary_encode, _term_features_by_kind(terms.distinct)):
        rows, columns, _ = _count_occurrences(terms, encoded.indices)
        names.append(encoded.dictionary)
        toxic_counts.append(sum_by(columns, labels[rows], len(encoded.dictionary)))
        clean_counts.append(sum_by(columns, 1 - labels[rows], len(encoded.dictionary)))
    return {
        "feature": pa.concat_arrays(names),
        "toxic": np.concatenate(toxic_counts),
        "clean": np.concatenate(clean_counts),
    }


def _candidate_features(
    sample_df: DataFrame, num_toxic: int, num_clean: int
) -> DataFrame:
    """Return candidate features with their toxic-to-clean ``log_ratio``, ranked by strength of evidence."""

    def smoothed_log_freq(count_col: str, num_docs: int) -> Column:
        return F.log((F.sum(count_col) + 0.5) / (num_docs + 1))

    counts_df = map_chunks(
        sample_df, _count_features, "feature string, toxic double, clean double"
    )
    log_ratio = smoothed_log_freq("toxic", num_toxic) - smoothed_log_freq(
        "clean", num_clean
    )
    ratios_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("texts"), log_ratio.alias("log_ratio")
    )
    candidates_df = ratios_df.filter(
        (F.col("texts") > 1) & (F.col("log_ratio") >= _MIN_LOG_RATIO)
    )
    return candidates_df.orderBy(
        F.desc(F.col("texts") * (F.col("log_ratio") - _MIN_LOG_RATIO)), "feature"
    )


def _sparse_rows(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> dict:
    """Convert COO entries to per-row feature and value lists, summing duplicates and dropping zeros."""
    packed_keys, inverse = np.unique(rows << 32 | columns, return_inverse=True)
    sums = sum_by(inverse, values, len(packed_keys))
    packed_keys = packed_keys[sums != 0]
    sums = sums[sums != 0]
    offsets = lengths_to_offsets(np.bincount(packed_keys >> 32, minlength=num_rows))
    return {
        "features": to_list_array(packed_keys.astype(np.int32), offsets),
        "values": to_list_array(sums, offsets),
    }


def _extract_features(features: pa.Array, docs: pa.RecordBatch) -> dict:
    sparse_features = _sparse_rows(len(docs), *_feature_values(features, docs["text"]))
    return {"doc_id": docs["doc_id"], "label": docs["label"], **sparse_features}


def _counterfactual_deltas(
    features: pa.Array, swapper: IdentitySwapper, docs: pa.RecordBatch
) -> dict:
    """Return the feature delta (original minus counterfactual) for each sentence with an identity term."""
    terms = _extract_terms(docs["text"])
    is_identity = pc.is_in(
        terms.distinct, pa.array(swapper.terms, pa.string())
    ).to_numpy(zero_copy_only=False)
    identity_texts = docs["text"].filter(terms.total(is_identity) > 0).to_pylist()
    sentences = [
        sentence
        for text in identity_texts
        for pair in swapper.pairs(text)
        for sentence in pair
    ]
    rows, columns, values = _feature_values(features, pa.array(sentences, pa.string()))
    return _sparse_rows(
        len(sentences) // 2, rows // 2, columns, np.where(rows % 2, -values, values)
    )


def _to_sparse_matrix(
    table: pa.Table, num_features: int, row_scales: np.ndarray
) -> SparseColumns:
    rows, _ = explode_indices(pc.list_value_length(table["features"]).to_numpy())
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    return SparseColumns.of(
        (len(table), num_features), rows, columns, values * row_scales[rows]
    )
