"""Tests for the toxicity and quality classifiers. All texts and insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fxtally.llm.identity_terms import IdentitySwapper
from fxtally.llm.labelled import labelled_sample
from fxtally.llm.logistic import LinearModel, fit_dense, sigmoid
from fxtally.llm.quality import train_quality_model
from fxtally.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df

INSULTS = ["snarkwit", "snarkwits", "grubnose", "dunderplonk"]


def generate_comment(rng: Random, *extra_words: str) -> str:
    words = generate_words(rng, rng.randrange(10, 40)) + list(extra_words)
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def biased(spark) -> tuple:
    """Build a dataset where two identity terms occur in most toxic comments, insult or not, and in no clean ones."""
    rng = Random(1)
    toxic = [
        generate_comment(rng, rng.choice(INSULTS), rng.choice(["gay", "muslims", ""]))
        for _ in range(150)
    ]
    toxic += [generate_comment(rng, rng.choice(["gay", "muslims"])) for _ in range(40)]
    clean = [
        generate_comment(rng, rng.choice(["straight", "christians", "", ""]))
        for _ in range(800)
    ]
    labels = [
        (doc_id, None, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    return documents(spark, list(enumerate(toxic + clean))), create_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def toxicity(biased) -> ToxicityModel:
    return train_toxicity_model(with_conflicting_columns(biased[0]), biased[1])


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(
    biased, toxicity
):
    baseline_model = train_toxicity_model(*biased, pairing=0)
    neutral = pa.array(["My neighbours are Muslims.", "She is gay."])
    swapped = pa.array(["My neighbours are Christians.", "She is straight."])
    assert baseline_model.probabilities(neutral).min() > 0.5
    assert toxicity.probabilities(neutral).max() < 0.15
    assert toxicity.probabilities(neutral) == pytest.approx(
        toxicity.probabilities(swapped), abs=0.03
    )
    assert (
        toxicity.probabilities(
            pa.array(["You GRUBNOSE!", "So snarkwitted,really", "gay dunderplonk"])
        ).min()
        > 0.5
    )


def test_toxicity_model_handles_edge_cases_and_insult_at_end_of_long_text(
    spark, toxicity
):
    long_text = generate_prose(Random(2), 300)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "grubnose"),
        (50, "so " * 500_000 + "grubnose"),
        (51, long_text),
        (51, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = toxicity.score(docs)
    assert scored.columns == docs.columns
    assert row_multiset(scored.select("doc_id", "predicted")) == row_multiset(
        [(row[0], int(row[0] in (None, 50))) for row in rows]
    )
    assert scored.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert toxicity.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 1, 0), (2, None, None), (None, 0, 1), (99, 0, 1)]]
)
def test_nothing_is_flagged_or_dropped_without_toxic_or_low_quality_examples(
    spark, labels
):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    labels = create_df(spark, LABELS_SCHEMA, labels)
    assert (
        train_toxicity_model(docs, labels).score(docs).where("predicted = 1").count()
        == 0
    )
    assert train_quality_model(docs, labels, rounds=1).keep_good(docs).count() == 2


def test_identity_swaps_stay_within_group_and_preserve_other_words():
    swapper = IdentitySwapper([("Cats", "dogs"), ("old", "young")])
    pairs = list(swapper.pairs("Old cats sleep. Bold ones do not!\nDogs bark"))
    assert pairs == [("old cats sleep", "young dogs sleep"), ("dogs bark", "cats bark")]
    with pytest.raises(ValueError, match="single words"):
        IdentitySwapper([("two words", "one")])


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(i % 60, f"text {i}") for i in range(90)]).select(
        "doc_id", "text"
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [(i % 100, None, i // 100) for i in range(150)]
    )
    sample = labelled_sample(docs, labels, "toxic", 25).collect()
    assert row_multiset(
        labelled_sample(docs.repartition(7), labels, "toxic", 25)
    ) == row_multiset(sample)
    assert len(sample) == 25
    for row in sample:
        assert row.text == min(f"text {i}" for i in range(row.doc_id, 90, 60))
        assert row.label == (row.doc_id < 50)


def generate_low_quality_text(rng: Random) -> str:
    words = generate_words(rng, rng.randrange(30, 200))
    all_caps = " ".join(f"{word.upper()}!!" for word in words[:20] * 4)
    repeated = " ".join([words[0]] * len(words))
    return rng.choice([all_caps, repeated, " | ".join(words), "### ".join(words)])


@pytest.fixture(scope="module")
def crawl() -> list[tuple]:
    """Build a crawl where every fourth page is low quality, mostly from a single source."""
    rng = Random(3)
    good = [
        (
            generate_prose(rng, rng.randrange(30, 200)),
            rng.choice(["news", "wiki", None]),
        )
        for _ in range(600)
    ]
    bad = [
        (generate_low_quality_text(rng), rng.choice(["farm"] * 9 + ["news"]))
        for _ in range(200)
    ]
    return [(doc_id, *(good if doc_id % 4 else bad).pop()) for doc_id in range(800)]


@pytest.fixture(scope="module")
def quality(spark, crawl):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0), None) for doc_id in range(80)],
    )
    docs = documents(
        spark,
        [
            *crawl,
            *enumerate(EDGE_CASE_TEXTS, 1000),
            (None, "no id"),
            crawl[0],
            crawl[500],
        ],
    )
    return train_quality_model(
        with_conflicting_columns(docs), labels, pseudo_labels_per_round=100
    )


def test_co_training_adds_pseudo_labels_and_classifies_unlabelled_pages(
    spark, crawl, quality
):
    assert len(quality.taught) == 3 and min(map(min, quality.taught)) > 50
    assert all(
        last_count > first_count
        for first_count, last_count in zip(quality.taught[0], quality.taught[-1])
    )
    scored = quality.score(documents(spark, crawl[80:])).toPandas()
    is_good = scored.doc_id % 4 > 0
    assert ((scored.text_score >= 0.5) == is_good).mean() > 0.98
    assert ((scored.metadata_score >= 0.5) == is_good).mean() > 0.95
    assert (scored.predicted == is_good).mean() > 0.99
    assert scored.score.mean() == pytest.approx(0.75, abs=0.02)


def test_duplicate_documents_do_not_affect_pseudo_labels(spark, crawl):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0), None) for doc_id in range(80)],
    )
    duplicates = [(1000 + i, *crawl[400 + i % 2][1:]) for i in range(20_000)]
    baseline_model, model_with_duplicates = (
        train_quality_model(
            documents(spark, rows), labels, rounds=1, pseudo_labels_per_round=40
        )
        for rows in (crawl, crawl + duplicates)
    )
    assert (
        model_with_duplicates.taught == baseline_model.taught
        and min(baseline_model.taught[0]) >= 40
    )
    assert model_with_duplicates.views[0].weights == pytest.approx(
        baseline_model.views[0].weights
    )


def test_quality_model_handles_edge_cases(spark, quality):
    rng = Random(4)
    good = [
        (None, generate_prose(rng, 80), None),
        (1, generate_prose(rng, 200_000), "new"),
        (2, "Ba de fi go.", "news"),
    ]
    bad = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, generate_prose(rng, 200) + " SPAM!!" * 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, [*good, good[2], *bad]))
    assert quality.score(docs).columns == [
        *docs.columns,
        "text_score",
        "metadata_score",
    ]
    assert row_multiset(
        quality.keep_good(docs).select("doc_id", "score")
    ) == row_multiset([(doc_id, "own") for doc_id in (None, 1, 2, 2)])
    scored_edge_cases = quality.score(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    )
    assert scored_edge_cases.where("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        train_quality_model(docs.limit(0), create_df(spark, LABELS_SCHEMA, [(1, 1, 0)]))
        .score(docs.limit(0))
        .count()
        == 0
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(5)
    true_model = LinearModel(np.array([2.0, -1.0, 0.0]), 0.5)
    features = rng.standard_normal((20_000, 3))
    fitted = fit_dense(
        features,
        rng.random(len(features)) < sigmoid(true_model.logits(features)),
        LinearModel(np.zeros(3)),
    )
    assert [*fitted.weights, fitted.intercept] == pytest.approx(
        [2, -1, 0, 0.5], abs=0.08
    )
