from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fxtally.llm import word_classes
from fxtally.llm.language_model import LanguageModel, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)

END = "\n"
GRAMMAR = [
    ["the", "a", "my"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sleeps", "eats"],
    ["here", "today"],
]


def generate_sentences(rng: Random, count: int) -> str:
    return " ".join(
        rng.choice(part_of_speech) for _ in range(count) for part_of_speech in GRAMMAR
    )


def get_word_classes(model: LanguageModel, words: list[str]) -> list[int]:
    return model.bigrams.class_of[
        model.bigrams.lexicon.look_up(pa.array(words, pa.string()))[0]
    ].tolist()


@pytest.fixture(scope="module")
def training() -> list[str]:
    rng = Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_sentences(rng, 5)} {' '.join(generate_words(rng, 6))}"
            for _ in range(200)
        ),
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> LanguageModel:
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(training), (999, "x" * 100 + " " + "x" * 100)])
    )
    return train_language_model(docs, classes=8, clustered_words=20, frequent_words=60)


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = Random(2)
    docs = documents(
        spark, [(doc_id, generate_sentences(rng, 8)) for doc_id in range(100)]
    )
    model = train_language_model(docs, classes=5, sweeps=4)
    assert sorted(
        sorted(set(get_word_classes(model, part_of_speech)))
        for part_of_speech in GRAMMAR
    ) == [[1], [2], [3], [4]]

    text = generate_sentences(rng, 8)
    eval_df = documents(spark, [(1, text), (2, " ".join(text.split()[::-1]))])
    original_row, reversed_row = model.score(eval_df).sort("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < original_row.score
    assert original_row.perplexity < 3.5


def test_scores_match_per_word_reference(spark, either_plan, model, training):
    tokenized_docs = [split_words(text) for text in training] + [["x" * 100] * 2]
    word_counts = Counter(word for words in tokenized_docs for word in [*words, END])
    bigram_counts = Counter(
        bigram
        for words in tokenized_docs
        for bigram in pairwise([0, *get_word_classes(model, words), 0])
    )
    assert {
        bigram: model.bigrams.counts[bigram] for bigram in bigram_counts
    } == bigram_counts
    assert (model.bigrams.tokens, model.bigrams.types) == (
        word_counts.total(),
        len(word_counts),
    )
    assert len(model.bigrams.lexicon.words) <= 60 < len(word_counts)

    rng = Random(3)
    texts = [
        *training[:40],
        "X" * 100,
        "never seen",
        " ".join(generate_words(rng, 50_000)),
    ]
    rows = [*enumerate(texts), (None, texts[20]), (20, texts[20])]
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    transitions = model.bigrams.transitions()
    for row in scored_rows:
        words = split_words(dict(rows)[row.doc_id])
        token_counts = [word_counts[token] for token in [*words, END]]
        unit_ids = model.bigrams.lexicon.look_up(pa.array(words, pa.string()))[0]
        expected_score = np.log10(
            model.bigrams.emissions(unit_ids, np.array(token_counts[:-1]))
        ).sum()
        expected_score += sum(
            log10(transitions[bigram])
            for bigram in pairwise([0, *get_word_classes(model, words), 0])
        )
        expected_base_score = sum(
            log10((count + 0.1) / (word_counts.total() + 0.1 * (len(word_counts) + 1)))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (expected_base_score, expected_score), rel=1e-10
        )


def test_probabilities_are_normalized_and_reserve_mass_for_unseen_words(model):
    vocabulary = model.word_counts.toArrow().combine_chunks()
    bigrams = model.bigrams
    unit_ids = bigrams.lexicon.look_up(vocabulary["word"].chunk(0))[0]
    seen_mass = np.bincount(
        bigrams.class_of[unit_ids],
        bigrams.emissions(unit_ids, vocabulary["count"].to_numpy()),
    )
    assert bigrams.transitions().sum(axis=1) == pytest.approx(1)
    assert seen_mass.max() <= 1 + 1e-12 and 0.3 < seen_mass[1:].min() < 1


def test_reassignment_gain_matches_log_likelihood_change():
    rng = np.random.default_rng(4)
    bigram_counts = rng.integers(0, 9, (12, 12)).astype(float)
    class_ids = rng.integers(0, 4, 12)

    def count_class_bigrams(target_class: int) -> np.ndarray:
        membership = np.eye(4)[[target_class, *class_ids[1:]]]
        return membership.T @ bigram_counts @ membership

    context_counts = [
        *(
            np.bincount(class_ids[1:], counts[1:], 4)
            for counts in (bigram_counts[0], bigram_counts[:, 0])
        ),
        bigram_counts[0, 0],
    ]
    counts_without_word = count_class_bigrams(0)
    class_totals = counts_without_word.sum(axis=1)
    word_classes._update_class_counts(
        counts_without_word, class_totals, 0, *context_counts, -1
    )
    gains = word_classes._likelihood_gains(
        counts_without_word, class_totals, *context_counts
    )
    likelihoods = np.array(
        [
            word_classes.class_log_likelihood(count_class_bigrams(target_class))
            for target_class in range(4)
        ]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_handles_empty_scoring_and_training_input(spark, model):
    assert model.score(documents(spark, [])).count() == 0
    row = (
        train_language_model(documents(spark, []), sweeps=1)
        .score(documents(spark, [(1, "some words")]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert np.isfinite(row.score) and row.score < 0
