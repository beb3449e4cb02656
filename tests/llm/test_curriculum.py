from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from fxtally.llm.curriculum import plan_curriculum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, settings

FIVE_TWO_ONE = [(5, 5), (2, 2), (1, 1)]


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark, either_plan):
    # Weights in code point order: "Z" 5, "a" 2, "é" 1, null 5. Of 1,500 words, "Z" is capped at 200, then null at 400.
    doc_counts = {"a": 40, "é": 30, "Z": 10, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_prose(Random(doc_id), 10), source)
        for doc_id, source in enumerate(sources)
    ]
    plan = plan_curriculum(documents(spark, rows), FIVE_TWO_ONE, 1.5, 2).plan
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    assert row_multiset(totals) == row_multiset(
        [
            ("Z", 100, 200, 200),
            ("a", 400, 600, 600),
            ("é", 300, 300, 300),
            (None, 200, 400, 400),
        ]
    )
    assert {row.taken for row in plan.filter("source = 'a'").collect()} == {10, 20}


def test_training_order_follows_schedules_and_positions_track_word_offsets(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_prose(rng, rng.randrange(5, 30)), "ab"[doc_id % 2])
        for doc_id in range(1200)
    ]
    rows.append((5000, "not in the mix", "c"))
    curriculum = plan_curriculum(
        documents(spark, rows), {"a": (2, 1, 0), "b": (0, 1, 2)}, budget=0.8
    )
    ordered = curriculum.in_training_order(with_position=True).collect()
    word_counts = [len(split_words(row.text)) for row in ordered]
    assert all(
        abs(row.position - offset) < 60
        for row, offset in zip(ordered, accumulate(word_counts, initial=0))
    )

    word_sources = [
        row.source
        for row, word_count in zip(ordered, word_counts)
        for _ in range(word_count)
    ]
    quarter_size = len(word_sources) // 4
    proportions = [
        word_sources[i * quarter_size : (i + 1) * quarter_size].count("b")
        / quarter_size
        for i in range(4)
    ]
    assert proportions == pytest.approx([1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01)
    assert "c" not in word_sources


def test_source_is_excluded_while_its_weight_is_zero(spark):
    rows = [(doc_id, "four words of text", "ab"[doc_id % 2]) for doc_id in range(400)]
    curriculum = plan_curriculum(
        documents(spark, rows), {"a": (1, 1, 1, 1), "b": (3, 0, 0, 3)}
    )
    sources = "".join(row.source for row in curriculum.in_training_order().collect())
    assert Counter(sources) == {"a": 200, "b": 200}
    assert sources[168:232] == "a" * 64


def test_truncating_last_document_meets_target_with_edge_case_rows(spark, either_plan):
    rows = [
        (doc_id, text, ("a", None)[doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id here", "a"),
        (40, generate_prose(Random(2), 50_000), "b"),
        (41, "said twice", "b"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[-1]]))
    curriculum = plan_curriculum(docs, FIVE_TWO_ONE, 1.5, 2, whole_documents=False)
    assert row_multiset(curriculum.plan.select("doc_id", "size")) == row_multiset(
        [(row[0], len(split_words(row[1]))) for row in rows]
    )
    source_totals = curriculum.plan.groupBy("source", "target").sum("taken").collect()
    assert all(round(target) == total for _, target, total in source_totals)

    ordered = curriculum.in_training_order()
    word_counts = Counter()
    texts_by_id = {row[0]: row[1] for row in rows}
    assert ordered.columns == docs.columns
    for row in ordered.collect():
        assert texts_by_id[row.doc_id].startswith(row.text) and (
            row.n_chars,
            row.position,
        ) == (len(row.text), "own")
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == {
        row.doc_id: row.taken for row in curriculum.plan.filter("taken > 0").collect()
    }


def test_training_order_depends_on_seed_but_not_partitioning(spark):
    rng = Random(3)
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(rng, doc_id % 17), f"s{doc_id % 40}")
            for doc_id in range(400)
        ],
    )

    def get_ordered_ids(df, **options) -> list[int]:
        curriculum = plan_curriculum(df, FIVE_TWO_ONE, 1.5, 2, **options)
        return [row.doc_id for row in curriculum.in_training_order().collect()]

    baseline_ids = get_ordered_ids(docs)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.enabled": "false"},
    ):
        assert get_ordered_ids(docs.repartition(5)) == baseline_ids
    assert get_ordered_ids(docs, seed=1) != baseline_ids


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_empty_curriculum(spark, rows):
    curriculum = plan_curriculum(documents(spark, rows), FIVE_TWO_ONE, 1.5, 2)
    assert row_multiset(curriculum.plan.select("target", "taken")) == row_multiset(
        [(0, 0)] * len(rows)
    )
    assert curriculum.in_training_order().count() == 0


@pytest.mark.parametrize("schedules", [[], [(1,)], [(1, 1), (1, 1, 1)], [(1, -1)]])
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="schedules"):
        plan_curriculum(documents(spark, []), schedules)
