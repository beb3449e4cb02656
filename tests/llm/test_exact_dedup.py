from collections import defaultdict
from random import Random

import pytest

from fxtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, settings

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    keep_ids = {
        text: max(filter(lambda x: x is not None, ids), default=None)
        for text, ids in groups.items()
    }
    return [
        (member_id, keep_ids[text], len(ids), member_id == keep_ids[text])
        for text, ids in groups.items()
        for member_id in ids
    ]


def test_distinguishes_texts_with_shared_blocks(spark, either_plan):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["ab", "AB", "ba", "a"], k=rng.randrange(8)))
        for _ in range(400)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == row_multiset(
        reference_exact_dedup(rows)
    )


def test_handles_nearly_identical_long_texts_and_large_duplicate_groups(spark):
    long_text = generate_prose(Random(2), 100_000)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text[:-1],
        long_text[:300_000] + "x" + long_text[300_001:],
    ]
    rows = list(enumerate(texts + [long_text[:700]] * 1000))
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=1 << 16)
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == row_multiset(
        reference_exact_dedup(rows)
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, "B"),
        (2, "c"),
        (2, "c"),
        (3, "d"),
        (3, "e"),
        (4, "E"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert row_multiset(
        find_exact_duplicates(docs).select(*RESULT_COLUMNS)
    ) == row_multiset(reference_exact_dedup(rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [(None, "a"), (1, "B"), (2, "c"), (3, "d"), (4, "E")]
    )


def test_identities_are_independent_of_partitioning(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    expected = row_multiset(
        find_exact_duplicates(docs, block_bytes=32).select("doc_id", "identity")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            row_multiset(
                find_exact_duplicates(docs.repartition(3), block_bytes=32).select(
                    "doc_id", "identity"
                )
            )
            == expected
        )


def test_handles_empty_input_and_rejects_invalid_block_size(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="block_bytes"):
        find_exact_duplicates(documents(spark, []), block_bytes=0)
