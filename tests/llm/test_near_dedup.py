from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fxtally.llm import linking
from fxtally.llm.components import connected_components, local_components
from fxtally.llm.minhash import BitMinHash, shingle_sets
from fxtally.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fxtally.workspace import ParquetCheckpointer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, create_df

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingles_by_id = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left_shingles), (right_id, right_shingles) in combinations(
            shingles_by_id.items(), 2
        )
        if left_shingles
        and 100 * len(left_shingles & right_shingles)
        >= 75 * len(left_shingles | right_shingles)
    ]
    component_ids = find_connected_components(list(shingles_by_id), edges)
    return [
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles_by_id
    ]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> str:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def assign_random_ids(rng: Random, texts: list[str]) -> list[tuple]:
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def test_matches_brute_force_near_similarity_threshold(spark, either_plan):
    rng, texts = Random(1), list(EDGE_CASE_TEXTS)
    for _ in range(25):
        words = generate_words(rng, rng.randrange(40, 200))
        texts += [
            replace_random_words(rng, words, rng.randrange(6))
            for _ in range(rng.randrange(1, 7))
        ]
    unique_words = [f"w{i}" for i in range(400)]
    overlapping_texts = [
        " ".join(unique_words[start : start + 74]) for start in range(0, 300, 10)
    ]
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a b c",
        "A  b\nC",
        "a b c d",
    ]
    rows = assign_random_ids(rng, texts + overlapping_texts + boundary_texts)
    assert row_multiset(
        find_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS)
    ) == row_multiset(by_brute_force(rows))


def test_splitting_large_groups_into_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(linking, "_BLOCK_ROWS", 8)
    monkeypatch.setattr(linking, "_STRAY_BLOCK_ROWS", 16)
    rng = Random(2)
    words = generate_words(rng, 150)
    texts = [
        replace_random_words(rng, words, rng.choice((1, 2, 3, 4, 5)))
        for _ in range(250)
    ]
    rows = assign_random_ids(rng, texts + ["the same few words again and again"] * 300)
    expected = by_brute_force(rows)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 200
    assert row_multiset(
        find_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS)
    ) == row_multiset(expected)


def test_compares_long_texts_without_truncation(spark):
    rng = Random(3)
    prefix, first_suffix, second_suffix = (
        generate_words(rng, 60_000) for _ in range(3)
    )
    rows = [
        (1, " ".join(prefix + first_suffix)),
        (2, " ".join(prefix + second_suffix)),
        (3, replace_random_words(rng, prefix + first_suffix, 1000)),
    ]
    assert row_multiset(
        find_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS)
    ) == row_multiset(by_brute_force(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (9, "A B"),
        (6, None),
        (7, ""),
        (8, "other words"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "node")) == row_multiset(
        [(doc_id, "own") for doc_id in (None, 5, 6, 7, 8)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize(("common", "own"), [(0, 50), (6, 1), (300, 50), (100, 0)])
def test_minhash_estimates_are_unbiased_and_within_standard_error(bits, common, own):
    minhash = BitMinHash(bits=bits)
    rng = np.random.default_rng(4)
    errors = []
    similarity = common / (common + 2 * own)
    for _ in range(200):
        hashes = rng.integers(0, 2**63, common + 2 * own, np.uint64)
        left_signature, right_signature = minhash.pack(
            minhash.minima([hashes[: common + own], hashes[own:]])
        )
        errors.append(minhash.estimate(left_signature, right_signature) - similarity)
    assert left_signature.nbytes == 256 * bits // 8
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) <= 1.2 * minhash.standard_error(similarity)


def test_shingle_set_sizes_match_reference():
    actual_sets = shingle_sets(pa.array([text or "" for text in EDGE_CASE_TEXTS]), 5)
    assert list(map(len, actual_sets)) == [
        len(get_shingles(text)) for text in EDGE_CASE_TEXTS
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, either_plan):
    rng = Random(5)
    path = rng.sample(range(1000), 300)
    edges = [*zip(path, path[1:]), *((1000, node) for node in range(1001, 1500))]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    expected = find_connected_components(list(range(2600)), edges)
    assert dict(enumerate(local_components(2600, *np.array(edges).T))) == expected
    edges_df = create_df(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    with ParquetCheckpointer(spark) as checkpointer:
        actual = row_multiset(connected_components(edges_df, checkpointer))
    assert actual == row_multiset(
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ]
    )
