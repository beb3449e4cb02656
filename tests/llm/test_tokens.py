"""Test tokenization, the perfect hash function and the token store."""

from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from fxtally.llm import tokenizing
from fxtally.llm.perfect_hash import PerfectHash
from fxtally.llm.token_store import TokenStore, write_token_store
from fxtally.llm.tokenizing import Vocabulary
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2028\u3000aZ9.'<éΣ\u0301漢",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", WORD_BPE])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 4000)
    vocabulary = Vocabulary.from_file(name, end_id=7)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            max_size=5,
        )
    )
    @example(["ends in blanks\n\n", "next"])
    def assert_matches_reference(texts):
        assert encode_texts(vocabulary, texts) == [
            encode_with_reference_tokenizer(name, text, 7) for text in texts
        ]

    assert_matches_reference()
    assert tokenizing._get_cached_encoder(vocabulary.definition)._starts_word.any()


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    tokenizer = Tokenizer.from_str(Vocabulary.from_file(WORD_BPE, end_id=1).definition)
    tokenizer.normalizer = normalizers.Prepend("start ")
    vocabulary = Vocabulary(tokenizer.to_str(), end_id=70_000)
    assert encode_texts(vocabulary, ["two words"]) == [
        [*tokenizer.encode("two words").ids, 70_000]
    ]
    assert vocabulary.id_type() == "<u4"


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_hash_function_is_minimal_perfect_and_compact(count):
    keys = np.arange(count) * 2**40 - 2**62
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 200 + count * 3.6 / 8
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([5, 5]))


def test_round_trip_through_shards_and_index(spark, either_plan, folder):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000),
        *(generate_prose(rng, rng.randrange(60)) for _ in range(200)),
    ]
    texts_by_id = dict(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), len(texts) - 2)],
            texts,
        )
    )
    null_and_duplicate_rows = [
        (None, "no key"),
        (2**63 - 1, "a larger text"),
        (-(2**63), None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts_by_id.items(), *null_and_duplicate_rows])
    )
    path = f"{folder}/token store"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            docs, path, Vocabulary.from_file(WORD_BPE, end_id=1), keys_per_index_file=2
        )

    expected = {
        key: encode_with_reference_tokenizer(WORD_BPE, texts_by_id[key], 1)
        for key in sorted(texts_by_id)
    }
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    store = TokenStore.open(spark, path)
    fetched = store.fetch(store.keys(spark)).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in fetched
    } == expected
    assert support.row_multiset([row[:3] for row in fetched]) == support.row_multiset(
        [(k, offsets[k], len(expected[k])) for k in texts_by_id]
    )

    shards = sorted(Path(path).glob("shards/*.ids"))
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected.values(), [])
    assert all(store.get(key).tolist() == ids for key, ids in expected.items())
    assert all(store.get(key) is None for key in range(1000, 1500))

    sample_keys = list(expected)[::7]
    lookup_keys_df = support.create_df(
        spark,
        "doc_id long",
        [(key,) for key in [*sample_keys, *sample_keys, None, 5000]],
    )
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in store.fetch(lookup_keys_df).collect()
    } == {key: expected[key] for key in sample_keys}


def test_handles_empty_store_and_rejects_overwrite(spark, folder):
    vocabulary = Vocabulary.from_file(WORD_BPE, end_id=1)
    store = write_token_store(documents(spark, []), folder, vocabulary)
    assert store.fetch(store.keys(spark)).count() == 0
    assert store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, [(1, "text")]), folder, vocabulary)


def test_truncated_shard_raises_error(spark, folder):
    store = write_token_store(
        documents(spark, [(1, "some text")]), folder, Vocabulary.from_file(WORD_BPE, 1)
    )
    # Deliberately truncate the shard to simulate corruption.
    next(Path(folder).glob("shards/*.ids")).write_bytes(b"\0\0")
    with pytest.raises(OSError, match="cut short"):
        store.get(1)
