from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from fxtally.llm.packing import assemble_sequences, file_order, pack_documents
from fxtally.llm.round_robin import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    weighted_milestones,
)
from fxtally.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, settings

BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(BYTE_BPE, end_id=0)


def assert_valid_packing(
    pieces: list, rows: list[tuple], sequence_length: int
) -> list[Counter]:
    """Assert that every token is packed exactly once with no gaps, and return each sequence's token counts by source."""
    ids_by_doc = defaultdict(list)
    counts_by_sequence = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = ids_by_doc[
            piece.doc_id, piece.source, piece.queue_position, piece.doc_tokens
        ]
        assert (piece.start, piece.offset) == (
            len(token_ids),
            counts_by_sequence[piece.sequence_id].total(),
        )
        assert 0 < 4 * piece.length == len(piece.ids)
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
        counts_by_sequence[piece.sequence_id][piece.source] += piece.length
    expected = [
        (row[0], tuple(encode_with_reference_tokenizer(BYTE_BPE, row[1], 0)))
        for row in rows
    ]
    assert row_multiset(
        [(key[0], tuple(token_ids)) for key, token_ids in ids_by_doc.items()]
    ) == row_multiset(expected)
    assert all(key[3] == len(token_ids) for key, token_ids in ids_by_doc.items())
    sequences = [
        counts_by_sequence[sequence_id]
        for sequence_id in range(len(counts_by_sequence))
    ]
    assert all(sequence.total() == sequence_length for sequence in sequences[:-1])
    return sequences


def corpus(sources: list, count: int = 300) -> list[tuple]:
    rng = Random(1)
    return [
        (doc_id, generate_prose(rng, rng.randrange(120)), rng.choice(sources))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize("packet", [1, 8])
def test_closed_form_schedule_matches_sequential_simulation(packet):
    totals = np.array([0, 5000, 333, 1, 2100, 40])
    schedule = DeficitRoundRobin.through(
        weighted_milestones(totals, np.array([1, 1, 3, 0.001, 2, 0])), 64, packet
    )
    deficits = [0] * 6
    sent = [0] * 6
    stream = []
    round_index = 0
    while len(stream) < totals.sum():
        for queue, quantum in enumerate(
            schedule.quantum[np.flatnonzero(schedule.first_round <= round_index)[-1]]
        ):
            deficits[queue] += quantum
            while (
                deficits[queue] >= packet * CREDIT_PER_TOKEN
                and sent[queue] < totals[queue]
            ):
                stream += [
                    (queue, token)
                    for token in range(
                        sent[queue], min(sent[queue] + packet, totals[queue])
                    )
                ]
                deficits[queue] -= packet * CREDIT_PER_TOKEN
                sent[queue] += packet
        round_index += 1
    queues, tokens = np.array(stream).T
    positions = tokens + schedule.sent_by_others(
        queues, schedule.round_of(queues, tokens // packet)
    )
    assert positions.tolist() == list(range(len(stream)))


def test_sequences_match_corpus_source_proportions(spark, either_plan, vocabulary):
    rows = corpus(["web", "web", "web", "books", None])
    sequences = assert_valid_packing(
        pack_documents(documents(spark, rows), vocabulary, packet=1).collect(),
        rows,
        1024,
    )
    source_totals = sum(sequences, Counter())
    for sequence in sequences[:-2]:
        assert all(
            abs(sequence[source] - 1024 * source_totals[source] / source_totals.total())
            < 3
            for source in source_totals
        )


def test_weights_apply_until_source_is_exhausted(spark, vocabulary):
    rows = corpus(["web", "books", "unlisted"])
    pieces = pack_documents(
        documents(spark, rows), vocabulary, 256, {"web": 1, "books": 3, "absent": 9}
    ).collect()
    source_mixes = [
        tuple(sorted(sequence.items()))
        for sequence in assert_valid_packing(pieces, rows, 256)
    ]
    repeated_mixes = [mix for mix, count in Counter(source_mixes).items() if count > 1]
    assert repeated_mixes == [
        (("books", 192), ("web", 64)),
        (("web", 256),),
        (("unlisted", 256),),
    ]


def test_segments_preserve_file_order_regardless_of_input_partitioning(
    spark, vocabulary, folder
):
    rows = [
        (doc_id, text, "early" if doc_id < 150 else "late")
        for doc_id, text, _ in corpus([None])
    ]
    documents(spark, rows).repartitionByRange(6, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(f"{folder}/in")

    def read_and_pack() -> list:
        return pack_documents(
            spark.read.parquet(f"{folder}/in"),
            vocabulary,
            stretches=8,
            order=file_order(),
        ).collect()

    pieces = read_and_pack()
    sequences = assert_valid_packing(pieces, rows, 1024)
    assert set(sequences[len(sequences) // 4]) == {"early"} and set(
        sequences[-len(sequences) // 4]
    ) == {"late"}
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert row_multiset(read_and_pack()) == row_multiset(pieces)


def test_handles_edge_case_rows_and_more_sources_than_queues(spark, vocabulary):
    rows = [
        (doc_id, text, f"source {doc_id}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None),
        (50, "twice", "a"),
        (50, "twice", "a"),
        (51, generate_prose(Random(2), 50_000), "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_valid_packing(
        pack_documents(docs, vocabulary, 100, max_queues=3).collect(), rows, 100
    )
    assert pack_documents(docs.limit(0), vocabulary, stretches=4).count() == 0


@pytest.mark.parametrize(
    ("tokens", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, vocabulary, tokens, last
):
    pieces = pack_documents(
        documents(spark, [(doc_id, None) for doc_id in range(tokens)]), vocabulary, 8
    )
    sequences = assemble_sequences(pieces, 8, pad_id=9).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [0] * 8,
        last,
    ]
    assert sequences[1].piece_offsets == list(range(tokens - 8))
