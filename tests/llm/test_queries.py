"""Test the production queries and pipeline on the sample tables, extended with edge-case rows."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fxtally.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_embedding_dedup import brute_force_dedup as vectors_by_brute_force
from tests.llm.test_line_dedup import reference_line_dedup as lines_by_definition
from tests.llm.test_near_dedup import by_brute_force as texts_by_brute_force
from tests.llm.test_packing import assert_valid_packing
from tests.support import assert_matches_sql, row_multiset, get_sample_data_dir


def checksum(token_ids: list[int]) -> int:
    return crc32(np.array(token_ids, "<u4").tobytes())


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return crc32(str(doc_id).encode()) % num_folds == 0


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_sample_data_dir(scale)}/{name}.parquet")


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir, docs, vectors = (
        tmp_path_factory.mktemp("corpus"),
        read_sample_table("documents"),
        read_sample_table("embeddings"),
    )
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10_000)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_case_rows, docs.schema)])
    perturbed_vectors = [
        row
        | {
            "vec_id": row["vec_id"] + 10_000,
            "embedding": [value + 0.01 for value in row["embedding"]],
        }
        for row in vectors.to_pylist()[::5]
    ]
    held_out_mask = [is_held_out(doc_id, 10) for doc_id in docs["doc_id"].to_pylist()]
    for name, table in {
        "documents": docs,
        "labels": read_sample_table("labels"),
        "embeddings": pa.concat_tables(
            [vectors, pa.Table.from_pylist(perturbed_vectors, vectors.schema)]
        ),
        "folds": pa.table({"doc_id": docs["doc_id"], "held_out": held_out_mask}),
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.shared_lines, queries_sql.SHARED_LINES_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert assert_matches_sql(
        query(spark, tables).drop("score", "perplexity"), sql, tables
    )


def test_class_bigram_model_outperforms_unigram_on_held_out_texts(spark):
    held_out = (
        queries.language_model_scores(spark, get_sample_data_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.25


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.88),
        (queries.quality_scores, "quality", 0, 0.97),
    ],
)
def test_held_out_accuracy(spark, query, label, rare, least_recall):
    predictions = query(spark, get_sample_data_dir("sf0.1")).toPandas()
    assert len(predictions) == len(read_sample_table("documents", "sf0.1"))
    assert (
        predictions.held_out
        == [is_held_out(doc_id, 5) for doc_id in predictions.doc_id]
    ).all()
    eval_df = predictions[predictions.held_out].merge(
        read_sample_table("labels", "sf0.1").to_pandas()
    )
    is_correct = eval_df.predicted == eval_df[label]
    assert is_correct[eval_df[label] == rare].mean() >= least_recall
    assert is_correct[eval_df[label] != rare].mean() >= 0.99


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tables, folder, query):
    labels = read_sample_table("labels").to_pandas()
    held_out_mask = [is_held_out(doc_id, 5) for doc_id in labels.doc_id]
    labels.loc[held_out_mask, ["quality", "toxic"]] = (
        1 - labels.loc[held_out_mask, ["quality", "toxic"]]
    )
    labels.to_parquet(f"{folder}/labels.parquet")
    pq.write_table(
        pq.read_table(f"{tables}/documents.parquet"), f"{folder}/documents.parquet"
    )
    assert row_multiset(query(spark, folder)) == row_multiset(query(spark, tables))


def test_stored_and_packed_token_checksums_match_reference(spark, tables, texts):
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = encode_with_reference_tokenizer("word_bpe_49k.json", texts[doc_id], 1)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert row_multiset(queries.stored_token_ids(spark, tables)) == row_multiset(
        expected
    )

    ids, packed_counts = {
        doc_id: encode_with_reference_tokenizer("byte_bpe_50k.json", text, 0)
        for doc_id, text in texts.items()
    }, Counter()
    for piece in queries.packed_pieces(spark, tables).collect():
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_source_mixture_meets_targets(spark, tables, texts):
    mix = queries.source_mixture(spark, tables).toPandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert (mix.taken <= 2 * mix["size"]).all()

    sources = mix.groupby("source", dropna=False).agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    weights = np.resize([5.0, 2.0, 1.0], len(sources))
    limits = 2.0 * sources["size"].to_numpy()
    targets = 1.5 * sources["size"].sum() * weights / weights.sum()
    while (excess := np.maximum(targets - limits, 0).sum()) > 0:
        uncapped_weights = weights * (targets < limits)
        targets = (
            np.minimum(targets, limits)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    assert sources.target.to_numpy() == pytest.approx(targets)
    assert sources.taken.to_numpy() == pytest.approx(targets, abs=0.5)


def test_similar_embeddings_match_brute_force(spark, tables):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{tables}/embeddings.parquet").to_pylist()
    ]
    assert row_multiset(queries.similar_embeddings(spark, tables)) == row_multiset(
        vectors_by_brute_force(rows)
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tables, folder):
    input_df = spark.read.parquet(f"{tables}/documents.parquet")
    results = []
    docs = input_df.union(input_df.where("doc_id < 5"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_conflicting_columns(docs), tables).write.parquet(
            f"{folder}/{name}"
        )
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs)
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    filtered, cleaned, deduplicated, mixed = (
        [row[:2] for row in result.collect()] for result in results[:-1]
    )

    labels = read_sample_table("labels").to_pandas()
    assert (labels.doc_id.isin(dict(filtered)) == (labels.quality == 1)).mean() > 0.98
    assert (
        row_multiset(cleaned)
        == row_multiset([row[:2] for row in lines_by_definition(filtered, 10)])
        != row_multiset(filtered)
    )
    retained_ids = {row[0] for row in texts_by_brute_force(cleaned) if row[-1]}
    assert (
        row_multiset(deduplicated)
        == row_multiset([row for row in set(cleaned) if row[0] in retained_ids])
        != row_multiset(cleaned)
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(split_words(text)) for _, text in rows)
        for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
    assert_valid_packing(results[-1].collect(), mixed, 1024)


def test_pipeline_handles_empty_tables(spark, folder):
    for name in ("documents", "labels"):
        pq.write_table(read_sample_table(name)[:0], f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
