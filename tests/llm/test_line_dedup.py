from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fxtally.llm.line_dedup import add_batch, drop_known_lines, drop_shared_lines
from fxtally.llm.sorted_runs import SortedRuns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    with_conflicting_columns,
)
from tests.support import row_multiset

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(
    rows: list[tuple], min_documents: int, min_chars: int = 1
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequency = Counter(
        key
        for _, lines in doc_lines
        for key in set(map(normalize_line, lines))
        if len(key) >= min_chars
    )
    retained_lines = [
        [line for line in lines if doc_frequency[normalize_line(line)] < min_documents]
        for _, lines in doc_lines
    ]
    return [
        (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        for (doc_id, lines), retained in zip(doc_lines, retained_lines)
    ]


def generate_documents(count: int, seed: int = 1) -> list[tuple]:
    rng = Random(seed)

    def generate_line() -> str:
        content = (
            f"{rng.choice(['Line', 'LINE', 'É', 'é'])} {int(rng.paretovariate(0.6))}"
        )
        return rng.choice(
            [content, content, f" \t{content}\r", f"\u00a0{content}", "", " "]
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 12))))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(("batches", "min_chars"), [(1, 1), (5, 4)])
def test_matches_reference_implementation(spark, either_plan, batches, min_chars):
    rows = (
        generate_documents(150)
        + list(enumerate(EDGE_CASE_TEXTS, 1000))
        + [(None, "Line 1\nown"), (7, "twin"), (7, "twin")]
    )
    cleaned_df = drop_shared_lines(documents(spark, rows), 10, min_chars, batches)
    assert row_multiset(cleaned_df.select(*RESULT_COLUMNS)) == row_multiset(
        reference_line_dedup(rows, 10, min_chars)
    )


def test_uses_document_frequency_threshold_and_preserves_other_columns(spark):
    rows = [(doc_id, f"ten\n{'nine' if doc_id else ''}") for doc_id in range(10)]
    rows.append((10, "\n".join(["alone", "TEN"] * 50_000)))
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = drop_shared_lines(docs, batches=2)
    assert cleaned_df.columns == docs.columns
    assert row_multiset(cleaned_df.select(*RESULT_COLUMNS)) == row_multiset(
        reference_line_dedup(rows, 10)
    )
    assert cleaned_df.filter("lines <> 'own' OR n_chars <> length(text)").count() == 0


def test_batches_compact_into_sorted_run_levels_across_sessions(spark, folder):
    rows, level_sizes = generate_documents(100), []
    for batch_index in range(5):
        runs = SortedRuns(spark, folder, min_documents=6, runs_per_level=2)
        add_batch(runs, f"day {batch_index}", documents(spark, rows[batch_index::5]))
        level_sizes.append(list(map(len, runs.levels)))
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    add_batch(runs, "day 4", documents(spark, rows[4::5]))
    assert row_multiset(
        drop_known_lines(documents(spark, rows), runs).select(*RESULT_COLUMNS)
    ) == row_multiset(reference_line_dedup(rows, 6))
    for file in Path(folder).glob("run-*/*.parquet"):
        hashes = pq.read_table(file)["high"].to_pylist()
        assert hashes == sorted(hashes)
    assert (
        "Exchange"
        not in runs.frequent()._jdf.queryExecution().executedPlan().toString()
    )
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="count up to 6"):
        SortedRuns(spark, folder, min_documents=7)


def test_add_batch_skips_lines_already_at_threshold(spark, folder):
    runs = SortedRuns(spark, folder, min_documents=1)
    first_batch = documents(spark, [(1, "old\nolder")])
    second_batch = documents(spark, [(2, "OLD\nnew")])
    assert row_multiset(
        drop_known_lines(first_batch, runs).select("text")
    ) == row_multiset([("old\nolder",)])
    add_batch(runs, "first", first_batch)
    assert row_multiset(
        drop_known_lines(second_batch, runs).select("text")
    ) == row_multiset([("new",)])
    add_batch(runs, "second", second_batch)
    assert [pq.read_table(f"{folder}/{name}").num_rows for name in runs.levels[0]] == [
        2,
        1,
    ]


def test_handles_empty_input(spark):
    assert drop_shared_lines(documents(spark, []), batches=2).count() == 0
