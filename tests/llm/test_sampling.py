"""Test threshold-filtered bottom-k sampling against a full sort."""

import pytest
from pyspark.sql import functions as F

from fxtally.llm.sampling import bottom_k_sample, is_sample_candidate


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (3, 5), (50_000, 1), (50_000, 300)]
)
def test_bottom_k_sample_matches_full_sort(spark, count, size):
    df = spark.range(count, numPartitions=7)
    sample_hash = F.xxhash64("id")
    assert (
        bottom_k_sample(df, sample_hash, count, size).collect()
        == df.orderBy(sample_hash).limit(size).collect()
    )


@pytest.mark.parametrize("count", [10_000, 1_000_000])
def test_candidate_count_does_not_grow_with_input_size(spark, count):
    assert (
        300
        <= spark.range(count)
        .filter(is_sample_candidate(F.xxhash64("id"), count, 300))
        .count()
        <= 900
    )
