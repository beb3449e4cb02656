"""Deterministic bottom-k sampling: select the rows with the lowest uniformly distributed 64-bit hashes.

A plain ``orderBy().limit()`` sends a full sample from every partition to a single task, whose load grows
with the input. Knowing the row count lets us first filter out hashes too high to be in the sample.
"""

from pyspark.sql import Column, DataFrame

# Extra candidates on top of 2x oversampling, so that random variation does not leave a small sample short.
_SAMPLE_MARGIN = 50


def is_sample_candidate(hash_col: Column, n_distinct: int, sample_size: int) -> Column:
    """Return a predicate matching roughly the lowest ``2 * sample_size`` of ``n_distinct`` hashes."""
    return (hash_col / 2.0**64 + 0.5) * n_distinct <= 2 * sample_size + _SAMPLE_MARGIN


def bottom_k_sample(
    df: DataFrame, hash_col: Column, n_rows: int, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` lowest-hash rows in hash order. Assumes ``n_rows`` rows with distinct hashes."""
    return (
        df.filter(is_sample_candidate(hash_col, n_rows, sample_size))
        .orderBy(hash_col)
        .limit(sample_size)
    )
