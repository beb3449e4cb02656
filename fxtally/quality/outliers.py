"""Detect amount outliers using iterative sigma clipping on log-transformed amounts."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.operators.lookup import lookup_join
from fxtally.operators.unions import union_all
from fxtally.workspace import ParquetCheckpointer

# A value that differs from 16 identical ones is exactly four standard deviations from the mean.
# This margin prevents floating-point error from clipping it.
_ROUNDING_MARGIN = 1 + 1e-12


def find_amount_outliers(
    transactions: DataFrame, num_stddevs: float = 4.0
) -> DataFrame:
    """Find positive amounts whose log is over ``num_stddevs`` standard deviations from the currency's mean log.

    Extreme values inflate the standard deviation and mask milder outliers, so clipping repeats on
    the remaining values until none are removed. ``round_no`` is the iteration that removed a row.

    The remaining amounts for a currency always form one contiguous range. Each iteration therefore
    only aggregates a frequency table within those ranges and skips currencies that have converged.
    The transactions are scanned twice, regardless of the number of iterations.
    """
    checkpointer = ParquetCheckpointer(transactions.sparkSession)
    positive_amounts = transactions.filter(
        F.col("currency").isNotNull() & (F.col("amount") > 0)
    ).select(
        "transaction_id",
        "currency",
        "amount",
        F.log(F.col("amount").cast("double")).alias("x"),
    )
    frequencies = checkpointer.keep(positive_amounts.groupBy("currency", "x").count())
    log_amount = F.col("x")
    mean = F.col("mean")
    threshold = F.col("reach")

    bounds = frequencies.groupBy("currency").agg(
        _weighted_mean(log_amount).alias("mean"),
        F.lit(float("inf")).alias("reach"),
        F.min(log_amount).alias("lowest"),
        F.max(log_amount).alias("highest"),
    )
    bounds = checkpointer.keep(bounds)
    bounds_history = []
    for iteration in count(1):
        inliers = lookup_join(frequencies, bounds, ["currency"], "inner").filter(
            log_amount.between(F.col("lowest"), F.col("highest"))
            & (F.abs(log_amount - mean) <= threshold)
        )
        bounds, metrics = checkpointer.keep_measured(
            _compute_clipping_bounds(inliers, num_stddevs).withColumn(
                "round_no", F.lit(iteration)
            ),
            currencies=F.count("*"),
        )
        bounds_history.append(bounds)
        if not metrics["currencies"]:
            break

    return (
        lookup_join(positive_amounts, union_all(bounds_history), ["currency"], "inner")
        .filter(
            log_amount.between(F.col("lowest"), F.col("highest"))
            & (F.abs(log_amount - mean) > threshold)
        )
        .select(
            "transaction_id",
            "currency",
            "amount",
            "round_no",
            F.when(log_amount > mean, "high").otherwise("low").alias("side"),
        )
    )


def _compute_clipping_bounds(inliers: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute the mean, clipping threshold and value range for currencies that still have outliers."""
    # Center the moments on the previous mean to avoid catastrophic cancellation.
    offset = F.col("x") - F.col("mean")
    mean_shift = _weighted_mean(offset)
    variance = F.greatest(
        _weighted_mean(offset * offset) - mean_shift * mean_shift, F.lit(0.0)
    )
    lowest = F.col("lowest")
    highest = F.col("highest")
    mean = F.col("mean")
    return (
        inliers.groupBy("currency")
        .agg(
            (F.max("mean") + mean_shift).alias("mean"),
            (F.sqrt(variance) * num_stddevs * _ROUNDING_MARGIN).alias("reach"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
        )
        .filter(
            (lowest < highest)
            & (F.greatest(highest - mean, mean - lowest) > F.col("reach"))
        )
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")
