"""Apply exchange rate corrections, with an audit trail of the restated amounts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.money import signed_amount_at
from fxtally.model.cleaning import type_rates
from fxtally.model.enrichment import CURRENCY_DATE_KEY
from fxtally.model.rates import DAILY_KEY, compute_conversion_factors, is_usable_quote
from fxtally.operators.dedup import keep_last
from fxtally.operators.lookup import lookup_join
from fxtally.schemas import RATE_CORRECTIONS, TIMESTAMP
from fxtally.sinks.table import Table
from fxtally.sinks.upsert import find_changes, sorts_later, stage_changes
from fxtally.workspace import ParquetCheckpointer, run_concurrently

_PRECEDENCE = ["published_at", "rate"]


class RateStore:
    """Tables for daily rates, rejected corrections and restated EUR amounts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rates = Table(spark, f"{path}/daily_rates")
        self.rejected = Table(
            spark, f"{path}/rejected_corrections", schema=RATE_CORRECTIONS
        )
        self.restated = Table(spark, f"{path}/restated_amounts")

    def load(self, daily_rates: DataFrame) -> None:
        """Store the initial daily rates with a null ``published_at``, so any correction takes precedence."""
        null_published_at = F.lit(None).cast(TIMESTAMP).alias("published_at")
        self.rates.replace(daily_rates.select(*DAILY_KEY, null_published_at, "rate"))

    def correct(self, corrections: DataFrame, transactions: DataFrame) -> None:
        """Upsert raw corrections and record each transaction whose EUR amount changes.

        The latest publication per currency and date is used, with ties broken by the highest rate. Rates
        are committed last, so a failed run can be retried without losing or duplicating audit rows.
        """
        typed = type_rates(
            corrections.withColumn("_raw", F.struct(*RATE_CORRECTIONS.names))
        )
        valid_corrections = typed.filter(is_usable_quote()).select(
            *DAILY_KEY, *_PRECEDENCE
        )
        invalid_corrections = typed.filter(~is_usable_quote()).select("_raw.*")
        run_concurrently(
            self.spark,
            partial(
                self._apply,
                keep_last(valid_corrections, DAILY_KEY, _PRECEDENCE),
                transactions,
            ),
            partial(
                self.rejected.append, invalid_corrections.subtract(self.rejected.read())
            ),
        )

    def _apply(self, latest_corrections: DataFrame, transactions: DataFrame) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            changes = find_changes(
                self.rates,
                latest_corrections,
                DAILY_KEY,
                sorts_later(*_PRECEDENCE),
                checkpointer,
            )
            staged = stage_changes(self.rates, changes)
            if self.restated.snapshot().notes.get("rates_version") != staged.version:
                changed_rates = checkpointer.keep(
                    _find_changed_rates(
                        self.rates.read(), self.rates.read(snapshot=staged)
                    )
                )
                self.restated.append(
                    _restate_amounts(transactions, changed_rates),
                    rates_version=staged.version,
                )
            self.rates.commit(staged)


def _find_changed_rates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the currencies and dates whose rate to EUR changed. A new EUR quote affects all rates on its date."""

    def compute_eur_rates(daily_rates: DataFrame, rate_column: str) -> DataFrame:
        return compute_conversion_factors(daily_rates).select(
            "currency",
            F.col("rate_date").alias("transaction_date"),
            F.col("rate").alias(rate_column),
        )

    joined = compute_eur_rates(old, "old_rate").join(
        compute_eur_rates(new, "new_rate"), CURRENCY_DATE_KEY, "full"
    )
    return joined.filter(~F.col("old_rate").eqNullSafe(F.col("new_rate")))


def _restate_amounts(transactions: DataFrame, changed_rates: DataFrame) -> DataFrame:
    return (
        lookup_join(transactions, changed_rates, CURRENCY_DATE_KEY, "inner")
        .select(
            "transaction_id",
            "transaction_date",
            "currency",
            signed_amount_at("old_rate").alias("old_amount_in_eur"),
            signed_amount_at("new_rate").alias("new_amount_in_eur"),
        )
        .filter(~F.col("old_amount_in_eur").eqNullSafe(F.col("new_amount_in_eur")))
    )
