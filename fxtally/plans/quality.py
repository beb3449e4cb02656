"""Data profiling and validation plans."""

from pyspark.sql import DataFrame, SparkSession

from fxtally.functions.money import cast_decimals_to_double
from fxtally.functions.periods import DateLike
from fxtally.jobs.quarantine import ValidatedTransactions
from fxtally.operators.conversion import find_conversion_failures
from fxtally.operators.keys import repeated_keys
from fxtally.operators.profile import profile_table
from fxtally.operators.unions import union_labelled
from fxtally.plans.inputs import Inputs, resolve_output_folder, open_output_table
from fxtally.quality.deliveries import compute_delivery_delays, find_discarded_versions
from fxtally.quality.outliers import find_amount_outliers
from fxtally.quality.rates import (
    conflicting_quotes,
    inconsistent_quotes,
    missing_rates,
    rate_spikes,
)
from fxtally.quality.transactions import (
    compute_currency_concentration,
    find_foreign_currency_payments,
    find_ledger_mismatches,
    find_resubmissions,
    find_orphan_customers,
)
from fxtally.quality.validation import validation_report
from fxtally.workspace import releasing_scratch

PRIMARY_KEYS = {
    "raw_customers": "customer_id",
    "raw_transactions": "transaction_id",
    "raw_exchange_rates": "exchange_rate_id",
}
TYPED_COLUMNS = {
    "raw_transactions": {"transaction_date": "date", "amount": "double"},
    "raw_exchange_rates": {"effective_date": "date", "rate": "double"},
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw tables."""
    inputs = Inputs(spark, data_dir)
    return union_labelled(
        {name: profile_table(inputs[name]) for name in PRIMARY_KEYS}, "table_name"
    )


@releasing_scratch()
def validate_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of how many raw rows fail each validation rule."""
    raw = Inputs(spark, data_dir).raw
    report_df = validation_report(raw.customers, raw.transactions, raw.exchange_rates)
    return open_output_table(spark, output, "validation_report").store(report_df)


@releasing_scratch()
def quarantine_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw transactions into accepted and quarantined rows; return the latter with failure reasons."""
    inputs = Inputs(spark, data_dir)
    validated = ValidatedTransactions(
        spark, f"{resolve_output_folder(spark, output)}/screened_transactions"
    )
    validated.screen(
        inputs.for_parsing("raw_transactions"), inputs["raw_exchange_rates"]
    )
    return validated.quarantined()


def type_conversion_failures(
    spark: SparkSession, data_dir: str, types: dict[str, dict[str, str]] | None = None
) -> DataFrame:
    """List string values that become null when cast; ``types`` is keyed by table, then by column."""
    inputs = Inputs(spark, data_dir)
    failures = {
        name: find_conversion_failures(inputs[name], column_types)
        for name, column_types in (types or TYPED_COLUMNS).items()
    }
    return union_labelled(failures, "table_name")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    inputs = Inputs(spark, data_dir)
    duplicates = {
        name: repeated_keys(inputs[name].drop("load_date"), key)
        for name, key in PRIMARY_KEYS.items()
    }
    return union_labelled(duplicates, "table_name")


def discarded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction versions dropped by deduplication, and how each differs from the retained one."""
    return cast_decimals_to_double(
        find_discarded_versions(Inputs(spark, data_dir).for_parsing("raw_transactions"))
    )


def delivery_lateness(
    spark: SparkSession, data_dir: str, percent: int = 99
) -> DataFrame:
    """Report the delivery delay in days per transaction month, to determine when a month is complete."""
    return compute_delivery_delays(
        Inputs(spark, data_dir).for_parsing("raw_transactions"), percent
    )


def rate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List currency pairs with multiple quotes on the same day, and the affected transactions."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        conflicting_quotes(inputs.quotes, inputs.transactions)
    )


def rate_spike_check(
    spark: SparkSession, data_dir: str, factor: float = 1.2
) -> DataFrame:
    """List rates that spike relative to both the previous and next rate, e.g. from a misplaced decimal point."""
    return cast_decimals_to_double(
        rate_spikes(Inputs(spark, data_dir).daily_rates, factor)
    )


def quote_consistency_check(
    spark: SparkSession, data_dir: str, percent: float = 1.0
) -> DataFrame:
    """List non-GBP quotes that are inconsistent with the same day's GBP rates."""
    return cast_decimals_to_double(
        inconsistent_quotes(Inputs(spark, data_dir).quotes, percent)
    )


def missing_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days and currencies that cannot be converted to EUR, and why."""
    inputs = Inputs(spark, data_dir)
    return missing_rates(inputs.transactions, inputs.quotes)


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer ids that have transactions but no row in the customer file."""
    inputs = Inputs(spark, data_dir)
    return find_orphan_customers(
        inputs.transactions, inputs["raw_customers"], inputs["customer_updates"]
    )


def country_currency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outgoing payments that are not in the currency of the customer's country."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        find_foreign_currency_payments(inputs.located, inputs["country_currencies"])
    )


def country_currency_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's outgoing payments are in a single currency."""
    inputs = Inputs(spark, data_dir)
    return compute_currency_concentration(inputs.transactions, inputs.customers)


def reconcile_ledger(
    spark: SparkSession, data_dir: str, ledger_start: DateLike = "2023-01-01"
) -> DataFrame:
    """List transactions that are missing from the files or the ledger, or that differ between them."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        find_ledger_mismatches(
            inputs.transactions, inputs["ledger_entries"], ledger_start
        )
    )


def resubmitted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate payments that were resubmitted under a new id."""
    return cast_decimals_to_double(
        find_resubmissions(Inputs(spark, data_dir).stored_transactions)
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """List amounts that are high or low outliers for their currency."""
    return cast_decimals_to_double(
        find_amount_outliers(Inputs(spark, data_dir).stored_transactions, deviations)
    )
