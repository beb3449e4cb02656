"""Row-level validation rules for the raw inputs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions.money import BASE_CURRENCY, INCOMING, OUTGOING
from fxtally.functions.parsing import is_blank, parse_date, parse_number
from fxtally.model.cleaning import type_rates
from fxtally.operators.lookup import lookup_join
from fxtally.operators.sizing import fits_broadcast
from fxtally.operators.unions import union_labelled
from fxtally.workspace import materialize


@dataclass(frozen=True)
class ValidationSpec:
    """Raw rows with any lookup columns their rules need, and the failure condition for each rule."""

    rows: DataFrame
    columns: list[str]
    rules: dict[str, Column]

    def failure_counts(self) -> DataFrame:
        """Count checked and failed rows in a single pass, returning one row per rule."""
        failures = [
            F.count_if(condition).alias(name) for name, condition in self.rules.items()
        ]
        return (
            self.rows.agg(F.count("*").alias("checked_rows"), *failures)
            .unpivot("checked_rows", list(self.rules), "rule_name", "failed_rows")
            .select("rule_name", "checked_rows", "failed_rows")
        )

    def with_reasons(self) -> DataFrame:
        """Return the original rows with failed rule names in ``reasons``, or an empty string if none failed."""
        failed_rules = [
            F.when(condition, name) for name, condition in self.rules.items()
        ]
        return self.rows.select(
            *self.columns, F.concat_ws(",", *failed_rules).alias("reasons")
        )


def check_customers(raw: DataFrame) -> ValidationSpec:
    country = F.col("country")
    rules = {
        "null_key": F.col("customer_id").isNull(),
        "missing_country": country.isNull() | is_blank(country),
    }
    return ValidationSpec(raw, raw.columns, rules)


def check_transactions(
    raw: DataFrame, raw_rates: DataFrame, heavy: DataFrame | None = None
) -> ValidationSpec:
    """Build the transaction rules. Skewed currency keys are detected in ``heavy``, or in ``raw`` by default."""
    known_currencies = raw_rates.select(
        F.col("to_currency").alias("currency")
    ).distinct()
    known_currencies = known_currencies.withColumn("_quoted", F.lit(True))
    if not fits_broadcast(known_currencies):
        # The size estimate reflects the full rates table. Materializing the few distinct currencies
        # exposes their actual size, so they can be broadcast without shuffling the transactions.
        known_currencies = materialize(known_currencies)
    direction = F.col("transaction_type")
    rules = {
        "null_key": F.col("transaction_id").isNull(),
        "bad_date": parse_date(F.col("transaction_date")).isNull(),
        "bad_number": parse_number(F.col("amount")).isNull(),
        "null_customer": F.col("customer_id").isNull(),
        "unknown_type": direction.isNull() | ~direction.isin(INCOMING, OUTGOING),
        "unknown_currency": F.col("_quoted").isNull(),
    }
    joined = lookup_join(raw, known_currencies, ["currency"], heavy=heavy)
    return ValidationSpec(joined, raw.columns, rules)


def check_rates(raw: DataFrame, base_currency: str = BASE_CURRENCY) -> ValidationSpec:
    """Build the exchange rate rules.

    ``missing_base_rate`` is needed because amounts in ``base_currency`` can only be converted on
    dates when it is quoted against itself.
    """
    base_rate_dates = (
        type_rates(
            raw.filter(
                (F.col("from_currency") == base_currency)
                & (F.col("to_currency") == base_currency)
            )
        )
        .select(F.col("effective_date").alias("_day"), F.lit(True).alias("_has_base"))
        .distinct()
    )
    effective_date = F.col("_day")
    rate = parse_number(F.col("rate"))
    rules = {
        "null_key": F.col("exchange_rate_id").isNull(),
        "bad_date": effective_date.isNull(),
        "bad_number": rate.isNull(),
        "nonpositive_rate": rate <= 0,
        "missing_base_rate": effective_date.isNotNull() & F.col("_has_base").isNull(),
    }
    rates_with_date = raw.withColumn("_day", parse_date(F.col("effective_date")))
    return ValidationSpec(
        lookup_join(rates_with_date, base_rate_dates, ["_day"]), raw.columns, rules
    )


def check_inputs(
    customers: DataFrame, transactions: DataFrame, rates: DataFrame
) -> dict[str, ValidationSpec]:
    return {
        "raw_customers": check_customers(customers),
        "raw_transactions": check_transactions(transactions, rates),
        "raw_exchange_rates": check_rates(rates),
    }


def validation_report(
    customers: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count the rows that fail each validation rule in the three raw tables."""
    specs = check_inputs(customers, transactions, rates)
    return union_labelled(
        {name: spec.failure_counts() for name, spec in specs.items()}, "table_name"
    )
