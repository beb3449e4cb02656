"""Giving transactions their customer's country and their amount in another currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.money import (
    REPORTING_CURRENCY,
    rounded_quotient,
    signed_amount_at,
)
from fxtally.model.rates import (
    forward_fill_rates,
    compute_conversion_factors,
    compute_cross_rates,
)
from fxtally.operators.lookup import lookup_join
from fxtally.operators.skew import HotKeys
from fxtally.workspace import materialize

CURRENCY_DATE_KEY = ["currency", "transaction_date"]


def with_country(
    rows: DataFrame, customers: DataFrame, heavy: HotKeys | DataFrame | None = None
) -> DataFrame:
    """Add the ``country`` of the cleaned customer row, null for a null or unlisted customer.

    ``heavy`` are the heavy customers, or a table to count them in, such as the raw transactions.
    """
    return lookup_join(
        rows, customers.select("customer_id", "country"), ["customer_id"], heavy=heavy
    )


def totals_with_country(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """``with_country`` for rows already summed per customer and period, where none can be heavy."""
    return with_country(totals, customers, heavy={})


def same_day_rates(quotes: DataFrame, target: str = REPORTING_CURRENCY) -> DataFrame:
    """Cross rates to ``target``, keyed for ``with_converted_amount``.

    Store them before using them: only then is their size known, and they can be broadcast.
    """
    return compute_cross_rates(quotes, target).selectExpr(
        "from_currency AS currency", "effective_date AS transaction_date", "rate"
    )


def with_converted_amount(
    transactions: DataFrame, rates: DataFrame, name: str = "amount_in_eur"
) -> DataFrame:
    """Add the ``rate`` of the transaction's own day and its signed amount at that rate.

    Without a rate both are null. A rate quoted twice repeats the transaction, once for each quote;
    ``quality.rates.conflicting_quotes`` lists those days.
    """
    return lookup_join(transactions, rates, CURRENCY_DATE_KEY).withColumn(
        name, signed_amount_at("rate")
    )


def enrich(
    transactions: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    heavy: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Add ``country``, ``rate`` and ``amount_in_eur``. For ``heavy`` see ``with_country``."""
    return with_converted_amount(with_country(transactions, customers, heavy), rates)


def with_last_known_rate(transactions: DataFrame, daily: DataFrame) -> DataFrame:
    """Convert to EUR at the latest rate on or before each transaction's day, however old.

    The rates are carried forward to every day and later transactions look up the last quote's day.
    That turns the as-of join into equality lookups, and the transactions are never sorted.
    """
    rates = compute_conversion_factors(daily).select("currency", "rate_date", "rate")
    calendar = materialize(forward_fill_rates(rates, "currency"))
    ends = calendar.groupBy("currency").agg(F.max("calendar_date").alias("_last_day"))
    day = F.col("transaction_date")
    dated = lookup_join(transactions, ends, ["currency"]).withColumn(
        "calendar_date", F.when(day.isNotNull(), F.least(day, "_last_day"))
    )
    return (
        lookup_join(dated, calendar, ["currency", "calendar_date"])
        .withColumn("amount_in_eur", signed_amount_at("rate"))
        .drop("_last_day", "calendar_date")
    )


def with_home_currency(located: DataFrame, country_currencies: DataFrame) -> DataFrame:
    """Add the ``home_currency`` that the maintained list gives for each row's ``country``."""
    return lookup_join(
        located,
        country_currencies.selectExpr("country", "currency AS home_currency"),
        ["country"],
    )


def with_home_amount(transactions: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the day's ``rate`` to the ``home_currency`` and the signed ``amount_in_home``.

    A transaction already in its home currency has rate 1 and needs no quote.
    """
    rows = transactions
    for currency in ("currency", "home_currency"):
        base_rates = daily.select(
            F.col("to_currency").alias(currency),
            F.col("effective_date").alias("transaction_date"),
            F.col("rate").alias(f"_{currency}_rate"),
        )
        rows = lookup_join(rows, base_rates, [currency, "transaction_date"])
    rate = F.when(F.col("currency") == F.col("home_currency"), F.lit(1)).otherwise(
        rounded_quotient("_home_currency_rate", "_currency_rate")
    )
    return rows.select(*transactions.columns, rate.alias("rate")).withColumn(
        "amount_in_home", signed_amount_at("rate")
    )
