"""Rate tables derived from the cleaned quotes.

A quote is the amount of ``to_currency`` per unit of ``from_currency`` on a given day. Quote volume
scales with the number of days and currencies, not with the number of transactions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.money import (
    BASE_CURRENCY,
    RATE_DECIMALS,
    REPORTING_CURRENCY,
    ratio,
    rounded_quotient,
)
from fxtally.operators.dedup import keep_first

DAILY_KEY = ["to_currency", "effective_date"]


def compute_cross_rates(
    quotes: DataFrame, target: str = REPORTING_CURRENCY, decimals: int = RATE_DECIMALS
) -> DataFrame:
    """Compute daily cross rates from every quoted currency to ``target``.

    Each quote is joined to the target's quote for the same day and base. Days with no target quote
    produce no rows, duplicate quotes each produce a row, and a null or zero rate yields a null rate.
    """
    target_quotes = quotes.filter(F.col("to_currency") == target).select(
        "effective_date", "from_currency", F.col("rate").alias("target_rate")
    )
    return quotes.join(target_quotes, ["effective_date", "from_currency"]).select(
        "effective_date",
        F.col("to_currency").alias("from_currency"),
        F.lit(target).alias("to_currency"),
        rounded_quotient("target_rate", "rate", decimals).alias("rate"),
    )


def is_usable_quote(base: str = BASE_CURRENCY) -> Column:
    """Check whether a typed quote has a positive rate against ``base`` and a non-null currency and date."""
    has_keys = F.col("to_currency").isNotNull() & F.col("effective_date").isNotNull()
    return F.coalesce(
        (F.col("from_currency") == base) & has_keys & (F.col("rate") > 0), F.lit(False)
    )


def daily_rates(quotes: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Deduplicate valid quotes against ``base`` by currency and day, keeping the lowest id."""
    valid_quotes = quotes.filter(is_usable_quote(base)).select(
        *DAILY_KEY, "exchange_rate_id", "rate"
    )
    return keep_first(
        valid_quotes, DAILY_KEY, ["exchange_rate_id"], count_as="quote_count"
    )


def compute_conversion_factors(
    daily_quotes: DataFrame, target: str = REPORTING_CURRENCY
) -> DataFrame:
    """Compute the conversion factor from each ``currency`` to ``target`` per ``rate_date``.

    ``factor`` is unrounded and ``rate`` has three decimals. Both currencies must be quoted that day.
    """
    rate_if_target = F.when(F.col("to_currency") == target, F.col("rate"))
    target_rate = F.col("target_rate")
    return (
        daily_quotes.withColumn(
            "target_rate",
            F.max(rate_if_target).over(Window.partitionBy("effective_date")),
        )
        .filter(target_rate.isNotNull())
        .select(
            F.col("to_currency").alias("currency"),
            F.col("effective_date").alias("rate_date"),
            ratio(target_rate, F.col("rate")).alias("factor"),
            rounded_quotient("target_rate", "rate").alias("rate"),
        )
    )


def build_rate_matrix(
    daily_quotes: DataFrame, decimals: int = RATE_DECIMALS
) -> DataFrame:
    """Build cross rates for every pair of currencies quoted on the same day, including self-pairs."""
    source_rates = daily_quotes.select(
        "effective_date",
        F.col("to_currency").alias("from_currency"),
        F.col("rate").alias("paid"),
    )
    return source_rates.join(
        daily_quotes.select(*DAILY_KEY, "rate"), "effective_date"
    ).select(
        "effective_date",
        "from_currency",
        "to_currency",
        rounded_quotient("rate", "paid", decimals).alias("rate"),
    )


def forward_fill_rates(rates: DataFrame, currency_col: str) -> DataFrame:
    """Forward-fill each rate to every ``calendar_date`` from its ``rate_date`` until the next rate."""
    window = Window.partitionBy(currency_col).orderBy("rate_date")
    last_day = F.coalesce(F.date_sub(F.lead("rate_date").over(window), 1), "rate_date")
    return (
        rates.withColumn("_last_day", last_day)
        .withColumn("calendar_date", F.explode(F.sequence("rate_date", "_last_day")))
        .drop("_last_day")
    )


def build_rate_calendar(daily_quotes: DataFrame) -> DataFrame:
    """Forward-fill daily rates between each currency's first and last quote, and add their age in days."""
    rates = daily_quotes.select(
        "to_currency", F.col("effective_date").alias("rate_date"), "rate"
    )
    return forward_fill_rates(rates, "to_currency").select(
        "to_currency",
        "calendar_date",
        "rate",
        "rate_date",
        F.datediff("calendar_date", "rate_date").alias("age_days"),
    )
