"""Plans for exchange rates and currency conversion."""

from pyspark.sql import DataFrame, SparkSession

from fxtally.functions.money import (
    RATE_DECIMALS,
    REPORTING_CURRENCY,
    cast_decimals_to_double,
)
from fxtally.functions.periods import DateLike
from fxtally.model.enrichment import (
    with_home_amount,
    with_home_currency,
    with_last_known_rate,
)
from fxtally.model.rate_chains import derive_chained_rates
from fxtally.model.rates import (
    compute_cross_rates,
    build_rate_calendar,
    build_rate_matrix,
)
from fxtally.plans.inputs import REPORT_START, Inputs
from fxtally.reports.rates import (
    HORIZON_DAYS,
    evolution_for_all_starts,
    evolution_since,
    rate_change_report,
    trend_forecast,
)


def daily_gbp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one valid GBP rate per currency and day."""
    return cast_decimals_to_double(Inputs(spark, data_dir).daily_rates)


def currency_cross_rates(
    spark: SparkSession,
    data_dir: str,
    target: str = REPORTING_CURRENCY,
    decimals: int = RATE_DECIMALS,
) -> DataFrame:
    """Derive daily cross rates from every quoted currency to ``target``."""
    return cast_decimals_to_double(
        compute_cross_rates(Inputs(spark, data_dir).quotes, target, decimals)
    )


def cross_rate_matrix(
    spark: SparkSession, data_dir: str, decimals: int = RATE_DECIMALS
) -> DataFrame:
    """Derive daily cross rates between all currencies that are quoted against GBP."""
    return cast_decimals_to_double(
        build_rate_matrix(Inputs(spark, data_dir).daily_rates, decimals)
    )


def chained_gbp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive GBP rates by chaining quotes, including for currencies with no direct GBP quote."""
    return derive_chained_rates(Inputs(spark, data_dir).quotes)


def fill_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each currency's rate over days with no quote."""
    return cast_decimals_to_double(
        build_rate_calendar(Inputs(spark, data_dir).daily_rates)
    )


def exchange_rate_change_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = REPORT_START,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Report the percentage change between consecutive GBP quotes per currency for ``days`` days from ``start``."""
    return rate_change_report(Inputs(spark, data_dir).quotes, start, days)


def exchange_rate_evolution(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = REPORT_START,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Report each GBP rate's cumulative change since ``start`` for each of the following ``days`` days."""
    return cast_decimals_to_double(
        evolution_since(Inputs(spark, data_dir).daily_rates, start, days)
    )


def rate_evolution_all_dates(
    spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """Report each GBP rate's cumulative change from every possible start date, up to ``days`` days ahead."""
    return evolution_for_all_starts(Inputs(spark, data_dir).daily_rates, days)


def rate_trend_forecast(
    spark: SparkSession, data_dir: str, history_days: int = 90, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each GBP rate from the first of every month and include the actual rates for comparison."""
    return cast_decimals_to_double(
        trend_forecast(Inputs(spark, data_dir).daily_rates, history_days, days)
    )


def transactions_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its country and signed EUR amount at the transaction date's rate."""
    return cast_decimals_to_double(Inputs(spark, data_dir).enriched)


def convert_with_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to EUR at the latest rate as of its transaction date."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        with_last_known_rate(inputs.transactions, inputs.daily_rates).select(
            "transaction_id",
            "transaction_date",
            "currency",
            "rate_date",
            "rate",
            "amount_in_eur",
        )
    )


def convert_to_home_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to the currency of its customer's country."""
    inputs = Inputs(spark, data_dir)
    transactions_df = with_home_currency(inputs.located, inputs["country_currencies"])
    return cast_decimals_to_double(
        with_home_amount(transactions_df, inputs.daily_rates).select(
            "transaction_id",
            "customer_id",
            "currency",
            "home_currency",
            "rate",
            "amount_in_home",
        )
    )
