"""Reports on transactions, customers and currencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.money import cast_decimals_to_double
from fxtally.functions.periods import DateLike
from fxtally.jobs.warehouse import MONTHLY_REPORT
from fxtally.model.enrichment import with_converted_amount
from fxtally.plans.inputs import REPORT_START, Inputs, open_output_table
from fxtally.reports import currencies, customers, monthly, users
from fxtally.workspace import releasing_scratch

FIRST_BUSINESS_DAY = "2021-01-01"
LAST_BUSINESS_DAY = "2023-06-30"


def monthly_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, transactions and EUR totals per month and country, and register a temp view."""
    inputs = Inputs(spark, data_dir)
    report_df = cast_decimals_to_double(
        monthly.build_monthly_report(inputs.converted, inputs.customers)
    )
    report_df.createOrReplaceTempView(MONTHLY_REPORT)
    return report_df


def monthly_report_in_currency(
    spark: SparkSession, data_dir: str, target: str = "USD"
) -> DataFrame:
    """Build the monthly report with every transaction converted to ``target`` instead of EUR."""
    inputs = Inputs(spark, data_dir)
    converted_df = with_converted_amount(inputs.transactions, inputs.rates_to(target))
    report_df = cast_decimals_to_double(
        monthly.build_monthly_report(converted_df, inputs.customers)
    )
    return report_df.withColumnRenamed("total_amount_eur", "total_amount").withColumn(
        "currency", F.lit(target)
    )


def monthly_report_historic_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report using each customer's country as of the transaction date."""
    inputs = Inputs(spark, data_dir)
    updates_df = inputs["customer_updates"]
    return cast_decimals_to_double(
        monthly.build_point_in_time_monthly_report(
            inputs.converted, inputs.customers, updates_df
        )
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per country."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        monthly.compute_growth(
            monthly.build_monthly_report(inputs.converted, inputs.customers)
        )
    )


@releasing_scratch()
def dashboard_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a rollup of the report measures by month, quarter, year and all time, per country and in total."""
    inputs = Inputs(spark, data_dir)
    rollup_df = cast_decimals_to_double(
        monthly.build_period_rollup(inputs.converted, inputs.customers)
    )
    return open_output_table(spark, output, "dashboard_rollup").store(rollup_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of EUR amounts per month and country."""
    return monthly.estimate_amount_quantiles(Inputs(spark, data_dir).enriched)


def rolling_unique_users(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Count unique users per country for each day and over a trailing window of ``days`` days."""
    inputs = Inputs(spark, data_dir)
    return users.rolling_users(inputs.transactions, inputs.customers, days)


def monthly_user_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment monthly users per country into new, retained and returning, and count those inactive the next month."""
    inputs = Inputs(spark, data_dir)
    return users.compute_user_retention(inputs.transactions, inputs.customers)


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique users per month and country with sketches."""
    return users.estimate_monthly_users(Inputs(spark, data_dir).located)


@releasing_scratch()
def mergeable_user_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches of active customers and merge them to estimate quarterly unique users."""
    sketches_df = users.daily_user_sketches(Inputs(spark, data_dir).located)
    return users.estimate_users_per_quarter(
        open_output_table(spark, output, "daily_user_sketches").store(sketches_df)
    )


def largest_customers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top ``places`` customers by EUR turnover per month and country."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        customers.rank_top_customers(inputs.converted, inputs.customers, places)
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily net EUR flow and running balance."""
    return cast_decimals_to_double(
        customers.compute_daily_balances(Inputs(spark, data_dir).converted)
    )


def month_end_customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_month: DateLike = FIRST_BUSINESS_DAY,
    last_month: DateLike = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Return each customer's balance and last transaction as of every month end."""
    converted_df = Inputs(spark, data_dir).converted
    return cast_decimals_to_double(
        customers.build_month_end_snapshots(converted_df, first_month, last_month)
    )


def customer_last_activity(
    spark: SparkSession, data_dir: str, report_day: DateLike = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return the last transaction, longest activity gap and idle days for each customer in the customer table."""
    inputs = Inputs(spark, data_dir)
    return customers.summarize_customer_activity(
        inputs.transactions, inputs.customers, report_day
    )


def currency_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by transaction count, with unique users and total inflows and outflows."""
    return cast_decimals_to_double(
        currencies.compute_currency_usage(Inputs(spark, data_dir).transactions)
    )


def rate_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding rates to three decimals affects EUR volume per month and currency."""
    inputs = Inputs(spark, data_dir)
    return currencies.compute_rounding_loss(inputs.transactions, inputs.daily_rates)


def constant_currency_report(
    spark: SparkSession, data_dir: str, fixed_day: DateLike = REPORT_START
) -> DataFrame:
    """Report EUR turnover per month and country at actual rates and at constant ``fixed_day`` rates."""
    inputs = Inputs(spark, data_dir)
    return currencies.compute_constant_currency_turnover(
        inputs.transactions, inputs.customers, inputs.daily_rates, fixed_day
    )


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each currency's net position at the monthly closing rate and compare it with book value."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        currencies.revalue_positions(inputs.transactions, inputs.daily_rates)
    )
