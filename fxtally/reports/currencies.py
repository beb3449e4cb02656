"""Reports on currency usage and the impact of exchange rates and rate rounding on EUR amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.money import is_outgoing, ratio, signed_amount
from fxtally.functions.periods import DateLike, as_date, month_label, month_start
from fxtally.model.enrichment import CURRENCY_DATE_KEY, totals_with_country
from fxtally.model.rates import compute_conversion_factors
from fxtally.operators.lookup import lookup_join
from fxtally.operators.ranking import with_rank
from fxtally.workspace import ParquetCheckpointer


def compute_currency_usage(transactions: DataFrame) -> DataFrame:
    """Rank currencies by transaction count, with unique users and incoming and outgoing totals."""

    def sum_amount_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0))

    usage = transactions.groupBy("currency").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_users"),
        sum_amount_if(~is_outgoing()).alias("amount_in"),
        sum_amount_if(is_outgoing()).alias("amount_out"),
    )
    transaction_count = F.col("transaction_count")
    # Currency is free text, so a corrupt batch can contain as many distinct values as it has rows.
    with ParquetCheckpointer(transactions.sparkSession) as checkpointer:
        usage, metrics = checkpointer.keep_measured(
            usage, transactions=F.sum(transaction_count)
        )
        ranked = with_rank(usage, [transaction_count.desc(), "currency"], "usage_rank")
    return ranked.select(
        "currency",
        F.col("usage_rank").cast("int"),
        transaction_count,
        ratio(transaction_count, F.lit(metrics["transactions"])).alias(
            "transaction_share"
        ),
        "unique_users",
        "amount_in",
        "amount_out",
    )


def compute_rounding_loss(transactions: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Compute EUR volume per month and currency at unrounded rates and at rates rounded to three decimals.

    ``zeroed_count`` counts nonzero payments whose exchange rate rounds to 0.
    """
    volumes = (
        transactions.filter(F.col("amount").isNotNull())
        .groupBy(*CURRENCY_DATE_KEY)
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("amount") != 0).alias("nonzero"),
            F.sum(F.abs("amount")).cast("double").alias("volume"),
        )
    )
    factors = compute_conversion_factors(daily_rates).withColumnRenamed(
        "rate_date", "transaction_date"
    )
    return (
        volumes.join(factors, CURRENCY_DATE_KEY)
        .groupBy(month_label("transaction_date").alias("month"), "currency")
        .agg(
            F.sum("count").alias("transaction_count"),
            F.sum(F.col("volume") * F.col("factor")).alias("full_eur"),
            F.sum(F.col("volume") * F.col("rate").cast("double")).alias("rounded_eur"),
            F.sum(F.when(F.col("rate") == 0, F.col("nonzero")).otherwise(0)).alias(
                "zeroed_count"
            ),
        )
    )


def compute_constant_currency_turnover(
    transactions: DataFrame,
    customers: DataFrame,
    daily_rates: DataFrame,
    reference_date: DateLike,
) -> DataFrame:
    """Compute EUR turnover per month and country at transaction-date rates and at ``reference_date`` rates.

    Both sums cover the same transactions, so their difference isolates the exchange rate effect.
    """
    factors = compute_conversion_factors(daily_rates)
    actual_factors = factors.select(
        "currency", F.col("rate_date").alias("transaction_date"), "factor"
    )
    fixed_factors = factors.filter(
        F.col("rate_date") == as_date(reference_date)
    ).select("currency", F.col("factor").alias("fixed_factor"))
    joined = lookup_join(
        transactions.filter(F.col("amount").isNotNull()),
        actual_factors,
        CURRENCY_DATE_KEY,
        "inner",
    )
    abs_amount = F.abs("amount").cast("double")
    measures = {
        "transaction_count": F.count("*"),
        "actual_turnover_eur": F.sum(abs_amount * F.col("factor")),
        "constant_turnover_eur": F.sum(abs_amount * F.col("fixed_factor")),
    }
    customer_totals = (
        lookup_join(joined, fixed_factors, ["currency"], "inner")
        .groupBy(month_start("transaction_date").alias("month"), "customer_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return (
        totals_with_country(customer_totals, customers)
        .groupBy("month", "country")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("month", month_label("month"))
    )


def revalue_positions(transactions: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Revalue each currency's net position at the monthly closing rate and compute the FX gain or loss.

    Book value converts each payment at its transaction-date rate. Market value converts the whole
    position at the month's last available rate. Both are rounded to cents and exclude payments on
    dates without a rate.
    """

    def convert_to_eur(amount: Column, factor_column: str) -> Column:
        # Cast back to decimal before summing so that totals do not depend on row order.
        return (amount * F.col(factor_column)).cast("decimal(38,6)")

    transaction_date = F.col("transaction_date")
    net = F.col("net")
    daily_flows = transactions.groupBy(*CURRENCY_DATE_KEY).agg(
        F.sum(signed_amount()).alias("net")
    )
    monthly_totals = (
        compute_conversion_factors(daily_rates)
        .withColumnRenamed("rate_date", "transaction_date")
        .join(daily_flows, CURRENCY_DATE_KEY, "left")
        .groupBy("currency", month_label(transaction_date).alias("month"))
        .agg(
            F.max(transaction_date).alias("closing_date"),
            F.max_by("factor", transaction_date).alias("closing_factor"),
            F.sum(net).alias("net"),
            F.sum(convert_to_eur(net, "factor")).alias("cost"),
        )
    )
    cumulative_window = Window.partitionBy("currency").orderBy("month")
    position = F.sum(net).over(cumulative_window)
    book_value = F.round(F.sum("cost").over(cumulative_window), 2)
    market_value = F.round(convert_to_eur(position, "closing_factor"), 2)
    return monthly_totals.select(
        "month",
        "currency",
        "closing_date",
        position.alias("net_position"),
        book_value.alias("book_value_eur"),
        market_value.alias("market_value_eur"),
        (market_value - book_value).alias("gain_eur"),
    ).filter(F.col("net_position").isNotNull())
