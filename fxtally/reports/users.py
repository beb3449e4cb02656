"""Active user reports: exact counts over rolling windows and estimates from mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.periods import month_label, month_start, quarter_label
from fxtally.model.enrichment import totals_with_country
from fxtally.model.history import filter_with_customer_and_date

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def rolling_users(
    transactions: DataFrame, customers: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute exact unique user counts per country for each active day and its trailing ``window_days``.

    A customer enters the rolling count with a transaction and exits ``window_days`` later unless they
    transact again by then. The count is the running sum of entries minus exits, which avoids
    exploding rows across the days of the window or holding sets of customer IDs in memory.
    """
    if window_days < 1:
        raise ValueError("the period must have at least one day")
    day = F.col("transaction_date")
    customer_window = Window.partitionBy("customer_id").orderBy(day)

    def gap_exceeds_window(start_date: Column, end_date: Column) -> Column:
        return F.coalesce(F.datediff(end_date, start_date) > window_days, F.lit(True))

    customer_days = (
        filter_with_customer_and_date(transactions).groupBy("customer_id", day).count()
    )
    country_days = (
        totals_with_country(customer_days, customers)
        .withColumns(
            {
                "enters": gap_exceeds_window(F.lag(day).over(customer_window), day),
                "leaves": gap_exceeds_window(day, F.lead(day).over(customer_window)),
            }
        )
        .groupBy("country", day)
        .agg(
            F.count("*").alias("daily_users"),
            F.count_if("enters").alias("entries"),
            F.count_if("leaves").alias("last_visits"),
            F.sum("count").alias("transactions"),
        )
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date(day))
    cumulative_entries = F.sum("entries").over(
        country_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    cumulative_exits = F.sum("last_visits").over(
        country_window.rangeBetween(Window.unboundedPreceding, -window_days)
    )
    return country_days.select(
        "country",
        day,
        "daily_users",
        (cumulative_entries - F.coalesce(cumulative_exits, F.lit(0))).alias(
            "rolling_users"
        ),
        F.sum("transactions")
        .over(country_window.rangeBetween(1 - window_days, 0))
        .alias("rolling_transactions"),
    )


def compute_user_retention(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count new, retained and returning users per month and country, plus those inactive the next month."""
    month = F.col("month_start")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    active_months = (
        filter_with_customer_and_date(transactions)
        .select("customer_id", month_start("transaction_date").alias("month_start"))
        .distinct()
    )
    prev_active_month = F.col("before")
    next_active_month = F.col("after")
    counts = (
        totals_with_country(active_months, customers)
        .withColumns(
            {
                "before": F.lag(month).over(customer_window),
                "after": F.lead(month).over(customer_window),
            }
        )
        .groupBy(month, "country")
        .agg(
            F.count("*").alias("unique_users"),
            F.count_if(prev_active_month.isNull()).alias("new_users"),
            F.count_if(prev_active_month == F.add_months(month, -1)).alias(
                "retained_users"
            ),
            F.count_if(prev_active_month < F.add_months(month, -1)).alias(
                "returning_users"
            ),
            F.count_if(~next_active_month.eqNullSafe(F.add_months(month, 1))).alias(
                "lapsing_users"
            ),
        )
    )
    return counts.select(month_label(month).alias("month"), *counts.columns[1:])


def estimate_monthly_users(transactions: DataFrame) -> DataFrame:
    """Compute approximate user counts and exact transaction counts per month and country.

    HyperLogLog sketches are shuffled instead of individual customer IDs.
    """
    counts = transactions.groupBy(
        month_start("transaction_date").alias("month"), "country"
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).alias(
            "approx_users"
        ),
        F.count("transaction_id").alias("transaction_count"),
    )
    return counts.withColumn("month", month_label("month"))


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active customers per day and country."""
    return (
        filter_with_customer_and_date(transactions)
        .groupBy("transaction_date", "country")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_users_per_period(
    sketches: DataFrame, label_column: str, period: Column
) -> DataFrame:
    """Merge daily sketches to estimate unique users per ``period``, by country and in total."""
    return (
        sketches.withColumn(label_column, period)
        .groupingSets(
            [[label_column, "country"], [label_column]], label_column, "country"
        )
        .agg(
            (F.grouping("country") == 1).alias("all_countries"),
            F.count_distinct("transaction_date").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
        )
        .select(label_column, "all_countries", "country", "active_days", "approx_users")
    )


def estimate_users_per_quarter(sketches: DataFrame) -> DataFrame:
    return estimate_users_per_period(
        sketches, "quarter_label", quarter_label("transaction_date")
    )
