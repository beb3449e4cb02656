"""User counts, transaction counts and EUR totals per period and country.

Each customer has one country, so transactions are pre-aggregated per customer and period before the
country lookup. Having one row per customer and period avoids join skew and reduces the distinct
user count to a row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.money import ratio
from fxtally.functions.periods import (
    month_label,
    month_number,
    month_start,
    quarter_label,
    year_label,
)
from fxtally.model.customers import with_country_as_of
from fxtally.model.enrichment import totals_with_country
from fxtally.operators.dedup import distinct_rows
from fxtally.operators.lookup import join_null_safe

QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}


def monthly_report(enriched: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the monthly report, plus ``extra_aggs``, from materialized rows with a country, such as the final table.

    Rows with a null date or country form their own groups. Users are counted in a separate scan with
    bounded task sizes, so no per-customer sums are shuffled or held in memory.
    """
    keys = ["month_start", "country"]
    df = enriched.select("*", _month())
    user_counts = (
        distinct_rows(df.select(*keys, "customer_id"), "customer_id")
        .groupBy(*keys)
        .agg(_user_count())
    )
    report = join_null_safe(
        user_counts,
        df.groupBy(*keys).agg(*_transaction_aggregates(), *extra_aggs),
        keys,
        "inner",
    )
    return _with_month_label(report)


def build_monthly_report(converted: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the monthly report from converted transactions and cleaned customers."""
    return _aggregate_by_month(aggregate_customer_months(converted, customers))


def build_point_in_time_monthly_report(
    converted: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the monthly report using each customer's country as of the transaction date."""
    customer_days = _aggregate_by_customer(converted, "transaction_date")
    with_country = with_country_as_of(customer_days, customers, updates)
    return _aggregate_by_month(
        with_country.groupBy(_month(), "country", "customer_id").agg(
            *rollup_aggregates()
        )
    )


def build_daily_report(converted: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute unique users, transaction count and EUR total per day and country."""
    customer_days = totals_with_country(
        _aggregate_by_customer(converted, "transaction_date"), customers
    )
    return customer_days.groupBy("transaction_date", "country").agg(
        _user_count(), *rollup_aggregates()
    )


def aggregate_customer_months(converted: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the transaction count and EUR total per customer and ``month_start``, and add the country."""
    return totals_with_country(_aggregate_by_customer(converted, _month()), customers)


def rollup_aggregates() -> list[Column]:
    """Return expressions that sum pre-aggregated transaction counts and EUR totals."""
    return [
        F.sum(name).alias(name) for name in ("transaction_count", "total_amount_eur")
    ]


def build_period_rollup(converted: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up rows with a non-null date per month, quarter, year and overall, by country and in total.

    Within each period, a customer is counted only in their first active month. This makes unique user
    counts additive, so only the small month-by-country aggregate needs to be rolled up.
    """
    month = F.col("month_start")
    prev_month = F.col("before")
    period_labels = {
        "month": month_label(month),
        "quarter": quarter_label(month),
        "year": year_label(month),
        "all": F.lit("all"),
    }

    def build_user_count_struct(level: str) -> Column:
        is_first = (
            prev_month.isNull()
            if level == "all"
            else prev_month.isNull() | (prev_month < F.trunc(month, level))
        )
        user_count = F.count(F.when(is_first, F.col("customer_id"))).alias(
            "unique_users"
        )
        return F.struct(
            F.lit(level).alias("period_level"),
            period_labels[level].alias("period_label"),
            user_count,
        )

    period_keys = ["period_level", "period_label"]
    measures = ["unique_users", "transaction_count", "total_amount_eur"]
    return (
        aggregate_customer_months(
            converted.filter(F.col("transaction_date").isNotNull()), customers
        )
        .withColumn(
            "before",
            F.lag(month).over(Window.partitionBy("customer_id").orderBy(month)),
        )
        .groupBy(month, "country")
        .agg(
            F.array(*map(build_user_count_struct, period_labels)).alias("shares"),
            *rollup_aggregates(),
        )
        .select("*", F.inline("shares"))
        .groupingSets([[*period_keys, "country"], period_keys], *period_keys, "country")
        .agg(
            F.grouping("country").alias("grouping"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select(
            *period_keys,
            (F.col("grouping") == 1).alias("all_countries"),
            "country",
            *measures,
        )
    )


def compute_growth(report: DataFrame) -> DataFrame:
    """Add month-over-month and year-over-year percentage changes to a monthly report, by calendar month."""
    country_window = Window.partitionBy("country").orderBy(
        month_number(F.col("month").cast("date"))
    )

    def pct_change(measure: str, lag_months: int) -> Column:
        prev_value = F.max(measure).over(
            country_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(F.col(measure) - prev_value, F.abs(prev_value)) * 100

    return report.filter(F.col("month").isNotNull()).withColumns(
        {
            "users_change_pct": pct_change("unique_users", 1),
            "count_change_pct": pct_change("transaction_count", 1),
            "amount_change_pct": pct_change("total_amount_eur", 1),
            "count_year_change_pct": pct_change("transaction_count", 12),
        }
    )


def join_previous_report(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Add each group's transaction count and EUR total from a previous version of the monthly report."""
    join_keys = ["month", "country"]
    old_measures = [
        F.col(name).alias(f"old_{name}")
        for name in ("transaction_count", "total_amount_eur")
    ]
    return join_null_safe(
        report, previous_report.select(*join_keys, *old_measures), join_keys, "left"
    )


def estimate_amount_quantiles(
    enriched: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper percentiles of the absolute EUR amount per month and country."""
    abs_amount = F.abs("amount_in_eur").cast("double")
    estimates = F.percentile_approx(
        abs_amount, list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        enriched.groupBy(_month(), "country")
        .agg(
            F.count("amount_in_eur").alias("amount_count"), estimates.alias("estimates")
        )
        .filter(F.col("amount_count") > 0)
        .select(
            month_label("month_start").alias("month"),
            "country",
            "amount_count",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def _month() -> Column:
    return month_start("transaction_date").alias("month_start")


def _user_count() -> Column:
    return F.count("customer_id").alias("unique_users")


def _transaction_aggregates() -> list[Column]:
    return [
        F.count("transaction_id").alias("transaction_count"),
        F.sum("amount_in_eur").alias("total_amount_eur"),
    ]


def _aggregate_by_customer(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys, "customer_id").agg(*_transaction_aggregates())


def _aggregate_by_month(totals: DataFrame) -> DataFrame:
    return _with_month_label(
        totals.groupBy("month_start", "country").agg(
            _user_count(), *rollup_aggregates()
        )
    )


def _with_month_label(report: DataFrame) -> DataFrame:
    return report.select(month_label("month_start").alias("month"), *report.columns[1:])
