"""Customer-level reports.

Transactions are pre-aggregated per customer and day or month before applying window functions, so a
customer's window partition is bounded by the number of periods rather than their transaction count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.money import ratio
from fxtally.functions.periods import DateLike, as_date, month_label, month_start
from fxtally.model.enrichment import totals_with_country
from fxtally.model.history import filter_with_customer_and_date
from fxtally.operators.lookup import join_null_safe
from fxtally.workspace import materialize


def rank_top_customers(
    converted: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by absolute EUR turnover per month and country, with their turnover share.

    Group totals are aggregated separately from the ranking. This lets Spark keep only each group's
    ``top_n`` rows per partition before the shuffle, instead of sorting a whole country in one task.
    """
    group_keys = ["month", "country"]
    customer_totals = (
        filter_with_customer_and_date(converted)
        .groupBy(month_start("transaction_date").alias("month"), "customer_id")
        .agg(
            F.count("amount_in_eur").alias("transaction_count"),
            F.sum(F.abs("amount_in_eur")).alias("turnover_eur"),
        )
        .filter(F.col("transaction_count") > 0)
    )
    turnovers = materialize(totals_with_country(customer_totals, customers))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("turnover_eur"), "customer_id"
    )
    top_customers = turnovers.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_n)
    group_totals = turnovers.groupBy(*group_keys).agg(
        F.sum("turnover_eur").alias("group_turnover")
    )
    return join_null_safe(top_customers, group_totals, group_keys, "inner").select(
        month_label("month").alias("month"),
        "country",
        "rank_no",
        "customer_id",
        "transaction_count",
        "turnover_eur",
        ratio(F.col("turnover_eur"), F.col("group_turnover")).alias("turnover_share"),
    )


def compute_daily_balances(converted: DataFrame) -> DataFrame:
    """Compute each customer's net EUR flow and running balance per active day. Unconverted rows contribute 0."""
    return (
        filter_with_customer_and_date(converted)
        .groupBy("customer_id", "transaction_date")
        .agg(
            _net_eur().alias("net_eur"),
            F.count_if(F.col("amount_in_eur").isNull()).alias("unconverted_count"),
        )
        .withColumn(
            "balance_eur", F.sum("net_eur").over(_cumulative_window("transaction_date"))
        )
    )


def build_month_end_snapshots(
    converted: DataFrame, first_month: DateLike, last_month: DateLike
) -> DataFrame:
    """Return each customer's transaction count, balance and latest transaction as of each month end in a range.

    ``first_month`` and ``last_month`` accept any date in the month. Earlier transactions are included
    in the first snapshot, and months without activity are forward-filled.
    """
    start, end = (
        F.lit(as_date(bound).replace(day=1)) for bound in (first_month, last_month)
    )
    month = F.col("month")
    active_months = (
        filter_with_customer_and_date(converted)
        .withColumn("month", F.greatest(month_start("transaction_date"), start))
        .filter(month <= end)
        .groupBy("customer_id", month)
        .agg(
            F.count("*").alias("count"),
            _net_eur().alias("net_eur"),
            _latest().alias("latest"),
        )
    )
    window = _cumulative_window("month")
    next_active_month = F.lead(month).over(
        Window.partitionBy("customer_id").orderBy(month)
    )
    running_totals = active_months.select(
        "customer_id",
        month,
        F.coalesce(F.add_months(next_active_month, -1), end).alias("until"),
        F.sum("count").over(window).alias("transaction_count"),
        F.sum("net_eur").over(window).alias("balance_eur"),
        "latest",
    )
    snapshot_months = F.sequence(month, "until", F.expr("INTERVAL 1 MONTH"))
    return running_totals.withColumn("month", F.explode(snapshot_months)).select(
        "customer_id",
        F.last_day(month).alias("month_end"),
        "transaction_count",
        "balance_eur",
        F.col("latest.transaction_date").alias("last_date"),
        F.col("latest.transaction_id").alias("last_transaction_id"),
    )


def summarize_customer_activity(
    transactions: DataFrame, customers: DataFrame, report_date: DateLike
) -> DataFrame:
    """Summarize the first and last transaction, longest gap and idle days for each customer in ``customers``."""
    day = F.col("transaction_date")
    gap_days = F.datediff(
        day, F.lag(day).over(Window.partitionBy("customer_id").orderBy(day))
    )
    activity = (
        filter_with_customer_and_date(transactions)
        .groupBy("customer_id", day)
        .agg(
            F.count("*").alias("count"), F.max("transaction_id").alias("transaction_id")
        )
        .withColumn("pause", F.coalesce(gap_days, F.when(F.col("count") > 1, 0)))
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("transaction_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.max_by("transaction_id", day).alias("last_transaction_id"),
            F.max("pause").alias("longest_gap_days"),
        )
    )
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "country")
        .join(activity, "customer_id", "left")
        .fillna({"transaction_count": 0})
        .withColumn("idle_days", F.datediff(F.lit(as_date(report_date)), "last_date"))
    )


def _net_eur() -> Column:
    return F.coalesce(F.sum("amount_in_eur"), F.lit(0))


def _latest() -> Column:
    return F.max(F.struct("transaction_date", "transaction_id"))


def _cumulative_window(order_column: str):
    customer_window = Window.partitionBy("customer_id").orderBy(order_column)
    return customer_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
