"""Per-customer transaction history with validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fxtally.model.enrichment import with_converted_amount
from fxtally.operators.sequence import order_by_day_and_id, with_lag_lead
from fxtally.operators.skew import HotKeys, find_hot_keys
from fxtally.schemas import FINAL_TABLE
from fxtally.workspace import ParquetCheckpointer

HISTORY_COLUMNS = ["valid_from", "valid_to", "last_transaction"]
FACT_COLUMNS = [name for name in FINAL_TABLE.names if name not in HISTORY_COLUMNS]
_HISTORY_ORDER = ["transaction_date", "transaction_id", "amount_in_eur"]


def heavy_customers(transactions: DataFrame) -> HotKeys:
    """Find customers with too many rows for one task. Accepts raw or cleaned transactions."""
    return find_hot_keys(transactions, ["customer_id"])


def build_final_table(
    transactions: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    heavy: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return every cleaned transaction with its country, signed EUR amount and history columns.

    The history window and country join share one shuffle by customer, with ``tasks`` partitions if given.
    """
    converted = with_converted_amount(transactions, rates).select(
        "customer_id", *_HISTORY_ORDER
    )
    countries = customers.select("customer_id", "country")
    return historize(converted, heavy, countries, tasks=tasks).select(
        *FINAL_TABLE.names
    )


def historize(
    converted: DataFrame,
    heavy: HotKeys | None = None,
    customers: DataFrame | None = None,
    scratch: ParquetCheckpointer | None = None,
    tie_breakers: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add the three history columns, ordering each customer's rows by date, id and EUR amount.

    ``valid_to`` is the next row's date. ``valid_from`` is the previous row's ``valid_to``: null on
    the first row and the row's own date after that. ``last_transaction`` flags a null ``valid_to``.
    Null dates sort first, and rows with a null customer share one history. If ``customers`` is
    given, its columns are joined in as well.
    """
    order_by = [*_HISTORY_ORDER, *tie_breakers]
    return _with_adjacent_dates(
        converted, order_by, heavy, attributes=customers, scratch=scratch, tasks=tasks
    ).selectExpr(
        "* EXCEPT (position, previous, following)",
        "CASE WHEN position > 1 THEN transaction_date END AS valid_from",
        "following AS valid_to",
        "following IS NULL AS last_transaction",
    )


def validity_intervals(
    transactions: DataFrame, heavy: HotKeys | None = None
) -> DataFrame:
    """Build half-open intervals between consecutive transaction dates, numbered per customer.

    Every day from a customer's first transaction onward is in exactly one interval, so finding the
    latest transaction as of a date is a range lookup. Rows with a null customer or date are dropped.
    """
    order_by = ["transaction_date", "transaction_id"]
    valid_transactions = filter_with_customer_and_date(transactions).select(
        "customer_id", *order_by
    )
    return _with_adjacent_dates(valid_transactions, order_by, heavy).selectExpr(
        "transaction_id",
        "customer_id",
        "position AS sequence_no",
        "transaction_date AS valid_from",
        "following AS valid_to",
        "following IS NULL AS is_current",
    )


def filter_with_customer_and_date(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id`` and ``transaction_date``."""
    return transactions.filter(
        "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    )


def _with_adjacent_dates(
    df: DataFrame, order_by: list[str], heavy: HotKeys | None, **options
) -> DataFrame:
    """Add the row number and the previous and next transaction dates per customer, by ``order_by``."""
    heavy = heavy_customers(df) if heavy is None else heavy
    ordering = order_by_day_and_id(df.sparkSession, "customer_id", order_by, heavy)
    return with_lag_lead(df, ordering, "transaction_date", heavy=heavy, **options)
