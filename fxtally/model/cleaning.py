"""Cast raw rows to typed tables and deduplicate them by id.

Unparseable dates and numbers become null and their rows are kept; ``quality`` reports such rows. Codes
and names are never trimmed or case-folded. Deduplication keeps the row with the earliest date and
breaks ties on the remaining columns, so the result does not depend on input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fxtally import schemas
from fxtally.operators.conversion import DECIMAL_TYPE_NAME, convert_columns
from fxtally.operators.dedup import keep_first
from fxtally.operators.id_ranges import RANGE_COLUMN, build_id_range_partitioner

TRANSACTION_VALUE_COLUMNS = schemas.TRANSACTIONS.names[1:]
RATE_VALUE_COLUMNS = ["effective_date", "from_currency", "to_currency", "rate"]


def type_transactions(raw: DataFrame) -> DataFrame:
    return convert_columns(
        raw, {"transaction_date": "date", "amount": DECIMAL_TYPE_NAME}
    )


def type_rates(raw: DataFrame) -> DataFrame:
    return convert_columns(raw, {"effective_date": "date", "rate": DECIMAL_TYPE_NAME})


def clean_customers(raw: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    return keep_first(
        raw.select(*schemas.CUSTOMERS.names, *summed), ["customer_id"], summed=summed
    )


def clean_transactions(raw: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        return keep_first(
            df,
            [*partition_cols, "transaction_id"],
            TRANSACTION_VALUE_COLUMNS,
            summed=summed,
        ).drop(*partition_cols)

    typed_df = type_transactions(raw).select(*schemas.TRANSACTIONS.names, *summed)
    partitioner = build_id_range_partitioner(typed_df, "transaction_id")
    if partitioner is None:
        return deduplicate(typed_df)
    non_skewed_df, skewed_df = partitioner.split(typed_df)
    return deduplicate(
        partitioner.deal(non_skewed_df.unionByName(deduplicate(skewed_df))),
        RANGE_COLUMN,
    )


def clean_rates(raw: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    typed_df = type_rates(raw).select(*schemas.RATES.names, *summed)
    return keep_first(typed_df, ["exchange_rate_id"], RATE_VALUE_COLUMNS, summed=summed)
