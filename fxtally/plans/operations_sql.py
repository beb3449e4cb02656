"""DuckDB reference queries for the ``operations`` plans, each written as a full recompute."""

from fxtally.plans.incremental_sql import MERGE_CUSTOMER_UPDATES_SQL
from fxtally.plans.inputs_sql import (
    CUSTOMERS_SQL,
    FINAL_TABLE_SQL,
    MONTH,
    QUOTES_SQL,
    REPORT_MEASURES,
    typed_quotes_sql,
    cast_to_double_sql,
)
from fxtally.plans.quality_sql import (
    COUNTRY_CURRENCY_DEPENDENCY_SQL,
    VALIDATE_TABLES_SQL,
)
from fxtally.plans.rates_sql import EXCHANGE_RATE_EVOLUTION_SQL
from fxtally.plans.reports_sql import MONTHLY_GROWTH_SQL

_ALL_TRANSACTIONS = "FROM main.raw_transactions"
_EARLY_TRANSACTIONS = f"{_ALL_TRANSACTIONS} WHERE load_date < DATE '2023-06-01'"


def _override_raw_transactions(transactions_query: str, query: str) -> str:
    """Wrap ``query`` with a CTE that shadows ``raw_transactions`` with ``transactions_query``."""
    return f"(WITH raw_transactions AS ({transactions_query}) FROM ({query}))"


_RUNS = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, *, failed_rows > {max_failure_rate} * checked_rows AS over_limit,
        NOT bool_or(failed_rows > {max_failure_rate} * checked_rows) OVER () AS published,
        (SELECT count(*) FROM {_override_raw_transactions(transactions_query, FINAL_TABLE_SQL)}) AS own_rows
    FROM {_override_raw_transactions(transactions_query, VALIDATE_TABLES_SQL)}"""
    for run_no, transactions_query, max_failure_rate in (
        (1, _EARLY_TRANSACTIONS, "0.05"),
        (2, _ALL_TRANSACTIONS, "0.001"),
        (3, _ALL_TRANSACTIONS, "0.05"),
    )
)
QUALITY_GATED_LOAD_SQL = f"""
SELECT * EXCLUDE (own_rows),
    coalesce(arg_max(own_rows, run_no) FILTER (published) OVER (ORDER BY run_no), 0) AS final_rows
FROM ({_RUNS})"""

_GROWTH_COLUMNS = [
    "unique_users",
    "transaction_count",
    "total_amount_eur",
    "count_change_pct",
]
WAREHOUSE_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT {load_no} AS load_no, '{report_name}' AS report_name, {period} AS period_label, {subject} AS subject,
        unnest({measures}) AS measure_name, unnest([{", ".join(measures)}]::DOUBLE[]) AS measure_value
    FROM {_override_raw_transactions(transactions_query, report_query)}"""
    for load_no, transactions_query in (
        (1, _EARLY_TRANSACTIONS),
        (2, _ALL_TRANSACTIONS),
    )
    for report_name, report_query, period, subject, measures in (
        ("monthly_growth", MONTHLY_GROWTH_SQL, "month", "country", _GROWTH_COLUMNS),
        (
            "exchange_rate_evolution",
            EXCHANGE_RATE_EVOLUTION_SQL,
            "effective_date::TEXT",
            "to_currency",
            ["evolution_percentage"],
        ),
        (
            "country_currency_dependency",
            COUNTRY_CURRENCY_DEPENDENCY_SQL,
            "'all'",
            "country",
            ["out_count", "main_share"],
        ),
    )
)

_PEAK_LOAD_TRANSACTIONS = f"SELECT * REPLACE (transaction_id::HUGEINT * 4 + copy AS transaction_id) {_ALL_TRANSACTIONS}, range(4) t(copy)"
PEAK_LOAD_RUN_SQL = f"""
SELECT {MONTH} AS month, country, {REPORT_MEASURES}, count(*) FILTER (last_transaction) AS last_count,
    count(*) FILTER (valid_to = transaction_date) AS same_day_count
FROM {_override_raw_transactions(_PEAK_LOAD_TRANSACTIONS, FINAL_TABLE_SQL)} GROUP BY 1, 2"""

_CORRECTED_QUOTES = f"""
WITH winners AS (
    SELECT * EXCLUDE (published_at) FROM ({typed_quotes_sql("rate_corrections")})
    WHERE from_currency = 'GBP' AND to_currency IS NOT NULL AND effective_date IS NOT NULL AND rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY to_currency, effective_date ORDER BY published_at DESC, rate DESC
    ) = 1
)
FROM winners
UNION ALL BY NAME FROM ({QUOTES_SQL}) ANTI JOIN winners USING (from_currency, to_currency, effective_date)"""
PROPAGATE_MASTER_DATA_SQL = cast_to_double_sql(
    FINAL_TABLE_SQL.replace(CUSTOMERS_SQL, MERGE_CUSTOMER_UPDATES_SQL).replace(
        QUOTES_SQL, _CORRECTED_QUOTES
    ),
    "amount_in_eur",
)

_REMAINING_TRANSACTIONS = f"{_ALL_TRANSACTIONS} WHERE load_date NOT BETWEEN DATE '2023-03-01' AND DATE '2023-03-07'"
WITHDRAW_DELIVERY_SQL = f"""
SELECT * REPLACE (amount_in_eur::DOUBLE AS amount_in_eur),
    if(to_json(l) IN (SELECT to_json(e) FROM ({FINAL_TABLE_SQL}) e), 'unchanged', 'updated') AS row_state
FROM {_override_raw_transactions(_REMAINING_TRANSACTIONS, FINAL_TABLE_SQL)} l"""
