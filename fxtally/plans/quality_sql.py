"""DuckDB SQL equivalents of the plans in ``quality``."""

from fxtally.plans.inputs_sql import (
    CROSS_RATES_SQL,
    DAILY_RATES_SQL,
    LOCATED_SQL,
    MONTH,
    QUOTES_SQL,
    TRANSACTION_ORDER,
    TRANSACTIONS_SQL,
    date_of,
    keep_first_sql,
    number_of,
    typed_quotes_sql,
    typed_transactions_sql,
)
from fxtally.schemas import INPUT_TABLES

_RAW_TABLES = ("raw_customers", "raw_transactions", "raw_exchange_rates")

PROFILE_COLUMNS_SQL = " UNION ALL ".join(f"""(
    WITH texts AS (SELECT {column}::TEXT AS value FROM {table}), commonest AS (
        SELECT value, count(*) AS uses FROM texts WHERE value IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
    )
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count,
        count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
        (SELECT value FROM commonest) AS commonest_value, (SELECT uses FROM commonest) AS commonest_count
    FROM texts)""" for table in _RAW_TABLES for column in INPUT_TABLES[table].names)

_RULES = {
    "raw_customers": {
        "null_key": "customer_id IS NULL",
        "missing_country": "trim(coalesce(country, ''), ' ') = ''",
    },
    "raw_transactions": {
        "null_key": "transaction_id IS NULL",
        "bad_date": f"{date_of('transaction_date')} IS NULL",
        "bad_number": f"{number_of('amount')} IS NULL",
        "null_customer": "customer_id IS NULL",
        "unknown_type": "(transaction_type IN ('in', 'out')) IS NOT TRUE",
        "unknown_currency": "(currency IN (SELECT to_currency FROM raw_exchange_rates)) IS NOT TRUE",
    },
    "raw_exchange_rates": {
        "null_key": "exchange_rate_id IS NULL",
        "bad_date": f"{date_of('effective_date')} IS NULL",
        "bad_number": f"{number_of('rate')} IS NULL",
        "nonpositive_rate": f"{number_of('rate')} <= 0",
        "missing_base_rate": f"""{date_of("effective_date")} IS NOT NULL
            AND {date_of("effective_date")} NOT IN (
                SELECT effective_date FROM ({typed_quotes_sql("raw_exchange_rates")})
                WHERE from_currency = 'GBP' AND to_currency = 'GBP' AND effective_date IS NOT NULL
            )""",
    },
}

VALIDATE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name,
        (SELECT count(*) FROM {table}) AS checked_rows, count(*) AS failed_rows
    FROM {table} WHERE {failure_condition}"""
    for table, rules in _RULES.items()
    for rule, failure_condition in rules.items()
)

_REASONS = ", ".join(
    f"CASE WHEN {failure_condition} THEN '{rule}' END"
    for rule, failure_condition in _RULES["raw_transactions"].items()
)
QUARANTINE_TRANSACTIONS_SQL = f"""
SELECT * FROM (SELECT *, concat_ws(',', {_REASONS}) AS reasons FROM raw_transactions)
WHERE reasons <> ''"""

TYPE_CONVERSION_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
        '{target_type}' AS target_type, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL AND {cast_sql(column)} IS NULL GROUP BY {column}"""
    for table, column, target_type, cast_sql in (
        ("raw_transactions", "transaction_date", "date", date_of),
        ("raw_transactions", "amount", "double", number_of),
        ("raw_exchange_rates", "effective_date", "date", date_of),
        ("raw_exchange_rates", "rate", "double", number_of),
    )
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {INPUT_TABLES[table].names[0]} AS key_value,
        count(*) AS row_count, count(DISTINCT to_json(version)) AS version_count
    FROM (SELECT COLUMNS(lambda name: name <> 'load_date') FROM {table}) AS version
    GROUP BY 2 HAVING count(*) > 1""" for table in _RAW_TABLES
)

RATE_KEY_CONFLICTS_SQL = f"""
WITH transactions AS ({TRANSACTIONS_SQL}), conflicts AS (
    SELECT effective_date, from_currency, to_currency, count(*) AS quote_count,
        min(rate)::DOUBLE AS min_rate, max(rate)::DOUBLE AS max_rate
    FROM ({QUOTES_SQL})
    WHERE effective_date IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) > 1
)
SELECT *, (
    SELECT count(*) FROM transactions
    WHERE transaction_date = effective_date AND (currency = to_currency OR to_currency = 'EUR')
) AS exposed_transactions
FROM conflicts"""

RATE_SPIKE_CHECK_SQL = f"""
WITH neighbours AS (
    SELECT to_currency, effective_date, rate::DECIMAL(30, 6) AS own,
        lag(own) OVER days AS earlier, lead(own) OVER days AS later
    FROM ({DAILY_RATES_SQL}) WINDOW days AS (PARTITION BY to_currency ORDER BY effective_date)
)
SELECT to_currency, effective_date, own::DOUBLE AS rate, earlier::DOUBLE AS previous_rate,
    later::DOUBLE AS next_rate, CASE WHEN own > earlier THEN 'up' ELSE 'down' END AS direction
FROM neighbours
WHERE (own > 1.2 * earlier AND own > 1.2 * later) OR (earlier > 1.2 * own AND later > 1.2 * own)"""

MISSING_RATE_REPORT_SQL = f"""
WITH quotes AS ({QUOTES_SQL}), needed AS (
    SELECT transaction_date, currency, count(*) AS transaction_count FROM ({TRANSACTIONS_SQL})
    WHERE transaction_date IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM quotes WHERE effective_date = transaction_date) THEN 'no_rates'
    WHEN NOT EXISTS (FROM quotes WHERE effective_date = transaction_date AND to_currency = 'EUR')
        THEN 'no_eur_quote'
    WHEN NOT EXISTS (FROM quotes WHERE effective_date = transaction_date AND to_currency = currency)
        THEN 'no_currency_quote'
    WHEN NOT EXISTS (
        FROM quotes a JOIN quotes b USING (effective_date, from_currency)
        WHERE effective_date = transaction_date AND a.to_currency = currency AND b.to_currency = 'EUR'
    ) THEN 'no_common_base'
    ELSE 'unusable_rate' END AS cause
FROM needed ANTI JOIN ({CROSS_RATES_SQL}) r
    ON r.effective_date = transaction_date AND r.from_currency = currency AND r.rate IS NOT NULL"""

ORPHAN_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS transaction_count, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    customer_id IN (SELECT customer_id FROM customer_updates) AS in_change_log
FROM ({TRANSACTIONS_SQL}) t ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY 1"""

COUNTRY_CURRENCY_VIOLATIONS_SQL = f"""
SELECT transaction_id, transaction_date, customer_id, country, t.currency,
    home.currency AS expected_currency, amount::DOUBLE AS amount
FROM ({LOCATED_SQL}) t JOIN country_currencies home USING (country)
WHERE transaction_type = 'out' AND t.currency IS DISTINCT FROM home.currency"""

COUNTRY_CURRENCY_DEPENDENCY_SQL = f"""
SELECT country, sum(uses)::BIGINT AS out_count, count(*) AS currency_count,
    first(currency ORDER BY uses DESC, currency) AS main_currency,
    max(uses) / sum(uses) AS main_share, count(*) = 1 AS dependency_holds
FROM (
    SELECT country, currency, count(*) AS uses FROM ({LOCATED_SQL})
    WHERE transaction_type = 'out' AND currency IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
) GROUP BY 1"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN f.{column} IS DISTINCT FROM l.{column} THEN '{column}' END"
    for column in TRANSACTION_ORDER
)
RECONCILE_LEDGER_SQL = f"""
WITH files AS (FROM ({TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL)
SELECT transaction_id, 'different' AS finding, concat_ws(',', {_DIFFERENCES}) AS differing_columns,
    f.amount::DOUBLE AS file_amount, l.amount::DOUBLE AS ledger_amount
FROM files f JOIN ledger_entries l USING (transaction_id) WHERE differing_columns <> ''
UNION ALL
SELECT transaction_id, 'missing_in_files', NULL, NULL, amount::DOUBLE
FROM ledger_entries ANTI JOIN files USING (transaction_id)
UNION ALL
SELECT transaction_id, 'missing_in_ledger', NULL, amount::DOUBLE, NULL
FROM files ANTI JOIN ledger_entries USING (transaction_id)
WHERE transaction_date >= DATE '2023-01-01'"""

RESUBMITTED_TRANSACTIONS_SQL = f"""
SELECT * REPLACE (amount::DOUBLE AS amount), min(transaction_id) OVER alike AS original_id,
    count(*) OVER alike AS group_size
FROM ({TRANSACTIONS_SQL}) t WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, transaction_date, transaction_type, currency, t.amount)
QUALIFY transaction_id > original_id"""

_TYPED_TRANSACTIONS = typed_transactions_sql("raw_transactions")

DISCARDED_TRANSACTIONS_SQL = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT f.* EXCLUDE (load_date) REPLACE (f.amount::DOUBLE AS amount),
        concat_ws(',', {_DIFFERENCES}) AS differing_columns
    FROM ({_TYPED_TRANSACTIONS}) f JOIN ({TRANSACTIONS_SQL}) l
        ON f.transaction_id IS NOT DISTINCT FROM l.transaction_id
) WHERE differing_columns <> '' GROUP BY ALL"""

DELIVERY_LATENESS_SQL = f"""
WITH kept AS (
    SELECT *, (load_date - transaction_date)::INT AS delay FROM ({_TYPED_TRANSACTIONS})
    {keep_first_sql("transaction_id", *TRANSACTION_ORDER, "load_date")}
)
SELECT {MONTH} AS month, count(*) AS transaction_count, count(*) FILTER (delay > 1) AS late_count,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS settled_days,
    max(delay) AS longest_delay_days, max(load_date) AS last_delivery
FROM kept WHERE transaction_date IS NOT NULL GROUP BY 1"""

QUOTE_CONSISTENCY_CHECK_SQL = f"""
WITH daily AS ({DAILY_RATES_SQL})
SELECT q.* REPLACE (q.rate::DOUBLE AS rate), bought.rate::DOUBLE / sold.rate::DOUBLE AS implied_rate,
    (q.rate::DOUBLE / implied_rate - 1) * 100 AS deviation_percentage
FROM ({QUOTES_SQL}) q
JOIN daily sold ON sold.effective_date = q.effective_date AND sold.to_currency = q.from_currency
JOIN daily bought ON bought.effective_date = q.effective_date AND bought.to_currency = q.to_currency
WHERE q.from_currency <> 'GBP' AND q.rate > 0 AND abs(deviation_percentage) > 1"""
