"""DuckDB reference queries for the cleaned and converted tables, over views named after the raw tables.

The queries favour readability over performance and share no logic with the Spark code. Monetary
values use fixed-point arithmetic (integer millionths and thousandths).
"""


def date_of(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '(?s) *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?')
            AND NOT starts_with(trim({text}, ' '), '0000')
        THEN try_cast(left(trim({text}, ' '), 10) AS DATE) END"""


def number_of(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]{{1,12}}(\.[0-9]{{1,6}})?')
        THEN try_cast(trim({text}, ' ') AS DECIMAL(18, 6)) END"""


def parse_integer_sql(text: str, sql_type: str = "BIGINT") -> str:
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+')
        THEN try_cast(trim({text}, ' ') AS {sql_type}) END"""


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, rounded half away from zero to three decimals."""
    return _round_thousandths_sql(
        f"{_scaled_integer_sql(numerator, 6)} * 1000",
        f"nullif({_scaled_integer_sql(denominator, 6)}, 0)",
    )


def signed_amount_sql(rate: str) -> str:
    """Return SQL for ``amount * rate``, negated for outgoing payments.

    The result is rounded half away from zero to three decimals.
    """
    sign = "CASE WHEN transaction_type = 'out' THEN -1 ELSE 1 END"
    return _round_thousandths_sql(
        f"{sign} * {_scaled_integer_sql('amount', 6)} * {_scaled_integer_sql(rate, 3)}",
        "1000000",
    )


def _scaled_integer_sql(value: str, scale: int) -> str:
    return f"(({value})::DECIMAL(38, {scale}) * {10**scale})::HUGEINT"


def _round_thousandths_sql(numerator: str, denominator: str) -> str:
    rounded_magnitude = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"((sign({numerator}) * sign({denominator}) * ({rounded_magnitude}))::DECIMAL(34, 0) * 0.001)"


def keep_first_sql(partition_by: str, *order_by: str) -> str:
    order_clause = ", ".join(f"{column} NULLS FIRST" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_clause}) = 1"


TRANSACTION_ORDER = (
    "transaction_date",
    "customer_id",
    "transaction_type",
    "currency",
    "amount",
)


def clean_customers_sql(source: str) -> str:
    return f"""
    SELECT customer_id, country, customer_age, customer_gender FROM {source}
    {keep_first_sql("customer_id", "country", "customer_age", "customer_gender")}"""


def typed_transactions_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE (
        {date_of("transaction_date")} AS transaction_date, {number_of("amount")} AS amount
    ) FROM {source}"""


def clean_transactions_sql(source: str) -> str:
    return f"""
    SELECT transaction_id, transaction_date, customer_id, transaction_type, currency, amount
    FROM ({typed_transactions_sql(source)}) {keep_first_sql("transaction_id", *TRANSACTION_ORDER)}"""


def typed_quotes_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE ({date_of("effective_date")} AS effective_date, {number_of("rate")} AS rate)
    FROM {source}"""


def clean_quotes_sql(source: str) -> str:
    return f"""
    SELECT * FROM ({typed_quotes_sql(source)})
    {keep_first_sql("exchange_rate_id", "effective_date", "from_currency", "to_currency", "rate")}"""


CUSTOMERS_SQL = clean_customers_sql("raw_customers")
TRANSACTIONS_SQL = clean_transactions_sql("raw_transactions")
QUOTES_SQL = clean_quotes_sql("raw_exchange_rates")

LOCATED_SQL = f"""
SELECT t.*, c.country FROM ({TRANSACTIONS_SQL}) t LEFT JOIN ({CUSTOMERS_SQL}) c USING (customer_id)"""


def cross_rates_sql(target_currency: str) -> str:
    return f"""
    WITH quotes AS ({QUOTES_SQL})
    SELECT a.effective_date, a.to_currency AS from_currency, b.to_currency,
        {rounded_quotient_sql("b.rate", "a.rate")} AS rate
    FROM quotes a JOIN quotes b
        ON a.effective_date = b.effective_date AND a.from_currency = b.from_currency
    WHERE b.to_currency = '{target_currency}'"""


CROSS_RATES_SQL = cross_rates_sql("EUR")

DAILY_RATES_SQL = f"""
SELECT to_currency, effective_date, exchange_rate_id, rate,
    count(*) OVER (PARTITION BY to_currency, effective_date) AS quote_count
FROM ({QUOTES_SQL})
WHERE from_currency = 'GBP' AND to_currency IS NOT NULL AND effective_date IS NOT NULL AND rate > 0
{keep_first_sql("to_currency, effective_date", "exchange_rate_id")}"""


def eur_factors_sql(daily_rates_query: str) -> str:
    return f"""
    WITH daily AS ({daily_rates_query})
    SELECT own.to_currency AS currency, effective_date AS rate_date,
        eur.rate::DOUBLE / own.rate::DOUBLE AS factor, {rounded_quotient_sql("eur.rate", "own.rate")} AS rate
    FROM daily own JOIN daily eur USING (effective_date) WHERE eur.to_currency = 'EUR'"""


def enriched_sql(transactions_query: str, target_currency: str = "EUR") -> str:
    return f"""
    SELECT t.*, c.country, r.rate, {signed_amount_sql("r.rate")} AS amount_in_eur
    FROM ({transactions_query}) t
    LEFT JOIN ({CUSTOMERS_SQL}) c USING (customer_id)
    LEFT JOIN ({cross_rates_sql(target_currency)}) r
        ON r.from_currency = t.currency AND r.effective_date = t.transaction_date"""


def final_table_sql(transactions_query: str) -> str:
    return f"""
    WITH numbered AS (
        SELECT transaction_id, transaction_date, customer_id, country, amount_in_eur,
            row_number() OVER (
                PARTITION BY customer_id
                ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST,
                    amount_in_eur NULLS FIRST
            ) AS place
        FROM ({enriched_sql(transactions_query)})
    ), ended AS (
        SELECT *, lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY place) AS valid_to
        FROM numbered
    )
    SELECT * EXCLUDE (place, valid_to),
        lag(valid_to) OVER (PARTITION BY customer_id ORDER BY place) AS valid_from,
        valid_to, valid_to IS NULL AS last_transaction
    FROM ended"""


MONTH = "strftime(transaction_date, '%Y-%m')"
QUARTER = "strftime(transaction_date, '%Y') || '-Q' || quarter(transaction_date)"
REPORT_MEASURES = """count(DISTINCT customer_id) AS unique_users,
    count(transaction_id) AS transaction_count, sum(amount_in_eur)::DOUBLE AS total_amount_eur"""


def monthly_report_sql(enriched_query: str) -> str:
    return f"SELECT {MONTH} AS month, country, {REPORT_MEASURES} FROM ({enriched_query}) GROUP BY 1, 2"


def cast_to_double_sql(query: str, *columns: str) -> str:
    casts = ", ".join(f"{column}::DOUBLE AS {column}" for column in columns)
    return f"SELECT * REPLACE ({casts}) FROM ({query})"


EUR_FACTORS_SQL = eur_factors_sql(DAILY_RATES_SQL)
ENRICHED_SQL = enriched_sql(TRANSACTIONS_SQL)
FINAL_TABLE_SQL = final_table_sql(TRANSACTIONS_SQL)


def _json_integer_sql(name: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(body, '$.{name}') AS BIGINT) END AS {name}"""


def _json_text_sql(name: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{name}') = 'VARCHAR'
        THEN json_extract_string(body, '$.{name}') END AS {name}"""


PARSED_MESSAGES_SQL = typed_transactions_sql(f"""(
    SELECT * EXCLUDE (body), {_json_integer_sql("transaction_id")}, {_json_text_sql("transaction_date")},
        {_json_integer_sql("customer_id")}, {_json_text_sql("transaction_type")}, {_json_text_sql("currency")},
        {_json_text_sql("amount")}
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM transaction_messages)
)""")

READABLE_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, received_at, transaction_id, transaction_date, customer_id,
    transaction_type, currency, amount
FROM ({PARSED_MESSAGES_SQL}) WHERE transaction_id IS NOT NULL"""

FIRST_MESSAGES_SQL = f"""
SELECT transaction_id, transaction_date, customer_id, transaction_type, currency, amount,
    msg_partition, msg_offset, received_at
FROM ({READABLE_MESSAGES_SQL})
{keep_first_sql("transaction_id", "received_at", "msg_partition", "msg_offset")}"""
