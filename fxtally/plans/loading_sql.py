"""DuckDB reference queries for the ``loading`` plans."""

from fxtally.plans.inputs_sql import (
    CUSTOMERS_SQL,
    FINAL_TABLE_SQL,
    FIRST_MESSAGES_SQL,
    MONTH,
    QUOTES_SQL,
    TRANSACTIONS_SQL,
    clean_customers_sql,
    date_of,
    keep_first_sql,
    parse_integer_sql,
    clean_quotes_sql,
    clean_transactions_sql,
    typed_transactions_sql,
    cast_to_double_sql,
)

LOAD_CUSTOMERS_SQL = CUSTOMERS_SQL
LOAD_TRANSACTIONS_SQL = cast_to_double_sql(TRANSACTIONS_SQL, "amount")
LOAD_EXCHANGE_RATES_SQL = cast_to_double_sql(QUOTES_SQL, "rate")
CONVERT_DATA_TYPES_SQL = cast_to_double_sql(
    typed_transactions_sql("raw_transactions"), "amount"
)
CUSTOMER_TRANSACTIONS_SQL = cast_to_double_sql(FINAL_TABLE_SQL, "amount_in_eur")
EXPORT_FINAL_CSV_SQL = CUSTOMER_TRANSACTIONS_SQL

_LINE_ORDER = (
    """l_shipdate l_partkey l_suppkey l_quantity l_extendedprice l_discount l_tax
    l_returnflag l_linestatus""".split()
)
DEDUP_COMPOSITE_KEY_SQL = f"""
SELECT * FROM lineitem {keep_first_sql("l_orderkey, l_linenumber", *_LINE_ORDER)}"""

INGESTION_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {raw_table}) AS rows_in,
        (SELECT count(*) FROM ({cleaned_query})) AS rows_out"""
    for dataset, raw_table, cleaned_query in (
        ("customers", "raw_customers", CUSTOMERS_SQL),
        ("exchange_rates", "raw_exchange_rates", QUOTES_SQL),
        ("transactions", "raw_transactions", TRANSACTIONS_SQL),
    )
)

PUBLISH_FINAL_BY_MONTH_SQL = f"""
SELECT {MONTH} AS month, count(*) AS row_count,
    count(*) FILTER (amount_in_eur IS NULL) AS unconverted_count,
    count(*) FILTER (last_transaction) AS last_count,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    sum(amount_in_eur)::DOUBLE AS total_amount_eur
FROM ({FINAL_TABLE_SQL}) GROUP BY 1"""

MULTI_SOURCE_LOAD_SQL = f"""
SELECT transaction_id, transaction_date, customer_id, transaction_type, currency,
    amount::DOUBLE AS amount, source_name,
    (count(*) OVER (PARTITION BY transaction_id))::INT AS source_count
FROM (
    SELECT *, 'ledger' AS source_name, 1 AS trust FROM ledger_entries
    UNION ALL BY NAME SELECT *, 'files' AS source_name, 2 AS trust FROM ({TRANSACTIONS_SQL})
    UNION ALL BY NAME SELECT *, 'topic' AS source_name, 3 AS trust FROM ({FIRST_MESSAGES_SQL})
) WHERE transaction_id IS NOT NULL {keep_first_sql("transaction_id", "trust")}"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_CLASSIFIED_LINES = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
    ] END AS fields
    FROM landing_lines
), headers AS (SELECT * FROM split {keep_first_sql("file_name", "line_no")})
SELECT s.*, h.line_text AS header_text, h.fields AS header_fields, CASE
    WHEN s.line_no = h.line_no THEN 'header'
    WHEN trim(s.line_text, ' ') = '' THEN 'blank'
    WHEN s.line_text = h.line_text THEN 'repeated'
    WHEN s.fields IS NULL OR h.fields IS NULL OR len(s.fields) <> len(h.fields) THEN 'malformed'
    ELSE 'good' END AS kind
FROM split s JOIN headers h USING (file_name)"""

CSV_DELIVERY_AUDIT_SQL = f"""
SELECT file_name, header_text, count(*) FILTER (kind = 'good') AS good_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'repeated') AS repeated_headers,
    count(*) FILTER (kind = 'malformed') AS malformed_lines
FROM ({_CLASSIFIED_LINES}) GROUP BY 1, 2"""

CSV_SCHEMA_INFERENCE_SQL = rf"""
WITH lines AS ({_CLASSIFIED_LINES}), cells AS (
    SELECT file_name, kind, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM lines
), types AS (
    SELECT file_name, column_no, count(*) AS value_count, CASE
        WHEN bool_and({parse_integer_sql("cell")} IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')) THEN 'double'
        WHEN bool_or({date_of("cell")} IS NULL) THEN 'string'
        WHEN bool_and(length(trim(cell, ' ')) = 10) THEN 'date'
        WHEN bool_and(regexp_full_match(trim(cell, ' ')[11:], '([ T]([01]\d|2[0-3])(:[0-5]\d){{2}})?'))
            THEN 'timestamp'
        END AS inferred_type
    FROM cells WHERE kind = 'good' AND cell <> '' GROUP BY 1, 2
)
SELECT file_name, column_no, cell AS column_name, coalesce(inferred_type, 'string') AS inferred_type,
    coalesce(value_count, 0) AS value_count
FROM cells LEFT JOIN types USING (file_name, column_no) WHERE kind = 'header'"""


def _csv_records_sql(folder: str, **column_types: str) -> str:
    def column_sql(name: str, sql_type: str) -> str:
        text = f"nullif(fields[list_position(header_fields, '{name}')], '')"
        return f"{text if sql_type == 'TEXT' else parse_integer_sql(text, sql_type)} AS {name}"

    columns = ", ".join(
        column_sql(name, sql_type) for name, sql_type in column_types.items()
    )
    return f"""(SELECT {columns} FROM ({_CLASSIFIED_LINES})
        WHERE kind = 'good' AND starts_with(file_name, '{folder}/'))"""


CUSTOMER_RECORDS = _csv_records_sql(
    "customer",
    customer_id="BIGINT",
    country="TEXT",
    customer_age="INT",
    customer_gender="TEXT",
)
TRANSACTION_RECORDS = _csv_records_sql(
    "transaction",
    transaction_id="BIGINT",
    transaction_date="TEXT",
    customer_id="BIGINT",
    transaction_type="TEXT",
    currency="TEXT",
    amount="TEXT",
)
RATE_RECORDS = _csv_records_sql(
    "exchange_rate",
    exchange_rate_id="BIGINT",
    from_currency="TEXT",
    to_currency="TEXT",
    effective_date="TEXT",
    rate="TEXT",
)
CSV_INGEST_CUSTOMERS_SQL = clean_customers_sql(CUSTOMER_RECORDS)
CSV_INGEST_TRANSACTIONS_SQL = cast_to_double_sql(
    clean_transactions_sql(TRANSACTION_RECORDS), "amount"
)
CSV_INGEST_EXCHANGE_RATES_SQL = cast_to_double_sql(
    clean_quotes_sql(RATE_RECORDS), "rate"
)
