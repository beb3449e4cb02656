"""DuckDB SQL equivalents of the plans in ``streams``, giving their results once all input is processed."""

from fxtally.plans.incremental_sql import MERGE_CUSTOMER_UPDATES_SQL
from fxtally.plans.inputs_sql import (
    FIRST_MESSAGES_SQL,
    PARSED_MESSAGES_SQL,
    QUOTES_SQL,
    READABLE_MESSAGES_SQL,
    REPORT_MEASURES,
    enriched_sql,
    final_table_sql,
    keep_first_sql,
    monthly_report_sql,
    cast_to_double_sql,
)
from fxtally.plans.rates_sql import NEXT_QUOTE_CHANGE

STREAM_INGEST_SQL = cast_to_double_sql(READABLE_MESSAGES_SQL, "amount")
STREAM_DEDUP_SQL = cast_to_double_sql(FIRST_MESSAGES_SQL, "amount")
STREAM_HISTORY_SQL = cast_to_double_sql(
    final_table_sql(FIRST_MESSAGES_SQL), "amount_in_eur"
)
STREAM_MONTHLY_REPORT_SQL = monthly_report_sql(enriched_sql(FIRST_MESSAGES_SQL))
STREAM_CUSTOMER_UPSERT_SQL = MERGE_CUSTOMER_UPDATES_SQL

STREAM_DEAD_LETTERS_SQL = f"""
SELECT msg_partition, msg_offset, received_at, msg_key, msg_value
FROM ({PARSED_MESSAGES_SQL}) WHERE transaction_id IS NULL"""

STREAM_INGESTION_METRICS_SQL = f"""
SELECT received_at::DATE AS received_date, msg_partition, count(*) AS message_count,
    count(*) - count(transaction_id) AS unreadable_count,
    count(transaction_id) FILTER (transaction_date < received_at::DATE - 1) AS late_count,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - message_count AS skipped_offsets
FROM ({PARSED_MESSAGES_SQL}) GROUP BY 1, 2"""

STREAM_ENRICH_SQL = f"""
SELECT msg_partition, msg_offset, transaction_id, transaction_date, customer_id, country,
    amount_in_eur::DOUBLE AS amount_in_eur
FROM ({enriched_sql(READABLE_MESSAGES_SQL)})"""

_ON_TIME = f"""
FROM ({READABLE_MESSAGES_SQL}) WHERE received_at::DATE - transaction_date IN (0, 1)
{keep_first_sql("transaction_date, transaction_id", "received_at", "msg_partition", "msg_offset")}"""

STREAM_DAILY_TOTALS_SQL = f"""
WITH counted AS ({enriched_sql(_ON_TIME)})
SELECT transaction_date, country, {REPORT_MEASURES}
FROM counted WHERE transaction_date + 2 <= (SELECT max(transaction_date) FROM counted) GROUP BY 1, 2"""

STREAM_LEDGER_MATCH_SQL = f"""
SELECT msg_partition, msg_offset, m.transaction_id, CASE
    WHEN l.transaction_id IS NULL THEN 'unconfirmed'
    WHEN m.amount IS DISTINCT FROM l.amount THEN 'amount_differs'
    ELSE 'confirmed' END AS outcome,
    m.amount::DOUBLE AS message_amount, l.amount::DOUBLE AS ledger_amount
FROM ({READABLE_MESSAGES_SQL}) m LEFT JOIN ledger_entries l ON l.transaction_id = m.transaction_id
    AND updated_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR"""

_QUOTE_CHANGES = f"""
SELECT exchange_rate_id, to_currency, effective_date, rate, {NEXT_QUOTE_CHANGE}
FROM ({QUOTES_SQL}) WHERE from_currency = 'GBP' AND effective_date IS NOT NULL"""
STREAM_RATE_CHANGES_SQL = cast_to_double_sql(_QUOTE_CHANGES, "rate")
