"""DuckDB reference queries for the ``incremental`` plans, each written as a full recompute."""

from fxtally.plans.inputs_sql import (
    CUSTOMERS_SQL,
    DAILY_RATES_SQL,
    ENRICHED_SQL,
    FINAL_TABLE_SQL,
    TRANSACTIONS_SQL,
    enriched_sql,
    eur_factors_sql,
    final_table_sql,
    monthly_report_sql,
    signed_amount_sql,
    clean_transactions_sql,
    typed_quotes_sql,
)

_INITIAL_LOAD = clean_transactions_sql(
    "(FROM raw_transactions WHERE load_date < DATE '2023-06-01')"
)

MERGE_LATE_HISTORY_SQL = f"""
WITH earlier AS ({final_table_sql(_INITIAL_LOAD)}), later AS ({FINAL_TABLE_SQL})
SELECT * REPLACE (amount_in_eur::DOUBLE AS amount_in_eur), CASE
    WHEN NOT EXISTS (FROM earlier e WHERE e.transaction_id IS NOT DISTINCT FROM l.transaction_id)
        THEN 'inserted'
    WHEN to_json(l) IN (SELECT to_json(e) FROM earlier e) THEN 'unchanged'
    ELSE 'updated' END AS row_state
FROM later l"""

REFRESH_MONTHLY_REPORT_SQL = f"""
SELECT l.*, e.transaction_count AS old_transaction_count, e.total_amount_eur AS old_total_amount_eur
FROM ({monthly_report_sql(ENRICHED_SQL)}) l
LEFT JOIN ({monthly_report_sql(enriched_sql(_INITIAL_LOAD))}) e
    ON e.month IS NOT DISTINCT FROM l.month AND e.country IS NOT DISTINCT FROM l.country"""

MERGE_CUSTOMER_UPDATES_SQL = f"""
WITH deciding AS (
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_id, country, customer_age, customer_gender, change_id AS last_change_id
FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT *, NULL FROM ({CUSTOMERS_SQL}) c ANTI JOIN deciding USING (customer_id)
WHERE customer_id IS NOT NULL"""

_CORRECTED_RATES = f"""
SELECT to_currency, effective_date, rate FROM (
    SELECT to_currency, effective_date, rate, NULL AS published_at FROM ({DAILY_RATES_SQL})
    UNION ALL
    SELECT to_currency, effective_date, rate, published_at
    FROM ({typed_quotes_sql("rate_corrections")})
    WHERE from_currency = 'GBP' AND to_currency IS NOT NULL AND effective_date IS NOT NULL
        AND rate > 0
)
QUALIFY row_number() OVER (
    PARTITION BY to_currency, effective_date ORDER BY published_at DESC NULLS LAST, rate DESC
) = 1"""

RESTATE_CORRECTED_RATES_SQL = f"""
SELECT transaction_id, transaction_date, t.currency,
    {signed_amount_sql("e.rate")}::DOUBLE AS old_amount_in_eur,
    {signed_amount_sql("l.rate")}::DOUBLE AS new_amount_in_eur
FROM ({TRANSACTIONS_SQL}) t
LEFT JOIN ({eur_factors_sql(DAILY_RATES_SQL)}) e
    ON e.currency = t.currency AND e.rate_date = transaction_date
LEFT JOIN ({eur_factors_sql(_CORRECTED_RATES)}) l
    ON l.currency = t.currency AND l.rate_date = transaction_date
WHERE old_amount_in_eur IS DISTINCT FROM new_amount_in_eur"""
