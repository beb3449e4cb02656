"""DuckDB reference queries for the ``modelling`` plans that have an exact expected result."""

from fxtally.plans.inputs_sql import (
    CUSTOMERS_SQL,
    LOCATED_SQL,
    TRANSACTIONS_SQL,
    cast_to_double_sql,
)

ENRICH_COUNTRY_SQL = cast_to_double_sql(LOCATED_SQL, "amount")

TRANSACTION_VALIDITY_INTERVALS_SQL = f"""
SELECT transaction_id, customer_id, row_number() OVER history AS sequence_no,
    transaction_date AS valid_from, lead(transaction_date) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM ({TRANSACTIONS_SQL}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id NULLS FIRST)"""

CUSTOMER_DIMENSION_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, true AS present
    FROM ({CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, country, customer_age, customer_gender, changed_at, change_type <> 'delete'
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *, CASE WHEN present THEN json_array(country, customer_age, customer_gender)::TEXT
        ELSE 'absent' END AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
        AS valid_to
    FROM turns
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))::INT AS version_no,
    country, customer_age, customer_gender, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE present"""

_NORMALIZED_COUNTRY = (
    "lower(regexp_replace(trim(country, ' '), ' +', ' ', 'g')) AS form"
)
STANDARDIZE_COUNTRIES_SQL = f"""
SELECT customer_id, c.country AS raw_country, listed.country, currency AS home_currency, CASE
    WHEN coalesce(c.form, '') = '' THEN 'missing'
    WHEN listed.country IS NULL THEN 'unknown'
    WHEN listed.country = c.country THEN 'exact'
    ELSE 'repaired' END AS match_kind
FROM (SELECT *, {_NORMALIZED_COUNTRY} FROM ({CUSTOMERS_SQL})) c
LEFT JOIN (SELECT *, {_NORMALIZED_COUNTRY} FROM country_currencies) listed ON listed.form = c.form AND c.form <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY listed.country) = 1"""
