"""DuckDB SQL equivalents of the plans in ``reports`` that return exact results."""

from fxtally.plans.inputs_sql import (
    CUSTOMERS_SQL,
    ENRICHED_SQL,
    EUR_FACTORS_SQL,
    LOCATED_SQL,
    MONTH,
    QUARTER,
    REPORT_MEASURES,
    TRANSACTIONS_SQL,
    enriched_sql,
    monthly_report_sql,
)
from fxtally.plans.modelling_sql import CUSTOMER_DIMENSION_HISTORY_SQL

_HAS_CUSTOMER_AND_DATE = "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
_LAST_ID = "first(transaction_id ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST)"

MONTHLY_COUNTRY_REPORT_SQL = monthly_report_sql(ENRICHED_SQL)

MONTHLY_REPORT_IN_CURRENCY_SQL = f"""
SELECT * RENAME (total_amount_eur AS total_amount), 'USD' AS currency
FROM ({monthly_report_sql(enriched_sql(TRANSACTIONS_SQL, "USD"))})"""

MONTHLY_REPORT_HISTORIC_COUNTRY_SQL = monthly_report_sql(f"""
SELECT t.* EXCLUDE (country), v.country
FROM ({ENRICHED_SQL}) t LEFT JOIN ({CUSTOMER_DIMENSION_HISTORY_SQL}) v
    ON v.customer_id = t.customer_id
    AND coalesce(valid_from, '-infinity') < transaction_date + INTERVAL 1 DAY
    AND coalesce(valid_to, 'infinity') >= transaction_date + INTERVAL 1 DAY""")


def _pct_change_sql(measure: str, prior_alias: str) -> str:
    return f"(r.{measure} - {prior_alias}.{measure}) / nullif(abs({prior_alias}.{measure}), 0) * 100"


def _join_prior_month_sql(alias: str, months: int) -> str:
    return f"""LEFT JOIN report {alias} ON {alias}.country IS NOT DISTINCT FROM r.country
        AND {alias}.month = strftime((r.month || '-01')::DATE - INTERVAL {months} MONTH, '%Y-%m')"""


MONTHLY_GROWTH_SQL = f"""
WITH report AS ({MONTHLY_COUNTRY_REPORT_SQL})
SELECT r.*, {_pct_change_sql("unique_users", "m")} AS users_change_pct,
    {_pct_change_sql("transaction_count", "m")} AS count_change_pct,
    {_pct_change_sql("total_amount_eur", "m")} AS amount_change_pct,
    {_pct_change_sql("transaction_count", "y")} AS count_year_change_pct
FROM report r {_join_prior_month_sql("m", 1)} {_join_prior_month_sql("y", 12)} WHERE r.month IS NOT NULL"""

_PERIODS = {
    "month": MONTH,
    "quarter": QUARTER,
    "year": "strftime(transaction_date, '%Y')",
    "all": "'all'",
}
_ROLLUP_PARTS = " UNION ALL ".join(
    f"""SELECT '{level}' AS period_level, {label} AS period_label, {all_countries} AS all_countries,
        CASE WHEN NOT {all_countries} THEN country END AS country, {REPORT_MEASURES}
    FROM dated GROUP BY 2, 4"""
    for level, label in _PERIODS.items()
    for all_countries in ("false", "true")
)
DASHBOARD_ROLLUP_SQL = f"""
WITH dated AS (FROM ({ENRICHED_SQL}) WHERE transaction_date IS NOT NULL) {_ROLLUP_PARTS}"""

ROLLING_UNIQUE_USERS_SQL = f"""
SELECT country, transaction_date + age::INT AS transaction_date,
    count(DISTINCT customer_id) FILTER (age = 0) AS daily_users,
    count(DISTINCT customer_id) AS rolling_users, count(*) AS rolling_transactions
FROM (SELECT *, unnest(range(30)) AS age FROM ({LOCATED_SQL}) WHERE {_HAS_CUSTOMER_AND_DATE})
GROUP BY 1, 2 HAVING daily_users > 0"""

MONTHLY_USER_MOVEMENT_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_id, country, date_trunc('month', transaction_date) AS period
    FROM ({LOCATED_SQL}) WHERE {_HAS_CUSTOMER_AND_DATE}
), flagged AS (
    SELECT *,
        EXISTS (FROM active o WHERE o.customer_id = a.customer_id AND o.period < a.period) AS known,
        (customer_id, period - INTERVAL 1 MONTH) IN (SELECT (customer_id, period) FROM active) AS kept,
        (customer_id, period + INTERVAL 1 MONTH) IN (SELECT (customer_id, period) FROM active) AS stays
    FROM active a
)
SELECT strftime(period, '%Y-%m') AS month, country, count(*) AS unique_users,
    count(*) FILTER (NOT known) AS new_users, count(*) FILTER (kept) AS retained_users,
    count(*) FILTER (known AND NOT kept) AS returning_users, count(*) FILTER (NOT stays) AS lapsing_users
FROM flagged GROUP BY 1, 2"""

LARGEST_CUSTOMERS_SQL = f"""
SELECT month, country,
    (row_number() OVER (PARTITION BY month, country ORDER BY turnover DESC, customer_id))::INT AS rank_no,
    customer_id, transaction_count, turnover::DOUBLE AS turnover_eur,
    turnover_eur / nullif(sum(turnover) OVER (PARTITION BY month, country), 0)::DOUBLE AS turnover_share
FROM (
    SELECT {MONTH} AS month, country, customer_id, count(*) AS transaction_count,
        sum(abs(amount_in_eur)) AS turnover
    FROM ({ENRICHED_SQL}) WHERE {_HAS_CUSTOMER_AND_DATE} AND amount_in_eur IS NOT NULL GROUP BY 1, 2, 3
) QUALIFY rank_no <= 10"""

RUNNING_BALANCE_SQL = f"""
SELECT customer_id, transaction_date, sum(coalesce(amount_in_eur, 0))::DOUBLE AS net_eur,
    count(*) - count(amount_in_eur) AS unconverted_count,
    (sum(sum(coalesce(amount_in_eur, 0))) OVER (PARTITION BY customer_id ORDER BY transaction_date))::DOUBLE
        AS balance_eur
FROM ({ENRICHED_SQL}) WHERE {_HAS_CUSTOMER_AND_DATE} GROUP BY 1, 2"""

MONTH_END_CUSTOMER_SNAPSHOT_SQL = f"""
SELECT customer_id, month_end, count(*) AS transaction_count,
    sum(coalesce(amount_in_eur, 0))::DOUBLE AS balance_eur, max(transaction_date) AS last_date,
    {_LAST_ID} AS last_transaction_id
FROM ({ENRICHED_SQL}) t JOIN (
    SELECT last_day(DATE '2021-01-01' + to_months(range::INT)) AS month_end FROM range(30)
) ON transaction_date <= month_end
WHERE {_HAS_CUSTOMER_AND_DATE} GROUP BY 1, 2"""

CUSTOMER_LAST_ACTIVITY_SQL = f"""
SELECT customer_id, country, count(transaction_date) AS transaction_count,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    {_LAST_ID} AS last_transaction_id, max(gap)::INT AS longest_gap_days,
    (DATE '2023-06-30' - last_date)::INT AS idle_days
FROM ({CUSTOMERS_SQL}) c LEFT JOIN (
    SELECT *, transaction_date
        - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM ({TRANSACTIONS_SQL}) WHERE {_HAS_CUSTOMER_AND_DATE}
) USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY 1, 2"""

CURRENCY_USAGE_SQL = f"""
SELECT currency, (row_number() OVER (ORDER BY count(*) DESC, currency NULLS FIRST))::INT AS usage_rank,
    count(*) AS transaction_count, count(*) / sum(count(*)) OVER () AS transaction_share,
    count(DISTINCT customer_id) AS unique_users,
    coalesce(sum(amount) FILTER (transaction_type IS DISTINCT FROM 'out'), 0)::DOUBLE AS amount_in,
    coalesce(sum(amount) FILTER (transaction_type = 'out'), 0)::DOUBLE AS amount_out
FROM ({TRANSACTIONS_SQL}) GROUP BY 1"""

RATE_ROUNDING_LOSS_SQL = f"""
SELECT {MONTH} AS month, t.currency, count(*) AS transaction_count,
    fsum(abs(amount)::DOUBLE * factor) AS full_eur, fsum(abs(amount)::DOUBLE * rate) AS rounded_eur,
    count(*) FILTER (amount <> 0 AND rate = 0) AS zeroed_count
FROM ({TRANSACTIONS_SQL}) t
JOIN ({EUR_FACTORS_SQL}) f ON f.currency = t.currency AND rate_date = transaction_date
WHERE amount IS NOT NULL GROUP BY 1, 2"""

CONSTANT_CURRENCY_REPORT_SQL = f"""
WITH factors AS ({EUR_FACTORS_SQL})
SELECT {MONTH} AS month, country, count(*) AS transaction_count,
    fsum(abs(amount)::DOUBLE * own.factor) AS actual_turnover_eur,
    fsum(abs(amount)::DOUBLE * fixed.factor) AS constant_turnover_eur
FROM ({LOCATED_SQL}) t
JOIN factors own ON own.currency = t.currency AND own.rate_date = transaction_date
JOIN factors fixed ON fixed.currency = t.currency AND fixed.rate_date = DATE '2023-01-01'
WHERE amount IS NOT NULL GROUP BY 1, 2"""

CURRENCY_REVALUATION_SQL = f"""
WITH factors AS ({EUR_FACTORS_SQL}), closings AS (
    FROM factors
    QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency, last_day(rate_date))
), flows AS (
    SELECT t.currency, transaction_date, factor,
        sum(CASE WHEN transaction_type = 'out' THEN -amount ELSE amount END) AS flow
    FROM ({TRANSACTIONS_SQL}) t JOIN factors f ON f.currency = t.currency AND rate_date = transaction_date
    WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT strftime(rate_date, '%Y-%m') AS month, c.currency, rate_date AS closing_date,
    sum(flow)::DOUBLE AS net_position,
    round(sum((flow * p.factor)::DECIMAL(38, 6)), 2)::DOUBLE AS book_value_eur,
    round((net_position * c.factor)::DECIMAL(38, 6), 2)::DOUBLE AS market_value_eur,
    round(market_value_eur - book_value_eur, 2) AS gain_eur
FROM closings c JOIN flows p ON p.currency = c.currency AND transaction_date <= rate_date
GROUP BY c.currency, rate_date, c.factor"""
