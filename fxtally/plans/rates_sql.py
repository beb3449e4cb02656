"""DuckDB SQL equivalents of the plans in ``rates``."""

from fxtally.plans.inputs_sql import (
    CROSS_RATES_SQL,
    DAILY_RATES_SQL,
    ENRICHED_SQL,
    EUR_FACTORS_SQL,
    LOCATED_SQL,
    QUOTES_SQL,
    TRANSACTIONS_SQL,
    keep_first_sql,
    rounded_quotient_sql,
    signed_amount_sql,
    cast_to_double_sql,
)

DAILY_GBP_RATES_SQL = cast_to_double_sql(DAILY_RATES_SQL, "rate")
CURRENCY_CROSS_RATES_SQL = cast_to_double_sql(CROSS_RATES_SQL, "rate")
TRANSACTIONS_IN_EUR_SQL = cast_to_double_sql(
    ENRICHED_SQL, "amount", "rate", "amount_in_eur"
)

CROSS_RATE_MATRIX_SQL = f"""
WITH daily AS ({DAILY_RATES_SQL})
SELECT effective_date, a.to_currency AS from_currency, b.to_currency,
    {rounded_quotient_sql("b.rate", "a.rate")}::DOUBLE AS rate
FROM daily a JOIN daily b USING (effective_date)"""

_CURRENCY_PAIR_KEY = "effective_date, least(from_currency, to_currency), greatest(from_currency, to_currency)"
CHAINED_GBP_RATES_SQL = f"""
WITH RECURSIVE links AS (
    FROM ({QUOTES_SQL}) WHERE effective_date IS NOT NULL AND from_currency <> to_currency AND rate > 0
    {keep_first_sql(_CURRENCY_PAIR_KEY, "exchange_rate_id")}
), chains(effective_date, codes, rate) AS (
    SELECT DISTINCT effective_date, ['GBP'], 1::DOUBLE FROM links
    UNION ALL
    SELECT effective_date,
        list_append(codes, CASE WHEN from_currency = codes[-1] THEN to_currency ELSE from_currency END),
        CASE WHEN from_currency = codes[-1] THEN c.rate * l.rate::DOUBLE
            ELSE c.rate / l.rate::DOUBLE END
    FROM chains c JOIN links l USING (effective_date)
    WHERE codes[-1] IN (from_currency, to_currency)
        AND NOT list_has_all(codes, [from_currency, to_currency])
)
SELECT effective_date, codes[-1] AS currency, (len(codes) - 1)::INT AS link_count,
    array_to_string(codes, '>') AS route, rate
FROM chains WHERE len(codes) > 1 {keep_first_sql("effective_date, codes[-1]", "len(codes)", "codes")}"""

FILL_RATE_CALENDAR_SQL = f"""
WITH daily AS ({DAILY_RATES_SQL}), calendar AS (
    SELECT to_currency,
        unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM daily GROUP BY 1
)
SELECT c.to_currency, calendar_date, rate::DOUBLE AS rate, effective_date AS rate_date,
    (calendar_date - effective_date)::INT AS age_days
FROM calendar c ASOF JOIN daily d ON d.to_currency = c.to_currency AND calendar_date >= effective_date"""

NEXT_QUOTE_CHANGE = """(lead(rate::DECIMAL(20, 6)) OVER (
        PARTITION BY to_currency ORDER BY effective_date, exchange_rate_id NULLS FIRST
    ) - rate)::DOUBLE / nullif(rate, 0)::DOUBLE * 100 AS rate_change_percentage"""
_REPORT_DAYS = "effective_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-16'"

EXCHANGE_RATE_CHANGE_REPORT_SQL = f"""
SELECT from_currency, to_currency, effective_date, {NEXT_QUOTE_CHANGE}
FROM ({QUOTES_SQL}) WHERE from_currency = 'GBP' AND {_REPORT_DAYS}"""

EXCHANGE_RATE_EVOLUTION_SQL = f"""
WITH shown AS (FROM ({DAILY_GBP_RATES_SQL}) WHERE {_REPORT_DAYS})
SELECT to_currency, effective_date, rate, base_date, base_rate,
    (rate / base_rate - 1) * 100 AS evolution_percentage
FROM shown JOIN (
    SELECT to_currency, min(effective_date) AS base_date, arg_min(rate, effective_date) AS base_rate
    FROM shown GROUP BY 1
) USING (to_currency)"""

RATE_EVOLUTION_ALL_DATES_SQL = f"""
WITH daily AS ({DAILY_GBP_RATES_SQL})
SELECT to_currency, a.effective_date AS start_date, b.effective_date,
    (b.effective_date - a.effective_date)::INT AS days_ahead,
    (b.rate / a.rate - 1) * 100 AS evolution_percentage
FROM daily a JOIN daily b USING (to_currency) WHERE days_ahead BETWEEN 1 AND 15"""

RATE_TREND_FORECAST_SQL = f"""
WITH daily AS ({DAILY_GBP_RATES_SQL}), trends AS (
    SELECT to_currency, o.effective_date AS origin_date, count(*)::INT AS training_days,
        regr_intercept(ln(h.rate), h.effective_date - o.effective_date) AS intercept,
        regr_slope(ln(h.rate), h.effective_date - o.effective_date) AS slope
    FROM daily o JOIN daily h USING (to_currency)
    WHERE day(o.effective_date) = 1 AND o.effective_date - h.effective_date BETWEEN 0 AND 89
    GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT t.to_currency, origin_date, days_ahead, training_days,
    exp(intercept + slope * days_ahead) AS forecast_rate, d.rate AS actual_rate
FROM (SELECT *, unnest(range(1, 16))::INT AS days_ahead FROM trends) t
LEFT JOIN daily d ON d.to_currency = t.to_currency AND d.effective_date = origin_date + days_ahead"""

CONVERT_WITH_LAST_KNOWN_RATE_SQL = f"""
WITH factors AS ({EUR_FACTORS_SQL}), dated AS (
    SELECT *, (
        SELECT max(rate_date) FROM factors f
        WHERE f.currency = t.currency AND rate_date <= transaction_date
    ) AS rate_date
    FROM ({TRANSACTIONS_SQL}) t
)
SELECT transaction_id, transaction_date, currency, rate_date, f.rate::DOUBLE AS rate,
    {signed_amount_sql("f.rate")}::DOUBLE AS amount_in_eur
FROM dated LEFT JOIN factors f USING (currency, rate_date)"""

CONVERT_TO_HOME_CURRENCY_SQL = f"""
WITH daily AS ({DAILY_RATES_SQL}), priced AS (
    SELECT t.*, home.currency AS home_currency,
        CASE WHEN t.currency = home.currency THEN 1 ELSE {rounded_quotient_sql("h.rate", "own.rate")} END
            AS home_rate
    FROM ({LOCATED_SQL}) t LEFT JOIN country_currencies home USING (country)
    LEFT JOIN daily own ON own.to_currency = t.currency AND own.effective_date = transaction_date
    LEFT JOIN daily h ON h.to_currency = home.currency AND h.effective_date = transaction_date
)
SELECT transaction_id, customer_id, currency, home_currency, home_rate::DOUBLE AS rate,
    {signed_amount_sql("home_rate")}::DOUBLE AS amount_in_home
FROM priced"""
