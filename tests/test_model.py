import datetime as dt

from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.money import cast_decimals_to_double
from fxtally.model.cleaning import clean_rates, clean_transactions
from fxtally.model.customers import customer_versions
from fxtally.model.enrichment import same_day_rates
from fxtally.model.history import build_final_table
from fxtally.model.rate_chains import derive_chained_rates
from fxtally.model.rates import compute_cross_rates, daily_rates
from fxtally.quality.deliveries import compute_delivery_delays, find_discarded_versions
from fxtally.reports.currencies import revalue_positions
from tests.support import row_multiset, create_df


def january(day: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(day - 1)


def quotes(spark, *rows: tuple):
    """Build cleaned quotes from (day of January, from, to, rate) tuples, assigning IDs in input order."""
    raw_rows = [
        (i, base, currency, str(january(day)), rate)
        for i, (day, base, currency, rate) in enumerate(rows)
    ]
    return clean_rates(create_df(spark, schemas.RAW_RATES, raw_rows))


def transactions(spark, *rows: tuple):
    return clean_transactions(create_df(spark, schemas.TRANSACTION_FILE, list(rows)))


def test_cross_rates_to_usd(spark):
    gbp_rates = {
        "USD": "1.305168",
        "JPY": "143.300879",
        "GBP": "1.0",
        "EUR": "1.203874",
    }
    result_df = compute_cross_rates(
        quotes(
            spark, *[(1, "GBP", currency, rate) for currency, rate in gbp_rates.items()]
        ),
        "USD",
    )
    expected_rates = {"USD": 1.0, "JPY": 0.009, "GBP": 1.305, "EUR": 1.084}
    expected_rows = [
        (january(1), currency, "USD", rate) for currency, rate in expected_rates.items()
    ]
    assert row_multiset(cast_decimals_to_double(result_df)) == row_multiset(
        expected_rows
    )


def test_cross_rates_require_common_base_and_handle_zero_rate(spark):
    quotes_df = quotes(
        spark, (1, "GBP", "EUR", "2"), (1, "USD", "JPY", "100"), (1, "GBP", "CHF", "0")
    )
    assert row_multiset(
        compute_cross_rates(quotes_df).select("from_currency", "rate")
    ) == row_multiset([("EUR", 1), ("CHF", None)])


def test_final_table_matches_expected_rows(spark, either_plan):
    conflicting_quotes = [(1, "GBP", "USD", "1.5"), (1, "GBP", "USD", "2.4")]
    rates_df = quotes(
        spark, (1, "GBP", "EUR", "1.2"), *conflicting_quotes, (3, "GBP", "EUR", "1")
    )
    transactions_df = transactions(
        spark,
        (1, "2023-01-01 10:00:00", 7, "out", "USD", "10"),
        (2, "2023-01-02", 7, "in", "EUR", "5"),
        (3, "2023-01-03", 7, "OUT", "EUR", "0.0005"),
        (3, "2023-01-04", 7, "in", "EUR", "99"),
        (4, None, None, "in", "EUR", "1"),
        (5, None, None, "in", "EUR", "1"),
    )
    customers_df = create_df(
        spark, schemas.CUSTOMERS, [(7, "Alba", 30, None), (None, "Nord", 30, None)]
    )
    assert row_multiset(
        cast_decimals_to_double(
            build_final_table(transactions_df, customers_df, same_day_rates(rates_df))
        )
    ) == row_multiset(
        [
            (1, january(1), 7, "Alba", -8.0, None, january(1), False),
            (1, january(1), 7, "Alba", -5.0, january(1), january(2), False),
            (2, january(2), 7, "Alba", None, january(2), january(3), False),
            (3, january(3), 7, "Alba", 0.001, january(3), None, True),
            (4, None, None, None, None, None, None, True),
            (5, None, None, None, None, None, None, True),
        ]
    )


def test_chained_rates_handle_long_paths_ties_and_inverse_quotes(spark):
    diamond_quotes = [
        (1, "GBP", "A1", "3"),
        (1, "GBP", "A", "2"),
        (1, "A1", "C0", "7"),
        (1, "C0", "A", "4"),
    ]
    chain_quotes = [(1, f"C{n}", f"C{n + 1}", "2") for n in range(9)]
    chained_df = derive_chained_rates(
        quotes(
            spark,
            *diamond_quotes,
            *chain_quotes,
            (1, "X", "Y", "2"),
            (2, "A", "C0", "2"),
        )
    )
    chains = {row.currency: row for row in chained_df.collect()}
    assert set(chains) == {"A", "A1", *(f"C{n}" for n in range(10))}
    assert (chains["C0"].route, chains["C0"].rate) == ("GBP>A>C0", 0.5)
    assert (chains["C9"].link_count, chains["C9"].rate) == (11, 256)


def test_customer_versions_skip_noop_changes_and_leave_gaps_after_deletes(
    spark, either_plan
):
    changes = [
        (1, "update", "Alba"),
        (2, "update", "Wrong"),
        (2, "update", "Nord"),
        (3, "delete", None),
    ]
    changes += [(4, "delete", None), (5, "insert", "Nord")]
    updates = [
        (
            change_id,
            1,
            operation,
            dt.datetime(2023, 1, day),
            dt.datetime(2023, 2, 1),
            country,
            None,
            None,
        )
        for change_id, (day, operation, country) in enumerate(changes)
    ]
    versions_df = customer_versions(
        create_df(spark, schemas.CUSTOMERS, [(1, "Alba", None, None)]),
        create_df(spark, schemas.CUSTOMER_UPDATES, updates * 2),
    ).select(
        "version_no", "country", F.day("valid_from"), F.day("valid_to"), "is_current"
    )
    expected = [
        (1, "Alba", None, 2, False),
        (2, "Nord", 2, 3, False),
        (3, "Nord", 5, None, True),
    ]
    assert row_multiset(versions_df) == row_multiset(expected)


def test_position_gains_when_currency_appreciates(spark):
    eur_quotes = [(day, "GBP", "EUR", "1") for day in (1, 30, 40)]
    usd_quotes = [
        (1, "GBP", "USD", "4"),
        (30, "GBP", "USD", "2"),
        (40, "GBP", "USD", "1"),
    ]
    payments = [
        (1, "2023-01-01", 1, "in", "USD", "100"),
        (2, "2023-01-30", 1, "out", "USD", "20"),
    ]
    result_df = revalue_positions(
        transactions(spark, *payments),
        daily_rates(quotes(spark, *eur_quotes, *usd_quotes)),
    )
    assert row_multiset(result_df) == row_multiset(
        [
            ("2023-01", "USD", january(30), 80, 15, 40, 25),
            ("2023-02", "USD", january(40), 80, 15, 80, 65),
        ]
    )


def test_delays_and_discarded_versions_are_consistent_with_deduplication(spark):
    deliveries = [(1, "7.5", 2), (1, "7.50", 9), (2, "8", 2), (2, "8", 3), (2, "3", 6)]
    rows = [
        (key, "2023-01-01", 1, "in", "EUR", amount, january(day))
        for key, amount, day in deliveries
    ]
    raw_df = create_df(spark, schemas.RAW_TRANSACTIONS, rows)
    assert row_multiset(compute_delivery_delays(raw_df, percent=50)) == row_multiset(
        [("2023-01", 2, 1, 1, 5, january(6))]
    )
    assert row_multiset(find_discarded_versions(raw_df)) == row_multiset(
        [(2, january(1), 1, "in", "EUR", 8, "amount", 2)]
    )
