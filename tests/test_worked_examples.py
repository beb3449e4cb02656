"""Test plans on small synthetic datasets against hand-calculated results."""

import datetime as dt
from decimal import Decimal

import pytest

from fxtally.plans.catalog import PLANS
from tests.odd_data import write_tables
from tests.support import row_multiset

day = dt.date.fromisoformat
moment = dt.datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan_name: str, **tables):
        rows = PLANS[plan_name](spark, write_tables(tmp_path, **tables)).collect()
        return row_multiset(
            [
                [
                    round(value, 9) if isinstance(value, float) else value
                    for value in row
                ]
                for row in rows
            ]
        )

    return run_plan


def payment(
    transaction_id,
    transaction_date="2023-01-01",
    customer=1,
    kind="in",
    currency="EUR",
    amount="10",
    loaded="2023-07-01",
):
    return (
        transaction_id,
        transaction_date,
        customer,
        kind,
        currency,
        amount,
        day(loaded),
    )


def customer(customer_id, country="Alba"):
    return customer_id, country, 30, "other"


def quotes(*rows: tuple) -> list[tuple]:
    """Build GBP exchange rate rows from (currency, date, rate) tuples, with IDs starting at 1."""
    return [(rate_id, "GBP", *row) for rate_id, row in enumerate(rows, 1)]


def make_eur_quotes(*dates: str) -> list[tuple]:
    return quotes(*(("EUR", date, "1.2") for date in dates))


def test_validation_counts_failures_independently_per_rule(run):
    actual = run(
        "validate_tables",
        raw_customers=[
            customer(1),
            customer(None, "  "),
            customer(2, None),
            customer(3, "\t"),
        ],
        raw_transactions=[
            payment(1),
            payment(None, "2023-02-30", None, "OUT", "eur", "1e3"),
            *[payment(2, kind=None)] * 2,
        ],
        raw_exchange_rates=quotes(
            ("GBP", "2023-01-01", "1"),
            ("EUR", "2023-01-02", "0"),
            ("USD", "soon", None),
        ),
    )
    expected_failures = {
        ("raw_customers", 4): {"null_key": 1, "missing_country": 2},
        ("raw_transactions", 4): dict(
            null_key=1,
            bad_date=1,
            bad_number=1,
            null_customer=1,
            unknown_type=3,
            unknown_currency=1,
        ),
        ("raw_exchange_rates", 3): dict(
            null_key=0,
            bad_date=1,
            bad_number=1,
            nonpositive_rate=1,
            missing_base_rate=1,
        ),
    }
    assert actual == row_multiset(
        [
            (table, rule, row_count, n)
            for (table, row_count), rules in expected_failures.items()
            for rule, n in rules.items()
        ]
    )


def test_quarantine_preserves_raw_values_and_lists_all_reasons(run):
    duplicate_row = payment(2, " 2023-01-01 ", amount="1,5")
    all_invalid_row = payment(None, "", None, "In", None, None)
    actual = run(
        "quarantine_transactions",
        raw_transactions=[payment(1), duplicate_row, duplicate_row, all_invalid_row],
        raw_exchange_rates=make_eur_quotes("x"),
    )
    all_reasons = (
        "null_key,bad_date,bad_number,null_customer,unknown_type,unknown_currency"
    )
    assert actual == row_multiset(
        [
            (*duplicate_row, "bad_number"),
            (*duplicate_row, "bad_number"),
            (*all_invalid_row, all_reasons),
        ]
    )


def test_duplicate_keys_compares_raw_values_and_ignores_load_date(run):
    rows = [
        payment(1),
        payment(1, loaded="2023-07-02"),
        payment(2),
        payment(2),
        payment(2, amount="10.0"),
        payment(3),
    ]
    actual = run(
        "duplicate_keys",
        raw_transactions=rows,
        raw_customers=[customer(None, None)] * 2,
    )
    assert actual == row_multiset(
        [
            ("raw_transactions", 1, 2, 1),
            ("raw_transactions", 2, 3, 2),
            ("raw_customers", None, 2, 1),
        ]
    )


def test_currency_violations_include_only_outgoing_payments_from_mapped_countries(run):
    rows = [
        payment(1, kind="out", currency="GBP"),
        payment(2, kind="out", currency="gbp"),
        payment(3, kind="out", currency=None),
    ]
    rows += [
        payment(4),
        payment(5, kind="OUT"),
        *(
            payment(6 + n, customer=customer_id, kind="out")
            for n, customer_id in enumerate([2, 9, None])
        ),
    ]
    customers = [customer(1), customer(2, "alba"), customer(None)]
    actual = run(
        "country_currency_violations",
        raw_transactions=rows,
        raw_customers=customers,
        country_currencies=[("Alba", "GBP")],
    )
    assert actual == row_multiset(
        [
            (transaction_id, day("2023-01-01"), 1, "Alba", currency, "GBP", 10)
            for transaction_id, currency in ((2, "gbp"), (3, None))
        ]
    )


def test_validity_intervals_are_gapless_and_may_be_empty(run):
    rows = [
        payment(5),
        payment(None),
        payment(3, "2023-01-04"),
        payment(7, None),
        payment(8, customer=None),
    ]
    jan_1 = day("2023-01-01")
    jan_4 = day("2023-01-04")
    expected = [
        (None, 1, 1, jan_1, jan_1, False),
        (5, 1, 2, jan_1, jan_4, False),
        (3, 1, 3, jan_4, None, True),
    ]
    assert run("transaction_validity_intervals", raw_transactions=rows) == row_multiset(
        expected
    )


def test_rate_evolution_uses_inclusive_date_range_and_first_valid_quote_as_baseline(
    run,
):
    usd_rates = [
        ("USD", "2022-12-31", "9"),
        ("USD", "2023-01-01", "2"),
        ("USD", "2023-01-16", "2.5"),
        ("USD", "2023-01-17", "9"),
    ]
    jpy_rates = [
        ("JPY", "2023-01-01", "0"),
        ("JPY", "2023-01-03", "200"),
        ("JPY", "2023-01-03", "7"),
        ("JPY", "2023-01-09", "150"),
    ]
    assert run(
        "exchange_rate_evolution", raw_exchange_rates=quotes(*usd_rates, *jpy_rates)
    ) == row_multiset(
        [
            ("USD", day("2023-01-01"), 2, day("2023-01-01"), 2, 0),
            ("USD", day("2023-01-16"), 2.5, day("2023-01-01"), 2, 25),
            ("JPY", day("2023-01-03"), 200, day("2023-01-03"), 200, 0),
            ("JPY", day("2023-01-09"), 150, day("2023-01-03"), 200, -25),
        ]
    )


def test_column_profile_casts_values_to_string_and_breaks_ties_by_code_point(run):
    rows = [
        (10, "é🙂é", None, "a"),
        (9, "  ", None, "B"),
        (None, "", None, "a"),
        (None, "é🙂é", None, "B"),
    ]
    actual = run("profile_columns", raw_customers=rows)
    assert (
        actual.total() == 16
        and ("raw_transactions", "amount", 0, 0, 0, 0, None, None, None) in actual
    )
    assert {row[1:] for row in actual if row[0] == "raw_customers"} == {
        ("customer_id", 4, 2, 0, 2, 2, "10", 1),
        ("country", 4, 0, 2, 3, 3, "é🙂é", 2),
        ("customer_age", 4, 4, 0, 0, None, None, None),
        ("customer_gender", 4, 0, 0, 2, 1, "B", 2),
    }


def test_reconciliation_starts_at_earliest_ledger_date_and_compares_amounts_exactly(
    run,
):
    def make_ledger_entry(transaction_id, customer_id=1, amount="10.00"):
        return (
            transaction_id,
            day("2023-01-01"),
            customer_id,
            "in",
            "EUR",
            Decimal(amount),
            moment("2023-01-02"),
        )

    transactions = [
        payment(1),
        payment(2, amount="10.001"),
        payment(3),
        payment(4, "2022-12-31"),
        payment(5, None),
        payment(None),
    ]
    ledger = [
        make_ledger_entry(1),
        make_ledger_entry(2, None),
        make_ledger_entry(6, amount="7"),
    ]
    assert run(
        "reconcile_ledger", raw_transactions=transactions, ledger_entries=ledger
    ) == row_multiset(
        [
            (2, "different", "customer_id,amount", 10.001, 10),
            (3, "missing_in_ledger", None, 10, None),
            (6, "missing_in_files", None, None, 7),
        ]
    )


def test_growth_compares_calendar_months_and_divides_by_absolute_baseline(run):
    dates = ["2022-01-05", "2022-12-05", "2023-01-05", "2023-03-05"]
    rows = [
        payment(1, dates[0]),
        payment(2, dates[1], kind="out"),
        payment(3, dates[1], kind="out"),
    ]
    rows += [
        payment(4, dates[2]),
        payment(5, dates[2]),
        payment(6, dates[2], 2),
        payment(7, dates[3]),
        payment(8, None),
    ]
    assert run(
        "monthly_growth",
        raw_transactions=rows,
        raw_exchange_rates=make_eur_quotes(*dates),
    ) == row_multiset(
        [
            ("2022-01", None, 1, 1, 10, None, None, None, None),
            ("2022-12", None, 1, 2, -20, None, None, None, None),
            ("2023-01", None, 2, 3, 30, 100, 50, 250, 200),
            ("2023-03", None, 1, 1, 10, None, None, None, None),
        ]
    )


def test_top_ten_customer_shares_are_relative_to_total_turnover(run):
    rows = [
        payment(customer_id, customer=customer_id, amount="5")
        for customer_id in range(1, 13)
    ]
    rows += [
        payment(20, customer=12, kind="out", amount="40"),
        payment(21, customer=None),
        payment(22, amount=None),
    ]
    actual = run(
        "largest_customers",
        raw_transactions=rows,
        raw_exchange_rates=make_eur_quotes("2023-01-01"),
    )
    assert actual == row_multiset(
        [
            ("2023-01", None, 1, 12, 2, 45, 0.45),
            *(
                ("2023-01", None, customer_id + 1, customer_id, 1, 5, 0.05)
                for customer_id in range(1, 10)
            ),
        ]
    )


def test_running_balance_treats_unconverted_amounts_as_zero(run):
    rows = [
        payment(1),
        payment(2, currency="XXX"),
        payment(3, "2023-01-02"),
        payment(4, "2023-01-03", kind="out", amount="25"),
    ]
    actual = run(
        "running_balance",
        raw_transactions=[*rows, payment(5, None)],
        raw_exchange_rates=make_eur_quotes("2023-01-01", "2023-01-03"),
    )
    assert actual == row_multiset(
        [
            (1, day("2023-01-01"), 10, 1, 10),
            (1, day("2023-01-02"), 0, 1, 10),
            (1, day("2023-01-03"), -25, 0, -15),
        ]
    )


def test_last_activity_includes_customers_without_transactions(run):
    rows = [
        payment(1, "2023-06-01"),
        payment(9, "2023-06-21"),
        payment(3, "2023-07-02"),
        payment(2, "2023-07-02"),
    ]
    rows += [payment(4, "2023-06-20", 2), payment(5, None, 3), payment(6, customer=99)]
    customers = [customer(customer_id) for customer_id in (1, 2, 3, None)]
    assert run(
        "customer_last_activity", raw_transactions=rows, raw_customers=customers
    ) == row_multiset(
        [
            (1, "Alba", 4, day("2023-06-01"), day("2023-07-02"), 3, 20, -2),
            (2, "Alba", 1, day("2023-06-20"), day("2023-06-20"), 4, None, 10),
            (3, "Alba", 0, None, None, None, None, None),
        ]
    )


def test_historic_country_is_resolved_as_of_end_of_day(run):
    def make_change_event(change_id, operation, changed_at, country):
        return (
            change_id,
            1,
            operation,
            moment(changed_at),
            moment("2023-06-01"),
            country,
            None,
            None,
        )

    dates = ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04"]
    changes = [
        make_change_event(2, "update", "2023-01-02 23:59:59", "Nord"),
        make_change_event(1, "update", "2023-01-02 23:59:59", "Sud"),
    ]
    actual = run(
        "monthly_report_historic_country",
        raw_transactions=[
            *(
                payment(transaction_id, date)
                for transaction_id, date in enumerate(dates)
            ),
            payment(9, None),
        ],
        raw_customers=[customer(1)],
        raw_exchange_rates=make_eur_quotes(*dates),
        customer_updates=[*changes, make_change_event(3, "delete", "2023-01-04", None)],
    )
    assert actual == row_multiset(
        [
            ("2023-01", "Alba", 1, 1, 10),
            ("2023-01", "Nord", 1, 2, 20),
            ("2023-01", None, 1, 1, 10),
            (None, None, 1, 1, None),
        ]
    )


def test_rate_rounding_reduces_weak_currency_amounts_to_zero(run):
    rates = quotes(
        ("EUR", "2023-01-01", "1.2"),
        ("JPY", "2023-01-01", "160"),
        ("WEAK", "2023-01-01", "30000"),
    )
    rows = [
        payment(1),
        payment(2, kind="out", currency="JPY", amount="1000"),
        payment(3, currency="WEAK", amount="-50000"),
    ]
    rows += [
        payment(4, currency="WEAK", amount="0"),
        payment(5, amount=None),
        payment(6, "2023-01-02"),
    ]
    assert run(
        "rate_rounding_loss", raw_transactions=rows, raw_exchange_rates=rates
    ) == row_multiset(
        [
            ("2023-01", "EUR", 1, 10, 10, 0),
            ("2023-01", "JPY", 1, 7.5, 8, 0),
            ("2023-01", "WEAK", 2, 2, 0, 1),
        ]
    )


def test_constant_currency_requires_rates_on_baseline_and_transaction_dates(run):
    baseline_rates = [("EUR", "2023-01-01", "1.2"), ("USD", "2023-01-01", "1.5")]
    transaction_date_rates = [
        ("EUR", "2023-02-01", "1.1"),
        ("USD", "2023-02-01", "1"),
        ("JPY", "2023-02-01", "100"),
    ]
    rows = [
        payment(transaction_id, "2023-02-01", kind="out", currency=currency)
        for transaction_id, currency in enumerate(["EUR", "USD", "JPY"])
    ]
    actual = run(
        "constant_currency_report",
        raw_transactions=rows,
        raw_customers=[customer(1)],
        raw_exchange_rates=quotes(*baseline_rates, *transaction_date_rates),
    )
    assert actual == row_multiset([("2023-02", "Alba", 2, 21, 18)])


def test_country_standardization_normalizes_case_and_whitespace_but_not_accents(run):
    spellings = ["São Verro", "  SÃO   verro ", "Sao Verro", "Alba", " ", None]
    country_currencies = [("São Verro", "EUR"), ("Alba", "GBP"), ("ALBA", "USD")]
    rows = [customer(*fields) for fields in enumerate(spellings)]
    assert run(
        "standardize_countries",
        raw_customers=rows,
        country_currencies=country_currencies,
    ) == row_multiset(
        [
            (0, spellings[0], "São Verro", "EUR", "exact"),
            (1, spellings[1], "São Verro", "EUR", "repaired"),
            (2, spellings[2], None, None, "unknown"),
            (3, spellings[3], "ALBA", "USD", "repaired"),
            (4, spellings[4], None, None, "missing"),
            (5, spellings[5], None, None, "missing"),
        ]
    )
