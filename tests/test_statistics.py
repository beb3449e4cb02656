"""Compare approximate, iterative and model-based results with plain Python reference implementations."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fxtally.model.country_model import held_out_accuracy, predict_countries
from fxtally.plans import modelling, quality, reports
from fxtally.plans.inputs import Inputs
from fxtally.plans.inputs_sql import (
    ENRICHED_SQL,
    LOCATED_SQL,
    MONTH,
    QUARTER,
    TRANSACTIONS_SQL,
)
from fxtally.reports.users import daily_user_sketches, estimate_users_per_quarter
from tests.odd_data import write_tables
from tests.support import row_multiset, connect_duckdb, get_sample_data_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_sample_data_dir("sf0.01")


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_estimates_within_tolerance(estimated: dict, exact: dict):
    assert estimated.keys() == exact.keys()
    for group, expected in exact.items():
        assert abs(estimated[group] - expected) <= (
            max(3, 0.05 * expected) if expected else 0
        ), group


def test_monthly_user_estimates(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT ({MONTH}, country, count(transaction_id)), count(DISTINCT customer_id)
        FROM ({LOCATED_SQL}) GROUP BY {MONTH}, country""",
    )
    rows = reports.approx_monthly_users(spark, data_dir).collect()
    assert_estimates_within_tolerance(
        {(month, country, count): users for month, country, users, count in rows},
        dict(exact),
    )


def test_quarterly_users_from_stored_sketches(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT (label, grouping(country) = 1, country, count(DISTINCT transaction_date)),
            count(DISTINCT customer_id)
        FROM (SELECT *, {QUARTER} AS label FROM ({LOCATED_SQL}))
        WHERE customer_id IS NOT NULL AND label IS NOT NULL GROUP BY label, ROLLUP (country)""",
    )
    rows = reports.mergeable_user_counts(spark, data_dir).collect()
    assert_estimates_within_tolerance(
        {row[:4]: row.approx_users for row in rows}, dict(exact)
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    transactions = spark.range(3_000_000).selectExpr(
        "id % 1000000 AS customer_id",
        "date_add(DATE '2023-01-01', int(id % 7)) AS transaction_date",
        "'Alba' AS country",
    )
    sketches = daily_user_sketches(transactions)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    for row in estimate_users_per_quarter(sketches).collect():
        assert (row.active_days, row.approx_users) == (
            7,
            pytest.approx(1_000_000, rel=0.05),
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT ({MONTH}, country), list(abs(amount_in_eur)::DOUBLE) FROM ({ENRICHED_SQL})
        WHERE amount_in_eur IS NOT NULL GROUP BY 1"""
    groups = dict(query(data_dir, sql))
    rows = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for month, country, count, *estimates in rows:
        values = groups[month, country]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def find_sigma_clipped_outliers(data_dir: str, num_stddevs: float) -> list[tuple]:
    sql = f"""SELECT currency, list((transaction_id, amount::DOUBLE)) FROM ({TRANSACTIONS_SQL})
        WHERE currency IS NOT NULL AND amount > 0 GROUP BY 1"""
    outliers = []
    for currency, inliers in query(data_dir, sql):
        for pass_no in range(1, len(inliers)):
            log_amounts = [math.log(amount) for _, amount in inliers]
            mean, threshold = statistics.mean(
                log_amounts
            ), num_stddevs * statistics.pstdev(log_amounts)
            clipped = {
                row: "high" if x > mean else "low"
                for row, x in zip(inliers, log_amounts)
                if abs(x - mean) > threshold
            }
            if not clipped:
                break
            outliers += [
                (key, currency, amount, pass_no, side)
                for (key, amount), side in clipped.items()
            ]
            inliers = [row for row in inliers if row not in clipped]
    return outliers


def test_outliers_match_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert row_multiset(quality.amount_outliers(spark, data_dir)) == row_multiset(
        find_sigma_clipped_outliers(data_dir, 4)
    )


def test_outliers_match_reference_on_edge_case_data(spark, odd_dir, either_plan):
    expected = find_sigma_clipped_outliers(odd_dir, 2.1)
    assert expected and row_multiset(
        quality.amount_outliers(spark, odd_dir, 2.1)
    ) == row_multiset(expected)


def test_outliers_match_reference_over_multiple_passes(spark, tmp_path, either_plan):
    # Each log offset is extreme enough to mask the next outlier.
    log_offsets = [12, -3, 0.75, -0.2, 0.05]
    amounts = [f"{1000 * math.exp(offset):.2f}" for offset in log_offsets] + [
        "999",
        "1000",
        "1001",
    ] * 20
    rows = [
        (key, None, 1, "in", "EUR", amount, None) for key, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, raw_transactions=rows)
    expected = find_sigma_clipped_outliers(data_dir, 4)
    assert max(row[3] for row in expected) == len(log_offsets)
    assert row_multiset(quality.amount_outliers(spark, data_dir)) == row_multiset(
        expected
    )


def test_constant_amounts_and_amounts_at_threshold_are_not_outliers(spark, tmp_path):
    amounts = {f"AT{n}": ["0.3"] * 16 + [str(n)] for n in range(1, 20)}
    amounts |= {"EQUAL": ["0.1"] * 30, "BEYOND": ["0.3"] * 17 + ["0.2"]}
    payments = [
        (currency, amount) for currency, values in amounts.items() for amount in values
    ]
    rows = [
        (key, None, 1, "in", *payment, None) for key, payment in enumerate(payments)
    ]
    outliers = quality.amount_outliers(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    assert row_multiset(outliers.drop("transaction_id")) == row_multiset(
        [("BEYOND", 0.2, 1, "low")]
    )


def test_country_predictions_match_leave_one_out_plurality_vote(spark, data_dir):
    customers = query(
        data_dir,
        f"""SELECT customer_id, listed.country, first(used.currency ORDER BY uses DESC, used.currency)
        FROM (
            SELECT customer_id, country, currency, count(*) AS uses FROM ({LOCATED_SQL})
            WHERE transaction_type = 'out' AND currency IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
        ) used LEFT JOIN country_currencies listed USING (country) GROUP BY 1, 2""",
    )
    votes_by_currency = defaultdict(Counter)
    for _, country, currency in customers:
        votes_by_currency[currency].update([country] if country else [])
    overall_votes = sum(votes_by_currency.values(), Counter())
    expected = []
    for customer_id, country, currency in customers:
        votes = votes_by_currency[currency] - Counter(
            [country]
        ) or overall_votes - Counter([country])
        predicted_country = min(votes, key=lambda name: (-votes[name], name))
        expected.append(
            (
                customer_id,
                country,
                predicted_country,
                votes[predicted_country] / votes.total(),
            )
        )
    assert row_multiset(
        modelling.infer_missing_country(spark, data_dir)
    ) == row_multiset(expected)


def test_held_out_accuracy_exceeds_majority_class_baseline(spark):
    predictions = modelling.infer_missing_country(spark, get_sample_data_dir("sf0.01"))
    label_counts = row_multiset(predictions.select("known_country").dropna())
    num_labelled, accuracy = held_out_accuracy(predictions).first()
    assert num_labelled == label_counts.total()
    assert accuracy > max(label_counts.values()) / num_labelled + 0.2


def test_customer_label_does_not_leak_into_own_prediction(spark, odd_dir, either_plan):
    inputs = Inputs(spark, odd_dir)
    distinct_predictions = set()
    for label in ("Alba", "Nord", None):
        relabelled_df = inputs.customers.filter("customer_id <> 1").unionByName(
            spark.range(1, 2).select(
                F.col("id").alias("customer_id"), F.lit(label).alias("country")
            ),
            allowMissingColumns=True,
        )
        predictions = predict_countries(
            inputs.transactions, relabelled_df, inputs["country_currencies"]
        )
        row = predictions.filter("customer_id = 1").first()
        assert row.known_country == label
        distinct_predictions.add((row.predicted_country, row.confidence))
    assert len(distinct_predictions) == 1
