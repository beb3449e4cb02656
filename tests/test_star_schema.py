import pytest
from pyspark.sql import functions as F

from fxtally.jobs.star_schema import IntegrityError, StarSchema
from fxtally.plans.inputs import Inputs
from fxtally.plans.inputs_sql import CUSTOMERS_SQL, TRANSACTIONS_SQL
from fxtally.plans.modelling import star_schema_load
from tests.support import assert_matches_sql, row_multiset

FACTS_WITHOUT_SURROGATE_KEYS_SQL = f"""
SELECT transaction_id, coalesce(strftime(transaction_date, '%Y%m%d')::INT, -1) AS date_key,
    transaction_type, amount::DOUBLE AS amount, transaction_date, c.customer_id, country, currency
FROM ({TRANSACTIONS_SQL}) t LEFT JOIN ({CUSTOMERS_SQL}) c ON c.customer_id = t.customer_id"""


def test_facts_join_to_dimensions_on_surrogate_keys(spark, odd_dir, either_plan):
    facts = star_schema_load(spark, odd_dir)
    assert_matches_sql(
        facts.drop("customer_key", "currency_key"),
        FACTS_WITHOUT_SURROGATE_KEYS_SQL,
        odd_dir,
    )
    for columns in (("customer_key", "customer_id"), ("currency_key", "currency")):
        key_pairs = set(row_multiset(facts.select(*columns)))
        assert (-1, None) in key_pairs
        assert (
            len(key_pairs)
            == len({key for key, _ in key_pairs})
            == len({natural_key for _, natural_key in key_pairs})
        )


def test_reload_preserves_surrogate_keys_and_updates_attributes(spark, odd_dir, folder):
    inputs = Inputs(spark, odd_dir)
    star = StarSchema(spark, folder)

    def get_key_pairs(surrogate_key: str, natural_key: str) -> set:
        return set(
            row_multiset(
                star.dimensions[surrogate_key].read().select(surrogate_key, natural_key)
            )
        )

    star.load(
        inputs.transactions.filter("currency = 'USD'"),
        inputs.customers.filter("customer_id > 10"),
    )
    customer_keys = get_key_pairs("customer_key", "customer_id")
    currency_keys = get_key_pairs("currency_key", "currency")
    updated_customers = inputs.customers.filter("customer_id < 20").withColumn(
        "country", F.lit("New")
    )
    star.load(inputs.transactions, updated_customers)
    assert customer_keys < get_key_pairs("customer_key", "customer_id")
    assert currency_keys < get_key_pairs("currency_key", "currency")
    assert set(
        row_multiset(star.flat_view().filter("customer_id < 20").select("country"))
    ) == {("New",)}
    assert star.flat_view().count() == inputs.transactions.count()


def test_integrity_error_publishes_no_tables(spark, odd_dir, folder):
    inputs = Inputs(spark, odd_dir)
    star = StarSchema(spark, folder)
    with pytest.raises(IntegrityError, match="repeated transaction_id"):
        star.load(inputs.transactions, inputs["raw_customers"])
    assert not any(table.exists() for table in [star.facts, *star.dimensions.values()])
