"""Customer history (SCD Type 2) and country name standardisation.

The customer file is the initial snapshot of each customer. The change log (CDC) contains the full
row after every insert or update, or a delete marker. Changes can be late, duplicated or out of
order, so only ``changed_at`` and ``change_id`` determine which one is newer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.parsing import normalise_name
from fxtally.operators.dedup import keep_first, keep_last
from fxtally.operators.lookup import lookup_join
from fxtally.operators.sequence import Ordering, timestamp_block, with_lag_lead
from fxtally.operators.skew import find_hot_keys
from fxtally.workspace import materialize

ATTRIBUTES = ["country", "customer_age", "customer_gender"]
CHANGE_ORDER = ["changed_at", "change_id"]


def customers_to_states(customers: DataFrame) -> DataFrame:
    """Convert the customer snapshot to initial states that sort before every change."""
    return customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit(None).cast(schemas.TIMESTAMP).alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
        *ATTRIBUTES,
    )


def updates_to_states(updates: DataFrame) -> DataFrame:
    """Convert the change log to the customer state after each change."""
    is_deleted = F.col("change_type").eqNullSafe("delete")
    return updates.select(
        "customer_id", *CHANGE_ORDER, is_deleted.alias("deleted"), *ATTRIBUTES
    )


def customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per customer and period of unchanged attributes.

    The initial state has no start date (``valid_from`` is null). No-op updates do not create a
    version, and a delete closes the current version and leaves a gap.
    """
    hot_keys = find_hot_keys(updates, ["customer_id"])
    ordering = Ordering("customer_id", ["changed_at"], timestamp_block("changed_at"))
    is_present = F.isnotnull("state")

    def with_adjacent_values(df: DataFrame, value_col: str) -> DataFrame:
        df = materialize(df) if hot_keys else df
        return with_lag_lead(
            df, ordering, value_col, counted=is_present, heavy=hot_keys
        )

    states = keep_last(
        _all_states(customers, updates), ["customer_id", "changed_at"], CHANGE_ORDER
    )
    states = states.select(
        "customer_id",
        "changed_at",
        F.when(~F.col("deleted"), F.struct(*ATTRIBUTES)).alias("state"),
    )
    transitions = (
        with_adjacent_values(states, "state")
        .filter("state IS DISTINCT FROM previous")
        .select(*states.columns)
    )
    return (
        with_adjacent_values(transitions, "changed_at")
        .filter(is_present)
        .selectExpr(
            "customer_id",
            "int(position) AS version_no",
            "state.*",
            "changed_at AS valid_from",
            "following AS valid_to",
            "following IS NULL AS is_current",
        )
    )


def with_country_as_of(
    customer_days: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add each customer's country as of the end of ``transaction_date``.

    ``customer_days`` has one row per customer and day. Changes are deduplicated to the latest per
    day before the union, so each window partition has at most two rows per calendar day.
    """
    dated_states = _all_states(customers, updates).withColumn(
        "transaction_date", F.to_date("changed_at")
    )
    end_of_day_states = keep_last(
        dated_states, ["customer_id", "transaction_date"], CHANGE_ORDER
    ).select(
        "customer_id",
        "transaction_date",
        F.struct(F.when(~F.col("deleted"), F.col("country")).alias("country")).alias(
            "_state"
        ),
    )
    is_fact = F.col("_state").isNull()
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("transaction_date", is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    country = F.last("_state", ignorenulls=True).over(running_window)["country"]
    return (
        customer_days.unionByName(end_of_day_states, allowMissingColumns=True)
        .withColumn("country", F.when(F.col("transaction_date").isNotNull(), country))
        .filter(is_fact)
        .drop("_state")
    )


def standardise_countries(
    customers: DataFrame, country_currencies: DataFrame
) -> DataFrame:
    """Match each customer's country to the reference table, ignoring case and extra spaces.

    ``match_kind`` is ``exact``, ``repaired``, ``unknown`` or, for a null or blank name, ``missing``.
    """
    join_key = F.nullif(normalise_name(F.col("country")), F.lit("")).alias("form")
    reference = country_currencies.select(
        join_key, "country", F.col("currency").alias("home_currency")
    )
    raw_countries = customers.select(
        "customer_id", F.col("country").alias("raw_country"), join_key
    )
    match_kind = (
        F.when(F.col("form").isNull(), "missing")
        .when(F.col("raw_country") == F.col("country"), "exact")
        .when(F.col("country").isNotNull(), "repaired")
        .otherwise("unknown")
    )
    joined = lookup_join(
        raw_countries, keep_first(reference, ["form"], ["country"]), ["form"]
    )
    return joined.withColumn("match_kind", match_kind).drop("form")


def _all_states(customers: DataFrame, updates: DataFrame) -> DataFrame:
    return customers_to_states(customers).unionByName(updates_to_states(updates))
